"""Tests for version retention, where a run expires the outdated versions that it published."""

import json
from pathlib import Path

import pytest

from flockroll.sources.warehouse import Part, Warehouse
from flockroll.streaming.contact_values import stream_contact_edits
from tests.builders import append_table_file, collect_by_key, requests
from tests.comparing import assert_rows


def get_versions_and_orphan_files(output_dir: str) -> tuple[list[int], set[Path]]:
    """Return the retained versions and orphan Parquet files, asserting that every path in a manifest exists."""
    manifests = [
        json.loads(path.read_text())
        for path in sorted(Path(output_dir).glob("_versions/[0-9]*.json"))
    ]
    entries = (entry for manifest in manifests for entry in manifest["tables"].values())
    referenced_dirs = {
        Path(path.removeprefix("file:")) for entry in entries for path in entry["paths"]
    }
    assert all(path.exists() for path in referenced_dirs)
    orphan_files = {
        path
        for path in Path(output_dir).rglob("part-*.parquet")
        if path.parent not in referenced_dirs
    }
    return [manifest["version"] for manifest in manifests], orphan_files


def test_expire_deletes_only_own_versions_and_unreferenced_directories(
    spark, tables, output_dir
):
    data_dir = tables(
        tasks=[{"id": f"t{n}", "unit_id": n} for n in range(16)], visits=[{"id": "v"}]
    )
    previous_writer = Warehouse(spark, data_dir, output_dir)
    previous_writer.publish({"visits": previous_writer.read("visits")})

    writer = Warehouse(spark, data_dir, output_dir)
    writer.publish({"visits": writer.read("visits")})
    Warehouse(spark, data_dir, output_dir).publish(
        {"callings": writer.read("callings")}
    )
    writer.refresh()
    writer.publish(
        {
            "visits": writer.read("visits"),
            "tasks": Part(writer.read("tasks"), buckets=4),
        }
    )
    for unit_id in (0, 1):
        writer.publish(
            {"tasks": writer.part("tasks", spark.sql(f"SELECT {unit_id}L AS unit_id"))}
        )
        writer.expire(1)

    assert get_versions_and_orphan_files(output_dir) == ([1, 3, 6], set())
    assert len(collect_by_key(Warehouse(spark, output_dir).read("tasks"), "id")) == 16
    with pytest.raises(ValueError):
        writer.expire(0)


def test_stream_retains_latest_versions(spark, tables, output_dir, few_state_stores):
    data_dir = tables(members=[{"id": "pat", "full_name": "Test, Pat"}])
    city_edits = (
        {"target_id": "pat", "field_name": "city", "new_value": city}
        for city in ("One", "Two", "Three")
    )
    for edit in requests("edit_contact", "members", *city_edits):
        append_table_file(data_dir, "app_requests", [edit])
    current_df = stream_contact_edits(
        spark, data_dir, output_dir, files_per_batch=1, keep_versions=2
    )
    assert_rows(current_df, "current_value edit_count", ("Three", 3))
    (previous_version, latest_version), orphan_files = get_versions_and_orphan_files(
        output_dir
    )
    assert previous_version + 1 == latest_version >= 3 and not orphan_files
