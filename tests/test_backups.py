"""Tests for snapshots, JSON dumps and folder mirroring."""

import json
from datetime import date, timedelta
from functools import partial
from hashlib import md5
from pathlib import Path

import pytest

from flockroll.operators.digests import DIFFERENCE_TYPES, get_rows_in_mismatched_ranges
from flockroll.plans.backups.backups import (
    audit_snapshot,
    database_backup,
    dump_tables,
    mirror_folder,
    mirror_with_revisions,
    restore_dumps,
    verify_backup,
)
from flockroll.schemas import STORED_TABLES, TABLES
from flockroll.sources.json_dumps import read_json_dump, write_json_dump
from flockroll.sources.mirror import build_mirror_plan
from flockroll.sources.revisions import RevisionHistory
from flockroll.sources.warehouse import Draft, Warehouse, read_table
from tests.builders import (
    NOON,
    collect_by_key,
    load_rows,
    read_published_rows,
    write_tables,
)
from tests.comparing import assert_same_rows, assert_rows


def test_dated_snapshots_are_atomic_and_match_source(
    spark, messy_dir, tables, output_dir, stop_at_version
):
    earlier = date(2026, 6, 1)
    later = date(2026, 7, 1)
    with stop_at_version(1):
        database_backup(spark, messy_dir, output_dir, earlier)
    assert not Warehouse(spark, f"{output_dir}/{earlier}").has("row_counts")

    database_backup(spark, messy_dir, output_dir, earlier)
    small_data_dir = tables(visits=[{"id": "only"}])
    for _ in range(2):
        counts = collect_by_key(
            database_backup(spark, small_data_dir, output_dir, later),
            "table_name",
            "row_count",
        )
    assert (counts["visits"], counts["members"], counts["Total"]) == (1, 0, 1)
    for name in ("visits", "members"):
        assert_same_rows(
            read_published_rows(spark, f"{output_dir}/{earlier}", name),
            load_rows(messy_dir, name),
        )


def test_plain_and_wrapped_dumps_round_trip(spark, messy_dir, tmp_path, output_dir):
    visits = read_table(spark, messy_dir, "visits")
    dump_dir = tmp_path / "dumps"
    write_json_dump(
        visits.filter("id < '8'"), f"{dump_dir}/visits/plain", rows_per_file=10
    )
    write_json_dump(
        visits.filter("id >= '8'"), f"{dump_dir}/visits/legacy", wrapped=True
    )
    write_json_dump(
        read_table(spark, messy_dir, "tasks").limit(0),
        f"{dump_dir}/tasks",
        wrapped=True,
    )
    (dump_dir / "visits" / "empty.json").write_text("[]")
    assert {
        type(json.loads(path.read_text())) for path in dump_dir.rglob("part-*")
    } == {list, dict}

    restore_dumps(spark, str(dump_dir), output_dir, ["visits", "tasks"])
    assert_same_rows(
        read_published_rows(spark, output_dir, "visits"), load_rows(messy_dir, "visits")
    )
    assert read_published_rows(spark, output_dir, "tasks") == []


def test_restore_matches_source_and_aborts_on_row_count_mismatch(
    spark, messy_dir, tmp_path, output_dir
):
    dump_tables(spark, messy_dir, f"{tmp_path}/dumps")
    restore_dumps(spark, f"{tmp_path}/dumps", output_dir)
    for name in STORED_TABLES:
        assert_same_rows(
            read_published_rows(spark, output_dir, name), load_rows(messy_dir, name)
        )

    (tmp_path / "dumps/tasks/stray.json").write_text('[{"id": "stray"}]')
    with pytest.raises(ValueError, match="expected number of rows.*tasks"):
        restore_dumps(spark, f"{tmp_path}/dumps", output_dir, ["tasks"])
    assert "stray" not in collect_by_key(read_table(spark, output_dir, "tasks"), "id")


def test_empty_dump_partitions_are_written_as_valid_json(spark, messy_dir, tmp_path):
    write_json_dump(
        read_table(spark, messy_dir, "callings").limit(8),
        f"{tmp_path}/few",
        rows_per_file=1,
    )
    documents = [json.loads(path.read_text()) for path in tmp_path.rglob("part-*")]
    assert (len(documents), sum(map(len, documents))) == (8, 8) and [] in documents


# Synthetic dumps that are intentionally malformed.
@pytest.mark.parametrize(
    ("content", "message"),
    [
        (None, "no dump"),
        ("", "zero bytes"),
        ('[{"id": "a"}, {"id": ', "dump.json"),
        ('[{"id": "a", "permission_level": "high"}]', "dump.json"),
        ('{"rows": []}', "no id"),
    ],
)
def test_missing_or_malformed_dump_raises_descriptive_error(
    spark, tmp_path, content, message
):
    if content is not None:
        (tmp_path / "dump.json").write_text(content)
    with pytest.raises(Exception, match=message):
        read_json_dump(spark, str(tmp_path / "dump.json"), TABLES["visits"]).collect()


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def test_mirror_copies_changes_continues_on_error_and_never_deletes(
    spark, tmp_path, output_dir
):
    files = {
        "same": b"1",
        "a/b/stale é.gz": b"2",
        "a/_empty": b"",
        ".hidden": b"3",
        "blocked/file": b"4",
    }
    ignored = dict.fromkeys(
        [".DS_Store", "a/.DS_Store", ".git/x", "a/node_modules/x"], b""
    )
    source = write_tree(tmp_path / "source", files | ignored)
    mirror = write_tree(
        tmp_path / "mirror",
        {"same": b"1", "a/b/stale é.gz": b"old", "retired": b"5", "blocked": b""},
    )
    original_stat = Path(mirror, "same").stat()

    log = collect_by_key(mirror_folder(spark, source, mirror, output_dir), "path")
    actions = dict(zip(files, ["skip", "updated", "created", "created", "failed"]))
    assert {path: (row["action"], row["md5"]) for path, row in log.items()} == {
        path: (actions[path], md5(content).hexdigest())
        for path, content in files.items()
    }
    assert log["blocked/file"]["error"]
    totals = {
        row["action"]: row["files"]
        for row in read_published_rows(spark, output_dir, "mirror_totals")
    }
    assert totals == {"skip": 1, "updated": 1, "created": 2, "failed": 1}
    mirrored = {
        str(path.relative_to(mirror)): path.read_bytes()
        for path in Path(mirror).rglob("*")
        if path.is_file()
    }
    copied = {
        path: content for path, content in files.items() if actions[path] != "failed"
    }
    assert mirrored == copied | {"retired": b"5", "blocked": b""}
    assert Path(mirror, "same").stat().st_mtime_ns == original_stat.st_mtime_ns

    rerun_actions = collect_by_key(
        mirror_folder(spark, source, mirror), "path", "action"
    )
    assert rerun_actions == dict.fromkeys(files, "skip") | {"blocked/file": "failed"}


def test_mirror_raises_on_missing_source_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        mirror_folder(spark, str(tmp_path / "nowhere"), str(tmp_path / "mirror"))


def test_mirror_updates_file_with_null_checksum(spark):
    source = spark.sql("SELECT 'a' AS path, 'x' AS md5")
    mirror = spark.sql("SELECT 'a' AS path, NULL AS md5")
    assert collect_by_key(build_mirror_plan(source, mirror), "path", "action") == {
        "a": "updated"
    }


def test_verify_backup_reports_all_difference_types_without_false_positives(
    spark, tmp_path, output_dir
):
    visits = [
        {
            "id": f"v{n}",
            "summary": "text",
            "attendee_ids": ["a", None],
            "created_at": NOON,
        }
        for n in range(40)
    ]
    changes = {
        "v3": {"visit_title": "text", "summary": None},
        "v4": {"attendee_ids": [None, "a"]},
        "v5": {"attendee_ids": ["a"]},
        "v6": {"created_at": NOON + timedelta(microseconds=1)},
        "v7": {"visit_type": ""},
    }
    backup_rows = [row | changes.get(row["id"], {}) for row in visits[:0:-1]] + [
        visits[1],
        {"id": "stranger"},
        {"id": None},
    ]
    households = [{"id": "h", "latitude": float("nan")}]
    source = write_tables(
        tmp_path / "source",
        visits=visits,
        households=households,
        bishop_notes=[{"id": "note"}],
    )
    snapshot = write_tables(
        tmp_path / "snapshot", visits=backup_rows, households=households
    )
    assert_rows(
        verify_backup(spark, source, snapshot, output_dir),
        "id problem changed_columns",
        *[
            ("v0", "missing", []),
            ("v1", "repeated", []),
            ("stranger", "extra", []),
            (None, "extra", []),
        ],
        *[
            ("note", "missing", []),
            *((key, "changed", sorted(values)) for key, values in changes.items()),
        ],
    )
    status = collect_by_key(
        read_table(spark, output_dir, "backup_status"), "table_name"
    )
    assert {name for name, row in status.items() if row["status"] != "intact"} == {
        "visits",
        "bishop_notes",
    }
    assert [status["visits"][diff_type] for diff_type in DIFFERENCE_TYPES] == [
        1,
        2,
        1,
        5,
    ] and len(status) == 11


def test_digest_comparison_returns_only_rows_in_mismatched_leaf(spark, monkeypatch):
    monkeypatch.setattr("flockroll.operators.digests.ROWS_PER_LEAF", 2)
    source = spark.range(100_000).selectExpr("string(id) AS id", "id % 7 AS value")
    copy = source.selectExpr("id", "IF(id = '4711', 7, value) AS value").repartition(3)
    assert [
        row.id
        for row in get_rows_in_mismatched_ranges(
            {"numbers": source}, {"numbers": copy}
        ).collect()
    ] == ["4711"] * 2
    assert get_rows_in_mismatched_ranges(
        {"numbers": source}, {"numbers": source.repartition(5)}
    ).isEmpty()


def test_backup_rejects_corrupt_copy_and_audit_detects_later_corruption(
    spark, tables, output_dir, monkeypatch
):
    data_dir = tables(visits=[{"id": "v", "summary": "right"}])
    snapshot = f"{output_dir}/2026-07-01"
    original_replace = Draft.replace

    def replace_with_corruption(draft: Draft, name: str, df, *args):
        return original_replace(draft, name, df.replace("right", "wrong"), *args)

    with monkeypatch.context() as patch, pytest.raises(
        ValueError, match="The copy differs.*visits"
    ):
        patch.setattr(Draft, "replace", replace_with_corruption)
        database_backup(spark, data_dir, output_dir)
    assert Warehouse(spark, snapshot).version == 0

    database_backup(spark, data_dir, output_dir)
    corrupted_visits = read_table(spark, snapshot, "visits").replace("right", "rot")
    Warehouse(spark, snapshot, snapshot).publish({"visits": corrupted_visits})
    assert_rows(
        audit_snapshot(spark, snapshot).filter("status = 'damaged'"),
        "table_name damaged_ranges",
        ("visits", 1),
    )


def test_mirror_preserves_revisions_across_interrupted_runs(
    spark, tmp_path, stop_at_version
):
    source = tmp_path / "source"
    mirror = tmp_path / "mirror"
    days = [date(2026, 6, day) for day in (1, 2, 3)]
    for folder, text in ((source, "first"), (mirror, "from before")):
        (folder / "unit").mkdir(parents=True)
        (folder / "unit" / "roster.txt").write_text(text)
    (source / "empty.txt").write_text("")
    run_mirror = partial(mirror_with_revisions, spark, str(source), str(mirror))
    run_mirror(days[0])
    original_mtime_ns = (mirror / "empty.txt").stat().st_mtime_ns

    (source / "unit" / "roster.txt").write_text("second")
    for after_commit in (False, True):
        with stop_at_version(
            RevisionHistory(spark, str(mirror)).tables.version + 1, after_commit
        ):
            run_mirror(days[1])
    (source / "unit" / "roster.txt").write_text("first")
    revisions = [
        (days[0], b"from before"),
        (days[0], b"first"),
        (days[1], b"second"),
        (days[2], b"first"),
    ]
    assert_rows(
        run_mirror(days[2]).filter("path = 'unit/roster.txt'"),
        "revision_no run_date md5 is_current",
        *(
            (number, day, md5(text).hexdigest(), number == 4)
            for number, (day, text) in enumerate(revisions, 1)
        ),
    )
    assert (mirror / "unit" / "roster.txt").read_text() == "first"
    assert (mirror / "empty.txt").stat().st_mtime_ns == original_mtime_ns

    history = RevisionHistory(spark, str(mirror))
    history.check_out(history.current(days[1]), str(tmp_path / "restored"))
    assert (tmp_path / "restored" / "unit" / "roster.txt").read_text() == "second"
