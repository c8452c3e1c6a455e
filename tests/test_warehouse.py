"""Tests for version publishing, scratch space, scan pruning and the CLI."""

import re
import subprocess
import sys
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import cloudpickle

from flockroll.__main__ import build_parser, main
from flockroll.operators import clustering
from flockroll.operators.directory import SearchCriteria
from flockroll.operators.exports import get_latest_records
from flockroll.plans.roster.exports import export_households
from flockroll.sources import mirror, workbooks
from flockroll.sources.scratch import (
    scratch_space,
    shared_folder,
    run_concurrently,
    stage,
)
from flockroll.sources.warehouse import Warehouse, read_table
from flockroll.streaming import silence
from tests.builders import NOON, WEEK, create_df, collect_by_key, make_pull


def test_commit_is_atomic_across_tables(spark, tables, output_dir):
    data_dir = tables(tasks=[{"id": "old"}], visits=[{"id": "old"}])
    warehouse = Warehouse(spark, data_dir, output_dir)
    draft = warehouse.draft()
    draft.write(
        {"tasks": create_df(spark, "tasks", [{"id": "new"}])},
        {"visits": create_df(spark, "visits", [{"id": "new"}])},
    )

    def read_ids() -> list[set]:
        return [
            set(collect_by_key(df, "id"))
            for df in Warehouse(spark, data_dir, output_dir).read_all("tasks", "visits")
        ]

    assert read_ids() == [{"old"}, {"old"}]
    warehouse.commit(draft)
    assert read_ids() == [{"new"}, {"old", "new"}]
    assert set(collect_by_key(read_table(spark, data_dir, "tasks"), "id")) == {"old"}


def test_conflicting_commit_is_rejected(spark, tables, output_dir):
    data_dir = tables()
    first_writer = Warehouse(spark, data_dir, output_dir)
    second_writer = Warehouse(spark, data_dir, output_dir)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


def test_appended_folders_are_compacted_without_data_loss(
    spark, tables, output_dir, monkeypatch
):
    monkeypatch.setattr("flockroll.sources.warehouse.MAX_FOLDERS_PER_TABLE", 2)
    warehouse = Warehouse(spark, tables(tasks=[{"id": "a"}]), output_dir)
    for task_id in "bcd":
        warehouse.publish(
            append={"tasks": create_df(spark, "tasks", [{"id": task_id}])}
        )
    assert len(warehouse.paths("tasks")) == 2
    assert set(collect_by_key(read_table(spark, output_dir, "tasks"), "id")) == set(
        "abcd"
    )


def test_scratch_space_cleans_up_only_its_own_tables(spark, tables):
    outer_df = stage(spark.range(2))
    with scratch_space(spark):
        inner_dfs = run_concurrently(spark, *[lambda: stage(spark.range(3))] * 2)
        published_df = Warehouse(spark, tables()).publish({"numbers": inner_dfs[0]})[
            "numbers"
        ]
        files = [
            Path(urlparse(file).path) for df in inner_dfs for file in df.inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert (outer_df.count(), published_df.count()) == (2, 3)


def test_scratch_tables_are_written_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_export_scan_prunes_unused_columns(spark, sample_dir, capsys):
    export_households(spark, sample_dir).explain("formatted")
    [read_schema] = re.findall("ReadSchema: (.*)", capsys.readouterr().out)
    assert "household_name" in read_schema and "birth_date" not in read_schema


def test_large_archive_scan_pushes_down_pull_ts_lower_bound(
    spark, messy_dir, hot_groups, capsys
):
    get_latest_records(read_table(spark, messy_dir, "roster_exports")).explain(
        "formatted"
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(pull_ts", capsys.readouterr().out
    )


def test_stale_unit_does_not_widen_scan_range(spark, tables, hot_groups, capsys):
    exports = make_pull(NOON - 99 * WEEK, {"full_name": "Old"}, unit_id=2) + make_pull(
        NOON, {"full_name": "New"}
    )
    latest_df = get_latest_records(
        read_table(spark, tables(roster_exports=exports), "roster_exports")
    )
    latest_df.explain("formatted")
    assert re.search(
        r"PushedFilters: .*Or\(And\(GreaterThanOrEqual\(pull_ts",
        capsys.readouterr().out,
    )
    assert set(collect_by_key(latest_df, "full_name")) == {"Old", "New"}


def test_executor_functions_deserialize_without_package_installed(tmp_path):
    executor_funcs = [
        workbooks._map_workbooks,
        workbooks._inline_batch_strings,
        mirror._copy_file,
        clustering._cluster_unit,
        clustering._find_tile_anchors,
    ]
    executor_funcs += [silence._preaggregate_spans, silence._update_unit_state]
    program = "import pickle, sys; sys.modules['flockroll'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", program],
        input=cloudpickle.dumps(executor_funcs),
        cwd=tmp_path,
        check=True,
    )


def test_cli_passes_typed_options_and_saves_result(spark, sample_dir, tmp_path):
    main(
        [
            "visits_report",
            sample_dir,
            "--start",
            "2026-06-01",
            "--end",
            "2026-06-30",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert {
        row.visit_date.month
        for row in spark.read.parquet(str(tmp_path / "out")).collect()
    } == {6}
    assert "roster_import" in build_parser().format_help()


def test_cli_parses_searches_and_defaults_as_of_to_today():
    parser = build_parser()
    today = datetime.now(UTC).date()
    options = parser.parse_args(
        ["household_search", "data", "--searches", '[{"contains": {"city": "ton"}}]']
    )
    assert options.searches == {1: SearchCriteria(contains={"city": "ton"})}
    assert (today - parser.parse_args(["task_inbox", "data"]).as_of).days in (0, 1)
