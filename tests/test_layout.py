"""Tables bucketed by their join key are joined without a shuffle and produce the same rows."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from flockroll.operators.exports import normalize_roster
from flockroll.operators.sizes import MAX_GROUP_ROWS_SETTING
from flockroll.operators.tables import update_rows
from flockroll.plans.roster.colocated import (
    colocated_roster_import,
    indexed_roster_diff,
    bucket_table_by_id,
)
from flockroll.plans.roster.previews import (
    diff_all_pulls,
    has_current_indexes,
    match_stored_members,
)
from flockroll.plans.sql import load_sql
from flockroll.sources.layout import BucketLayout
from flockroll.sources.warehouse import Warehouse
from tests.builders import create_df, collect_by_key
from tests.comparing import assert_matches_sql


@pytest.fixture(autouse=True)
def no_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_operators_above_bucketed_scans(df: DataFrame) -> list[list[str]]:
    """Return each bucketed scan's ancestor operators, nearest first, excluding Project, Filter and Sort."""
    parents, operator_paths = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        node = re.search(r"\w+", line)
        parents = [parent for parent in parents if parent.start() < node.start()]
        if "Bucketed: true" in line:
            operator_paths.append(
                [
                    parent[0]
                    for parent in reversed(parents)
                    if parent[0] not in ("Project", "Filter", "Sort")
                ]
            )
        parents.append(node)
    return operator_paths


def test_colocated_import_joins_and_writes_members_by_bucket(
    spark, messy_dir, output_dir, monkeypatch
):
    operator_paths = []
    original_write = BucketLayout.write

    def instrumented_write(layout: BucketLayout, df: DataFrame, path: str) -> None:
        operator_paths.extend(get_operators_above_bucketed_scans(df))
        original_write(layout, df, path)

    monkeypatch.setattr(BucketLayout, "write", instrumented_write)
    assert_matches_sql(
        colocated_roster_import(spark, messy_dir, output_dir, 8),
        load_sql("roster_import"),
        messy_dir,
    )
    retained_ops, overwritten_ops = operator_paths
    assert (
        retained_ops[0] == overwritten_ops[0] == "SortMergeJoin"
        and "Exchange" not in retained_ops
    )
    assert len(list(Path(output_dir).glob("00000002-*/members/part-*"))) <= 2 * 8
    assert spark.catalog.listTables() == []


def test_matching_avoids_index_shuffle_unless_names_are_skewed_or_index_is_stale(
    spark, messy_dir, output_dir, settings
):
    assert_matches_sql(
        indexed_roster_diff(spark, messy_dir, output_dir),
        load_sql("roster_diff"),
        messy_dir,
    )
    warehouse = Warehouse(spark, messy_dir, output_dir)
    diff_df = match_stored_members(
        warehouse, normalize_roster(warehouse.read("roster_exports"))
    )
    assert [
        operators[0] for operators in get_operators_above_bucketed_scans(diff_df)
    ] == ["SortMergeJoin"] * 2
    assert not any("members.parquet" in path for path in diff_df.inputFiles())

    settings({MAX_GROUP_ROWS_SETTING: "3"})
    assert_matches_sql(diff_all_pulls(warehouse), load_sql("roster_diff"), messy_dir)
    warehouse.publish({"households": warehouse.read("households")})
    assert not has_current_indexes(warehouse)


def test_bucketing_persists_across_empty_table_append_and_new_session(
    spark, tables, output_dir
):
    warehouse = Warehouse(spark, tables(), f"{output_dir}/the clerk's folder")
    bucket_table_by_id(warehouse, "members", 4)
    warehouse.publish(
        append={
            "members": create_df(
                spark, "members", [{"id": member_id} for member_id in "abcdef"]
            )
        }
    )
    updates_df = create_df(spark, "members", [{"id": "c", "notes": "edited"}]).select(
        "id", "notes"
    )
    warehouse.publish({"members": update_rows(warehouse.read("members"), updates_df)})

    members_df = Warehouse(spark.newSession(), warehouse.root).read("members")
    assert collect_by_key(members_df, "id", "notes") == dict.fromkeys("abdef") | {
        "c": "edited"
    }
    assert (
        "Exchange"
        not in get_operators_above_bucketed_scans(members_df.groupBy("id").count())[0]
    )
