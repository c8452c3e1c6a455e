"""Every job with a reference SQL query must return the same rows as that query."""

import re

import pytest

from flockroll.jobs import get_all_jobs
from flockroll.plans.sql import load_sql, statement_files
from tests.comparing import assert_matches_sql

JOBS = {name: job for name, job in get_all_jobs().items() if name in statement_files()}


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_messy_tables(spark, messy_dir, capsys, name):
    result_df = JOBS[name](spark, messy_dir)
    assert assert_matches_sql(result_df, load_sql(name), messy_dir) > 0
    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "name",
    [
        "roster_normalize",
        "roster_import",
        "clerk_report",
        "calling_workflow",
        "household_map",
        "nearby_pins",
    ],
)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert (
        assert_matches_sql(JOBS[name](spark, sample_dir), load_sql(name), sample_dir)
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "member_directory",
        "member_detail",
        "household_detail",
        "ministering_coverage",
        "task_inbox",
        "viewer_queue_rows",
        "calling_holders",
        "calling_occupancy",
        "contact_edits",
        "calling_workflow",
        "household_overlap",
        "household_renames",
        "nearby_pins",
    ],
)
def test_matches_sql_with_skewed_groups(
    spark, messy_dir, hot_groups, monkeypatch, name
):
    monkeypatch.setattr("flockroll.operators.merging.MAX_PAIRED_NAMESAKES", 1)
    monkeypatch.setattr("flockroll.operators.households.MAX_PAIRED_NAMESAKES", 1)
    assert_matches_sql(JOBS[name](spark, messy_dir), load_sql(name), messy_dir)


@pytest.mark.parametrize(
    "name", ["roster_normalize", "roster_churn", "roster_import", "field_edits"]
)
def test_matches_sql_with_large_table_plans(spark, messy_dir, monkeypatch, name):
    monkeypatch.setattr("flockroll.operators.sizes.ROW_GROUP_BYTES", 0)
    monkeypatch.setattr("flockroll.operators.sizes.MIN_BYTES_PER_ROW", 0)
    assert_matches_sql(JOBS[name](spark, messy_dir), load_sql(name), messy_dir)


@pytest.mark.parametrize(
    "name",
    ["roster_import", "roster_import_plan", "calling_workflow", "database_backup"],
)
def test_matches_sql_on_empty_tables(spark, tables, name):
    data_dir = tables()
    assert_matches_sql(JOBS[name](spark, data_dir), load_sql(name), data_dir)
