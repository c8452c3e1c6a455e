"""A job must rewrite only the buckets that it changes, and produce the same rows as a full rewrite."""

import pytest

from flockroll.plans.callings.workflow import calling_workflow
from flockroll.plans.edits.updates import contact_edits, field_edits
from flockroll.plans.quality.repairs import merge_duplicate_members
from flockroll.plans.roster.importer import IMPORTED_TABLES
from flockroll.plans.roster.imports import roster_backfill, roster_import
from flockroll.plans.sql import load_sql
from flockroll.schemas import STORED_TABLES
from flockroll.sources.warehouse import (
    BUCKET_BYTES_SETTING,
    Warehouse,
    to_bucketed_part,
)
from flockroll.streaming.contact_values import stream_contact_edits
from flockroll.streaming.presence import stream_presence
from flockroll.streaming.visit_recency import stream_visit_recency
from tests.builders import (
    NOON,
    WEEK,
    append_table_file,
    create_df,
    make_pull,
    requests,
    collect_rows,
)
from tests.comparing import assert_matches_sql, assert_same_rows

UNITS = range(1, 25)
BUCKETS = 4


def make_row_per_unit(**values) -> list[dict]:
    return [{"id": str(unit), "unit_id": unit} | values for unit in UNITS]


def make_contact_edit(unit: int, request_id: int) -> list[dict]:
    edit = {
        "unit_id": unit,
        "target_id": str(unit),
        "field_name": "city",
        "new_value": f"Town {request_id}",
    }
    return requests("edit_contact", "members", edit, first_id=request_id)


@pytest.fixture
def data_dir(tables, settings, monkeypatch) -> str:
    settings({BUCKET_BYTES_SETTING: "1"})
    monkeypatch.setattr("flockroll.sources.warehouse.MAX_BUCKETS", BUCKETS)
    return tables(
        members=make_row_per_unit(full_name="Pat"),
        households=make_row_per_unit(household_name="Pat"),
        member_contact_changes=make_row_per_unit(),
        visits=[row | {"household_id": row["id"]} for row in make_row_per_unit()],
        roster_exports=[
            row
            for unit in UNITS
            for row in make_pull(NOON, {"full_name": "Pat"}, unit_id=unit)
        ],
        app_requests=[row for unit in UNITS for row in make_contact_edit(unit, unit)],
    )


def count_rewritten_buckets(before: Warehouse, table: str) -> int:
    """Count the table's buckets whose paths changed between an earlier version and the latest one."""
    assert len(before.paths(table)) == BUCKETS
    return len(
        set(before.paths(table))
        - set(Warehouse(before.spark, before.root).paths(table))
    )


def test_importing_one_unit_rewrites_one_bucket(spark, data_dir, output_dir):
    roster_import(spark, data_dir, output_dir)
    before = Warehouse(spark, data_dir, output_dir)
    append_table_file(
        data_dir,
        "roster_exports",
        make_pull(NOON + WEEK, {"full_name": "Lee"}, unit_id=7),
    )
    result = roster_import(spark, data_dir, output_dir)
    assert [count_rewritten_buckets(before, table) for table in IMPORTED_TABLES] == [
        1,
        1,
        1,
    ]
    assert_same_rows(
        collect_rows(result), collect_rows(roster_backfill(spark, data_dir))
    )


@pytest.mark.parametrize(
    "stream, source, news, tables_kept",
    [
        (
            stream_presence,
            "roster_exports",
            make_pull(NOON + WEEK, {"full_name": "Lee"}, unit_id=7),
            ["presence_state"],
        ),
        (
            stream_contact_edits,
            "app_requests",
            make_contact_edit(7, 99),
            ["current_contacts"],
        ),
        (
            stream_visit_recency,
            "visits",
            [{"id": "new", "household_id": "7"}],
            ["visit_totals", "visit_recency"],
        ),
    ],
)
def test_small_batch_rewrites_one_bucket(
    spark, data_dir, output_dir, stream, source, news, tables_kept
):
    if stream is stream_presence:
        stream(spark, data_dir, output_dir)
    append_table_file(data_dir, source, news)
    assert_matches_sql(
        stream(spark, data_dir, output_dir, files_per_batch=1),
        load_sql(stream.__name__),
        data_dir,
    )
    for table in tables_kept:
        versions = sorted(
            path.split("/")[-3][:8]
            for path in Warehouse(spark, output_dir).paths(table)
        )
        assert versions == ["00000001"] * (BUCKETS - 1) + ["00000002"]


def test_merge_updates_cross_unit_references_and_skips_unaffected_buckets(
    spark, data_dir, output_dir
):
    append_table_file(
        data_dir, "members", [{"id": "twin", "unit_id": 1, "full_name": "Pat"}]
    )
    append_table_file(
        data_dir,
        "visits",
        [
            {"id": f"to {unit}", "unit_id": unit, "attendee_ids": ["twin"]}
            for unit in UNITS
        ],
    )
    merge_requests = requests(
        "merge_member", "members", {"target_id": "twin", "new_value": "1"}, first_id=99
    )
    append_table_file(data_dir, "app_requests", merge_requests)
    before = Warehouse(spark, data_dir, output_dir)
    table_names = ["members", "visits", "member_contact_changes"]
    before.publish({name: to_bucketed_part(before.read(name)) for name in table_names})
    merge_duplicate_members(spark, data_dir, output_dir)
    assert [count_rewritten_buckets(before, name) for name in table_names] == [
        1,
        BUCKETS,
        0,
    ]
    assert Warehouse(spark, output_dir).read("visits").filter(
        "attendee_ids = array('1')"
    ).count() == len(UNITS)


def test_appended_rows_are_compacted_into_buckets_within_folder_limit(
    spark, data_dir, output_dir, monkeypatch
):
    monkeypatch.setattr("flockroll.sources.warehouse.MAX_FOLDERS_PER_BUCKET", 2)
    warehouse = Warehouse(spark, data_dir, output_dir)
    affected_units_df = create_df(spark, "tasks", [{"unit_id": 7}])
    for batch_id in range(4):
        warehouse.publish(
            append={
                "tasks": create_df(
                    spark, "tasks", make_row_per_unit(task_title=str(batch_id))
                )
            }
        )
        warehouse.publish({"tasks": warehouse.part("tasks", affected_units_df)})
        assert len(warehouse.paths("tasks")) <= 2 * BUCKETS
    assert (
        warehouse.read("tasks").count()
        == warehouse.read("tasks").distinct().count()
        == 4 * len(UNITS)
    )


@pytest.mark.parametrize(
    "job", [field_edits, contact_edits, calling_workflow, merge_duplicate_members]
)
def test_job_without_accepted_requests_rewrites_no_stored_table(
    spark, tables, output_dir, job
):
    invalid_requests = requests(
        "", "members", {"request_type": "edit_field"}, {"request_type": "edit_contact"}
    )
    job(
        spark,
        tables(
            members=make_row_per_unit(full_name="Pat"), app_requests=invalid_requests
        ),
        output_dir,
    ).collect()
    warehouse = Warehouse(spark, output_dir)
    assert warehouse.version == 1 and not any(map(warehouse.written_in, STORED_TABLES))
