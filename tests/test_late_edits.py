"""Test late-arriving edits, delivered after newer ones were applied. All people and addresses are synthetic."""

from random import Random

from flockroll.plans.edits.backlog import MEMBER_EDIT_TYPES, apply_all_requests
from flockroll.plans.edits.updates import contact_edits, field_edit_backfill
from flockroll.plans.maps.addresses import household_address_edits
from flockroll.sources.warehouse import Warehouse
from tests.builders import (
    NOON,
    WEEK,
    append_table_file,
    listed,
    read_published_rows,
    requests,
)
from tests.comparing import assert_same_rows, assert_rows
from tests.test_request_order import (
    GAZETTEER,
    HOME,
    apply_requests_sequentially,
    generate_requests,
)

EDITED_FIELDS = (
    "id",
    "address",
    "zip",
    "individual_phone",
    "preferred_name",
    "updated_at",
)


def select_edited_fields(members: list[dict]) -> list[dict]:
    return [{name: row[name] for name in EDITED_FIELDS} for row in members]


def test_values_match_event_time_replay_regardless_of_arrival_order(
    spark, tables, output_dir
):
    rng = Random(2)
    edit_requests = [
        row
        for row in generate_requests(rng, 240)
        if row["request_type"] in MEMBER_EDIT_TYPES
    ]
    rng.shuffle(edit_requests)
    data_dir = tables(
        members=[
            HOME | {"id": f"m{n}", "full_name": f"Test, {n}", "is_non_member": n > 3}
            for n in range(24)
        ],
        app_users=[{"id": f"u{n}", "role": "ward_clerk"} for n in range(9)],
        gazetteer=GAZETTEER,
    )
    for batch in (edit_requests[::2], edit_requests[1::2]):
        append_table_file(
            data_dir,
            "app_requests",
            [row for row in batch if row["request_type"] == "edit_contact"],
        )
        append_table_file(
            data_dir,
            "form_requests",
            [row for row in batch if row["request_type"] == "edit_friend"],
        )
        summary_df = apply_all_requests(spark, data_dir, output_dir)

    assert_rows(
        summary_df.filter("outcome = 'superseded'"),
        "request_type",
        ["edit_contact"],
        ["edit_friend"],
    )
    expected = apply_requests_sequentially(data_dir, edit_requests)["members"]
    assert_same_rows(
        select_edited_fields(read_published_rows(spark, output_dir, "members")),
        select_edited_fields(expected),
    )


def test_superseded_contact_edit_is_not_logged_or_used_as_old_value(
    spark, tables, output_dir
):
    city_edits = (
        {"target_id": "pat", "field_name": "city", "new_value": city}
        for city in ("One", "Two", "Three")
    )
    first, second, third = requests("edit_contact", "members", *city_edits)
    data_dir = tables(
        members=[{"id": "pat", "full_name": "Test, Pat"}], app_requests=[second]
    )
    contact_edits(spark, data_dir, output_dir)
    append_table_file(data_dir, "app_requests", [first, third])
    assert_rows(
        contact_edits(spark, data_dir, output_dir),
        "request_id old_value new_value",
        (3, "Two", "Three"),
    )


def test_late_address_edit_updates_coordinates_and_keeps_latest_timestamp(
    spark, tables, output_dir
):
    address_edits = listed(
        "field_name new_value",
        ("zip", "01231"),
        ("address", "2 Elm Ave"),
        ("address", "0 Elm Ave"),
    )
    *late_edits, newest_edit = requests(
        "edit_field",
        "households",
        *(edit | {"target_id": "h"} for edit in address_edits),
    )
    data_dir = tables(
        households=[HOME | {"id": "h"}], gazetteer=GAZETTEER, app_requests=[newest_edit]
    )
    household_address_edits(spark, data_dir, output_dir)
    append_table_file(data_dir, "app_requests", late_edits)
    result_df = household_address_edits(spark, data_dir, output_dir)
    assert_rows(
        result_df,
        "address zip latitude updated_at",
        ("0 Elm Ave", "01231", 4.0, newest_edit["requested_at"]),
    )


def test_backfill_resumes_and_rejected_edit_does_not_supersede_others(
    spark, tables, output_dir, stop_at_version
):
    status_edits = listed(
        "target_id field_name new_value received_at",
        ("a", "status", "In Progress", NOON + WEEK),
        ("a", "status", "Completed", NOON),
        ("b", "status", "Abandoned", NOON + WEEK),
        ("b", "status", "No such status", NOON),
    )
    data_dir = tables(
        tasks=listed("id", ["a"], ["b"]),
        app_requests=requests("edit_field", "tasks", *status_edits),
    )
    with stop_at_version(2):
        field_edit_backfill(spark, data_dir, output_dir)
    outcomes = "superseded applied applied bad_value".split()
    assert_rows(
        field_edit_backfill(spark, data_dir, output_dir),
        "request_id outcome",
        *enumerate(outcomes, 1),
    )
    warehouse = Warehouse(spark, output_dir)
    assert warehouse.version == 2
    assert_rows(
        warehouse.read("tasks"), "id status", ("a", "Completed"), ("b", "Abandoned")
    )
