"""Test the weekly sync cycle on a small synthetic unit against a hand-written expected report."""

from datetime import date

import pytest

from flockroll.plans.roster.weekly import weekly_sync_cycle
from flockroll.sources.warehouse import read_table
from flockroll.vocabulary import MOVEOUT_FLAG
from tests.builders import (
    NOON,
    WEEK,
    collect_by_key,
    read_published_rows,
    make_pull,
    requests,
    collect_rows,
)


@pytest.fixture
def data_dir(tables) -> str:
    household_by_member = {"ann": "a", "twin": "a", "bob": "b", "cy": "c", "dee": "a"}
    member_defaults = {
        "lcr_status": "active",
        "lcr_last_seen_at": NOON - WEEK,
        "birth_date": date(1990, 1, 1),
    }
    export_rows = [("Ann", "A", None), ("Cy", "C", None), ("Eve", "E", "Usher")]
    unsynced = {"field_name": "city", "synced_to_lcr": False}
    return tables(
        members=[
            member_defaults
            | {"id": key, "full_name": key.title(), "household_id": household_id}
            for key, household_id in household_by_member.items()
        ],
        households=[
            {
                "id": key,
                "household_name": key.upper(),
                "activity_status": MOVEOUT_FLAG if key == "c" else "Active",
            }
            for key in "abc"
        ],
        roster_exports=make_pull(
            NOON,
            *(
                dict(zip(("full_name", "household_name", "callings"), row))
                for row in export_rows
            ),
        )
        * 2,
        member_contact_changes=[
            unsynced | {"id": "open", "member_id": "twin", "new_value": "Elsewhere"},
            unsynced | {"id": "closed", "member_id": "cy"},
        ],
        calling_assignments=[{"id": "k", "status": "Accepted", "member_id": "twin"}],
        visits=[{"id": "v", "attendee_ids": ["bob", "twin", "bob", "ann"]}],
        ministering_assignments=[
            {
                "id": key,
                "minister_member_id": minister_id,
                "household_id": household_id,
                "assignment_type": "sisters",
            }
            for key, minister_id, household_id in [
                ("1", "twin", "b"),
                ("2", "ann", "b"),
                ("3", "twin", "c"),
            ]
        ],
        app_requests=requests(
            "merge_member", "members", {"target_id": "twin", "new_value": "ann"}
        )
        * 2,
    )


def test_weekly_cycle_reports_new_items_after_two_restarts(
    spark, data_dir, output_dir, stop_at_version
):
    for version in (2, 4):
        with stop_at_version(version, after_commit=True):
            weekly_sync_cycle(spark, data_dir, output_dir)
    report_df = weekly_sync_cycle(spark, data_dir, output_dir)
    assert sorted(tuple(row.values()) for row in collect_rows(report_df)) == [
        (1, "contact_updates", "open", "Ann", 1, False),
        (1, "flagged_households", "b", "B", 1, True),
        (1, "missing_members", "dee", "Dee", 1, True),
        (1, "sustainings", "k", "Ann", 1, False),
        (1, "upstream_only", f"{int(NOON.timestamp())}000000:3:Usher", "Eve", 1, True),
    ]
    [null_counts] = read_published_rows(spark, output_dir, "weekly_null_birth_dates")
    assert null_counts == {"unit_id": 1, "nulls_before": 0, "nulls_after": 3}
    assert [
        row["full_name"]
        for row in read_published_rows(spark, output_dir, "weekly_new_arrivals")
    ] == ["Eve"]
    assert collect_by_key(
        read_table(spark, output_dir, "visits"), "id", "attendee_ids"
    ) == {"v": ["bob", "ann", "bob"]}
    assignments_df = read_table(spark, output_dir, "ministering_assignments")
    assert collect_by_key(assignments_df, "id", "minister_member_id") == {
        "2": "ann",
        "3": "ann",
    }
