"""Test reports, audits and maps on small synthetic datasets with hand-written expected rows."""

from datetime import timedelta
from math import radians

import pytest

from flockroll.plans.maps import household_map
from flockroll.plans.quality import audits
from flockroll.plans.reports import clerk, directory, outreach
from flockroll.vocabulary import MOVEOUT_FLAG, REPORT_DATE
from tests.builders import NOON, WEEK, listed, write_tables
from tests.comparing import assert_rows

DUE = REPORT_DATE - timedelta(91)
NOT_DUE = REPORT_DATE - timedelta(90)


@pytest.fixture(scope="module")
def ward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("ward"),
        households=listed(
            "id household_name activity_status",
            ("a", "A", "Active"),
            ("b", "B"),
            ("c", "C", MOVEOUT_FLAG),
            ("d", "D", ""),
        ),
        members=listed(
            "id full_name household_id lcr_status lcr_last_seen_at callings original_full_name is_non_member",
            ("ann", "Ann", "a", "active", NOON, " Usher,,Usher, Organist", "Annabel"),
            ("art", "art", "a", "unknown", NOON - WEEK),
            ("abe", "Ann", "a", "active", None, None, ""),
            ("bo", "Bo", "b", "less_active", NOON - timedelta(hours=1)),
            ("cy", "Cár", "c", "active"),
            ("di", "Di", "nowhere", "deceased"),
            ("pal", "Pal", "a", None, NOON + WEEK, "Usher", None, True),
        ),
        callings=listed("id calling_name organization", ("usher", "Usher ", "Primary")),
        calling_assignments=listed(
            "id status member_id calling_id released_date released_at archived_at",
            ("1", "Active", "ann", "usher"),
            ("2", "Active", "bo", "usher", None, None, NOON),
            ("3", "Released", "ann", "usher", None, NOON),
            ("4", "Released", "ann", "usher", DUE),
            ("5", "Accepted", None, None),
            ("6", "declined", "ann", "usher"),
        ),
        member_contact_changes=listed(
            "id member_id synced_to_lcr changed_at",
            ("1", "ann", False),
            ("2", "bo", False, NOON),
            ("3", "art", None),
            ("4", "pal", False),
        ),
        ministering_assignments=listed(
            "id minister_member_id household_id assignment_type",
            ("1", "di", "a", "sisters"),
            ("2", "bo", "a", "sisters"),
            ("3", "bo", "a", "sisters"),
            ("4", "cy", "a", "youth"),
            ("5", "nobody", "a", "brothers"),
        ),
        visits=listed(
            "id household_id visit_date member_id attendee_ids",
            ("1", "a", None, "ann", ["ann"]),
            ("2", "a", DUE, None, ["ann", "ann"]),
            *((visit_id, "a", DUE) for visit_id in "345"),
            ("6", "b", NOT_DUE, "bo"),
        ),
        tasks=listed(
            "id household_id member_id status due_date",
            ("1", "a", "ann", "In Progress"),
            ("2", "a", "ann", None, DUE),
        ),
    )


def test_member_directory(spark, ward):
    assert_rows(
        directory.member_directory(spark, ward),
        "seq id subtitle status_label is_friend",
        (1, "abe", None, "Active", False),
        (2, "ann", "Annabel", "Active", False),
        (3, "bo", None, "Less-Active", False),
        (4, "cy", None, "Active", False),
        (5, "di", None, "Deceased", False),
        (6, "pal", None, None, True),
        (7, "art", None, "Unknown", False),
    )


def test_member_search(spark, ward):
    assert_rows(
        directory.member_search(spark, ward),
        "search_id id",
        (1, "art"),
        (3, "ann"),
        (3, "bo"),
    )


def test_member_detail(spark, ward):
    assert_rows(
        directory.member_detail(spark, ward).filter("id IN ('ann', 'bo', 'di')"),
        "id household_name task_ids visit_ids current_assignment_ids past_assignment_ids update_pending",
        ("ann", "A", ["2", "1"], ["2", "1"], ["1", "6"], ["4", "3"], True),
        ("bo", "B", [], ["6"], [], [], True),
        ("di", None, [], [], [], [], False),
    )


def test_household_detail(spark, ward):
    assert_rows(
        directory.household_detail(spark, ward).filter("id IN ('a', 'd')"),
        "id member_ids friend_ids minister_ids task_ids visit_ids",
        (
            "a",
            ["abe", "ann", "art"],
            ["pal"],
            ["bo", "cy", "di"],
            ["2", "1"],
            ["2", "3", "4", "5", "1"],
        ),
        ("d", [], [], [], [], []),
    )


def test_ministering_coverage(spark, ward):
    assert_rows(
        outreach.ministering_coverage(spark, ward).filter("household_id = 'a'"),
        "assignment_type minister_names minister_count available_count",
        ("brothers", [], 0, 0),
        ("sisters", ["Bo", "Di"], 2, 1),
    )


def test_outreach_worklist(spark, ward):
    columns = "id last_visit_date people minister_count open_tasks seq"
    assert_rows(
        outreach.outreach_worklist(spark, ward), columns, ("a", DUE, 3, 3, 1, 1)
    )


def test_recent_visits(spark, ward):
    assert_rows(
        outreach.recent_visits(spark, ward),
        "owner_kind owner_id seq visit_id",
        *(("unit", "1", seq, visit_id) for seq, visit_id in enumerate("62345", 1)),
        *(("household", "a", seq, visit_id) for seq, visit_id in enumerate("234", 1)),
        ("household", "b", 1, "6"),
        ("member", "bo", 1, "6"),
    )


def test_missing_triage(spark, ward):
    columns = "seq id top_priority last_import"
    assert_rows(
        clerk.missing_triage(spark, ward),
        columns,
        (1, "art", True, NOON),
        (2, "abe", False, NOON),
    )


def test_pending_contact_changes(spark, ward):
    assert_rows(
        clerk.pending_contact_changes(spark, ward),
        "seq id full_name",
        (1, "2", "Bo"),
        (2, "1", "Ann"),
    )


def test_clerk_worklists(spark, ward):
    assert_rows(
        clerk.clerk_worklists(spark, ward),
        "section seq id member_name step_date",
        ("releases", 1, "4", "Ann", DUE),
        ("releases", 2, "3", "Ann", NOON.date()),
        ("sustainings", 1, "5", None, None),
    )


def test_calling_reconciliation(spark, ward):
    assert_rows(
        clerk.calling_reconciliation(spark, ward),
        "member_id calling_name found_in",
        ("ann", "Usher", "both"),
        ("ann", "Organist", "upstream_only"),
        ("bo", "Usher", "app_only"),
    )


def test_clerk_report(spark, ward):
    sections = {
        "flagged_households": ["c"],
        "missing_members": ["abe", "art"],
        "contact_updates": ["1", "2"],
        "sustainings": ["5"],
        "releases": ["3", "4"],
        "app_only": ["bo:Usher"],
        "upstream_only": ["ann:Organist"],
    }
    expected = (
        (section, *entry)
        for section, items in sections.items()
        for entry in enumerate(items, 1)
    )
    assert_rows(clerk.clerk_report(spark, ward), "section seq item", *expected)


def test_constraint_violations(spark, ward):
    assert_rows(
        audits.constraint_violations(spark, ward),
        "table_name row_id column_name rule bad_value",
        ("households", "d", "activity_status", "domain", ""),
        ("calling_assignments", "6", "status", "domain", "declined"),
        ("members", "di", "household_id", "reference", "nowhere"),
        ("ministering_assignments", "5", "minister_member_id", "reference", "nobody"),
    )


def test_household_member_counts(spark, ward):
    assert_rows(
        audits.household_member_counts(spark, ward),
        "id member_count friend_count people is_orphan",
        ("a", 3, 1, 4, False),
        ("b", 1, 0, 1, False),
        ("c", 1, 0, 1, False),
        ("d", 0, 0, 0, True),
    )


def test_status_distribution(spark, ward):
    counts = {
        "household": [("", 1), ("Active", 1), (MOVEOUT_FLAG, 1), (None, 1)],
        "member": [("active", 3), ("deceased", 1), ("less_active", 1), ("unknown", 1)],
    }
    ranked_rows = [
        (entity, seq, *entry)
        for entity in counts
        for seq, entry in enumerate(counts[entity], 1)
    ]
    expected = ((unit, *row) for unit in (1, None) for row in ranked_rows)
    assert_rows(
        audits.status_distribution(spark, ward),
        "unit_id entity seq status n",
        *expected,
    )


def test_display_name_sync(spark, tables):
    members = listed(
        "id full_name original_full_name preferred_name",
        ("nick", "Full", "Old", "Nick"),
        ("bare", "Full", "", ""),
        ("same", "Nick", "Old", "Nick"),
        ("old", "Full", "Old"),
    )
    assert_rows(
        audits.display_name_sync(spark, tables(members=members)),
        "id operation full_name original_full_name changed",
        ("nick", "insert", "Nick", "Old", True),
        ("nick", "update", "Nick", "Full", True),
        ("bare", "insert", "Full", "Full", True),
        ("bare", "update", "Full", "", False),
        *(
            ("same", operation, "Nick", "Old", False)
            for operation in ("insert", "update")
        ),
        *(("old", operation, "Old", "Old", True) for operation in ("insert", "update")),
    )


@pytest.fixture(scope="module")
def islands(tmp_path_factory) -> str:
    """Write pins on both sides of the antimeridian, one at (0, 0) that is not drawn, and a household without a pin."""
    address = {
        "address": "1 Made-Up Ave",
        "city": "Sampleton",
        "state": "ZZ",
        "zip": "00000",
    }
    households = listed(
        "id activity_status latitude longitude",
        ("east", "", 1.0, -180.0),
        ("north", "Not Active", 1.008, 180.0),
        ("too far", "Active", 1.01, 180.0),
        ("zero", None, 0.0, 0.0),
        ("unlocated", "Unknown", 1.0, None),
    )
    return write_tables(
        tmp_path_factory.mktemp("islands"),
        households=[
            row | address | {"household_name": row["id"]} for row in households
        ],
        members=[
            {
                "id": "pal",
                "unit_id": 2,
                "is_non_member": True,
                "latitude": 1.0,
                "longitude": 180.0,
            }
        ],
        gazetteer=[address | {"entry_id": 1, "latitude": 1.0085, "longitude": 180.0}],
    )


def metres_north(degrees: float) -> float:
    return 6_371_000 * radians(degrees)


def test_map_bounds(spark, islands):
    assert_rows(
        household_map.map_bounds(spark, islands).filter("unit_id = 1"),
        "view_name pin_count drawn_count south north west east",
        ("all", 4, 3, 1.0, 1.01, -180.0, 180.0),
        ("unknown", 2, 1, 1.0, 1.0, -180.0, -180.0),
        ("outreach", 1, 1, 1.008, 1.008, 180.0, 180.0),
    )


def test_map_grid_clusters(spark, islands):
    cells_df = household_map.map_grid_clusters(spark, islands).filter("zoom = 0")
    assert_rows(
        cells_df,
        "unit_id cell_x cell_y pin_count latitude",
        (1, 0, 3, 1, 1.0),
        (1, 6, 3, 2, 1.009),
        (2, 6, 3, 1, 1.0),
    )


def test_nearby_pins(spark, islands):
    assert_rows(
        household_map.nearby_pins(spark, islands),
        "friend_id household_id distance_m same_unit status",
        ("pal", "east", 0.0, False, "Unknown"),
        ("pal", "north", metres_north(0.008), False, "Not Active"),
    )


def test_stale_pin_repair(spark, islands):
    assert_rows(
        household_map.stale_pin_repair(spark, islands),
        "id latitude moved_m",
        ("east", 1.0085, metres_north(0.0085)),
        ("too far", 1.0085, metres_north(0.0015)),
        ("zero", 1.0085, None),
    )
