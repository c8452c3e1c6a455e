"""Tests for callings, users and access control, using small synthetic inputs and hand-written expected rows."""

from datetime import date

import pytest

from flockroll.plans.access import administration, inboxes
from flockroll.plans.callings import lists, workflow
from tests.builders import NOON, WEEK, listed, requests, write_tables
from tests.comparing import assert_rows

DAY, EARLIER = NOON.date(), date(2026, 5, 1)
UUID = "0A1B2C3D-0000-4000-8000-00000000ABCD"
MEMBERS = [
    *listed("id full_name household_id", ("ann", "Ann", "a"), ("bo", "Bo")),
    {"id": "far", "unit_id": 2},
]
USERS = listed(
    "id role org can_interview created_at full_name",
    ("bishop", "bishop", None, True, NOON, "B"),
    ("clerk", "ward_clerk", None, None, NOON, "C"),
    ("president", "org_president", "Primary", False, NOON + WEEK),
    ("guest", None, None, True),
)


def make_duplicated_requests(
    request_type: str, columns: str, *rows: tuple, table: str = "calling_assignments"
) -> list[dict]:
    """Build requests numbered from 1 in input order, repeating each to simulate duplicate delivery."""
    return requests(request_type, table, *listed(columns, *rows)) * 2


@pytest.fixture(scope="module")
def ward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("ward"),
        members=MEMBERS,
        app_users=[*USERS, {"id": "stranger", "unit_id": 2, "role": "bishopric"}],
        callings=listed(
            "id calling_name organization max_holders is_active",
            ("head", "Primary President", "Primary", 1, True),
            ("usher", "Usher", None, None, True),
            ("retired", "Retired", None, 3, False),
        ),
        calling_assignments=listed(
            "id status calling_id member_id interview_assigned_to interview_assigned_group archived_at",
            ("1", "Approved", None, None, "clerk"),
            ("2", "Approved", "usher", "bo", "bishop", "bishopric"),
            ("3", "Discussing", "head", None, "clerk"),
            ("4", "Approved", "usher", "bo", None, "bishopric", NOON),
            ("5", "Active", "head", "bo"),
            ("6", "Active", "head", "ann", None, None, NOON),
            ("7", "Active", "head", "ann"),
            ("8", "Active", "usher", "nobody"),
        ),
    )


def test_calling_queue(spark, ward):
    assert_rows(
        lists.calling_queue(spark, ward),
        "id seq calling_name member_name selection interviewer",
        ("3", 1, "Primary President", None, "clerk", None),
        ("2", 2, "Usher", "Bo", "bishopric", "Bishopric"),
        ("1", 3, None, None, "clerk", "C"),
    )


def test_viewer_queue_rows_and_calling_queue_by_viewer(spark, ward):
    full_queues = [
        (user, key, seq)
        for user in ("bishop", "clerk")
        for seq, key in enumerate("321", 1)
    ]
    viewer_queue = inboxes.viewer_queue_rows(spark, ward)
    assert_rows(
        viewer_queue,
        "user_id assignment_id seq",
        *full_queues,
        ("president", "2", 1),
        ("president", "1", 2),
    )
    assert_rows(
        inboxes.calling_queue_by_viewer(spark, ward),
        "user_id status visible_count hidden_count",
        *((user, "Approved", 2, 0) for user in ("bishop", "clerk", "president")),
        *((user, "Discussing", 1, 0) for user in ("bishop", "clerk")),
        ("president", "Discussing", 0, 1),
    )


def test_pending_interviews(spark, ward):
    interviews = inboxes.pending_interviews(spark, ward)
    assert_rows(
        interviews,
        "user_id assignment_id assigned_as",
        ("clerk", "1", "person"),
        ("bishop", "2", "person"),
    )


def test_calling_holders(spark, ward):
    holders = lists.calling_holders(spark, ward)
    assert_rows(
        holders,
        "unit_id calling_id holder_names vacancies",
        (1, "head", ["Ann", "Bo"], 0),
        (1, "usher", [], None),
    )


def test_admin_user_list(spark, ward):
    assert_rows(
        administration.admin_user_list(spark, ward),
        "viewer_id seq user_id role",
        ("bishop", 1, "guest", "none"),
        ("bishop", 2, "president", "org_president"),
        ("bishop", 3, "bishop", "bishop"),
        ("bishop", 4, "clerk", "ward_clerk"),
    )


def test_user_capabilities(spark, ward):
    grants = [
        (user, capability)
        for user in ("bishop", "clerk", "stranger")
        for capability in ("manage_friends", "see_map")
    ]
    assert_rows(
        administration.user_capabilities(spark, ward),
        "user_id capability",
        ("bishop", "interview"),
        *grants,
    )


def test_calling_timeline(spark, tables):
    rows = listed(
        "id status approved_date accepted_date",
        ("1", "Accepted", DAY, EARLIER),
        ("2", "Proposed"),
    )
    steps = lists.calling_timeline(spark, tables(calling_assignments=rows))
    assert_rows(
        steps,
        "assignment_id seq step days_since_previous",
        ("1", 1, "Approved", None),
        ("1", 2, "Accepted", -37),
    )


def test_calling_reverts(spark, tables):
    base_row = dict.fromkeys(
        ["approved_date", "extended_date", "accepted_date"], DAY
    ) | {"member_id": "bo", "notes": "x"}
    statuses = ["Approved", "Extended", "Accepted", "Declined", "Sustained"]
    request_rows = [(status, "Proposed") for status in statuses] + [
        ("Accepted", "Discussing"),
        ("Declined", "Discussing"),
    ]
    data_dir = tables(
        calling_assignments=[
            base_row | {"id": status, "status": status} for status in statuses
        ],
        app_requests=make_duplicated_requests(
            "revert_calling", "target_id new_value", *request_rows
        ),
    )
    assert_rows(
        workflow.calling_reverts(spark, data_dir),
        "id status member_id notes approved_date extended_date accepted_date applied",
        ("Approved", "Proposed", "bo", "x", None, DAY, DAY, 1),
        ("Extended", "Proposed", "bo", "x", None, None, DAY, 1),
        ("Accepted", "Discussing", None, "x", None, None, None, 2),
        ("Declined", "Discussing", None, "x", None, None, None, 1),
    )


def test_interviewer_assignment(spark, tables):
    request_rows = [
        ("1", "bishopric"),
        ("1", UUID),
        ("2", "bishopric"),
        ("3", None),
        ("4", "Bishopric"),
        ("4", UUID + "\n"),
    ]
    data_dir = tables(
        calling_assignments=[
            {"id": key, "status": "Approved", "interview_assigned_to": "old"}
            for key in "12345"
        ],
        app_requests=make_duplicated_requests(
            "set_interviewer", "target_id new_value", *request_rows
        ),
    )
    assert_rows(
        workflow.interviewer_assignment(spark, data_dir),
        "id interview_assigned_to interview_assigned_group selection invalid_requests",
        ("1", UUID.lower(), None, UUID.lower(), 0),
        ("2", None, "bishopric", "bishopric", 0),
        ("3", None, None, "", 0),
        ("4", "old", None, "old", 2),
    )


def test_propose_candidates(spark, tables):
    assignment_rows = (
        ("1", "Discussing", "Old", "Keen"),
        ("2", "Discussing", "Old", ""),
        ("3", "Proposed"),
    )
    request_rows = ("1", "far"), ("1", "ann"), ("1", "bo"), ("2", "bo"), ("3", "bo")
    data_dir = tables(
        members=MEMBERS,
        calling_assignments=listed("id status notes proposed_notes", *assignment_rows),
        app_requests=make_duplicated_requests(
            "propose_candidate", "target_id new_value", *request_rows
        ),
    )
    assert_rows(
        workflow.propose_candidates(spark, data_dir),
        "id request_id status member_id household_id notes",
        ("1", 2, "Proposed", "ann", "a", "Old\n\nFrom proposal (Jun 07 2026):\nKeen"),
        ("2", 4, "Proposed", "bo", None, "Old"),
    )


def test_set_apart_and_release(spark, tables):
    request_rows = (
        ("1", "release", "clerk"),
        ("1", "keep"),
        ("2", "release", "bishop"),
        ("3", "release"),
        ("4", "release"),
    )
    data_dir = tables(
        calling_assignments=listed(
            "id status calling_id member_id releasing_member_id",
            ("1", "Sustained", "head", "bo", "ann"),
            ("2", "Sustained", "head", "cy", "ann"),
            ("3", "Sustained", "head", "di", None),
            ("4", "Active", "head", "ann"),
            ("5", "Active", "usher", "ann"),
            ("6", "Active", "head", None),
        ),
        app_requests=make_duplicated_requests(
            "set_apart", "target_id new_value actor_id", *request_rows
        ),
    )
    assert_rows(
        workflow.set_apart_and_release(spark, data_dir),
        "id request_id status set_apart_date released_date released_by",
        ("1", 1, "Set Apart", DAY, None, None),
        ("2", 3, "Set Apart", DAY, None, None),
        ("3", 4, "Set Apart", DAY, None, None),
        ("4", 1, "Released", None, DAY, "clerk"),
    )


def test_open_replacements(spark, tables):
    request_rows = (
        ("1", ["ann", "ann", "far", None], "Soon"),
        ("1", ["far"]),
        ("2", ["ann"]),
        ("3", ["ann"]),
    )
    assignment_rows = ("1", "Active", "bo"), ("2", "Active"), ("3", "Released", "bo")
    data_dir = tables(
        members=MEMBERS,
        calling_assignments=listed("id status member_id", *assignment_rows),
        app_requests=make_duplicated_requests(
            "open_replacement", "target_id candidate_ids new_value", *request_rows
        ),
    )
    assert_rows(
        workflow.open_replacements(spark, data_dir),
        "request_id status member_id household_id releasing_member_name notes",
        (1, "Proposed", "ann", "a", "Bo", "Soon"),
        (2, "Discussing", None, None, "Bo", None),
    )


def test_role_upserts(spark, tables):
    role_requests = make_duplicated_requests(
        "set_role",
        "actor_id target_id new_value payload",
        ("bishop", "guest", "bishop", '{"full_name": "G"}'),
        ("bishop", "guest", "ward_council", '{"full_name": "cut'),
        ("guest", "president", "bishopric"),
        ("bishop", "clerk", "exec_sec"),
        ("bishop", "bishop", "bishop"),
        table="profiles",
    )
    assert_rows(
        administration.role_upserts(
            spark, tables(app_users=USERS, app_requests=role_requests)
        ),
        "id role full_name action",
        ("guest", "ward_council", "G", "inserted"),
        ("president", "org_president", None, "none"),
        ("clerk", "ward_clerk", "C", "none"),
        ("bishop", "bishop", "B", "updated"),
    )


def test_write_policy_audit_and_read_policy_counts(spark, tables):
    cases = {
        ("guest", "insert", "visits"): True,
        ("bishop", "update", "visits"): False,
        ("guest", "update", "calling_assignments"): False,
        ("president", "delete", "calling_assignments"): True,
        ("bishop", "delete", "members"): False,
        (None, "update", "members"): False,
        ("clerk", "update", "profiles", "clerk"): True,
        ("bishop", "update", "profiles", "clerk"): False,
        ("clerk", "insert", "bishop_notes"): False,
        ("bishop", "insert", "bishop_notes"): True,
        ("bishop", "insert", "bishop_notes", None, 2): False,
    }
    data_dir = tables(
        app_users=USERS,
        members=MEMBERS,
        ministering_assignments=[{"id": "link"}],
        app_requests=make_duplicated_requests(
            "add_note", "actor_id verb target_table target_id unit_id", *cases
        ),
    )
    assert_rows(
        administration.write_policy_audit(spark, data_dir),
        "request_id allowed",
        *enumerate(cases.values(), 1),
    )
    assert_rows(
        administration.read_policy_counts(spark, data_dir).filter(
            "visible_rows > 0 AND user_id != 'president'"
        ),
        "user_id table_name visible_rows",
        *((user, "members", 2) for user in ("bishop", "clerk", "guest")),
        *(
            (user, table, 1)
            for user in ("bishop", "clerk")
            for table in ("ministering_assignments", "profiles")
        ),
        ("bishop", "bishop_notes", 1),
    )


def test_occupancy_counts_distinct_holders_over_contiguous_intervals(spark, tables):
    day = {number: date(2026, 6, number) for number in range(1, 31)}
    assignments = listed(
        "id calling_id member_id status set_apart_date released_date",
        ("1", "other", "ann", "Released", day[1]),
        ("2", "clerk", "ann", "Released", day[3], day[10]),
        ("3", "clerk", "ann", "Released", day[5], day[12]),
        ("4", "clerk", "ben", "Released", day[12], day[20]),
        ("5", "clerk", "cy", "Active", day[18], day[19]),
        ("6", "clerk", "di", "Sustained", day[2]),
        ("7", "clerk", "ed", "Released", day[9], day[4]),
    )
    callings = listed(
        "id is_active max_holders",
        ("clerk", True, 1),
        ("organist", True),
        ("other", False),
    )
    assert_rows(
        lists.calling_occupancy(
            spark,
            tables(callings=callings, calling_assignments=assignments),
            as_of=day[30],
        ),
        "calling_id from_date to_date days holder_count state",
        ("clerk", day[1], day[2], 2, 0, "vacant"),
        ("clerk", day[3], day[17], 15, 1, "filled"),
        ("clerk", day[18], day[19], 2, 2, "overfull"),
        ("clerk", day[20], day[30], 11, 1, "filled"),
        ("organist", day[1], day[30], 30, 0, "vacant"),
    )
