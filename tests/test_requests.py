"""Test the tables that request jobs write, in addition to their return values. All people are synthetic."""

import json

import pytest

from flockroll.operators.inboxes import filter_queue_for_viewer
from flockroll.operators.policies import apply_row_policy
from flockroll.plans.access.administration import role_extracts, user_deletion
from flockroll.plans.callings.workflow import calling_archive, calling_workflow
from flockroll.plans.edits.inserts import (
    add_friends,
    add_tasks_and_callings,
    confidential_notes,
    follow_up_tasks,
    log_visits,
    promote_friends,
)
from flockroll.plans.edits.updates import contact_edits, field_edits, row_removals
from flockroll.plans.quality.repairs import merge_duplicate_members
from flockroll.sources.warehouse import Warehouse, read_table
from tests.builders import (
    NOON,
    WEEK,
    append_table_file,
    create_df,
    collect_by_key,
    read_published_rows,
    requests,
)

USERS = [
    {"id": "bishop", "role": "bishop"},
    {"id": "clerk", "role": "ward_clerk"},
    {"id": "guest"},
]
PAT = {
    "id": "pat",
    "full_name": "Test, Pat",
    "household_id": "home",
    "lcr_status": "active",
    "city": "Old",
}
HOME = {"id": "home", "household_name": "Test", "activity_status": "Active"}


@pytest.fixture
def stored(spark, output_dir):
    """Return a function that reads a published table into a dict, keyed by id by default."""
    return lambda table, value=None, key="id": collect_by_key(
        read_table(spark, output_dir, table), key, value
    )


def test_status_transitions_apply_exactly_once_across_restarts_and_reruns(
    spark, tables, output_dir, stored, stop_at_version
):
    def make_move_requests(
        *transitions: tuple[str, str], first_id: int = 1
    ) -> list[dict]:
        details = (
            {"target_id": target_id, "new_value": status}
            for target_id, status in transitions
        )
        return requests(
            "move_calling", "calling_assignments", *details, first_id=first_id
        )

    first_batch = make_move_requests(
        ("a", "Extended"), ("a", "Approved"), ("nobody", "Approved")
    )
    data_dir = tables(
        calling_assignments=[{"id": "a", "status": "Proposed"}],
        app_requests=first_batch,
    )
    with stop_at_version(1):
        calling_workflow(spark, data_dir, output_dir)
    calling_workflow(spark, data_dir, output_dir)
    append_table_file(
        data_dir,
        "app_requests",
        first_batch + make_move_requests(("a", "Accepted"), first_id=4),
    )
    calling_workflow(spark, data_dir, output_dir)
    assert stored("calling_assignments", "status") == {"a": "Approved"}
    assert stored("rejected_requests", "reason", "request_id") == {
        1: "illegal_move",
        3: "no_target",
        4: "illegal_move",
    }


def test_contact_edits_update_members_and_friends_but_log_only_members(
    spark, tables, output_dir, stored
):
    edits = [("pat", "New"), ("pat", None), ("pal", "Elsewhere")]
    details = (
        {"target_id": target_id, "field_name": "city", "new_value": value}
        for target_id, value in edits
    )
    data_dir = tables(
        members=[PAT, {"id": "pal", "full_name": "Pal", "is_non_member": True}],
        member_contact_changes=[{"id": "earlier"}],
        app_requests=requests("edit_contact", "members", *details),
    )
    assert [contact_edits(spark, data_dir, output_dir).count() for _ in range(2)] == [
        2,
        0,
    ]
    assert stored("members", "city") == {"pat": None, "pal": "Elsewhere"}
    assert len(stored("member_contact_changes")) == 3


def test_field_edits_set_sync_audit_columns_and_do_not_cascade(
    spark, tables, output_dir, stored
):
    status_edit = {
        "target_id": "home",
        "field_name": "activity_status",
        "new_value": "Moved Out",
    }
    sync_edit = {
        "target_table": "member_contact_changes",
        "target_id": "c",
        "field_name": "synced_to_lcr",
    }
    edits = requests(
        "edit_field",
        "households",
        status_edit,
        sync_edit | {"new_value": "true", "actor_id": "clerk"},
    )
    changes = [{"id": "c", "synced_to_lcr": False}]
    data_dir = tables(
        members=[PAT],
        households=[HOME],
        member_contact_changes=changes,
        app_requests=edits,
    )
    field_edits(spark, data_dir, output_dir)
    assert stored("households", "activity_status") == {"home": "Moved Out"}
    assert stored("members", "lcr_status") == {"pat": "active"}
    change = stored("member_contact_changes")["c"]
    assert change["synced_to_lcr"] and (change["synced_by"], change["synced_at"]) == (
        "clerk",
        edits[1]["requested_at"],
    )


def test_added_friend_can_be_promoted_by_later_job(spark, tables, output_dir, stored):
    payload = json.dumps(
        {"full_name": "Pal, Kim", "gender": "F", "address": "2 Oak St"}
    )
    add_requests = requests(
        "add_friend", "members", {"actor_id": "clerk", "payload": payload}
    )
    data_dir = tables(app_users=USERS, households=[HOME], app_requests=add_requests)
    add_friends(spark, data_dir, output_dir)
    [friend] = read_published_rows(spark, output_dir, "members")
    assert (friend["is_non_member"], friend["lcr_status"], friend["gender"]) == (
        True,
        None,
        "F",
    )

    promote_requests = requests(
        "promote_friend",
        "households",
        {"actor_id": "clerk", "target_id": friend["id"]},
        first_id=2,
    )
    append_table_file(data_dir, "app_requests", promote_requests)
    promote_friends(spark, data_dir, output_dir)
    households = stored("households")
    household = households[stored("members", "household_id")[friend["id"]]]
    assert (len(households), household["household_name"], household["address"]) == (
        2,
        "Pal, Kim",
        "2 Oak St",
    )


def test_visits_tasks_callings_and_notes_are_appended(
    spark, tables, output_dir, stored
):
    values = {
        "visit_type": "Email",
        "visit_date": "2026-06-01",
        "attendee_ids": ["pat", "nobody", "pat"],
    }
    record = {
        "actor_id": "bishop",
        "payload": json.dumps(values | {"task_title": "Call", "calling_name": "Usher"}),
    }
    records = [
        record | {"target_table": name} for name in ("visits", "tasks", "callings")
    ]
    note = record | {"verb": "insert", "target_id": "pat", "new_value": "x"}
    add_requests = requests("add_record", "", *records) + requests(
        "add_note", "bishop_notes", note, first_id=9
    )
    data_dir = tables(
        app_users=USERS, members=[PAT], tasks=[{"id": "old"}], app_requests=add_requests
    )
    for job in (log_visits, add_tasks_and_callings, confidential_notes):
        job(spark, data_dir, output_dir)
    assert list(stored("visits", "attendee_ids").values()) == [["pat"]]
    assert stored("tasks", "priority", "task_title") == {None: None, "Call": "Medium"}
    assert stored("callings", "is_active", "calling_name") == {"Usher": True}
    assert (
        stored("bishop_notes", "note", "member_id"),
        stored("leadership_notes"),
    ) == ({"pat": "x"}, {})


def test_follow_up_tasks_are_created_once(spark, tables, output_dir):
    data_dir = tables(visits=[{"id": "v", "follow_up_required": True}])
    assert [follow_up_tasks(spark, data_dir, output_dir).count() for _ in range(2)] == [
        1,
        0,
    ]


def test_user_deletion_calling_archive_and_row_removal_are_persisted(
    spark, tables, output_dir, stored
):
    assignments = [
        {"id": row_id, "status": "Declined", "released_by": "clerk"}
        for row_id in ("kept", "removed")
    ]
    bishop_actor = {"actor_id": "bishop"}
    table = "calling_assignments"
    request_rows = [
        *requests("delete_user", "profiles", bishop_actor | {"target_id": "clerk"}),
        *requests(
            "archive_calling",
            table,
            bishop_actor | {"target_id": "kept", "new_value": "archive"},
            first_id=2,
        ),
        *requests(
            "remove_row",
            table,
            bishop_actor | {"target_id": "removed", "verb": "delete"},
            first_id=3,
        ),
    ]
    data_dir = tables(
        app_users=USERS, calling_assignments=assignments, app_requests=request_rows
    )
    for job in (user_deletion, calling_archive, row_removals):
        job(spark, data_dir, output_dir)
    [archived] = read_published_rows(spark, output_dir, table)
    assert (archived["id"], archived["released_by"], archived["archived_by"]) == (
        "kept",
        None,
        "bishop",
    )
    assert set(stored("app_users")) == {"bishop", "guest"}


def test_chained_merges_reassign_history_to_surviving_record(
    spark, tables, output_dir, stored
):
    last_seen = {"a": NOON, "b": None, "c": NOON - WEEK, "x": None, "y": None}
    merges = (
        {"target_id": duplicate_id, "new_value": survivor_id}
        for duplicate_id, survivor_id in ("ab", "bc", "xy", "yx", "cc")
    )
    data_dir = tables(
        members=[
            {"id": m, "full_name": m.upper(), "lcr_last_seen_at": ts, "lcr_status": m}
            for m, ts in last_seen.items()
        ],
        visits=[{"id": "v", "member_id": "a", "attendee_ids": ["x", "b", None]}],
        calling_assignments=[
            {"id": "k", "status": "Active", "releasing_member_id": "b"}
        ],
        ministering_assignments=[{"id": "m", "minister_member_id": "a"}],
        app_requests=requests("merge_member", "members", *merges),
    )
    merge_duplicate_members(spark, data_dir, output_dir)
    members = stored("members")
    visit = stored("visits")["v"]
    assert set(members) == {"c", "x", "y"}
    assert [
        members["c"][name]
        for name in ("original_full_name", "lcr_last_seen_at", "lcr_status")
    ] == ["A", NOON, "c"]
    assert (visit["member_id"], visit["attendee_ids"]) == ("c", ["x", "c", None])
    assert stored("calling_assignments", "releasing_member_id") == {"k": "c"}
    assert stored("ministering_assignments", "minister_member_id") == {"m": "c"}
    assert stored("rejected_requests", "reason", "request_id") == {
        3: "loop",
        4: "loop",
        5: "bad_value",
    }


def test_extract_partitions_exclude_unauthorized_rows(spark, tables, output_dir):
    visits = [
        {"id": name, "sensitivity": name, "permission_level": 5}
        for name in ("bishop_only", "bishopric")
    ]
    role_extracts(spark, tables(visits=visits), output_dir)
    [table_path] = Warehouse(spark, output_dir).paths("visits_by_rank")
    assert set(
        collect_by_key(spark.read.parquet(f"{table_path}/viewer_rank=1"), "id")
    ) == {"bishop_only", "bishopric"}
    assert set(
        collect_by_key(spark.read.parquet(f"{table_path}/viewer_rank=3"), "id")
    ) == {"bishopric"}


@pytest.mark.parametrize(
    ("table", "verb", "user", "expected"),
    [
        ("members", "select", "guest", {"bishop", "clerk", "guest"}),
        ("members", "select", "stranger", set()),
        ("members", "delete", "bishop", set()),
        ("ministering_assignments", "select", "guest", set()),
        ("profiles", "update", "clerk", {"clerk"}),
        ("bishop_notes", "select", "clerk", set()),
        ("bishop_notes", "select", "other", {"other"}),
        ("callings", "update", "guest", set()),
        ("callings", "update", "clerk", {"bishop", "clerk", "guest", "other"}),
    ],
)
def test_row_policies_for_one_user(spark, table, verb, user, expected):
    users_df = create_df(
        spark, "app_users", [*USERS, {"id": "other", "unit_id": 2, "role": "bishop"}]
    )
    df = (
        users_df.select("id")
        if table == "callings"
        else users_df.select("id", "unit_id")
    )
    assert (
        set(collect_by_key(apply_row_policy(df, table, verb, users_df, user), "id"))
        == expected
    )


@pytest.mark.parametrize(
    ("role", "org", "shown"),
    [
        ("org_president", "Primary", 1),
        ("org_president", None, 2),
        ("bishop", "Primary", 2),
    ],
)
def test_presidents_do_not_see_their_own_replacement(spark, role, org, shown):
    names = ("Primary President", "Primary Teacher")
    queue_df = create_df(
        spark,
        "callings",
        [{"calling_name": name, "organization": "Primary"} for name in names],
    )
    assert filter_queue_for_viewer(queue_df, role, org).count() == shown
