"""Test jobs that build on warehouse versions published by earlier jobs. All people and notes are synthetic."""

from collections import Counter
from operator import itemgetter

from flockroll.operators.policies import PRIVILEGED_REQUESTS
from flockroll.operators.requests import REQUEST_ORDER
from flockroll.plans.access.administration import write_policy_audit
from flockroll.plans.backups.backups import database_backup, dump_tables, restore_dumps
from flockroll.plans.edits.backlog import REQUEST_TYPES, apply_all_requests
from flockroll.plans.request_batch import APP_LOG, FORM_LOG
from flockroll.schemas import STORED_TABLES
from flockroll.sources.warehouse import Warehouse, read_table
from flockroll.vocabulary import REPORT_DATE
from tests.builders import (
    collect_by_key,
    load_rows,
    read_published_rows,
    requests,
    collect_rows,
)


def test_processes_each_request_exactly_once_after_interrupted_run(
    spark, messy_dir, output_dir, stop_at_version
):
    with stop_at_version(8):
        apply_all_requests(spark, messy_dir, output_dir)
    summary = collect_rows(apply_all_requests(spark, messy_dir, output_dir))

    requests_by_key = {
        (log, row["request_id"]): row
        for log in (APP_LOG, FORM_LOG)
        for row in load_rows(messy_dir, log)
    }
    log_entries = read_published_rows(spark, output_dir, "request_log")
    outcomes = {
        (row["source"], row["request_id"]): row["outcome"] for row in log_entries
    }
    assert len(outcomes) == len(log_entries)
    assert set(outcomes) == {
        key
        for key, row in requests_by_key.items()
        if row["request_type"] in REQUEST_TYPES
    }
    # The audit uses the stored roles, so its results apply only until a user's role changes or the user is deleted.
    allowed = collect_by_key(
        write_policy_audit(spark, messy_dir), "request_id", "allowed"
    )
    changed_users = {}
    for row in sorted(
        (row for row in log_entries if row["source"] == APP_LOG),
        key=itemgetter(*REQUEST_ORDER),
    ):
        if changed_users.get(row["actor_id"]) == "delete_user":
            assert row["outcome"] == "denied"
        elif (
            row["actor_id"] not in changed_users
            and row["request_type"] not in PRIVILEGED_REQUESTS
        ):
            assert allowed[row["request_id"]] or row["outcome"] == "denied"
        if (row["request_type"], row["outcome"]) in (
            ("set_role", "applied"),
            ("delete_user", "deleted"),
        ):
            changed_users[row["target_id"]] = row["request_type"]
    counts = Counter(
        (row["request_type"], outcomes.get(key, "unhandled"))
        for key, row in requests_by_key.items()
    )
    assert {
        (row["request_type"], row["outcome"]): row["requests"] for row in summary
    } == counts

    row_counts = {
        name: len(collect_by_key(read_table(spark, output_dir, name), "id"))
        for name in STORED_TABLES
    }
    row_deltas = {
        name: row_count - len(load_rows(messy_dir, name))
        for name, row_count in row_counts.items()
    }
    assert (
        row_deltas["members"]
        == counts["add_friend", "added"] - counts["merge_member", "applied"]
    )
    assert row_deltas["households"] == counts["promote_friend", "created"]
    follow_up_count = (
        read_table(spark, output_dir, "tasks")
        .filter("source = 'Visit Follow-up'")
        .count()
    )
    added_count = sum(
        counts[request_type, "added"]
        for request_type in ("add_record", "record_visit", "assign_task")
    )
    assert (
        row_deltas["visits"] + row_deltas["tasks"] + row_deltas["callings"]
        == added_count + follow_up_count
    )
    assert row_deltas["app_users"] == -counts["delete_user", "deleted"]


def test_merge_reassigns_notes_and_resume_from_backup_is_idempotent(
    spark, tables, output_dir, tmp_path
):
    note = {
        "verb": "insert",
        "actor_id": "bishop",
        "target_id": "twin",
        "new_value": "Moved here in May",
    }
    merge_details = {"actor_id": "bishop", "target_id": "twin", "new_value": "pat"}
    merge_requests = requests("merge_member", "members", merge_details, first_id=2)
    data_dir = tables(
        members=[{"id": name, "full_name": "Test, Pat"} for name in ("pat", "twin")],
        app_users=[{"id": "bishop", "role": "bishop"}],
        app_requests=requests("add_note", "bishop_notes", note) + merge_requests,
    )
    apply_all_requests(spark, data_dir, output_dir)
    database_backup(spark, output_dir, f"{tmp_path}/backups")

    backup_dir = f"{tmp_path}/backups/{REPORT_DATE}"
    outcomes = collect_by_key(
        apply_all_requests(spark, data_dir, backup_dir), "request_type", "outcome"
    )
    assert outcomes == {"add_note": "added", "merge_member": "applied"}
    assert Warehouse(spark, backup_dir).version == 1
    assert [
        row["member_id"]
        for row in read_published_rows(spark, backup_dir, "bishop_notes")
    ] == ["pat"]


def test_resume_from_dump_preserves_notes_and_is_idempotent(
    spark, tables, output_dir, tmp_path
):
    bishop_insert = {"verb": "insert", "actor_id": "bishop"}
    friend_requests = requests(
        "add_friend",
        "members",
        bishop_insert | {"payload": '{"full_name": "Pal, Kim"}'},
    )
    note_requests = requests(
        "add_note",
        "bishop_notes",
        bishop_insert | {"target_id": "pat", "new_value": "New"},
        first_id=2,
    )
    data_dir = tables(
        members=[{"id": "pat", "full_name": "Test, Pat"}],
        app_users=[{"id": "bishop", "role": "bishop"}],
        bishop_notes=[{"id": "old", "note": "Old"}],
        app_requests=friend_requests + note_requests,
    )
    apply_all_requests(spark, data_dir, output_dir)
    assert read_table(spark, output_dir, "app_requests").count() == 2
    dump_tables(spark, output_dir, f"{tmp_path}/dump")
    restore_dumps(spark, f"{tmp_path}/dump", restored_dir := f"{tmp_path}/restored")
    apply_all_requests(spark, data_dir, restored_dir)
    assert len(collect_by_key(read_table(spark, restored_dir, "members"), "id")) == 2
    assert set(
        collect_by_key(read_table(spark, restored_dir, "bishop_notes"), "note")
    ) == {"Old", "New"}


def test_applies_mixed_request_types_in_order_and_enforces_policies(
    spark, tables, output_dir
):
    steps = [
        ("set_apart", "a", "keep", "clerk"),
        ("move_calling", "a", "Active", "clerk"),
        ("revert_calling", "b", "Proposed", "clerk"),
        ("move_calling", "b", "Approved", "clerk"),
        ("move_calling", "a", "Released", None),
    ]
    details = (
        dict(zip(("request_type", "target_id", "new_value", "actor_id"), step))
        for step in steps
    )
    deletes = (
        {"verb": "delete", "actor_id": actor, "target_id": actor}
        for actor in ("bishop", "clerk")
    )
    data_dir = tables(
        app_users=[
            {"id": "clerk", "role": "ward_clerk"},
            {"id": "bishop", "role": "bishop"},
        ],
        calling_assignments=[
            {"id": "a", "status": "Sustained"},
            {"id": "b", "status": "Approved"},
        ],
        bishop_notes=[{"id": "bishop"}, {"id": "clerk"}],
        app_requests=requests("", "calling_assignments", *details),
        form_requests=requests("remove_row", "bishop_notes", *deletes),
    )
    apply_all_requests(spark, data_dir, output_dir)
    assignments_df, rejected_df = Warehouse(spark, output_dir).read_all(
        "calling_assignments", "rejected_requests"
    )
    assert collect_by_key(assignments_df, "id", "status") == {
        "a": "Active",
        "b": "Approved",
    }
    assert collect_by_key(rejected_df, "request_id", "reason") == {
        5: "denied",
        2: "denied",
    }
    assert set(collect_by_key(read_table(spark, output_dir, "bishop_notes"), "id")) == {
        "clerk"
    }
