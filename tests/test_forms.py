"""Test the app's full forms against a plain Python replay, and check that inserted rows reach downstream jobs."""

import json
import re
from datetime import date
from itertools import product

import pytest

from flockroll.plans.access.inboxes import home_dashboard, task_inbox
from flockroll.plans.edits.inserts import (
    add_tasks_and_callings,
    follow_up_tasks,
    log_visits,
    visit_task_intake,
)
from flockroll.plans.edits.updates import friend_edits
from flockroll.schemas import ROSTER_FIELDS
from flockroll.sources.warehouse import Warehouse
from flockroll.vocabulary import (
    ADDRESS_FIELDS,
    OFFICE_ROLES,
    ROLE_RANKS,
    SENSITIVITY_RANKS,
)
from tests.builders import (
    collect_by_key,
    load_rows,
    read_published_rows,
    requests,
    collect_rows,
)
from tests.comparing import assert_same_rows


def load_rows_by_key(data_dir: str, table: str) -> dict:
    return {(row["unit_id"], row["id"]): row for row in load_rows(data_dir, table)}


def load_ordered_forms(data_dir: str, *request_types: str) -> list[tuple[dict, dict]]:
    """Return deduplicated (request, parsed payload) pairs in time order, skipping payloads that aren't JSON objects."""
    requests_by_key = {
        (row["requested_at"], row["request_id"]): row
        for row in load_rows(data_dir, "form_requests")
    }
    forms = []
    for _, row in sorted(requests_by_key.items()):
        try:
            form = {
                field: None if value == "" else value
                for field, value in json.loads(row["payload"]).items()
            }
        except (AttributeError, TypeError, ValueError):
            continue
        forms += [(row, form)] * (row["request_type"] in request_types)
    return forms


def is_legal(field: str, value) -> bool:
    if value is None:
        return field != "full_name"
    checks = {
        "birth_date": re.fullmatch(r"\d{4}-\d\d-\d\d", str(value)),
        "has_children": isinstance(value, bool),
    }
    return bool((checks | {"gender": value in ("M", "F")}).get(field, True))


def place(row: dict) -> tuple:
    return tuple(
        " ".join(re.sub("[.,]", "", (row[field] or "").lower()).split())
        for field in ADDRESS_FIELDS
    )


def load_address_coordinates(data_dir: str) -> dict:
    return {
        place(row): {"latitude": row["latitude"], "longitude": row["longitude"]}
        for row in sorted(
            load_rows(data_dir, "gazetteer"), key=lambda row: -row["entry_id"]
        )
        if all(place(row)) and None not in (row["latitude"], row["longitude"])
    }


def apply_form(row: dict, form: dict, coordinates: dict) -> None:
    row |= {field: value for field, value in form.items() if field in ROSTER_FIELDS}
    row |= (
        dict.fromkeys(["full_name", "original_full_name"], form["full_name"])
        if "full_name" in form
        else {}
    )
    row |= (
        {"birth_date": date.fromisoformat(form["birth_date"])}
        if form.get("birth_date")
        else {}
    )
    if row["preferred_name"] and row["preferred_name"] != row["full_name"]:
        row["original_full_name"] = row["full_name"]
    row["full_name"] = (
        row["preferred_name"] or row["original_full_name"] or row["full_name"]
    )
    if form.keys() & ADDRESS_FIELDS:
        row |= coordinates.get(place(row), {"latitude": None, "longitude": None})


def reference_friend_edits(data_dir: str) -> list[dict]:
    users = load_rows_by_key(data_dir, "app_users")
    members = load_rows_by_key(data_dir, "members")
    coordinates = load_address_coordinates(data_dir)
    for request, form in load_ordered_forms(data_dir, "edit_friend"):
        role = users.get((request["unit_id"], request["actor_id"]), {}).get("role")
        row = members.get((request["unit_id"], request["target_id"]), {})
        if (
            role in OFFICE_ROLES
            and row.get("is_non_member")
            and all(is_legal(*item) for item in form.items())
        ):
            apply_form(row, form, coordinates)
            row |= {
                "updated_at": request["requested_at"],
                "applied": row.get("applied", 0) + 1,
            }
    return [{"applied": 0} | row for row in members.values()]


def assert_friends_edited(spark, data_dir: str, output_dir: str) -> None:
    expected = reference_friend_edits(data_dir)
    edit_counts = {row["id"]: row.pop("applied") for row in expected}
    friend_edit_counts = {
        row["id"]: edit_counts[row["id"]] for row in expected if row["is_non_member"]
    }
    assert (
        collect_by_key(friend_edits(spark, data_dir, output_dir), "id", "applied")
        == friend_edit_counts
        and max(friend_edit_counts.values()) > 2
    )
    assert_same_rows(read_published_rows(spark, output_dir, "members"), expected)


def test_friend_edits_match_reference_and_are_idempotent(spark, messy_dir, output_dir):
    assert_friends_edited(spark, messy_dir, output_dir)
    assert set(
        collect_by_key(
            friend_edits(spark, messy_dir, output_dir), "id", "applied"
        ).values()
    ) == {0}
    warehouse = Warehouse(spark, output_dir)
    assert (
        warehouse.written_in("members"),
        warehouse.written_in("member_contact_changes"),
    ) == (1, 0)


def test_name_resolution_matches_reference_for_all_three_form_sequences(
    spark, tables, output_dir, hot_groups
):
    forms = [
        {},
        {"full_name": "G"},
        *({"preferred_name": name} for name in (None, "A", "B", "F")),
    ]
    cases = list(
        product(["F", ""], [None, "", "O"], [None, "A"], product(forms, repeat=3))
    )
    name_columns = ("full_name", "original_full_name", "preferred_name")
    friends = [
        dict(zip(name_columns, case), id=str(index), is_non_member=True)
        for index, case in enumerate(cases)
    ]
    edits = (
        {"actor_id": "bishop", "target_id": str(index), "payload": json.dumps(form)}
        for index, case in enumerate(cases)
        for form in case[-1]
    )
    users = [{"id": "bishop", "role": "bishop"}]
    data_dir = tables(
        members=friends,
        app_users=users,
        form_requests=requests("edit_friend", "members", *edits),
    )
    assert_friends_edited(spark, data_dir, output_dir)


def reference_intake(data_dir: str) -> list[dict]:
    users, members, households = (
        load_rows_by_key(data_dir, table)
        for table in ("app_users", "members", "households")
    )
    rows = []
    for request, form in load_ordered_forms(data_dir, "record_visit", "assign_task"):
        unit_id, is_visit = (
            request["unit_id"],
            request["request_type"] == "record_visit",
        )
        foreign_keys = (
            (households, request["target_id"]),
            (members, form["member_id"]),
            (users, form["assigned_to"]),
        )
        sensitivity = (form["sensitivity"] or "ward_council") if is_visit else None
        task_level = {None: 5, 1: 1, 3: 3, 5: 5}.get(form["permission_level"])
        permission_level = (
            SENSITIVITY_RANKS.get(sensitivity) if is_visit else task_level
        )
        is_complete = (
            permission_level
            and (is_visit or form["task_title"])
            and (unit_id, request["actor_id"]) in users
        )
        if not is_complete or any(
            key and (unit_id, key) not in table for table, key in foreign_keys
        ):
            continue
        roles = {
            user_id: user["role"]
            for (user_unit_id, user_id), user in users.items()
            if user_unit_id == unit_id
        }
        authorized_ids = {
            user_id
            for user_id, role in roles.items()
            if ROLE_RANKS.get(role, 9) <= permission_level
        }
        group_assignee_ids = {
            user_id
            for user_id in authorized_ids
            if roles[user_id] in OFFICE_ROLES
            and form["assign_to_bishopric"]
            and not is_visit
        }
        row = {
            "request_id": request["request_id"],
            "unit_id": unit_id,
            "household_id": request["target_id"],
        }
        row |= {
            "member_id": form["member_id"],
            "assigned_to": form["assigned_to"],
            "permission_level": permission_level,
        }
        row |= {
            "author_sees": request["actor_id"] in authorized_ids,
            "sensitivity": None,
            "inbox_user_ids": [],
        }
        if is_visit:
            rows.append(
                dict(
                    row,
                    table_name="visits",
                    title=form["visit_title"],
                    sensitivity=sensitivity,
                )
            )
        if not is_visit or form["follow_up_required"]:
            title = (
                f"Follow-up: {form['visit_title'] or 'Email'}"
                if is_visit
                else form["task_title"]
            )
            inbox_user_ids = sorted(
                authorized_ids & {form["assigned_to"]} | group_assignee_ids
            )
            rows.append(
                dict(
                    row, table_name="tasks", title=title, inbox_user_ids=inbox_user_ids
                )
            )
    return rows


def test_intake_matches_reference_and_is_idempotent(
    spark, messy_dir, output_dir, stop_at_version
):
    with stop_at_version(1):
        visit_task_intake(spark, messy_dir, output_dir)
    expected = reference_intake(messy_dir)
    assert_same_rows(
        collect_rows(visit_task_intake(spark, messy_dir, output_dir)), expected
    )
    assert (
        len(expected) > 50
        and visit_task_intake(spark, messy_dir, output_dir).count() == 0
    )

    visits, tasks = (
        collect_by_key(df, "id")
        for df in Warehouse(spark, output_dir).read_all("visits", "tasks")
    )
    assert len(visits) + len(tasks) == 180 + len(expected)
    follow_ups = [
        task for task in tasks.values() if task["source"] == "Visit Follow-up"
    ]
    assert follow_ups and all(
        visits[task["visit_id"]]["recorded_by"] == task["created_by"]
        for task in follow_ups
    )


@pytest.mark.parametrize("log", ["app_requests", "form_requests"])
def test_new_visits_and_tasks_appear_in_dashboards_and_inboxes(
    spark, tables, output_dir, log
):
    visit = {
        "visit_type": "Email",
        "visit_date": "2026-06-01",
        "follow_up_required": True,
        "assigned_to": "helper",
    }
    forms = [
        visit,
        visit | {"sensitivity": "bishop_only"},
        {"task_title": "Call", "assigned_to": "helper"},
    ]
    request_types = (
        ["add_record"] * 3
        if log == "app_requests"
        else ["record_visit", "record_visit", "assign_task"]
    )
    request_rows = (
        {
            "request_type": request_type,
            "target_table": table,
            "actor_id": "clerk",
            "payload": json.dumps(form),
        }
        for request_type, table, form in zip(
            request_types, ["visits", "visits", "tasks"], forms
        )
    )
    users = [
        {"id": "clerk", "role": "ward_clerk"},
        {"id": "helper", "role": "ward_council"},
    ]
    data_dir = tables(app_users=users, **{log: requests("", "", *request_rows)})
    for job in (
        (log_visits, add_tasks_and_callings, follow_up_tasks)
        if log == "app_requests"
        else (visit_task_intake,)
    ):
        job(spark, data_dir, output_dir)
    assert (
        len(
            collect_by_key(
                home_dashboard(spark, output_dir), "user_id", "recent_visit_ids"
            )["clerk"]
        )
        == 1
    )
    inboxes = collect_by_key(task_inbox(spark, output_dir), "task_title", "user_id")
    assert inboxes == {"Call": "helper", "Follow-up: Email": "helper"}
