"""Compare the nightly run with a sequential replay of both request logs. All people and addresses are synthetic."""

import json
from datetime import timedelta
from random import Random

import pytest

from flockroll.operators.skew import forward_fill
from flockroll.plans.edits.backlog import apply_all_requests
from flockroll.sources.warehouse import Warehouse
from flockroll.vocabulary import ADDRESS_FIELDS, OFFICE_ROLES
from tests.builders import (
    NOON,
    collect_by_key,
    listed,
    load_rows,
    read_published_rows,
    requests,
)
from tests.comparing import assert_same_rows, assert_rows
from tests.test_forms import load_address_coordinates, apply_form

HOME = {"address": "1 Elm Ave", "city": "Sampleton", "state": "ZZ", "zip": "01234"}
GAZETTEER = [
    HOME
    | {
        "entry_id": n,
        "address": f"{n % 3} Elm Ave",
        "zip": f"0123{n % 2}",
        "latitude": 1.0 + n,
        "longitude": 2.0,
    }
    for n in range(6)
]
LABELS = {
    "edit_contact": ("members", "update"),
    "edit_friend": ("members", "update"),
    "promote_friend": ("households", "insert"),
    "set_role": ("profiles", "update"),
    "delete_user": ("profiles", "delete"),
}


def generate_requests(rng: Random, count: int) -> list[dict]:
    rows = []
    for request_id, request_type in enumerate(
        rng.choices(list(LABELS), [30, 30, 3, 12, 2], k=count)
    ):
        values = {
            "address": f"{rng.randrange(3)} Elm Ave",
            "zip": f"0123{rng.randrange(2)}",
        }
        field, value = rng.choice(
            [*values.items(), ("individual_phone", str(request_id))]
        )
        values |= {
            "individual_phone": str(request_id),
            "preferred_name": rng.choice(["Pat", "El", None]),
        }
        row = {
            "request_id": request_id,
            "requested_at": NOON + timedelta(minutes=rng.randrange(count // 2)),
        }
        row |= dict(
            zip(
                ("request_type", "target_table", "verb"),
                (request_type, *LABELS[request_type]),
            )
        ) | {"received_at": NOON}
        row |= {
            "actor_id": f"u{rng.randrange(10)}",
            "target_id": f"m{rng.randrange(24)}",
        }
        role = rng.choice(["bishop", "bishop", "ward_council"])
        user_fields = {"target_id": f"u{rng.randrange(10)}", "new_value": role}
        fields_by_type = {
            "edit_contact": {"field_name": field, "new_value": value},
            "edit_friend": {
                "payload": json.dumps(dict(rng.sample(sorted(values.items()), 2)))
            },
            "promote_friend": {"new_value": f"Home {request_id}"},
        }
        rows.append(row | fields_by_type.get(request_type, user_fields))
    return rows


def apply_requests_sequentially(
    data_dir: str, request_rows: list[dict]
) -> dict[str, list[dict]]:
    users, members = (
        {row["id"]: row for row in load_rows(data_dir, name)}
        for name in ("app_users", "members")
    )
    households = []
    coordinates = load_address_coordinates(data_dir)
    for request in sorted(
        request_rows, key=lambda row: (row["requested_at"], row["request_id"])
    ):
        if request["actor_id"] not in users:
            continue
        request_type = request["request_type"]
        role = users[request["actor_id"]]["role"]
        target_id = request["target_id"]
        row = members.get(target_id, {})
        can_manage_friend = role in OFFICE_ROLES and row.get("is_non_member")
        if request_type == "edit_contact":
            row[request["field_name"]] = request["new_value"]
        elif request_type == "edit_friend" and can_manage_friend:
            apply_form(row, json.loads(request["payload"]), coordinates)
            row["updated_at"] = request["requested_at"]
        elif (
            request_type == "promote_friend"
            and can_manage_friend
            and not row["household_id"]
        ):
            row["household_id"] = request["new_value"]
            households.append(
                {"household_name": request["new_value"]}
                | {name: row[name] for name in ADDRESS_FIELDS}
            )
        elif request_type == "set_role" and role == "bishop" and target_id in users:
            users[target_id]["role"] = request["new_value"]
        elif (
            request_type == "delete_user"
            and role == "bishop"
            and target_id != request["actor_id"]
        ):
            users.pop(target_id, None)
    return {
        "members": list(members.values()),
        "households": households,
        "app_users": list(users.values()),
    }


def test_members_and_users_match_sequential_replay_of_both_logs(
    spark, tables, output_dir, stop_at_version
):
    request_rows = generate_requests(Random(1), 400)
    data_dir = tables(
        members=[
            HOME | {"id": f"m{n}", "full_name": f"Test, {n}", "is_non_member": n > 3}
            for n in range(24)
        ],
        app_users=[
            {"id": f"u{n}", "role": ("bishop", "ward_clerk", None)[n % 3]}
            for n in range(9)
        ],
        gazetteer=GAZETTEER,
        app_requests=[
            row for row in request_rows if row["request_type"] != "edit_friend"
        ],
        form_requests=[
            row for row in request_rows if row["request_type"] == "edit_friend"
        ],
    )
    with stop_at_version(3, after_commit=True):
        apply_all_requests(spark, data_dir, output_dir)
    apply_all_requests(spark, data_dir, output_dir)

    expected = apply_requests_sequentially(data_dir, request_rows)
    assert len(expected["households"]) > 2 and len(expected["app_users"]) < 8
    household_names = {
        row["id"]: row["household_name"]
        for row in read_published_rows(spark, output_dir, "households")
    }
    for table, rows in expected.items():
        published_rows = read_published_rows(spark, output_dir, table)
        actual = [
            row | {"household_id": household_names.get(row.get("household_id"))}
            for row in published_rows
        ]
        assert_same_rows(actual, rows)


def test_handles_mislabelled_requests_deleted_users_merged_members_and_address_typos(
    spark, tables, output_dir
):
    steps = listed(
        "request_type target_table verb actor_id target_id new_value field_name",
        ("move_calling", "members", "update", "guest", "a", "Released"),
        ("edit_field", "tasks", "insert", "guest", "t", "Completed", "status"),
        ("edit_field", "households", "update", "clerk", "h", "1 Elmm Ave", "address"),
        ("merge_member", "members", "delete", "clerk", "twin", "pat"),
        ("edit_contact", "members", "update", "clerk", "twin", "Gone", "city"),
        ("delete_user", "profiles", "delete", "bishop", "clerk"),
        ("move_calling", "calling_assignments", "update", "clerk", "a", "Released"),
        ("set_role", "profiles", "update", "bishop", "clerk", "bishop"),
    )
    data_dir = tables(
        app_users=listed(
            "id role", ("bishop", "bishop"), ("clerk", "ward_clerk"), ("guest", None)
        ),
        members=listed("id full_name", ("pat", "Test, Pat"), ("twin", "Test, Pat")),
        households=[
            HOME
            | {
                "id": "h",
                "address": "0 Elm Ave",
                "zip": "01231",
                "latitude": 4.0,
                "longitude": 2.0,
            }
        ],
        calling_assignments=[{"id": "a", "status": "Active"}],
        tasks=[{"id": "t", "status": "Not Started"}],
        gazetteer=GAZETTEER,
        app_requests=requests("", "", *steps),
    )
    apply_all_requests(spark, data_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    outcomes = "mislabelled mislabelled applied applied no_target deleted denied no_target".split()
    assert_rows(
        warehouse.read("request_log"), "request_id outcome", *enumerate(outcomes, 1)
    )
    assert_rows(warehouse.read("calling_assignments"), "status", ["Active"])
    assert_rows(warehouse.read("tasks"), "status", ["Not Started"])
    assert_rows(warehouse.read("households"), "address latitude", ("1 Elmm Ave", 2.0))


def test_promotion_after_merge_applies_only_to_surviving_record(
    spark, tables, output_dir
):
    steps = listed(
        "request_type target_table verb target_id new_value field_name",
        ("merge_member", "members", "delete", "twin", "pat"),
        ("promote_friend", "households", "insert", "twin", "Nobody's"),
        ("edit_contact", "members", "update", "pat", "Before", "city"),
        ("promote_friend", "households", "insert", "pat", "Pat's"),
        ("edit_contact", "members", "update", "pat", "After", "city"),
    )
    data_dir = tables(
        app_users=[{"id": "clerk", "role": "ward_clerk"}],
        members=[
            HOME | {"id": member_id, "full_name": "Test, Pat", "is_non_member": True}
            for member_id in ("pat", "twin")
        ],
        app_requests=requests(
            "", "", *(step | {"actor_id": "clerk"} for step in steps)
        ),
    )
    apply_all_requests(spark, data_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    outcomes = "applied not_eligible applied created applied".split()
    assert_rows(
        warehouse.read("request_log"), "request_id outcome", *enumerate(outcomes, 1)
    )
    assert_rows(
        warehouse.read("households"), "household_name city", ("Pat's", "Before")
    )
    assert_rows(warehouse.read("members"), "id city", ("pat", "After"))


@pytest.mark.parametrize("hot", [False, True])
def test_forward_fill_propagates_across_ranges_of_large_group(spark, hot):
    sparse_value_expr = "IF(id IN (20, 21, 270), id, NULL) AS value"
    df = spark.range(300).selectExpr(
        "id", "nullif(id div 250, 0) AS key", sparse_value_expr
    )
    expected = {
        n: 270 if n >= 270 else min(n, 21) if 20 <= n < 250 else None
        for n in range(300)
    }
    assert (
        collect_by_key(forward_fill(df, ["key"], ["id"], ["value"], hot), "id", "value")
        == expected
    )
