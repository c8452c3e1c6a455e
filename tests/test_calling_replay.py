"""Test calling assignment request processing against a sequential reference implementation."""

import re
from collections import Counter
from random import Random

import pytest

from flockroll.operators.calling_changes import (
    ARCHIVABLE_STATUSES,
    CANDIDATE_COLUMNS,
    STATUS_TRANSITIONS,
    REVERT_TRANSITIONS,
)
from flockroll.plans.callings.workflow import calling_requests
from flockroll.vocabulary import SENIOR_ROLES, STEP_DATES
from tests.builders import arrow_table, collect_by_key, read_published_rows, requests
from tests.comparing import assert_same_rows
from tests.messy import generate_messy_tables

WEIGHTS = {
    "move_calling": 20,
    "revert_calling": 3,
    "propose_candidate": 4,
    "set_apart": 25,
    "archive_calling": 4,
    "set_interviewer": 2,
    "open_replacement": 4,
    "remove_row": 0.5,
}


class ReferenceApp:
    """In-memory reference implementation. Each request type's handler returns its outcome, or None if ``applied``."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.rows, self.members, self.users = (
            {
                (row["unit_id"], row["id"]): row
                for row in arrow_table(name, tables[name]).to_pylist()
            }
            for name in ("calling_assignments", "members", "app_users")
        )
        self.opened, self.releases = [], 0

    def handle(self, request: dict) -> str:
        role = self.users.get((request["unit_id"], request["actor_id"]), {}).get("role")
        if request["request_type"] == "archive_calling" and role not in SENIOR_ROLES:
            return "denied"
        if not (row := self.rows.get((request["unit_id"], request["target_id"]))):
            return "no_target"
        return (
            getattr(self, request["request_type"])(row, request, request["new_value"])
            or "applied"
        )

    def move_calling(self, row, request, status):
        if (row["status"], status) not in STATUS_TRANSITIONS:
            return "illegal_move"
        requested_at = request["requested_at"]
        actor_id = request["actor_id"]
        row.update(status=status, updated_at=requested_at)
        row.update(
            {STEP_DATES[status]: requested_at.date()} if status in STEP_DATES else {}
        )
        row.update({"approved_by": actor_id} if status == "Approved" else {})
        row.update(
            {"released_by": actor_id, "released_at": requested_at}
            if status == "Released"
            else {}
        )

    def revert_calling(self, row, request, status):
        if (row["status"], status) not in REVERT_TRANSITIONS:
            return "illegal_move"
        columns_to_clear = [
            "approved_by",
            "approved_date",
            "extended_date",
            "accepted_date",
            *CANDIDATE_COLUMNS,
        ]
        if status == "Proposed":
            columns_to_clear = columns_to_clear[
                : columns_to_clear.index(STEP_DATES[row["status"]]) + 1
            ]
        row.update(
            dict.fromkeys(columns_to_clear),
            status=status,
            updated_at=request["requested_at"],
        )

    def propose_candidate(self, row, request, member_id):
        if not (member := self.members.get((row["unit_id"], member_id))):
            return "bad_value"
        if row["status"] != "Discussing":
            return "bad_status"
        self.move_calling(row, request, "Proposed")
        row.update(member_id=member_id, household_id=member["household_id"])
        if row["proposed_notes"]:
            proposal_note = f"From proposal ({request['requested_at']:%b %d %Y}):\n{row['proposed_notes']}"
            row["notes"] = "\n\n".join(filter(None, [row["notes"], proposal_note]))

    def set_apart(self, row, request, action):
        if self.move_calling(row, request, "Set Apart"):
            return "bad_status"
        predecessor_key = (
            row["unit_id"],
            row["calling_id"],
            row["releasing_member_id"],
            "Active",
        )
        for other in (
            self.rows.values() if action == "release" and all(predecessor_key) else ()
        ):
            if (
                other["unit_id"],
                other["calling_id"],
                other["member_id"],
                other["status"],
            ) == predecessor_key:
                self.move_calling(other, request, "Released")
                self.releases += 1

    def archive_calling(self, row, request, action):
        if action not in ("archive", "unarchive"):
            return "bad_value"
        if row["status"] not in ARCHIVABLE_STATUSES:
            return "bad_status"
        archive_values = (
            (request["requested_at"], request["actor_id"])
            if action == "archive"
            else (None, None)
        )
        row.update(zip(("archived_at", "archived_by"), archive_values))

    def set_interviewer(self, row, _, assignee):
        user_id = assignee if re.fullmatch("[-0-9a-f]{36}", assignee or "") else None
        if not user_id and assignee not in (None, "none", "bishopric"):
            return "bad_value"
        row.update(
            interview_assigned_to=user_id,
            interview_assigned_group=assignee if assignee == "bishopric" else None,
        )

    def open_replacement(self, row, request, _):
        if row["status"] != "Active":
            return "bad_status"
        if row["member_id"] is None:
            return "no_holder"
        self.opened.append(
            {
                "releasing_member_id": row["member_id"],
                "updated_at": request["requested_at"],
            }
        )

    def remove_row(self, row, *_):
        del self.rows[row["unit_id"], row["id"]]
        return "deleted"


def generate_requests_with_outcomes(
    tables: dict[str, list[dict]], app: ReferenceApp, count: int
) -> tuple[list[dict], dict[int, str]]:
    """Generate random requests biased toward valid transitions and apply each to ``app``.

    Return the shuffled requests, including some duplicates, and the expected outcomes by request ID.
    """
    rng, app_requests, outcomes = Random(1), [], {}
    for request in requests("", "calling_assignments", *[{}] * count):
        target = rng.choice(tables["calling_assignments"])
        user_id = rng.choice(tables["app_users"])["id"]
        status = app.rows.get((target["unit_id"], target["id"]), target)["status"]
        next_step = [new for old, new in STATUS_TRANSITIONS if old == status][:1]
        values_by_type = {
            "move_calling": [None, "Released", "On Hold", "Declined", *next_step * 6],
            "revert_calling": ["Proposed", "Discussing"],
            "propose_candidate": [member["id"] for member in tables["members"]],
            "set_apart": ["release", "release", "keep"],
            "archive_calling": ["archive", "unarchive", "Archive"],
            "set_interviewer": [None, "none", "bishopric", "anyone", user_id],
        }
        [request_type] = rng.choices(list(WEIGHTS), WEIGHTS.values())
        request |= {
            "request_type": request_type,
            "unit_id": target["unit_id"],
            "target_id": target["id"],
            "actor_id": user_id,
        }
        request["new_value"] = rng.choice(values_by_type.get(request_type, [None]))
        request["verb"] = "delete" if request_type == "remove_row" else "update"
        app_requests.append(request)
        outcomes[request["request_id"]] = app.handle(request)
    return rng.sample(app_requests, count) + app_requests[:50], outcomes


@pytest.mark.parametrize("has_hot_groups", [False, True])
def test_calling_requests_match_sequential_replay(
    spark, tables, output_dir, request, has_hot_groups
):
    if has_hot_groups:
        request.getfixturevalue("hot_groups")
    input_tables = generate_messy_tables(seed=4)
    for index, row in enumerate(input_tables["calling_assignments"][:60]):
        holder, predecessor = (
            [None, "a", "b", "c", "a"][index % period] for period in (4, 5)
        )
        row |= {
            "calling_id": "post",
            "member_id": holder,
            "releasing_member_id": predecessor,
        }
    app = ReferenceApp(input_tables)
    app_requests, outcomes = generate_requests_with_outcomes(input_tables, app, 2500)
    assert app.releases > 3 and len(Counter(outcomes.values())) == 8

    data_dir = tables(
        **input_tables | {"app_requests": app_requests, "form_requests": []}
    )
    assert (
        collect_by_key(
            calling_requests(spark, data_dir, output_dir), "request_id", "outcome"
        )
        == outcomes
    )
    published_rows = read_published_rows(spark, output_dir, "calling_assignments")
    existing_ids = {row["id"] for row in input_tables["calling_assignments"]}
    assert_same_rows(
        [row for row in published_rows if row["id"] in existing_ids],
        list(app.rows.values()),
    )
    assert_same_rows(
        [row for row in published_rows if row["id"] not in existing_ids], app.opened
    )
