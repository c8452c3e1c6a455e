"""Validate calling assignment requests of all types in one batch, as if processed sequentially in time order.

Each assignment's requests are replayed through a single state machine. Only one request type affects another
assignment: setting someone apart may release their predecessor. A release ends an Active assignment, and
no transitions lead from there back to being set apart. Releases can therefore be computed after the replay;
their only effect on it is to invalidate the predecessor's later transitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from flockroll.functions.callings import parse_interviewer
from flockroll.functions.values import to_sql_list
from flockroll.operators.calling_changes import (
    ARCHIVABLE_STATUSES,
    STATUS_TRANSITIONS,
    POSITION_KEY,
    RELEASE,
    REVERT_TRANSITIONS,
    apply_accepted_requests,
)
from flockroll.operators.requests import (
    REQUEST_ORDER,
    actor_has_role,
    latest_request_agg,
    apply_validation_rules,
    with_actor,
    with_target,
)
from flockroll.operators.skew import forward_fill, skew_join
from flockroll.operators.state_machine import replay, build_transitions
from flockroll.operators.tables import lookup_columns
from flockroll.sources.scratch import stage
from flockroll.vocabulary import ASSIGNMENT_STATUSES, SENIOR_ROLES

MOVE_TYPES = ("move_calling", "revert_calling")
CHANGE_TYPES = (
    *MOVE_TYPES,
    "propose_candidate",
    "set_apart",
    "archive_calling",
    "set_interviewer",
)

REMOVED = "(removed)"
_ANY_STATUS = (*ASSIGNMENT_STATUSES, None)
TRANSITIONS = {
    **build_transitions(STATUS_TRANSITIONS, "move_calling:"),
    **build_transitions(REVERT_TRANSITIONS, "revert_calling:"),
    "propose_candidate": {"Discussing": "Proposed"},
    "set_apart": {"Sustained": "Set Apart"},
    "open_replacement": {"Active": "Active"},
    "archive_calling": {status: status for status in ARCHIVABLE_STATUSES},
    "set_interviewer": {status: status for status in _ANY_STATUS},
    "remove_row": dict.fromkeys(_ANY_STATUS, REMOVED),
}

_REQUEST_ORDER_KEY = f"struct({', '.join(REQUEST_ORDER)})"
_IS_MOVE = f"request_type IN {to_sql_list(MOVE_TYPES)}"


def filter_assignment_requests(requests: DataFrame) -> DataFrame:
    """Return the deduplicated requests that this module validates."""
    is_assignment_delete = expr(
        "request_type = 'remove_row' AND target_table = 'calling_assignments' AND verb = 'delete'"
    )
    filtered = requests.filter(
        col("request_type").isin(*CHANGE_TYPES, "open_replacement")
        | is_assignment_delete
    )
    return filtered.drop("received_at").distinct()


def _replay_per_assignment(
    requests: DataFrame, assignments: DataFrame, members: DataFrame, users: DataFrame
) -> DataFrame:
    """Validate each request, considering only earlier requests for the same assignment."""
    target_columns = {
        "stored_status": "status",
        "calling_id": "calling_id",
        "predecessor_id": "releasing_member_id",
    }
    enriched = with_target(with_actor(requests, users), assignments, **target_columns)
    is_valid_value = (
        when(col("request_type") == "propose_candidate", col("member_id").isNotNull())
        .when(
            col("request_type") == "archive_calling",
            col("new_value").isin("archive", "unarchive"),
        )
        .when(
            col("request_type") == "set_interviewer",
            parse_interviewer("new_value").isNotNull(),
        )
        .otherwise(True)
    )
    prevalidated = apply_validation_rules(
        lookup_columns(
            enriched,
            members,
            "new_value",
            same_unit=True,
            member_id="id",
            household_id="household_id",
        ),
        denied=(col("request_type") != "archive_calling")
        | actor_has_role(*SENIOR_ROLES),
        no_target="has_target",
    )
    commands = prevalidated.withColumn("value_fits", is_valid_value).selectExpr(
        "*",
        "IF(has_target, target_id, 'none:' || request_id) AS assignment_id",
        f"IF(outcome IS NULL AND value_fits, request_type || IF({_IS_MOVE}, ':' || new_value, ''), NULL) AS command",
    )
    return apply_validation_rules(
        replay(
            stage(commands),
            TRANSITIONS,
            "assignment_id",
            [*REQUEST_ORDER, "source"],
            "stored_status",
            "command",
        ),
        "applied",
        no_target=col("state_before") != REMOVED,
        bad_value="value_fits",
        illegal_move=expr(f"is_legal OR NOT {_IS_MOVE}"),
        bad_status="is_legal",
    )


def _build_tenures(assignments: DataFrame, validated: DataFrame) -> DataFrame:
    """Return assignments that are or become Active, with their holder and ``since``/``until`` request order keys."""
    is_move_calling = "request_type = 'move_calling'"
    history = (
        validated.filter("outcome = 'applied'")
        .groupBy(col("target_id").alias("id"))
        .agg(
            latest_request_agg(
                where=f"{is_move_calling} AND new_value = 'Active'"
            ).alias("since"),
            latest_request_agg(
                where=f"{is_move_calling} AND state_before = 'Active'"
            ).alias("until"),
            latest_request_agg(
                "IF(request_type = 'propose_candidate', member_id, NULL) AS member_id",
                where="command IN ('propose_candidate', 'revert_calling:Discussing')",
            ).alias("chosen"),
        )
    )
    holder_expr = "IF(chosen IS NULL, member_id, chosen.member_id) AS predecessor_id"
    active = assignments.join(history, "id", "left").filter(
        "status = 'Active' OR since IS NOT NULL"
    )
    return active.selectExpr(
        "id", "unit_id", "calling_id", holder_expr, "since", "until"
    )


def _with_release(tenures: DataFrame, validated: DataFrame) -> DataFrame:
    """Add ``release``, the first accepted release request within each holder's tenure."""
    release_requests = validated.filter(
        "outcome = 'applied' AND request_type = 'set_apart' AND new_value = 'release'"
    )
    release_requests = release_requests.selectExpr(
        *POSITION_KEY,
        f"{_REQUEST_ORDER_KEY} AS since",
        f"struct({_REQUEST_ORDER_KEY} AS turn, actor_id) AS release",
    )
    matched_tenures = skew_join(
        tenures, release_requests.select(*POSITION_KEY), POSITION_KEY, "left_semi"
    )
    # Forward-filling in reverse time order gives each tenure the first release after its start.
    reverse_sort_key = expr(
        "struct(since IS NULL, ~unix_micros(since.requested_at), ~since.request_id)"
    )
    events = matched_tenures.unionByName(
        release_requests, allowMissingColumns=True
    ).withColumn("backwards", reverse_sort_key)
    filled = forward_fill(events, POSITION_KEY, ["backwards", "id"], ["release"])
    releases = filled.filter(
        "id IS NOT NULL AND (until IS NULL OR release.turn < until)"
    )
    return tenures.join(releases.select("id", "release"), "id", "left")


def replay_assignment_requests(
    requests: DataFrame, assignments: DataFrame, members: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all requests with their ``outcome``, and the releases accepted requests trigger on other assignments."""
    validated = stage(_replay_per_assignment(requests, assignments, members, users))
    tenures = stage(_with_release(_build_tenures(assignments, validated), validated))
    outcome_expr = f"""CASE
        WHEN outcome != 'applied' THEN outcome
        WHEN request_type = 'move_calling' AND release.turn < {_REQUEST_ORDER_KEY} THEN 'illegal_move'
        WHEN request_type = 'open_replacement' AND release.turn < {_REQUEST_ORDER_KEY} THEN 'bad_status'
        WHEN request_type = 'open_replacement' AND releasing_member_id IS NULL THEN 'no_holder'
        WHEN request_type = 'remove_row' THEN 'deleted'
        ELSE outcome
    END"""
    enriched = lookup_columns(
        validated,
        tenures,
        "assignment_id",
        release="release",
        releasing_member_id="predecessor_id",
    )
    releases = tenures.filter("release IS NOT NULL").selectExpr(
        "id AS target_id",
        "release.turn.*",
        "release.actor_id",
        f"'{RELEASE}' AS request_type",
        "'applied' AS outcome",
    )
    return enriched.withColumn("outcome", expr(outcome_expr)), releases


def apply_assignment_requests(
    assignments: DataFrame, validated: DataFrame, releases: DataFrame
) -> DataFrame:
    """Apply all accepted requests to the stored assignments."""
    deleted_ids = validated.filter("outcome = 'deleted'").selectExpr("target_id AS id")
    events = validated.unionByName(releases, allowMissingColumns=True)
    return apply_accepted_requests(
        assignments.join(deleted_ids, "id", "left_anti"), events, *CHANGE_TYPES
    )
