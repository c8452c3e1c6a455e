"""Validate and apply calling workflow requests, which transition an assignment from discussion to release."""

from collections import defaultdict
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from flockroll.functions.callings import append_proposed_notes, parse_interviewer
from flockroll.functions.dates import to_utc_date
from flockroll.functions.values import to_sql_list, deterministic_uuid
from flockroll.operators.requests import (
    REQUEST_ORDER,
    actor_has_role,
    accept_first_per_key,
    accept_last_per_key,
    apply_validation_rules,
    with_actor,
    with_target,
)
from flockroll.operators.skew import first_per_key
from flockroll.operators.state_machine import replay_moves
from flockroll.operators.tables import align_to_schema, lookup_columns, update_rows
from flockroll.schemas import TABLES
from flockroll.vocabulary import CALLING_FLOW, SENIOR_ROLES, STEP_DATES

PENDING_STATUSES = ("Proposed", "Approved", "Extended", "Accepted")

# Transitions outside the main workflow, as (from, to) pairs.
SIDE_TRANSITIONS = (
    *((status, "On Hold") for status in PENDING_STATUSES),
    *((status, "Declined") for status in PENDING_STATUSES),
    *((status, "Withdrawn") for status in ("Discussing", *PENDING_STATUSES)),
    ("On Hold", "Proposed"),
    ("On Hold", "Approved"),
    ("Active", "Released"),
)
STATUS_TRANSITIONS = (*pairwise(CALLING_FLOW), *SIDE_TRANSITIONS)

REVERT_TRANSITIONS = (
    *((status, "Proposed") for status in ("Approved", "Extended", "Accepted")),
    *(
        (status, "Discussing")
        for status in (*PENDING_STATUSES, "On Hold", "Withdrawn", "Declined")
    ),
)

INTERVIEWER_COLUMNS = ("interview_assigned_to", "interview_assigned_group")

# Candidate-specific columns, cleared when an assignment reverts to Discussing.
CANDIDATE_COLUMNS = (
    "member_id",
    "household_id",
    "proposed_notes",
    *INTERVIEWER_COLUMNS,
    "interview_date",
)

ARCHIVABLE_STATUSES = ("Withdrawn", "Declined", "Discussing")

# Synthetic request type that a set-apart request generates for the predecessor's assignment.
RELEASE = "release"
POSITION_KEY = ["unit_id", "calling_id", "predecessor_id"]


def _column_update_rules() -> (
    list[tuple[tuple[str, ...], str, dict[str, Column | None]]]
):
    """Return the update rules for accepted requests as (request types, SQL condition, column values) tuples."""
    requested_at = col("requested_at")
    actor_id = col("actor_id")
    request_date = to_utc_date("requested_at")
    forward_types = ("move_calling", "set_apart", RELEASE)
    revert_types = ("revert_calling",)
    is_archive = col("new_value") == "archive"
    interviewer = parse_interviewer("new_value")
    archive_columns = {
        "archived_at": when(is_archive, requested_at),
        "archived_by": when(is_archive, actor_id),
    }
    return [
        (
            (*forward_types, *revert_types, "propose_candidate"),
            "true",
            {"status": col("new_status"), "updated_at": requested_at},
        ),
        *(
            (forward_types, f"new_status = '{status}'", {name: request_date})
            for status, name in STEP_DATES.items()
        ),
        (forward_types, "new_status = 'Approved'", {"approved_by": actor_id}),
        (
            forward_types,
            "new_status = 'Released'",
            {"released_by": actor_id, "released_at": requested_at},
        ),
        (revert_types, "true", {"approved_by": None, "approved_date": None}),
        (
            revert_types,
            "new_status = 'Discussing' OR state_before IN ('Extended', 'Accepted')",
            {"extended_date": None},
        ),
        (
            revert_types,
            "new_status = 'Discussing' OR state_before = 'Accepted'",
            {"accepted_date": None},
        ),
        (revert_types, "new_status = 'Discussing'", dict.fromkeys(CANDIDATE_COLUMNS)),
        (
            ("propose_candidate",),
            "true",
            {name: col(name) for name in ("member_id", "household_id")},
        ),
        (
            ("set_interviewer",),
            "true",
            {name: interviewer[name] for name in INTERVIEWER_COLUMNS},
        ),
        (("archive_calling",), "true", archive_columns),
    ]


def apply_accepted_requests(
    assignments: DataFrame, validated: DataFrame, *request_types: str
) -> DataFrame:
    """Apply accepted requests of the given types to their assignments, as if processed sequentially.

    Each column is last-write-wins. Only ``notes`` depends on prior state: the first proposal appends
    ``proposed_notes`` to it, unless an earlier revert has cleared them.
    """
    new_status_expr = f"""CASE request_type
        WHEN 'propose_candidate' THEN 'Proposed' WHEN 'set_apart' THEN 'Set Apart' WHEN '{RELEASE}' THEN 'Released'
        ELSE new_value
    END AS new_status"""
    accepted = validated.filter("outcome = 'applied'").selectExpr("*", new_status_expr)
    writes_by_column = defaultdict(list)
    for rule_types, condition, columns in _column_update_rules():
        for name, value in (
            columns.items() if set(rule_types) & set(request_types) else ()
        ):
            versioned_value = struct(
                *REQUEST_ORDER,
                lit(value).cast(TABLES["calling_assignments"][name]).alias("value"),
            )
            writes_by_column[name].append(
                when(
                    expr(
                        f"request_type IN {to_sql_list(rule_types)} AND ({condition})"
                    ),
                    versioned_value,
                )
            )
    agg_exprs = [
        F.max(coalesce(*cases)).alias(name) for name, cases in writes_by_column.items()
    ]
    update_exprs = {
        name: expr(f"IF(change.{name} IS NULL, {name}, change.{name}.value)")
        for name in writes_by_column
    }
    if "propose_candidate" in request_types:
        affects_notes = "request_type = 'propose_candidate' OR request_type = 'revert_calling' AND new_value = 'Discussing'"
        first_request = expr(
            f"min(struct({', '.join(REQUEST_ORDER)}, request_type)) FILTER (WHERE {affects_notes})"
        )
        proposed_at = when(
            first_request["request_type"] == "propose_candidate",
            first_request["requested_at"],
        )
        agg_exprs.append(proposed_at.alias("proposed"))
        merged_notes = append_proposed_notes(
            "notes", "proposed_notes", to_utc_date("change.proposed")
        )
        update_exprs["notes"] = when(isnull("change.proposed"), col("notes")).otherwise(
            merged_notes
        )
    return update_rows(
        assignments,
        accepted.groupBy(col("target_id").alias("id")).agg(*agg_exprs),
        update_exprs,
    )


def validate_status_transitions(
    requests: DataFrame, assignments: DataFrame, transitions: tuple = STATUS_TRANSITIONS
) -> DataFrame:
    """Validate status change requests in order, each against the status resulting from earlier requests.

    ``transitions`` lists the allowed changes: ``STATUS_TRANSITIONS`` to advance, ``REVERT_TRANSITIONS`` to revert.
    """
    enriched = with_target(
        requests, assignments, assignment_id="id", stored_status="status"
    )
    keyed = enriched.withColumn(
        "assignment_id", expr("coalesce(assignment_id, 'none:' || request_id)")
    )
    replayed = replay_moves(
        keyed,
        transitions,
        "assignment_id",
        REQUEST_ORDER,
        start="stored_status",
        wanted="new_value",
    )
    return apply_validation_rules(
        replayed, "applied", no_target="has_target", illegal_move="is_legal"
    )


def count_request_outcomes(validated: DataFrame) -> DataFrame:
    """Count ``applied`` and ``rejected`` requests per target assignment ``id``."""
    return (
        validated.filter("has_target")
        .groupBy(col("target_id").alias("id"))
        .agg(
            expr("count_if(outcome = 'applied') AS applied"),
            expr("count_if(outcome NOT IN ('applied', 'superseded')) AS rejected"),
        )
    )


def validate_proposals(
    requests: DataFrame, assignments: DataFrame, members: DataFrame
) -> DataFrame:
    """Accept the first request that proposes a member of the unit for each assignment in Discussing status."""
    enriched = with_target(requests, assignments, stored_status="status")
    with_candidate = lookup_columns(
        enriched,
        members,
        "new_value",
        same_unit=True,
        member_id="id",
        household_id="household_id",
    )
    validated = apply_validation_rules(
        with_candidate,
        no_target="has_target",
        bad_status=col("stored_status") == "Discussing",
        bad_value=col("member_id").isNotNull(),
    )
    return accept_first_per_key(validated, ["target_id"], "applied")


def validate_set_aparts(requests: DataFrame, assignments: DataFrame) -> DataFrame:
    """Accept the first set-apart request for each assignment in Sustained status."""
    enriched = with_target(
        requests,
        assignments,
        stored_status="status",
        calling_id="calling_id",
        predecessor_id="releasing_member_id",
    )
    validated = apply_validation_rules(
        enriched, no_target="has_target", bad_status=col("stored_status") == "Sustained"
    )
    return accept_first_per_key(validated, ["target_id"], "applied")


def build_set_apart_updates(assignments: DataFrame, validated: DataFrame) -> DataFrame:
    """Return accepted set-apart requests, plus a ``RELEASE`` request for each predecessor assignment they release."""
    accepted = validated.filter("outcome = 'applied'")
    release_requests = first_per_key(
        accepted.filter("new_value = 'release'"), POSITION_KEY, REQUEST_ORDER
    ).drop("target_id")
    active_assignments = assignments.filter("status = 'Active'").selectExpr(
        "id AS target_id", "unit_id", "calling_id", "member_id AS predecessor_id"
    )
    return accepted.unionByName(
        active_assignments.join(release_requests, POSITION_KEY).withColumn(
            "request_type", lit(RELEASE)
        )
    )


def validate_replacements(requests: DataFrame, assignments: DataFrame) -> DataFrame:
    """Accept every request to replace the holder of an active assignment."""
    enriched = with_target(
        requests,
        assignments,
        stored_status="status",
        calling_id="calling_id",
        releasing_member_id="member_id",
    )
    return apply_validation_rules(
        enriched,
        "applied",
        no_target="has_target",
        bad_status=col("stored_status") == "Active",
        no_holder=col("releasing_member_id").isNotNull(),
    )


def build_replacement_assignments(
    validated: DataFrame, members: DataFrame
) -> DataFrame:
    """Build one Proposed assignment per candidate of each accepted request.

    A request with no valid candidates gets a single Discussing assignment. Keeps ``request_id``.
    """
    accepted = validated.filter("outcome = 'applied'")
    candidates = (
        accepted.selectExpr(
            "request_id",
            "unit_id",
            "explode(array_distinct(candidate_ids)) AS member_id",
        )
        .join(
            members.selectExpr("unit_id", "id AS member_id", "household_id"),
            ["unit_id", "member_id"],
        )
        .drop("unit_id")
    )
    new_assignments = (
        lookup_columns(
            accepted, members, "releasing_member_id", releasing_member_name="full_name"
        )
        .join(candidates, "request_id", "left")
        .withColumns(
            {
                "id": deterministic_uuid("replacement", "request_id", "member_id"),
                "status": expr("IF(member_id IS NULL, 'Discussing', 'Proposed')"),
                "notes": col("new_value"),
                "updated_at": col("requested_at"),
            }
        )
    )
    return align_to_schema("calling_assignments", new_assignments, "request_id")


def validate_archive_requests(
    requests: DataFrame, assignments: DataFrame, users: DataFrame
) -> DataFrame:
    """Validate archive and unarchive requests, which require a senior role and an archivable status.

    Adds the ``archived_at`` and ``archived_by`` values to write.
    """
    validated = apply_validation_rules(
        with_target(with_actor(requests, users), assignments, stored_status="status"),
        denied=actor_has_role(*SENIOR_ROLES),
        no_target="has_target",
        bad_value=col("new_value").isin("archive", "unarchive"),
        bad_status=col("stored_status").isin(*ARCHIVABLE_STATUSES),
    )
    is_archived = "outcome = 'applied' AND new_value = 'archive'"
    return accept_last_per_key(validated, ["target_id"]).selectExpr(
        "*",
        f"IF({is_archived}, requested_at, NULL) AS archived_at",
        f"IF({is_archived}, actor_id, NULL) AS archived_by",
    )


def validate_interviewer_requests(
    requests: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Accept the latest well-formed interviewer request for each assignment."""
    parsed = with_target(requests, assignments).withColumn(
        "interviewer", parse_interviewer("new_value")
    )
    validated = apply_validation_rules(
        parsed, no_target="has_target", bad_value=col("interviewer").isNotNull()
    )
    return accept_last_per_key(validated, ["target_id"])
