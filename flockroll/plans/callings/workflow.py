"""Jobs that apply app requests to calling assignments and publish a new table version."""

from pyspark.sql import DataFrame, SparkSession

from flockroll.functions.callings import format_interviewer_selection
from flockroll.operators import calling_changes as changes
from flockroll.operators.calling_replay import (
    apply_assignment_requests,
    replay_assignment_requests,
    filter_assignment_requests,
)
from flockroll.plans.request_batch import (
    APP_LOG,
    FORM_LOG,
    RequestBatch,
    get_pending_requests,
    unhandled,
)
from flockroll.sources.warehouse import Warehouse
from flockroll.vocabulary import STEP_DATES

ASSIGNMENTS_TABLE = "calling_assignments"
RELEASE_COLUMNS = ("released_date", "released_at", "released_by")


def _publish_steps(
    warehouse: Warehouse, batch: RequestBatch, updates: DataFrame, request_type: str
) -> DataFrame:
    """Publish the accepted updates for one request type and return all assignments."""
    batch.publish(
        batch.update(
            ASSIGNMENTS_TABLE,
            lambda df, _: changes.apply_accepted_requests(df, updates, request_type),
        )
    )
    return warehouse.read(ASSIGNMENTS_TABLE)


def calling_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply assignment requests of all types in chronological order. Returns each request's outcome.

    The other jobs in this module each handle one type, so their validation ignores earlier pending requests of
    other types.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    assignments, members, users = warehouse.read_all(
        ASSIGNMENTS_TABLE, "members", "app_users"
    )
    requests = filter_assignment_requests(unhandled(warehouse, APP_LOG, FORM_LOG))
    validated, releases = replay_assignment_requests(
        requests, assignments, members, users
    )
    batch = RequestBatch(warehouse, validated)
    replacements = batch.judged.filter("request_type = 'open_replacement'").drop(
        "member_id", "household_id"
    )
    new_assignments = changes.build_replacement_assignments(replacements, members).drop(
        "request_id"
    )
    batch.publish(
        batch.update(
            ASSIGNMENTS_TABLE,
            lambda df, log: apply_assignment_requests(df, log, releases).unionByName(
                new_assignments
            ),
        )
    )
    return batch.judged.select(
        "source", "request_id", "request_type", "target_id", "outcome"
    )


def calling_workflow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the requested status transitions in order. Returns every assignment with applied and rejected counts."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    assignments = warehouse.read(ASSIGNMENTS_TABLE)
    batch = RequestBatch(
        warehouse,
        changes.validate_status_transitions(
            get_pending_requests(warehouse, "move_calling"), assignments
        ),
    )
    updated = _publish_steps(warehouse, batch, batch.judged, "move_calling")
    state = updated.select(
        "id",
        "unit_id",
        "status",
        "approved_by",
        *STEP_DATES.values(),
        "released_at",
        "released_by",
        "updated_at",
    )
    return state.join(
        changes.count_request_outcomes(batch.judged), "id", "left"
    ).fillna(0, ["applied", "rejected"])


def calling_reverts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Revert assignments to Proposed or Discussing. Returns the reverted assignments."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    assignments = warehouse.read(ASSIGNMENTS_TABLE)
    requests = get_pending_requests(warehouse, "revert_calling")
    batch = RequestBatch(
        warehouse,
        changes.validate_status_transitions(
            requests, assignments, changes.REVERT_TRANSITIONS
        ),
    )
    updated = _publish_steps(warehouse, batch, batch.judged, "revert_calling")
    return updated.join(
        changes.count_request_outcomes(batch.judged).filter("applied > 0"), "id"
    ).select(
        "id",
        "status",
        "member_id",
        "household_id",
        "notes",
        "proposed_notes",
        "approved_by",
        "approved_date",
        "extended_date",
        "accepted_date",
        *changes.INTERVIEWER_COLUMNS,
        "interview_date",
        "updated_at",
        "applied",
    )


def propose_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert callings under discussion into proposals for the selected member. Returns the new proposals."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    assignments, members = warehouse.read_all(ASSIGNMENTS_TABLE, "members")
    requests = get_pending_requests(warehouse, "propose_candidate")
    batch = RequestBatch(
        warehouse, changes.validate_proposals(requests, assignments, members)
    )
    updated = _publish_steps(warehouse, batch, batch.judged, "propose_candidate")
    applied_requests = batch.judged.filter("outcome = 'applied'").selectExpr(
        "target_id AS id", "request_id"
    )
    return applied_requests.join(
        updated.select(
            "id", "status", "member_id", "household_id", "notes", "updated_at"
        ),
        "id",
    )


def set_apart_and_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set apart sustained members and release their predecessors if requested. Returns the changed assignments."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    assignments = warehouse.read(ASSIGNMENTS_TABLE)
    batch = RequestBatch(
        warehouse,
        changes.validate_set_aparts(
            get_pending_requests(warehouse, "set_apart"), assignments
        ),
    )
    set_apart_updates = changes.build_set_apart_updates(assignments, batch.judged)
    updated = _publish_steps(warehouse, batch, set_apart_updates, "set_apart")
    state = updated.select(
        "id",
        "calling_id",
        "member_id",
        "status",
        "set_apart_date",
        *RELEASE_COLUMNS,
        "updated_at",
    )
    return set_apart_updates.selectExpr("target_id AS id", "request_id").join(
        state, "id"
    )


def open_replacements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Open a discussion or proposals to replace a holder, leaving the holder active. Returns the inserted rows."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    assignments, members = warehouse.read_all(ASSIGNMENTS_TABLE, "members")
    requests = get_pending_requests(warehouse, "open_replacement")
    batch = RequestBatch(
        warehouse, changes.validate_replacements(requests, assignments)
    )
    written = batch.publish(
        append={
            ASSIGNMENTS_TABLE: changes.build_replacement_assignments(
                batch.judged, members
            )
        }
    )
    return written[ASSIGNMENTS_TABLE].select(
        "id",
        "request_id",
        "unit_id",
        "calling_id",
        "status",
        "member_id",
        "household_id",
        "releasing_member_id",
        "releasing_member_name",
        "notes",
        "updated_at",
    )


def calling_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive or unarchive assignments as requested by senior roles. Returns each request's outcome."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    assignments, users = warehouse.read_all(ASSIGNMENTS_TABLE, "app_users")
    requests = get_pending_requests(warehouse, "archive_calling")
    batch = RequestBatch(
        warehouse, changes.validate_archive_requests(requests, assignments, users)
    )
    _publish_steps(warehouse, batch, batch.judged, "archive_calling")
    return batch.judged.select(
        "request_id", "target_id", "outcome", "archived_at", "archived_by"
    )


def interviewer_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign interviews to a user or the bishopric, or unassign them. Returns the targeted assignments."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    assignments = warehouse.read(ASSIGNMENTS_TABLE)
    batch = RequestBatch(
        warehouse,
        changes.validate_interviewer_requests(
            get_pending_requests(warehouse, "set_interviewer"), assignments
        ),
    )
    updated = _publish_steps(warehouse, batch, batch.judged, "set_interviewer")
    invalid_counts = changes.count_request_outcomes(batch.judged).selectExpr(
        "id", "rejected AS invalid_requests"
    )
    return updated.select(
        "id",
        *changes.INTERVIEWER_COLUMNS,
        format_interviewer_selection().alias("selection"),
    ).join(invalid_counts, "id")
