"""Nightly entry point that processes all pending app requests."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, struct, when

from flockroll.operators.actors import with_actor_as_of_request
from flockroll.operators.calling_replay import CHANGE_TYPES
from flockroll.operators.policies import matches_declared_write, is_request_allowed
from flockroll.operators.requests import actor_has_role, apply_validation_rules
from flockroll.operators.skew import skew_join
from flockroll.operators.tables import align_to_schema
from flockroll.plans.access import administration
from flockroll.plans.callings import workflow
from flockroll.plans.edits import inserts, updates
from flockroll.plans.quality import repairs
from flockroll.plans.request_batch import APP_LOG, FORM_LOG, RequestBatch, unhandled
from flockroll.sources.scratch import (
    scratch_folder,
    scratch_space,
    stage,
    stage_and_measure,
)
from flockroll.sources.warehouse import Warehouse
from flockroll.vocabulary import OFFICE_ROLES

MEMBER_EDIT_TYPES = ("edit_contact", "edit_friend")


class Step(NamedTuple):
    """A pipeline step: a job, the request types it handles and the processing phase (``turn``) it covers."""

    job: Callable[[SparkSession, str, str], object]
    types: tuple[str, ...]
    turn: int = 0


def _build_member_edit_step(phase: int) -> Step:
    return Step(
        lambda *args: updates.edit_members(Warehouse(*args), f"turn = {phase}"),
        MEMBER_EDIT_TYPES,
        phase,
    )


def _build_promotion_step(phase: int) -> Step:
    return Step(
        lambda *args: inserts.promote(Warehouse(*args), f"turn = {phase}"),
        ("promote_friend",),
        phase,
    )


# Inserts run before updates, and updates before deletes. A promotion reads a Friend's name and address, a merge reads
# their names, and either can come first. Promotions therefore run in two phases, before and after the merges, and
# member edits run in four phases interleaved with those steps. Role and account changes run last.
STEPS = (
    Step(inserts.add_friends, ("add_friend",)),
    _build_member_edit_step(0),
    _build_promotion_step(0),
    _build_member_edit_step(1),
    Step(inserts.log_visits, ("add_record",)),
    Step(inserts.add_tasks_and_callings, ("add_record",)),
    Step(inserts.visit_task_intake, ("record_visit", "assign_task")),
    Step(inserts.confidential_notes, ("add_note",)),
    Step(partial(updates.field_edits, move_pins=True), ("edit_field",)),
    Step(workflow.calling_requests, (*CHANGE_TYPES, "open_replacement", "remove_row")),
    Step(repairs.merge_duplicate_members, ("merge_member",)),
    _build_member_edit_step(2),
    _build_promotion_step(2),
    _build_member_edit_step(3),
    Step(updates.row_removals, ("remove_row",)),
    Step(
        lambda *args: administration.apply_user_changes(Warehouse(*args)),
        ("set_role", "delete_user"),
    ),
)
REQUEST_TYPES = frozenset().union(*(step.types for step in STEPS))


def _assign_turns(validated: DataFrame) -> DataFrame:
    """Add the processing phase ``turn``: 2 for edits and promotions made after the member's last merge, otherwise 0.

    An edit moves to the next phase if it was made after the member's promotion in the same phase.
    """
    member_keys = ["target_id", "unit_id"]
    order_key = struct("requested_at", "request_id", "source")
    authorized = validated.filter(f"outcome IS NULL AND source = '{APP_LOG}'")
    promotions = authorized.filter(
        (col("request_type") == "promote_friend") & actor_has_role(*OFFICE_ROLES)
    )
    merge_member_id = explode(array("target_id", "new_value"))
    merges = authorized.filter("request_type = 'merge_member'").withColumn(
        "target_id", merge_member_id
    )
    joined = skew_join(
        validated,
        stage(promotions.groupBy(*member_keys).agg(F.min(order_key).alias("promoted"))),
        member_keys,
        "left",
    )
    joined = skew_join(
        joined,
        stage(merges.groupBy(*member_keys).agg(F.max(order_key).alias("merged"))),
        member_keys,
        "left",
    )
    base_phase, promotion_phase = (
        when(key > col("merged"), 2).otherwise(0)
        for key in (order_key, col("promoted"))
    )
    edit_phase = when(
        (order_key > col("promoted")) & (base_phase == promotion_phase), base_phase + 1
    ).otherwise(base_phase)
    request_type = col("request_type")
    phase = (
        when(request_type.isin(*MEMBER_EDIT_TYPES), edit_phase)
        .when(request_type == "promote_friend", base_phase)
        .otherwise(0)
    )
    return joined.select(*validated.columns, phase.alias("turn"))


def _authorize_requests(warehouse: Warehouse) -> tuple[str, set[tuple[str, int]]]:
    """Reject and log pending requests that are unauthorized or do not match their declared write.

    Returns a data directory containing only the authorized requests with their actors, and the set of their
    (request type, phase) pairs. Requests that arrive later are not in that directory, so they cannot bypass this check.
    """
    pending = stage(
        unhandled(warehouse, APP_LOG, FORM_LOG).filter(
            col("request_type").isin(*REQUEST_TYPES)
        )
    )
    with_actors = with_actor_as_of_request(
        pending, pending.filter(col("source") == APP_LOG), warehouse.read("app_users")
    )
    validated, metrics = stage_and_measure(
        _assign_turns(
            stage(
                apply_validation_rules(
                    with_actors,
                    denied=is_request_allowed(),
                    mislabelled=matches_declared_write(),
                )
            )
        ),
        refused=count("outcome"),
        kinds=expr(
            "collect_set(IF(outcome IS NULL, request_type || ' ' || turn, NULL))"
        ),
    )
    if metrics["refused"]:
        RequestBatch(
            warehouse,
            align_to_schema(
                "request_log", validated.filter("outcome IS NOT NULL")
            ).distinct(),
        ).publish()
    authorized = validated.filter("outcome IS NULL").drop("outcome")
    logs = {log: authorized.filter(col("source") == log) for log in (APP_LOG, FORM_LOG)}
    type_phase_pairs = {
        (request_type, int(phase))
        for request_type, phase in map(str.split, metrics["kinds"])
    }
    return (
        warehouse.with_inputs(logs, scratch_folder(warehouse.spark)),
        type_phase_pairs,
    )


def apply_all_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the pending requests from both logs and return request counts by type and outcome.

    A request is ``denied`` if the row-level policies forbid it for the actor's role at request time. The exceptions
    are ``PRIVILEGED_REQUESTS``: bishops can set roles and delete users, and office roles can merge members. A request
    is ``mislabelled`` if its table and operation do not match its type, so it cannot select a different policy.

    A member's edits, promotion and merge are applied in chronological order, as are all requests on calling
    assignments. Other requests are processed one type at a time. A late-arriving edit does not overwrite fields that
    newer edits wrote in earlier runs. Households are geocoded again when their address is edited. Each step publishes
    a version, so an interrupted run resumes with the remaining requests.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    with scratch_space(spark):
        authorized_dir, type_phase_pairs = _authorize_requests(warehouse)
        for step in (
            step
            for step in STEPS
            if any(
                (request_type, step.turn) in type_phase_pairs
                for request_type in step.types
            )
        ):
            with scratch_space(spark):
                step.job(spark, authorized_dir, warehouse.root)
    warehouse.refresh()
    remaining = (
        unhandled(warehouse, APP_LOG, FORM_LOG)
        .select("source", "request_id", "request_type")
        .distinct()
    )
    requests = warehouse.read("request_log").unionByName(
        remaining, allowMissingColumns=True
    )
    outcomes = requests.fillna("unhandled", ["outcome"])
    return outcomes.groupBy("request_type", "outcome").agg(count("*").alias("requests"))
