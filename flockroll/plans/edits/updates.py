"""Jobs that apply app requests to update or delete existing rows.

A late-arriving edit is marked ``superseded`` if a previous run already applied a newer edit to the same field.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from flockroll.operators import edits, friend_forms
from flockroll.operators.policies import DELETABLE_TABLES
from flockroll.operators.requests import get_requests_by_type
from flockroll.plans.maps.addresses import geocode_edited_households
from flockroll.plans.request_batch import (
    APP_LOG,
    FORM_LOG,
    RequestBatch,
    get_pending_edits,
    unhandled,
)
from flockroll.sources.scratch import scratch_space, stage_and_measure
from flockroll.sources.warehouse import Changes, Warehouse


def _build_target_changes(
    batch: RequestBatch, transform: Callable[[DataFrame, DataFrame, str], DataFrame]
) -> Changes:
    """Build changes only for the tables targeted by accepted requests."""
    changes = {}
    for target in batch.targets:
        changes |= batch.update(
            edits.stored_table(target), partial(transform, target=target)
        )
    return changes


def contact_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply contact edits to members. Returns the changes logged for the clerk to enter upstream manually."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    members = warehouse.read("members")
    batch = RequestBatch(
        warehouse,
        edits.validate_contact_edits(
            get_pending_edits(warehouse, "edit_contact"), members
        ),
    )
    written = batch.publish(
        replace=batch.update("members", edits.apply_contact_edits),
        append={"member_contact_changes": edits.build_contact_change_log(batch.judged)},
    )
    return written["member_contact_changes"].select(
        "request_id",
        "unit_id",
        "member_id",
        "field_name",
        "old_value",
        "new_value",
        "changed_by",
        "changed_at",
        "synced_to_lcr",
    )


def _apply_field_edits(
    warehouse: Warehouse, requests: DataFrame, move_pins: bool
) -> RequestBatch:
    tables = warehouse.read_by_name(*map(edits.stored_table, edits.EDITABLE_FIELDS))
    batch = RequestBatch(warehouse, edits.validate_field_edits(requests, tables))
    changes = _build_target_changes(batch, edits.apply_field_edits)
    if move_pins and "households" in batch.targets:
        changes |= geocode_edited_households(warehouse, batch)[0]
    batch.publish(changes)
    return batch


def field_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    move_pins: bool = False,
) -> DataFrame:
    """Apply single-field edits to the five editable tables. Returns each request's outcome.

    If ``move_pins`` is set, households with an edited address are geocoded again, as in ``household_address_edits``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    return _apply_field_edits(
        warehouse, get_pending_edits(warehouse, "edit_field"), move_pins
    ).judged.select(
        "request_id",
        "target_table",
        "target_id",
        "field_name",
        "outcome",
        "old_value",
        "written_value",
    )


def field_edit_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    move_pins: bool = False,
) -> DataFrame:
    """Backfill single-field edits, one version per arrival week. Returns the outcome of every edit processed so far.

    Weeks start on Monday in UTC, and an edit delivered twice is assigned to the earlier week. Each version matches what
    a run at the end of that week would have published, and the last has the same values as one ``field_edits`` run.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    pending = unhandled(warehouse, APP_LOG).filter("request_type = 'edit_field'")
    # The Unix epoch was a Thursday, so offset by 3 days to start weeks on Monday.
    arrival_week = expr(
        "floor((unix_seconds(min(received_at)) / 86400 + 3) / 7) AS week"
    )
    with scratch_space(spark):
        request_weeks, metrics = stage_and_measure(
            pending.groupBy("request_id").agg(arrival_week), weeks=collect_set("week")
        )
        for week in sorted(metrics["weeks"]):
            requests_in_week = request_weeks.filter(col("week") == week)
            _apply_field_edits(
                warehouse,
                get_pending_edits(warehouse, "edit_field").join(
                    requests_in_week, "request_id", "left_semi"
                ),
                move_pins,
            )
    processed = warehouse.read("request_log").filter("request_type = 'edit_field'")
    return processed.select(
        "request_id", "target_table", "target_id", "field_name", "outcome"
    )


def friend_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply full-form edits to Friends. Returns every Friend with the number of edits ``applied`` in this run.

    Friends do not exist in the upstream system, so no changes are logged for the clerk to enter.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    users, members, gazetteer = warehouse.read_all("app_users", "members", "gazetteer")
    requests = get_pending_edits(warehouse, "edit_friend", source=FORM_LOG)
    batch = RequestBatch(
        warehouse, friend_forms.validate_friend_edits(requests, users, members)
    )
    batch.publish(
        batch.update(
            "members", partial(friend_forms.apply_friend_edits, gazetteer=gazetteer)
        )
    )
    return friend_forms.summarize_friends(
        *warehouse.read_all("members", "households"), batch.accepted
    )


def edit_members(warehouse: Warehouse, predicate: str = "true") -> RequestBatch:
    """Publish the pending contact edits and Friend forms that match the SQL ``predicate`` as one version."""
    users, members, gazetteer = warehouse.read_all("app_users", "members", "gazetteer")
    contact_requests = edits.validate_contact_edits(
        get_pending_edits(warehouse, "edit_contact").filter(predicate), members
    )
    form_requests = get_pending_edits(warehouse, "edit_friend", source=FORM_LOG).filter(
        predicate
    )
    form_requests = friend_forms.validate_friend_edits(form_requests, users, members)
    batch = RequestBatch(
        warehouse, contact_requests.unionByName(form_requests, allowMissingColumns=True)
    )
    batch.publish(
        replace=batch.update(
            "members", partial(friend_forms.apply_member_edits, gazetteer=gazetteer)
        ),
        append={
            "member_contact_changes": edits.build_contact_change_log(
                batch.judged.filter("request_type = 'edit_contact'")
            )
        },
    )
    return batch


def member_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply contact edits and Friend forms in chronological order (last write wins). Returns each request's outcome."""
    validated = edit_members(Warehouse(spark, data_dir, output_dir)).judged
    return validated.select(
        "source", "request_id", "request_type", "target_id", "outcome"
    )


def row_removals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the delete requests from both logs, subject to the row-level policies.

    Returns each request's outcome.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    tables = warehouse.read_by_name(*DELETABLE_TABLES)
    users = warehouse.read("app_users")
    requests = get_requests_by_type(
        unhandled(warehouse, APP_LOG, FORM_LOG), "remove_row"
    )
    batch = RequestBatch(warehouse, edits.validate_deletions(requests, users, tables))
    batch.publish(_build_target_changes(batch, edits.apply_removals))
    return batch.judged.select(
        "source", "request_id", "target_table", "target_id", "outcome"
    )
