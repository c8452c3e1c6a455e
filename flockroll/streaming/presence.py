"""Emit events when a person goes missing from their unit's pulls and when they reappear.

An absent person has no row, so their state must be updated by pulls that do not contain them.
State keyed by person would never be triggered, and state keyed by unit would put a whole unit into one
task. State is therefore stored in a table and joined with each micro-batch.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lead,
    negative,
    unix_micros,
)

from flockroll.operators.exports import HAS_NAME, PULL_KEY, filter_rows_by_pulls
from flockroll.operators.history import PERSON_KEY
from flockroll.operators.matching import NAME_KEY
from flockroll.operators.skew import skew_join
from flockroll.operators.tables import (
    align_to_schema,
    filter_by_units,
    exclude_units,
    replace_units,
)
from flockroll.sources.scratch import stage, stage_and_measure
from flockroll.sources.warehouse import Warehouse
from flockroll.streaming.pulls import Archive, read_export_events
from flockroll.streaming.runner import follow
from flockroll.vocabulary import PRESENCE_GRACE


def _add_deadlines(pulls: DataFrame, grace: timedelta) -> DataFrame:
    """Add ``overdue_at`` to each pull: the timestamp of the unit's first pull more than ``grace`` later."""
    after_grace_window = (
        Window.partitionBy("unit_id")
        .orderBy(negative(unix_micros("pull_ts")))
        .rangeBetween(
            Window.unboundedPreceding, -(grace // timedelta(microseconds=1)) - 1
        )
    )
    return pulls.withColumn("overdue_at", F.min("pull_ts").over(after_grace_window))


def track_presence(
    state: DataFrame,
    listings: DataFrame,
    pulls: DataFrame,
    grace: timedelta = PRESENCE_GRACE,
) -> DataFrame:
    """Combine stored and new observations, and flag whether the person went missing before ``next_seen``.

    Only observations followed by an absence and each person's latest observation are returned.
    """
    observations = state.selectExpr(
        *PERSON_KEY, "last_seen_at AS pull_ts", "is_missing AS reported"
    ).unionByName(listings.selectExpr(*PERSON_KEY, "pull_ts", "false AS reported"))
    return (
        skew_join(observations, _add_deadlines(pulls, grace), PULL_KEY)
        .withColumn(
            "next_seen",
            lead("pull_ts").over(Window.partitionBy(*NAME_KEY).orderBy("pull_ts")),
        )
        .withColumn(
            "went_missing",
            expr("coalesce(overdue_at < next_seen, overdue_at IS NOT NULL)"),
        )
        .filter("went_missing OR next_seen IS NULL")
        .withColumnRenamed("pull_ts", "last_seen_at")
    )


def presence_events(observations: DataFrame) -> DataFrame:
    """Return the ``missing`` and ``restored`` events for each absence, excluding those emitted by earlier batches."""
    events_expr = "stack(2, IF(reported, NULL, overdue_at), 'missing', next_seen, 'restored') AS (pull_ts, event)"
    return (
        observations.filter("went_missing")
        .selectExpr(*PERSON_KEY, events_expr, "last_seen_at")
        .filter("pull_ts IS NOT NULL")
    )


def check_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    """Read a micro-batch's pulls in full, and publish the resulting presence events and state.

    Data at or before a unit's last checked pull can invalidate later results, so that unit is recomputed from its
    first pull. This is the only case in which events are replaced instead of appended.
    """
    archive = Archive(warehouse)
    checked = warehouse.read("presence_checks")
    is_late = col("pull_ts") <= col("last_logged")
    pending_pulls = archive.unseen_pulls(batch, checked)
    pending_pulls, counts = stage_and_measure(
        pending_pulls, pulls=count("*"), late=count_if(is_late)
    )
    if not counts["pulls"]:
        if archive.to_record:
            warehouse.publish(append=archive.to_record)
        return
    state = warehouse.part("presence_state", pending_pulls)
    late_pulls = pending_pulls.filter(is_late)
    all_checks = (
        filter_by_units(checked, pending_pulls)
        .select(*PULL_KEY)
        .union(pending_pulls.select(*PULL_KEY))
    )
    prior_state = filter_by_units(state.rows, pending_pulls)
    pulls = pending_pulls
    if counts["late"]:
        all_checks = all_checks.distinct()
        prior_state = exclude_units(prior_state, late_pulls)
        pulls = filter_by_units(all_checks, late_pulls).union(
            pending_pulls.select(*PULL_KEY)
        )

    listings = (
        filter_rows_by_pulls(archive.files_of(pulls), pulls)
        .filter(HAS_NAME)
        .select(*PULL_KEY, "full_name")
        .distinct()
    )
    observations = stage(track_presence(prior_state, listings, all_checks))
    next_state = observations.filter("next_seen IS NULL").selectExpr(
        *PERSON_KEY, "last_seen_at", "went_missing AS is_missing"
    )
    replace = {
        "presence_state": state.changed(replace_units, pending_pulls, next_state)
    }
    append = {
        "presence_checks": align_to_schema("presence_checks", pending_pulls),
        "presence_events": presence_events(observations),
    }
    if counts["late"]:
        events = warehouse.part("presence_events", pending_pulls)
        replace["presence_events"] = events.changed(
            replace_units, late_pulls, append.pop("presence_events")
        )
    warehouse.publish(replace, append | archive.to_record)


def stream_presence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Check each incoming pull for people who went missing or reappeared. Return all events so far.

    The result matches processing all pulls in timestamp order, however their rows are split across files and batches.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    arrivals = read_export_events(warehouse, data_dir, files_per_batch)
    follow(
        arrivals,
        warehouse,
        "presence",
        partial(check_batch, warehouse),
        "append",
        poll_seconds,
        keep_versions,
    )
    return warehouse.read("presence_events")
