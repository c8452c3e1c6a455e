"""Buffer export rows until their pull stops receiving data.

Importing a partial pull produces false move-outs and renames, and importing the remainder does not undo them. Pulls
have no completion marker, so the gate waits for an inactivity gap. Session windows on ``received_at`` group each pull's
rows into *deliveries*, and a watermark closes them. Buffered rows stay in their source files. Only the file paths
are stored, so state size does not depend on a pull's row count.
"""

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, session_window

from flockroll.operators.exports import (
    PULL_KEY,
    ROW_ID_COLUMNS,
    ROW_KEY,
    filter_rows_by_pulls,
)
from flockroll.operators.skew import first_per_key, skew_join
from flockroll.operators.tables import align_to_schema, union_all
from flockroll.session import with_settings
from flockroll.sources.scratch import scratch_space, stage, stage_and_measure
from flockroll.sources.warehouse import Warehouse
from flockroll.streaming.runner import follow, polls, read_stream

# Merge session windows within each partition before the shuffle.
MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


class DeliveryClosePolicy(NamedTuple):
    """Settings that determine when a delivery closes. See ``gate_pulls`` for details."""

    quiet_minutes: int
    disorder_minutes: int
    drain: bool
    by_clock: bool


def _delivery_window(quiet_minutes: int) -> Column:
    return session_window("received_at", f"{quiet_minutes} minutes")


def _build_delivery_events(
    exports: DataFrame, quiet_minutes: int, disorder_minutes: int
) -> DataFrame:
    """Stream each row's pull key, ``file`` and arrival time, plus each closed delivery's last arrival (null ``file``)."""
    arrivals = exports.selectExpr(
        *PULL_KEY, "_metadata.file_path AS file", "received_at"
    )
    # The extra millisecond keeps a row that arrives exactly at the window end in the same delivery.
    watermarked = arrivals.withWatermark(
        "received_at", f"{disorder_minutes} minutes 1 millisecond"
    )
    sessions = watermarked.groupBy(*PULL_KEY, _delivery_window(quiet_minutes)).agg(
        F.max("received_at").alias("last_at")
    )
    return arrivals.toDF(*PULL_KEY, "file", "last_at").union(
        sessions.selectExpr(*PULL_KEY, "string(NULL)", "last_at")
    )


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ROW_KEY, ["received_at"])


def _exclude_delivered_rows(
    warehouse: Warehouse, rows: DataFrame, pulls: DataFrame, has_prior_deliveries: bool
) -> DataFrame:
    """Drop rows that were already included in an earlier delivery of their pull."""
    if not has_prior_deliveries:
        return rows
    delivered = union_all(warehouse.read_all("released_exports", "late_exports"))
    return rows.join(
        filter_rows_by_pulls(delivered, pulls.filter("earlier > 0")),
        ROW_KEY,
        "left_anti",
    )


def _release_deliveries(
    warehouse: Warehouse,
    held_files: DataFrame,
    due_pulls: DataFrame,
    quiet_minutes: int,
) -> None:
    """Publish the deliveries up to each due pull's ``last_at`` and the remaining held files as a single version."""
    prior_deliveries = (
        warehouse.read("deliveries")
        .groupBy(*PULL_KEY)
        .agg(F.max("delivery_no").alias("earlier"))
    )
    pulls, counts = stage_and_measure(
        due_pulls.groupBy(*PULL_KEY)
        .agg(F.max("last_at").alias("until"))
        .join(prior_deliveries, PULL_KEY, "left")
        .fillna(0, ["earlier"]),
        due=count("*"),
        known=count_if(col("earlier") > 0),
    )
    if not counts["due"]:
        warehouse.publish({"held_files": held_files})
        return
    files = held_files.join(pulls, PULL_KEY, "left_semi")
    has_prior_deliveries = counts["known"] > 0
    due_rows = skew_join(
        warehouse.read_files("roster_exports", files), pulls, PULL_KEY
    ).filter("received_at <= until")
    # Sessionize on keys and timestamps only. Full rows are shuffled only for pulls with duplicates or late rows.
    keys = due_rows.groupBy(*ROW_ID_COLUMNS, "earlier").agg(
        F.min("received_at").alias("received_at"), count("*").alias("copies")
    )
    new_keys = _exclude_delivered_rows(warehouse, keys, pulls, has_prior_deliveries)
    window_spec = "PARTITION BY unit_id, pull_ts ORDER BY opened_at"
    deliveries = stage(
        new_keys.groupBy(*PULL_KEY, "earlier", _delivery_window(quiet_minutes))
        .agg(count("*").alias("row_count"), expr("max(copies) > 1 AS has_copies"))
        .selectExpr(
            "*", "session_window.start AS opened_at", "session_window.end AS closed_at"
        )
        .withColumn("delivery_no", expr(f"earlier + row_number() OVER ({window_spec})"))
        .selectExpr("*", "IF(delivery_no = 1, 'released', 'late') AS outcome")
    )
    first_deliveries = deliveries.filter("outcome = 'released'").select(
        *PULL_KEY, "closed_at", "has_copies"
    )
    release_candidates = skew_join(
        due_rows, first_deliveries.filter("NOT has_copies"), PULL_KEY
    ).unionByName(
        _deduplicate_rows(
            skew_join(due_rows, first_deliveries.filter("has_copies"), PULL_KEY)
        )
    )
    late_pull_rows = skew_join(
        due_rows,
        deliveries.filter("outcome = 'late'").select(*PULL_KEY),
        PULL_KEY,
        "left_semi",
    )
    late_candidates = _exclude_delivered_rows(
        warehouse, _deduplicate_rows(late_pull_rows), pulls, has_prior_deliveries
    )
    appends = {
        "deliveries": deliveries,
        "released_exports": release_candidates.filter("received_at < closed_at"),
        "late_exports": skew_join(
            late_candidates, first_deliveries, PULL_KEY, "left"
        ).filter("(received_at < closed_at) IS NOT TRUE"),
    }
    remaining_files = (
        held_files.join(pulls, PULL_KEY, "left")
        .filter("(last_at <= until) IS NOT TRUE")
        .select(*held_files.columns)
    )
    warehouse.publish(
        {"held_files": remaining_files},
        {name: align_to_schema(name, df) for name, df in appends.items()},
    )


def _process_batch(warehouse: Warehouse, quiet_minutes: int, batch: DataFrame) -> None:
    """Add a micro-batch's files to ``held_files`` and release the deliveries that it closes."""
    last_at = F.max("last_at").alias("last_at")
    events, counts = stage_and_measure(
        batch.groupBy(*PULL_KEY, "file").agg(last_at), entries=count("*")
    )
    if not counts["entries"]:
        return
    closed = events.filter("file IS NULL").drop("file")
    held_files = (
        warehouse.read("held_files")
        .unionByName(events.filter("file IS NOT NULL"))
        .distinct()
    )
    # Rows behind the watermark open no session. Release them once a later delivery closes and a batch adds no more.
    is_overdue = col("last_at") <= closed.agg(last_at).scalar()
    overdue = (
        held_files.groupBy(*PULL_KEY)
        .agg(last_at)
        .filter(is_overdue)
        .join(events, PULL_KEY, "left_anti")
    )
    _release_deliveries(warehouse, held_files, closed.union(overdue), quiet_minutes)


def _flush_held_pulls(warehouse: Warehouse, quiet_minutes: int, is_due: Column) -> None:
    """Release the held pulls whose ``last_at`` satisfies ``is_due``, without waiting for the watermark."""
    held_files = warehouse.read("held_files")
    due_pulls = (
        held_files.groupBy(*PULL_KEY)
        .agg(F.max("last_at").alias("last_at"))
        .filter(is_due)
    )
    # An idle gate publishes only an initial version, which lets readers identify the directory as gate output.
    if not (warehouse.has("held_files") and due_pulls.isEmpty()):
        _release_deliveries(warehouse, held_files, due_pulls, quiet_minutes)


def run_gate(
    warehouse: Warehouse,
    exports: DataFrame,
    policy: DeliveryClosePolicy,
    poll_seconds: int | None,
    keep_versions: int | None,
    after_batch: Callable[[], None] = lambda: None,
) -> None:
    """Run the gate on a stream of export rows, calling ``after_batch`` whenever pulls may have been released."""
    events = _build_delivery_events(
        exports, policy.quiet_minutes, policy.disorder_minutes
    )

    def handle_batch(batch: DataFrame) -> None:
        _process_batch(warehouse, policy.quiet_minutes, batch)
        after_batch()

    def run_query(poll_seconds: int | None = None) -> None:
        with with_settings(warehouse.spark, MERGE_BEFORE_SHUFFLE):
            follow(
                events,
                warehouse,
                "gate",
                handle_batch,
                poll_seconds=poll_seconds,
                keep_versions=keep_versions,
            )

    def flush(is_due: Column) -> None:
        with scratch_space(warehouse.spark):
            _flush_held_pulls(warehouse, policy.quiet_minutes, is_due)
            after_batch()
        if keep_versions is not None:
            warehouse.expire(keep_versions)

    if policy.by_clock:
        for now in polls(poll_seconds):
            run_query()
            flush(
                col("last_at")
                < now
                - timedelta(minutes=policy.quiet_minutes + policy.disorder_minutes)
            )
    else:
        run_query(poll_seconds)
    if policy.drain:
        flush(lit(True))


def gate_pulls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    quiet_minutes: int = 10,
    disorder_minutes: int = 0,
    drain: bool = False,
    by_clock: bool = False,
    keep_versions: int | None = None,
) -> DataFrame:
    """Buffer incoming export rows until their pull is inactive, then release each pull once. Return all deliveries.

    A delivery is a session of one pull's rows with gaps of at most ``quiet_minutes``. It closes when any later row
    advances event time past that gap plus ``disorder_minutes``, the allowance for out-of-order files.
    With ``by_clock``, wall-clock time also closes deliveries, so the last pull does not wait for the next one.
    ``drain`` assumes that no more data will arrive and closes all open deliveries at the end of the run.

    A pull's first delivery is ``released``. Any batch or streaming import that uses ``output_dir`` as its data
    directory reads only those rows. Subsequent deliveries are ``late``, and their rows are stored in ``late_exports``.
    Redelivered rows are deduplicated by earliest arrival. Files listed in ``held_files`` must not be moved or deleted.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    exports = read_stream(spark, "roster_exports", data_dir, files_per_batch)
    run_gate(
        warehouse,
        exports,
        DeliveryClosePolicy(quiet_minutes, disorder_minutes, drain, by_clock),
        poll_seconds,
        keep_versions,
    )
    return warehouse.read("deliveries")
