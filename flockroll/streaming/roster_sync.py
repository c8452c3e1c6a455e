"""Streaming import of roster pulls."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnull, lit, when

from flockroll.operators.exports import PULL_KEY
from flockroll.operators.tables import align_to_schema
from flockroll.plans.roster.importer import (
    import_pulls,
    summarize_imported_members,
    filter_valid_pulls,
    with_last_applied,
)
from flockroll.sources.scratch import new_folder, stage, stage_and_measure
from flockroll.sources.warehouse import Warehouse
from flockroll.streaming.gate import DeliveryClosePolicy, run_gate
from flockroll.streaming.pulls import Archive, read_export_events
from flockroll.streaming.runner import follow, read_stream


def classify_arrivals(
    warehouse: Warehouse, archive: Archive, batch: DataFrame, only_sound: bool
) -> DataFrame:
    """Assign an ``outcome`` to each unprocessed pull of a batch's units.

    A pull is ``skipped`` if a newer one arrived before it. With ``only_sound``, it is ``held`` if it fails validation.
    """
    pulls = archive.unseen_pulls(batch, warehouse.read("pull_log")).withColumn(
        "is_sound", lit(True)
    )
    if only_sound:
        pulls = stage(pulls)
        valid_pulls = filter_valid_pulls(
            warehouse, archive.files_of(pulls), pulls
        ).withColumn("is_sound", lit(True))
        pulls = pulls.drop("is_sound").join(valid_pulls, PULL_KEY, "left")
    arrival_window = Window.partitionBy("unit_id").orderBy("arrived_at", "pull_ts")
    latest_pull_ts = greatest(
        F.max(when(col("is_sound"), col("pull_ts"))).over(arrival_window),
        "last_applied",
    )
    outcome = (
        when(isnull("is_sound"), "held")
        .when(col("pull_ts") < latest_pull_ts, "skipped")
        .otherwise("applied")
    )
    return with_last_applied(warehouse, pulls).select(
        *PULL_KEY, "rows_read", outcome.alias("outcome")
    )


def sync_batch(
    warehouse: Warehouse,
    batch: DataFrame,
    only_sound: bool = False,
    **import_options: bool,
) -> None:
    """Import a micro-batch's pulls in full, and log those that are skipped or held."""
    archive = Archive(warehouse)
    is_applied = col("outcome") == "applied"
    classified = classify_arrivals(warehouse, archive, batch, only_sound)
    pulls, counts = stage_and_measure(classified, passed_over=count_if(~is_applied))
    import_pulls(
        warehouse,
        archive.files_of(pulls.filter(is_applied)),
        pulls.filter(is_applied),
        **import_options,
    )
    unapplied_log = (
        {"pull_log": align_to_schema("pull_log", pulls.filter(~is_applied))}
        if counts["passed_over"]
        else {}
    )
    if appends := unapplied_log | archive.to_record:
        warehouse.publish(append=appends)


def stream_roster_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    guard_splits: bool = False,
    require_seen: bool = False,
    only_sound: bool = False,
    keep_versions: int | None = None,
) -> DataFrame:
    """Import each incoming pull once, unless a newer one arrived first. Return one row per member.

    A pull is read from all files that contain its rows, and recorded in ``pull_log`` as applied, skipped or held.
    If more rows arrive later, it is reclassified and logged again: either reimported in full, or skipped if it has
    since been superseded. This does not roll back the partial import, so use ``gated_roster_sync`` if pulls arrive
    in multiple parts. All other behavior matches ``roster_import``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    arrivals = read_export_events(warehouse, data_dir, files_per_batch)
    sync = partial(
        sync_batch,
        warehouse,
        only_sound=only_sound,
        guard_splits=guard_splits,
        require_seen=require_seen,
    )
    follow(
        arrivals,
        warehouse,
        "roster_sync",
        sync,
        poll_seconds=poll_seconds,
        keep_versions=keep_versions,
    )
    return summarize_imported_members(warehouse)


def gated_roster_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    quiet_minutes: int = 10,
    disorder_minutes: int = 0,
    drain: bool = False,
    by_clock: bool = False,
    guard_splits: bool = False,
    require_seen: bool = False,
    only_sound: bool = False,
    keep_versions: int | None = None,
) -> DataFrame:
    """Import each pull once it stops receiving rows, to avoid partial imports. Return one row per member.

    Combines ``gate_pulls`` and ``stream_roster_sync`` in one stream: each batch ends by importing the pulls it released.
    The gate's tables, including ``deliveries`` and ``late_exports``, are stored in ``<output_dir>/gate``. The last
    pull is held until a later row arrives, unless ``by_clock`` or ``drain`` is set.
    """
    root = output_dir or new_folder(spark)
    gate_warehouse = Warehouse(spark, data_dir, f"{root}/gate")
    if not gate_warehouse.has("held_files"):
        gate_warehouse.publish({"held_files": gate_warehouse.read("held_files")})
    warehouse, imported_version = Warehouse(spark, gate_warehouse.root, root), 0
    sync = partial(
        sync_batch,
        warehouse,
        only_sound=only_sound,
        guard_splits=guard_splits,
        require_seen=require_seen,
    )

    def import_released() -> None:
        nonlocal imported_version
        if imported_version == gate_warehouse.written_in("released_exports"):
            return
        warehouse.refresh()
        sync(gate_warehouse.read("deliveries").select(*PULL_KEY))
        imported_version = gate_warehouse.written_in("released_exports")
        if keep_versions is not None:
            warehouse.expire(keep_versions)

    exports = read_stream(spark, "roster_exports", data_dir, files_per_batch)
    policy = DeliveryClosePolicy(quiet_minutes, disorder_minutes, drain, by_clock)
    run_gate(
        gate_warehouse, exports, policy, poll_seconds, keep_versions, import_released
    )
    return summarize_imported_members(warehouse)
