"""Incrementally update each household's visit recency as visits are logged."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flockroll.functions.dates import recency_band
from flockroll.operators.outreach import aggregate_household_visits
from flockroll.operators.tables import upsert
from flockroll.sources.scratch import stage
from flockroll.sources.warehouse import Warehouse, to_bucketed_part
from flockroll.streaming.runner import follow, read_stream
from flockroll.vocabulary import REPORT_DATE


def compute_household_recency(
    households: DataFrame, totals: DataFrame, as_of: date
) -> DataFrame:
    """Return every household with its visit totals and recency band."""
    return (
        households.select("id", "unit_id")
        .join(totals, "id", "left")
        .fillna(0, ["visit_count"])
        .withColumn("band", recency_band("last_visit_date", as_of))
        .withColumnRenamed("id", "household_id")
    )


def stream_visit_recency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    as_of: date = REPORT_DATE,
    keep_versions: int | None = None,
) -> DataFrame:
    """Ingest newly logged visits and publish ``visit_recency`` after each batch. Return the current recency.

    Visits are often logged weeks late, so there is no watermark. The state is one row per household.
    A batch rewrites only the buckets of the affected households. The table is fully rebuilt only on a run's
    first batch, since the date may have changed, and when another job has modified the households.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    last_household_paths = None

    def publish_batch(updates: DataFrame) -> None:
        nonlocal last_household_paths
        updates, households = stage(updates), warehouse.read("households")
        if last_household_paths == warehouse.paths("households"):
            recency_updates = stage(
                compute_household_recency(
                    households.join(updates, "id", "left_semi"), updates, as_of
                )
            )
            recency = warehouse.part(
                "visit_recency", recency_updates, "household_id"
            ).changed(upsert, recency_updates, ["household_id"])
        else:
            totals = upsert(warehouse.read("visit_totals"), updates, ["id"])
            recency = to_bucketed_part(
                compute_household_recency(households, totals, as_of), "household_id"
            )
        totals = warehouse.part("visit_totals", updates, "id").changed(
            upsert, updates, ["id"]
        )
        warehouse.publish({"visit_totals": totals, "visit_recency": recency})
        last_household_paths = warehouse.paths("households")

    running_totals = aggregate_household_visits(
        read_stream(spark, "visits", data_dir, files_per_batch)
    )
    follow(
        running_totals,
        warehouse,
        "visit_recency",
        publish_batch,
        "update",
        poll_seconds,
        keep_versions,
    )
    return compute_household_recency(
        *warehouse.read_all("households", "visit_totals"), as_of
    )
