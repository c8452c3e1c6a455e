"""Maintain members' current contact values from a stream of requests that may be late or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count

from flockroll.functions.people import get_contact_value
from flockroll.functions.values import empty_to_null, null_safe_text_equals
from flockroll.operators.requests import latest_request_agg
from flockroll.operators.tables import upsert
from flockroll.sources.scratch import stage
from flockroll.sources.warehouse import Warehouse
from flockroll.streaming.runner import follow, read_stream
from flockroll.vocabulary import CONTACT_FIELDS


def get_latest_edits(requests_df: DataFrame) -> DataFrame:
    """Return the latest edit (``last``) and the deduplicated edit count for each member and contact field."""
    return (
        requests_df.filter(
            (col("request_type") == "edit_contact")
            & col("field_name").isin(*CONTACT_FIELDS)
        )
        .select(
            "request_id",
            "unit_id",
            "target_id",
            "field_name",
            "requested_at",
            "new_value",
        )
        .dropDuplicates(["request_id"])
        .groupBy("unit_id", col("target_id").alias("member_id"), "field_name")
        .agg(
            latest_request_agg("new_value").alias("last"),
            count("*").alias("edit_count"),
        )
    )


def compare_with_stored(edits_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Keep edits that match a member in the same unit, and flag those that differ from the stored value."""
    stored_df = members_df.select(
        "unit_id",
        col("id").alias("member_id"),
        array(*CONTACT_FIELDS).alias("contacts"),
    )
    return edits_df.join(stored_df, ["unit_id", "member_id"]).select(
        "unit_id",
        "member_id",
        "field_name",
        "last.request_id",
        "last.requested_at",
        empty_to_null("last.new_value").alias("current_value"),
        "edit_count",
        (~null_safe_text_equals("last.new_value", get_contact_value("contacts"))).alias(
            "differs"
        ),
    )


def stream_contact_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Ingest new contact edits, upsert each micro-batch into ``current_contacts``, and return that table.

    A duplicate request can arrive arbitrarily late, so all edit request IDs are retained in the streaming state.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)

    def upsert_batch(batch_df: DataFrame) -> None:
        batch_df = stage(batch_df)
        updates_df = compare_with_stored(
            batch_df, warehouse.part("members", batch_df).rows
        )
        merged = warehouse.part("current_contacts", batch_df).changed(
            upsert, updates_df, ["member_id", "field_name"]
        )
        warehouse.publish({"current_contacts": merged})

    edits_df = get_latest_edits(
        read_stream(spark, "app_requests", data_dir, files_per_batch)
    )
    follow(
        edits_df,
        warehouse,
        "contact_edits",
        upsert_batch,
        "update",
        poll_seconds,
        keep_versions,
    )
    return warehouse.read("current_contacts").drop("unit_id")
