"""Helpers for reading tables as streams and running micro-batch queries."""

import logging
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from time import sleep

from pyspark.sql import DataFrame, SparkSession

from flockroll.schemas import TABLES, to_ddl
from flockroll.sources.folders import Folder
from flockroll.sources.scratch import scratch_space
from flockroll.sources.warehouse import Warehouse, empty_table

logger = logging.getLogger(__name__)


def read_stream(
    spark: SparkSession, table: str, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` as a file stream with the table's schema, oldest file first."""
    if not Folder(spark, f"{data_dir}/{table}.parquet").exists():
        raise FileNotFoundError(f"There is no {table}.parquet to follow in {data_dir}")
    reader = spark.readStream.schema(to_ddl(TABLES[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that the path can match a single file; a literal path would have to be a directory.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def polls(poll_seconds: int | None) -> Iterator[datetime]:
    """Yield the start time of each poll: once, or indefinitely with a sleep of ``poll_seconds`` between polls.

    After processing all pending files, a caller can advance its clock to this time without getting ahead of any of them.
    """
    yield datetime.now(UTC)
    while poll_seconds:
        sleep(poll_seconds)
        yield datetime.now(UTC)


def follow(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handle: Callable[[DataFrame], None],
    mode: str = "append",
    poll_seconds: int | None = None,
    keep_versions: int | None = None,
) -> None:
    """Call ``handle`` on each micro-batch, resuming from the checkpoint for ``name``.

    Blocks until all available data is processed or, with ``poll_seconds``, until the query is stopped.
    With ``keep_versions``, older versions published by this run are expired after each batch.
    """
    # Batches use the stream's private session. A union with this rebinds them to the caller's, which has AQE enabled.
    empty_df = empty_table(warehouse.spark, dict(stream.dtypes))

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        logger.info("Stream %s takes in batch %d", name, batch_id)
        warehouse.refresh()
        with scratch_space(warehouse.spark):
            handle(empty_df.union(batch))
        if keep_versions is not None:
            warehouse.expire(keep_versions)

    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
