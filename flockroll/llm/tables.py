"""Utilities for reading corpus tables and processing their text in size-bounded blocks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from flockroll.llm.arrays import batch_ranges_by_size
from flockroll.operators.sizes import is_spread, largest_group_size
from flockroll.operators.skew import first_per_key
from flockroll.session import with_settings
from flockroll.sources.scratch import stage

Batches = Iterator[pa.RecordBatch]

BLOCK_BYTES = 1 << 20

# Spark config for intermediate steps. By default, Spark retains shuffle files until the next garbage collection,
# so disk usage accumulates across steps, and it holds several copies of 64 MB Arrow batches off-heap.
STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ID and keep the row with the greatest ``content_col`` value for each ID.

    The duplicate check scans only the ID column, so a table without duplicates is not shuffled.
    """
    df = df.filter(col(id_col).isNotNull())
    if largest_group_size(df.select(id_col), [id_col]) <= 1:
        return df
    struct_df = df.select(struct("*").alias("row"))
    order_by = [col(f"row.{content_col}").desc_nulls_last(), to_json("row")]
    return first_per_key(struct_df, [f"row.{id_col}"], order_by).select("row.*")


def as_bytes(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return coalesce(col(col_name).cast("binary"), lit(b"")).alias(col_name)


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document, with its ``doc_id`` and its ``text`` as bytes."""
    return deduplicate_by_id(docs.select("doc_id", "text")).select(
        col("doc_id").cast("bigint"), as_bytes("text")
    )


def ensure_parallelism(df: DataFrame, partition_key: str = "doc_id") -> DataFrame:
    """Repartition a table if it has so few files that most cores would be idle."""
    return (
        df
        if is_spread(df)
        else df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_key
        )
    )


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Batches:
    """Split batches into blocks of about ``block_bytes`` of ``text``. An oversized text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        for start, end in batch_ranges_by_size(sizes, block_bytes):
            yield batch.slice(start, end - start)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of texts. It must return a dict of columns matching ``schema``."""

    def process_batches(batches: Batches) -> Batches:
        return (
            pa.record_batch(func(block))
            for block in split_into_blocks(batches, block_bytes)
        )

    return df.mapInArrow(process_batches, schema)


def map_text_column(
    func: Callable[[pa.Array], np.ndarray],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` in blocks through an Arrow UDF. Filtering on the result needs no shuffle."""

    @arrow_udf(return_type)
    def run(texts: pa.Array) -> pa.Array:
        blocks = split_into_blocks([pa.record_batch({"text": texts})], block_bytes)
        return pa.array(np.concatenate([func(block["text"]) for block in blocks]))

    return run(as_bytes("text"))


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and clean up the shuffle files used to compute it."""
    with with_settings(df.sparkSession, STEP_SPARK_CONF):
        return stage(df)


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Deduplicate and anti-join ``docs`` on ``doc_id``, preserving all columns. ``rejected_df`` can be any size."""
    docs = deduplicate_by_id(docs)
    rejected_ids = checkpoint_and_clean_shuffle(rejected_df.select("doc_id")).hint(
        "merge"
    )
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded object with its class definition, so executors do not need the class installed."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


@contextmanager
def lent(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Yield a broadcast that is destroyed on exit. Checkpoint or collect dependent results inside the context."""
    broadcast = share(spark, value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def split_for_broadcast(
    df: DataFrame, keys: Sequence[str], row_size: Column, part_bytes: int
) -> list[DataFrame]:
    """Hash-partition rows with unique ``keys`` into one or more DataFrames small enough to broadcast.

    Each part's size is verified: excluding its largest row, ``row_size`` sums to at most ``part_bytes``.
    """
    num_parts = ceil((df.agg(F.sum(row_size)).first()[0] or 1) / part_bytes)
    if num_parts == 1:
        return [df]
    df = checkpoint_and_clean_shuffle(df)
    while True:
        part_col = pmod(xxhash64(*keys), lit(num_parts))
        part_sizes = dict(
            df.groupBy(part_col).agg(F.sum(row_size) - F.max(row_size)).collect()
        )
        if max(part_sizes.values()) <= part_bytes:
            return [df.filter(part_col == part_id) for part_id in sorted(part_sizes)]
        num_parts += ceil(num_parts / 8)
