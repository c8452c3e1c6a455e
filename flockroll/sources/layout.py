"""Read and write tables that are bucketed and sorted by their join keys.

Spark joins bucketed tables without a shuffle, and rows that retain their partitioning are also written back without
one. Spark only gets bucketing metadata from its catalog, so a folder is registered there just long enough to be
written or opened. The manifests remain the single source of truth for each table's location and layout.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flockroll.functions.values import sql_literal

# Let identically bucketed tables join without a shuffle whenever the join keys include the bucket keys.
PRESERVE_BUCKETING_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Also disable automatic broadcast joins, so that the tables are joined bucket by bucket.
BUCKETED_JOIN_SETTINGS = PRESERVE_BUCKETING_SETTINGS | {
    "spark.sql.autoBroadcastJoinThreshold": "-1"
}


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files intact."""
    name = f"flockroll_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class BucketLayout(NamedTuple):
    """A table's bucket ``keys`` and number of ``buckets``. The keys should be unique to avoid skew."""

    keys: Sequence[str]
    buckets: int

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.buckets, *self.keys)

    def write(self, df: DataFrame, path: str) -> None:
        """Write to a new folder. Call ``arrange`` first, as each task writes one sorted file per bucket it holds."""
        with _temp_table_name(df.sparkSession) as name:
            df.write.bucketBy(self.buckets, *self.keys).sortBy(*self.keys).saveAsTable(
                name, "parquet", path=path
            )

    def write_scratch(
        self, df: DataFrame, path: str, partition_by: str | None = None
    ) -> None:
        """Like ``write``, with zstd compression. Each ``partition_by`` value gets a subfolder ``read`` can open."""
        with _temp_table_name(df.sparkSession) as name:
            writer = df.write.bucketBy(self.buckets, *self.keys).sortBy(*self.keys)
            writer.saveAsTable(
                name, "parquet", partitionBy=partition_by, path=path, compression="zstd"
            )

    def read(self, spark: SparkSession, schema_ddl: str, path: str) -> DataFrame:
        """Read a bucketed table created by ``write`` in this or any other session."""
        keys = ", ".join(self.keys)
        with _temp_table_name(spark) as name:
            spark.sql(
                f"""CREATE TABLE {name} ({schema_ddl}) USING parquet
                CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION {sql_literal(path)}"""
            )
            return spark.table(name)
