"""Table and group size estimates that operators use to choose an execution plan.

Sizes only select between equivalent plans and never affect the results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockroll.functions.values import ColumnOrName
from flockroll.sources.scratch import stage

MAX_GROUP_ROWS_SETTING = "spark.flockroll.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000

# Rows contain a random ID or personal details, so they cannot compress much below this size.
MIN_BYTES_PER_ROW = 16

# Parquet row groups are commonly at least this large, and each is read by a single task.
ROW_GROUP_BYTES = 32 << 20


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df`` without running a job or relisting files."""
    # PySpark has no public API for plan statistics.
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).computeStats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def count_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without copying their paths into Python."""
    return len(df._jdf.inputFiles())


def is_small(df: DataFrame) -> bool:
    """Check whether input file sizes alone show that ``df`` fits in a single task."""
    return source_bytes(df) <= max_group_rows(df.sparkSession) * MIN_BYTES_PER_ROW


def is_large(df: DataFrame) -> bool:
    """Check whether the input files of ``df`` are large enough for at least one row group per core."""
    return (
        source_bytes(df)
        >= df.sparkSession.sparkContext.defaultParallelism * ROW_GROUP_BYTES
    )


def is_spread(df: DataFrame) -> bool:
    """Check whether scanning ``df`` is guaranteed to produce at least one partition per core."""
    return (
        is_large(df)
        or count_files(df) >= df.sparkSession.sparkContext.defaultParallelism
    )


def stage_for_reuse(df: DataFrame) -> DataFrame:
    """Stage ``df`` for repeated reads if it is large. Smaller inputs are cheaper to recompute."""
    return stage(df) if is_large(df) else df


def largest_group_size(df: DataFrame, keys: Sequence[ColumnOrName]) -> int:
    """Return the row count of the largest group, or 0 if ``df`` is empty."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def has_hot_key(df: DataFrame, keys: Sequence[ColumnOrName]) -> bool:
    """Check whether any key has too many rows for a single task."""
    return not is_small(df) and largest_group_size(df, keys) > max_group_rows(
        df.sparkSession
    )
