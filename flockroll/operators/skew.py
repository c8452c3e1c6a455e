"""Skew-aware ranking and joins for data in which one group may be far too large for a single task.

Aggregates and top-k filters are reduced map-side before the shuffle, and Spark can split a skewed
lookup join written with ``skew_join``. That leaves windows over whole groups and many-to-many
joins. The operators for those check the largest group first: they use the plain implementation
when it is safe, and otherwise distribute each group across many tasks. Both return the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lag,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from flockroll.functions.values import ColumnOrName
from flockroll.operators.sizes import has_hot_key, max_group_rows
from flockroll.session import task_count
from flockroll.sources.scratch import stage


def top_per_key(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    output_col: str = "seq",
) -> DataFrame:
    """Return the first ``limit`` rows of each group with row numbers. The limit is also applied before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(output_col, row_number).filter(
        f"{output_col} <= {int(limit)}"
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group. Null keys form their own group."""
    return top_per_key(rows, keys, order_by, 1, "_position").drop("_position")


def _join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, comparison: str
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        comparison.format(left=key, right=alias) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join using null-safe equality, so null keys match each other."""
    return _join_on(left, right, keys, how, "{left} <=> {right}")


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: bool = True,
) -> DataFrame:
    """Equi-join ``rows``, whose join keys may be heavily skewed, to ``lookup``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream
    step relies on the join's output partitioning. An aggregated input or a subsequent window silently
    disables that optimization. Joining on an expression equivalent to the key prevents partitioning reuse.
    If no key can be ``hot``, a plain join is used, which can reuse the existing partitioning of both sides.
    """
    comparison = (
        "greatest({left}, {left}) = greatest({right}, {right})"
        if hot
        else "{left} = {right}"
    )
    return _join_on(rows, lookup, keys, how, comparison)


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "seq",
    hot: bool | None = None,
    dtype: str = "int",
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not produce ties.

    Pass ``hot`` when skew is already known from a table that is cheaper to check. Skewed data is
    range-partitioned, and each row number is the row's position in its partition plus its group's row
    count in earlier partitions. The window then processes only one count per partition and group.
    """
    if not (has_hot_key(rows, keys) if hot is None else hot):
        return rows.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast(dtype),
        )
    partitioned = stage(
        rows.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - col("_rows")
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(*keys, "_range", (preceding_count + 1 - col("_first")).alias("_shift"))
    )
    joined = join_null_safe(partitioned, offsets, [*keys, "_range"])
    return joined.withColumn(output_col, expr("_place + _shift").cast(dtype)).drop(
        "_range", "_place", "_shift"
    )


def number_within_unit(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    source_table: DataFrame,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-unit row number, ``seq``, to a report with at most one row per row of ``source_table``."""
    return number_rows(
        rows,
        ["unit_id", *also_by],
        order_by,
        hot=has_hot_key(source_table, ["unit_id"]),
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_col: str,
    output_col: str,
    hot: bool | None = None,
) -> DataFrame:
    """Add the lag of ``value_col`` within each group as ``output_col``; null for the group's first row."""
    if not (has_hot_key(rows, keys) if hot is None else hot):
        return rows.withColumn(
            output_col,
            lag(value_col).over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    numbered = number_rows(rows, keys, order_by, "_number", hot=True, dtype="bigint")
    lagged = numbered.select(
        *keys, (col("_number") + 1).alias("_number"), col(value_col).alias(output_col)
    )
    return join_null_safe(numbered, lagged, [*keys, "_number"], "left").drop("_number")


def forward_fill(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    hot: bool | None = None,
) -> DataFrame:
    """Fill nulls in ``value_cols`` with the last preceding non-null value in the group.

    Skewed data is range-partitioned, and each partition is seeded with the last non-null values of earlier ones.
    """

    def last_non_null(
        name: str,
        group_cols: Sequence[str],
        sort_cols: Sequence[str],
        end: int = Window.currentRow,
    ) -> Column:
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, end)
        )
        return last(name, ignorenulls=True).over(window)

    if not (has_hot_key(rows, keys) if hot is None else hot):
        return rows.withColumns(
            {name: last_non_null(name, keys, order_by) for name in value_cols}
        )
    partitioned = stage(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    last_values = (
        max_by(name, when(isnotnull(name), struct(*order_by))).alias(name)
        for name in value_cols
    )
    seeds = struct(
        *(last_non_null(name, keys, ["_range"], -1).alias(name) for name in value_cols)
    ).alias("_start")
    seeded = join_null_safe(
        partitioned,
        partitioned.groupBy(*range_keys).agg(*last_values).select(*range_keys, seeds),
        range_keys,
    )
    fill_exprs = {
        name: coalesce(last_non_null(name, range_keys, order_by), col("_start")[name])
        for name in value_cols
    }
    return seeded.withColumns(fill_exprs).drop("_range", "_start")


def spread_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], skip_salting: bool = False
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to distribute their output across tasks.

    Spark sizes join tasks by their input, which is a poor estimate for a many-to-many join. For a key
    with too many output rows, left rows are hashed into salt buckets and right rows are replicated to
    each bucket. ``skip_salting`` skips the check when the right side is known to have few rows per key.
    """
    keys = list(keys)
    if skip_salting:
        return skew_join(left, right, keys)
    spark = left.sparkSession
    left_counts = left.groupBy(*keys).agg(count("*").alias("_left"))
    right_counts = right.groupBy(*keys).agg(count("*").alias("_right"))
    required_buckets = ceil(col("_left") / max_group_rows(spark) * col("_right"))
    num_tasks = task_count(spark)
    hot_keys = stage(
        left_counts.join(right_counts, keys)
        .select(
            *keys,
            least(required_buckets, col("_left"), lit(4 * num_tasks)).alias("_slices"),
        )
        .filter("_slices > 1")
    )
    if hot_keys.isEmpty():
        return skew_join(left, right, keys)
    num_buckets = coalesce("_slices", lit(1))
    salted = left.join(hot_keys, keys, "left").withColumn(
        "_slice", pmod(xxhash64(*left.columns), num_buckets)
    )
    replicated = right.join(hot_keys, keys, "left").withColumn(
        "_slice", explode(sequence(lit(0), num_buckets - 1))
    )
    salted, replicated = (
        side.drop("_slices").repartition(num_tasks, *keys, "_slice")
        for side in (salted, replicated)
    )
    return salted.join(replicated, [*keys, "_slice"]).drop("_slice")
