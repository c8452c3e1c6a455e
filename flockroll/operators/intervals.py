"""Sweep-line operators for date intervals.

Intervals are represented as *deltas*: a ``change`` of +1 on the ``day`` an interval starts, and -1 on the first day
after it. Deltas are aggregated per day before sorting, so every window partition has at most one row per calendar
day, regardless of how many intervals a key has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lag, lead, lit


def intervals_to_deltas(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert half-open ``[start, end)`` intervals to deltas. A null ``end`` means the interval is open-ended."""
    unpivot_sql = "stack(2, start, 1L, end, -1L) AS (day, change)"
    return (
        intervals.filter("(end <= start) IS NOT TRUE")
        .selectExpr(*keys, unpivot_sql)
        .filter("day IS NOT NULL")
    )


def _compute_running_depth(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the net ``change`` per key and day, and ``depth``, the running count of active intervals."""
    daily_deltas = deltas.groupBy(*keys, "day").agg(F.sum("change").alias("change"))
    return daily_deltas.withColumn(
        "depth", F.sum("change").over(Window.partitionBy(*keys).orderBy("day"))
    )


def merge_intervals(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping and adjacent intervals and return the resulting deltas."""
    merged_delta_sql = "bigint(depth > 0) - bigint(depth - change > 0) AS change"
    return (
        _compute_running_depth(deltas, keys)
        .selectExpr(*keys, "day", merged_delta_sql)
        .filter("change != 0")
    )


def build_constant_depth_periods(
    deltas: DataFrame, keys: Sequence[str], last_day: date
) -> DataFrame:
    """Return each key's maximal periods of constant ``depth``, from its first delta (even if 0) through ``last_day``."""
    key_window = Window.partitionBy(*keys).orderBy("day")
    depths = _compute_running_depth(
        deltas.filter(col("day") <= last_day), keys
    ).withColumn("before", lag("depth").over(key_window))
    to_date = coalesce(date_sub(lead("day").over(key_window), 1), lit(last_day))
    period_starts = depths.filter("depth IS DISTINCT FROM before")
    return period_starts.select(
        *keys, col("day").alias("from_date"), to_date.alias("to_date"), "depth"
    )
