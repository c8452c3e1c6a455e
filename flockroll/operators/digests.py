"""Compare tables with their copies by content, using a hash tree over key ranges.

A range's digest is the sum of its row hashes, so it is independent of row order and file layout, and each task
pre-aggregates before the shuffle. Identical tables need only one scan each. Mismatched ranges are subdivided
until they are small, and only their rows are joined. The probability of missing a difference is 2**-64.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, lit, shiftrightunsigned, struct

from flockroll.operators.skew import skew_join
from flockroll.operators.tables import union_all
from flockroll.sources.scratch import stage, stage_and_measure
from flockroll.sources.warehouse import Tables

# Each tree level extends the key hash prefix by this many bits.
BITS_PER_LEVEL = 12
ROWS_PER_LEAF = 256

RANGE_KEY = ["table_name", "key_range"]
DIFFERENCE_TYPES = ("missing", "extra", "repeated", "changed")


def _compute_table_digests(table_name: str, df: DataFrame) -> DataFrame:
    # Spark's hash skips nulls, including those in arrays, so null positions are hashed along with the values.
    value_exprs = (
        f"to_json({column})" if dtype.startswith("array") else column
        for column, dtype in df.dtypes
    )
    null_mask = f"array({', '.join(f'{column} IS NULL' for column in df.columns)})"
    id_expr = "id" if "id" in df.columns else "string(NULL) AS id"
    digests = df.selectExpr(
        f"'{table_name}' AS table_name",
        id_expr,
        f"xxhash64({null_mask}, {', '.join(value_exprs)}) AS digest",
    )
    return digests.selectExpr("*", "IF(id IS NULL, digest, xxhash64(id)) AS key_hash")


def compute_row_digests(tables: Tables) -> DataFrame:
    """Return each row's ``table_name``, ``id`` and ``digest``. A row without an id is keyed by its content."""
    return union_all(
        _compute_table_digests(table_name, df) for table_name, df in tables.items()
    )


def _key_range(prefix_bits: int) -> Column:
    return shiftrightunsigned("key_hash", 64 - prefix_bits).alias("key_range")


def range_digests(digests: DataFrame, prefix_bits: int = BITS_PER_LEVEL) -> DataFrame:
    """Compute one tree level: each range's ``row_count`` and the sums of its digests' high and low 32 bits."""
    sum_exprs = "sum(shiftright(digest, 32)) AS high", "sum(digest & 4294967295) AS low"
    return digests.groupBy("table_name", _key_range(prefix_bits)).agg(
        count("*").alias("row_count"), *map(expr, sum_exprs)
    )


def find_mismatched_ranges(
    source_ranges: DataFrame, copy_ranges: DataFrame
) -> DataFrame:
    """Return the ranges whose digests differ between the two sides, with the larger ``row_count``."""
    digest = struct("row_count", "high", "low")
    is_equal = ((count("*") == 2) & (F.min(digest) == F.max(digest))).alias("is_equal")
    compared = (
        source_ranges.unionByName(copy_ranges)
        .groupBy(*RANGE_KEY)
        .agg(F.max("row_count").alias("row_count"), is_equal)
    )
    return compared.filter("NOT is_equal").drop("is_equal")


def get_rows_in_mismatched_ranges(sources: Tables, copies: Tables) -> DataFrame:
    """Return both sides' row digests in the smallest mismatched ranges. ``is_copy`` identifies the side."""
    digests = union_all(
        compute_row_digests(tables).withColumn("is_copy", lit(tables is copies))
        for tables in (sources, copies)
    )
    for prefix_bits in range(BITS_PER_LEVEL, 64, BITS_PER_LEVEL):
        level_digests = (
            range_digests(digests.filter(side_filter), prefix_bits)
            for side_filter in ("NOT is_copy", "is_copy")
        )
        ranges, metrics = stage_and_measure(
            find_mismatched_ranges(*level_digests),
            mean_rows=expr("coalesce(avg(row_count), 0)"),
        )
        if not metrics["mean_rows"]:
            return digests.limit(0)
        digests = stage(
            skew_join(
                digests.select("*", _key_range(prefix_bits)),
                ranges,
                RANGE_KEY,
                "left_semi",
            ).drop("key_range")
        )
        if metrics["mean_rows"] <= ROWS_PER_LEAF:
            break
    return digests


def _with_changed_columns(
    source: DataFrame, copy: DataFrame, changed_rows: DataFrame
) -> DataFrame:
    dfs_by_alias = {"ours": source, "theirs": copy}
    source_rows, copy_rows = (
        skew_join(df, changed_rows, ["id"], "left_semi").select(
            "id", struct("*").alias(alias)
        )
        for alias, df in dfs_by_alias.items()
    )
    diff_exprs = ", ".join(
        f"IF(ours.{column} <=> theirs.{column}, NULL, '{column}')"
        for column in sorted(source.columns)
    )
    joined = changed_rows.join(source_rows, "id").join(copy_rows, "id")
    return joined.selectExpr(
        *changed_rows.columns, f"array_compact(array({diff_exprs})) AS changed_columns"
    )


def find_differences(sources: Tables, copies: Tables) -> DataFrame:
    """Return each ``table_name`` and ``id`` where a copy differs from its source. Source ids must be unique.

    ``problem`` is the first of ``DIFFERENCE_TYPES`` that applies, and a changed row lists its ``changed_columns``.
    Comparison is null-safe, NaN equals NaN, and array order is significant.
    """
    difference_type_expr = """CASE
        WHEN count_if(is_copy) = 0 THEN 'missing'
        WHEN count_if(NOT is_copy) = 0 THEN 'extra'
        WHEN count_if(is_copy) > 1 THEN 'repeated'
        WHEN min(digest) != max(digest) THEN 'changed'
    END AS problem"""
    differences, metrics = stage_and_measure(
        get_rows_in_mismatched_ranges(sources, copies)
        .groupBy("table_name", "id")
        .agg(expr(difference_type_expr))
        .filter("problem IS NOT NULL"),
        changed=expr("collect_set(IF(problem = 'changed', table_name, NULL))"),
    )
    changed_dfs = (
        _with_changed_columns(
            sources[name],
            copies[name],
            differences.filter(f"problem = 'changed' AND table_name = '{name}'"),
        )
        for name in metrics["changed"]
    )
    other_differences = differences.filter("problem != 'changed'").withColumn(
        "changed_columns", array().cast("array<string>")
    )
    return union_all([other_differences, *changed_dfs])
