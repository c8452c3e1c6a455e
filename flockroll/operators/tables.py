"""Lookups, keyed updates and inserts on immutable tables."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    struct,
    when,
)

from flockroll.functions.values import ColumnOrName, column, or_empty
from flockroll.operators.sizes import has_hot_key, is_small
from flockroll.operators.skew import skew_join
from flockroll.schemas import TABLES
from flockroll.sources.scratch import stage

# The Bloom filter is capped at this many 64-bit words regardless of key count, so it can always be broadcast.
SIEVE_WORDS = 1 << 19


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), frames)


def filter_by_units(rows: DataFrame, units: DataFrame) -> DataFrame:
    """Return the rows whose ``unit_id`` is in ``units``."""
    return skew_join(rows, units, ["unit_id"], "left_semi")


def exclude_units(rows: DataFrame, units: DataFrame) -> DataFrame:
    """Return the rows whose ``unit_id`` is not in ``units``."""
    return skew_join(rows, units, ["unit_id"], "left_anti")


def replace_units(rows: DataFrame, units: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Replace the rows whose ``unit_id`` is in ``units`` with ``new_rows``."""
    return new_rows.unionByName(exclude_units(rows, units))


def upsert(rows: DataFrame, new_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Insert ``new_rows``, replacing any existing rows with the same ``keys``."""
    return new_rows.unionByName(rows.join(new_rows, keys, "left_anti"))


def prefilter_children(children: DataFrame, key: str, parents: DataFrame) -> DataFrame:
    """Filter child rows before they are collected into per-parent lists by the foreign key ``key``.

    Null keys are always dropped. A placeholder id can cause heavy skew, so if there is a hot key,
    orphaned rows are dropped too, to avoid collecting a large list that would be discarded.
    """
    non_null_children = children.filter(f"{key} IS NOT NULL")
    if not has_hot_key(non_null_children, [key]):
        return non_null_children
    return skew_join(
        non_null_children, parents.selectExpr(f"id AS {key}"), [key], "left_semi"
    )


def split_by_candidate_keys(
    table: DataFrame, naming: DataFrame, key: str, join_cols: Sequence[str] = ("id",)
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows where any of ``join_cols`` may match ``naming[key]``, and all other rows.

    A broadcast single-hash Bloom filter avoids shuffling the table, but allows false positives.
    """

    def hash_to_word_and_mask(name: str) -> tuple[Column, Column]:
        hash_sql = f"xxhash64(string({name}))"
        return expr(f"pmod(shiftright({hash_sql}, 6), {SIEVE_WORDS})"), expr(
            f"shiftleft(1L, int({hash_sql} & 63))"
        )

    word_index, bit_mask = hash_to_word_and_mask(key)
    bloom_filter = naming.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    flagged = table.withColumn("_named", lit(False))
    for word_index, bit_mask in map(hash_to_word_and_mask, join_cols):
        is_set = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
        flagged = flagged.join(
            broadcast(bloom_filter), word_index == col("_word"), "left"
        )
        flagged = flagged.withColumn("_named", col("_named") | is_set).drop(
            *bloom_filter.columns
        )
    return flagged.filter("_named").drop("_named"), flagged.filter("NOT _named").drop(
        "_named"
    )


def narrowed_to(
    table: DataFrame, naming: DataFrame, key: str, link: str = "id"
) -> DataFrame:
    """Drop most non-matching rows before joining ``table[link]`` to ``naming[key]``, unless the table is small."""
    return (
        table
        if is_small(table)
        else split_by_candidate_keys(table, naming, key, [link])[0]
    )


def transform_matching_rows(
    table: DataFrame,
    naming: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    join_cols: Sequence[str] = ("id",),
) -> DataFrame:
    """Apply ``transform``, which must affect only rows where one of ``join_cols`` matches an ``id`` in ``naming``.

    Unless the table is small, most other rows bypass the transform to avoid being shuffled.
    """
    if is_small(table):
        return transform(table)
    candidates, unaffected = split_by_candidate_keys(table, naming, "id", join_cols)
    return transform(candidates).unionByName(unaffected)


def lookup_columns(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    same_unit: bool = False,
    **wanted: ColumnOrName,
) -> DataFrame:
    """Add columns from the row of ``table`` whose id equals ``rows[key]``; null if there is no match.

    Each keyword maps an output column name to an expression on ``table``. With ``same_unit``, the
    ``unit_id`` must match as well.
    """
    scope = ["unit_id"] if same_unit else []
    lookup_cols = [column(value).alias(name) for name, value in wanted.items()]
    lookup = table.select(*scope, col("id").alias(key), *lookup_cols)
    # A primary key cannot be skewed, and a plain join lets the next step reuse its partitioning.
    return (
        rows.join(lookup, [key, *scope], "left")
        if key == "id"
        else skew_join(rows, lookup, [key, *scope], "left")
    )


def find_references(
    rows: DataFrame, targets: DataFrame, *foreign_keys: str
) -> DataFrame:
    """Return a ``unit_id`` and ``id`` for each reference to an id in ``targets``. Foreign keys may be arrays."""
    id_arrays = (
        col(name) if dtype.startswith("array") else array(name)
        for name, dtype in rows.select(*foreign_keys).dtypes
    )
    references = rows.select(
        "unit_id", explode(concat(*map(or_empty, id_arrays))).alias("id")
    )
    return skew_join(
        narrowed_to(references, targets, "id"), targets, ["id"], "left_semi"
    )


def update_rows(
    table: DataFrame, changes: DataFrame, values: Mapping[str, Column] | None = None
) -> DataFrame:
    """Update the rows of ``table`` that match a row in ``changes`` by ``id``.

    By default, each non-id column of ``changes`` overwrites the column of the same name, even with null.
    Otherwise ``values`` gives the update expressions, which may use existing columns and the ``change`` struct.
    Unless the table is small, rows that cannot match bypass the join to avoid being shuffled.
    """
    change_cols = [name for name in changes.columns if name != "id"]
    values = values or {name: col(f"change.{name}") for name in change_cols}
    change_structs, has_change = (
        changes.select("id", struct(*change_cols).alias("change")),
        col("change").isNotNull(),
    )
    update_exprs = {
        name: when(has_change, value).otherwise(col(name))
        for name, value in values.items()
    }

    def apply_updates(rows: DataFrame, change_structs: DataFrame) -> DataFrame:
        return (
            rows.join(change_structs, "id", "left")
            .withColumns(update_exprs)
            .drop("change")
        )

    if is_small(table):
        return apply_updates(table, change_structs)
    change_structs = stage(change_structs)
    candidates, unaffected = split_by_candidate_keys(table, change_structs, "id")
    return apply_updates(candidates, change_structs).unionByName(unaffected)


def exclude_ids(table: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``table`` whose ``id`` is not in ``excluded``."""
    ids = excluded.select("id") if is_small(table) else stage(excluded.select("id"))
    return transform_matching_rows(
        table, ids, lambda rows: rows.join(ids, "id", "left_anti")
    )


def align_to_schema(table: str, rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Select and cast columns to match the table's schema, then append ``extra_cols``. Missing columns are null."""
    existing_cols = set(rows.columns)
    cast_exprs = (
        f"CAST({name if name in existing_cols else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in TABLES[table].items()
    )
    return rows.selectExpr(*cast_exprs, *extra_cols)


def assert_empty(invalid_rows: DataFrame, message: str) -> None:
    """Raise a ``ValueError`` with a sample row if ``invalid_rows`` is not empty."""
    sample_row = invalid_rows.first()
    if sample_row is not None:
        raise ValueError(f"{message}: {sample_row.asDict()}")
