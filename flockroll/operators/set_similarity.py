"""Exact Jaccard similarity join that finds the best candidate word sets for each query set.

Uses prefix filtering: with all words in a global order, rarest first, two sets that meet the threshold must share
a word among their first few (their *prefixes*), so an equi-join on those words finds every possible match.

When even the rarest words are hot keys, as with addresses on a long street, that join becomes quadratic. Those
candidates are instead pre-aggregated by each of their large subsets, and each query looks up its own subsets.
This avoids enumerating pairs, and a best match is counted once, under the subset equal to the full intersection.
"""

from collections.abc import Callable, Mapping
from fractions import Fraction
from itertools import combinations, takewhile
from math import ceil, comb

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
)

from flockroll.operators.sizes import max_group_rows
from flockroll.operators.skew import first_per_key, skew_join, spread_join
from flockroll.operators.tables import union_all
from flockroll.sources.scratch import stage, stage_and_measure

Aggregations = Mapping[str, Callable[[str], Column]]

# A word is a hot key if it appears in more than this many prefixes on both sides of the join.
CROWD = 64
# Limits on subset enumeration. Larger sets are always compared pairwise.
MAX_SUBSETS, MAX_SUBSET_WORDS = 10_000, 20


def _meets_threshold(overlap_expr: str, threshold: Fraction) -> str:
    """Build a SQL predicate testing an overlap against the Jaccard threshold, using integers to avoid rounding."""
    return f"{threshold.denominator}L * ({overlap_expr}) >= {threshold.numerator}L * (size + other_size - ({overlap_expr}))"


def _extract_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix words with their 1-based ``place``. Words on only one side sort first and are dropped."""
    occurrences = sets.select(
        "set_id", "is_wanted", "size", explode("words").alias("word")
    )
    pair_counts = occurrences.groupBy("word").agg(
        expr("double(count_if(is_wanted)) * count_if(NOT is_wanted) AS pairs")
    )
    return (
        skew_join(occurrences, pair_counts, ["word"])
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY set_id ORDER BY pairs, word) AS place"
        )
        .filter(
            f"pairs > 0 AND {threshold.denominator}L * (size - place + 1) >= {threshold.numerator}L * size"
        )
        .drop("pairs")
    )


def _count_overlap_by_prefix(
    sets: DataFrame,
    queries: DataFrame,
    candidates: DataFrame,
    threshold: Fraction,
    is_small: bool,
) -> DataFrame:
    """Count the ``shared`` words of each pair of sets that passes the prefix and positional filters."""
    candidate_prefixes = candidates.selectExpr(
        "word", "set_id AS other_id", "size AS other_size", "place AS other_place"
    )
    pairs = spread_join(queries, candidate_prefixes, ["word"], is_small)
    pairs = pairs.filter(
        _meets_threshold("1 + least(size - place, other_size - other_place)", threshold)
    )
    column_mapping = {
        "set_id": "other_id",
        "size": "other_size",
        "words": "other_words",
    }
    return (
        pairs.select("set_id", "other_id")
        .distinct()
        .transform(
            skew_join, sets.filter("is_wanted").select(*column_mapping), ["set_id"]
        )
        .transform(
            skew_join,
            sets.filter("NOT is_wanted").withColumnsRenamed(column_mapping),
            ["other_id"],
        )
        .withColumn("shared", F.size(array_intersect("words", "other_words")))
    )


def _subset_sizes(threshold: Fraction) -> dict[int, range]:
    """Map each set size within the enumeration limits to the overlap sizes that can meet the threshold."""
    overlap_ranges = (
        (size, range(ceil(size * threshold), size + 1))
        for size in range(1, MAX_SUBSET_WORDS + 1)
    )
    return dict(
        takewhile(
            lambda entry: sum(comb(entry[0], overlap) for overlap in entry[1])
            <= MAX_SUBSETS,
            overlap_ranges,
        )
    )


def _aggregate_by_subset(
    queries: DataFrame,
    candidates: DataFrame,
    threshold: Fraction,
    agg_exprs: list[Column],
) -> DataFrame:
    """Aggregate candidates by subset and set size, then join to each query's subsets. ``shared`` is the subset size."""
    subset_indices = [
        {"size": size, "places": indices}
        for size, overlaps in _subset_sizes(threshold).items()
        for overlap in overlaps
        for indices in combinations(range(size), overlap)
    ]
    subset_indices = broadcast(
        queries.sparkSession.createDataFrame(pa.Table.from_pylist(subset_indices))
    )
    subset = expr("transform(places, place -> words[int(place)])")
    query_subsets, candidate_subsets = (
        df.join(subset_indices, "size").withColumn("subset", subset)
        for df in (queries, candidates)
    )
    aggregated = candidate_subsets.groupBy(
        "subset", col("size").alias("other_size")
    ).agg(*agg_exprs)
    return skew_join(
        query_subsets.selectExpr("set_id", "size", "subset", "size(subset) AS shared"),
        aggregated,
        ["subset"],
    )


def find_most_similar(
    queries: DataFrame,
    candidates: DataFrame,
    threshold: Fraction,
    aggregations: Aggregations,
) -> DataFrame:
    """Find each distinct query set's highest Jaccard ``similarity`` to a candidate, if it meets ``threshold``.

    Both inputs need ``words``, a sorted array of distinct words; rows where it is null are ignored. ``aggregations``
    maps columns of ``candidates`` to functions that can be reapplied to partial results, such as sum or min. Returns
    ``words``, ``similarity``, and those aggregates over all candidate rows tied at that similarity.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    sets = stage(
        queries.selectExpr("words", "true AS is_wanted")
        .distinct()
        .unionByName(
            candidates.groupBy("words")
            .agg(*agg_exprs)
            .withColumn("is_wanted", lit(False)),
            True,
        )
        .filter("size(words) > 0")
        .withColumns({"size": F.size("words"), "set_id": monotonically_increasing_id()})
    )
    prefixes = stage(_extract_prefixes(sets, threshold))
    query_prefixes = prefixes.filter("is_wanted")
    candidate_prefixes = prefixes.filter("NOT is_wanted")

    is_short_candidate = ~col("is_wanted") & (
        col("size") <= int(max(_subset_sizes(threshold)) * threshold)
    )
    query_count = count_if("is_wanted")
    word_stats, metrics = stage_and_measure(
        prefixes.groupBy("word").agg(
            (least(query_count, count_if(is_short_candidate)) > CROWD).alias(
                "is_crowded"
            ),
            (query_count.cast("double") * (count("*") - query_count)).alias("pairs"),
        ),
        crowded=count_if("is_crowded"),
        most_pairs=expr("coalesce(max(pairs), 0)"),
    )
    overlap_dfs = []
    if metrics["crowded"]:
        hot_candidates = skew_join(
            prefixes.filter(is_short_candidate),
            word_stats.filter("is_crowded"),
            ["word"],
            "left_semi",
        )
        hot_candidates = stage(sets.join(hot_candidates, "set_id", "left_semi"))
        hot_candidate_words = (
            candidate_prefixes.join(hot_candidates, "set_id", "left_semi")
            .select("word")
            .distinct()
        )
        hot_queries = sets.join(
            skew_join(query_prefixes, hot_candidate_words, ["word"], "left_semi"),
            "set_id",
            "left_semi",
        )
        overlap_dfs.append(
            _aggregate_by_subset(hot_queries, hot_candidates, threshold, agg_exprs)
        )
        candidate_prefixes = candidate_prefixes.join(
            hot_candidates, "set_id", "left_anti"
        )
    is_small = metrics["most_pairs"] <= max_group_rows(sets.sparkSession)
    overlap_dfs.append(
        _count_overlap_by_prefix(
            sets, query_prefixes, candidate_prefixes, threshold, is_small
        )
    )

    columns = [
        "set_id",
        "shared / (size + other_size - shared) AS similarity",
        *aggregations,
    ]
    matches = union_all(
        df.filter(_meets_threshold("shared", threshold)).selectExpr(*columns)
        for df in overlap_dfs
    )
    best_matches = first_per_key(
        matches.groupBy("set_id", "similarity").agg(*agg_exprs),
        ["set_id"],
        [desc("similarity")],
    )
    return sets.select("set_id", "words").join(best_matches, "set_id").drop("set_id")
