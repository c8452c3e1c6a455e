"""Exact top-k inner product search using distributed histogram selection.

Candidates stay in their partitions, and queries are broadcast in size-bounded batches. The full score matrix is
never stored, sorted or shuffled. Each query tracks a range known to contain its k-th highest score. Each pass over
the candidates builds a histogram of that range and narrows it to the bin where the cumulative count from the top
reaches k. Once the range is a single value, a final pass selects the scores at or above that threshold.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, sumprod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, lit, size, transform, when

from flockroll.llm.arrays import is_run_start
from flockroll.llm.tables import (
    Batches,
    lent,
    split_for_broadcast,
    ensure_parallelism,
    deduplicate_by_id,
    checkpoint_and_clean_shuffle,
)
from flockroll.operators.skew import top_per_key
from flockroll.operators.tables import union_all

# Sentinel score for a query matched against itself.
NO_SCORE = np.iinfo(np.int64).min
MAX_SCORE = np.iinfo(np.int64).max
# Vector norms are inflated by this factor so that rounding errors cannot make a bound too small.
MARGIN = 1 + 1e-9
SCORES_PER_STEP = 1 << 19
PART_BYTES = 64 << 20


class VectorBatch(NamedTuple):
    """Vectors stored as matrix rows, sorted by ID. Shorter vectors are zero-padded."""

    ids: np.ndarray
    matrix: np.ndarray
    norms: np.ndarray


class ScoreBlock(NamedTuple):
    """Scores against a block of candidates. ``queries`` holds row indices into the query batch."""

    queries: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Non-finite values become null, excluding the vector from search."""
    return transform(
        embedding,
        lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * scale)),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by ID, add a ``norm`` column and drop vectors that are null or contain nulls."""
    vectors = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    norm = (
        expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
        * MARGIN
    )
    deduplicated_df = ensure_parallelism(
        deduplicate_by_id(vectors, "vec_id", "vector"), "vec_id"
    )
    return checkpoint_and_clean_shuffle(
        deduplicated_df.withColumn("norm", norm)
    ).filter("norm IS NOT NULL")


def _to_vector_batch(table: pa.Table) -> VectorBatch:
    ids, vectors, norms = (
        column.combine_chunks() for column in table.sort_by("vec_id").columns
    )
    dims = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(ids), dims.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < dims[:, None]] = vectors.flatten().to_numpy()
    return VectorBatch(ids.to_numpy(), matrix, norms.to_numpy())


def _inner_products(queries: VectorBatch, candidates: VectorBatch) -> np.ndarray:
    dim = min(queries.matrix.shape[1], candidates.matrix.shape[1])
    query_matrix = queries.matrix[:, :dim]
    candidate_matrix = candidates.matrix[:, :dim]
    is_self_match = queries.ids[:, None] == candidates.ids
    if queries.norms.max() * candidates.norms.max() < 2**53:
        # float64 multiplication is much faster, and is exact as long as no sum exceeds 53 bits.
        scores = (
            query_matrix.astype(np.float64) @ candidate_matrix.astype(np.float64).T
        ).astype(np.int64)
    else:
        # Intermediate values may overflow, but the result is still correct if the final sum fits in int64.
        scores = query_matrix @ candidate_matrix.T
        for row, column in zip(
            *np.nonzero(
                (np.outer(queries.norms, candidates.norms) >= MAX_SCORE)
                & ~is_self_match
            )
        ):
            if (
                abs(
                    sumprod(
                        query_matrix[row].tolist(), candidate_matrix[column].tolist()
                    )
                )
                > MAX_SCORE
            ):
                raise OverflowError(
                    f"the score of {queries.ids[row]} and {candidates.ids[column]} exceeds 64 bits"
                )
    scores[is_self_match] = NO_SCORE
    return scores


def _score_batches(
    queries: VectorBatch, bins: int, batches: Batches
) -> Iterator[ScoreBlock]:
    for candidates in (
        _to_vector_batch(pa.table(batch)) for batch in batches if len(batch)
    ):
        queries_per_block = ceil(SCORES_PER_STEP / max(len(candidates.ids), bins))
        for start in range(0, len(queries.ids), queries_per_block):
            rows = np.arange(start, min(start + queries_per_block, len(queries.ids)))
            yield ScoreBlock(
                rows,
                candidates.ids,
                _inner_products(
                    VectorBatch(*(column[rows] for column in queries)), candidates
                ),
            )


def _build_histograms(
    queries: Broadcast,
    lows: Broadcast,
    k: int,
    bins: int,
    bin_width: int,
    batches: Batches,
) -> Batches:
    """Yield score histograms for each query, with an extra overflow bin for scores above the range.

    Bins below a block's local k-th score are pruned, since the global k-th score cannot be lower.
    """
    for block in _score_batches(queries.value, bins, batches):
        block_lows = lows.value[block.queries]
        rows, columns = np.nonzero(block.scores >= block_lows[:, None])
        score_offsets = (block.scores[rows, columns] - block_lows[rows]).view(np.uint64)
        bin_indices = np.minimum(score_offsets // np.uint64(bin_width), bins).astype(
            np.int64
        )
        counts = np.bincount(
            rows * (bins + 1) + bin_indices, minlength=len(block_lows) * (bins + 1)
        ).reshape(-1, bins + 1)
        count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, bin_indices = np.nonzero((counts > 0) & (count_above < k))
        yield pa.record_batch(
            {
                "query": block.queries[rows],
                "bin": bin_indices,
                "scores": counts[rows, bin_indices],
            }
        )


def _find_kth_bins(histograms: DataFrame, k: int) -> DataFrame:
    """Return the ``bin`` containing each query's k-th highest score, or its lowest if it has fewer than k scores."""
    counts_df = histograms.groupBy("query", "bin").agg(F.sum("scores").alias("scores"))
    count_above = F.sum("scores").over(
        Window.partitionBy("query").orderBy(desc("bin"))
    ) - col("scores")
    top_bins_df = counts_df.withColumn("higher", count_above).filter(col("higher") < k)
    return top_bins_df.groupBy("query").agg(F.min("bin").alias("bin"))


def _filter_top_k_scores(
    queries: Broadcast, lows: Broadcast, k: int, batches: Batches
) -> Batches:
    """Yield scores above each query's k-th highest, plus up to k ties per block, preferring the smallest IDs."""
    for block in _score_batches(queries.value, 1, batches):
        query_ids = queries.value.ids[block.queries]
        thresholds = lows.value[block.queries, None]
        above_threshold, (rows, columns) = np.nonzero(
            block.scores > thresholds
        ), np.nonzero(block.scores == thresholds)
        tie_indices = np.arange(len(rows))
        keep_mask = (
            tie_indices - np.maximum.accumulate(tie_indices * is_run_start(rows)) < k
        )
        rows = np.append(above_threshold[0], rows[keep_mask])
        columns = np.append(above_threshold[1], columns[keep_mask])
        matches = {
            "query_id": query_ids[rows],
            "vec_id": block.vec_ids[columns],
            "score": block.scores[rows, columns],
        }
        yield pa.record_batch(matches)


def _select_top_k(
    query_batch: VectorBatch,
    candidates: DataFrame,
    max_candidate_norm: float,
    k: int,
    bins: int,
) -> DataFrame:
    """Select scores at or above each query's k-th highest. Each histogram pass collects one value per query."""
    spark = candidates.sparkSession
    bound = min(ceil(query_batch.norms.max(initial=0) * max_candidate_norm), MAX_SCORE)
    lows = np.full(len(query_batch.ids), -bound, np.int64)
    width = 2 * bound + 1
    with lent(spark, query_batch) as queries_bc:
        while width > 1:
            width = -(-width // bins)
            with lent(spark, lows) as lows_bc:
                build_histograms = partial(
                    _build_histograms, queries_bc, lows_bc, k, bins, width
                )
                kth_bins_df = checkpoint_and_clean_shuffle(
                    _find_kth_bins(
                        candidates.mapInArrow(
                            build_histograms, "query bigint, bin bigint, scores bigint"
                        ),
                        k,
                    )
                )
            rows, bin_indices = (
                column.to_numpy() for column in kth_bins_df.toArrow().columns
            )
            lows[rows] += (bin_indices.astype(np.uint64) * np.uint64(width)).view(
                np.int64
            )
        with lent(spark, lows) as thresholds_bc:
            filter_scores = partial(_filter_top_k_scores, queries_bc, thresholds_bc, k)
            return checkpoint_and_clean_shuffle(
                candidates.mapInArrow(
                    filter_scores, "query_id bigint, vec_id bigint, score bigint"
                )
            )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    bins: int = 2048,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all candidates if there are fewer.

    Both inputs need ``vec_id`` and an integer ``vector`` (see ``quantize``). Self-matches are excluded, and
    ties are broken by the smaller ``vec_id``. Vectors that are null or contain nulls are ignored, and
    shorter vectors are zero-padded. The job fails only if a query's score against another vector
    overflows 64 bits. Queries are broadcast one batch at a time, each of at most ``part_bytes``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1, and bins at least 2")
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    max_candidate_norm = candidates.agg(F.max("norm")).first()[0]
    max_query_dim = queries.agg(F.max(size("vector"))).first()[0]
    query_parts = split_for_broadcast(
        queries, ["vec_id"], lit(8 * (max_query_dim or 0) + 24), part_bytes
    )
    matches_df = union_all(
        [
            _select_top_k(
                _to_vector_batch(part.toArrow()),
                candidates,
                max_candidate_norm or 0,
                k,
                bins,
            )
            for part in query_parts
        ]
    )
    ranked_df = top_per_key(
        matches_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
