"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Features are the distinct within-word n-grams of a text. Each feature's value is the log ratio of its
probability in toxic texts to that in non-toxic texts (Wang and Manning, 2012). Discriminative n-grams
therefore need only small weights, which lets a regularized model learn from few labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, log, pmod, when

from flockroll.llm.arrays import (
    is_run_start,
    distinct,
    to_list_array,
    sizes_to_offsets,
    positions_to_item_indices,
    sigmoid,
)
from flockroll.llm.labelled import sample_labelled_texts
from flockroll.llm.sequences import SPACE, WHITE_SPACE, build_split_table
from flockroll.llm.tables import (
    map_blocks,
    ensure_parallelism,
    deduplicate_by_id,
    map_text_column,
    checkpoint_and_clean_shuffle,
    get_document_texts,
)

# Split words on whitespace and sentence punctuation. Symbols that may replace letters, such as $, are preserved.
WORD_SPLIT_TABLE = build_split_table(WHITE_SPACE + b'.,;:!?"()[]{}<>')
CHARS_PER_STEP = 1 << 16
# Deduplicate periodically so that memory use for a very long text is bounded by its distinct n-grams.
STEPS_BETWEEN_MERGES = 100
# Number of leading hash bits used by the prefilter that rejects most non-feature n-grams.
FILTER_BITS = 21
# Approximate number of (example, feature) pairs in each training task.
PAIRS_PER_SHARD = 1 << 21


def _hash_ngrams(
    texts: pa.Array, sizes: range
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash the n-grams of lowercased texts in chunks. A word's first and last n-grams include a space.

    Yields the chunk-relative text offsets, the hash at each position, and a mask of n-grams within a single word.
    """
    strings = [
        f" {text.translate(WORD_SPLIT_TABLE).decode(errors='replace').lower()} "
        for text in texts.to_pylist()
    ]
    chars = np.frombuffer(
        "".join([*strings, " " * sizes.stop]).encode("utf-32-le"), np.uint32
    )
    offsets = sizes_to_offsets(list(map(len, strings)))
    for start in range(0, offsets[-1], CHARS_PER_STEP):
        end = min(start + CHARS_PER_STEP, offsets[-1])
        hashes = np.zeros(end - start, np.uint32)
        in_word = np.ones(end - start, bool)
        for size in range(1, sizes.stop):
            hashes = (
                (hashes ^ (hashes >> 15)) + chars[start + size - 1 : end + size - 1]
            ) * np.uint32(0x9E3779B1)
            if size > 2:
                in_word = in_word & (chars[start + size - 2 : end + size - 2] != SPACE)
            if size in sizes:
                yield offsets - start, hashes, in_word


@dataclass
class NgramFeatures:
    """A model's sorted n-gram hashes and their log-count ratios."""

    sizes: range
    hashes: np.ndarray
    ratios: np.ndarray

    @cached_property
    def _filter(self) -> np.ndarray:
        return (
            np.bincount(self.hashes >> (32 - FILTER_BITS), minlength=1 << FILTER_BITS)
            > 0
        )

    def in_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and feature indices for the features in ``texts``, sorted by row."""
        pairs = [np.zeros(0, np.int64)]
        for offsets, hashes, in_word in _hash_ngrams(texts, self.sizes):
            candidates = np.flatnonzero(
                self._filter.take(hashes >> (32 - FILTER_BITS)) & in_word
            )
            feature_indices = np.searchsorted(self.hashes, hashes[candidates])
            is_match = (
                self.hashes.take(feature_indices, mode="clip") == hashes[candidates]
            )
            pairs.append(
                distinct(
                    positions_to_item_indices(offsets, candidates[is_match]) << 32
                    | feature_indices[is_match]
                )
            )
        pairs = distinct(np.concatenate(pairs))
        return pairs >> 32, pairs & (2**32 - 1)


@dataclass
class ToxicityModel:
    """A linear model over scaled features."""

    features: NgramFeatures
    weights: np.ndarray
    bias: float

    def _scores(self, texts: pa.Array) -> np.ndarray:
        row_indices, feature_indices = self.features.in_texts(texts)
        return sigmoid(
            self.bias
            + np.bincount(
                row_indices,
                (self.weights * self.features.ratios)[feature_indices],
                len(texts),
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with a ``score`` from 0 to 1 indicating how likely the whole text is to be toxic.

        Texts with none of the model's n-grams, including null or empty texts, are scored using only the bias.
        """
        return ensure_parallelism(get_document_texts(docs)).select(
            "doc_id", map_text_column(self._scores, "double").alias("score")
        )

    def remove_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score below ``threshold``, preserving all columns."""
        return ensure_parallelism(deduplicate_by_id(docs)).filter(
            map_text_column(self._scores, "double") < threshold
        )


def _count_ngrams(sizes: range, block: pa.RecordBatch) -> dict:
    """Compute each n-gram's document frequency in a block, among toxic texts and overall."""
    pairs = [np.zeros(0, np.int64)]
    for offsets, hashes, in_word in _hash_ngrams(block["text"], sizes):
        positions = np.flatnonzero(in_word)
        pairs.append(
            hashes[positions].astype(np.int64) << 31
            | positions_to_item_indices(offsets, positions)
        )
        if len(pairs) > STEPS_BETWEEN_MERGES:
            pairs = [distinct(np.concatenate(pairs))]
    pairs = distinct(np.concatenate(pairs))
    run_starts = np.flatnonzero(is_run_start(pairs >> 31))
    toxic_cumsum = sizes_to_offsets(block["toxic"].to_numpy()[pairs & (2**31 - 1)])[
        np.append(run_starts, len(pairs))
    ]
    return {
        "ngram": pairs[run_starts] >> 31,
        "toxic": np.diff(toxic_cumsum),
        "texts": np.diff(run_starts, append=len(pairs)),
    }


def _g_statistic(
    toxic_freq: Column, doc_freq: Column, num_toxic: int, num_docs: int
) -> Column:
    """Compute the G statistic between n-gram presence and the toxic label. It is about 1 under independence."""

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / trials)).otherwise(0)
            for count in (successes, trials - successes)
        )

    alt_log_likelihood = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        num_toxic - toxic_freq, num_docs - doc_freq
    )
    return 2 * (
        alt_log_likelihood - log_likelihood(lit(num_toxic), lit(max(num_docs, 1)))
    )


def log_count_ratios(
    toxic_freq: np.ndarray, doc_freq: np.ndarray, num_toxic: int, num_docs: int
) -> np.ndarray:
    """Compute the log ratio of each n-gram's prevalence in toxic vs. non-toxic texts, with add-one smoothing."""
    return np.log((toxic_freq + 1) / (num_toxic + 1)) - np.log(
        (doc_freq - toxic_freq + 1) / (num_docs - num_toxic + 1)
    )


def _select_features(
    examples: DataFrame, sizes: range, min_evidence: float
) -> NgramFeatures:
    totals = examples.agg(count_if(col("toxic") == 1), F.count("*")).first()
    counts_df = map_blocks(
        examples,
        partial(_count_ngrams, sizes),
        "ngram bigint, toxic bigint, texts bigint",
    )
    counts_df = counts_df.groupBy("ngram").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )
    counts_df = counts_df.withColumn(
        "evidence", _g_statistic(col("toxic"), col("texts"), *totals)
    )
    selected_df = checkpoint_and_clean_shuffle(
        counts_df.filter(col("evidence") >= min_evidence).drop("evidence")
    )
    hashes, toxic_freq, doc_freq = (
        column.to_numpy() for column in selected_df.toArrow().sort_by("ngram").columns
    )
    return NgramFeatures(
        sizes, hashes.astype(np.uint32), log_count_ratios(toxic_freq, doc_freq, *totals)
    )


def fit_logistic(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    ratios: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression with Newton-CG and return the weights and bias.

    Class weights are balanced, so scores do not depend on how rare toxic examples are in the training data.
    """
    num_weights = len(ratios) + 1
    sample_weights = len(labels) / 2 / np.bincount(labels)[labels]
    row_indices, feature_indices = np.append(
        row_indices, np.arange(len(labels))
    ), np.append(feature_indices, np.full(len(labels), num_weights - 1))
    # Treat the bias as an extra feature. A small penalty keeps it finite when all labels are the same.
    scales = np.append(ratios, 1)
    penalties = np.append(np.full(num_weights - 1, penalty), 0.01)

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            row_indices, (scales * weights)[feature_indices], len(labels)
        )

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return scales * np.bincount(feature_indices, values[row_indices], num_weights)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            sample_weights
            @ np.logaddexp(0, (1 - 2 * labels) * compute_margins(weights))
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(num_weights)
    for _ in range(50):
        scores = sigmoid(compute_margins(weights))
        residual = (
            sum_by_feature(sample_weights * (labels - scores)) - penalties * weights
        )
        if np.abs(residual).max() < 1e-3:
            break
        step = np.zeros(num_weights)
        direction = residual
        tolerance = 1e-3 * (residual @ residual)
        for _ in range(100):
            hessian_product = (
                sum_by_feature(
                    sample_weights * scores * (1 - scores) * compute_margins(direction)
                )
                + penalties * direction
            )
            prev_residual_sq = residual @ residual
            step_size = prev_residual_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            if residual @ residual <= tolerance:
                break
            direction = residual + (residual @ residual) / prev_residual_sq * direction
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights = weights + step
    return weights[:-1], float(weights[-1])


def _extract_features(features: NgramFeatures, block: pa.RecordBatch) -> dict:
    row_indices, feature_indices = features.in_texts(block["text"])
    feature_lists = to_list_array(
        feature_indices.astype(np.int32),
        sizes_to_offsets(np.bincount(row_indices, minlength=len(block))),
    )
    return {
        "doc_id": block["doc_id"],
        "toxic": block["toxic"],
        "numbers": feature_lists,
    }


def _fit_in_shards(
    examples: DataFrame, features: NgramFeatures, penalty: float
) -> tuple[np.ndarray, float]:
    """Hash-partition the examples into size-bounded shards, fit each in its own task, and average the weights."""
    schema = "doc_id bigint, toxic int, numbers array<int>"
    featurized_df = checkpoint_and_clean_shuffle(
        map_blocks(examples, partial(_extract_features, features), schema)
    )
    num_shards = ceil(
        (featurized_df.agg(F.sum(F.size("numbers"))).first()[0] or 1) / PAIRS_PER_SHARD
    )
    sharded_df = featurized_df.withColumn(
        "shard", pmod(F.hash("doc_id"), lit(num_shards))
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        labels, feature_lists = (
            column.combine_chunks()
            for column in shard.sort_by("doc_id").select(["toxic", "numbers"])
        )
        row_indices = feature_lists.value_parent_indices().to_numpy()
        feature_indices = feature_lists.flatten().to_numpy()
        weights = np.append(
            *fit_logistic(
                row_indices,
                feature_indices,
                features.ratios,
                labels.to_numpy(),
                penalty / num_shards,
            )
        )
        return pa.table({"number": np.arange(len(weights)), "weight": weights})

    shard_weights_df = (
        sharded_df.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "number bigint, weight double")
    )
    # Average as decimals so that the result does not depend on summation order.
    avg_weight = (
        avg(col("weight").cast("decimal(28, 15)")).cast("double").alias("weight")
    )
    weights_table = checkpoint_and_clean_shuffle(
        shard_weights_df.groupBy("number").agg(avg_weight)
    ).toArrow()
    weights = np.zeros(len(features.ratios) + 1)
    weights[weights_table["number"].to_numpy()] = weights_table["weight"].to_numpy()
    return weights[:-1], float(weights[-1])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    ngram_sizes: range = range(3, 11),
    min_evidence: float = 8.0,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Train a toxicity model on the ``docs`` that appear in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses at most ``max_examples`` documents. Spark counts their n-grams and selects those whose
    G statistic against the label is at least ``min_evidence``. The weights are fitted on executors, so
    only the model itself is collected to the driver.

    Null labels and labels for unknown documents are ignored, and conflicting labels for a document resolve to 1.
    With no labels, every text scores 0.5; with only one class, every score is biased toward that class.
    """
    sample_df = sample_labelled_texts(
        get_document_texts(docs), labels, "toxic", max_examples
    )
    examples = checkpoint_and_clean_shuffle(
        sample_df.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "doc_id"
        )
    )
    features = _select_features(examples, ngram_sizes, min_evidence)
    return ToxicityModel(features, *_fit_in_shards(examples, features, penalty))
