"""Test the factorisation machine against its definition and the quality classifier on held-out labels."""

from itertools import combinations
from math import exp, log2, sqrt
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from flockroll.llm import queries
from flockroll.llm.factorization import (
    Machine,
    SparseRows,
    TrainingConfig,
    fit_factorization_machine,
)
from flockroll.llm.quality import (
    KNOT_FEATURE_OFFSET,
    METADATA_FEATURE_OFFSET,
    WORD_FEATURE_OFFSET,
    NUM_KNOTS,
    QualityModel,
    extract_features,
    load_quality_model,
    train_quality_model,
)
from tests.builders import collect_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_df, load, generate_text

ROWS = SparseRows(
    np.array([0, 1, 4, 9]), np.array([0, 0, 2, 5, 1, 2, 3, 4, 5]), np.linspace(-1, 2, 9)
)
LABELS_SCHEMA = "doc_id bigint, quality int"
SINGLE_ROUND_TRAINING = TrainingConfig(rounds=1)


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 5 == 0


def test_linear_time_score_matches_pairwise_sum():
    weights, *factors = parameters = np.random.default_rng(1).normal(size=(4, 6))
    expected = []
    for row in range(3):
        entries = list(zip(*ROWS.take(np.array([row]))[1:]))
        margin = sum(weights[feature] * value for feature, value in entries)
        margin += sum(
            factor[i] * factor[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
            for factor in factors
        )
        expected.append(1 / (1 + exp(-margin)))
    assert Machine(parameters).scores(ROWS) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    parameters = np.random.default_rng(2).normal(size=(4, 6)) / 2
    labels = np.array([1, 0, 1])

    def loss(delta: np.ndarray) -> float:
        return -np.log(
            np.abs(1 - labels - Machine(parameters + delta).scores(ROWS))
        ).mean()

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(24).reshape(24, 4, 6)
    ]
    assert Machine(parameters).gradient(ROWS, labels).ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_sharded_training_learns_xor_regardless_of_partitioning(spark):
    rows = [
        (n, n % 2 ^ n // 2 % 2, [n % 2, 2 + n // 2 % 2], [1.0, 1.0]) for n in range(400)
    ]
    examples_df = spark.createDataFrame(
        rows, "example_id bigint, label int, features array<int>, values array<float>"
    )
    model, repartitioned_model = (
        fit_factorization_machine(df, 4, TrainingConfig(rounds=2), 300)
        for df in (examples_df, examples_df.repartition(3))
    )
    assert (model.parameters == repartitioned_model.parameters).all()
    xor_inputs = SparseRows(
        np.arange(0, 9, 2), np.ravel([row[2] for row in rows[:4]]), np.ones(8)
    )
    assert model.scores(xor_inputs) == pytest.approx([0, 1, 1, 0], abs=0.1)


def test_features_are_independent_of_other_texts_in_batch():
    texts = [b"end. go", b"Go go 42!\nGo go 42!\n\nstop, #", b"", b"go go"]
    offsets, features, values = extract_features(
        pa.record_batch({"text": texts, "metadata": [[7]] * 4})
    ).take(np.array([1]))
    dense = np.bincount(features, values)
    statistics = dense[KNOT_FEATURE_OFFSET:METADATA_FEATURE_OFFSET].reshape(
        -1, NUM_KNOTS
    ) @ np.linspace(0, 1, NUM_KNOTS)
    length_stats = [3 / 14, 28 / 8 / 16, log2(1 + 8 / 3) / 10]
    repetition_stats = [4 / 8, sqrt(4 / 8), 2 / 7, 1 / 3]
    char_class_stats = [sqrt(count / 28) for count in (2, 4, 8, 0, 1, 2, 1, 0)]
    assert statistics == pytest.approx(
        [*length_stats, *repetition_stats, 2 / 3, *char_class_stats], abs=1e-6
    )
    assert sorted(values[features >= WORD_FEATURE_OFFSET] ** 2) == pytest.approx(
        [1 / 8, 1 / 8, 2 / 8, 4 / 8]
    )
    assert dense[0] == dense[METADATA_FEATURE_OFFSET + 7] == 1


def test_held_out_precision_and_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = collect_by_key(queries.quality_scores(spark, data_dir), "doc_id")
    labels = load(data_dir, "labels", "doc_id", "quality")
    for doc_id, row in rows.items():
        assert (row["held_out"], row["predicted"]) == (
            is_held_out(doc_id),
            int(row["score"] >= 0.3),
        )
    outcomes = [
        (rows[doc_id]["predicted"], quality)
        for doc_id, quality in labels.items()
        if is_held_out(doc_id)
    ]
    true_pos, false_pos, false_neg = (
        outcomes.count(outcome) for outcome in ((0, 0), (0, 1), (1, 0))
    )
    assert (
        true_pos / (true_pos + false_pos) > 0.95
        and true_pos / (true_pos + false_neg) > 0.9
    )


def test_scoring_uses_full_text_and_ignores_held_out_labels_language_and_source(spark):
    # The low-quality texts are synthetic navigation menus.
    rng = Random(1)
    labels = {doc_id: int(doc_id % 4 > 0) for doc_id in range(200)}
    texts = {
        doc_id: generate_text(rng, 60).replace(" ", " " if quality else " | ")
        for doc_id, quality in labels.items()
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 1000)) | {
        2000: texts[1],
        2001: generate_text(rng, 5000) + texts[0] * 5000,
    }
    flipped_labels = {
        doc_id: quality ^ is_held_out(doc_id) for doc_id, quality in labels.items()
    }
    leaky_docs_df = create_df(
        spark,
        "documents",
        [(key, text, str(labels.get(key)), str(key)) for key, text in texts.items()],
    )
    scores, perturbed_scores = (
        collect_by_key(
            queries.score_quality(
                docs_df, spark.createDataFrame(input_labels.items(), LABELS_SCHEMA)
            ),
            "doc_id",
            "score",
        )
        for docs_df, input_labels in (
            (documents(spark, texts), labels),
            (leaky_docs_df, flipped_labels),
        )
    )
    assert (
        scores == perturbed_scores
        and scores.keys() == texts.keys()
        and all(0 <= score <= 1 for score in scores.values())
    )
    assert {doc_id: int(scores[doc_id] >= 0.3) for doc_id in labels} == labels
    assert (
        scores[1000] == scores[1001]
        and scores[2000] == scores[1]
        and scores[2001] < 0.3
    )


def test_learns_interactions_between_metadata_and_text(spark):
    rows = [
        (
            n,
            ("12 34 56", "so it is")[n % 2],
            ("tables", None)[n // 2 % 2],
            n % 2 ^ n // 2 % 2,
        )
        for n in range(80)
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, `the.source` string, quality int"
    )
    model = train_quality_model(
        docs_df,
        docs_df,
        ["the.source"],
        max_examples=60,
        training=TrainingConfig(8, 1, 600),
    )
    assert collect_by_key(model.score(docs_df), "doc_id", "score") == pytest.approx(
        collect_by_key(docs_df, "doc_id", "quality"), abs=0.2
    )


@pytest.mark.parametrize(
    "label, low, high", [(None, 0.5, 0.5), (0, 0, 0.1), (1, 0.9, 1)]
)
def test_trains_with_null_or_single_class_labels(spark, label, low, high):
    docs_df = documents(spark, {1: "some words", 2: None})
    model = train_quality_model(
        docs_df,
        create_df(spark, "labels", [(1, 0, label), (2, 0, label)]),
        training=SINGLE_ROUND_TRAINING,
    )
    assert all(
        low <= score <= high
        for score in collect_by_key(model.score(docs_df), "doc_id", "score").values()
    )


@pytest.mark.parametrize("metadata", [[], ["n_chars"]])
def test_reloaded_model_filters_out_low_quality_documents(spark, output_dir, metadata):
    rng = Random(2)
    texts = [
        generate_text(rng, 30).replace(" ", " " if n % 2 else " | ") for n in range(40)
    ] + EDGE_CASE_TEXTS
    docs_df = documents(spark, dict(enumerate(texts))).selectExpr(
        "*", "'own' AS score", "'own' AS metadata"
    )
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(40)], LABELS_SCHEMA)
    model = train_quality_model(
        docs_df, labels_df, metadata, training=SINGLE_ROUND_TRAINING
    )
    model.save(spark, output_dir)
    loaded_model = load_quality_model(spark, output_dir)
    scores = collect_by_key(model.score(docs_df), "doc_id", "score")
    assert (
        loaded_model.machine.parameters == model.machine.parameters
    ).all() and loaded_model.metadata == model.metadata
    expected = {
        doc_id: row
        for doc_id, row in collect_by_key(docs_df, "doc_id").items()
        if scores[doc_id] >= 0.3
    }
    assert collect_by_key(
        loaded_model.remove_poor(docs_df, 0.3), "doc_id"
    ) == expected and 20 <= len(expected) <= 20 + len(EDGE_CASE_TEXTS)


def test_load_rejects_model_with_wrong_feature_count(spark, output_dir):
    QualityModel(Machine(np.zeros((2, 5))), ()).save(spark, output_dir)
    with pytest.raises(ValueError, match="5 features"):
        load_quality_model(spark, output_dir)
