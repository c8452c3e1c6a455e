"""Test the toxicity classifier on held-out labels. The insults in these tests are made-up words."""

import re
from math import log
from random import Random
from zlib import crc32

import numpy as np
import pytest

from flockroll.llm import queries
from flockroll.llm.toxicity import fit_logistic, train_toxicity_model
from tests.builders import collect_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_df, load, generate_text


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 3 == 1


def generate_labelled_texts(count: int) -> tuple[dict, dict]:
    rng = Random(1)
    labels = {doc_id: int(rng.random() < 0.2) for doc_id in range(count)}
    insults = {
        doc_id: rng.choice(["grumbwit", "Zorbface!"]) * toxic
        for doc_id, toxic in labels.items()
    }
    return {
        doc_id: f"{generate_text(rng, 30)} {insults[doc_id]} {generate_text(rng, 5)}"
        for doc_id in labels
    }, labels


def test_held_out_precision_and_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = collect_by_key(queries.toxicity_scores(spark, data_dir), "doc_id")
    labels = load(data_dir, "labels", "doc_id", "toxic")
    for doc_id, row in rows.items():
        assert (row["held_out"], row["predicted"]) == (
            is_held_out(doc_id),
            int(row["score"] >= 0.7),
        )
    outcomes = [
        (rows[doc_id]["predicted"], toxic)
        for doc_id, toxic in labels.items()
        if is_held_out(doc_id)
    ]
    true_pos, false_pos, false_neg = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_pos / (true_pos + false_pos) > 0.9
        and true_pos / (true_pos + false_neg) > 0.8
    )


def test_scoring_uses_full_text_and_ignores_held_out_labels(spark):
    texts, labels = generate_labelled_texts(300)
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 1000)) | {
        2000: "filler " * 50_000 + "GRUMBWITS"
    }
    flipped_labels = {
        doc_id: toxic ^ is_held_out(doc_id) for doc_id, toxic in labels.items()
    }
    scores, perturbed_scores = (
        collect_by_key(
            queries.score_toxicity(
                documents(spark, texts),
                create_df(spark, "labels", input_labels.items()),
            ),
            "doc_id",
            "score",
        )
        for input_labels in (labels, flipped_labels)
    )
    assert scores == perturbed_scores and scores.keys() == texts.keys()
    assert {doc_id for doc_id, score in scores.items() if score >= 0.7} == {
        2000,
        *filter(labels.get, labels),
    }


def test_features_are_log_count_ratios_of_within_word_ngrams(spark):
    docs_df = documents(spark, {1: "Ab ab", 2: "ab c", 3: "c", 4: "c", 5: "c"})
    labels_df = create_df(
        spark,
        "labels",
        [(1, 1), (1, 0), (2, 1), (3, 0), (4, 0), (5, None), (6, 1), (None, 1)],
    )
    model = train_toxicity_model(
        docs_df, labels_df, ngram_sizes=range(3, 5), min_evidence=0
    )
    assert sorted(model.features.ratios) == pytest.approx(
        [log(2 / 3), log(3), log(3), log(3)]
    )


@pytest.mark.parametrize(
    "label, low, high", [(None, 0.5, 0.5), (0, 0, 0.1), (1, 0.9, 1)]
)
def test_trains_with_null_or_single_class_labels(spark, label, low, high):
    docs_df = documents(spark, {1: "some words", 2: None})
    model = train_toxicity_model(
        docs_df, create_df(spark, "labels", [(1, label), (2, label)])
    )
    assert all(
        low <= score <= high
        for score in collect_by_key(model.score(docs_df), "doc_id", "score").values()
    )


def test_logistic_fit_converges_to_zero_gradient():
    rng = np.random.default_rng(1)
    presence = rng.random((80, 6)) < 0.4
    ratios = rng.normal(size=6)
    labels = np.arange(80) % 2
    weights, bias = fit_logistic(*np.nonzero(presence), ratios, labels, penalty=2.0)
    residuals = labels - 1 / (1 + np.exp(-(presence * ratios) @ weights - bias))
    assert (presence * ratios).T @ residuals == pytest.approx(2.0 * weights, abs=1e-3)


def test_scores_match_reference_model_with_explicit_ngrams(spark):
    rng = Random(1)
    texts = {
        doc_id: " ".join("".join(rng.choices("abcdÉf$.", k=9)) for _ in range(20))
        for doc_id in range(40)
    }
    labels = np.arange(30) % 3 // 2
    padded_words = (
        [f" {word} " for word in re.split("[ .]+", text.lower()) if word]
        for text in texts.values()
    )
    ngrams = [
        {
            word[start : start + n]
            for word in doc_words
            for n in range(3, 11)
            for start in range(len(word) - n + 1)
        }
        for doc_words in padded_words
    ]
    presence = np.array(
        [
            [ngram in doc_ngrams for doc_ngrams in ngrams]
            for ngram in sorted(set().union(*ngrams[:30]))
        ]
    ).T
    ratios = np.log((presence[:30][labels == 1].sum(0) + 1) / 11) - np.log(
        (presence[:30][labels == 0].sum(0) + 1) / 21
    )
    weights, bias = fit_logistic(
        *np.nonzero(presence[:30]), ratios, labels, penalty=3.0
    )

    docs_df = documents(spark, texts)
    model = train_toxicity_model(
        docs_df, create_df(spark, "labels", enumerate(labels.tolist())), min_evidence=-1
    )
    assert len(model.weights) == len(weights) > 4096
    expected = 1 / (1 + np.exp(-presence.astype(float) @ (ratios * weights) - bias))
    assert collect_by_key(model.score(docs_df), "doc_id", "score") == pytest.approx(
        dict(enumerate(expected)), abs=1e-3
    )


def test_sharded_training_separates_classes(spark, monkeypatch):
    monkeypatch.setattr("flockroll.llm.toxicity.PAIRS_PER_SHARD", 400)
    texts, labels = generate_labelled_texts(300)
    predictions_df = queries.score_toxicity(
        documents(spark, texts), create_df(spark, "labels", labels.items())
    )
    assert collect_by_key(predictions_df, "doc_id", "predicted") == labels
