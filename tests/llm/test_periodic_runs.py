"""Test grammar-based longest common extension queries and periodic run detection against brute-force references."""

import re
from itertools import chain, product
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from flockroll.llm.arrays import sizes_to_offsets
from flockroll.llm.periodic_runs import (
    collapse_runs,
    find_runs,
    most_repeated_run,
    remove_runs,
)
from flockroll.llm.recompression import Grammar
from tests.builders import collect_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

# Texts over a small alphabet, built from segments that each repeat a few times.
REPEATED_SEGMENTS = st.builds(
    lambda segment, repeats: segment * repeats,
    st.lists(st.integers(0, 2), max_size=5),
    st.integers(1, 6),
)
TEXTS = st.lists(
    st.lists(REPEATED_SEGMENTS, max_size=4).map(lambda segments: [*chain(*segments)]),
    min_size=1,
    max_size=3,
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_periodic_runs(
    words: list, min_words: int, min_repeats: int
) -> list[tuple[int, int, int]]:
    periods = {}
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        ).reshape(-1, 2)
        for start, end in edges[
            edges[:, 1] - edges[:, 0] + period >= max(min_words, min_repeats * period)
        ].tolist():
            periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    removed_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in removed_positions
    )


def to_token_block(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([*chain(*texts)], np.int32), sizes_to_offsets(list(map(len, texts)))


def fibonacci_word(length: int) -> list[str]:
    previous, current = ["b"], ["a"]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@given(TEXTS)
def test_longest_common_extensions_for_all_position_pairs(texts):
    pairs = [
        (row, *pair)
        for row, text in enumerate(texts)
        for pair in product(range(len(text) + 1), repeat=2)
    ]
    grammar = Grammar(*to_token_block(texts))
    queries = np.array(pairs).T
    expected_forward = [
        len(commonprefix([texts[t][i:], texts[t][j:]])) for t, i, j in pairs
    ]
    assert grammar.extensions(*queries).tolist() == expected_forward
    expected_backward = [
        len(commonprefix([texts[t][:i][::-1], texts[t][:j][::-1]])) for t, i, j in pairs
    ]
    assert grammar.extensions(*queries, backward=True).tolist() == expected_backward


def test_repetitive_text_produces_small_shallow_grammar():
    grammar = Grammar(
        *to_token_block(
            [
                [int(letter == "a") for letter in fibonacci_word(200_000)],
                [2, 3, 4] * 100_000,
            ]
        )
    )
    assert grammar.size < 200 and grammar.heights.max() < 60
    assert grammar.lengths[grammar.roots].tolist() == [200_000, 300_000]


@given(TEXTS, st.integers(1, 9), st.integers(2, 4))
def test_find_runs_matches_reference(texts, min_words, min_repeats):
    tokens, offsets = to_token_block(texts)
    expected = [
        [offset + start, offset + start + length, period]
        for offset, text in zip(offsets.tolist(), texts)
        for start, length, period in reference_periodic_runs(
            text, min_words, min_repeats
        )
    ]
    assert find_runs(tokens, offsets, min_words, min_repeats).T.tolist() == expected


def test_collapses_nested_overlapping_and_minimum_length_runs(spark, monkeypatch):
    monkeypatch.setattr("flockroll.llm.periodic_runs.CANDIDATES_PER_STEP", 500)
    monkeypatch.setattr("flockroll.llm.recompression.QUERIES_PER_STEP", 100)
    rng = Random(1)
    nine_words = "a b c d e f g h i "
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 23,
        "x\n" * 24,
        nine_words * 3,
        (nine_words * 3)[:-2],
        ("x " * 30 + "y\t") * 4,
        "x X " * 12,
    ]
    texts += [
        " ".join(fibonacci_word(2000)),
        "x " * 30 + "y x " * 20,
        generate_text(rng, 3000, 2),
        "x " * 12,
        "x " * 12,
    ]
    rows = collect_by_key(
        collapse_runs(documents(spark, dict(enumerate(texts)))), "doc_id"
    )
    for doc_id, words in enumerate(map(words_of, texts)):
        runs, row = reference_periodic_runs(words, 24, 3), rows[doc_id]
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert (row["text"], row["n_words"]) == (
            reference_collapse_runs(words, runs),
            len(words),
        )
        assert row["n_removed"] == len(words) - len(words_of(row["text"]))


def test_collapses_long_text_and_finds_most_repeated_run(spark):
    page = " ".join(map(str, range(50_000)))
    texts = {
        1: f"{page} " * 4 + "la " * 100_000 + "end",
        2: "a b " * 25 + "c " * 25,
        3: "no run",
    }
    rows = collect_by_key(
        collapse_runs(documents(spark, texts)).withColumn(
            "best", most_repeated_run(col("runs"))
        ),
        "doc_id",
    )
    assert [tuple(run.values()) for run in rows[1]["runs"]] == [
        (0, 200_000, 50_000),
        (200_000, 100_000, 1),
    ]
    assert rows[1]["text"] == f"{page} la end"
    assert [rows[doc_id]["best"] for doc_id in texts] == [
        rows[1]["runs"][1],
        rows[2]["runs"][0],
        None,
    ]


def test_remove_runs_preserves_other_characters_and_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " Tïtle\n\n" + "gö on\t" * 12 + "\nend\n",
        "x " * 23 + "x",
        "x",
    ]
    texts.append("\n".join(fibonacci_word(500)))
    docs_df = documents(spark, dict(enumerate(texts))).withColumn("runs", lit("own"))
    expected = collect_by_key(docs_df, "doc_id")
    for row in (row for row in expected.values() if row["text"]):
        runs = reference_periodic_runs(words_of(row["text"]), 24, 3)
        removed_positions = {
            pos
            for start, length, period in runs
            for pos in range(start + period, start + length)
        }
        words_with_whitespace = re.findall(r"\s*\S+|\s+", row["text"], re.ASCII)
        row["text"] = "".join(
            word
            for pos, word in enumerate(words_with_whitespace)
            if pos not in removed_positions
        )
    assert expected[len(EDGE_CASE_TEXTS)]["text"] == " Tïtle\n\ngö on\t\nend\n"
    assert collect_by_key(remove_runs(docs_df.union(docs_df)), "doc_id") == expected
    assert remove_runs(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize("operator", [collapse_runs, remove_runs])
def test_rejects_min_repeats_below_two(spark, operator):
    with pytest.raises(ValueError, match="twice"):
        operator(documents(spark, {}), min_repeats=1)
