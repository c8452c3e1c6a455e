"""Test benchmark decontamination against a brute-force n-gram lookup."""

import re
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flockroll.llm import queries
from flockroll.llm.decontamination import (
    find_contamination,
    find_longest_matches,
    remove_contaminated,
    suffix_array,
)
from tests.builders import collect_by_key
from tests.llm.corpus import (
    documents,
    create_df,
    load,
    generate_text,
    generate_repetitive_texts,
    write_corpus,
)


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower())
    )


def reference_contamination_hits(texts: dict, items: list[tuple]) -> dict:
    ngram_index = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    expected = {}
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = words_of(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        expected[doc_id] = dict(
            doc_id=doc_id,
            n_words=len(words),
            n_hit=len(hit_positions),
            item_ids=sorted(matched_ids - {None}),
        )
    return expected


@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_array(symbols):
    symbols = [*symbols, -1]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("vocabulary, part_bytes", [(400, 1 << 20), (2, 2000)])
def test_matches_brute_force_ngram_lookup(spark, vocabulary, part_bytes):
    texts = generate_repetitive_texts(1, vocabulary=vocabulary) | {
        7: generate_text(Random(7), 60_000)
    }
    excerpts = [
        text[-200:].replace(" ", ", ").replace("ka", "KA")
        for text in list(texts.values())[:20] + [texts[7]]
    ]
    items = [
        *enumerate(excerpts),
        (3, excerpts[3]),
        (3, "one"),
        (50, excerpts[0]),
        (None, "ha ha"),
        (51, None),
        (52, "?!"),
    ]
    input_dfs = (documents(spark, texts), create_df(spark, "benchmark", items))
    expected = reference_contamination_hits(texts, items)
    assert (
        collect_by_key(
            find_contamination(*input_dfs, part_bytes=part_bytes).drop("spans"),
            "doc_id",
        )
        == expected
    )
    clean_texts = {
        doc_id: text for doc_id, text in texts.items() if not expected[doc_id]["n_hit"]
    }
    assert (
        collect_by_key(
            remove_contaminated(*input_dfs, part_bytes=part_bytes), "doc_id", "text"
        )
        == clean_texts
    )


def test_locates_longest_matches_and_removes_only_documents_with_long_matches(spark):
    item = "a b c d e f g h i j k l"
    docs_df = documents(
        spark, {1: "x y B c d e f g h i j k z", 2: "x a b c d e f g h i", 3: "j k l"}
    )
    benchmark_df = create_df(
        spark, "benchmark", [(1, item), (2, "q k l"), (3, "nowhere")]
    )
    assert collect_by_key(find_longest_matches(docs_df, benchmark_df), "item_id") == {
        1: {
            "item_id": 1,
            "n_words": 10,
            "item_offset": 1,
            "doc_id": 1,
            "doc_offset": 2,
        },
        2: {"item_id": 2, "n_words": 2, "item_offset": 1, "doc_id": 3, "doc_offset": 1},
    }
    assert collect_by_key(
        find_contamination(docs_df, benchmark_df), "doc_id", "spans"
    ) == {1: [{"start": 2, "end": 12}], 2: [], 3: []}
    assert set(
        collect_by_key(remove_contaminated(docs_df, benchmark_df), "doc_id")
    ) == {2, 3}


@pytest.mark.parametrize(
    "text, items",
    [("some words", []), ("some words", [(1, None)]), (None, [(1, "some")])],
)
def test_no_matches_when_either_input_has_no_words(spark, text, items):
    input_dfs = documents(spark, {1: text}), create_df(spark, "benchmark", items)
    assert collect_by_key(find_contamination(*input_dfs), "doc_id", "n_hit") == {1: 0}
    assert (
        remove_contaminated(*input_dfs).count(),
        find_longest_matches(*input_dfs).count(),
    ) == (1, 0)


def test_report_on_sample_data(spark, small_dir):
    items = list(load(small_dir, "benchmark", "item_id", "text").items())
    expected = reference_contamination_hits(
        load(small_dir, "documents", "doc_id", "text"), items
    )
    for row in expected.values():
        item_ids = sorted(map(str, row.pop("item_ids")))
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        row |= {
            "n_items": len(item_ids),
            "items_sha256": digest,
            "contaminated": row["n_hit"] > 0,
        }
    assert any(row["contaminated"] for row in expected.values())
    assert (
        collect_by_key(queries.benchmark_contamination(spark, small_dir), "doc_id")
        == expected
    )


def test_longest_match_ties_resolve_to_first_occurrence(spark, tmp_path):
    rng = Random(2)
    texts = {
        doc_id: generate_text(rng, 40, vocabulary=3)
        for doc_id in rng.sample(range(1000), 30)
    }
    items = [(item_id, generate_text(rng, 8, vocabulary=4)) for item_id in range(20)]
    expected = {
        item_id: min(
            (
                -len(commonprefix([words_of(item)[item_offset:], words[doc_offset:]])),
                item_offset,
                doc_id,
                doc_offset,
            )
            for doc_id, words in zip(texts, map(words_of, texts.values()))
            for item_offset in range(8)
            for doc_offset in range(40)
        )
        for item_id, item in items
    }
    matches_df = queries.benchmark_longest_matches(
        spark, write_corpus(tmp_path, documents=texts.items(), benchmark=items)
    )
    assert {
        item_id: (-n_words, *location)
        for item_id, n_words, *location in matches_df.collect()
    } == expected
