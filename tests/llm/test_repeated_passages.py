"""Test word-level and byte-level substring deduplication against brute-force sliding-window references."""

import re
from collections import Counter
from dataclasses import replace
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flockroll.llm import queries, stretches
from flockroll.llm.sequences import ByteSequence
from flockroll.llm.substring_dedup import SuffixTree, remove_repeated_passages
from flockroll.llm.suffix_array_dedup import remove_seen_bytes, two_stage_sort
from flockroll.llm.tables import get_document_texts
from tests.builders import collect_by_key
from tests.llm.corpus import documents, load, generate_text, generate_repetitive_texts


def cut(symbols, window_starts, width: int) -> tuple[list, int, list[dict]]:
    removal_mask = [False] * len(symbols)
    for start in window_starts:
        removal_mask[start : start + width] = [True] * width
    runs = [
        list(indices)
        for is_removed, indices in groupby(
            range(len(symbols)), removal_mask.__getitem__
        )
        if is_removed
    ]
    retained_symbols = [
        symbol for symbol, is_removed in zip(symbols, removal_mask) if not is_removed
    ]
    return (
        retained_symbols,
        sum(removal_mask),
        [{"start": run[0], "end": run[-1] + 1} for run in runs],
    )


def windows(symbols, width: int) -> list:
    return [symbols[start : start + width] for start in range(len(symbols) - width + 1)]


def plain_passages(texts: dict, width: int) -> dict:
    words_by_doc = {
        doc_id: tuple(re.findall(r"[^\x20\x09-\x0d]+", text or ""))
        for doc_id, text in texts.items()
    }
    window_counts = Counter(
        window for words in words_by_doc.values() for window in windows(words, width)
    )
    expected = {}
    for doc_id, words in words_by_doc.items():
        duplicate_starts = [
            start
            for start, window in enumerate(windows(words, width))
            if window_counts[window] > 1
        ]
        retained_words, n_removed, spans = cut(words, duplicate_starts, width)
        expected[doc_id] = dict(
            doc_id=doc_id,
            text=" ".join(retained_words),
            n_words=len(words),
            n_removed=n_removed,
            spans=spans,
        )
    return expected


def plain_bytes(texts: dict, width: int) -> dict:
    seen_windows, expected = set(), {}
    for doc_id in sorted(texts):
        doc_bytes = (texts[doc_id] or "").encode()
        duplicate_starts = [
            start
            for start, window in enumerate(windows(doc_bytes, width))
            if window in seen_windows
        ]
        retained_bytes, n_removed, spans = cut(doc_bytes, duplicate_starts, width)
        expected[doc_id] = dict(
            doc_id=doc_id,
            kept=bytes(retained_bytes),
            n_bytes=len(doc_bytes),
            n_removed=n_removed,
            spans=spans,
        )
        seen_windows.update(windows(doc_bytes, width))
    return expected


DEDUP_METHODS = {
    "words": (remove_repeated_passages, plain_passages, 35),
    "bytes": (remove_seen_bytes, plain_bytes, 50),
}


@given(
    st.binary(max_size=60) | st.text("ab", max_size=200).map(str.encode),
    st.integers(1, 200),
)
def test_two_stage_sort_orders_all_suffixes(data, depth):
    suffix_array = two_stage_sort(np.frombuffer(data, np.uint8), depth).tolist()
    assert sorted(suffix_array) == list(range(len(data)))
    assert [data[start:][:depth] for start in suffix_array] == sorted(
        data[start:][:depth] for start in suffix_array
    )


@given(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(0, 6))
def test_suffixes_share_tree_node_iff_prefixes_match(words, depth):
    starts = np.arange(len(words))
    nodes = SuffixTree(np.array(words), starts, len(words) - starts).nodes_at(depth)
    for left in starts:
        for right in starts[left + 1 :]:
            prefixes_match = (
                len(words[right:]) >= depth
                and words[left:][:depth] == words[right:][:depth]
            )
            assert (nodes[left] == nodes[right]) == prefixes_match


@pytest.mark.parametrize("kind", DEDUP_METHODS)
@pytest.mark.parametrize(
    "width, vocabulary", [(None, 400), (None, 2), (7, 9), (1, 4000)]
)
def test_dedup_matches_reference(spark, kind, width, vocabulary):
    dedup_fn, reference_fn, default_width = DEDUP_METHODS[kind]
    texts = generate_repetitive_texts(1, vocabulary=vocabulary)
    width = width or default_width
    assert collect_by_key(
        dedup_fn(documents(spark, texts), width), "doc_id"
    ) == reference_fn(texts, width)


@pytest.mark.parametrize("kind", DEDUP_METHODS)
def test_results_unchanged_when_small_groups_force_longer_prefixes(spark, kind):
    dedup_fn, reference_fn, width = DEDUP_METHODS[kind]
    texts = generate_repetitive_texts(2, count=30, vocabulary=5)
    assert collect_by_key(
        dedup_fn(documents(spark, texts), group_bytes=3000), "doc_id"
    ) == reference_fn(texts, width)


@pytest.mark.parametrize("kind", DEDUP_METHODS)
def test_results_unchanged_when_groups_share_shuffle_routes(spark, kind, monkeypatch):
    monkeypatch.setattr(
        stretches, "_with_routes", lambda plan, *_: replace(plan, groups=60, routes=5)
    )
    dedup_fn, reference_fn, width = DEDUP_METHODS[kind]
    texts = generate_repetitive_texts(6)
    assert collect_by_key(
        dedup_fn(documents(spark, texts), group_bytes=20_000), "doc_id"
    ) == reference_fn(texts, width)


@given(st.integers(1, 10**8), st.integers(1, 8000))
def test_shuffle_fan_out_is_bounded(num_groups, num_tasks):
    plan = stretches._with_routes(
        stretches.PartitionPlan(ByteSequence, 50, ()), num_groups, num_tasks
    )
    assert (
        num_groups <= plan.groups <= 1.25 * num_groups
        and plan.groups % plan.routes == 0
    )
    assert (
        plan.routes <= 4 * max(num_tasks, 256, num_groups**0.5)
        and plan.groups // plan.routes <= num_groups**0.5 + 2
    )


@pytest.mark.parametrize("kind", DEDUP_METHODS)
def test_very_long_and_periodic_texts(spark, kind):
    dedup_fn, reference_fn, width = DEDUP_METHODS[kind]
    long_text = generate_text(Random(3), 70_000)
    repeated_passage = generate_text(Random(4), 50) + " "
    texts = {
        1: long_text,
        2: repeated_passage * 300 + long_text[-3000:],
        3: repeated_passage[:150] + "|" + "b" * 70_000,
        4: repeated_passage * 20,
    }
    texts[0] = repeated_passage[40:170]
    assert collect_by_key(dedup_fn(documents(spark, texts)), "doc_id") == reference_fn(
        texts, width
    )


def test_duplicate_passage_must_meet_min_length_within_one_document(spark):
    words = [f"w{index}" for index in range(70)]
    words_by_doc = {
        1: words,
        2: words[:34],
        3: words[34:35],
        4: ["x", *words[35:], "y"],
    }
    docs_df = documents(
        spark,
        {doc_id: " ".join(doc_words) for doc_id, doc_words in words_by_doc.items()},
    )
    assert collect_by_key(remove_repeated_passages(docs_df), "doc_id", "n_removed") == {
        1: 35,
        2: 0,
        3: 0,
        4: 35,
    }


def test_phrase_shared_by_all_documents_does_not_skew_groups(spark):
    rng, group_bytes = Random(5), 40_000
    phrase = "all rights are reserved by their owners"
    texts = {
        doc_id: f"{generate_text(rng, 8)} {phrase} {generate_text(rng, 8)}"
        for doc_id in range(2000)
    }
    levels = tuple(stretches.AnchorLevel(size, (size,)) for size in (16, 33, 50))
    texts_df = get_document_texts(documents(spark, texts))
    plan = stretches.fit_partitioning(
        texts_df, stretches.PartitionPlan(ByteSequence, 50, levels, group_bytes)
    )
    shuffle_batch = pa.concat_batches(
        list(stretches._iter_stretch_batches(texts_df.toArrow().to_batches(), plan))
    )
    group_sizes = np.bincount(
        shuffle_batch["key"].to_numpy() % plan.groups,
        [len(text) for text in shuffle_batch["text"].to_pylist()],
    )
    assert len(plan.crowded) == 3 and group_sizes.max() < 1.5 * group_bytes


def test_substring_report_on_sample_data(spark, small_dir):
    expected = plain_passages(load(small_dir, "documents", "doc_id", "text"), 35)
    for row in expected.values():
        del row["spans"]
        row["kept_sha256"] = sha256(row.pop("text").encode()).hexdigest()
    assert (
        collect_by_key(queries.substring_dedup(spark, small_dir), "doc_id") == expected
    )


def test_suffix_array_report_on_sample_data(spark, small_dir):
    expected = plain_bytes(load(small_dir, "documents", "doc_id", "text"), 50)
    for row in expected.values():
        row |= {
            "n_spans": len(row.pop("spans")),
            "kept_sha256": sha256(row.pop("kept")).hexdigest(),
        }
    assert (
        collect_by_key(queries.suffix_array_dedup(spark, small_dir), "doc_id")
        == expected
    )
