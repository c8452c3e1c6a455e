"""Test reverse search against brute-force BM25 scoring of every document for every item."""

import re
from collections import Counter
from math import floor, log
from random import Random

import pytest
from pyspark.sql.functions import col

from flockroll.llm import queries
from flockroll.llm.lexical_search import rank_documents
from flockroll.llm.tables import split_for_broadcast
from tests.builders import collect_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    load,
    generate_text,
    generate_repetitive_texts,
)


def terms_of(text: str | None) -> Counter:
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def reference_bm25_ranking(
    texts: dict, items: dict, k: int = 10, k1_tenths: int = 8, b_percent: int = 90
) -> list[dict]:
    term_freqs = {
        doc_id: terms for doc_id, text in texts.items() if (terms := terms_of(text))
    }
    total_terms = sum(map(Counter.total, term_freqs.values()))
    doc_freqs = Counter(t for doc_terms in term_freqs.values() for t in doc_terms)

    def score(query_terms: Counter, doc_terms: Counter) -> int:
        length_norm = k1_tenths * (
            100
            - b_percent
            + b_percent * doc_terms.total() * len(term_freqs) // total_terms
        )
        idfs = {
            term: floor(
                1000 * log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms & doc_terms
        }
        return sum(
            idf * (10**9 * doc_terms[term] // (1000 * doc_terms[term] + length_norm))
            for term, idf in idfs.items()
        )

    rows = []
    for item_id, query_terms in zip(items, map(terms_of, items.values())):
        top_k = sorted(
            (-score(query_terms, doc_terms), doc_id)
            for doc_id, doc_terms in term_freqs.items()
        )[:k]
        rows += [
            dict(item_id=item_id, rank=rank, doc_id=key, score=-neg_score)
            for rank, (neg_score, key) in enumerate(top_k, 1)
            if neg_score
        ]
    return rows


def test_report_on_sample_data(spark, small_dir):
    texts = load(small_dir, "documents", "doc_id", "text")
    items = load(small_dir, "benchmark", "item_id", "text")
    ranked_df = queries.lexical_search(spark, small_dir)
    assert ranked_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(collect_rows(ranked_df), reference_bm25_ranking(texts, items))


@pytest.mark.parametrize(
    "settings, part_bytes",
    [((3, 12, 75), 1 << 20), ((10, 8, 90), 2500), ((1, 0, 100), 1 << 20)],
)
def test_matches_reference_with_edge_cases_and_chunked_broadcast(
    spark, monkeypatch, settings, part_bytes
):
    monkeypatch.setattr("flockroll.llm.lexical_search.POSTINGS_PER_STEP", 200)
    rng = Random(1)
    texts = generate_repetitive_texts(1) | {
        7: generate_text(rng, 300_000),
        8: "?!",
        9: "ONE, İ",
    }
    duplicate_text = Counter(texts.values()).most_common(1)[0][0]
    items = dict(
        enumerate(
            [
                duplicate_text,
                "unheard-of",
                "ka ka KA",
                *EDGE_CASE_TEXTS,
                *(generate_text(rng, 6) for _ in range(9)),
            ]
        )
    )
    ranked_df = rank_documents(
        documents(spark, texts),
        create_df(spark, "benchmark", items.items()),
        *settings,
        part_bytes,
    )
    assert_same_rows(
        collect_rows(ranked_df), reference_bm25_ranking(texts, items, *settings)
    )


def test_handles_string_item_ids_and_inputs_without_terms(spark):
    items_df = spark.createDataFrame(
        [("q1", "red fox"), ("q2", "")], "item_id string, text string"
    )
    ranked_df = rank_documents(
        documents(spark, {1: "a fox", 2: "red red fox", 3: None}), items_df
    )
    assert sorted(
        (row.item_id, row.rank, row.doc_id) for row in ranked_df.collect()
    ) == [("q1", 1, 2), ("q1", 2, 1)]
    assert (
        collect_rows(rank_documents(documents(spark, {1: None, 2: "..."}), items_df))
        == []
    )
    assert (
        collect_rows(rank_documents(documents(spark, {1: "fox"}), items_df.limit(0)))
        == []
    )


def test_split_for_broadcast_bounds_part_size_and_preserves_row_count(spark):
    df = spark.range(60).withColumn("size", col("id") % 7 * 10)
    parts = [
        [row["size"] for row in collect_rows(part)]
        for part in split_for_broadcast(df, ["id"], col("size"), 400)
    ]
    assert sum(map(len, parts)) == 60 and all(
        sum(sizes) - max(sizes) <= 400 for sizes in parts
    )
