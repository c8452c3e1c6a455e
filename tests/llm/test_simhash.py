"""Test SimHash fingerprints and near-duplicate groups against reference implementations."""

import re
from random import Random

import pytest
from xxhash import xxh64_intdigest

from flockroll.llm import queries
from flockroll.llm.components import EDGE_SCHEMA, connect
from flockroll.llm.simhash import group_fingerprints
from tests.builders import collect_by_key
from tests.llm.corpus import (
    load,
    generate_text,
    generate_repetitive_texts,
    write_corpus,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in components else [root_id]
        components.setdefault(root_id, root_id)
        for doc_id in queue:
            for candidate_id in fingerprints.keys() - components.keys():
                if (
                    (fingerprints[doc_id] ^ fingerprints[candidate_id]) % 2**64
                ).bit_count() <= max_distance:
                    components[candidate_id] = root_id
                    queue.append(candidate_id)
    return components


def test_report_matches_reference(spark, small_dir, tmp_path):
    texts = generate_repetitive_texts(1) | load(
        small_dir, "documents", "doc_id", "text"
    )
    texts |= {
        -1: generate_text(Random(1), 20_000),
        -2: "Two WORDS",
        -3: "a b c d",
        -4: "x " * 70_000,
    }
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    rows = collect_by_key(
        queries.simhash_groups(spark, write_corpus(tmp_path, documents=texts.items())),
        "doc_id",
    )
    assert rows == {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": component_id,
        }
        for doc_id, component_id in reference_connected_components(
            fingerprints, 3
        ).items()
    }


@pytest.mark.parametrize("max_distance, segments", [(3, 2), (6, 3)])
def test_transitive_chains_and_skewed_buckets_match_all_pairs_reference(
    spark, hot_groups, monkeypatch, max_distance, segments
):
    monkeypatch.setattr("flockroll.llm.simhash.ENTRIES_PER_ROW", 4)
    rng = Random(segments)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(500):
        bits_to_flip = rng.sample(
            range(rng.choice([20, 64])), rng.randint(0, max_distance + 1)
        )
        values.append(rng.choice(values[-20:]) ^ sum(1 << bit for bit in bits_to_flip))
    fingerprints = {
        doc_id: value - 2**63
        for doc_id, value in zip(rng.sample(range(10_000), len(values)), values)
    }
    fingerprints_df = spark.createDataFrame(
        fingerprints.items(), "doc_id bigint, fingerprint bigint"
    )
    groups_df = group_fingerprints(fingerprints_df, max_distance, segments)
    assert collect_by_key(
        groups_df, "doc_id", "component_id"
    ) == reference_connected_components(fingerprints, max_distance)


def test_long_randomly_ordered_path_collapses_to_star_graph(spark, hot_groups):
    nodes = Random(1).sample(range(300), 300)
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])], EDGE_SCHEMA
    )
    assert collect_by_key(connect(edges_df), "node", "parent") == dict.fromkeys(
        range(1, 300), 0
    )


def test_joins_groups_to_documents_without_broadcast(spark, tmp_path):
    groups_df = queries.simhash_groups(
        spark,
        write_corpus(tmp_path, documents=[(1, "a b c"), (2, "A b c"), (3, "x y z")]),
    )
    assert {row.doc_id: row.component_id for row in groups_df.collect()} == {
        1: 1,
        2: 1,
        3: 3,
    }
    assert "Broadcast" not in groups_df._jdf.queryExecution().executedPlan().toString()
