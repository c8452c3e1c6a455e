"""Test that sequence packing preserves the tokenizer's exact token IDs and respects all limits."""

import struct
from collections import Counter
from itertools import chain, groupby
from operator import itemgetter, le, sub
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flockroll.llm import queries
from flockroll.llm.packing import (
    SequenceLimits,
    Piece,
    PiecePool,
    assemble_sequences,
    pack_conversations,
    pack_examples,
)
from flockroll.llm.tables import checkpoint_and_clean_shuffle
from flockroll.llm.tokenizing import Encoder, WordEncoder, read_vocabulary
from tests.builders import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, load, generate_text

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def group_contiguous_chunks(
    chunks: list[dict], key_col: str, offset_col: str
) -> dict[int, list[dict]]:
    """Group chunks by document or sequence in offset order, and assert that each group is contiguous."""
    groups = {
        key: list(group)
        for key, group in groupby(
            sorted(chunks, key=itemgetter(key_col, offset_col)), itemgetter(key_col)
        )
    }
    for group in groups.values():
        assert [chunk[offset_col] for chunk in group] == np.cumsum(
            [0] + [chunk["length"] for chunk in group[:-1]]
        ).tolist()
    return groups


def flatten_token_ids(chunks: list[dict]) -> list[int]:
    return [token for chunk in chunks for token in chunk["ids"]]


def test_packing_preserves_all_tokens_with_little_padding(spark, small_dir):
    texts = load(small_dir, "documents", "doc_id", "text") | dict(
        enumerate([*EDGE_CASE_TEXTS, generate_text(Random(1), 9000)], -9)
    )
    chunks = collect_rows(queries.pack_documents(documents(spark, texts).coalesce(1)))
    tokenizer = Tokenizer.from_str(read_vocabulary(WORD_BPE))
    expected = {
        key: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for key, text in texts.items()
    }
    assert {
        doc_id: flatten_token_ids(group)
        for doc_id, group in group_contiguous_chunks(chunks, "doc_id", "start").items()
    } == expected
    for chunk in chunks:
        assert chunk["doc_tokens"] == len(expected[chunk["doc_id"]])
        assert chunk["ids_crc32"] == crc32(
            struct.pack(f"<{chunk['length']}I", *chunk["ids"])
        )
    lengths = sorted(
        len(flatten_token_ids(group))
        for group in group_contiguous_chunks(chunks, "sequence_id", "offset").values()
    )
    assert 2048 - 16 <= lengths[1] and lengths[-1] <= 2048


def test_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("flockroll.llm.tokenizing.MAX_REMEMBERED_WORDS", 300)
    rng = Random(1)
    tokenizer_json = read_vocabulary(WORD_BPE)
    parts = [
        *"aBΣς'sİ.,1 \n\t\x0b\x1c\x85\u00a0\u0301\u3000😀",
        "<|endoftext|>",
        "'ll",
        "  ",
    ]
    base_encoder = Encoder(tokenizer_json)
    word_encoder = WordEncoder(tokenizer_json)
    for _ in range(8):
        texts = pa.array(
            [
                "".join(rng.choices(parts, k=rng.randrange(40))).encode()
                for _ in range(60)
            ]
        )
        assert word_encoder.encode(texts) == base_encoder.encode(texts)


def test_prefers_highest_dot_product_over_longest_chunk():
    sizes = {1: (60, 50), 2: (35, 0), 3: (30, 30), 4: (10, 0), 5: (5, 0)}
    chunks = (
        Piece(doc_id, 0, tokens, loss_tokens, np.zeros(tokens))
        for doc_id, (tokens, loss_tokens) in sizes.items()
    )
    pool = PiecePool(chunks, 8, SequenceLimits(tokens=100, segments=3, loss_tokens=80))
    assert [[chunk.doc_id for chunk in pool.fill_sequence(None)] for _ in range(3)] == [
        [1, 3, 4],
        [2, 5],
        [],
    ]


@pytest.mark.parametrize("max_gap", [None, 0])
def test_instruction_examples_respect_all_three_limits(spark, max_gap):
    # Synthetic prompts and answers with widely varying lengths.
    rng = Random(2)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=48)
    sizes = [0, 1, 2, 5, 12, 40]
    rows = [
        (
            i,
            generate_text(rng, rng.choice(sizes)),
            generate_text(rng, rng.choice(sizes)),
        )
        for i in range(200)
    ]
    examples_df = spark.createDataFrame(
        [*rows, (200, None, None)], "doc_id bigint, question string, text string"
    )
    packed_df = pack_examples(
        examples_df.coalesce(2),
        BYTE_BPE,
        50256,
        limits,
        "question",
        max_gap,
        pool_size=32,
    )
    chunks = collect_rows(packed_df)
    tokenizer = Tokenizer.from_str(read_vocabulary(BYTE_BPE))

    by_example = group_contiguous_chunks(chunks, "doc_id", "start")
    for doc_id, question, answer in [*rows, (200, "", "")]:
        prompt = tokenizer.encode(question).ids
        target = tokenizer.encode(answer).ids + [50256]
        group = by_example[doc_id]
        assert flatten_token_ids(group) == prompt + target and sum(
            chunk["loss_tokens"] for chunk in group
        ) == len(target)
        if max_gap is None and len(prompt + target) <= 128 and len(target) <= 48:
            assert len(group) == 1

    by_sequence = group_contiguous_chunks(chunks, "sequence_id", "offset")
    sequences = collect_rows(assemble_sequences(packed_df, 128, pad_id=7))
    assert len(sequences) == len(by_sequence)
    for sequence in sequences:
        group = by_sequence[sequence["sequence_id"]]
        assert (
            sequence["input_ids"]
            == flatten_token_ids(group) + [7] * (128 - len(flatten_token_ids(group)))
            and len(flatten_token_ids(group)) <= 128
        )
        assert max(sequence["segment_ids"]) == len(group) <= 4
        assert (
            sum(sequence["loss_mask"])
            == sum(chunk["loss_tokens"] for chunk in group)
            <= 48
        )


def test_very_short_documents_fill_their_sequences(spark):
    packed_df = queries.pack_documents(
        documents(spark, dict.fromkeys(range(3000), "a b")).coalesce(1)
    )
    lengths = sorted(
        row[1] for row in packed_df.groupBy("sequence_id").sum("length").collect()
    )
    assert lengths[1] >= 2048 - 16


def test_packing_matches_reference_heuristic():
    rng, capacity = Random(3), (128, 4, 64)
    pending = {
        doc_id: (size := rng.randint(1, 90), 1, rng.randint(0, min(size, 64)))
        for doc_id in range(150)
    }
    chunks = [
        Piece(doc_id, 0, size, loss_tokens, np.zeros(size))
        for doc_id, (size, _, loss_tokens) in pending.items()
    ]
    pool = PiecePool(iter(chunks), len(chunks), SequenceLimits(*capacity))
    while pending:
        expected, free_capacity = [], capacity
        while candidates := [
            key
            for key, demand in pending.items()
            if all(map(le, demand, free_capacity))
        ]:
            dot_products = {
                key: sum(
                    d * r / c**2
                    for d, r, c in zip(pending[key], free_capacity, capacity)
                )
                for key in candidates
            }
            expected.append(max(dot_products, key=dot_products.get))
            free_capacity = tuple(map(sub, free_capacity, pending.pop(expected[-1])))
        assert [chunk.doc_id for chunk in pool.fill_sequence(None)] == expected


def test_conversation_packing_masks_non_assistant_tokens_and_reaches_each_limit(
    spark, hot_groups, monkeypatch
):
    # Synthetic chat turns with duplicate rows, nulls and one conversation that spans multiple sections.
    monkeypatch.setattr("flockroll.llm.packing.TURNS_PER_SECTION", 16)
    rng = Random(4)
    tokenizer = Tokenizer.from_str(read_vocabulary(BYTE_BPE))
    turns = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant"]),
            generate_text(rng, rng.choice([1, 2, 3, 30])),
        )
        for conv_id in range(120)
        for turn in range(40 if conv_id == 7 else rng.randint(1, 3))
    ]
    turns += [
        (200, 0, None, None),
        (200, 0, "assistant", "twice"),
        (200, None, "assistant", None),
    ]
    expected, turn_counts = {}, Counter()
    for conv_id, _, role, text in turns:
        header_ids, content_ids = tokenizer.encode(
            f"{role or ''}:"
        ).ids, tokenizer.encode(text or "").ids + [50256]
        tokens = [(token, False) for token in header_ids] + [
            (token, role == "assistant") for token in content_ids
        ]
        expected.setdefault((conv_id, turn_counts[conv_id] // 16), []).extend(tokens)
        turn_counts[conv_id] += 1

    rows = rng.sample(turns, len(turns)) + turns[:9] + [(None, 0, "user", "nobody")]
    turns_df = spark.createDataFrame(
        rows, ["conv_id", "turn", "role", "text"]
    ).selectExpr("*", "1 AS seq")
    packed_df = checkpoint_and_clean_shuffle(
        pack_conversations(
            turns_df,
            BYTE_BPE,
            50256,
            SequenceLimits(tokens=128, segments=4, loss_tokens=48),
        )
    )
    chunks = [
        chunk | {"example": (chunk["conv_id"], chunk["section"])}
        for chunk in collect_rows(packed_df)
    ]
    by_example = group_contiguous_chunks(chunks, "example", "start")
    by_sequence = group_contiguous_chunks(chunks, "sequence_id", "offset")
    masks = {
        key: chain(*(chunk["loss_mask"] for chunk in group))
        for key, group in by_example.items()
    }
    assert {
        key: list(zip(flatten_token_ids(group), masks[key]))
        for key, group in by_example.items()
    } == expected
    demands = (
        [(chunk["length"], 1, chunk["loss_tokens"]) for chunk in group]
        for group in by_sequence.values()
    )
    loads = np.array([np.sum(group, axis=0) for group in demands])
    assert loads.max(axis=0).tolist() == [128, 4, 48]
    assert sorted(
        sum(row["loss_mask"])
        for row in collect_rows(assemble_sequences(packed_df, 128))
    ) == sorted(loads[:, 2])
    assert (
        collect_rows(
            pack_conversations(turns_df.limit(0), BYTE_BPE, 50256, SequenceLimits())
        )
        == []
    )
