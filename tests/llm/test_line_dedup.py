"""Test line deduplication against brute-force pairwise edit distance."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flockroll.llm import line_dedup, queries
from flockroll.llm.line_dedup import deduplicate_lines, is_within_edit_distance
from tests.builders import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load,
    generate_text,
    write_corpus,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def reference_line_dedup(texts: dict, max_edits: int, min_chars: int) -> dict:
    def is_duplicate(line: str, other: str) -> bool:
        comparable = (
            min(len(line), len(other)) >= min_chars
            and abs(len(line) - len(other)) <= max_edits
        )
        return line == other or (comparable and edit_distance(line, other) <= max_edits)

    seen_lines, deduped_texts = set(), {}
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        for line in (text or "").split("\n"):
            if not line.strip(" \t\r\v\f") or not any(
                is_duplicate(line, other) for other in seen_lines
            ):
                retained_lines.append(line)
            seen_lines.add(line)
        deduped_texts[doc_id] = text and "\n".join(retained_lines)
    return deduped_texts


def generate_misspelt_texts(seed: int) -> dict:
    rng = Random(seed)
    lines = ["".join(rng.choices("abé😀", k=rng.randint(3, 14))) for _ in range(25)]

    def misspell(line: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "a", "é"])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    texts = [
        "\n".join(map(misspell, rng.choices(lines, k=6))) for _ in range(50)
    ] + EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(1000), len(texts)), texts))


@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_is_within_edit_distance_matches_reference(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


@pytest.mark.parametrize("max_edits, min_chars", [(0, 10), (1, 6), (2, 1)])
def test_matches_brute_force_pairwise_comparison(spark, max_edits, min_chars):
    texts = generate_misspelt_texts(max_edits)
    deduped_df = deduplicate_lines(documents(spark, texts), max_edits, min_chars)
    assert collect_by_key(deduped_df, "doc_id", "text") == reference_line_dedup(
        texts, max_edits, min_chars
    )


def test_handles_ordering_chained_matches_transpositions_and_long_lines(spark):
    long_line = generate_text(Random(1), 20_000)
    texts = {
        9: f"page 12 of 300\n\n{long_line[:-1]}!\nhead and tail",
        2: "page 10 of 300\n\npage 10 of 300\nhaed and tail",
        5: f"{long_line}\npage 11 of 300\npage 21 of 300",
    }
    rows = collect_by_key(deduplicate_lines(documents(spark, texts)), "doc_id")
    assert {doc_id: row["removed_lines"] for doc_id, row in rows.items()} == {
        2: [2],
        5: [1, 2],
        9: [0, 2],
    }
    assert (rows[9]["text"], rows[9]["n_lines"], rows[5]["text"]) == (
        "\nhead and tail",
        4,
        long_line,
    )


def test_report_on_sample_data_short_lines_and_adversarial_hash_inputs(
    spark, small_dir, tmp_path
):
    words = (
        "".join(pair[n.bit_count() % 2] for n in range(1024)) for pair in ("ab", "ba")
    )
    thue_morse, complement = ("p" * 1100 + word for word in words)
    texts = {
        -2: "Read more\nRead more.\nRead more!\na\nb",
        -1: f"{thue_morse}\n{complement}\n{complement}x",
    }
    texts |= load(small_dir, "documents", "doc_id", "text")
    seen_by_length, expected = {}, {}
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        for line in text.split("\n"):
            candidates = (
                other
                for length in range(len(line) - 1, len(line) + 2)
                for other in seen_by_length.get(length, ())
            )
            retained_lines += [line] * (
                not line.strip()
                or not any(
                    is_within_edit_distance(line, other, 1) for other in candidates
                )
            )
            seen_by_length.setdefault(len(line), set()).update(
                [line] if line.strip() else []
            )
        expected[doc_id] = "\n".join(retained_lines)
    assert (expected[-2], expected[-1]) == (
        "Read more\na",
        f"{thue_morse}\n{complement}",
    )
    deduped_df = queries.line_dedup(
        spark, write_corpus(tmp_path, documents=texts.items())
    )
    assert collect_by_key(deduped_df, "doc_id", "text") == expected


def test_tries_next_candidate_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_as_hashes", lambda sums: sums[0] * 0)
    text = "the same start: one\nthe same start: two\nthe same start: too"
    assert collect_by_key(
        deduplicate_lines(documents(spark, {1: text})), "doc_id", "removed_lines"
    ) == {1: [2]}
