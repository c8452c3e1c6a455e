"""Detect periodic runs of repeated words, which are typical of degenerate model output and spam pages.

A run of period q contains enough consecutive words matching the word q positions later that a sampling grid
with that spacing must hit it. The spacing grows with q, so the grid sizes over all periods form a harmonic sum:
about n log n candidates for n words. A recompression grammar gives each candidate's exact extent in both directions.

Runs never span documents, so no shuffle is needed. Task memory is proportional to the longest text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, isnotnull, when

from flockroll.llm.arrays import (
    batch_ranges_by_size,
    is_run_start,
    dictionary_encode,
    positions_to_item_indices,
    concat_ranges,
)
from flockroll.llm.recompression import Grammar
from flockroll.llm.sequences import WHITE_SPACE, ByteSequence, WordSequence
from flockroll.llm.tables import (
    map_blocks,
    ensure_parallelism,
    deduplicate_by_id,
    map_text_column,
    get_document_texts,
)

RUN_FIELDS = ("start", "length", "period")
CANDIDATES_PER_STEP = 1 << 19


def _find_run_candidates(
    word_ids: np.ndarray, bounds: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (text indices, positions, periods) for grid points whose word repeats one period later."""
    sizes = np.diff(bounds)
    text_indices = np.repeat(np.arange(len(sizes)), sizes // min_repeats)
    periods = concat_ranges(np.ones_like(sizes), sizes // min_repeats)
    spacings = np.maximum(min_words, min_repeats * periods) - periods
    point_counts = (sizes[text_indices] - periods) // spacings
    for start, end in batch_ranges_by_size(point_counts, CANDIDATES_PER_STEP):
        grid_indices = np.repeat(np.arange(start, end), point_counts[start:end])
        steps = concat_ranges(np.ones(end - start, np.int64), point_counts[start:end])
        positions = (
            bounds[text_indices[grid_indices]] + steps * spacings[grid_indices] - 1
        )
        is_repeat = word_ids[positions] == word_ids[positions + periods[grid_indices]]
        yield text_indices[grid_indices[is_repeat]], positions[is_repeat], periods[
            grid_indices[is_repeat]
        ]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep one (start, end, period) column per span, choosing the smallest period.

    Duplicates arise because a run is detected from each grid point and each multiple of its period.
    """
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, is_run_start(runs[0], runs[1])]


def find_runs(
    word_ids: np.ndarray, bounds: np.ndarray, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return the starts, ends and periods of the runs in a block of texts, sorted by start and then period."""
    grammar = Grammar(word_ids, bounds)
    runs = np.zeros((3, 0), np.int64)
    for text_indices, positions, periods in _find_run_candidates(
        word_ids, bounds, min_words, min_repeats
    ):
        offsets = positions - bounds[text_indices]
        starts = positions - grammar.extensions(
            text_indices, offsets, offsets + periods, backward=True
        )
        ends = (
            positions
            + periods
            + grammar.extensions(text_indices, offsets, offsets + periods)
        )
        is_run = ends - starts >= np.maximum(min_words, min_repeats * periods)
        runs = _deduplicate_runs(
            np.hstack([runs, np.stack([starts, ends, periods])[:, is_run]])
        )
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _collapse_runs(min_words: int, min_repeats: int, block: pa.RecordBatch) -> dict:
    words = WordSequence(block["text"])
    starts, ends, periods = find_runs(
        dictionary_encode(words.strings()), words.bounds, min_words, min_repeats
    )
    offsets = starts - words.bounds[positions_to_item_indices(words.bounds, starts)]
    runs = pa.StructArray.from_arrays(
        list(map(pa.array, (offsets, ends - starts, periods))), RUN_FIELDS
    )
    repeat_spans = words.merge(starts + periods, ends)
    return {
        "doc_id": block["doc_id"],
        "n_words": words.lengths(),
        "n_removed": words.covered(*repeat_spans),
        "runs": pa.ListArray.from_arrays(
            np.searchsorted(starts, words.bounds).astype(np.int32), runs
        ),
        "text": words.without(*repeat_spans).cast(pa.binary()),
    }


def collapse_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Find the periodic runs in each text and collapse each run to its first period.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span whose length is
    at least ``min_words`` and at least ``min_repeats`` times its smallest period. Runs with different periods
    may overlap; a word is removed if any run contains it after its first period. Null or empty texts have no
    words and no runs. Duplicate documents are processed independently.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``runs`` (0-based ``start``, ``length`` and
    ``period`` in words, sorted by start and then period), and ``text`` (the remaining words joined by single spaces).
    """
    if min_repeats < 2:
        raise ValueError("a run must hold its period at least twice")
    run_schema = ", ".join(f"{name}: bigint" for name in RUN_FIELDS)
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, runs array<struct<{run_schema}>>, text binary"
    collapsed = map_blocks(
        ensure_parallelism(get_document_texts(docs)),
        partial(_collapse_runs, min_words, min_repeats),
        schema,
    )
    return collapsed.withColumn("text", col("text").cast("string"))


def _remove_repeats(min_words: int, min_repeats: int, texts: pa.Array) -> np.ndarray:
    words = WordSequence(texts)
    raw_bytes = ByteSequence(texts)
    starts, ends, periods = find_runs(
        dictionary_encode(words.strings()), words.bounds, min_words, min_repeats
    )
    in_word = ~np.isin(raw_bytes.data, list(WHITE_SPACE))
    is_boundary = np.append(~in_word, True)
    is_boundary[raw_bytes.bounds] = True
    word_ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    # A text's first word is never removed, so every removed span starts at the end of a word in the same text.
    byte_spans = (
        word_ends[endpoints - 1] for endpoints in words.merge(starts + periods, ends)
    )
    return raw_bytes.without(*byte_spans).to_numpy(zero_copy_only=False)


def remove_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Remove the words that ``collapse_runs`` would drop from ``text``, preserving all other columns.

    Each word is removed along with its preceding whitespace. All other characters, including line breaks, are
    preserved, so texts without runs are unchanged and null texts remain null.
    """
    if min_repeats < 2:
        raise ValueError("a run must hold its period at least twice")
    cleaned_text = map_text_column(
        partial(_remove_repeats, min_words, min_repeats), "binary"
    ).cast("string")
    return deduplicate_by_id(docs).withColumn(
        "text", when(isnotnull("text"), cleaned_text)
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio (compared exactly), or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)
