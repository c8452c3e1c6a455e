"""Byte-level deduplication against earlier documents, using suffix arrays built by two-stage sorting.

The corpus is sharded so that all occurrences of a window are co-located (see ``stretches``). They are
adjacent in the shard's suffix array, and the longest common prefix (LCP) of adjacent suffixes marks the
boundaries between distinct windows.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from flockroll.llm.arrays import (
    is_run_start,
    strings_to_buffers,
    dictionary_encode,
    common_prefix_lengths,
    sizes_to_offsets,
    concat_ranges,
    substrings,
)
from flockroll.llm.sequences import ByteSequence
from flockroll.llm.stretches import (
    GROUP_BYTES,
    AnchorLevel,
    PartitionPlan,
    get_stretch_metadata,
    remove_duplicate_windows,
    flags_to_window_runs,
)
from flockroll.llm.tables import get_document_texts

SHARD_BYTES = 1 << 19


def _smaller_than_successor(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, which sort before the next suffix, by comparing the first differing byte."""
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    run_is_s_type = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1, append=len(data) - 1))


def _sort_directly(
    data: np.ndarray, suffixes: np.ndarray, max_depth: int
) -> np.ndarray:
    """Sort suffixes a few bytes at a time, refining only those that are still tied.

    Each sort key packs the tie group ID, the next bytes and the suffix's index into one integer. The data is
    zero-padded; if padding makes two suffixes equal, the shorter sorts first because it is initially first.
    """
    lookahead = sliding_window_view(
        np.append(data, np.zeros(max_depth + 8, np.uint8)), 8
    ).view(">u8")[:, 0]
    order = suffixes[::-1].copy()
    positions = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    depth = 0
    while len(positions) and depth < max_depth:
        index_bits = len(positions).bit_length()
        data_bits = (64 - index_bits - int(group_ids[-1]).bit_length()) // 8 * 8
        tied = order[positions]
        keys = (
            group_ids << data_bits | lookahead[tied + depth] >> (64 - data_bits)
        ) << index_bits
        keys = np.sort(keys | np.arange(len(positions), dtype=np.uint64))
        order[positions] = tied[keys.view(np.int64) & (2**index_bits - 1)]
        is_group_start = is_run_start(keys >> index_bits)
        still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        positions = positions[still_tied]
        group_ids = np.cumsum(is_group_start[still_tied], dtype=np.uint64)
        depth = depth + data_bits // 8
    return order


def two_stage_sort(data: np.ndarray, max_depth: int) -> np.ndarray:
    """Build the suffix array of ``data``. Suffixes sharing their first ``max_depth`` bytes may appear in any order.

    The first stage directly sorts only the S-type suffixes (those smaller than their successors) and places
    them at the end of their first byte's bucket. Every other suffix is a byte followed by a smaller
    suffix, so the second stage induces their order by scanning the buckets from left to right.
    """
    suffix_array = np.empty(len(data), np.int64)
    if not len(data):
        return suffix_array
    is_s_type = _smaller_than_successor(data)
    bucket_offsets = sizes_to_offsets(np.bincount(data, minlength=256))

    s_suffixes = _sort_directly(data, np.flatnonzero(is_s_type), max_depth)
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    suffix_array[concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes

    bucket_heads = bucket_offsets[:-1].copy()

    def induce(successors: np.ndarray) -> None:
        suffixes = successors[(successors > 0) & ~is_s_type[successors - 1]] - 1
        first_bytes = data[suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[concat_ranges(bucket_heads, counts)] = suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += counts

    induce(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < bucket_heads[byte]:
            pending = suffix_array[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            induce(pending)
        induce(suffix_array[cursor : bucket_offsets[byte + 1]])
    return suffix_array


def _occurs_in_earlier_document(stretches: pa.RecordBatch, width: int) -> np.ndarray:
    """Flag the windows in each stretch that also occur in a document with a smaller ID."""
    doc_ids, _, window_counts, _ = get_stretch_metadata(stretches)
    texts = stretches["text"].dictionary_encode()
    (data, offsets), codes = (
        strings_to_buffers(texts.dictionary),
        texts.indices.to_numpy(),
    )
    text_min_doc_ids = np.full(len(texts.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(text_min_doc_ids, codes, doc_ids)

    text_indices = np.repeat(np.arange(len(text_min_doc_ids)), np.diff(offsets))
    suffix_array = two_stage_sort(data, width)
    suffix_array = suffix_array[
        suffix_array + width <= offsets[text_indices[suffix_array] + 1]
    ]
    lcp = common_prefix_lengths(
        data, suffix_array[:-1], suffix_array[1:], np.full(len(suffix_array) - 1, width)
    )
    run_starts = np.flatnonzero(np.append(True, lcp < width))

    window_min_doc_ids = np.empty(len(data), np.int64)
    run_lengths = np.diff(run_starts, append=len(suffix_array))
    window_min_doc_ids[suffix_array] = np.repeat(
        np.minimum.reduceat(text_min_doc_ids[text_indices[suffix_array]], run_starts),
        run_lengths,
    )
    return window_min_doc_ids[concat_ranges(offsets[codes], window_counts)] < np.repeat(
        doc_ids, window_counts
    )


def _is_duplicate_candidate(
    stretches: pa.RecordBatch, width: int, anchor_bytes: int
) -> np.ndarray:
    """Flag stretches that may share a window with another stretch, so the rest can be pruned before sorting.

    At least half of a window's non-anchor bytes lie on one side of its anchor.
    """
    data, offsets = strings_to_buffers(stretches["text"])
    anchors = offsets[:-1] + stretches["anchor"].to_numpy()
    context_bytes = ceil((width - anchor_bytes) / 2)
    is_candidate = np.zeros(len(stretches), bool)
    for starts in (anchors - context_bytes, anchors):
        ends = starts + anchor_bytes + context_bytes
        in_bounds = np.flatnonzero((starts >= offsets[:-1]) & (ends <= offsets[1:]))
        codes = dictionary_encode(substrings(data, starts[in_bounds], ends[in_bounds]))
        is_candidate[in_bounds] |= np.bincount(codes)[codes] > 1
    return is_candidate


def _find_duplicate_windows(
    width: int, anchor_bytes: int, stretches: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield the runs of windows in a group that occur in an earlier document, one shard at a time."""
    stretches = stretches.filter(
        _is_duplicate_candidate(stretches, width, anchor_bytes)
    )
    data, offsets = strings_to_buffers(stretches["text"])
    anchors = offsets[:-1] + stretches["anchor"].to_numpy()
    shard_ids = dictionary_encode(substrings(data, anchors, anchors + anchor_bytes)) % (
        len(data) // SHARD_BYTES + 1
    )
    for shard_id in np.unique(shard_ids):
        shard = stretches.filter(shard_ids == shard_id)
        yield flags_to_window_runs(shard, _occurs_in_earlier_document(shard, width))


def remove_seen_bytes(
    docs: DataFrame, min_bytes: int = 50, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove every byte covered by a sequence of ``min_bytes`` bytes that occurs in a document with a smaller ID.

    The first document containing a passage retains all its occurrences. Matches never cross document
    boundaries. Nothing is removed from texts that are null, empty or shorter than ``min_bytes``. Each task
    needs about eight times ``group_bytes`` of memory.

    Returns one row per document with ``doc_id``, ``kept`` (binary, since a removal may split a character),
    ``n_bytes``, ``n_removed`` and the removed ``spans`` as end-exclusive byte offsets into the UTF-8 text.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    anchor_sizes = sorted({max(1, min_bytes * thirds // 3) for thirds in (1, 2, 3)})
    plan = PartitionPlan(
        ByteSequence,
        min_bytes,
        tuple(AnchorLevel(size, (size,)) for size in anchor_sizes),
        group_bytes,
    )
    deduplicated_df = remove_duplicate_windows(
        get_document_texts(docs),
        plan,
        partial(_find_duplicate_windows, min_bytes, anchor_sizes[0]),
    )
    return deduplicated_df.withColumnRenamed("length", "n_bytes")
