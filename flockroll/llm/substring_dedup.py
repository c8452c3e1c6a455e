"""Substring deduplication using a prefix-partitioned, word-level suffix tree.

The tree is sparse: it only indexes suffixes that start at an anchor (see ``stretches``), which is
sufficient because every window contains one. The full tree is never materialized. Prefixes of 1, 2, 4, ...
words, each as short as its frequency allows, partition the suffixes into groups that fit in memory, and a
task builds the subtrees for one group at a time. A deep internal node represents a common prefix of all
leaves below it. Extending it to the left while two of those leaves still match gives a maximal repeat.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flockroll.llm.arrays import is_run_start, sizes_to_offsets
from flockroll.llm.sequences import WordSequence
from flockroll.llm.stretches import (
    GROUP_BYTES,
    AnchorLevel,
    PartitionPlan,
    get_stretch_metadata,
    remove_duplicate_windows,
    flags_to_window_runs,
)
from flockroll.llm.tables import split_into_blocks, get_document_texts


class SuffixTree:
    """A compacted suffix trie, stored as its sorted leaves and the branch depths between adjacent leaves.

    Leaf ``n`` covers ``lengths[n]`` words from ``starts[n]``, in the direction given by ``step``. The
    leaves below an internal node are contiguous and diverge at that node's depth or deeper.
    """

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int = 1
    ):
        self.leaves = np.arange(len(starts))
        self.branch_depths = np.zeros(len(starts), np.int64)
        # Build the tree top-down. Each pass splits nodes that still have multiple leaves on the next word.
        positions = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int64)
        depth = 0
        while len(positions):
            leaves = self.leaves[positions]
            next_words = words.take(starts[leaves] + step * depth, mode="clip")
            edges = (nodes << 32) + np.where(
                lengths[leaves] > depth, next_words, -1 - leaves
            )
            order = np.argsort(edges, kind="stable")
            self.leaves[positions] = leaves[order]
            is_child_start = is_run_start(edges[order])
            self.branch_depths[positions[is_child_start & ~is_run_start(nodes)]] = depth
            is_shared = ~(is_child_start & np.roll(is_child_start, -1))
            positions = positions[is_shared]
            nodes = np.cumsum(is_child_start)[is_shared]
            depth = depth + 1

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return, for each leaf, the ID of the shallowest node on its path that is at least ``depth`` words deep."""
        nodes = np.empty(len(self.leaves), np.int64)
        nodes[self.leaves] = np.cumsum(self.branch_depths < depth)
        return nodes


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[codes] > 1


def _encode_words(stretches: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a group's words, returning the codes and the word offset of each stretch."""
    strings, lengths = [], []
    for block in split_into_blocks([stretches]):
        words = WordSequence(block["text"])
        strings.append(words.strings().cast(pa.binary()))
        lengths.append(words.lengths())
    encoded = pa.chunked_array(strings).dictionary_encode().chunks
    return np.concatenate(
        [chunk.indices.to_numpy() for chunk in encoded]
    ), sizes_to_offsets(np.concatenate(lengths))


def _find_duplicate_windows(
    width: int, anchor_words: int, stretches: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield the runs of windows in a group that fall within a maximal repeat."""
    words, word_offsets = _encode_words(stretches)
    _, _, window_counts, anchors = get_stretch_metadata(stretches)
    suffixes = word_offsets[:-1] + anchors
    tree = SuffixTree(words, suffixes, word_offsets[1:] - suffixes)

    candidates = np.flatnonzero(_is_duplicated(tree.nodes_at(anchor_words)))
    window_counts = window_counts[candidates]
    anchors = anchors[candidates]
    left_tree = SuffixTree(words, suffixes[candidates] - 1, anchors, step=-1)
    window_offsets = sizes_to_offsets(window_counts)
    is_duplicate = np.zeros(window_offsets[-1], bool)
    for left_len in range(width - anchor_words + 1):
        # Find leaves that match on left_len words to the left and on the rest of the window to the right.
        leaves = np.flatnonzero(
            (left_len <= anchors) & (anchors - left_len < window_counts)
        )
        node_pairs = (
            tree.nodes_at(width - left_len)[candidates[leaves]] << 32
            | left_tree.nodes_at(left_len)[leaves]
        )
        leaves = leaves[_is_duplicated(node_pairs)]
        is_duplicate[window_offsets[leaves] + anchors[leaves] - left_len] = True
    yield flags_to_window_runs(stretches.take(candidates), is_duplicate)


def _levels(width: int) -> tuple[AnchorLevel, ...]:
    """Build anchor levels with prefix lengths doubling up to ``width``. The anchor grows once a prefix exceeds it."""
    prefix_lengths = [2**power for power in range((width - 1).bit_length())] + [width]
    return tuple(
        AnchorLevel(anchor, tuple(group))
        for anchor, group in groupby(prefix_lengths, partial(max, width // 4))
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that occurs more than once in the corpus.

    All occurrences are removed, including the first, repeats within a document and overlapping repeats.
    Words are split on ASCII whitespace and compared exactly. No words are removed from texts that are null,
    empty or shorter than ``min_words``. Each task needs about eight times ``group_bytes`` of memory.

    Returns one row per document with ``doc_id``, ``text`` (the remaining words, joined by single spaces),
    ``n_words``, ``n_removed`` and the removed ``spans`` as end-exclusive word offsets.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    plan = PartitionPlan(WordSequence, min_words, _levels(min_words), group_bytes)
    deduplicated_df = remove_duplicate_windows(
        get_document_texts(docs),
        plan,
        partial(_find_duplicate_windows, min_words, plan.levels[0].anchor),
    )
    text = col("kept").cast("string").alias("text")
    n_words = col("length").alias("n_words")
    return deduplicated_df.select("doc_id", text, n_words, "n_removed", "spans")
