"""Partition text windows so that all occurrences of a window are co-located in a group that fits in memory.

A window is a fixed number of consecutive symbols in one document. Shuffling every window would multiply
the corpus size by the window width. Instead, windows are keyed by their *anchor* (minimizer), the short
run of symbols with the smallest hash. Identical windows have the same anchor, and adjacent windows
usually do too. Consecutive windows sharing an anchor are shuffled as one *stretch* (super-k-mer),
partitioned by a prefix of the anchor. Each group compares the actual text, so hash collisions cannot
affect the result.

Two mechanisms bound a group's memory use. Prefixes are counted over the whole corpus, and skewed ones
are lengthened. In addition, only the first few copies of a stretch are shuffled with their text; the
rest are known duplicates of the first and are shuffled as metadata-only *references*.

Stretches are shuffled as compressed *payloads*, one per batch and destination. With very many groups,
payloads would be too small to compress well, so the groups of a large corpus share shuffle partitions
(*routes*). The receiving task then sorts its input into groups locally, without a second shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise, zip_longest
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct, when

from flockroll.llm.arrays import (
    is_run_start,
    strings_to_buffers,
    dictionary_encode,
    in_ranges,
    sizes_to_offsets,
    positions_to_item_indices,
    concat_ranges,
    mix64,
    buffers_to_strings,
)
from flockroll.llm.sequences import SPANS_TYPE, ByteSequence
from flockroll.llm.tables import (
    Batches,
    split_into_blocks,
    map_blocks,
    ensure_parallelism,
    checkpoint_and_clean_shuffle,
    share,
)
from flockroll.session import task_count

GROUP_BYTES = 20 << 20
MIN_GROUP_BYTES = 1 << 20
# Approximate number of stretches that contain each symbol.
TYPICAL_OVERLAP = 4

# Anchors are computed in slices of this many windows, sized to fit in the CPU cache.
SLICE_WINDOWS = 1 << 16
# Maximum number of identical stretches per batch that are shuffled with their text.
MAX_SHUFFLED_COPIES = 4
# Prefixes are counted by hash. At worst, a collision lengthens a prefix unnecessarily.
COUNTERS_PER_GROUP = 256
# Maximum size of the skewed-counter bitmap, in 64-bit words. Bit collisions are equally harmless.
MAX_BITMAP_WORDS = 1 << 20
# A prefix is lengthened when it would exceed this fraction of a group's capacity.
SKEW_THRESHOLD_FRACTION = 1 / 4
# A batch only reports counters that exceed this multiple of its average.
HEAVY_HITTER_FACTOR = 4
# With this many routes, payloads compress well and each task sorts only a small fraction of the shuffle.
MIN_ROUTES = 256
# Sharing a route requires a second serialization pass, which pays off at this many groups per route.
MIN_GROUPS_PER_ROUTE = 4

# A stretch covers ``windows`` consecutive windows from ``start`` in its document; ``anchor`` is an offset into it.
# A reference has no text. Its ``anchor`` is the start of the original if in the same document, else ELSEWHERE.
STRETCH_METADATA_COLUMNS = ("doc_id", "start", "windows", "anchor")
ELSEWHERE = -1

SHUFFLE_PAYLOAD_SCHEMA = "destination int, numbers binary, text binary"

# Runs of duplicate windows. A run with a ``source`` inherits the duplicate flags of the run at that offset.
DUPLICATE_MARK_SCHEMA = "doc_id bigint, start bigint, windows bigint, source bigint"

# Returns the runs of duplicate windows in a group's stretches, as (doc_id, start, window count) arrays.
DuplicateFinder = Callable[
    [pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]
]


class AnchorLevel(NamedTuple):
    """An ``anchor`` length in symbols, and the lengths of its ``prefixes`` to try as partition keys, shortest first."""

    anchor: int
    prefixes: tuple[int, ...]


@dataclass(frozen=True)
class PartitionPlan:
    """Partitioning scheme for windows of ``width`` symbols, each keyed by its first non-skewed prefix in ``levels``."""

    sequence: Callable[[pa.Array], ByteSequence]
    width: int
    levels: tuple[AnchorLevel, ...]
    group_bytes: int = GROUP_BYTES
    counters: int = 1
    groups: int = 1
    # Must divide ``groups``. A group's route is its ID modulo ``routes``.
    routes: int = 1
    # One bitmap of skewed counters for each level counted so far.
    crowded: tuple[Broadcast, ...] = ()


def _rolling_reduce(
    values: np.ndarray,
    length: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every sliding window of ``length`` values, in log(length) passes that each combine two shorter windows."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        values = combine(values[:-step], values[step:])
        window_size = window_size + step
    return values


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left ^ (left >> 15)) * np.uint32(0x85EBCA6B) + right) * np.uint32(
        0x9E3779B1
    )


def _find_anchors(symbols: np.ndarray, length: int, width: int) -> np.ndarray:
    """Return the position of each window's minimizer: its leftmost run of ``length`` symbols with the smallest hash."""
    hashes = _rolling_reduce(symbols.astype(np.uint32), length, _hash_pairs)
    sort_keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    return _rolling_reduce(sort_keys, width - length + 1, np.minimum) & (2**31 - 1)


def _prefix_keys(symbols: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    weights = mix64(np.arange(1, length + 1, dtype=np.uint64))
    return (
        mix64(sliding_window_view(symbols, length)[positions] @ weights) >> 1
    ).astype(np.int64)


def _group_windows_by_anchor(
    symbols: np.ndarray, windows: np.ndarray, plan: PartitionPlan
) -> Iterator[tuple]:
    """Group consecutive windows by anchor, yielding each level's run starts, sizes, anchors and partition keys.

    For levels that have not been counted yet, each run also includes the counter ID of each of its prefixes.
    """
    for level, skew_bitmap in zip_longest(plan.levels, plan.crowded):
        if not len(windows):
            return
        anchors = _find_anchors(symbols, level.anchor, plan.width)[windows]
        run_starts = np.flatnonzero(
            is_run_start(anchors, windows - np.arange(len(windows)))
        )
        sizes = np.diff(run_starts, append=len(windows))
        keys = np.column_stack(
            [
                _prefix_keys(symbols, anchors[run_starts], length)
                for length in level.prefixes
            ]
        )
        counter_ids = keys % plan.counters + plan.counters * np.arange(
            len(level.prefixes)
        )
        is_eligible = np.ones(keys.shape, bool)
        if skew_bitmap is not None and level != plan.levels[-1]:
            is_eligible = (
                skew_bitmap.value[(counter_ids >> 6) % len(skew_bitmap.value)]
                >> (counter_ids & 63)
            ) & 1 == 0
        is_assigned = is_eligible.any(axis=1)
        keys = keys[np.arange(len(keys)), is_eligible.argmax(axis=1)]
        pending_counters = (
            counter_ids if skew_bitmap is None else counter_ids[is_assigned, :0]
        )
        yield windows[run_starts[is_assigned]], sizes[is_assigned], anchors[
            run_starts[is_assigned]
        ], keys[is_assigned], pending_counters
        windows = windows[np.repeat(~is_assigned, sizes)]


def _split_into_stretches(block: pa.RecordBatch, plan: PartitionPlan) -> Batches:
    """Split a block of documents into stretches. Every window belongs to exactly one stretch."""
    sequence = plan.sequence(block["text"])
    doc_ids = block["doc_id"].to_numpy()
    symbols = sequence.numbers()
    bounds = sequence.bounds
    for slice_start in range(0, len(symbols), SLICE_WINDOWS):
        range_starts, range_ends = (
            np.clip(bound - slice_start, 0, SLICE_WINDOWS)
            for bound in (bounds[:-1], bounds[1:] - plan.width + 1)
        )
        windows = concat_ranges(range_starts, np.maximum(range_ends - range_starts, 0))
        slice_symbols = symbols[
            slice_start : slice_start + SLICE_WINDOWS + plan.width - 1
        ]
        for run_starts, sizes, anchors, keys, counter_ids in _group_windows_by_anchor(
            slice_symbols, windows, plan
        ):
            starts = slice_start + run_starts
            doc_indices = positions_to_item_indices(bounds, starts)
            offsets = np.arange(len(keys) + 1, dtype=np.int32) * counter_ids.shape[1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_indices],
                    "start": starts - bounds[doc_indices],
                    "windows": sizes,
                    "anchor": anchors - run_starts,
                    "text": sequence.excerpts(starts, starts + sizes + plan.width - 1),
                    "key": keys,
                    "counters": pa.ListArray.from_arrays(offsets, counter_ids.ravel()),
                }
            )


def get_stretch_metadata(stretches: pa.RecordBatch) -> list[np.ndarray]:
    """Return the ``doc_id``, ``start``, ``windows`` and ``anchor`` columns as NumPy arrays."""
    return [stretches[name].to_numpy() for name in STRETCH_METADATA_COLUMNS]


def _text_sizes(stretches: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(stretches["text"]).to_numpy()


def _find_likely_duplicates(texts: pa.Array) -> np.ndarray:
    """Return the indices of texts that may have many duplicates, using a cheap hash of length and sampled bytes."""
    data, offsets = strings_to_buffers(texts)
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    sizes = np.diff(offsets)[non_empty]
    hashes = sizes.astype(np.uint32)
    for sample_index in range(8):
        hashes = _hash_pairs(hashes, data[starts + (sizes * sample_index >> 3)])
    hashes >>= 12
    return non_empty[np.bincount(hashes)[hashes] > MAX_SHUFFLED_COPIES]


def _compact_duplicates(stretches: pa.RecordBatch) -> pa.RecordBatch:
    """Replace all but the first few copies of a stretch with references, rekeyed to spread evenly across groups."""
    doc_ids, starts, _, anchors = get_stretch_metadata(stretches)
    candidates = _find_likely_duplicates(stretches["text"])
    codes = dictionary_encode(stretches["text"].take(candidates))
    order = np.lexsort((starts[candidates], doc_ids[candidates], codes))
    candidates, positions = candidates[order], np.arange(len(candidates))
    run_starts = np.maximum.accumulate(positions * is_run_start(codes[order]))
    is_excess = positions - run_starts >= MAX_SHUFFLED_COPIES
    references = candidates[is_excess]
    originals = candidates[run_starts[is_excess]]

    columns = dict(zip(stretches.column_names, stretches.columns)) | {
        "anchor": anchors.copy()
    }
    columns["anchor"][references] = np.where(
        doc_ids[originals] == doc_ids[references], starts[originals], ELSEWHERE
    )
    columns["text"] = pc.if_else(
        np.bincount(references, minlength=len(stretches)) > 0, b"", stretches["text"]
    )
    if "key" in columns:
        columns["key"] = stretches["key"].to_numpy().copy()
        columns["key"][references] = (
            mix64((doc_ids[references] * 2**20 + starts[references]).astype(np.uint64))
            >> 1
        )
    return pa.record_batch(columns)


def _concat_and_clear(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate batches and clear the input list so that only one copy stays in memory."""
    combined = pa.concat_batches(batches)
    batches.clear()
    return combined


def _coalesce_batches(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Coalesce consecutive batches until they reach ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            buffered_bytes = 0
            yield _concat_and_clear(buffer)
    if buffer:
        yield _concat_and_clear(buffer)


def _iter_stretch_batches(batches: Batches, plan: PartitionPlan) -> Batches:
    """Yield a partition's stretches in batches of about one group's size, with duplicates compacted."""
    stretches = (
        batch
        for block in split_into_blocks(batches)
        for batch in _split_into_stretches(block, plan)
    )
    return map(_compact_duplicates, _coalesce_batches(stretches, plan.group_bytes))


def _count_prefixes(
    texts: DataFrame, plan: PartitionPlan, skew_threshold_bytes: float
) -> tuple[int, np.ndarray, bool]:
    """Return the total stretch bytes, the next level's skew bitmap, and whether any of its longest prefixes is skewed.

    Each batch reports only its heavy hitters, the counters well above its average. The resulting undercount
    is at most a few times the average counter, which is small relative to a group. The bitmap is aggregated
    in Spark, so the driver collects at most ``MAX_BITMAP_WORDS`` rows regardless of corpus size.
    """
    total_counter_id = -1

    def count_heavy_hitters(batches: Batches) -> Batches:
        for batch in _iter_stretch_batches(batches, plan):
            sizes = _text_sizes(batch)
            counter_lists = batch["counters"]
            byte_counts = np.append(
                sizes[counter_lists.value_parent_indices()],
                sizes.sum() + 8 * len(STRETCH_METADATA_COLUMNS) * len(batch),
            )
            counts = pa.table(
                {
                    "counter": np.append(counter_lists.flatten(), total_counter_id),
                    "bytes": byte_counts,
                }
            )
            counts = counts.group_by("counter", use_threads=False).aggregate(
                [("bytes", "sum")]
            )
            heavy_hitter_threshold = HEAVY_HITTER_FACTOR * sizes.sum() / plan.counters
            yield from counts.filter(
                pc.greater(counts["bytes_sum"], int(heavy_hitter_threshold))
            ).to_batches()

    counts = texts.mapInArrow(
        count_heavy_hitters, "counter bigint, bytes_sum bigint"
    ).groupBy("counter")
    is_total_or_skewed = (col("counter") == total_counter_id) | (
        col("bytes") > skew_threshold_bytes
    )
    counts = checkpoint_and_clean_shuffle(
        counts.agg(F.sum("bytes_sum").alias("bytes")).filter(is_total_or_skewed)
    )
    total_bytes, max_counter_id = counts.agg(
        F.sum(when(col("counter") == total_counter_id, col("bytes"))), F.max("counter")
    ).first()

    num_counters = plan.counters * len(plan.levels[len(plan.crowded)].prefixes)
    bitmap = np.zeros(min(ceil(num_counters / 64), MAX_BITMAP_WORDS), np.int64)
    word_index = expr(f"shiftright(counter, 6) % {len(bitmap)} AS word")
    bitmap_words = counts.filter(col("counter") != total_counter_id).groupBy(word_index)
    bitmap_words = bitmap_words.agg(
        expr("bit_or(shiftleft(1L, int(counter & 63))) AS bits")
    ).toArrow()
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return (
        total_bytes or 0,
        bitmap,
        max_counter_id is not None and max_counter_id >= num_counters - plan.counters,
    )


def fit_partitioning(texts: DataFrame, plan: PartitionPlan) -> PartitionPlan:
    """Fit the plan to the corpus by lengthening prefixes until none is skewed, with one scan per level."""
    corpus_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 1
    tasks = task_count(texts.sparkSession)
    # If there are more tasks than full-size groups, shrink the groups to balance the work across tasks.
    group_capacity = min(
        plan.group_bytes, max(MIN_GROUP_BYTES, TYPICAL_OVERLAP * corpus_bytes / tasks)
    )
    plan = replace(
        plan, counters=COUNTERS_PER_GROUP * ceil(corpus_bytes / group_capacity)
    )
    for _ in plan.levels:
        total_bytes, bitmap, is_still_skewed = _count_prefixes(
            texts, plan, group_capacity * SKEW_THRESHOLD_FRACTION
        )
        plan = replace(plan, crowded=(*plan.crowded, share(texts.sparkSession, bitmap)))
        if not is_still_skewed:
            break
    return _with_routes(plan, max(ceil(total_bytes / plan.group_bytes), tasks), tasks)


def _with_routes(plan: PartitionPlan, groups: int, tasks: int) -> PartitionPlan:
    """Return a plan with at least ``groups`` groups. Routes and groups per route both scale as sqrt(groups)."""
    routes = max(tasks, MIN_ROUTES, isqrt(groups))
    if groups < MIN_GROUPS_PER_ROUTE * routes:
        return replace(plan, groups=groups, routes=groups)
    return replace(plan, groups=routes * ceil(groups / routes), routes=routes)


def _serialize_stretches(
    load: pa.RecordBatch, groups: int, routes: int
) -> pa.RecordBatch:
    """Serialize stretches into one compressed payload per route, including group IDs when groups share a route."""
    group_ids = load["key"].to_numpy() % groups
    destinations = group_ids % routes
    order = np.argsort(destinations.astype(np.min_scalar_type(routes)), kind="stable")
    load = load.select([*STRETCH_METADATA_COLUMNS, "text"]).take(order)
    run_starts = np.flatnonzero(is_run_start(destinations[order]))
    data, offsets = strings_to_buffers(load["text"])
    keys = [group_ids[order]] if routes < groups else []
    metadata = np.column_stack(
        [*get_stretch_metadata(load), *keys, np.diff(offsets)]
    ).view(np.uint8)
    row_ranges = list(pairwise([*run_starts, len(order)]))
    compress = zstandard.ZstdCompressor(level=2).compress
    return pa.record_batch(
        {
            "destination": destinations[order[run_starts]].astype(np.int32),
            "numbers": pa.array(
                [
                    compress(metadata[start:end].T.tobytes())
                    for start, end in row_ranges
                ],
                pa.binary(),
            ),
            "text": pa.array(
                [
                    compress(data[offsets[start] : offsets[end]])
                    for start, end in row_ranges
                ],
                pa.binary(),
            ),
        }
    )


def _deserialize_stretches(
    batches: Batches,
    group_bytes: int,
    names: tuple[str, ...] = STRETCH_METADATA_COLUMNS,
) -> Batches:
    """Deserialize payloads into stretches, in batches much smaller than a group."""
    decompress = zstandard.ZstdDecompressor().decompress
    for payloads in split_into_blocks(batches, group_bytes // 128 + 1):
        metadata, texts = (
            map(decompress, payloads[name].to_numpy(zero_copy_only=False))
            for name in ("numbers", "text")
        )
        byte_planes = np.hstack(
            [
                np.frombuffer(buffer, np.uint8).reshape(8 * (len(names) + 1), -1)
                for buffer in metadata
            ]
        )
        *columns, sizes = np.ascontiguousarray(byte_planes.T).view(np.int64).T
        data = np.frombuffer(b"".join(texts), np.uint8)
        yield pa.record_batch(
            dict(zip(names, columns))
            | {"text": buffers_to_strings(data, sizes_to_offsets(sizes))}
        )


def _group_by_destination(batches: Batches) -> Iterator[Batches]:
    """Split a stream of payloads sorted by destination into one stream per destination."""

    def split_by_destination(payloads: pa.RecordBatch) -> Batches:
        run_starts = np.flatnonzero(is_run_start(payloads["destination"].to_numpy()))
        return (
            payloads[start:end] for start, end in pairwise([*run_starts, len(payloads)])
        )

    runs = (run for payloads in batches for run in split_by_destination(payloads))
    return (
        group for _, group in groupby(runs, lambda run: run["destination"][0].as_py())
    )


def _read_group(batches: Batches, group_bytes: int) -> pa.RecordBatch:
    """Read a group's stretches, compacting again if duplicates sent by many tasks exceed the memory budget."""
    buffer, remaining_bytes = [], 2 * group_bytes
    for stretches in _deserialize_stretches(batches, group_bytes):
        buffer.append(stretches)
        remaining_bytes -= stretches.nbytes
        if remaining_bytes < 0:
            buffer = [_compact_duplicates(_concat_and_clear(buffer))]
            remaining_bytes = max(group_bytes, buffer[0].nbytes)
    return pa.concat_batches(buffer)


def _shuffle_stretches(texts: DataFrame, plan: PartitionPlan) -> DataFrame:
    """Shuffle stretches so that each group's payloads are contiguous within a single partition."""

    def serialize_partition(batches: Batches) -> Batches:
        return map(
            partial(_serialize_stretches, groups=plan.groups, routes=plan.routes),
            _iter_stretch_batches(batches, plan),
        )

    def reserialize_by_group(batches: Batches) -> Batches:
        coalesced = _coalesce_batches(
            _deserialize_stretches(
                batches, plan.group_bytes, (*STRETCH_METADATA_COLUMNS, "key")
            ),
            plan.group_bytes,
        )
        return map(
            partial(_serialize_stretches, groups=plan.groups, routes=plan.groups),
            coalesced,
        )

    # Sort so that task retries are deterministic: row order decides which copies become references.
    payloads = texts.sortWithinPartitions("doc_id").mapInArrow(
        serialize_partition, SHUFFLE_PAYLOAD_SCHEMA
    )
    if plan.routes < plan.groups:
        shuffled = payloads.repartitionById(plan.routes, "destination").mapInArrow(
            reserialize_by_group, SHUFFLE_PAYLOAD_SCHEMA
        )
    else:
        shuffled = payloads.repartitionById(
            task_count(texts.sparkSession), "destination"
        )
    return shuffled.sortWithinPartitions("destination")


def _mark_duplicate_windows(
    texts: DataFrame, plan: PartitionPlan, find_duplicates: DuplicateFinder
) -> DataFrame:
    """Shuffle stretches to their groups and mark each group's duplicate windows with ``find_duplicates``."""
    names = ["doc_id", "start", "windows", "source"]

    def mark_group(payloads: Batches) -> Batches:
        stretches = _read_group(payloads, plan.group_bytes)
        is_reference = _text_sizes(stretches) == 0
        yield pa.record_batch(
            get_stretch_metadata(stretches.filter(is_reference)), names
        )
        stretches = stretches.filter(~is_reference)
        for doc_ids, starts, windows in (
            find_duplicates(stretches) if len(stretches) else ()
        ):
            yield pa.record_batch(
                [doc_ids, starts, windows, np.full(len(starts), ELSEWHERE)], names
            )

    def mark_partition(batches: Batches) -> Batches:
        return (
            marks
            for payloads in _group_by_destination(batches)
            for marks in mark_group(payloads)
        )

    return _shuffle_stretches(texts, plan).mapInArrow(
        mark_partition, DUPLICATE_MARK_SCHEMA
    )


def flags_to_window_runs(
    stretches: pa.RecordBatch, is_duplicate: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert the stretches' per-window duplicate flags to the runs that a ``DuplicateFinder`` returns."""
    doc_ids, starts, windows, _ = get_stretch_metadata(stretches)
    offsets = sizes_to_offsets(windows)
    flagged = np.flatnonzero(is_duplicate)
    stretch_indices = np.repeat(np.arange(len(windows), dtype=np.int32), windows)[
        flagged
    ]
    run_starts = np.flatnonzero(
        is_run_start(stretch_indices, flagged - np.arange(len(flagged)))
    )
    stretch_indices = stretch_indices[run_starts]
    return (
        doc_ids[stretch_indices],
        starts[stretch_indices] + flagged[run_starts] - offsets[stretch_indices],
        np.diff(run_starts, append=len(flagged)),
    )


def _marked_ranges(
    sequence: ByteSequence, marks: pa.ListArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged symbol ranges covered by the marked windows in a block of documents."""
    doc_starts = np.repeat(
        sequence.bounds[:-1], marks.value_lengths().fill_null(0).to_numpy()
    )
    starts, windows, sources = (
        column.to_numpy() for column in marks.flatten().flatten()
    )
    is_reference = sources != ELSEWHERE
    run_starts, run_ends = sequence.merge(
        (doc_starts + starts)[~is_reference],
        (doc_starts + starts + windows)[~is_reference],
    )
    is_duplicate = in_ranges(sequence.bounds[-1], run_starts, run_ends)
    references, originals = (
        concat_ranges((doc_starts + offsets)[is_reference], windows[is_reference])
        for offsets in (starts, sources)
    )
    # Propagate flags to a fixed point, since a later compaction may have turned an original into a reference too.
    while (newly_flagged := is_duplicate[originals] & ~is_duplicate[references]).any():
        is_duplicate[references[newly_flagged]] = True
    flagged_references = references[is_duplicate[references]]
    return sequence.merge(
        np.append(run_starts, flagged_references),
        np.append(run_ends - 1, flagged_references) + width,
    )


def remove_duplicate_windows(
    texts: DataFrame, plan: PartitionPlan, find_duplicates: DuplicateFinder
) -> DataFrame:
    """Remove from each text the symbols covered by the windows that ``find_duplicates`` marks.

    Returns ``doc_id``, the ``kept`` bytes, the ``length`` and ``n_removed`` in symbols, and the removed ``spans``.
    """
    partitioned_texts = ensure_parallelism(texts)
    marks = checkpoint_and_clean_shuffle(
        _mark_duplicate_windows(
            partitioned_texts,
            fit_partitioning(partitioned_texts, plan),
            find_duplicates,
        )
    )
    marks_by_doc = marks.groupBy("doc_id").agg(
        collect_list(struct("start", "windows", "source")).alias("marks")
    )

    def remove_marked_ranges(block: pa.RecordBatch) -> dict:
        sequence = plan.sequence(block["text"])
        removed_ranges = _marked_ranges(sequence, block["marks"], plan.width)
        return {
            "doc_id": block["doc_id"],
            "kept": sequence.without(*removed_ranges),
            "length": sequence.lengths(),
            "n_removed": sequence.covered(*removed_ranges),
            "spans": sequence.spans(*removed_ranges),
        }

    schema = f"doc_id bigint, kept binary, length bigint, n_removed bigint, spans {SPANS_TYPE}"
    return map_blocks(
        texts.join(marks_by_doc, "doc_id", "left"), remove_marked_ranges, schema
    )
