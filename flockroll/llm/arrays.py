"""NumPy and Arrow array utilities shared by the operators' executor-side code."""

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh64_intdigest

# An Arrow string view stores up to this many bytes inline and references a data buffer for longer strings.
INLINE_BYTES = 12


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def in_ranges(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions within the given sorted, non-overlapping ranges."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def positions_to_item_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers this is several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[is_run_start(values)]


def count_per_row(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count occurrences of 32-bit values per row. Return row offsets, distinct values and counts in CSR layout."""
    packed_keys = np.sort(row_indices << 32 | values)
    run_starts = np.flatnonzero(is_run_start(packed_keys))
    offsets = np.searchsorted(packed_keys[run_starts] >> 32, np.arange(num_rows + 1))
    return (
        offsets,
        packed_keys[run_starts] & (2**32 - 1),
        np.diff(run_starts, append=len(packed_keys)),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def batch_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Batch consecutive items into index ranges totalling about ``target_size`` each. Items are never split."""
    batch_starts = np.flatnonzero(
        is_run_start(sizes_to_offsets(sizes)[:-1] // target_size)
    )
    return pairwise([*batch_starts.tolist(), len(sizes)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers uniformly using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length for each pair of start positions, capped at the pair's limit."""
    window = np.arange(8)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.flatnonzero(limits > 0)
    while len(active_pairs):
        offsets = lengths[active_pairs, None] + window
        left_block, right_block = (
            symbols.take(starts[active_pairs, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        first_mismatch = (left_block != right_block).argmax(axis=1)
        all_equal = (left_block == right_block).all(axis=1)
        lengths[active_pairs] += np.where(all_equal, len(window), first_mismatch)
        active_pairs = active_pairs[
            all_equal & (lengths[active_pairs] < limits[active_pairs])
        ]
    return np.minimum(lengths, limits)


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and offsets of a string array. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array from a data buffer and offsets. Inverse of ``strings_to_buffers``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy byte ranges, which may overlap, into an array of strings."""
    if not len(starts):
        return pa.array([], pa.large_binary())
    min_start, sizes = starts.min(), ends - starts
    data = np.concatenate(
        [data[min_start : ends.max()], np.zeros(INLINE_BYTES, np.uint8)]
    )
    starts = starts - min_start
    views = np.zeros((len(starts), 4), np.int32)
    views[:, 0], views[:, 3] = sizes, starts
    views[:, 1] = sliding_window_view(data, 4).view(np.int32)[starts, 0]
    inline_indices = np.flatnonzero(sizes <= INLINE_BYTES)
    inline_data = sliding_window_view(data, INLINE_BYTES)[starts[inline_indices]] * (
        np.arange(INLINE_BYTES) < sizes[inline_indices, None]
    )
    views[inline_indices, 1:] = inline_data.view(np.int32)
    buffers = [None, pa.py_buffer(views), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary_view(), len(starts), buffers).cast(
        pa.large_binary()
    )


def dictionary_encode(strings: pa.Array) -> np.ndarray:
    """Return each string's dictionary index. Two strings share an index if and only if they are equal."""
    return strings.dictionary_encode().indices.to_numpy()


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, values, repeat(seed)), np.uint64, len(values)
    )
