"""Represent a batch of texts as one flat sequence of symbols, either bytes or words."""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from flockroll.llm.arrays import (
    is_run_start,
    strings_to_buffers,
    hash_strings,
    in_ranges,
    sizes_to_offsets,
    positions_to_item_indices,
    mix64,
    buffers_to_strings,
    substrings,
)

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def build_split_table(separators: bytes, lower_case: bool = False) -> bytes:
    """Build a byte translation table that maps the given ASCII separators to spaces and optionally lowercases A-Z."""
    upper, lower = (
        (ascii_uppercase.encode(), ascii_lowercase.encode())
        if lower_case
        else (b"", b"")
    )
    return bytes.maketrans(separators + upper, b" " * len(separators) + lower)


WHITE_SPACE_SPLIT_TABLE = build_split_table(WHITE_SPACE)
# Treats runs of letters, digits and non-ASCII bytes as words.
ALPHANUMERIC_SPLIT_TABLE = build_split_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower_case=True
)


class ByteSequence:
    """Concatenated texts with one symbol per byte. Text ``n`` starts at position ``bounds[n]``."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = strings_to_buffers(texts)

    def byte_offsets(self, positions: np.ndarray) -> np.ndarray:
        """Convert symbol positions to byte offsets into ``data``."""
        return positions

    def numbers(self) -> np.ndarray:
        """Encode each symbol as an unsigned integer. Equal symbols get the same value across tasks."""
        return self.data

    def lengths(self) -> np.ndarray:
        """Return the number of symbols in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of the text that contains each symbol."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths())

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each symbol range."""
        return substrings(self.data, self.byte_offsets(starts), self.byte_offsets(ends))

    def merge(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent ranges within each text and return them sorted by start."""
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_range_start = is_run_start(positions_to_item_indices(self.bounds, starts))
        is_range_start[1:] |= starts[1:] > max_ends[:-1]
        return starts[is_range_start], max_ends[np.roll(is_range_start, -1)]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Convert merged ranges to one list of spans per text, with offsets relative to that text."""
        text_starts = self.bounds[positions_to_item_indices(self.bounds, starts)]
        spans = pa.StructArray.from_arrays(
            [pa.array(starts - text_starts), pa.array(ends - text_starts)],
            ["start", "end"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, self.bounds).astype(np.int32), spans
        )

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the symbols in each text that the merged ranges cover."""
        return np.diff(
            sizes_to_offsets(ends - starts)[np.searchsorted(starts, self.bounds)]
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return each text's bytes with the merged ranges removed."""
        starts, ends, bounds = (
            self.byte_offsets(positions) for positions in (starts, ends, self.bounds)
        )
        remaining = self.data[~in_ranges(len(self.data), starts, ends)]
        return buffers_to_strings(
            remaining,
            bounds - sizes_to_offsets(ends - starts)[np.searchsorted(starts, bounds)],
        )


class WordSequence(ByteSequence):
    """Concatenated texts with one symbol per word. In ``data``, each word is followed by exactly one space."""

    def __init__(self, texts: pa.Array, split_table: bytes = WHITE_SPACE_SPLIT_TABLE):
        empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
        data, offsets = strings_to_buffers(
            pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, space)
        )
        data = np.frombuffer(data.tobytes().translate(split_table), np.uint8)
        in_word = data != SPACE
        is_word_end = ~in_word & np.roll(in_word, 1)
        self.data = data[in_word | is_word_end]
        self.bounds = np.searchsorted(np.flatnonzero(is_word_end), offsets)
        self._offsets = np.concatenate([[0], np.flatnonzero(self.data == SPACE) + 1])

    def strings(self) -> pa.Array:
        """Return every word, including its trailing space."""
        return buffers_to_strings(self.data, self._offsets)

    def byte_offsets(self, positions: np.ndarray) -> np.ndarray:
        return self._offsets[positions]

    def numbers(self) -> np.ndarray:
        # Fast path: hash the first and last eight bytes, which fully cover nearly all words.
        uint64_windows = sliding_window_view(
            np.append(self.data, np.zeros(8, np.uint8)), 8
        ).view("<u8")[:, 0]
        starts = self._offsets[:-1]
        sizes = np.diff(self._offsets)
        shifts = (64 - 8 * np.minimum(sizes, 8)).view(np.uint64)
        hashes = mix64(
            mix64(uint64_windows[starts] << shifts)
            + (uint64_windows[starts + np.maximum(sizes - 8, 0)] << shifts)
        )
        long_word_indices = np.flatnonzero(sizes > 16)
        hashes[long_word_indices] = hash_strings(self.strings().take(long_word_indices))
        return hashes + sizes.view(np.uint64)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Remove the merged ranges from each text and join the remaining words with single spaces."""
        data, offsets = strings_to_buffers(super().without(starts, ends))
        return substrings(data, offsets[:-1], np.maximum(offsets[1:] - 1, offsets[:-1]))
