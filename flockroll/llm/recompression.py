"""Build a run-length grammar for a block of texts by recompression and answer longest common extension queries.

Recompression (Jeż, 2016) alternates two steps until each text is a single symbol. Block compression replaces
every maximal run of one symbol with a nonterminal. Pair compression partitions the symbols into left and right
sets and replaces every adjacent left-right pair with a nonterminal. Neither step depends on position, so identical
substrings compress to identical symbols, except for a few at their boundaries. Comparing two positions therefore
takes a logarithmic number of steps, regardless of the match length (I, 2017).
"""

import numpy as np
import pyarrow as pa

from flockroll.llm.arrays import is_run_start, mix64

# Zero-length sentinel symbol that represents an empty text and terminates all other texts.
END = 0
# Batch queries to bound memory: each needs two stacks proportional to the grammar height.
QUERIES_PER_STEP = 1 << 14


class Grammar:
    """A run-length grammar over ``terminals``, which are small integers. Text ``n`` starts at ``bounds[n]``.

    Each nonterminal expands to its left child followed by ``copies`` repetitions of its right child. The rule
    is a pair if the children differ and a block if they are the same.
    """

    def __init__(self, terminals: np.ndarray, bounds: np.ndarray):
        self.size = int(terminals.max(initial=-1)) + 2
        capacity = self.size + len(terminals)
        self.halves = np.zeros((2, capacity), np.int32)
        self.copies, self.lengths, self.heights = np.zeros((3, capacity), np.int32)
        self.lengths[END + 1 : self.size] = 1

        symbols = terminals.astype(np.int64) + 1
        text_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        phase = 0
        n_roots = np.count_nonzero(np.diff(bounds))
        while len(symbols) > n_roots:
            phase += 1
            symbols, text_indices = self._compress_pairs(
                *self._compress_blocks(symbols, text_indices), phase
            )
        self.roots = np.full(len(bounds) - 1, END)
        self.roots[text_indices] = symbols

    def _name(
        self,
        keys: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        copies: np.ndarray | int,
    ) -> np.ndarray:
        """Create one rule per distinct key and return the new nonterminal for every key."""
        encoded = pa.array(keys).dictionary_encode()
        nonterminals = self.size + encoded.indices.to_numpy()
        self.size += len(encoded.dictionary)
        (
            self.halves[0, nonterminals],
            self.halves[1, nonterminals],
            self.copies[nonterminals],
        ) = (left, right, copies)
        self.lengths[nonterminals] = self.lengths[left] + copies * self.lengths[right]
        self.heights[nonterminals] = (
            np.maximum(self.heights[left], self.heights[right]) + 1
        )
        return nonterminals

    def _compress_blocks(
        self, symbols: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        run_starts = np.flatnonzero(is_run_start(symbols, text_indices))
        run_lengths = np.diff(run_starts, append=len(symbols))
        symbols = symbols[run_starts]
        blocks = np.flatnonzero(run_lengths > 1)
        run_symbols = symbols[blocks]
        run_lengths = run_lengths[blocks]
        symbols[blocks] = self._name(
            run_symbols << 32 | run_lengths, run_symbols, run_symbols, run_lengths - 1
        )
        return symbols, text_indices[run_starts]

    def _compress_pairs(
        self, symbols: np.ndarray, text_indices: np.ndarray, phase: int
    ) -> tuple[np.ndarray, np.ndarray]:
        # Assign sides by hash, which merges a quarter of adjacent pairs on average. Query results do not depend on it.
        is_left = mix64(symbols.view(np.uint64) + np.uint64(phase << 32)) >> 63 == 1
        pairs = np.flatnonzero(
            is_left[:-1] & ~is_left[1:] & (text_indices[:-1] == text_indices[1:])
        )
        left, right = symbols[pairs], symbols[pairs + 1]
        symbols[pairs] = self._name(left << 32 | right, left, right, 1)
        return np.delete(symbols, pairs + 1), np.delete(text_indices, pairs + 1)

    def extensions(
        self,
        text_indices: np.ndarray,
        offsets_a: np.ndarray,
        offsets_b: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return the longest common extension length for each pair of offsets within a text.

        Matches extend forward from the offsets, or end just before them if ``backward`` is set.
        """
        match_lengths = np.zeros(len(text_indices), np.int64)
        for start in range(0, len(text_indices), QUERIES_PER_STEP):
            batch = slice(start, start + QUERIES_PER_STEP)
            readers = (
                _Readers(
                    self, self.roots[text_indices[batch]], offsets[batch], backward
                )
                for offsets in (offsets_a, offsets_b)
            )
            match_lengths[batch] = self._read_while_equal(*readers)
        return match_lengths

    def _read_while_equal(
        self, readers_a: "_Readers", readers_b: "_Readers"
    ) -> np.ndarray:
        """Advance each pair of readers until terminals differ or a text ends, and return the match lengths.

        Matching symbols are skipped without expansion. On a mismatch, the longer symbol is expanded.
        """
        match_lengths = np.zeros(len(readers_a), np.int64)
        active = np.arange(len(readers_a))
        while len(active):
            (symbols_a, counts_a), (symbols_b, counts_b) = readers_a.peek(
                active
            ), readers_b.peek(active)
            lengths_a = self.lengths[symbols_a]
            lengths_b = self.lengths[symbols_b]
            in_bounds = (symbols_a != END) & (symbols_b != END)
            is_match = in_bounds & (symbols_a == symbols_b)
            needs_expansion = (
                in_bounds & ~is_match & (np.maximum(lengths_a, lengths_b) > 1)
            )

            matched_counts = np.minimum(counts_a, counts_b)[is_match]
            match_lengths[active[is_match]] += matched_counts * lengths_a[is_match]
            readers_a.skip(active[is_match], matched_counts)
            readers_b.skip(active[is_match], matched_counts)
            readers_a.open(active[needs_expansion & (lengths_a >= lengths_b)])
            readers_b.open(active[needs_expansion & (lengths_b >= lengths_a)])
            active = active[is_match | needs_expansion]
        return match_lengths


class _Readers:
    """A batch of cursors into compressed texts. Each stores its unread input as a stack of (symbol, repeat count)."""

    def __init__(
        self, grammar: Grammar, roots: np.ndarray, offsets: np.ndarray, backward: bool
    ):
        self._halves = grammar.halves[::-1] if backward else grammar.halves
        self._copies = grammar.copies
        depth = 2 * int(grammar.heights[roots].max()) + 2
        self._symbols, self._counts = np.full((2, len(roots) * depth), END, np.int32)
        self._tops = np.arange(len(roots)) * depth
        self._push(np.arange(len(roots)), roots, 1)

        to_skip = grammar.lengths[roots] - offsets if backward else offsets.copy()
        active = np.flatnonzero(to_skip)
        while len(active):
            symbols, counts = self.peek(active)
            skip_counts = np.minimum(
                to_skip[active] // grammar.lengths[symbols], counts
            )
            to_skip[active] -= skip_counts * grammar.lengths[symbols]
            self.skip(active, skip_counts)
            self.open(active[skip_counts == 0])
            active = active[to_skip[active] > 0]

    def __len__(self) -> int:
        return len(self._tops)

    def _push(
        self, readers: np.ndarray, symbols: np.ndarray, counts: np.ndarray | int
    ) -> None:
        tops = self._tops[readers] = self._tops[readers] + 1
        self._symbols[tops], self._counts[tops] = symbols, counts

    def peek(self, readers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each reader's next symbol and its repeat count."""
        tops = self._tops[readers]
        return self._symbols[tops], self._counts[tops]

    def skip(self, readers: np.ndarray, counts: np.ndarray | int) -> None:
        """Skip ``counts`` copies of the next symbol."""
        tops = self._tops[readers]
        self._counts[tops] -= counts
        self._tops[readers] = tops - (self._counts[tops] == 0)

    def open(self, readers: np.ndarray) -> None:
        """Expand one copy of the next symbol into its children."""
        symbols, _ = self.peek(readers)
        self.skip(readers, 1)
        self._push(readers, self._halves[1, symbols], self._copies[symbols])
        self._push(readers, self._halves[0, symbols], 1)
