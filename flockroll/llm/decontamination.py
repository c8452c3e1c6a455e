"""Detect benchmark contamination in training documents using per-shard, word-level suffix arrays.

The corpus is never shuffled. Each task builds suffix arrays for its own shards and binary-searches them
for every suffix of every benchmark item, which gives that suffix's longest exact match in the shard.
If the match covers a full window, the adjacent suffixes give all occurrences of that window.

The benchmark is tokenized and dictionary-encoded once. If it is so large that searching would cost more than
sorting, each shard first prunes the windows that contain an n-gram missing from the shard.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    flatten,
    length,
    min_by,
    sort_array,
    struct,
)

from flockroll.llm.arrays import (
    is_run_start,
    common_prefix_lengths,
    distinct,
    sizes_to_offsets,
    positions_to_item_indices,
    concat_ranges,
)
from flockroll.llm.sequences import ALPHANUMERIC_SPLIT_TABLE, SPANS_TYPE, WordSequence
from flockroll.llm.tables import (
    as_bytes,
    lent,
    map_blocks,
    split_for_broadcast,
    ensure_parallelism,
    deduplicate_by_id,
    map_text_column,
    checkpoint_and_clean_shuffle,
    share,
    get_document_texts,
    exclude_documents,
)
from flockroll.operators.tables import union_all

# A task's memory use is about 20x the shard size plus 5x the size of a benchmark part.
SHARD_BYTES = 8 << 20
PART_BYTES = 32 << 20
SEARCHES_PER_STEP = 1 << 16
# One search costs about as much as sorting this many suffixes.
SUFFIXES_PER_SEARCH = 16
# N-gram length in words and hash width in bits for the per-shard prefilter table.
GRAM_WORDS, GRAM_BITS = 4, 23


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be unique."""
    order = np.argsort(symbols)
    ranks = np.empty_like(order)
    slots = np.arange(len(order))
    keys = symbols[order]
    prefix_length = 1
    while len(slots):
        is_start = is_run_start(keys)
        ranks[order[slots]] = np.maximum.accumulate(slots * is_start)
        slots = slots[~(is_start & np.roll(is_start, -1))]
        tied = order[slots]
        keys = ranks[tied] * len(order) + ranks[tied + prefix_length]
        key_order = np.argsort(keys)
        order[slots], keys, prefix_length = (
            tied[key_order],
            keys[key_order],
            2 * prefix_length,
        )
    return order


def _ngram_slots(symbols: np.ndarray) -> np.ndarray:
    """Return the hash table slot of the n-gram starting at each position."""
    hashes = np.zeros(len(symbols), np.uint32)
    for offset in range(GRAM_WORDS):
        hashes = (
            (hashes ^ (hashes >> 15)) + np.roll(symbols, -offset).view(np.uint32)
        ) * np.uint32(0x9E3779B1)
    return hashes >> (32 - GRAM_BITS)


class BenchmarkItems:
    """A benchmark part, dictionary-encoded with its own ``vocabulary``. ``windows`` holds the window start offsets."""

    def __init__(self, items: pa.Table, window_words: int):
        self.ids, texts = (items[name].combine_chunks() for name in ("item_id", "text"))
        words = WordSequence(texts, ALPHANUMERIC_SPLIT_TABLE)
        encoded = words.strings().dictionary_encode()
        sizes = np.minimum(words.lengths(), window_words)
        self.vocabulary = encoded.dictionary
        self.symbols = encoded.indices.to_numpy()
        self.bounds = words.bounds
        self.grams = _ngram_slots(self.symbols)
        counts = (words.lengths() - sizes + 1) * (sizes > 0)
        self.windows = concat_ranges(self.bounds[:-1], counts).astype(np.int32)
        self.window_lengths = np.repeat(sizes, counts).astype(np.int32)


class SuffixArrayShard:
    """A suffix array over a block of documents, used to look up benchmark item suffixes.

    Words are encoded with the benchmark vocabulary. Each out-of-vocabulary word and document boundary gets
    a unique sentinel that terminates any match. ``symbols`` holds the documents followed by the items.
    """

    def __init__(self, texts: pa.Array, items: BenchmarkItems):
        self.words = WordSequence(texts, ALPHANUMERIC_SPLIT_TABLE)
        self.items = items
        word_ids = (
            pc.index_in(self.words.strings(), items.vocabulary).fill_null(-1).to_numpy()
        )
        doc_symbols = np.insert(word_ids, self.words.bounds[1:], -1)
        doc_symbols = np.where(
            doc_symbols < 0,
            np.arange(-len(doc_symbols), 0, dtype=np.int32),
            doc_symbols,
        )
        self._text_starts = self.words.bounds + np.arange(len(self.words.bounds))
        self.symbols = np.concatenate([doc_symbols, items.symbols])
        self.order = suffix_array(doc_symbols)

    def _rank(
        self, query_starts: np.ndarray, lengths: np.ndarray, upper_bound: bool = False
    ) -> np.ndarray:
        """Count the suffixes that sort before each query sequence, using a vectorized binary search."""
        low = np.zeros(len(query_starts), np.int64)
        high = np.full(len(query_starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            suffixes = self.order[middle]
            queries = query_starts[active]
            limits = lengths[active]
            lcp = common_prefix_lengths(self.symbols, suffixes, queries, limits)
            is_smaller = self.symbols[suffixes + lcp] < self.symbols.take(
                queries + lcp, mode="clip"
            )
            is_before = np.where(lcp == limits, upper_bound, is_smaller)
            low[active[is_before]], high[active[~is_before]] = (
                middle[is_before] + 1,
                middle[~is_before],
            )
        return low

    def locate(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's document index and its position in ``words``."""
        doc_indices = positions_to_item_indices(self._text_starts, suffixes)
        return doc_indices, suffixes - doc_indices

    def longest(self, starts: np.ndarray) -> np.ndarray:
        """Return the longest match length in the shard for the item suffix at each of ``starts``."""
        match_lengths = np.zeros(len(starts), np.int32)
        for offset in range(0, len(starts), SEARCHES_PER_STEP):
            batch = starts[offset : offset + SEARCHES_PER_STEP]
            query_starts, remaining = (
                len(self.order) + batch,
                self.items.bounds[
                    positions_to_item_indices(self.items.bounds, batch) + 1
                ]
                - batch,
            )
            ranks = self._rank(query_starts, remaining)
            neighbours = (
                self.order.take(ranks + side, mode="clip") for side in (-1, 0)
            )
            lcps = (
                common_prefix_lengths(self.symbols, query_starts, suffixes, remaining)
                for suffixes in neighbours
            )
            match_lengths[offset : offset + len(batch)] = np.maximum(*lcps)
        return match_lengths

    def occurrences(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a ``(low, high, length)`` row per item word sequence. Its occurrences are ``order[low:high]``."""
        low, high = (
            self._rank(len(self.order) + starts, lengths, upper_bound)
            for upper_bound in (False, True)
        )
        return np.column_stack([low, high, lengths])

    def _may_occur(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        is_missing = np.ones(1 << GRAM_BITS, bool)
        is_missing[_ngram_slots(self.symbols[: len(self.order)])] = False
        cum_misses = sizes_to_offsets(is_missing.take(self.items.grams))
        return cum_misses.take(starts) == cum_misses.take(
            starts + np.maximum(lengths - GRAM_WORDS + 1, 0)
        )

    def occurring_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and ``occurrences`` of each window found in the shard."""
        starts = self.items.windows
        lengths = self.items.window_lengths
        if len(starts) * SUFFIXES_PER_SEARCH > len(self.order):
            is_candidate = self._may_occur(starts, lengths)
            starts = starts[is_candidate]
            lengths = lengths[is_candidate]
        is_match = self.longest(starts) >= lengths
        return positions_to_item_indices(
            self.items.bounds, starts[is_match]
        ), self.occurrences(starts[is_match], lengths[is_match])


def _find_contaminated_spans(block: pa.RecordBatch, shard: SuffixArrayShard) -> dict:
    """Return, per document, the word spans covered by a benchmark window and the matching item ids."""
    window_items, windows = shard.occurring_windows()
    # Deduplicate windows shared by several items so each is looked up once.
    windows, inverse, item_counts = np.unique(
        windows, axis=0, return_inverse=True, return_counts=True
    )
    window_items = window_items[np.argsort(inverse.ravel())]
    item_offsets = sizes_to_offsets(item_counts)
    low, high, lengths = windows.T
    window_indices = np.repeat(np.arange(len(windows)), high - low)
    doc_indices, starts = shard.locate(shard.order[concat_ranges(low, high - low)])

    pairs = distinct(doc_indices << 32 | window_indices)
    doc_offsets = np.searchsorted(pairs >> 32, np.arange(len(block) + 1))
    counts = np.zeros(len(block), np.int64)
    matched_items = [np.zeros(0, np.int64)]
    has_id = shard.items.ids.is_valid().to_numpy(zero_copy_only=False)
    for doc_index in np.flatnonzero(np.diff(doc_offsets)):
        doc_windows = pairs[doc_offsets[doc_index] : doc_offsets[doc_index + 1]] & (
            2**32 - 1
        )
        doc_items = distinct(
            window_items[
                concat_ranges(item_offsets[doc_windows], item_counts[doc_windows])
            ]
        )
        matched_items.append(doc_items[has_id[doc_items]])
        counts[doc_index] = len(matched_items[-1])
    item_ids = shard.items.ids.take(np.concatenate(matched_items))
    return {
        "doc_id": block["doc_id"],
        "n_words": shard.words.lengths(),
        "spans": shard.words.spans(
            *shard.words.merge(starts, starts + lengths[window_indices])
        ),
        "item_ids": pa.ListArray.from_arrays(
            sizes_to_offsets(counts).astype(np.int32), item_ids
        ),
    }


def _longest_match_per_item(block: pa.RecordBatch, shard: SuffixArrayShard) -> dict:
    bounds = shard.items.bounds
    lengths = shard.longest(np.arange(bounds[-1]))
    item_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    best_starts = np.lexsort((-lengths, item_indices))
    best_starts = best_starts[
        is_run_start(item_indices[best_starts]) & (lengths[best_starts] > 0)
    ]
    # Deduplicate matches shared by several items so each is looked up once.
    matches, inverse = np.unique(
        shard.occurrences(best_starts, lengths[best_starts]),
        axis=0,
        return_inverse=True,
    )
    low, high, _ = matches.T
    doc_indices, starts = shard.locate(shard.order[concat_ranges(low, high - low)])
    order = np.lexsort(
        (
            starts,
            block["doc_id"].to_numpy()[doc_indices],
            np.repeat(np.arange(len(low)), high - low),
        )
    )
    first_occurrences = order[sizes_to_offsets(high - low)[inverse.ravel()]]
    return {
        "item_id": shard.items.ids.take(item_indices[best_starts]),
        "n_words": lengths[best_starts].astype(np.int64),
        "item_offset": best_starts - bounds[item_indices[best_starts]],
        "doc_id": block["doc_id"].take(doc_indices[first_occurrences]),
        "doc_offset": starts[first_occurrences]
        - shard.words.bounds[doc_indices[first_occurrences]],
    }


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    items = benchmark.select("item_id", as_bytes("text")).distinct()
    return split_for_broadcast(items, items.columns, length("text") + 16, part_bytes)


def _search_block(report: Callable, items: Broadcast, block: pa.RecordBatch) -> dict:
    return report(block, SuffixArrayShard(block["text"], items.value))


def _search_shards(
    docs: DataFrame,
    parts: list[DataFrame],
    window_words: int,
    report: Callable,
    schema: str,
) -> DataFrame:
    """Search every shard for every benchmark part, building the output rows with the ``report`` callback."""
    texts = ensure_parallelism(get_document_texts(docs))

    def search_part(part: DataFrame) -> DataFrame:
        with lent(
            docs.sparkSession, BenchmarkItems(part.toArrow(), window_words)
        ) as items:
            return checkpoint_and_clean_shuffle(
                map_blocks(
                    texts, partial(_search_block, report, items), schema, SHARD_BYTES
                )
            )

    return union_all(map(search_part, parts))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Find spans that match ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``).

    ASCII case and punctuation are ignored. Shorter items must match in full, and items without words never
    match. Rows sharing an ``item_id`` belong to one item. Items with a null id produce hits but are omitted from
    ``item_ids``. The benchmark is broadcast one part of at most ``part_bytes`` at a time, with a corpus scan per part.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by a match), the
    matched ``spans`` as end-exclusive word offsets, and the sorted ``item_ids``.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = (
        f"doc_id bigint, n_words bigint, spans {SPANS_TYPE}, item_ids array<{id_type}>"
    )
    matches = _search_shards(
        docs,
        _split_benchmark(benchmark, part_bytes),
        window_words,
        _find_contaminated_spans,
        schema,
    )
    aggs = (
        sort_array(array_distinct(flatten(collect_list(name)))).alias(name)
        for name in matches.columns[2:]
    )
    # Spans from different benchmark parts may overlap, so count each word only once.
    n_hit = """aggregate(spans, named_struct('words', 0L, 'reach', 0L), (so_far, span) -> named_struct(
        'words', so_far.words + greatest(0, span.end - greatest(span.start, so_far.reach)),
        'reach', greatest(span.end, so_far.reach))).words AS n_hit"""
    return (
        matches.groupBy("doc_id", "n_words")
        .agg(*aggs)
        .selectExpr("doc_id", "n_words", n_hit, "spans", "item_ids")
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Find the longest exact match for each item that shares at least one word with the corpus.

    Ties are broken by the smallest ``item_offset``, then ``doc_id``, then ``doc_offset``.
    Returns ``item_id``, ``n_words``, ``item_offset``, ``doc_id`` and ``doc_offset``. Offsets are in words.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, n_words bigint, item_offset bigint, doc_id bigint, doc_offset bigint"
    matches = _search_shards(
        docs,
        _split_benchmark(benchmark, part_bytes),
        1,
        _longest_match_per_item,
        schema,
    )
    best = min_by(
        struct(*matches.columns[1:]),
        struct(-col("n_words"), "item_offset", "doc_id", "doc_offset"),
    )
    return (
        matches.groupBy("item_id").agg(best.alias("best")).select("item_id", "best.*")
    )


def _has_matching_window(items: Broadcast, texts: pa.Array) -> np.ndarray:
    shard = SuffixArrayShard(texts, items.value)
    low, high, _ = np.unique(shard.occurring_windows()[1], axis=0).T
    return (
        np.bincount(
            shard.locate(shard.order[concat_ranges(low, high - low)])[0],
            minlength=len(texts),
        )
        > 0
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the documents for which ``find_contamination`` would report no hits, preserving all columns."""
    first_part, *other_parts = _split_benchmark(benchmark, part_bytes)
    if other_parts:
        return exclude_documents(
            docs,
            find_contamination(docs, benchmark, window_words, part_bytes).filter(
                "n_hit > 0"
            ),
        )
    items = share(docs.sparkSession, BenchmarkItems(first_part.toArrow(), window_words))
    return deduplicate_by_id(docs).filter(
        ~map_text_column(partial(_has_matching_window, items), "boolean", SHARD_BYTES)
    )
