"""Rank a corpus by BM25 for many query items at once, using reverse search.

The items are indexed instead of the documents. Their inverted index is broadcast, and one scan reduces each document
to its frequencies of the indexed terms. These provide the corpus statistics and are then scored against the
postings. Each task keeps a top-k heap of documents per item, and only these heaps are shuffled and merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    floor,
    length,
    lit,
    ln,
    pmod,
    xxhash64,
)

from flockroll.llm.arrays import (
    batch_ranges_by_size,
    count_per_row,
    distinct,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)
from flockroll.llm.sequences import ALPHANUMERIC_SPLIT_TABLE, WordSequence
from flockroll.llm.tables import (
    Batches,
    as_bytes,
    lent,
    map_blocks,
    split_for_broadcast,
    ensure_parallelism,
    deduplicate_by_id,
    checkpoint_and_clean_shuffle,
    get_document_texts,
)
from flockroll.operators.skew import top_per_key
from flockroll.operators.tables import union_all

PART_BYTES = 16 << 20
# An item's memory overhead beyond its text is mostly its heap, which every task holds.
BYTES_PER_HEAP_ENTRY = 16
POSTINGS_PER_STEP = 1 << 18
# Salt buckets for the first merge of each item's heaps, so that no single task receives them all.
MERGE_BUCKETS = 64

TERM_COUNTS_SCHEMA = (
    "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"
)


class InvertedIndex:
    """Maps distinct ``terms`` to the items containing them. A term's ``postings`` start at ``offsets[term]``."""

    def __init__(self, items: pa.Table):
        self.item_ids, texts = (
            items[name].combine_chunks() for name in ("item_id", "text")
        )
        words = WordSequence(texts, ALPHANUMERIC_SPLIT_TABLE)
        encoded = words.strings().dictionary_encode()
        pairs = distinct(
            encoded.indices.to_numpy().astype(np.int64) << 32 | words.rows()
        )
        self.terms = encoded.dictionary
        self.postings = pairs.astype(np.int32)
        self.offsets = np.searchsorted(pairs >> 32, np.arange(len(self.terms) + 1))

    def count_terms(self, block: pa.RecordBatch) -> dict:
        """Return each document's length in terms and its frequencies of the indexed terms."""
        words = WordSequence(block["text"], ALPHANUMERIC_SPLIT_TABLE)
        term_ids = pc.index_in(words.strings(), self.terms).fill_null(-1).to_numpy()
        offsets, terms, counts = count_per_row(
            words.rows()[term_ids >= 0], term_ids[term_ids >= 0], len(block)
        )
        list_columns = {
            "terms": to_list_array(np.int32(terms), offsets),
            "counts": to_list_array(np.int32(counts), offsets),
        }
        return {"doc_id": block["doc_id"], "n_terms": words.lengths()} | list_columns

    def add_up(
        self, offsets: np.ndarray, terms: np.ndarray, term_scores: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Sum term scores per document and item, yielding a document slice and its score matrix for each batch."""
        num_items = len(self.item_ids)
        sizes = self.offsets[terms + 1] - self.offsets[terms]
        for start, end in batch_ranges_by_size(
            np.diff(sizes_to_offsets(sizes)[offsets]) + num_items, POSTINGS_PER_STEP
        ):
            term_slice = slice(offsets[start], offsets[end])
            scores = np.zeros((end - start, num_items), np.int64)
            row_starts = np.repeat(
                np.arange(end - start) * num_items, np.diff(offsets[start : end + 1])
            )
            flat_indices = (
                np.repeat(row_starts, sizes[term_slice])
                + self.postings[
                    concat_ranges(self.offsets[terms[term_slice]], sizes[term_slice])
                ]
            )
            np.add.at(
                scores.ravel(),
                flat_indices,
                np.repeat(term_scores[term_slice], sizes[term_slice]),
            )
            yield slice(start, end), scores


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so scores are independent of summation order and platform."""

    k1_tenths: int
    b_percent: int
    documents: int
    all_terms: int
    weights: np.ndarray

    def gains(
        self,
        n_terms: np.ndarray,
        offsets: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return each term's contribution to its document's score, scaled by 1e9."""
        # Document length times document count may overflow 64 bits, so use Python integers.
        length_norm = (
            self.b_percent * n_terms.astype(object) * self.documents // self.all_terms
        ).astype(np.int64)
        saturation = self.k1_tenths * np.repeat(
            100 - self.b_percent + length_norm, np.diff(offsets)
        )
        return self.weights[terms] * (10**9 * counts // (1000 * counts + saturation))


class TopKHeaps:
    """A min-heap of the top ``k`` documents for each item. Ties are broken by the smaller document id."""

    def __init__(self, num_items: int, k: int):
        self._k = k
        self._heaps = [[] for _ in range(num_items)]
        # Admission threshold per heap. Until a heap is full, any positive score qualifies.
        self._scores = np.zeros(num_items, np.int64)
        self._doc_ids = np.full(num_items, np.iinfo(np.int64).min)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the heaps from a document-by-item score matrix."""
        qualifies = (scores > self._scores) | (
            (scores == self._scores) & (doc_ids[:, None] < self._doc_ids)
        )
        rows, items = np.nonzero(qualifies)
        for item, score, doc_id in zip(
            items.tolist(), scores[qualifies].tolist(), doc_ids[rows].tolist()
        ):
            heap = self._heaps[item]
            (heappush if len(heap) < self._k else heappushpop)(heap, (score, -doc_id))
            if len(heap) == self._k:
                self._scores[item], self._doc_ids[item] = heap[0][0], -heap[0][1]

    def entries(self) -> np.ndarray:
        """Return the item indices, document ids and scores of all heap entries."""
        entries = [
            (item, -neg_doc_id, score)
            for item, heap in enumerate(self._heaps)
            for score, neg_doc_id in heap
        ]
        return np.array(entries, np.int64).reshape(-1, 3).T


def _fit_bm25(
    term_counts: DataFrame, vocab_size: int, k1_tenths: int, b_percent: int
) -> Bm25:
    """Compute the BM25 corpus statistics. Collects one IDF weight per indexed term to the driver."""
    num_docs, total_terms = term_counts.agg(
        count_if(col("n_terms") > 0), F.sum("n_terms")
    ).first()
    doc_freqs = (
        term_counts.select(explode("terms").alias("term")).groupBy("term").count()
    )
    idf = floor(1000 * ln(lit(2.0 * num_docs + 2) / (2 * col("count") + 1)))
    idf_table = doc_freqs.select("term", idf.alias("weight")).toArrow()
    weights = np.zeros(vocab_size, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return Bm25(k1_tenths, b_percent, num_docs, total_terms, weights)


def _fill_heaps(
    index: Broadcast, ranking: Broadcast, k: int, batches: Batches
) -> Batches:
    heaps = TopKHeaps(len(index.value.item_ids), k)
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        offsets = sizes_to_offsets(batch["terms"].value_lengths().to_numpy())
        terms, counts = (
            batch[name].flatten().to_numpy().astype(np.int64)
            for name in ("terms", "counts")
        )
        term_scores = ranking.value.gains(
            batch["n_terms"].to_numpy(), offsets, terms, counts
        )
        for doc_slice, scores in index.value.add_up(offsets, terms, term_scores):
            heaps.offer(doc_ids[doc_slice], scores)
    items, doc_ids, scores = heaps.entries()
    yield pa.record_batch(
        {
            "item_id": index.value.item_ids.take(items),
            "doc_id": doc_ids,
            "score": scores,
        }
    )


def _search_part(
    texts: DataFrame, items: DataFrame, k: int, k1_tenths: int, b_percent: int
) -> DataFrame:
    """Score the corpus against one part of the items and return every task's top-k candidates."""
    spark = texts.sparkSession
    index = InvertedIndex(items.toArrow())
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id bigint, score bigint"
    with lent(spark, index) as broadcast_index:
        term_counts = checkpoint_and_clean_shuffle(
            map_blocks(
                texts,
                lambda block: broadcast_index.value.count_terms(block),
                TERM_COUNTS_SCHEMA,
            )
        )
        with lent(
            spark, _fit_bm25(term_counts, len(index.terms), k1_tenths, b_percent)
        ) as broadcast_bm25:
            return checkpoint_and_clean_shuffle(
                term_counts.filter("size(terms) > 0").mapInArrow(
                    partial(_fill_heaps, broadcast_index, broadcast_bm25, k), schema
                )
            )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 90,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents by BM25 score for each of the ``items`` (``item_id``, ``text``).

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Each item's terms are
    deduplicated. Documents without terms, including nulls, are excluded from the statistics. Only positive scores
    are ranked, so an item may get fewer than ``k`` rows or none. Ties are broken by ascending ``doc_id``.

    Items are split by size and indexed in parts of at most ``part_bytes``. Parts are broadcast one at a time, and
    each requires a corpus scan. Returns ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score`` scaled by 1e9.
    """
    if k < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k must be at least 1, k1_tenths at least 0, and b_percent from 0 to 100"
        )
    texts = ensure_parallelism(get_document_texts(docs))
    items = deduplicate_by_id(items.select("item_id", "text"), "item_id").select(
        "item_id", as_bytes("text")
    )
    parts = split_for_broadcast(
        items, ["item_id"], length("text") + k * BYTES_PER_HEAP_ENTRY, part_bytes
    )
    candidates = union_all(
        [_search_part(texts, part, k, k1_tenths, b_percent) for part in parts]
    )

    order = [desc("score"), "doc_id"]
    salt = pmod(xxhash64("doc_id"), lit(MERGE_BUCKETS))
    bucket_top_k = top_per_key(candidates, ["item_id", salt], order, k)
    return top_per_key(bucket_top_k, ["item_id"], order, k, "rank").select(
        "item_id", "rank", "doc_id", "score"
    )
