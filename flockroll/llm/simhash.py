"""Detect near-duplicate documents using SimHash fingerprints and multi-index hashing.

Fingerprints are split into segments, each indexing its own hash table. Two fingerprints within Hamming
distance ``r`` differ in at most ``r // segments`` bits of some segment, so probing each table within that
radius finds every neighbour. Candidates are then filtered on the full Hamming distance.
"""

from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from flockroll.llm.arrays import is_run_start, hash_strings, concat_ranges, substrings
from flockroll.llm.components import EDGE_SCHEMA, connect, contract
from flockroll.llm.sequences import WHITE_SPACE, WordSequence, build_split_table
from flockroll.llm.tables import (
    Batches,
    map_blocks,
    ensure_parallelism,
    checkpoint_and_clean_shuffle,
    get_document_texts,
)
from flockroll.operators.skew import skew_join

SHINGLE_SEED = 42
SHINGLES_PER_STEP = 1 << 13
# Larger hash buckets are split into several rows so that different tasks can process them.
ENTRIES_PER_ROW = 256


def _fingerprint_block(shingle_words: int, block: pa.RecordBatch) -> dict:
    words = WordSequence(block["text"], build_split_table(WHITE_SPACE, lower_case=True))
    shingle_counts = np.maximum(
        words.lengths() - shingle_words + 1, words.lengths() > 0
    )
    doc_indices = np.repeat(np.arange(len(shingle_counts)), shingle_counts)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, words.bounds[doc_indices + 1])
    bit_counts = np.zeros((len(shingle_counts), 64), np.int64)
    for offset in range(0, len(starts), SHINGLES_PER_STEP):
        chunk = slice(offset, offset + SHINGLES_PER_STEP)
        shingles = substrings(
            words.data,
            words.byte_offsets(starts[chunk]),
            words.byte_offsets(ends[chunk]) - 1,
        )
        bits = np.unpackbits(
            hash_strings(shingles, SHINGLE_SEED).view(np.uint8)
        ).reshape(-1, 64)
        doc_starts = np.flatnonzero(is_run_start(doc_indices[chunk]))
        # Sum four 16-bit counters at once as a uint64; chunks are too small for any counter to overflow.
        packed_sums = np.add.reduceat(
            bits.astype(np.uint16).view(np.uint64), doc_starts
        )
        bit_counts[doc_indices[chunk][doc_starts]] += packed_sums.view(np.uint16)
    return {
        "doc_id": block["doc_id"],
        "fingerprint": np.packbits(2 * bit_counts > shingle_counts[:, None]).view(
            np.int64
        ),
    }


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's ``doc_id`` and SimHash ``fingerprint`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the text's XXH64 shingle hashes, counting duplicates.
    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as
    one shingle, and a text with no words has fingerprint zero.
    """
    fingerprint_fn = partial(_fingerprint_block, shingle_words)
    return map_blocks(
        ensure_parallelism(get_document_texts(docs)),
        fingerprint_fn,
        "doc_id bigint, fingerprint bigint",
    )


def _hamming_ball_buckets(table_id: int, low: int, high: int, radius: int) -> Column:
    """Return the bucket keys within ``radius`` of fingerprint bits ``[low, high)``, prefixed with ``table_id``.

    Each pair only needs to be found from the fingerprint with the greater segment value, so buckets
    above the fingerprint's own are skipped.
    """
    centre = shiftrightunsigned("fingerprint", low).bitwiseAND(
        2 ** (high - low) - 1
    ) + (table_id << 32)
    bits = [1 << bit for bit in range(high - low)]
    masks_sql = ", ".join(
        f"{sum(flipped_bits)}L"
        for distance in range(radius + 1)
        for flipped_bits in combinations(bits, distance)
    )
    buckets = transform(
        expr(f"array({masks_sql})"), lambda mask: centre.bitwiseXOR(mask)
    )
    return F.filter(buckets, lambda bucket: bucket <= centre)


def _explode_buckets(segments: int, radius: int) -> Column:
    bounds = pairwise(64 * i // segments for i in range(segments + 1))
    return explode(
        concat(
            *(
                _hamming_ball_buckets(table_id, low, high, radius)
                for table_id, (low, high) in enumerate(bounds)
            )
        )
    )


def _build_hash_tables(nodes: DataFrame, segments: int) -> DataFrame:
    """Collect the ``entries`` of each ``bucket``, salting oversized buckets to bound the row size."""
    entries = nodes.withColumn("bucket", _explode_buckets(segments, 0))
    oversized_buckets = (
        entries.groupBy("bucket")
        .agg(ceil(count("*") / ENTRIES_PER_ROW).alias("parts"))
        .filter("parts > 1")
    )
    salt = pmod(xxhash64("fingerprint"), coalesce("parts", lit(1)))
    grouped = skew_join(entries, oversized_buckets, ["bucket"], "left").groupBy(
        "bucket", salt.alias("part")
    )
    return grouped.agg(
        collect_list(struct("fingerprint", "node")).alias("entries")
    ).drop("part")


def _reduce_to_spanning_edges(batches: Batches) -> Batches:
    """Reduce a partition's matches to the edges needed to preserve connectivity."""
    return contract(
        pa.record_batch(
            {
                "node": batch["node"].take(batch["near"].value_parent_indices()),
                "parent": batch["near"].flatten(),
            }
        )
        for batch in batches
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest doc_id in the connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Identical fingerprints
    are deduplicated before the search. ``segments`` only affects performance: choose it so that each segment
    has about log2(documents) bits or more.
    """
    if not 2 <= segments <= 64:
        raise ValueError("segments must be between 2 and 64")
    fingerprints = checkpoint_and_clean_shuffle(
        fingerprints.select("doc_id", "fingerprint")
    )
    nodes = checkpoint_and_clean_shuffle(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    probes = ensure_parallelism(nodes, "node").withColumn(
        "bucket", _explode_buckets(segments, max_distance // segments)
    )

    def is_near_duplicate(entry: Column) -> Column:
        return bit_count(entry["fingerprint"].bitwiseXOR(col("fingerprint"))).between(
            1, max_distance
        )

    # Force a sort-merge join: Spark's size estimate ignores the explode, so a broadcast would be dozens of times larger.
    candidates = skew_join(
        probes.hint("merge"), _build_hash_tables(nodes, segments), ["bucket"]
    )
    candidates = candidates.filter(exists("entries", is_near_duplicate))
    matches = candidates.select(
        "node", F.filter("entries", is_near_duplicate)["node"].alias("near")
    )
    # Avoid broadcasts here too: rows of two integers are small on disk but many times larger when broadcast.
    labelled_nodes = nodes.join(
        connect(matches.mapInArrow(_reduce_to_spanning_edges, EDGE_SCHEMA)).hint(
            "merge"
        ),
        "node",
        "left",
    )
    components = labelled_nodes.selectExpr(
        "fingerprint", "coalesce(parent, node) AS component_id"
    )
    return skew_join(fingerprints, components.hint("merge"), ["fingerprint"])


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest doc_id in its group.

    Grouping is transitive, so a chain of near-duplicates forms one group. All texts with no words,
    including nulls, share a fingerprint and are therefore grouped together.
    """
    return group_fingerprints(
        compute_fingerprints(docs, shingle_words), max_distance, segments
    )
