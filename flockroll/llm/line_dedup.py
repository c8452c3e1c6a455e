"""Remove exact and near-duplicate lines across the corpus using a deletion-neighbourhood join.

Two lines are within edit distance ``k`` if and only if deletions reduce both to the same *variant*: a character
present in only one line is deleted there, and a substituted character is replaced by a marker in both. Lines
with a common variant therefore match if their plain deletions and shared markers total at most ``k``.
Each variant only needs to track its earliest line per deletion count, so the join stays linear
no matter how many lines share a variant. Every match is verified, and if one fails because of a
hash collision, the next candidate is tried. Variant hash collisions therefore never affect the result.
"""

from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    char_length,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    posexplode_outer,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    unhex,
    when,
)

from flockroll.llm.arrays import distinct
from flockroll.llm.tables import (
    Batches,
    ensure_parallelism,
    deduplicate_by_id,
    checkpoint_and_clean_shuffle,
)
from flockroll.operators.skew import skew_join
from flockroll.operators.tables import union_all
from flockroll.session import task_count

# Variants use two polynomial hashes, each with its own prime and base. The marker is outside the Unicode range.
HASH_PRIMES = np.array([[4_294_967_291], [4_294_967_279]], np.uint64)
HASH_BASES = np.array([[2_654_435_761], [2_246_822_519]], np.uint64)
EDIT_MARKER = 0x200000

VARIANT_SCHEMA = "doc_id bigint, line_no int, variant bigint, deletions int, spare int"
VARIANTS_PER_BATCH = 1 << 18


def is_within_edit_distance(left: str, right: str, edits: int) -> bool:
    """Return whether the Levenshtein distance between ``left`` and ``right`` is at most ``edits``."""
    if abs(len(left) - len(right)) > edits or not edits:
        return left == right
    prefix_length = len(commonprefix([left, right]))
    suffix_pairs = (
        (left[prefix_length + i :], right[prefix_length + j :])
        for i, j in ((1, 1), (1, 0), (0, 1))
    )
    return any(is_within_edit_distance(*pair, edits - 1) for pair in suffix_pairs)


def _extend_powers(powers: np.ndarray, size: int) -> np.ndarray:
    """Extend the table of hash base powers, which starts at exponent 1, to at least ``size`` columns."""
    while powers.shape[1] < size:
        powers = np.hstack([powers, powers * powers[:, -1:] % HASH_PRIMES])
    return powers


def _as_hashes(sums: np.ndarray) -> np.ndarray:
    high, low = sums % HASH_PRIMES
    return high << 32 | low


def _generate_edit_variants(
    codes: np.ndarray,
    powers: np.ndarray,
    spare: int,
    deletions: int = 0,
    start: int = 0,
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield (hashes, plain deletion count, remaining edits) for variants with edits at or after ``start``."""
    base_powers = powers[:, 1 : len(codes) + 1]
    shifted_powers = powers[:, : len(codes)]
    terms = codes * base_powers % HASH_PRIMES
    prefix_sums = np.cumsum(terms, axis=1)
    shifted_sums = np.cumsum(codes * shifted_powers % HASH_PRIMES, axis=1)
    yield distinct(
        _as_hashes(prefix_sums - terms + shifted_sums[:, -1:] - shifted_sums)[start:]
    ), deletions + 1, spare - 1
    yield _as_hashes(prefix_sums[:, -1:] - terms + EDIT_MARKER * base_powers)[
        start:
    ], deletions, spare - 1
    for position in range(start, len(codes)) if spare > 1 else ():
        marked = codes.copy()
        marked[position] = EDIT_MARKER
        yield from _generate_edit_variants(
            np.delete(codes, position), powers, spare - 1, deletions + 1, position
        )
        yield from _generate_edit_variants(
            marked, powers, spare - 1, deletions, position + 1
        )


def _edit_neighbourhood(
    line: str, powers: np.ndarray, max_edits: int
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield all hashed variants of a line, including the unedited line."""
    codes = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64) + 1
    yield _as_hashes(
        (codes * powers[:, 1 : len(codes) + 1] % HASH_PRIMES).sum(axis=1, keepdims=True)
    ), 0, max_edits
    yield from _generate_edit_variants(codes, powers, max_edits)


def _build_variant_batch(buffer: list[tuple]) -> pa.RecordBatch:
    doc_ids, line_nos, hashes, deletions, remaining_edits = zip(*buffer)
    sizes = list(map(len, hashes))
    return pa.record_batch(
        {
            "doc_id": np.repeat(np.int64(doc_ids), sizes),
            "line_no": np.repeat(np.int32(line_nos), sizes),
            "variant": np.concatenate(hashes).view(np.int64),
            "deletions": np.repeat(np.int32(deletions), sizes),
            "spare": np.repeat(np.int32(remaining_edits), sizes),
        }
    )


def _emit_variants(max_edits: int, batches: Batches) -> Batches:
    buffer, num_buffered, powers = [], 0, HASH_BASES
    for batch in batches:
        for row in batch.to_pylist():
            powers = _extend_powers(powers, len(row["line"]) + 1)
            for hashes, deletions, remaining_edits in _edit_neighbourhood(
                row["line"], powers, max_edits
            ):
                buffer.append(
                    (row["doc_id"], row["line_no"], hashes, deletions, remaining_edits)
                )
                num_buffered += len(hashes)
                if num_buffered >= VARIANTS_PER_BATCH:
                    yield _build_variant_batch(buffer)
                    buffer, num_buffered = [], 0
    if buffer:
        yield _build_variant_batch(buffer)


def _segment_keys(max_edits: int) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share at least one.

    Split the shorter line into ``max_edits + 1`` segments. By the pigeonhole principle one is unedited and appears
    at nearly the same offset in the longer line. Each line gets keys as both the shorter and the longer line.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        length = f"(chars - {length_diff})"
        for segment in range(max_edits + 1):
            start, end = (
                f"int({length} * {boundary}L div {max_edits + 1})"
                for boundary in (segment, segment + 1)
            )
            remaining = max_edits - segment
            for shift in range(
                max(-segment, length_diff - remaining),
                min(segment, length_diff + remaining) + 1,
            ):
                keys.append(
                    f"xxhash64({length}, {segment}, substr(line, 1 + {start} + {shift}, {end} - {start}))"
                )
    return expr(f"array_distinct(array({', '.join(keys)}))")


def _place() -> Column:
    return struct("doc_id", "line_no")


def _lines_expr(expression: str) -> str:
    """Bind ``lines`` in a SQL expression so that ``text`` is split only once, and only where needed."""
    return f"transform(array(split(text, '\\n')), lines -> {expression})[0]"


def _collect_line_numbers(places: DataFrame, output_col: str) -> DataFrame:
    """Collect sorted line numbers per ``doc_id``. The result grows with the corpus, so it is never broadcast."""
    return checkpoint_and_clean_shuffle(
        places.groupBy("doc_id").agg(
            sort_array(collect_set("line_no")).alias(output_col)
        )
    ).hint("merge")


def _find_candidate_lines(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the distinct lines, with their text, that share a segment with another line. No others can match."""
    keys = distinct_lines.select("first.*", explode("segments").alias("segment"))
    shared_segments = (
        keys.groupBy("segment").count().filter("count > 1").select("segment")
    )
    candidates = skew_join(
        keys, shared_segments.hint("merge"), ["segment"], "left_semi"
    )
    candidate_docs = docs.join(_collect_line_numbers(candidates, "wanted"), "doc_id")
    line_structs = _lines_expr(
        "transform(wanted, n -> named_struct('line_no', n, 'line', lines[n]))"
    )
    return checkpoint_and_clean_shuffle(
        candidate_docs.selectExpr("doc_id", f"inline({line_structs})")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return distinct (``place``, ``earlier``) pairs, with ``is_near`` true if their lines are within ``max_edits``."""

    @arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        results = [
            is_within_edit_distance(*pair, max_edits)
            for pair in zip(left.to_pylist(), right.to_pylist())
        ]
        return pa.array(results, pa.bool_())

    pairs = pairs.select("place", "earlier").distinct()
    pairs = skew_join(pairs, lines.select(_place().alias("place"), "line"), ["place"])
    pairs = skew_join(
        pairs,
        lines.select(_place().alias("earlier"), col("line").alias("other")),
        ["earlier"],
    )
    return checkpoint_and_clean_shuffle(
        pairs.select(
            "place", "earlier", is_near_duplicate("line", "other").alias("is_near")
        )
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> Iterator[DataFrame]:
    """Yield, per pass, the ``doc_id`` and ``line_no`` of distinct lines that are near-duplicates of an earlier line."""
    partitioned = lines.repartition(task_count(lines.sparkSession), "doc_id", "line_no")
    variants = partitioned.mapInArrow(
        partial(_emit_variants, max_edits), VARIANT_SCHEMA
    )
    shared_variants = checkpoint_and_clean_shuffle(
        variants.groupBy("variant").count().filter("count > 1").select("variant")
    )
    variants = checkpoint_and_clean_shuffle(
        skew_join(variants, shared_variants, ["variant"], "left_semi")
    ).withColumn("place", _place())

    # A line is a candidate for any probe whose remaining edit budget covers the line's deletions.
    join_keys = ["variant", "spare"]
    probes = variants.select("variant", "spare", "place")
    candidates = variants.selectExpr(
        "variant", f"explode(sequence(deletions, {max_edits})) AS spare", "place"
    )
    while True:
        earliest = candidates.groupBy(*join_keys).agg(F.min("place").alias("earlier"))
        probes = skew_join(probes, earliest, join_keys).filter("earlier < place")
        candidates = skew_join(candidates, earliest, join_keys).filter(
            "earlier < place"
        )
        checked_pairs = _verify_candidate_pairs(probes, lines, max_edits)
        yield checked_pairs.filter("is_near").select("place.*")
        if checked_pairs.filter("NOT is_near").isEmpty():
            return
        probes = checkpoint_and_clean_shuffle(
            probes.join(checked_pairs.filter("is_near"), "place", "left_anti").drop(
                "earlier"
            )
        )
        candidates = checkpoint_and_clean_shuffle(
            skew_join(
                candidates, probes.select(*join_keys).distinct(), join_keys, "left_semi"
            ).drop("earlier")
        )


def _find_duplicate_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return ``doc_id`` and the ``repeated`` line numbers for each document that has duplicate lines."""
    lines = ensure_parallelism(docs).select(
        "doc_id", posexplode_outer(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(col("line").rlike(r"\S")).withColumn(
        "chars", char_length("line")
    )
    digest = substring(unhex(sha2("line", 256)), 1, 16).alias("digest")
    segments = when(col("chars") >= min_chars, _segment_keys(max_edits)).alias(
        "segments"
    )
    lines = checkpoint_and_clean_shuffle(
        lines.select("doc_id", "line_no", digest, segments)
    )

    aggs = (
        F.min(_place()).alias("first"),
        first("segments").alias("segments"),
        count("*").alias("copies"),
    )
    distinct_lines = checkpoint_and_clean_shuffle(lines.groupBy("digest").agg(*aggs))
    exact_matches = skew_join(
        lines.drop("segments"),
        distinct_lines.filter("copies > 1").select("digest", "first"),
        ["digest"],
    )
    duplicates = exact_matches.filter(_place() > col("first")).select(
        "doc_id", "line_no"
    )
    if max_edits:
        duplicates = union_all(
            [
                duplicates,
                *_find_near_duplicate_lines(
                    _find_candidate_lines(docs, distinct_lines), max_edits
                ),
            ]
        )
    return _collect_line_numbers(duplicates, "repeated")


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove each line that is within ``max_edits`` character edits of an earlier line of the input.

    Lines are split on line feeds and ordered by ``doc_id``, then by line number. An earlier line still counts
    as a match if it is itself removed. Lines shorter than ``min_chars`` are deduplicated by exact match only; the
    default exempts no lines. Blank lines and null or empty texts are always preserved. A line of n
    characters has about (2n)**max_edits variants, so keep ``max_edits`` at 1 unless lines are short.

    Returns one row per document: ``doc_id``, the deduplicated ``text``, ``n_lines``, the 0-based
    ``removed_lines``, and the input row without its text as the ``rest`` struct.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    other_cols = struct("*").dropFields("text").alias("rest")
    docs = deduplicate_by_id(docs).select(
        col("doc_id").cast("bigint"), col("text").cast("string"), other_cols
    )
    duplicates = _find_duplicate_lines(
        docs.select("doc_id", "text"), max_edits, min_chars
    )
    retained_lines = _lines_expr(
        "transform(array_except(sequence(0, size(lines) - 1), repeated), n -> lines[n])"
    )
    return docs.join(duplicates, "doc_id", "left").selectExpr(
        "doc_id",
        f"IF(repeated IS NULL, text, array_join({retained_lines}, '\\n')) AS text",
        "IF(text != '', octet_length(text) - octet_length(replace(text, '\\n')) + 1L, 0L) AS n_lines",
        "coalesce(repeated, array()) AS removed_lines",
        "rest",
    )
