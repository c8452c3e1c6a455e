"""Queries that run each operator with its production settings on a full table in a data directory.

Most queries return a digest in place of the operator's text or token output, which makes runs
cheap to compare.
"""

from datetime import UTC, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, lpad, sha2, size

from flockroll.llm.decontamination import find_contamination, find_longest_matches
from flockroll.llm.lexical_search import rank_documents
from flockroll.llm.line_dedup import deduplicate_lines
from flockroll.llm.packing import SequenceLimits, pack_conversations, pack_examples
from flockroll.llm.periodic_runs import collapse_runs
from flockroll.llm.quality import train_quality_model
from flockroll.llm.secret_scan import (
    SECRET_PATTERNS,
    RANDOM_SECRET_KIND,
    format_spans,
    find_secrets,
)
from flockroll.llm.simhash import find_near_duplicate_groups
from flockroll.llm.substring_dedup import remove_repeated_passages
from flockroll.llm.suffix_array_dedup import remove_seen_bytes
from flockroll.llm.tables import read_corpus_table, checkpoint_and_clean_shuffle
from flockroll.llm.top_k import quantize, top_inner_products
from flockroll.llm.toxicity import ToxicityModel, train_toxicity_model
from flockroll.llm.warc import read_archives, write_archives
from flockroll.operators.skew import skew_join
from flockroll.sources.scratch import new_folder
from flockroll.vocabulary import REPORT_DATE

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3

# Columns of a packed piece that training needs in addition to its position.
TOKEN_COLUMNS = ("loss_tokens", "ids")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated passages of at least 35 words and report word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_words=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with lines within edit distance 1 of an earlier line removed."""
    cleaned = deduplicate_lines(
        read_corpus_table(spark, data_dir, "documents"), max_edits=1
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("bigint").alias("n_removed"),
        "text",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report each page's payload size and digest."""
    archive_dir = new_folder(spark)
    write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        archive_dir,
        datetime.combine(REPORT_DATE, time(), UTC),
    )
    payload_exprs = (
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    join_key = "coalesce(refers_to, record_id) AS holder"
    records = checkpoint_and_clean_shuffle(
        read_archives(spark, archive_dir).selectExpr(
            "page_id", "record_type", join_key, *payload_exprs
        )
    )
    responses = (
        records.filter("record_type = 'response'")
        .drop("record_type")
        .withColumnRenamed("page_id", "response")
    )
    resolved = skew_join(
        records.select("page_id", "record_type", "holder"),
        responses,
        ["holder"],
        "left",
    )
    refers_to = "IF(record_type = 'revisit', response, NULL) AS refers_to"
    return resolved.selectExpr(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents for pre-training. Only the token limit applies, and documents may be split to fill a sequence."""
    limits = SequenceLimits(tokens=2048, segments=2048, loss_tokens=2048)
    pieces = pack_examples(
        docs,
        "word_bpe_49k.json",
        end_id=1,
        limits=limits,
        max_gap=16,
        word_by_word=True,
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        *TOKEN_COLUMNS,
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and report the position of each piece."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).drop(
        *TOKEN_COLUMNS
    )


def instruction_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversation positions in 2048-token sequences with at most 8 segments and 1792 assistant tokens."""
    limits = SequenceLimits(tokens=2048, segments=8, loss_tokens=1792)
    turns = read_corpus_table(spark, data_dir, "conversations")
    return pack_conversations(
        turns, "word_bpe_49k.json", 1, limits, word_by_word=True
    ).drop("ids", "loss_mask")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimHash fingerprints over three-word shingles and group documents linked by Hamming distance <= 3."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_toxicity_with_holdout(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out the labels of one third of the documents for evaluation."""
    return train_toxicity_model(docs, labels.filter(~_is_held_out()))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with the model from ``train_toxicity_with_holdout``."""
    scores = train_toxicity_with_holdout(docs, labels).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    return score_toxicity(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram and summarize the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def benchmark_longest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each benchmark item's longest exact word-sequence match in the documents and its first occurrence."""
    return find_longest_matches(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of at least 50 bytes found in an earlier document and report counts and a digest of the rest."""
    cleaned = remove_seen_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    )
    summary_exprs = "bigint(size(spans)) AS n_spans", "sha2(kept, 256) AS kept_sha256"
    return cleaned.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product neighbours of every 100th embedding, with vectors quantized to steps of 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, reporting counts and a digest for known patterns, plus all detected spans."""
    findings = find_secrets(
        read_corpus_table(spark, data_dir, "documents"), "byte_bpe_50k.tiktoken"
    )
    counts = (
        expr(f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in SECRET_PATTERNS
    )
    pattern_spans = format_spans(
        F.filter("spans", lambda span: span["kind"] != RANDOM_SECRET_KIND)
    )
    all_spans = format_spans(col("spans"))
    return findings.select(
        "doc_id",
        *counts,
        sha2(pattern_spans, 256).alias("base_sha256"),
        all_spans.alias("spans"),
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score (k1 = 0.8, b = 0.9) for each benchmark item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, benchmark, k=10, k1_tenths=8, b_percent=90)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a quality model, holding out the labels of one fifth of the documents, and score all documents.

    The only metadata feature is ``n_chars``, to keep the model from learning to favour a language or a source.
    """
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scores = train_quality_model(
        docs, labels.filter(~is_held_out), metadata=["n_chars"]
    ).score(docs)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    return score_quality(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def collapsed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's runs of at least 24 words and three periods, and its text with those runs collapsed."""
    return collapse_runs(
        read_corpus_table(spark, data_dir, "documents"), min_words=24, min_repeats=3
    )
