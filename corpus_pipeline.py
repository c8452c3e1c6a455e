"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns. Edge cases
follow the rules in ``flockroll.llm``: rows with a null ``doc_id`` are dropped, rows are deduplicated by
``doc_id``, null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, coalesce, col, lit, size

from flockroll.llm.decontamination import remove_contaminated
from flockroll.llm.line_dedup import deduplicate_lines
from flockroll.llm.queries import (
    TOXICITY_THRESHOLD,
    pack_documents,
    train_toxicity_with_holdout,
)
from flockroll.llm.simhash import find_near_duplicate_groups
from flockroll.llm.stages import run_stages
from flockroll.llm.tables import read_corpus_table, exclude_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the labelled documents and drop every document it classifies as toxic."""
    return train_toxicity_with_holdout(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).remove_toxic(docs, TOXICITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line, drop documents that become blank, and recompute ``n_chars``."""
    deduped_df = deduplicate_lines(docs).filter(
        (size("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    updated_cols = {
        "text": col("text"),
        "n_chars": coalesce(char_length("text"), lit(0)).cast("bigint"),
    }
    return deduped_df.select(
        *(
            updated_cols.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group. Documents with no words form one group."""
    groups_df = find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return exclude_documents(docs, groups_df.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return remove_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks, with token ids, packed into 2048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to Parquet and reading it back.

    If ``output_dir`` is set, every stage's output is retained there and an interrupted run resumes after the
    last completed stage. Otherwise only the final output is retained, in the shared directory.
    """
    return run_stages(spark, STAGES, sf_dir, output_dir)
