"""Small synthetic corpora with many duplicates and edge cases."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "toxic": "int32", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}

EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c ", "one", "a" * 300, "ha " * 120]
EDGE_CASE_TEXTS += ["Ünï\u00a0cödé İ ſ K 😀 漢字 \x00 \x85\u2028 end"]

# Column names that the operators use internally.
EXTRA_COLUMNS = "count digest fingerprint lines line_no prompt repeated rest row score spans toxic vector a.b".split()
EXTRA_COLUMNS += "features metadata n_terms quality rank runs shard terms".split()


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema. Missing trailing values in a row become null."""
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, table_name: str, rows) -> DataFrame:
    return spark.createDataFrame(table(table_name, list(rows)))


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return create_df(spark, "documents", texts.items())


def write_corpus(data_dir: Path, **rows: list[tuple]) -> str:
    """Write the corpus tables as Parquet files. Unspecified tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, list(rows.get(name, []))), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def load(data_dir: str, table_name: str, key: str, value: str) -> dict:
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(rows[key].to_pylist(), rows[value].to_pylist()))


def generate_text(rng: Random, n_words: int, vocabulary: int = 400) -> str:
    syllables = ["ka", "lo", "mé", "nu", "Ri", "so", "t", "ü"]
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in f"{word_id:o}")
        for word_id in word_ids
    )


def generate_repetitive_texts(
    seed: int, count: int = 60, vocabulary: int = 400
) -> dict[int, str | None]:
    """Generate texts with shared substrings, exact duplicates and edge cases, keyed by shuffled IDs."""
    rng, texts = Random(seed), []
    for _ in range(count):
        parts = []
        for _ in range(rng.randint(1, 4)):
            source = (
                rng.choice(texts + parts)
                if texts and rng.random() < 0.6
                else generate_text(rng, 90, vocabulary)
            )
            start = rng.randrange(len(source))
            parts.append(source[start : start + rng.randint(20, 500)])
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    texts += [texts[0]] * 12 + EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(-50, 10**12, 10**9), len(texts)), texts))
