"""Quality classifier using a factorization machine over word, structural and metadata features.

Low quality often shows in feature interactions: heavy punctuation is harmless in a short text, as is a lack of full
stops in a text with short lines. The model learns low-rank pairwise interactions within and across the feature groups.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    log2,
    pmod,
    rint,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField

from flockroll.llm.arrays import (
    strings_to_buffers,
    count_per_row,
    to_list_array,
    sizes_to_offsets,
    mix64,
    buffers_to_strings,
)
from flockroll.llm.factorization import (
    Machine,
    SparseRows,
    TrainingConfig,
    fit_factorization_machine,
)
from flockroll.llm.labelled import sample_labelled_texts
from flockroll.llm.sequences import SPACE, WHITE_SPACE, WordSequence, build_split_table
from flockroll.llm.tables import (
    as_bytes,
    split_into_blocks,
    map_blocks,
    ensure_parallelism,
    deduplicate_by_id,
    share,
)

WORD_SPLIT_TABLE = build_split_table(WHITE_SPACE, lower_case=True)
LINE_SPLIT_TABLE = build_split_table(b"\n\r")

SENTENCE_ENDS = b'.?!"'
# Byte classes whose relative frequencies in a text are used as statistics.
BYTE_CLASSES = (
    ascii_uppercase.encode(),
    digits.encode(),
    WHITE_SPACE,
    b".",
    b",",
    b"?!",
    punctuation.encode().translate(None, b".,?!"),
    bytes(range(128, 256)),
)

# Each statistic in [0, 1] is linearly interpolated between its two nearest knots, allowing nonlinear effects.
NUM_KNOTS = 12
NUM_STATISTICS = 8 + len(BYTE_CLASSES)
WORD_BITS, METADATA_FEATURES = 14, 1 << 10

# Feature 0 is the bias term and is set in every row.
KNOT_FEATURE_OFFSET = 1
METADATA_FEATURE_OFFSET = KNOT_FEATURE_OFFSET + NUM_STATISTICS * NUM_KNOTS
WORD_FEATURE_OFFSET = METADATA_FEATURE_OFFSET + METADATA_FEATURES
NUM_FEATURES = WORD_FEATURE_OFFSET + (1 << WORD_BITS)


def _repetition_ratios(
    rows: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate items and the relative frequency of its most common item."""
    offsets, _, counts = count_per_row(rows, (hashes >> 32).astype(np.int64), n_texts)
    n_items = np.bincount(rows, minlength=n_texts)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, np.repeat(np.arange(n_texts), np.diff(offsets)), counts)
    return (n_items - np.diff(offsets)) / np.maximum(
        n_items, 1
    ), max_counts / np.maximum(n_items, 1)


def _compute_text_statistics(
    texts: pa.Array, words: WordSequence, hashes: np.ndarray
) -> np.ndarray:
    """Compute one row of statistics per text, scaled and clipped to [0, 1]."""
    (data, offsets), rows = strings_to_buffers(texts), words.rows()
    # Replace spaces so that WordSequence treats each line as a single word.
    lines = WordSequence(
        buffers_to_strings(np.where(data == SPACE, ord("_"), data), offsets),
        LINE_SPLIT_TABLE,
    )
    n_bytes, n_words, n_lines = (
        np.maximum(sizes, 1)
        for sizes in (np.diff(offsets), words.lengths(), lines.lengths())
    )
    histograms = np.stack(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )

    dup_word_ratio, top_word_ratio = _repetition_ratios(rows, hashes, len(texts))
    is_bigram = rows[:-1] == rows[1:]
    dup_bigram_ratio, _ = _repetition_ratios(
        rows[1:][is_bigram], (mix64(hashes[:-1]) + hashes[1:])[is_bigram], len(texts)
    )
    dup_line_ratio, _ = _repetition_ratios(lines.rows(), lines.numbers(), len(texts))
    last_bytes = lines.data[lines.byte_offsets(np.arange(lines.bounds[-1]) + 1) - 2]
    terminal_punct_ratio = (
        np.bincount(lines.rows(), np.isin(last_bytes, list(SENTENCE_ENDS)), len(texts))
        / n_lines
    )

    size_stats = (
        np.log2(n_words) / 14,
        n_bytes / n_words / 16,
        np.log2(1 + n_words / n_lines) / 10,
    )
    repetition_stats = (
        dup_word_ratio,
        np.sqrt(top_word_ratio),
        dup_bigram_ratio,
        dup_line_ratio,
    )
    byte_stats = (
        np.sqrt(histograms[:, list(byte_class)].sum(axis=1) / n_bytes)
        for byte_class in BYTE_CLASSES
    )
    return np.column_stack(
        [*size_stats, *repetition_stats, terminal_punct_ratio, *byte_stats]
    ).clip(0, 1)


def extract_features(block: pa.RecordBatch) -> SparseRows:
    """Extract sparse features from each row's ``text`` and ``metadata``. Word features are L2-normalized."""
    words = WordSequence(block["text"], WORD_SPLIT_TABLE)
    n_rows = len(block)
    hashes = mix64(words.numbers())
    offsets, buckets, counts = count_per_row(
        words.rows(), (hashes >> 64 - WORD_BITS).astype(np.int64), n_rows
    )
    frequencies = np.sqrt(counts / np.repeat(words.lengths(), np.diff(offsets)))

    positions = _compute_text_statistics(block["text"], words, hashes) * (NUM_KNOTS - 1)
    lower_knots = np.minimum(positions.astype(np.int64), NUM_KNOTS - 2)
    knot_features = (
        KNOT_FEATURE_OFFSET + NUM_KNOTS * np.arange(NUM_STATISTICS) + lower_knots
    )
    metadata = METADATA_FEATURE_OFFSET + block["metadata"].flatten().to_numpy().reshape(
        n_rows, -1
    )
    features = np.hstack(
        [np.zeros((n_rows, 1), np.int64), knot_features, knot_features + 1, metadata]
    )
    values = np.hstack(
        [
            np.ones((n_rows, 1)),
            1 - (positions - lower_knots),
            positions - lower_knots,
            np.ones(metadata.shape),
        ]
    )

    row_starts = np.repeat(offsets[:-1], features.shape[1])
    return SparseRows(
        sizes_to_offsets(np.diff(offsets) + features.shape[1]),
        np.insert(WORD_FEATURE_OFFSET + buckets, row_starts, features.ravel()).astype(
            np.int32
        ),
        np.insert(frequencies, row_starts, values.ravel()).astype(np.float32),
    )


def _metadata_feature(field: StructField) -> Column:
    """Hash a column value to a feature index, bucketing numbers by order of magnitude. Null is a regular category."""
    value = col(f"`{field.name}`")
    if isinstance(field.dataType, NumericType):
        value = signum(value) * rint(log2(1 + F.abs(value.cast("double"))))
    return pmod(xxhash64(lit(field.name), value), lit(METADATA_FEATURES))


def _metadata_features(docs: DataFrame, metadata: Sequence[str]) -> Column:
    return array(*(_metadata_feature(docs.schema[name]) for name in metadata)).cast(
        "array<int>"
    )


def _prepare_inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    rows = deduplicate_by_id(
        docs.select(
            "doc_id", "text", _metadata_features(docs, metadata).alias("metadata")
        )
    )
    return rows.select(col("doc_id").cast("bigint"), as_bytes("text"), "metadata")


@dataclass
class QualityModel:
    """A fitted factorization machine and the ``metadata`` columns it uses in addition to the text."""

    machine: Machine
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id`` and ``score``, the probability that its full text is high quality.

        Null or empty texts have no words and are scored on statistics and metadata alone. Rows with identical
        text and metadata get identical scores.
        """
        broadcast_model = share(docs.sparkSession, self.machine)

        def score_block(block: pa.RecordBatch) -> dict:
            return {
                "doc_id": block["doc_id"],
                "score": broadcast_model.value.scores(extract_features(block)),
            }

        return map_blocks(
            ensure_parallelism(_prepare_inputs(docs, self.metadata)),
            score_block,
            "doc_id bigint, score double",
        )

    def remove_poor(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Keep documents that score at least ``min_score``, preserving all columns. No text is shuffled."""
        broadcast_model = share(docs.sparkSession, self.machine)

        @arrow_udf("double")
        def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            blocks = split_into_blocks(
                [pa.record_batch({"text": texts, "metadata": metadata})]
            )
            return pa.array(
                np.concatenate(
                    [
                        broadcast_model.value.scores(extract_features(block))
                        for block in blocks
                    ]
                )
            )

        return deduplicate_by_id(docs).filter(
            score(as_bytes("text"), _metadata_features(docs, self.metadata))
            >= min_score
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory so later crawls can be scored consistently without retraining."""
        metadata_columns = pa.array([self.metadata], pa.list_(pa.string()))
        model_table = pa.table(
            {
                "metadata": metadata_columns,
                "parameters": [self.machine.parameters.tolist()],
            }
        )
        spark.createDataFrame(model_table).write.parquet(path)


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a model written by ``QualityModel.save``. Raise ``ValueError`` if its feature count does not match."""
    model_row = spark.read.parquet(path).first()
    parameters = np.array(model_row["parameters"])
    if parameters.shape[1] != NUM_FEATURES:
        raise ValueError(
            f"The model in {path} has {parameters.shape[1]} features instead of {NUM_FEATURES}"
        )
    return QualityModel(Machine(parameters), tuple(model_row["metadata"]))


def _build_training_examples(block: pa.RecordBatch) -> dict:
    offsets, features, values = extract_features(block)
    feature_columns = {
        "features": to_list_array(features, offsets),
        "values": to_list_array(values, offsets),
    }
    return {"example_id": block["doc_id"], "label": block["quality"]} | feature_columns


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 20_000,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on up to ``max_examples`` documents that have a label in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Features come only from the text and the columns named in ``metadata``. Null labels and labels for unknown
    documents are ignored, and conflicting labels resolve to 1. With no labels, every text scores 0.5;
    with labels from only one class, every score is biased toward that class.
    """
    sample = sample_labelled_texts(
        _prepare_inputs(docs, metadata), labels, "quality", max_examples
    )
    schema = "example_id bigint, label int, features array<int>, values array<float>"
    examples = map_blocks(ensure_parallelism(sample), _build_training_examples, schema)
    return QualityModel(
        fit_factorization_machine(examples, NUM_FEATURES, training), tuple(metadata)
    )
