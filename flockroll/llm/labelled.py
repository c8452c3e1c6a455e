"""Sample a bounded number of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from flockroll.llm.tables import checkpoint_and_clean_shuffle


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``texts`` labelled 0 or 1, deterministically by a hash of ``doc_id``.

    Null labels and labels of unknown documents are ignored. A document with several labels gets the maximum.
    """
    labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col(label_col).cast("int")).alias(label_col))
        .filter(col(label_col).isin(0, 1))
    )
    labels = checkpoint_and_clean_shuffle(
        labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    # The exact limit runs in a single task, so prefilter to about twice the sample size.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    sampled = checkpoint_and_clean_shuffle(
        labels.filter(sample_key * labels.count() <= 2 * max_rows + 100)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    return texts.join(broadcast(sampled), "doc_id")
