"""Check that reports with a reference SQL query return the same results as that query."""

import pytest

from flockroll.llm import queries
from flockroll.plans.sql import load_sql
from tests.comparing import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_repetitive_texts, write_corpus

pytestmark = pytest.mark.parametrize(
    "report", [queries.lexical_search, queries.benchmark_contamination]
)


def test_matches_sql_on_sample_data(spark, sample_dir, report):
    assert (
        assert_matches_sql(
            report(spark, sample_dir), load_sql(report.__name__), sample_dir
        )
        > 0
    )


def test_matches_sql_on_duplicates_and_edge_cases(spark, tmp_path, report):
    texts = generate_repetitive_texts(3)
    items = [
        *EDGE_CASE_TEXTS,
        *(text[:150].replace(" ", "; ") for text in list(texts.values())[:15]),
    ]
    data_dir = write_corpus(
        tmp_path, documents=texts.items(), benchmark=enumerate(items)
    )
    assert (
        assert_matches_sql(report(spark, data_dir), load_sql(report.__name__), data_dir)
        > 0
    )
