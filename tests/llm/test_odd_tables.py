"""Test input handling shared by all operators: empty tables, null or duplicate IDs, and extra columns."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flockroll.llm import queries
from tests.builders import collect_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, EXTRA_COLUMNS, generate_text, write_corpus

REPORTS = [
    queries.substring_dedup,
    queries.line_dedup,
    queries.warc_round_trip,
    queries.sequence_packing,
    queries.simhash_groups,
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.suffix_array_dedup,
    queries.exact_top_k,
    queries.secret_scan,
    queries.lexical_search,
    queries.quality_scores,
    queries.collapsed_runs,
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    """Write an empty corpus, a clean corpus, and a dirty copy with extra rows and columns that must be ignored."""
    texts = list(enumerate([generate_text(Random(1), 60)] * 2 + EDGE_CASE_TEXTS))
    clean_tables = {
        "documents": texts,
        "labels": [(0, 1, 1), (3, 0, 1), (5, 0, 0)],
        "benchmark": texts[:1],
        "pages": [(doc_id, None, text) for doc_id, text in texts],
        "embeddings": [(vec_id, [vec_id / 8, 1.0]) for vec_id in range(8)],
    }
    dirty_tables = {
        name: [*rows, *rows, rows[0][:1], (None,)]
        for name, rows in clean_tables.items()
    }
    dirty_tables["documents"].append((None, texts[0][1]))
    corpora = {"empty": {}, "clean": clean_tables, "odd": dirty_tables}
    data_dirs = {
        name: write_corpus(tmp_path_factory.mktemp(name), **rows)
        for name, rows in corpora.items()
    }
    for path in Path(data_dirs["odd"]).iterdir():
        rows = pq.read_table(path)
        for name in sorted(set(EXTRA_COLUMNS) - set(rows.column_names)):
            rows = rows.append_column(name, pa.array(["stray"] * len(rows)))
        pq.write_table(rows, path)
    return data_dirs


@pytest.mark.parametrize("report", REPORTS)
def test_ignores_dirty_rows_and_extra_columns_and_handles_empty_tables(
    spark, folders, report
):
    empty_df, clean_df, dirty_df = (
        report(spark, folders[name]) for name in ("empty", "clean", "odd")
    )
    expected = collect_rows(clean_df)
    assert (
        expected
        and empty_df.dtypes == clean_df.dtypes == dirty_df.dtypes
        and not collect_rows(empty_df)
    )
    assert_same_rows(collect_rows(dirty_df), expected)
