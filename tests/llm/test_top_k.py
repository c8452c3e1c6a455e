"""Test histogram-based top-k selection against a reference that sorts all scores."""

from math import floor, inf, isfinite, nan
from random import Random

import pytest
from pyspark.errors import PythonException

from flockroll.llm import queries
from flockroll.llm.top_k import top_inner_products
from tests.builders import collect_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import load, write_corpus

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(
    vectors: dict[int, list[int]], query_modulus: int, k: int
) -> list[dict]:
    rows = []
    for query_id in (vec_id for vec_id in vectors if vec_id % query_modulus == 0):
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        top_ids = sorted(
            vectors.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            dict(query_id=query_id, rank=rank, vec_id=key, score=scores[key])
            for rank, key in enumerate(top_ids, 1)
        ]
    return rows


def test_report_handles_invalid_and_variable_length_vectors(spark, small_dir, tmp_path):
    embeddings = load(small_dir, "embeddings", "vec_id", "embedding")
    embeddings |= {
        100: None,
        200: [1.0, None],
        1: [nan],
        2: [inf, 1.0],
        3: [-inf],
        -100: [],
        5: [9.0, -0.0001],
    }
    embeddings[0] = [2.0**22, 0.0]
    valid_vectors = {
        vec_id: [floor(1024 * x) for x in vector]
        for vec_id, vector in embeddings.items()
        if vector is not None and all(x is not None and isfinite(x) for x in vector)
    }
    result_df = queries.exact_top_k(
        spark, write_corpus(tmp_path, embeddings=embeddings.items())
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(collect_rows(result_df), reference_top_k(valid_vectors, 100, 10))


@pytest.mark.parametrize(
    "count, size, bins",
    [(300, 1, 3), (6, 5, 64), (1, 5, 64), (30, 0, 2), (60, 2**29, 2**16)],
)
def test_handles_ties_few_candidates_and_scores_exceeding_double_precision(
    spark, count, size, bins
):
    rng = Random(count)
    vectors = {
        vec_id: [rng.randint(-size, size) for _ in range(3)] for vec_id in range(count)
    }
    vectors_df = spark.createDataFrame(vectors.items(), VECTORS_SCHEMA)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, k=7, bins=bins, part_bytes=3000
    )
    assert_same_rows(collect_rows(result_df), reference_top_k(vectors, 3, 7))


def test_raises_only_when_final_score_overflows(spark):
    vectors = {
        0: [2**40, 2**40],
        1: [2**40, -(2**40)],
        2: [2**22, 2**22 - 1],
        3: [-(2**22), 1 - 2**22],
    }
    vectors_df = spark.createDataFrame(vectors.items(), VECTORS_SCHEMA)
    assert_same_rows(
        collect_rows(top_inner_products(vectors_df, vectors_df, k=2, bins=2**17)),
        reference_top_k(vectors, 1, 2),
    )
    vectors_df = spark.createDataFrame([(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(PythonException, match="OverflowError"):
        top_inner_products(vectors_df, vectors_df)
