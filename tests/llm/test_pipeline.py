"""Test that each pipeline stage removes only the cases seeded for it. The toxic term is a made-up word."""

import re
from functools import partial
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from flockroll.llm.components import connect
from flockroll.llm.tables import checkpoint_and_clean_shuffle
from tests.builders import collect_by_key, collect_rows
from tests.llm.corpus import EXTRA_COLUMNS, create_df, generate_text, write_corpus


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> tuple[str, dict]:
    rng = Random(1)
    texts = {
        doc_id: f"{generate_text(rng, 60)}\n{generate_text(rng, 60)}"
        for doc_id in range(100)
    }
    texts |= {doc_id: f"{texts[doc_id]} you grumbwit" for doc_id in range(20)}
    benchmark_text = generate_text(rng, 30)
    long_text = generate_text(rng, 20_000)
    texts |= {
        100: texts[50],
        101: f"{generate_text(rng, 60)}\n{texts[51].splitlines()[0]}!",
        102: long_text,
        103: f"{long_text} and more",
        104: f"{generate_text(rng, 20)} {benchmark_text}",
        105: None,
        106: "",
    }
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(100)]
    data_dir = tmp_path_factory.mktemp("planted")
    return (
        write_corpus(
            data_dir,
            documents=texts.items(),
            labels=labels,
            benchmark=[(1, benchmark_text)],
        ),
        texts,
    )


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, planted):
    data_dir, texts = planted
    docs_df = create_df(spark, "documents", texts.items()).select(
        "*", *(lit("stray").alias(name) for name in EXTRA_COLUMNS)
    )
    expected_dtypes = docs_df.dtypes
    expected_ids = set(texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [set(range(20)), {100}, {103, 106}, {104}]
    ):
        dirty_df = docs_df.union(docs_df.filter("doc_id = 60")).union(
            docs_df.limit(1).withColumn("doc_id", lit(None))
        )
        docs_df = checkpoint_and_clean_shuffle(stage(spark, dirty_df, data_dir))
        expected_ids = expected_ids - removed_ids
        rows = collect_by_key(docs_df, "doc_id")
        assert set(rows) == expected_ids and docs_df.dtypes == expected_dtypes
    assert {doc_id for doc_id, row in rows.items() if row["text"] != texts[doc_id]} == {
        101
    }
    assert rows[101]["text"] == texts[101].splitlines()[0] and rows[101][
        "n_chars"
    ] == len(rows[101]["text"])
    assert all(row[name] == "stray" for row in rows.values() for name in EXTRA_COLUMNS)


def test_pipeline_packs_remaining_documents_despite_executor_loss(
    spark, planted, failing_machine
):
    chunks = collect_rows(corpus_pipeline.run(spark, planted[0]))
    assert {chunk["doc_id"] for chunk in chunks} == {*range(20, 100), 101, 102, 105}
    total_tokens = sum(chunk["doc_tokens"] for chunk in chunks if not chunk["start"])
    assert sum(chunk["length"] for chunk in chunks) == total_tokens


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []


def test_resume_skips_completed_stages_and_scratch_tables_are_cleaned_up(
    spark, tmp_path, monkeypatch
):
    calls = []

    def drop_document(doc_id: int, spark, docs_df, data_dir: str):
        calls.append(doc_id)
        return checkpoint_and_clean_shuffle(docs_df).filter(
            f"doc_id != {doc_id} OR ({calls == [0, 1]} AND raise_error('stopped') IS NULL)"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(f"drop_{n}", partial(drop_document, n)) for n in range(3)],
    )
    monkeypatch.setattr(
        "flockroll.sources.scratch.shared_folder", lambda _: str(tmp_path / "shared")
    )
    data_dir = write_corpus(tmp_path, documents=enumerate("abcd"))
    output_dir = str(tmp_path / "output")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    assert collect_by_key(
        corpus_pipeline.run(spark, data_dir, output_dir), "doc_id", "text"
    ) == {3: "d"}
    assert calls == [0, 1, 1, 2] and not list(tmp_path.glob("shared/flockroll/*"))
    assert (
        corpus_pipeline.run(spark, data_dir).count()
        == len(list(tmp_path.glob("shared/flockroll/*")))
        == 1
    )

    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[1:])
    with pytest.raises(ValueError, match="new output folder"):
        corpus_pipeline.run(spark, data_dir, output_dir)


def test_drop_near_duplicates_uses_sort_merge_join(spark, planted, monkeypatch):
    data_dir, texts = planted
    monkeypatch.setattr(
        "flockroll.llm.simhash.connect", connect_spy := Mock(wraps=connect)
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(
        spark, create_df(spark, "documents", texts.items()), data_dir
    )
    plan = connect_spy.call_args.args[0]._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(\w+Join) .*\bInner\b", plan) == ["SortMergeJoin"]
    assert set(texts) - set(collect_by_key(deduped_df, "doc_id")) == {100, 103, 106}
