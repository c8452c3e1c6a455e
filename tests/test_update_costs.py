"""Updating a few rows of a large table must not shuffle the unchanged rows."""

from random import Random

import pytest

from flockroll.operators.requests import with_target
from flockroll.operators.tables import update_rows
from flockroll.sources.warehouse import Part, Warehouse
from tests.builders import collect_by_key
from tests.costs import shuffle_files

# Synthetic notes use random hex strings, which compress poorly in shuffle files.
NOTES = {str(seed): Random(seed).randbytes(500).hex() for seed in range(500)} | {
    None: "no id"
}
TENTH_OF_NOTES_SIZE = sum(map(len, NOTES.values())) / 10


@pytest.fixture
def warehouse(spark, tables, output_dir, hot_groups) -> Warehouse:
    return Warehouse(
        spark,
        tables(members=[{"id": key, "notes": note} for key, note in NOTES.items()]),
        output_dir,
    )


def edited(warehouse: Warehouse):
    updates_df = warehouse.spark.createDataFrame(
        [("7", "new"), ("8", None), ("x", "y"), (None, "z")], ["id", "notes"]
    )
    return update_rows(warehouse.read("members"), updates_df)


def test_bucketed_update_does_not_shuffle_unchanged_rows(spark, warehouse):
    with shuffle_files(spark) as files:
        warehouse.publish({"members": Part(edited(warehouse), buckets=4)})
    assert collect_by_key(warehouse.read("members"), "id", "notes") == NOTES | {
        "7": "new",
        "8": None,
    }
    assert files.total() < TENTH_OF_NOTES_SIZE


def test_bloom_filter_false_positives_are_unchanged(warehouse, monkeypatch):
    monkeypatch.setattr("flockroll.operators.tables.SIEVE_WORDS", 1)
    assert collect_by_key(edited(warehouse), "id", "notes") == NOTES | {
        "7": "new",
        "8": None,
    }


def test_target_lookup_does_not_shuffle_unrelated_rows(spark, warehouse):
    requests_df = spark.createDataFrame(
        [("7", 1), ("8", 2), (None, 1)], ["target_id", "unit_id"]
    )
    with shuffle_files(spark) as files:
        actual = collect_by_key(
            with_target(requests_df, warehouse.read("members"), notes="notes"),
            "target_id",
            "notes",
        )
    assert actual == {"7": NOTES["7"], "8": None, None: None}
    assert files.total() < TENTH_OF_NOTES_SIZE
