"""Skew-aware operators that split a group across tasks must match the naive computation."""

from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc_nulls_first, spark_partition_id

from flockroll.operators.calling_changes import STATUS_TRANSITIONS
from flockroll.operators.chains import resolve_chain_ends
from flockroll.operators.skew import (
    first_per_key,
    number_rows,
    skew_join,
    spread_join,
    with_previous,
)
from flockroll.operators.state_machine import replay_moves
from tests.builders import collect_by_key, collect_rows
from tests.comparing import assert_same_rows


@pytest.fixture
def skewed(spark):
    rng = Random(1)
    keys = rng.choices(["hot", None, "a", "b"], [3, 1, 1, 1], k=400)
    values = rng.choices([None, 1, 2], k=400)
    return spark.createDataFrame(
        pa.table({"id": range(400), "key": keys, "value": values})
    )


def test_range_partitioned_row_numbers_match_window(skewed, hot_groups):
    order_by = [desc_nulls_first("value"), "id"]
    actual_df = number_rows(skewed, ["key"], order_by)
    expected_df = number_rows(skewed, ["key"], order_by, hot=False)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
    assert (
        actual_df.filter("key = 'hot'").select(spark_partition_id()).distinct().count()
        > 1
    )


def test_range_partitioned_lag_matches_window(skewed, hot_groups):
    actual_df, expected_df = (
        with_previous(skewed, ["key"], ["id"], "value", "before", hot=hot)
        for hot in (True, False)
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_spread_join_neither_drops_nor_duplicates_rows(skewed, hot_groups):
    right_df = skewed.filter("id < 20").selectExpr("key", "id AS other")
    joined_df = spread_join(skewed, right_df, ["key"])
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed.join(right_df, "key"))
    )
    assert (
        joined_df.filter("key = 'hot'").select(spark_partition_id()).distinct().count()
        > 4
    )


def test_aqe_splits_skew_join_between_aggregate_and_window(
    spark, hot_groups, settings, capsys
):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id, 1)) AS key"
    )
    joined_df = first_per_key(
        skew_join(df, df.groupBy("key").count(), ["key"]), ["key", "id"], ["id"]
    )
    limits = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    settings({f"spark.sql.adaptive.{limit}": "1k" for limit in limits})
    settings({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    assert len(joined_df.collect()) == 19_999
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("block_size", [5, 512])
def test_blockwise_transition_replay_matches_sequential_replay(spark, block_size):
    rng = Random(2)
    initial_states = {"busy": "Discussing", "quiet": "Approved", "misspelt": "approved"}
    target_states = [
        None,
        "Nonsense",
        "Proposed",
        "Approved",
        "Extended",
        "Accepted",
        "On Hold",
        "Released",
    ]
    keys = rng.choices(list(initial_states), [20, 2, 1], k=300)
    commands = [
        {
            "id": n,
            "key": key,
            "start": initial_states[key],
            "wanted": rng.choice(target_states),
        }
        for n, key in enumerate(keys)
    ]

    expected, states = [], dict(initial_states)
    for command in commands:
        state = states[command["key"]]
        expected.append(
            command
            | {
                "state_before": state,
                "is_legal": (state, command["wanted"]) in STATUS_TRANSITIONS,
            }
        )
        states[command["key"]] = (
            command["wanted"] if expected[-1]["is_legal"] else state
        )

    unordered_df = spark.createDataFrame(
        pa.Table.from_pylist(rng.sample(commands, len(commands)))
    )
    assert_same_rows(
        collect_rows(
            replay_moves(
                unordered_df,
                STATUS_TRANSITIONS,
                "key",
                ["id"],
                "start",
                "wanted",
                block_size,
            )
        ),
        expected,
    )
    assert sum(row["is_legal"] for row in expected) > 50


def test_chains_resolve_to_terminal_node_and_cycles_to_null(spark):
    chain = {node: node + 1 for node in range(70)}
    star = dict.fromkeys(range(100, 120), 35)
    cycles = {200: 201, 201: 200, 202: 201, 300: 301, 301: 302, 302: 300}
    edges = chain | star | cycles
    ends_df = resolve_chain_ends(
        spark.createDataFrame(
            pa.table({"id": list(edges), "next_id": list(edges.values())})
        )
    )
    expected = defaultdict(lambda: 70, dict.fromkeys(cycles))
    assert collect_by_key(ends_df, "id", "end_id") == {
        node: expected[node] for node in edges
    }
