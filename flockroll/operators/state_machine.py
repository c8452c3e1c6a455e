"""Replay of ordered commands through a finite state machine, for any number of commands per key.

A command's legality depends on all earlier commands, but each command is a state transition
function, so replay can run as a parallel prefix scan. Commands are split into blocks, each block is
composed into one function, and this repeats recursively until one block remains. States are then
propagated back down. No task needs to hold more than one block of a key.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    transform,
)

from flockroll.functions.values import vocabulary_sort_key, to_sql_list
from flockroll.operators.sizes import (
    stage_for_reuse,
    largest_group_size,
    max_group_rows,
)
from flockroll.operators.skew import number_rows

BLOCK_SIZE = 512

# Maps each command to its legal transitions, {current state: next state}. None represents any unlisted state.
Transitions = Mapping[str, Mapping[str | None, str | None]]


def _sql_array(values: Iterable) -> str:
    return f"array({', '.join(map(str, values))})"


def _with_prior_state(
    steps: DataFrame, max_steps: int, identity: Column, block_size: int
) -> DataFrame:
    """Compute the ``state`` before each step.

    ``steps`` has ``key``, ``start``, a 0-based ``position``, ``effect`` (an array of next states indexed
    by current state) and a pass-through ``item``. No key may have more than ``max_steps`` steps.
    """
    blocks = steps.groupBy(
        "key", "start", expr(f"position div {block_size}").alias("block")
    ).agg(sort_array(collect_list(struct("position", "effect", "item"))).alias("steps"))
    if max_steps <= block_size:
        seeded_blocks = blocks.withColumn("state", col("start"))
    else:
        composed = aggregate(
            "steps",
            identity,
            lambda acc, step: transform(acc, lambda s: step.effect[s]),
        )
        block_steps = blocks.select(
            "key",
            "start",
            col("block").alias("position"),
            composed.alias("effect"),
            col("block").alias("item"),
        )
        block_states = _with_prior_state(
            block_steps, -(-max_steps // block_size), identity, block_size
        )
        seeded_blocks = blocks.join(
            block_states.withColumnRenamed("item", "block"), ["key", "block"]
        )
    scan_sql = "aggregate(steps, array(state), (seen, step) -> array_append(seen, step.effect[element_at(seen, -1)]))"
    return seeded_blocks.selectExpr(
        "key",
        f"inline(arrays_zip(steps.item, slice({scan_sql}, 1, size(steps)))) AS (item, state)",
    )


def replay(
    commands: DataFrame,
    transitions: Transitions,
    key: str,
    order_by: Sequence[str],
    start: str,
    command_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Validate each command against the state produced by earlier commands for the same key.

    ``start`` holds the key's initial state, and ``command_col`` holds a command name from ``transitions``.
    An illegal or unknown command leaves the state unchanged. Adds ``state_before`` and ``is_legal``.
    """
    states = sorted(
        {
            state
            for state_map in transitions.values()
            for pair in state_map.items()
            for state in pair
        }
        - {None}
    )
    all_states = [*states, None]
    state_maps = [*transitions.values(), {}]
    legal_matrix = [
        [state in state_map for state in all_states] for state_map in state_maps
    ]
    transition_table = [
        [all_states.index(state_map.get(state, state)) for state in all_states]
        for state_map in state_maps
    ]

    commands = stage_for_reuse(commands)
    max_steps = largest_group_size(commands, [key])
    is_skewed = max_steps > max_group_rows(commands.sparkSession)
    index_cols = {
        "_start": vocabulary_sort_key(start, states),
        "_command": vocabulary_sort_key(command_col, list(transitions)),
    }
    steps = number_rows(
        commands.withColumns(index_cols),
        [key],
        order_by,
        "_number",
        is_skewed,
        "bigint",
    ).selectExpr(
        f"{key} AS key",
        "_start AS start",
        "_number - 1 AS position",
        f"{_sql_array(map(_sql_array, transition_table))}[_command] AS effect",
        "struct(*) AS item",
    )
    replayed = _with_prior_state(
        steps, max_steps, expr(_sql_array(range(len(all_states)))), block_size
    )
    return replayed.selectExpr(
        *(f"item.{name}" for name in commands.columns),
        f"coalesce(get(array{to_sql_list(states)}, state), item.{start}) AS state_before",
        f"{_sql_array(map(_sql_array, legal_matrix))}[item._command][state] AS is_legal",
    )


def build_transitions(
    edges: Collection[tuple[str, str]], prefix: str = ""
) -> Transitions:
    """Build one command per target state of the (from, to) ``edges``, named ``prefix`` plus that state."""
    return {
        prefix + target: {old: new for old, new in edges if new == target}
        for _, target in edges
    }


def replay_moves(
    commands: DataFrame,
    edges: Collection[tuple[str, str]],
    key: str,
    order_by: Sequence[str],
    start: str,
    wanted: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Run ``replay`` on commands whose ``wanted`` column holds the target state, given the legal (from, to) edges."""
    return replay(
        commands, build_transitions(edges), key, order_by, start, wanted, block_size
    )
