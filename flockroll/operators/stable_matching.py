"""Capacity-constrained bipartite matching of households to their nearest available helpers.

Rank all pairs by distance and greedily accept each whose household is unmatched and whose helper has spare capacity.
The result is the unique matching with no *blocking pair*: a household and a helper who both prefer each other to
their current matches. It can therefore be built in any order and verified without enumerating all pairs.

A group with few pairs is matched in a single task. In larger groups, helpers are partitioned into spatial *tiles*.
In each iteration, every household searches a box tree for its best blocking pair and moves to that helper's tile, and
the affected tiles are rematched, a few per task. Every iteration permanently adds the best missing pair, along with
most of the others. Iteration stops when no blocking pair remains.
"""

import logging
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from flockroll.functions.geo import (
    EARTH_RADIUS_M,
    chord_to_arc_m,
    haversine_m,
    millimetres,
)
from flockroll.functions.values import ColumnOrName, column
from flockroll.operators.box_tree import (
    AXES,
    TOLERANCE_M,
    BoxTree,
    with_curve_index,
    with_cartesian_position,
)
from flockroll.operators.sizes import max_group_rows
from flockroll.operators.skew import first_per_key, number_rows, skew_join, top_per_key
from flockroll.schemas import to_ddl
from flockroll.session import task_count
from flockroll.sources.scratch import run_concurrently, stage, stage_and_measure

logger = logging.getLogger(__name__)

HELPERS_PER_TILE = 200
TILES_PER_TASK = 4
PAIRS_PER_STEP = 1 << 10
# Exceeds the floating-point difference between two ways of computing the same distance.
DISTANCE_TOLERANCE_M = 1e-6

COORDINATES = ("latitude", "longitude")
PAIR_SCHEMA = {
    "need_no": "bigint",
    "to_place": "bigint",
    "to_id": "string",
    "to_lat": "double",
    "to_lon": "double",
}
# Columns describing a household's current helper; all null if it is unmatched.
MATCH_COLUMNS = ("place", "helper_id", "distance_m")


def _match_block(radius_m: float, needs: pa.Table, helpers: pa.Table) -> pa.Table:
    """Greedily match one block of households and helpers in pair rank order."""
    needs, helpers = needs.sort_by("household_id"), helpers.sort_by("helper_id")
    lat_a, lon_a, lat_b, lon_b = (
        side[name].to_numpy() for side in (needs, helpers) for name in COORDINATES
    )
    sin_lat = np.sin(np.radians(lat_b - lat_a[:, None]) / 2)
    sin_lon = np.sin(np.radians(lon_b - lon_a[:, None]) / 2)
    half_chords = np.sqrt(
        sin_lat * sin_lat
        + np.outer(np.cos(np.radians(lat_a)), np.cos(np.radians(lat_b)))
        * sin_lon
        * sin_lon
    )
    distances = 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(half_chords, 1))
    home_indices = (
        pc.index_in(helpers["home_id"], needs["household_id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    pairs = np.flatnonzero(
        (distances <= radius_m) & (home_indices != np.arange(len(needs))[:, None])
    )
    pairs = pairs[
        np.argsort(np.floor(distances.ravel()[pairs] * 1000 + 0.5), kind="stable")
    ]

    matches = np.full(len(needs), -1)
    spare_capacity = helpers["capacity"].to_numpy().copy()
    for offset in range(0, len(pairs), PAIRS_PER_STEP):
        need_indices, helper_indices = np.divmod(
            pairs[offset : offset + PAIRS_PER_STEP], len(helpers)
        )
        is_available = (matches[need_indices] < 0) & (
            spare_capacity[helper_indices] > 0
        )
        for need, helper in zip(
            need_indices[is_available].tolist(), helper_indices[is_available].tolist()
        ):
            if matches[need] < 0 < spare_capacity[helper]:
                matches[need], spare_capacity[helper] = (
                    helper,
                    spare_capacity[helper] - 1,
                )
    matched_indices = np.flatnonzero(matches >= 0)
    matched_helpers = helpers.select(
        ["place", "helper_id", "latitude", "longitude"]
    ).take(matches[matched_indices])
    return pa.table(
        [needs["need_no"].take(matched_indices), *matched_helpers.columns],
        list(PAIR_SCHEMA),
    )


def _match_by_block(
    needs: DataFrame,
    candidates: DataFrame,
    helpers: DataFrame,
    block_keys: Sequence[str],
    radius_m: float,
) -> DataFrame:
    """Match each block's ``candidates`` to its helpers in one task, and add the result to ``needs`` as ``taken``."""
    num_tasks = task_count(needs.sparkSession)
    need_groups, helper_groups = (
        side.repartition(num_tasks, *block_keys).groupBy(*block_keys)
        for side in (candidates, helpers)
    )
    pairs = need_groups.cogroup(helper_groups).applyInArrow(
        lambda left, right: _match_block(radius_m, left, right), to_ddl(PAIR_SCHEMA)
    )
    distance = when(
        isnotnull("to_id"), haversine_m("latitude", "longitude", "to_lat", "to_lon")
    )
    match_struct = struct(
        *(
            column(value).alias(name)
            for name, value in zip(MATCH_COLUMNS, ("to_place", "to_id", distance))
        )
    )
    return needs.join(pairs, "need_no", "left").select(
        *needs.columns, match_struct.alias("taken")
    )


def _rank(distance: Column, partner: ColumnOrName) -> Column:
    """Build the sort key that ranks the pairs of one household or helper. Being unmatched sorts last."""
    distance_mm = coalesce(millimetres(distance), lit(2**62))
    return struct(
        distance_mm.alias("millimetres"),
        coalesce(column(partner), lit("")).alias("partner"),
    )


def _find_candidate_helpers(
    needs: DataFrame, helpers: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the candidate helpers, each with the rank that a new pair must improve on as ``to_beat``."""
    loads = needs.filter("place IS NOT NULL").groupBy(*scope, "place")
    loads = loads.agg(
        count("*").alias("load"),
        F.max(_rank(col("distance_m"), "household_id")).alias("worst"),
    )
    is_full = expr("(load = capacity) IS TRUE")
    rank_threshold = when(is_full, col("worst")).otherwise(
        _rank(lit(None).cast("double"), lit(""))
    )
    helpers = helpers.join(loads, [*scope, "place"], "left").withColumn(
        "to_beat", rank_threshold
    )
    # Two available helpers per location suffice: a household picks the first, or the second if the first is its member.
    location_keys = ["latitude", "longitude", *scope]
    one_per_home = first_per_key(
        helpers.filter(~is_full), ["home_id", *location_keys], ["helper_id"]
    )
    top_available = top_per_key(one_per_home, location_keys, ["helper_id"], 2)
    return helpers.filter(is_full).unionByName(top_available.drop("seq"))


def _find_best_blocking_pairs(
    needs: DataFrame,
    candidate_helpers: DataFrame,
    scope: Sequence[str],
    last: int,
    radius_m: float,
) -> DataFrame:
    """Return ``wished_place`` and ``wished_m`` of the best blocking pair for each ``need_no`` that has one."""
    tree = BoxTree(
        stage(candidate_helpers), scope, last, to_beat=F.max, helper_id=F.min
    )
    current_rank = _rank(col("distance_m"), "helper_id")
    search_radius = coalesce("distance_m", lit(radius_m))
    origin_cols = ["need_no", "household_id", "latitude", "longitude", *AXES]
    origins = with_cartesian_position(needs).select(
        *scope, *origin_cols, current_rank.alias("held"), search_radius.alias("reach")
    )

    def is_blocking(distance: Column) -> Column:
        helper_accepts = _rank(distance, "origin.household_id") < col("to_beat")
        return helper_accepts & (_rank(distance, "helper_id") < col("origin.held"))

    # A box at zero distance may contain only the household's own members.
    always_accepts = _rank(
        chord_to_arc_m("far") + DISTANCE_TOLERANCE_M, "origin.household_id"
    ) < col("to_beat")
    guarantees_match = always_accepts & (col("near") > TOLERANCE_M)
    neighbours = tree.search(
        origins,
        "need_no",
        guarantees_match,
        may_help=is_blocking(chord_to_arc_m("near") - DISTANCE_TOLERANCE_M),
    )
    distance = haversine_m(
        "origin.latitude", "origin.longitude", "latitude", "longitude"
    )
    pairs = neighbours.withColumn("wished_m", distance).filter(
        is_blocking(col("wished_m")) & (col("wished_m") <= radius_m)
    )
    pairs = pairs.filter("home_id != origin.household_id")
    best_pairs = first_per_key(
        pairs, ["origin_key"], [millimetres("wished_m"), "helper_id"]
    )
    return best_pairs.selectExpr(
        "origin_key AS need_no", "place AS wished_place", "wished_m"
    )


def _rematch_tiles(
    proposals: DataFrame,
    helpers: DataFrame,
    scope: Sequence[str],
    capacity: int,
    radius_m: float,
) -> DataFrame:
    """Rematch every tile that a household leaves or proposes to, and return the updated needs."""
    to_tile_sql = f"div {HELPERS_PER_TILE}"
    affected_tiles_sql = f"explode(array_compact(array(place {to_tile_sql}, wished_place {to_tile_sql}))) AS tile"
    tiles = (
        proposals.filter("wished_place IS NOT NULL")
        .selectExpr(*scope, affected_tiles_sql)
        .distinct()
    )
    block_sql = f"(seq - 1) div {TILES_PER_TASK} AS block"
    blocks = stage(
        number_rows(tiles, scope, ["tile"]).selectExpr(*scope, "tile", block_sql)
    )
    keys = ["tile", *scope]
    proposals = skew_join(
        proposals.selectExpr(
            "*", f"coalesce(wished_place, place) {to_tile_sql} AS tile"
        ),
        blocks,
        keys,
        "left",
    )
    # Cap candidates at the tile's maximum capacity. The rest retry next iteration if still in a blocking pair.
    order_by = [millimetres(coalesce("wished_m", "distance_m")), "household_id"]
    candidates = top_per_key(
        proposals.filter("block IS NOT NULL"),
        keys,
        order_by,
        HELPERS_PER_TILE * capacity,
    )
    tile_helpers = stage(
        helpers.selectExpr("*", f"place {to_tile_sql} AS tile").join(blocks, keys)
    )
    matched = _match_by_block(
        proposals, candidates, tile_helpers, ["block", *scope], radius_m
    )
    return matched.withColumns(
        {
            name: expr(f"IF(block IS NULL, {name}, taken.{name})")
            for name in MATCH_COLUMNS
        }
    )


def _match_until_stable(
    needs: DataFrame,
    helpers: DataFrame,
    scope: Sequence[str],
    radius_m: float,
    last: int,
    capacity: int,
) -> DataFrame:
    """Match until no blocking pair remains. ``last`` and ``capacity`` bound the helpers' ``place`` and capacity."""
    needs = needs.selectExpr(
        "*",
        "bigint(NULL) AS place",
        "string(NULL) AS helper_id",
        "double(NULL) AS distance_m",
    )
    seen_states = set()
    while True:
        blocking_pairs = _find_best_blocking_pairs(
            needs, _find_candidate_helpers(needs, helpers, scope), scope, last, radius_m
        )
        proposals, metrics = stage_and_measure(
            needs.join(blocking_pairs, "need_no", "left"),
            blocked=count("wished_place"),
            state=bit_xor(xxhash64("need_no", "place")),
        )
        logger.info("%(blocked)d households are in a blocking pair", metrics)
        # A state repeats only if NumPy and the JVM round a distance to different millimetres.
        if not metrics["blocked"] or metrics["state"] in seen_states:
            return needs
        seen_states.add(metrics["state"])
        needs = stage(
            _rematch_tiles(proposals, helpers, scope, capacity, radius_m).select(
                *needs.columns
            )
        )


def match_nearest(
    needs: DataFrame, helpers: DataFrame, scope: Sequence[str], radius_m: float
) -> DataFrame:
    """Add the matched ``helper_id`` and its ``distance_m`` to each need; both are null if it is unmatched.

    Needs require a ``household_id``; helpers require a ``helper_id``, a ``home_id`` and a positive ``capacity``. Both
    require coordinates. A pair must share a ``scope``, be at most ``radius_m`` apart, and span different households.
    Pairs are ranked by distance in whole millimetres, then by ``household_id``, then by ``helper_id``.
    """
    spark = needs.sparkSession
    output_cols = [*needs.columns, "helper_id", "distance_m"]
    bound_aggs = {"last": F.max("place"), "capacity": F.max("capacity")}
    needs, (helpers, bounds) = run_concurrently(
        spark,
        partial(stage, needs.withColumn("need_no", monotonically_increasing_id())),
        partial(
            stage_and_measure,
            with_curve_index(helpers, scope, "helper_id"),
            **bound_aggs,
        ),
    )
    need_counts, helper_counts = (
        side.groupBy(*scope).agg(count("*").alias(name))
        for name, side in (("a", needs), ("b", helpers))
    )
    oversized = need_counts.join(helper_counts, scope).filter(
        f"double(a) * b > {max_group_rows(spark)}"
    )
    large_groups, metrics = stage_and_measure(oversized, large=count("*"))

    small_needs, small_helpers = (
        skew_join(side, large_groups, scope, "left_anti") for side in (needs, helpers)
    )
    matched = (
        _match_by_block(small_needs, small_needs, small_helpers, scope, radius_m)
        .select("*", "taken.*")
        .select(*output_cols)
    )
    if not metrics["large"]:
        return matched
    large_needs, large_helpers = (
        stage(skew_join(side, large_groups, scope, "left_semi"))
        for side in (needs, helpers)
    )
    return matched.union(
        _match_until_stable(
            large_needs, large_helpers, scope, radius_m, **bounds
        ).select(*output_cols)
    )
