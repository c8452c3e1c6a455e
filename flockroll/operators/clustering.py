"""Greedy distance-based clustering of map pins, in drawing order.

Pins are processed in order. A pin becomes an *anchor* unless an earlier anchor in its unit lies within
the radius, in which case it is assigned to the nearest such anchor. The algorithm is sequential, so it
runs as a short Python loop over groups whose size is bounded in Spark:

* A unit verified to fit in one task is processed as a single group.
* A larger unit is partitioned into overlapping tiles. Each tile resolves the pins it can decide locally,
  and unresolved pins go through further passes until they fit in one group. The result is the same.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import product
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from flockroll.operators.pins import CLUSTER_PIXELS, MAX_ZOOM, project_pins
from flockroll.operators.sizes import is_small, max_group_rows
from flockroll.operators.skew import skew_join, top_per_key
from flockroll.operators.tables import union_all
from flockroll.session import task_count
from flockroll.sources.scratch import stage, stage_and_measure

STREET_ZOOM = 14

# Drawing order: households before Friends, then by name.
PIN_ORDER = ("is_friend", "name", "pin_id")
POINT_COLUMNS = ("unit_id", *PIN_ORDER, "x", "y")
TILE_KEY = ("unit_id", "tile_x", "tile_y")
SQUARED_DISTANCE = "(x - anchor_x) * (x - anchor_x) + (y - anchor_y) * (y - anchor_y)"

# Cells are small enough that all pins in a cell are within the radius of each other, so each has at most one anchor.
CELLS_PER_RADIUS = 1.5
CELL_SEARCH_RADIUS = 2

# A tile processes at most (TILE_CELLS + 2 * MARGIN_CELLS) ** 2 * PINS_PER_CELL pins per pass.
TILE_CELLS = 96
MARGIN_CELLS = 12
PINS_PER_CELL = 16

# Aggregations that roll up child summaries into their parent cluster.
CLUSTER_AGGREGATIONS = {
    "pin_count": F.sum,
    "latitude_sum": F.sum,
    "longitude_sum": F.sum,
    "south": F.min,
    "north": F.max,
    "west": F.min,
    "east": F.max,
}


class _AnchorGridIndex:
    """Spatial index of the anchors found so far, bucketed into grid squares one radius wide."""

    def __init__(self, radius: float):
        self._radius = radius
        self._squares = defaultdict(list)

    def add(self, pin_index: int, x: float, y: float) -> None:
        self._squares[floor(x / self._radius), floor(y / self._radius)].append(
            (pin_index, x, y)
        )

    def nearest(self, x: float, y: float) -> int | None:
        """Return the index of the nearest anchor within the radius, or None. Ties go to the lowest index."""
        column = floor(x / self._radius)
        row = floor(y / self._radius)
        candidates = [
            ((x - ax) * (x - ax) + (y - ay) * (y - ay), pin_index)
            for i in (column - 1, column, column + 1)
            for j in (row - 1, row, row + 1)
            for pin_index, ax, ay in self._squares.get((i, j), ())
        ]
        squared_distance, pin_index = min(candidates, default=(0.0, None))
        return pin_index if squared_distance <= self._radius * self._radius else None


def _sort_pins(pins: pa.Table) -> pa.Table:
    return pins.sort_by([(name, "ascending") for name in PIN_ORDER]).combine_chunks()


def _has_neighbours(xs: np.ndarray, ys: np.ndarray, radius: float) -> np.ndarray:
    """Flag pins with another pin in the same or an adjacent grid square. Isolated pins are always anchors."""
    grid_keys = (np.floor(xs / radius).astype(np.int64) << 32) + np.floor(
        ys / radius
    ).astype(np.int64)
    sorted_keys = np.sort(grid_keys)
    shifted_keys = (grid_keys + (shift << 32) for shift in (-1, 0, 1))
    nearby_counts = sum(
        sorted_keys.searchsorted(keys + 1, "right") - sorted_keys.searchsorted(keys - 1)
        for keys in shifted_keys
    )
    return nearby_counts > 1


def _cluster_unit(radii: Sequence[float], unit: pa.Table) -> pa.Table:
    """Cluster a whole unit at each radius, using each level's anchors as the input to the next.

    Adds ``anchor_ids``, each pin's anchor per radius, and ``cluster_size`` at the last radius.
    """
    unit = _sort_pins(unit)
    xs = unit["x"].to_numpy()
    ys = unit["y"].to_numpy()
    labels = np.arange(len(xs))
    labels_by_level = []
    for radius in radii:
        anchors = _AnchorGridIndex(radius)
        parents = np.arange(len(xs))
        indices = np.flatnonzero(labels == parents)
        indices = indices[_has_neighbours(xs[indices], ys[indices], radius)]
        for pin_index, x, y in zip(
            indices.tolist(), xs[indices].tolist(), ys[indices].tolist()
        ):
            nearest = anchors.nearest(x, y)
            if nearest is None:
                anchors.add(pin_index, x, y)
            else:
                parents[pin_index] = nearest
        labels = parents[labels]
        labels_by_level.append(labels)
    anchor_ids = unit["pin_id"].chunk(0).take(np.column_stack(labels_by_level).ravel())
    offsets = pa.array(np.arange(len(xs) + 1) * len(radii), pa.int32())
    clustered = unit.append_column(
        "anchor_ids", pa.ListArray.from_arrays(offsets, anchor_ids)
    )
    return clustered.append_column(
        "cluster_size", pa.array(np.bincount(labels)[labels], pa.int64())
    )


def _cluster_units(points: DataFrame, radii: Sequence[float]) -> DataFrame:
    schema = (
        StructType(list(points.schema))
        .add("anchor_ids", ArrayType(StringType()))
        .add("cluster_size", LongType())
    )
    return points.groupBy("unit_id").applyInArrow(
        lambda unit: _cluster_unit(radii, unit), schema
    )


def _find_tile_anchors(radius: float, tile: pa.Table) -> pa.Table:
    """Return the tile's non-margin pins that are confirmed anchors (``is_anchor``) or leave their cell unresolved.

    A pin not covered by a confirmed anchor is unresolved if it may have neighbours beyond the margin, or if
    an earlier nearby pin is unresolved. A cell with no anchor is also unresolved if the per-cell limit
    excluded its later pins.
    """
    tile = _sort_pins(tile)
    columns = (
        tile[name].to_pylist()
        for name in ("x", "y", "cell_x", "cell_y", "is_own", "at_rim", "is_last_sent")
    )
    offsets = range(-CELL_SEARCH_RADIUS, CELL_SEARCH_RADIUS + 1)
    anchors = _AnchorGridIndex(radius)
    anchor_cells = set()
    unresolved_cells = set()
    anchor_flags = {}
    for pin_index, (
        x,
        y,
        cell_x,
        cell_y,
        in_tile_core,
        at_boundary,
        at_cell_limit,
    ) in enumerate(zip(*columns)):
        cell = cell_x, cell_y
        if cell in anchor_cells:
            continue
        is_uncovered = anchors.nearest(x, y) is None
        is_anchor = is_uncovered and not at_boundary and cell not in unresolved_cells
        if is_anchor:
            anchors.add(pin_index, x, y)
            anchor_cells.add(cell)
        elif is_uncovered or at_cell_limit:
            unresolved_cells.update(
                (cell_x + i, cell_y + j) for i in offsets for j in offsets
            )
        if in_tile_core and (is_uncovered or at_cell_limit):
            anchor_flags[pin_index] = is_anchor
    candidates = tile.select(list(POINT_COLUMNS)).take(
        pa.array(list(anchor_flags), pa.int64())
    )
    return candidates.append_column(
        "is_anchor", pa.array(list(anchor_flags.values()), pa.bool_())
    )


def _tiles(points: DataFrame, radius: float) -> DataFrame:
    """Replicate each cell's first ``PINS_PER_CELL`` pins to every tile whose core or margin contains them."""
    cell_size = radius / CELLS_PER_RADIUS
    with_cells = points.withColumns(
        {f"cell_{axis}": F.floor(col(axis) / cell_size) for axis in "xy"}
    )
    tiled = top_per_key(
        with_cells, ["unit_id", "cell_x", "cell_y"], PIN_ORDER, PINS_PER_CELL
    )
    for axis in "xy":
        first_tile, last_tile = (
            f"floor((cell_{axis} + {shift}) / {TILE_CELLS})"
            for shift in (-MARGIN_CELLS, MARGIN_CELLS)
        )
        tiled = tiled.selectExpr(
            "*", f"explode(sequence({first_tile}, {last_tile})) AS tile_{axis}"
        )

    def build_bounds_predicate(margin: int) -> str:
        bounds = f"BETWEEN {-margin} AND {TILE_CELLS - 1 + margin}"
        return " AND ".join(
            f"cell_{axis} - tile_{axis} * {TILE_CELLS} {bounds}" for axis in "xy"
        )

    return tiled.selectExpr(
        "*",
        f"{build_bounds_predicate(0)} AS is_own",
        f"NOT ({build_bounds_predicate(MARGIN_CELLS - CELL_SEARCH_RADIUS)}) AS at_rim",
        f"seq = {PINS_PER_CELL} AS is_last_sent",
    )


def _join_anchors(
    points: DataFrame, anchors: DataFrame, radius: float, how: str
) -> DataFrame:
    """Join pins to each anchor within the radius. Anchors are more than a radius apart, which bounds the fan-out."""
    offsets = ", ".join(map(str, product((-1, 0, 1), repeat=2)))
    replicated_anchors = anchors.selectExpr(
        *(f"{name} AS anchor_{name}" for name in POINT_COLUMNS),
        f"inline(array({offsets})) AS (shift_x, shift_y)",
    )
    width = f"{radius!r}D"
    grid_condition = " AND ".join(
        f"floor({axis} / {width}) = floor(anchor_{axis} / {width}) + shift_{axis}"
        for axis in "xy"
    )
    join_condition = f"unit_id = anchor_unit_id AND {grid_condition} AND {SQUARED_DISTANCE} <= {width} * {width}"
    return points.join(replicated_anchors, expr(join_condition), how)


def _assign_anchors_by_tile(points: DataFrame, radius: float) -> DataFrame:
    """Add ``anchor_id`` to each pin, using tiles to handle units of any size."""
    base_points = points.select(*POINT_COLUMNS)
    schema = StructType(list(base_points.schema)).add("is_anchor", BooleanType())
    unresolved, anchor_dfs = base_points, []
    while True:
        tiles = (
            _tiles(unresolved, radius)
            .repartition(task_count(points.sparkSession), *TILE_KEY)
            .groupBy(*TILE_KEY)
        )
        tile_results = tiles.applyInArrow(
            lambda tile: _find_tile_anchors(radius, tile), schema
        )
        candidates, counts = stage_and_measure(
            tile_results, doubts=count_if(~col("is_anchor"))
        )
        anchor_dfs.append(candidates.filter("is_anchor").select(*POINT_COLUMNS))
        if not counts["doubts"]:
            break
        uncovered = stage(
            _join_anchors(unresolved, anchor_dfs[-1], radius, "left_anti").select(
                *base_points.columns
            )
        )
        small_unit_pins, unresolved = _split_by_unit_size(uncovered)
        anchor_dfs.append(
            stage(
                _cluster_units(small_unit_pins, [radius])
                .filter("anchor_ids[0] = pin_id")
                .select(*POINT_COLUMNS)
            )
        )
        if unresolved is None:
            break
    anchor_order = ", ".join(f"anchor_{name}" for name in PIN_ORDER)
    nearest_anchors = (
        _join_anchors(base_points, union_all(anchor_dfs), radius, "inner")
        .filter(f"struct({anchor_order}) <= struct({', '.join(PIN_ORDER)})")
        .groupBy("pin_id")
        .agg(
            expr(
                f"min(struct({SQUARED_DISTANCE}, {anchor_order})).anchor_pin_id AS anchor_id"
            )
        )
    )
    return stage(points.join(nearest_anchors, "pin_id"))


def _split_by_unit_size(points: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the pins of units that fit in one task, and the pins of larger units (None if there are none)."""
    if is_small(points):
        return points, None
    large_units = stage(
        points.groupBy("unit_id")
        .count()
        .filter(col("count") > max_group_rows(points.sparkSession))
    )
    if large_units.isEmpty():
        return points, None
    small_unit_pins, large_unit_pins = (
        skew_join(points, large_units, ["unit_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return small_unit_pins, stage(large_unit_pins)


def cluster_by_radius(
    pins: DataFrame, zoom: int = STREET_ZOOM, radius_px: float = CLUSTER_PIXELS
) -> DataFrame:
    """Return each drawable pin with its ``anchor_id`` and ``cluster_size`` at the given zoom level."""
    small_unit_pins, large_unit_pins = _split_by_unit_size(
        project_pins(pins, zoom).select(*POINT_COLUMNS)
    )
    result = _cluster_units(small_unit_pins, [radius_px]).selectExpr(
        "pin_id", "unit_id", "anchor_ids[0] AS anchor_id", "cluster_size"
    )
    if large_unit_pins is None:
        return result
    assigned = _assign_anchors_by_tile(large_unit_pins, radius_px)
    cluster_sizes = assigned.groupBy("anchor_id").agg(count("*").alias("cluster_size"))
    return result.unionByName(
        skew_join(assigned, cluster_sizes, ["anchor_id"]).select(*result.columns)
    )


def _explode_to_ancestors(
    nodes: DataFrame, zoom: int, ancestors_expr: str
) -> DataFrame:
    """Explode each node at ``zoom + 1`` into rows for itself and its ancestors; the last appears only as a parent."""
    with_ancestors = nodes.selectExpr("*", f"{ancestors_expr} AS ancestors")
    return with_ancestors.selectExpr(
        "*", "posexplode(ancestors) AS (step, parent_anchor_id)"
    ).selectExpr(
        "unit_id",
        f"{zoom + 1} - step AS zoom",
        "coalesce(get(ancestors, step - 1), pin_id) AS anchor_id",
        "parent_anchor_id",
        *CLUSTER_AGGREGATIONS,
    )


def build_cluster_tree(
    pins: DataFrame, max_zoom: int = MAX_ZOOM, radius_px: float = CLUSTER_PIXELS
) -> DataFrame:
    """Build each unit's cluster hierarchy from zoom 0 to ``max_zoom``, with parent, count, centroid and bounds.

    Pins are clustered at the highest zoom level, their anchors at the next lower level, and so on, so each
    cluster is fully contained in its parent. A large unit is reduced by tiled clustering, one level at a
    time, until its anchors fit in one task. A cluster is identified by its zoom level and anchor pin.
    """
    nodes = project_pins(pins).selectExpr(
        "unit_id",
        *PIN_ORDER,
        "x",
        "y",
        "1L AS pin_count",
        *(f"latitude AS {name}" for name in ("latitude_sum", "south", "north")),
        *(f"longitude AS {name}" for name in ("longitude_sum", "west", "east")),
    )
    agg_exprs = [
        agg_func(name).alias(name) for name, agg_func in CLUSTER_AGGREGATIONS.items()
    ]
    level_dfs = []
    for zoom in range(max_zoom, -1, -1):
        small_unit_nodes, large_unit_nodes = _split_by_unit_size(nodes)
        clustered = _cluster_units(
            small_unit_nodes, [radius_px / 2**level for level in range(zoom, -1, -1)]
        )
        level_dfs.append(
            _explode_to_ancestors(clustered, zoom, "concat(anchor_ids, array(NULL))")
        )
        if large_unit_nodes is None:
            break
        assigned = _assign_anchors_by_tile(large_unit_nodes, radius_px / 2**zoom)
        level_dfs.append(
            _explode_to_ancestors(
                assigned, zoom, "array(anchor_id)" if zoom else "array(anchor_id, NULL)"
            )
        )
        cluster_summaries = assigned.groupBy(col("anchor_id").alias("pin_id")).agg(
            *agg_exprs
        )
        nodes = stage(
            assigned.drop("anchor_id", *CLUSTER_AGGREGATIONS).join(
                cluster_summaries, "pin_id"
            )
        )
    return (
        union_all(level_dfs)
        .filter(col("zoom") <= max_zoom)
        .groupBy("unit_id", "zoom", "anchor_id", "parent_anchor_id")
        .agg(*agg_exprs)
        .selectExpr(
            "unit_id",
            "zoom",
            "zoom || '/' || anchor_id AS cluster_id",
            "(zoom - 1) || '/' || parent_anchor_id AS parent_id",
            "anchor_id",
            "pin_count",
            "least(greatest(latitude_sum / pin_count, south), north) AS latitude",
            "least(greatest(longitude_sum / pin_count, west), east) AS longitude",
            "south",
            "north",
            "west",
            "east",
        )
    )
