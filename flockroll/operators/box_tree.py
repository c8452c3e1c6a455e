"""Nearest-neighbour search without a fixed radius, using branch and bound on a bounding box tree.

Points are indexed along a Z-order curve over a 3D grid, which avoids special cases at the poles and the date line.
Sixteen consecutive points form a cell, sixteen cells form a parent cell, and so on, each with its bounding box.
Cells are therefore small where points are dense, and the tree is balanced for any distribution of points.

All searches descend the tree together, with one equi-join per level. A search prunes any box whose minimum distance
exceeds the maximum distance of a box guaranteed to satisfy it, so it visits only a few boxes per level.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, shiftright, sqrt, when

from flockroll.functions.geo import to_cartesian
from flockroll.operators.skew import number_rows, skew_join
from flockroll.sources.scratch import stage

AXES = ("x", "y", "z")
BITS_PER_LEVEL = 4

# Distances are ranked in whole millimetres, so a point this far beyond a bound may still tie with it.
TOLERANCE_M = 0.002


def with_cartesian_position(df: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``z`` in metres. Euclidean distance gives the same ranking as great-circle distance."""
    return df.withColumns(dict(zip(AXES, to_cartesian("latitude", "longitude"))))


def with_curve_index(
    points: DataFrame, scope: Sequence[str], *tiebreakers: str
) -> DataFrame:
    """Add each point's Cartesian position and ``place``, its zero-based Z-order index within its scope."""

    def interleave_bits(shift: int) -> Column:
        # Each axis has 42 bits, taken 21 at a time. Parsing the binary digits as octal spaces them three bits apart.
        axis_exprs = (
            f"shiftright(bigint(({axis} + {2**23}) * {2**18}), {shift}) & {2**21 - 1}"
            for axis in AXES
        )
        return F.expr(
            " | ".join(
                f"shiftleft(bigint(conv(bin({expr}), 8, 10)), {i})"
                for i, expr in enumerate(axis_exprs)
            )
        )

    sort_keys = [
        interleave_bits(21),
        interleave_bits(0),
        "latitude",
        "longitude",
        *tiebreakers,
    ]
    numbered = number_rows(
        with_cartesian_position(points), scope, sort_keys, "place", dtype="bigint"
    )
    return numbered.withColumn("place", col("place") - 1)


def _euclidean_norm(component_template: str) -> Column:
    return sqrt(
        F.expr(
            " + ".join(
                f"pow({component_template.format(axis=axis)}, 2)" for axis in AXES
            )
        )
    )


class BoxTree:
    """A bounding box tree per scope over staged ``points``, indexed by ``with_curve_index`` up to ``max_index``.

    Each keyword argument maps a column of ``points`` to the aggregate function that computes its value for a cell.
    """

    def __init__(
        self,
        points: DataFrame,
        scope: Sequence[str],
        max_index: int,
        **aggregates: Callable[[str], Column],
    ):
        self._scope = list(scope)
        top_level = max(max_index.bit_length() - 1, 0) // BITS_PER_LEVEL
        bounds = {
            f"{bound}_{axis}": (bound, axis)
            for bound in ("min", "max")
            for axis in AXES
        }
        self._levels = [
            points.selectExpr(
                "*", *(f"{axis} AS {name}" for name, (_, axis) in bounds.items())
            )
        ]
        if top_level:
            bbox_aggs = (
                F.expr(f"{bound}({axis}) AS {name}")
                for name, (bound, axis) in bounds.items()
            )
            cells = stage(
                points.selectExpr("*", f"explode(sequence(1, {top_level})) AS level")
                .groupBy(
                    *scope,
                    "level",
                    F.expr(f"shiftright(place, level * {BITS_PER_LEVEL}) AS place"),
                )
                .agg(
                    *bbox_aggs,
                    *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items()),
                ),
                partition_by="level",
            )
            self._levels += [
                cells.filter(col("level") == level) for level in range(1, top_level + 1)
            ]

    def search(
        self,
        origins: DataFrame,
        key: str,
        suffices: Column,
        may_help: Column | None = None,
    ) -> DataFrame:
        """Return (``origin`` struct, point) candidate pairs, a superset of each origin's required nearest neighbours.

        Origins have a unique ``key``, a position, and a maximum search radius ``reach`` in metres. Both predicates
        can reference the ``origin``, a cell's aggregates, and the lower and upper bounds on the distance to its
        points (``near`` and ``far``). ``suffices`` is true if the cell is guaranteed to contain enough matches for
        the origin. Cells that fail ``may_help`` are pruned.
        """
        distance_bounds = {
            "near": _euclidean_norm(
                "greatest(min_{axis} - origin.{axis}, origin.{axis} - max_{axis}, 0D)"
            ),
            "far": _euclidean_norm(
                "greatest(origin.{axis} - min_{axis}, max_{axis} - origin.{axis})"
            ),
        }
        within_radius = col("near") <= col("reach") + TOLERANCE_M
        is_candidate = within_radius if may_help is None else within_radius & may_help
        upper_bound = F.min(when(suffices, col("far"))).over(
            Window.partitionBy("origin_key")
        )
        # With a literal join key, Spark would plan the first join as a nested loop join.
        root_exprs = (
            f"{key} AS origin_key",
            "struct(*) AS origin",
            "reach",
            "explode(array(0L)) AS parent",
        )
        frontier = origins.selectExpr(*self._scope, *root_exprs)

        def expand_frontier(cells: DataFrame) -> DataFrame:
            children = cells.withColumn("parent", shiftright("place", BITS_PER_LEVEL))
            return (
                skew_join(frontier, children, ["parent", *self._scope])
                .withColumns(distance_bounds)
                .filter(is_candidate)
            )

        for cells in self._levels[:0:-1]:
            pruned = (
                expand_frontier(cells)
                .withColumn("reach", least("reach", upper_bound))
                .filter(within_radius)
            )
            frontier = pruned.withColumn("parent", col("place")).select(
                *frontier.columns
            )
        return expand_frontier(self._levels[0])
