"""Map pin construction, view bounds, grid clustering and spatial joins."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    struct,
    when,
)

from flockroll.functions.dates import days_since, recency_band, visit_label
from flockroll.functions.geo import (
    haversine_m,
    has_valid_coordinates,
    pixel_x,
    pixel_y,
    to_cartesian,
)
from flockroll.functions.people import household_display_status
from flockroll.operators.matching import roster_members
from flockroll.operators.outreach import with_last_visit
from flockroll.operators.sizes import is_small
from flockroll.operators.skew import spread_join
from flockroll.vocabulary import ADDRESS_FIELDS

MAX_ZOOM = 19

# Markers closer than this on the screen are drawn as one cluster.
CLUSTER_PIXELS = 40

# Status filter for each map view. An empty filter keeps every pin.
MAP_VIEWS = {
    "all": (),
    "unknown": ("Unknown",),
    "outreach": ("Less Active", "Not Active", "Friend"),
}

BOUNDS_AGGREGATIONS = {
    "south": "min(latitude)",
    "north": "max(latitude)",
    "west": "min(longitude)",
    "east": "max(longitude)",
}


def _build_pins(
    df: DataFrame, pin_id_expr: str, name_col: str, status: Column, is_friend: bool
) -> DataFrame:
    return df.filter("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        expr(pin_id_expr).alias("pin_id"),
        "unit_id",
        col(name_col).alias("name"),
        *ADDRESS_FIELDS,
        status.alias("status"),
        lit(is_friend).alias("is_friend"),
        "latitude",
        "longitude",
        "id",
    )


def build_household_pins(households: DataFrame) -> DataFrame:
    """Build a pin for each household that has coordinates."""
    return _build_pins(
        households, "id", "household_name", household_display_status(), False
    )


def build_friend_pins(members: DataFrame) -> DataFrame:
    """Build a pin for each Friend who has coordinates."""
    return _build_pins(
        roster_members(members, friends=True),
        "'friend-' || id",
        "full_name",
        lit("Friend"),
        True,
    )


def build_all_pins(households: DataFrame, members: DataFrame) -> DataFrame:
    """Return the union of household and Friend pins."""
    return build_household_pins(households).unionByName(build_friend_pins(members))


def map_pins(
    households: DataFrame, members: DataFrame, visits: DataFrame, as_of: date
) -> DataFrame:
    """Return all pins with their visit recency. Visits are recorded per household, so Friends have none."""
    household_pins = with_last_visit(build_household_pins(households), visits)
    return (
        household_pins.unionByName(build_friend_pins(members), allowMissingColumns=True)
        .drop("id")
        .withColumns(
            {
                "days_since": days_since("last_visit_date", as_of),
                "band": recency_band("last_visit_date", as_of),
                "visit_label": visit_label("last_visit_date"),
                "drawable": has_valid_coordinates(),
            }
        )
    )


def status_filter(statuses: Sequence[str]) -> Column:
    """Return a predicate matching pins with any of ``statuses``, or all pins if it is empty."""
    return col("status").isin(*statuses) if statuses else lit(True)


def compute_view_bounds(
    pins: DataFrame, views: Mapping[str, Sequence[str]] = MAP_VIEWS
) -> DataFrame:
    """Compute pin counts and the bounding box of drawable pins for each unit and view."""
    matching_views = array(
        *(when(status_filter(statuses), name) for name, statuses in views.items())
    )
    return (
        pins.select(
            "*",
            has_valid_coordinates().alias("drawable"),
            explode(matching_views).alias("view_name"),
        )
        .filter("view_name IS NOT NULL")
        .groupBy("unit_id", "view_name")
        .agg(
            count("*").alias("pin_count"),
            count_if("drawable").alias("drawn_count"),
            *(
                expr(f"{agg_expr} FILTER (WHERE drawable) AS {bound}")
                for bound, agg_expr in BOUNDS_AGGREGATIONS.items()
            ),
        )
    )


def project_pins(pins: DataFrame, zoom: int = 0) -> DataFrame:
    """Filter to drawable pins and add their pixel coordinates ``x`` and ``y``."""
    return pins.filter(has_valid_coordinates()).withColumns(
        {"x": pixel_x("longitude", zoom), "y": pixel_y("latitude", zoom)}
    )


def cluster_by_grid(
    pins: DataFrame, max_zoom: int = MAX_ZOOM, cell_pixels: int = CLUSTER_PIXELS
) -> DataFrame:
    """Aggregate each unit's pins into square screen cells at every zoom level."""
    cell_cols = (
        expr(f"floor({axis} * shiftleft(1L, zoom) / {cell_pixels}) AS cell_{axis}")
        for axis in "xy"
    )
    return (
        project_pins(pins)
        .selectExpr("*", f"explode(sequence(0, {int(max_zoom)})) AS zoom")
        .groupBy("unit_id", "zoom", *cell_cols)
        .agg(
            count("*").alias("pin_count"),
            avg("latitude").alias("latitude"),
            avg("longitude").alias("longitude"),
            *(
                expr(f"{agg_expr} AS {bound}")
                for bound, agg_expr in BOUNDS_AGGREGATIONS.items()
            ),
        )
    )


def join_within_distance(
    origins: DataFrame, points: DataFrame, radius_m: float
) -> DataFrame:
    """Return all pairs within ``radius_m`` metres as ``origin`` and ``point`` row structs, with ``distance_m``.

    Space is bucketed into cubes as wide as the search diameter, so each search overlaps at most eight and an
    equi-join on the cube finds every pair. Cubes, unlike latitude bands, need no special cases.
    """
    padded_radius = radius_m * 1.001 + 0.001
    position = to_cartesian("latitude", "longitude")
    cube_keys = [f"cube_{axis}" for axis in "xyz"]
    bucketed_points = points.select(
        struct("*").alias("point"),
        *(
            floor(axis / (2 * padded_radius)).alias(key)
            for key, axis in zip(cube_keys, position)
        ),
    )
    offsets_expr = f"inline(array({', '.join(map(str, product((0, 1), repeat=3)))})) AS ({', '.join(cube_keys)})"
    bucketed_origins = origins.selectExpr("*", offsets_expr).select(
        struct(*origins.columns).alias("origin"),
        *(
            (floor((axis - padded_radius) / (2 * padded_radius)) + col(key)).alias(key)
            for key, axis in zip(cube_keys, position)
        ),
    )
    distance = haversine_m(
        "origin.latitude", "origin.longitude", "point.latitude", "point.longitude"
    )
    return (
        spread_join(
            bucketed_points,
            bucketed_origins,
            cube_keys,
            is_small(origins) and is_small(points),
        )
        .select("origin", "point", distance.alias("distance_m"))
        .filter(col("distance_m") <= radius_m)
    )
