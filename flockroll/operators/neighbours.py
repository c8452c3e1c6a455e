"""K-nearest-neighbour search over map pins, with no distance limit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from flockroll.functions.geo import haversine_m, has_valid_coordinates, millimetres
from flockroll.functions.values import collect_sorted_list
from flockroll.operators.box_tree import AXES, BITS_PER_LEVEL, BoxTree, with_curve_index
from flockroll.operators.skew import skew_join, top_per_key
from flockroll.sources.scratch import stage_and_measure

LOCATION_KEY = ["latitude", "longitude"]


def _initial_search_radius(k: int) -> Column:
    """Return an upper bound on the distance to the k-th nearest neighbour, based on locations in the same cell."""
    cell_points = collect_list(struct(*AXES)).over(
        Window.partitionBy(shiftright("place", BITS_PER_LEVEL))
    )
    distances = transform(
        cell_points,
        lambda point: sqrt(sum((point[axis] - col(axis)) ** 2 for axis in AXES)),
    )
    return when(col("pins") > k, 0.0).otherwise(
        coalesce(get(sort_array(distances), k), lit(float("inf")))
    )


def find_nearest_neighbours(pins: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest neighbours of each pin with valid coordinates.

    Returns ``pin`` and ``neighbour`` as structs of their input rows, the 1-based rank ``seq`` and ``distance_m``.
    Neighbours are ranked by distance in whole millimetres, then by ``pin_id``. Pins with the same coordinates share
    one search and contribute only their first k + 1 pins as candidates, so duplicate locations add no search cost.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Normalize longitude at the poles, where all longitudes are the same point.
    longitude = "IF(abs(latitude) = 90, 0D, longitude) AS longitude"
    valid_pins = pins.filter(has_valid_coordinates()).selectExpr(
        "struct(*) AS pin", "latitude", longitude
    )
    top_pins = top_per_key(valid_pins, LOCATION_KEY, ["pin.pin_id"], k + 1)
    locations = top_pins.groupBy(*LOCATION_KEY).agg(
        collect_list("pin").alias("shown"), count("*").alias("pins")
    )
    locations, metrics = stage_and_measure(
        with_curve_index(locations, []), last=expr("coalesce(max(place), 0)")
    )

    origins = locations.select(
        "place", *LOCATION_KEY, *AXES, _initial_search_radius(k).alias("reach")
    )
    search_results = BoxTree(locations, [], metrics["last"], pins=F.sum).search(
        origins, "place", suffices=col("pins") > k
    )
    candidates = search_results.selectExpr(
        "origin.latitude", "origin.longitude", "explode(shown) AS other"
    )
    order = [
        millimetres(haversine_m(*LOCATION_KEY, "other.latitude", "other.longitude")),
        "other.pin_id",
    ]
    ranked = top_per_key(candidates, LOCATION_KEY, order, k + 1)
    nearest = ranked.groupBy(*LOCATION_KEY).agg(
        collect_sorted_list("other", "seq").alias("others")
    )

    neighbours_expr = f"posexplode(slice(filter(others, other -> other.pin_id != pin.pin_id), 1, {k})) AS (index, neighbour)"
    distance = haversine_m(
        "pin.latitude", "pin.longitude", "neighbour.latitude", "neighbour.longitude"
    )
    pairs = skew_join(valid_pins, nearest, LOCATION_KEY).selectExpr(
        "pin", neighbours_expr
    )
    return pairs.select(
        "pin",
        (col("index") + 1).alias("seq"),
        "neighbour",
        distance.alias("distance_m"),
    )
