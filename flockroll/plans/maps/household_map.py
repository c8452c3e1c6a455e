"""Jobs for the household map."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flockroll.functions.geo import has_valid_coordinates
from flockroll.operators.clustering import (
    STREET_ZOOM,
    build_cluster_tree,
    cluster_by_radius,
)
from flockroll.operators.geocoding import (
    fill_coordinates,
    find_stale_pins,
    geocode_missing,
)
from flockroll.operators.neighbours import find_nearest_neighbours
from flockroll.operators.pins import (
    build_all_pins,
    compute_view_bounds,
    build_friend_pins,
    cluster_by_grid,
    build_household_pins,
    map_pins,
    join_within_distance,
)
from flockroll.operators.tables import update_rows
from flockroll.sources.warehouse import Warehouse, cluster_by_unit, read_tables
from flockroll.vocabulary import REPORT_DATE

WALKING_DISTANCE_M = 1000.0

# A pin closer than this to its geocoded address may have been placed manually, so it is left unchanged.
STALE_PIN_THRESHOLD_M = 100.0


def _read_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_all_pins(*read_tables(spark, data_dir, "households", "members"))


def geocode_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish households and Friends with missing coordinates filled in, and return the geocoding results."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    households, members, gazetteer = warehouse.read_all(
        "households", "members", "gazetteer"
    )
    draft = warehouse.draft()
    geocoded = draft.replace(
        "geocoding_results", geocode_missing(households, members, gazetteer)
    )
    draft.write(
        {
            "households": fill_coordinates(households, geocoded, "household"),
            "members": fill_coordinates(members, geocoded, "friend"),
        }
    )
    draft.commit()
    return geocoded


def stale_pin_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metres: float = STALE_PIN_THRESHOLD_M,
) -> DataFrame:
    """Update pins that are stale after an address edit or import, and return the affected households."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    households, gazetteer = warehouse.read_all("households", "gazetteer")
    draft = warehouse.draft()
    moved_pins = draft.replace(
        "moved_pins", find_stale_pins(households, gazetteer, metres)
    )
    draft.replace(
        "households",
        update_rows(households, moved_pins.select("id", "latitude", "longitude")),
    )
    draft.commit()
    return moved_pins


def household_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Publish ``map_pins`` with one pin per geocoded household and Friend, including status and visit recency."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    pins = map_pins(*warehouse.read_all("households", "members", "visits"), as_of)
    return warehouse.publish({"map_pins": cluster_by_unit(pins)})["map_pins"]


def map_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pin count and bounding box for each unit and map status filter."""
    return compute_view_bounds(_read_pins(spark, data_dir))


def map_grid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each unit's pins into 40-pixel grid cells at every zoom level."""
    return cluster_by_grid(_read_pins(spark, data_dir))


def map_radius_clusters(
    spark: SparkSession, data_dir: str, zoom: int = STREET_ZOOM
) -> DataFrame:
    """Cluster pins by distance at one zoom level, and return each pin with its cluster marker."""
    return cluster_by_radius(_read_pins(spark, data_dir), zoom)


def map_cluster_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marker cluster hierarchy for zoom levels 0 to 19."""
    return build_cluster_tree(_read_pins(spark, data_dir))


def nearby_pins(
    spark: SparkSession, data_dir: str, metres: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Find the households within walking distance of each Friend, across all units."""
    households, members = read_tables(spark, data_dir, "households", "members")
    friend_pins, household_pins = (
        pins.filter(has_valid_coordinates()).select(
            "id", "unit_id", "status", "latitude", "longitude"
        )
        for pins in (build_friend_pins(members), build_household_pins(households))
    )
    return join_within_distance(friend_pins, household_pins, metres).selectExpr(
        "origin.id AS friend_id",
        "point.id AS household_id",
        "distance_m",
        "origin.unit_id = point.unit_id AS same_unit",
        "point.status",
    )


def nearest_pins(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbours of each pin, across all units and with no distance limit."""
    pins = _read_pins(spark, data_dir).select(
        "pin_id", "unit_id", "status", "latitude", "longitude"
    )
    return find_nearest_neighbours(pins, k).selectExpr(
        "pin.pin_id",
        "seq",
        "pin.unit_id",
        "neighbour.pin_id AS neighbour_id",
        "distance_m",
        "pin.unit_id = neighbour.unit_id AS same_unit",
        "neighbour.status",
    )
