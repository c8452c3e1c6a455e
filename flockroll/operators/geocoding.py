"""Geocode addresses by joining them to a gazetteer of address points."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, min_by, when

from flockroll.functions.geo import haversine_m, has_valid_coordinates
from flockroll.operators.matching import roster_members
from flockroll.operators.set_similarity import find_most_similar
from flockroll.operators.skew import skew_join
from flockroll.operators.tables import union_all, update_rows
from flockroll.sources.scratch import stage
from flockroll.vocabulary import ADDRESS_FIELDS

# Minimum fraction of tokens that two addresses must share to count as a match.
MIN_SIMILARITY = 0.7

POINT_COLUMNS = ["entry_id", "latitude", "longitude"]


def _normalize_address_part(part: str) -> str:
    return rf"nullif(trim(regexp_replace(replace(replace(lower({part}), '.'), ','), r'[ \t\r\n]+', ' ')), '')"


def address_key() -> Column:
    """Build the address join key: lowercased, with periods and commas removed and whitespace collapsed.

    The key is null if any of the four parts is null or empty after normalization.
    """
    return expr(" || ',' || ".join(map(_normalize_address_part, ADDRESS_FIELDS)))


def _tokenize_addresses(rows: DataFrame) -> DataFrame:
    """Filter to rows with a street line and add ``words``, the sorted distinct tokens of the full normalized address."""
    tokens_sql = f"sort_array(array_distinct(split(concat_ws(' ', {', '.join(map(_normalize_address_part, ADDRESS_FIELDS))}), ' ')))"
    return rows.filter(f"{_normalize_address_part('address')} IS NOT NULL").withColumn(
        "words", expr(tokens_sql)
    )


def locate(rows: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add ``entry_id``, ``latitude`` and ``longitude`` by exact address key match, using the lowest ``entry_id``."""
    points = (
        gazetteer.filter("latitude IS NOT NULL AND longitude IS NOT NULL")
        .groupBy(address_key().alias("address_key"))
        .agg(
            F.min("entry_id").alias("entry_id"),
            min_by("latitude", "entry_id").alias("latitude"),
            min_by("longitude", "entry_id").alias("longitude"),
        )
    )
    keyed_rows = rows.withColumn("address_key", address_key())
    return skew_join(keyed_rows, points, ["address_key"], "left").drop("address_key")


def match_addresses(
    rows: DataFrame, gazetteer: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Fuzzy match addresses to gazetteer entries by token similarity, dropping rows without a street line.

    Adds the highest ``similarity`` at or above ``min_similarity``, the number of entries tied at that score
    (``best_count``) and their lowest ``entry_id``. The ``outcome`` is ``none`` if no entry qualifies, ``ambiguous``
    if the tied entries have different coordinates, and ``matched`` otherwise. Only matched rows get a ``latitude``
    and ``longitude``.
    """
    tokenized_rows = stage(_tokenize_addresses(rows))
    point_sql = "struct(latitude, longitude)"
    entries = _tokenize_addresses(
        gazetteer.filter("latitude IS NOT NULL AND longitude IS NOT NULL")
    )
    entries = entries.selectExpr(
        "words",
        "1L AS entries",
        "entry_id",
        f"{point_sql} AS lowest",
        f"{point_sql} AS highest",
    )
    aggregations = {
        "entries": F.sum,
        "entry_id": F.min,
        "lowest": F.min,
        "highest": F.max,
    }
    best_matches = find_most_similar(
        tokenized_rows,
        entries,
        Fraction(min_similarity).limit_denominator(1000),
        aggregations,
    )
    return skew_join(tokenized_rows, best_matches, ["words"], "left").selectExpr(
        *rows.columns,
        "CASE WHEN entries IS NULL THEN 'none' WHEN lowest = highest THEN 'matched' ELSE 'ambiguous' END AS outcome",
        "similarity",
        "coalesce(entries, 0) AS best_count",
        "entry_id",
        *(
            f"IF(lowest = highest, lowest.{name}, NULL) AS {name}"
            for name in ("latitude", "longitude")
        ),
    )


def geocode_addresses(
    rows: DataFrame, gazetteer: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Add each row's gazetteer entry and coordinates by exact match, falling back to fuzzy matching.

    Rows must have an ``id``. The ``located`` column holds the match type: ``exact``, ``similar`` or ``none``.
    """
    exact_results = stage(locate(rows, gazetteer))
    unmatched = exact_results.filter("entry_id IS NULL").drop(*POINT_COLUMNS)
    fuzzy_matches = (
        match_addresses(unmatched, gazetteer, min_similarity)
        .filter("outcome = 'matched'")
        .select("id", *POINT_COLUMNS)
    )
    fuzzy_results = unmatched.join(fuzzy_matches, "id", "left").selectExpr(
        "*", "IF(entry_id IS NULL, 'none', 'similar') AS located"
    )
    return (
        exact_results.filter("entry_id IS NOT NULL")
        .withColumn("located", lit("exact"))
        .unionByName(fuzzy_results)
    )


def extract_addresses(households: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ``entity`` type, id, unit, address and ``is_unlocated`` flag of every household and Friend."""
    is_unlocated_sql = "latitude IS NULL OR longitude IS NULL AS is_unlocated"
    return union_all(
        rows.selectExpr(
            f"'{entity}' AS entity", "id", "unit_id", *ADDRESS_FIELDS, is_unlocated_sql
        )
        for entity, rows in (
            ("household", households),
            ("friend", roster_members(members, friends=True)),
        )
    )


def geocode_missing(
    households: DataFrame, members: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Geocode every household and Friend with a missing coordinate by exact address key match."""
    unlocated = extract_addresses(households, members).filter("is_unlocated")
    return locate(unlocated, gazetteer).drop("is_unlocated", *ADDRESS_FIELDS)


def find_stale_pins(
    households: DataFrame, gazetteer: DataFrame, max_distance_m: float
) -> DataFrame:
    """Find households whose stored coordinates are invalid or more than ``max_distance_m`` from their address.

    Returns both the stored and the geocoded coordinates.
    """
    with_coordinates = households.filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL"
    ).withColumn("drawable", has_valid_coordinates())
    located = locate(
        with_coordinates.withColumnsRenamed(
            {"latitude": "old_latitude", "longitude": "old_longitude"}
        ),
        gazetteer,
    )
    coordinate_columns = ["old_latitude", "old_longitude", "latitude", "longitude"]
    distance = when(col("drawable"), haversine_m(*coordinate_columns))
    return (
        located.filter(has_valid_coordinates())
        .select(
            "id", "unit_id", "entry_id", *coordinate_columns, distance.alias("moved_m")
        )
        .filter(isnull("moved_m") | (col("moved_m") > max_distance_m))
    )


def fill_coordinates(rows: DataFrame, located: DataFrame, entity: str) -> DataFrame:
    """Update ``rows`` with the geocoded coordinates for the given entity type."""
    updates = located.filter((col("entity") == entity) & col("entry_id").isNotNull())
    return update_rows(rows, updates.select("id", "latitude", "longitude"))
