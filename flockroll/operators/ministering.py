"""Propose ministers for households that have none available."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, lit

from flockroll.functions.geo import has_valid_coordinates
from flockroll.functions.people import is_expected
from flockroll.functions.values import is_true, translate
from flockroll.operators.matching import roster_members
from flockroll.operators.outreach import measure_coverage
from flockroll.operators.skew import skew_join
from flockroll.operators.stable_matching import match_nearest
from flockroll.sources.scratch import stage
from flockroll.vocabulary import (
    MINISTER_AGE,
    MINISTER_STATUSES,
    MINISTERING_BY_GENDER,
    NO_OUTREACH_STATUSES,
)


def find_unmet_needs(
    households: DataFrame, members: DataFrame, links: DataFrame
) -> DataFrame:
    """Return one row per occupied, contactable household and assignment type with no available minister."""
    occupied_ids = members.filter(is_expected()).select("household_id").distinct()
    contactable = households.filter(
        ~is_true(col("activity_status").isin(*NO_OUTREACH_STATUSES))
    )
    return (
        measure_coverage(contactable, links, members)
        .filter("available_count = 0")
        .join(occupied_ids, "household_id", "left_semi")
        .join(
            contactable.selectExpr("id AS household_id", "latitude", "longitude"),
            "household_id",
        )
        .select("household_id", "assignment_type", "unit_id", "latitude", "longitude")
    )


def find_eligible_ministers(
    households: DataFrame,
    members: DataFrame,
    links: DataFrame,
    max_load: int,
    as_of: date,
) -> DataFrame:
    """Return active adults who have spare ``capacity`` and a household with valid coordinates in their own unit."""
    assignments = (
        links.filter("household_id IS NOT NULL")
        .selectExpr("minister_member_id AS id", "household_id")
        .distinct()
    )
    locations = households.filter(has_valid_coordinates()).selectExpr(
        "id AS household_id", "unit_id", "latitude", "longitude"
    )
    is_adult = col("birth_date") <= add_months(lit(as_of), -12 * MINISTER_AGE)
    return (
        roster_members(members)
        .filter(col("lcr_status").isin(*MINISTER_STATUSES) & is_adult)
        .select(
            "id",
            "unit_id",
            "household_id",
            translate("gender", MINISTERING_BY_GENDER).alias("assignment_type"),
        )
        .join(assignments.groupBy("id").count(), "id", "left")
        .selectExpr(
            "* EXCEPT (count)", f"{int(max_load)} - coalesce(count, 0) AS capacity"
        )
        .filter("capacity > 0 AND assignment_type IS NOT NULL")
        .transform(skew_join, locations, ["household_id", "unit_id"])
        .withColumnsRenamed({"id": "helper_id", "household_id": "home_id"})
    )


def propose_ministers(
    households: DataFrame,
    members: DataFrame,
    links: DataFrame,
    max_load: int,
    max_distance_m: float,
    as_of: date,
) -> DataFrame:
    """Match each unmet need to a minister of the same unit and assignment type, closest pairs first.

    Unmatched needs are returned with a null minister.
    """
    needs = stage(find_unmet_needs(households, members, links))
    has_location = is_true(has_valid_coordinates())
    ministers = find_eligible_ministers(households, members, links, max_load, as_of)
    matched = match_nearest(
        needs.filter(has_location),
        ministers,
        ["unit_id", "assignment_type"],
        max_distance_m,
    )
    return matched.unionByName(
        needs.filter(~has_location), allowMissingColumns=True
    ).selectExpr(
        "household_id",
        "assignment_type",
        "unit_id",
        "helper_id AS minister_member_id",
        "distance_m",
    )
