"""Jobs for visit and ministering reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from flockroll.operators.ministering import propose_ministers
from flockroll.operators.outreach import (
    estimate_visit_gaps,
    list_households_due,
    measure_coverage,
    get_recent_visits,
    report_visits,
)
from flockroll.sources.warehouse import Warehouse, read_table, read_tables
from flockroll.vocabulary import MAX_MINISTERING_LOAD, MAX_MINISTERING_M, REPORT_DATE

VISITS_REPORT_DAYS = 365


def visits_report(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Return the visits in a date range (default: the year before ``as_of``) with their household and attendees."""
    start = start or as_of - timedelta(VISITS_REPORT_DAYS)
    end = end or as_of - timedelta(1)
    return report_visits(
        *read_tables(spark, data_dir, "visits", "members", "households"), start, end
    )


def recent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ten visits per unit, and the latest three per household and per member."""
    return get_recent_visits(read_table(spark, data_dir, "visits"))


def approx_visit_gaps(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate typical and upper-percentile intervals between visits, by household status."""
    return estimate_visit_gaps(
        *read_tables(spark, data_dir, "visits", "households"), as_of
    )


def ministering_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ministers assigned to each household to identify households without coverage."""
    return measure_coverage(
        *read_tables(
            spark, data_dir, "households", "ministering_assignments", "members"
        )
    )


def ministering_proposals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_load: int = MAX_MINISTERING_LOAD,
    metres: float = MAX_MINISTERING_M,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Propose a nearby minister with spare capacity for each household that has no available minister.

    Pairs are matched greedily, nearest first, up to ``max_load`` households per minister, including existing ones.
    The proposals are published as ``ministering_proposals`` for review. Stored assignments are not modified.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    tables = warehouse.read_all("households", "members", "ministering_assignments")
    proposals = propose_ministers(*tables, max_load, metres, as_of)
    return warehouse.publish({"ministering_proposals": proposals})[
        "ministering_proposals"
    ]


def outreach_worklist(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """List each unit's households that are due a visit, with minister and open task counts."""
    tables = read_tables(
        spark,
        data_dir,
        "households",
        "members",
        "visits",
        "ministering_assignments",
        "tasks",
    )
    return list_households_due(*tables, as_of)
