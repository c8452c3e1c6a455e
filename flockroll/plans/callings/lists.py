"""Jobs that report on callings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flockroll.operators.calling_lists import (
    list_holders,
    list_occupancy,
    list_queue,
    list_timeline,
)
from flockroll.sources.warehouse import read_tables
from flockroll.vocabulary import REPORT_DATE


def calling_queue(
    spark: SparkSession, data_dir: str, show_archived: bool = False
) -> DataFrame:
    """Return each unit's in-progress callings with their candidate, position and interviewer."""
    tables = read_tables(
        spark, data_dir, "calling_assignments", "callings", "members", "app_users"
    )
    return list_queue(*tables, show_archived=show_archived)


def calling_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeline shown on each assignment's page, with the date and duration of each step."""
    return list_timeline(
        *read_tables(spark, data_dir, "calling_assignments", "callings", "members")
    )


def calling_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's callings with their current holders and vacancies."""
    return list_holders(
        *read_tables(spark, data_dir, "callings", "calling_assignments", "members")
    )


def calling_occupancy(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the periods during which each unit's callings were vacant, filled or over capacity."""
    return list_occupancy(
        *read_tables(spark, data_dir, "callings", "calling_assignments"), as_of
    )
