"""Jobs for the directory, search and detail pages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from flockroll.operators.directory import (
    SearchCriteria,
    household_documents,
    list_directory,
    member_documents,
    search_households,
    search_members,
)
from flockroll.sources.warehouse import Warehouse, read_table, read_tables

# Default saved searches, used unless the caller overrides them.
MEMBER_SEARCHES = {
    1: SearchCriteria(contains={"full_name": "AR"}),
    2: SearchCriteria(
        contains={"individual_email": "@Post."},
        one_of={"lcr_status": ["active_ready_to_serve", "less_active"]},
    ),
    3: SearchCriteria(serves_in={"organization": ["Primary", "Young Women"]}),
    4: SearchCriteria(
        contains={"full_name": "el"},
        one_of={"lcr_status": ["active", "active_serving", "unknown"]},
        serves_in={
            "calling_name": ["Primary Lesson Leader", "Relief Society President"]
        },
    ),
    5: SearchCriteria(contains={"individual_phone": "+1 "}),
}
HOUSEHOLD_SEARCHES = {
    1: SearchCriteria(contains={"household_name": "o'"}),
    2: SearchCriteria(
        one_of={"activity_status": ["Less Active", "Not Active", "Unknown"]}
    ),
    3: SearchCriteria(
        contains={"address": "AVE"},
        one_of={"activity_status": ["Active", "Check for Moved Out"]},
    ),
    4: SearchCriteria(contains={"household_name": "&", "city": "ton"}),
}


def member_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's directory of members and Friends, numbered in display name order."""
    return list_directory(read_table(spark, data_dir, "members"))


def member_search(
    spark: SparkSession,
    data_dir: str,
    searches: Mapping[int, SearchCriteria] = MEMBER_SEARCHES,
) -> DataFrame:
    """Run a batch of searches and return the matching members for each."""
    hits = search_members(
        *read_tables(spark, data_dir, "members", "calling_assignments", "callings"),
        searches
    )
    return hits.select("search_id", "id", "unit_id", "full_name", "lcr_status")


def household_search(
    spark: SparkSession,
    data_dir: str,
    searches: Mapping[int, SearchCriteria] = HOUSEHOLD_SEARCHES,
) -> DataFrame:
    """Run a batch of searches and return the matching households for each."""
    hits = search_households(read_table(spark, data_dir, "households"), searches)
    return hits.select(
        "search_id",
        "id",
        "unit_id",
        "household_name",
        "address",
        "city",
        "activity_status",
    )


def member_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one nested document per member as ``member_documents``, and return the related record IDs."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    tables = warehouse.read_all(
        "members",
        "households",
        "tasks",
        "visits",
        "calling_assignments",
        "member_contact_changes",
    )
    return warehouse.publish({"member_documents": member_documents(*tables)})[
        "member_documents"
    ].selectExpr(
        "id",
        "unit_id",
        "full_name",
        "household_name",
        "lcr_status",
        "tasks.id AS task_ids",
        "visits.id AS visit_ids",
        "current_assignments.id AS current_assignment_ids",
        "past_assignments.id AS past_assignment_ids",
        "update_pending",
    )


def household_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one nested document per household as ``household_documents``, and return the related record IDs."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    tables = warehouse.read_all(
        "households", "members", "ministering_assignments", "tasks", "visits"
    )
    return warehouse.publish({"household_documents": household_documents(*tables)})[
        "household_documents"
    ].selectExpr(
        "id",
        "unit_id",
        "household_name",
        "activity_status",
        "members.id AS member_ids",
        "friends.id AS friend_ids",
        "ministers.id AS minister_ids",
        "tasks.id AS task_ids",
        "visits.id AS visit_ids",
    )
