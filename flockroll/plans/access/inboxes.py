"""Jobs that build each leader's personalized pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flockroll.operators.inboxes import (
    build_home_pages,
    list_interviews,
    list_tasks,
    list_viewer_queues,
    count_queue_rows,
)
from flockroll.sources.warehouse import Warehouse, read_tables
from flockroll.vocabulary import REPORT_DATE


def calling_queue_by_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each leader's calling queue. Presidents cannot see plans to replace them."""
    return count_queue_rows(
        *read_tables(spark, data_dir, "app_users", "calling_assignments", "callings")
    )


def viewer_queue_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the calling queue rows visible to each leader to ``viewer_queues`` and return them.

    The table is sorted by ``user_id``, so reading one user's queue skips the other users' files.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    queues = list_viewer_queues(
        *warehouse.read_all("app_users", "calling_assignments", "callings", "members")
    )
    sorted_queues = queues.repartitionByRange("user_id", "seq").sortWithinPartitions(
        "user_id", "seq"
    )
    return warehouse.publish({"viewer_queues": sorted_queues})["viewer_queues"]


def pending_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending interviews assigned to each leader or their group."""
    return list_interviews(
        *read_tables(
            spark, data_dir, "app_users", "calling_assignments", "callings", "members"
        )
    )


def task_inbox(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each leader's own and shared open tasks, by organization and urgency."""
    return list_tasks(*read_tables(spark, data_dir, "app_users", "tasks"), as_of)


def home_dashboard(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build each leader's home page: pending interviews, open tasks and the latest visits visible to them."""
    return build_home_pages(
        *read_tables(
            spark, data_dir, "app_users", "calling_assignments", "tasks", "visits"
        ),
        as_of
    )
