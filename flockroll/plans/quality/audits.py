"""Jobs that run data quality checks on the stored tables and the request logs."""

from pyspark.sql import DataFrame, SparkSession

from flockroll.operators.constraints import (
    find_foreign_key_violations,
    find_check_violations,
)
from flockroll.operators.duplicates import find_duplicate_candidates
from flockroll.operators.exports import get_latest_records
from flockroll.operators.payload_shapes import audit_payloads
from flockroll.operators.quality import (
    count_people,
    preview_name_sync,
    find_ambiguous_match_keys,
)
from flockroll.operators.statuses import count_statuses
from flockroll.operators.tables import union_all
from flockroll.plans.request_batch import APP_LOG, FORM_LOG
from flockroll.schemas import STORED_TABLES
from flockroll.sources.warehouse import Warehouse, read_table, read_tables


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all values that violate an enum, check or foreign key constraint."""
    tables = Warehouse(spark, data_dir).read_by_name(*STORED_TABLES)
    return find_check_violations(tables).unionByName(
        find_foreign_key_violations(tables)
    )


def duplicate_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple members or multiple records in a unit, which make matching ambiguous."""
    members, exports = read_tables(spark, data_dir, "members", "roster_exports")
    return find_ambiguous_match_keys(members, get_latest_records(exports))


def duplicate_person_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate member pairs, where a person was reinserted after an undetected name change."""
    return find_duplicate_candidates(read_table(spark, data_dir, "members"))


def household_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people in each household to identify empty households."""
    return count_people(*read_tables(spark, data_dir, "households", "members"))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count households and members by status, per unit and overall."""
    return count_statuses(*read_tables(spark, data_dir, "households", "members"))


def display_name_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the name sync rule sets each member's two name fields on insert and on update."""
    return preview_name_sync(read_table(spark, data_dir, "members"))


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON payload keys and value types in both request logs, flagging unknown keys and malformed payloads."""
    logs = Warehouse(spark, data_dir).read_by_name(APP_LOG, FORM_LOG)
    columns = "request_id", "request_type", "payload"
    return audit_payloads(
        union_all(
            df.selectExpr(f"'{name}' AS source", *columns) for name, df in logs.items()
        )
    )
