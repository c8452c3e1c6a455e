"""Jobs for the clerk's report."""

from pyspark.sql import DataFrame, SparkSession

from flockroll.operators.clerk import (
    list_calling_work,
    list_flagged_households,
    list_pending_changes,
    number_report_lines,
    reconcile_callings,
    build_report_lines,
    triage_missing_members,
)
from flockroll.sources.warehouse import Tables, Warehouse, cluster_by_unit, read_tables


def flagged_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the households that an import flagged as possibly moved out, with the affected people."""
    return list_flagged_households(
        *read_tables(spark, data_dir, "households", "members")
    )


def missing_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List members missing from the roster whose household is still on it, grouped by household."""
    return triage_missing_members(
        *read_tables(spark, data_dir, "members", "households")
    )


def pending_contact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contact edits that the clerk has yet to enter in the upstream system."""
    return list_pending_changes(
        *read_tables(spark, data_dir, "member_contact_changes", "members")
    )


def clerk_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the people waiting to be sustained, set apart or released."""
    return list_calling_work(
        *read_tables(spark, data_dir, "calling_assignments", "callings", "members")
    )


def calling_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member's callings between the app and the upstream system."""
    return reconcile_callings(
        *read_tables(spark, data_dir, "members", "calling_assignments", "callings")
    )


def build_clerk_lists(warehouse: Warehouse) -> Tables:
    """Build all of the clerk's lists from a consistent snapshot of the tables."""
    members, households, changes, assignments, callings = warehouse.read_all(
        "members",
        "households",
        "member_contact_changes",
        "calling_assignments",
        "callings",
    )
    return {
        "flagged_households": list_flagged_households(households, members),
        "missing_triage": triage_missing_members(members, households),
        "pending_contact_changes": list_pending_changes(changes, members),
        "clerk_worklists": list_calling_work(assignments, callings, members),
        "calling_mismatches": reconcile_callings(members, assignments, callings).filter(
            "found_in != 'both'"
        ),
    }


def clerk_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all of the clerk's lists from a consistent snapshot, and return the numbered report lines."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    clerk_lists = {
        name: cluster_by_unit(df) for name, df in build_clerk_lists(warehouse).items()
    }
    return number_report_lines(build_report_lines(warehouse.publish(clerk_lists)))
