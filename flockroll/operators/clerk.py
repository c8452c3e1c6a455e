"""Clerk reports: possible move-outs and changes awaiting manual entry upstream."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    isnull,
    when,
)

from flockroll.functions.dates import to_utc_date
from flockroll.functions.people import is_expected, is_seen_since
from flockroll.functions.values import or_empty, collect_sorted_list, translate
from flockroll.operators.calling_lists import with_calling_and_member
from flockroll.operators.matching import roster_members
from flockroll.operators.skew import number_rows, number_within_unit, skew_join
from flockroll.operators.tables import lookup_columns, narrowed_to, union_all
from flockroll.vocabulary import MOVEOUT_FLAG, NEW_MEMBER_STATUS

# Maps an assignment status to its worklist section.
WORKLIST_SECTIONS = {
    "Accepted": "sustainings",
    "Sustained": "set_aparts",
    "Pending Release": "releases",
    "Released": "releases",
}

# SQL expressions for the combined report's section, item and name columns, by source report.
REPORT_LINES = {
    "flagged_households": ("'flagged_households'", "id", "household_name"),
    "missing_triage": ("'missing_members'", "id", "full_name"),
    "pending_contact_changes": ("'contact_updates'", "id", "full_name"),
    "clerk_worklists": ("section", "id", "member_name"),
    "calling_mismatches": ("found_in", "member_id || ':' || calling_name", "full_name"),
}


def list_flagged_households(households: DataFrame, members: DataFrame) -> DataFrame:
    """Return households awaiting a move-out decision, with their expected members."""
    flagged = households.filter(col("activity_status") == MOVEOUT_FLAG).select(
        "id", "unit_id", "household_name", "address", "prior_activity_status"
    )
    member_summary = (
        members.filter(is_expected())
        .selectExpr("household_id AS id", "full_name", "lcr_last_seen_at")
        .transform(narrowed_to, flagged, "id")
        .transform(skew_join, flagged, ["id"], "left_semi")
        .groupBy("id")
        .agg(
            collect_sorted_list("full_name").alias("member_names"),
            count("*").alias("member_count"),
            F.max("lcr_last_seen_at").alias("last_seen_at"),
        )
    )
    report = flagged.join(member_summary, "id", "left").withColumn(
        "member_names", or_empty("member_names")
    )
    return report.fillna(0, ["member_count"])


def triage_missing_members(members: DataFrame, households: DataFrame) -> DataFrame:
    """Return members of unflagged households who are missing from their unit's latest import.

    Members whose status is still unknown sort first in each household, as there is no other information on them.
    """
    latest_imports = (
        roster_members(members)
        .filter("lcr_last_seen_at IS NOT NULL")
        .groupBy("unit_id")
        .agg(F.max("lcr_last_seen_at").alias("last_import"))
    )
    missing_members = skew_join(
        members.filter(is_expected()), latest_imports, ["unit_id"]
    ).filter(~is_seen_since("last_import"))
    report = (
        lookup_columns(
            missing_members,
            households,
            "household_id",
            household_name="household_name",
            household_status="activity_status",
        )
        .filter(~col("household_status").eqNullSafe(MOVEOUT_FLAG))
        .select(
            "id",
            "unit_id",
            "household_name",
            "full_name",
            "lcr_status",
            "lcr_last_seen_at",
            "last_import",
        )
        .withColumn("top_priority", col("lcr_status") == NEW_MEMBER_STATUS)
    )
    sort_order = [
        asc_nulls_last("household_name"),
        desc("top_priority"),
        "full_name",
        "id",
    ]
    return number_within_unit(report, sort_order, members)


def list_pending_changes(changes: DataFrame, members: DataFrame) -> DataFrame:
    """Return contact edits not yet entered upstream, oldest first. Excludes Friends, who have no upstream record."""
    unsynced = changes.filter("NOT synced_to_lcr")
    member_names = narrowed_to(
        roster_members(members), unsynced, "member_id"
    ).selectExpr("id AS member_id", "full_name")
    pending = unsynced.join(member_names, "member_id").select(
        "id",
        "unit_id",
        "member_id",
        "full_name",
        "field_name",
        "old_value",
        "new_value",
        "changed_at",
    )
    return number_within_unit(pending, [asc_nulls_last("changed_at"), "id"], changes)


def list_calling_work(
    assignments: DataFrame, callings: DataFrame, members: DataFrame
) -> DataFrame:
    """Return worklists of members to sustain, set apart and release, each ordered by the preceding step's date."""
    pending = assignments.withColumn(
        "section", translate("status", WORKLIST_SECTIONS)
    ).filter(isnull("archived_at") & col("status").isin(*WORKLIST_SECTIONS))
    step_date = (
        when(col("section") == "sustainings", col("accepted_date"))
        .when(col("section") == "set_aparts", col("sustained_date"))
        .otherwise(coalesce("released_date", to_utc_date("released_at")))
    )
    key_columns = ["id", "unit_id", "section"]
    detail_columns = [
        "status",
        "member_name",
        "calling_name",
        "organization",
        "step_date",
        "released_at",
    ]
    relevant_members = narrowed_to(members, pending, "member_id")
    worklist = with_calling_and_member(pending, callings, relevant_members).withColumn(
        "step_date", step_date
    )
    sort_order = [asc_nulls_last("step_date"), "id"]
    numbered = number_within_unit(
        worklist.select(*key_columns, *detail_columns),
        sort_order,
        assignments,
        also_by=["section"],
    )
    return numbered.select(*key_columns, "seq", *detail_columns)


def reconcile_callings(
    members: DataFrame, assignments: DataFrame, callings: DataFrame
) -> DataFrame:
    """Compare each member's active callings in the app with those upstream, reporting where each name is found."""
    active_callings = (
        assignments.filter("status = 'Active' AND member_id IS NOT NULL")
        .join(
            callings.selectExpr("id AS calling_id", "trim(calling_name) AS name"),
            "calling_id",
        )
        .groupBy("member_id")
        .agg(collect_set("name").alias("held"))
    )
    return (
        roster_members(members)
        .selectExpr("id AS member_id", "unit_id", "full_name", "callings")
        .join(active_callings, "member_id", "left")
        .selectExpr(
            "*",
            "coalesce(held, array()) AS app",
            "split(trim(coalesce(callings, '')), ' *, *') AS upstream",
        )
        .selectExpr("*", "explode(array_union(app, upstream)) AS calling_name")
        .filter("calling_name != ''")
        .selectExpr(
            "member_id",
            "calling_name",
            "unit_id",
            "full_name",
            """CASE
                WHEN NOT array_contains(app, calling_name) THEN 'upstream_only'
                WHEN array_contains(upstream, calling_name) THEN 'both'
                ELSE 'app_only'
            END AS found_in""",
        )
    )


def build_report_lines(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports named in ``REPORT_LINES``, with one line per source row."""
    return union_all(
        reports[source].selectExpr(
            "unit_id", f"{section} AS section", f"{item} AS item", f"{name} AS name"
        )
        for source, (section, item, name) in REPORT_LINES.items()
    )


def number_report_lines(lines: DataFrame) -> DataFrame:
    """Number a report's lines within their unit and section."""
    return number_rows(lines, ["unit_id", "section"], [asc_nulls_last("name"), "item"])
