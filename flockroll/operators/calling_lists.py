"""Calling reports: the in-progress queue, assignment timelines, and current and historical holders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from flockroll.functions.callings import (
    interviewer_display_name,
    format_interviewer_selection,
)
from flockroll.functions.dates import to_utc_date
from flockroll.functions.values import (
    or_empty,
    collect_sorted_list,
    vocabulary_sort_key,
)
from flockroll.operators.intervals import (
    intervals_to_deltas,
    build_constant_depth_periods,
    merge_intervals,
)
from flockroll.operators.sizes import max_group_rows
from flockroll.operators.skew import number_within_unit, skew_join, spread_join
from flockroll.operators.tables import lookup_columns
from flockroll.vocabulary import QUEUE_STATUSES, SERVING_STATUSES, STEP_DATES

# Statuses for which the queue shows interview details.
INTERVIEW_STATUSES = ("Approved", "Extended", "Accepted", "Sustained")


def filter_queued_assignments(
    assignments: DataFrame,
    statuses: Sequence[str] = QUEUE_STATUSES,
    show_archived: bool = False,
) -> DataFrame:
    """Filter assignments to the given statuses, excluding archived ones by default."""
    filtered = assignments.filter(col("status").isin(*statuses))
    return filtered if show_archived else filtered.filter("archived_at IS NULL")


def with_calling(assignments: DataFrame, callings: DataFrame) -> DataFrame:
    """Add ``calling_name`` and ``organization`` from the catalog."""
    return lookup_columns(
        assignments,
        callings,
        "calling_id",
        calling_name="calling_name",
        organization="organization",
    )


def with_calling_and_member(
    assignments: DataFrame, callings: DataFrame, members: DataFrame
) -> DataFrame:
    """Add ``calling_name``, ``organization`` and ``member_name``; null where the id has no match."""
    return lookup_columns(
        with_calling(assignments, callings),
        members,
        "member_id",
        member_name="full_name",
    )


def build_queue_rows(
    assignments: DataFrame,
    callings: DataFrame,
    members: DataFrame,
    users: DataFrame,
    statuses: Sequence[str] = QUEUE_STATUSES,
    show_archived: bool = False,
) -> DataFrame:
    """Return in-progress assignments with candidate and interviewer details."""
    enriched = with_calling_and_member(
        filter_queued_assignments(assignments, statuses, show_archived),
        callings,
        members,
    )
    has_interview_status = col("status").isin(*INTERVIEW_STATUSES)
    return lookup_columns(
        enriched, users, "interview_assigned_to", user_name="full_name"
    ).select(
        "id",
        "unit_id",
        "status",
        "calling_name",
        "organization",
        "member_name",
        "releasing_member_name",
        format_interviewer_selection().alias("selection"),
        when(has_interview_status, interviewer_display_name("user_name")).alias(
            "interviewer"
        ),
        when(has_interview_status, col("interview_date")).alias("interview_date"),
    )


def queue_sort_order(statuses: Sequence[str] = QUEUE_STATUSES) -> list[Column]:
    """Return the sort expressions for queue rows."""
    return [
        vocabulary_sort_key("status", statuses),
        asc_nulls_last("calling_name"),
        col("id"),
    ]


def list_queue(
    assignments: DataFrame,
    callings: DataFrame,
    members: DataFrame,
    users: DataFrame,
    statuses: Sequence[str] = QUEUE_STATUSES,
    show_archived: bool = False,
) -> DataFrame:
    """Number the rows from ``build_queue_rows`` within each unit, in the order of ``statuses``."""
    queue_rows = build_queue_rows(
        assignments, callings, members, users, statuses, show_archived
    )
    numbered = number_within_unit(queue_rows, queue_sort_order(statuses), assignments)
    return numbered.select("id", "unit_id", "seq", *queue_rows.columns[2:])


def list_timeline(
    assignments: DataFrame, callings: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each assignment's dated steps in workflow order, with the days since the previous step.

    A negative number of days indicates a mistyped date.
    """
    step_structs = ", ".join(
        f"named_struct('step', '{step}', 'step_date', {date_col})"
        for step, date_col in STEP_DATES.items()
    )
    dated_assignments = assignments.filter(
        f"coalesce({', '.join(STEP_DATES.values())}) IS NOT NULL"
    )
    return (
        with_calling_and_member(dated_assignments, callings, members)
        .selectExpr(
            "*",
            f"filter(array({step_structs}), entry -> entry.step_date IS NOT NULL) AS steps",
        )
        .selectExpr("*", "posexplode(steps) AS (place, entry)")
        .selectExpr(
            "id AS assignment_id",
            "unit_id",
            "calling_name",
            "member_name",
            "place + 1 AS seq",
            "entry.*",
            "datediff(entry.step_date, get(steps, place - 1).step_date) AS days_since_previous",
        )
    )


def _cross_join_catalog(units: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cross join units with callings, since a vacancy report needs every combination.

    Units can extend the catalog, so its size is checked first. If it fits in one task, it is collected into an
    array and exploded per unit. Otherwise the cross join is split across tasks like any many-to-many join.
    """
    if catalog.count() <= max_group_rows(catalog.sparkSession):
        return units.select(
            "*", inline(catalog.agg(collect_list(struct("*"))).scalar())
        )
    with_constant_key = (
        df.withColumn("everyone", lit(True)) for df in (catalog, units)
    )
    return spread_join(*with_constant_key, ["everyone"]).select(
        *units.columns, *catalog.columns
    )


def list_holders(
    callings: DataFrame, assignments: DataFrame, members: DataFrame
) -> DataFrame:
    """Return one row per unit and active calling, with its current holders and vacancy count."""
    catalog = callings.filter("is_active").selectExpr(
        "id AS calling_id", "calling_name", "organization", "max_holders"
    )
    holders = (
        assignments.filter("status = 'Active'")
        .transform(skew_join, catalog, ["calling_id"], "left_semi")
        .select("unit_id", "calling_id", "member_id")
        .distinct()
        .join(members.selectExpr("id AS member_id", "full_name"), "member_id")
        .groupBy("unit_id", "calling_id")
        .agg(
            collect_sorted_list("full_name").alias("holder_names"),
            count("*").alias("holder_count"),
        )
    )
    return (
        _cross_join_catalog(assignments.select("unit_id").distinct(), catalog)
        .join(holders, ["unit_id", "calling_id"], "left")
        .withColumn("holder_names", or_empty("holder_names"))
        .fillna(0, ["holder_count"])
        .selectExpr("*", "max_holders - least(holder_count, max_holders) AS vacancies")
    )


def _build_service_intervals(assignments: DataFrame, as_of: date) -> DataFrame:
    """Return ``[start, end)`` service intervals per member and calling. An undated release gives an empty interval."""
    start = coalesce("set_apart_date", "sustained_date")
    end = when(
        col("status") == "Released",
        coalesce("released_date", to_utc_date("released_at"), start),
    )
    started_assignments = assignments.filter(
        col("status").isin(*SERVING_STATUSES)
        & isnotnull("member_id")
        & (start <= as_of)
    )
    return started_assignments.select(
        "unit_id", "calling_id", "member_id", start.alias("start"), end.alias("end")
    )


def list_occupancy(
    callings: DataFrame, assignments: DataFrame, as_of: date
) -> DataFrame:
    """Return periods of constant holder count for each unit and active calling.

    Periods run from the unit's earliest service date through ``as_of``. A member with overlapping
    service intervals in the same calling counts as one holder.
    """
    calling_key = ["calling_id", "unit_id"]
    holder_key = ["member_id", "calling_id", "unit_id"]
    catalog = callings.filter("is_active").selectExpr(
        "id AS calling_id", "calling_name", "max_holders"
    )
    intervals = _build_service_intervals(assignments, as_of)
    unit_start_dates = intervals.groupBy("unit_id").agg(
        F.min("start").alias("day"), lit(0).alias("change")
    )
    deltas = merge_intervals(
        intervals_to_deltas(intervals, holder_key), holder_key
    ).drop("member_id")
    deltas = deltas.unionByName(
        _cross_join_catalog(unit_start_dates, catalog.select("calling_id"))
    )
    return skew_join(
        build_constant_depth_periods(deltas, calling_key, as_of),
        catalog,
        ["calling_id"],
    ).selectExpr(
        "unit_id",
        "calling_id",
        "from_date",
        "to_date",
        "datediff(to_date, from_date) + 1 AS days",
        "calling_name",
        "max_holders",
        "depth AS holder_count",
        "CASE WHEN depth = 0 THEN 'vacant' WHEN depth > max_holders THEN 'overfull' ELSE 'filled' END AS state",
    )
