"""Report on visit history, ministering coverage and households that are due a visit."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lag,
    percentile_approx,
)

from flockroll.functions.dates import AGING_DAYS, days_since
from flockroll.functions.people import (
    is_expected,
    is_non_terminal,
    household_display_status,
)
from flockroll.functions.values import (
    is_true,
    or_empty,
    collect_sorted_list,
    to_sql_list,
    deterministic_uuid,
    translate,
)
from flockroll.operators.skew import number_within_unit, top_per_key
from flockroll.operators.tables import (
    align_to_schema,
    prefilter_children,
    lookup_columns,
)
from flockroll.vocabulary import NO_OUTREACH_STATUSES, OPEN_TASK_STATUSES

MINISTERING_TYPES = ("brothers", "sisters")

# Maximum number of recent visits listed per unit, household and member.
RECENT_VISIT_LIMITS = {"unit": 10, "household": 3, "member": 3}

# Accuracy for percentile_approx: the rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000


def aggregate_household_visits(visits: DataFrame) -> DataFrame:
    """Compute ``visit_count`` and ``last_visit_date`` per household ``id``. Also supports streaming DataFrames."""
    return (
        visits.filter("household_id IS NOT NULL")
        .groupBy(col("household_id").alias("id"))
        .agg(
            count("*").alias("visit_count"),
            F.max("visit_date").alias("last_visit_date"),
        )
    )


def with_last_visit(households: DataFrame, visits: DataFrame) -> DataFrame:
    """Add ``last_visit_date`` to households; null for those never visited."""
    return households.join(
        aggregate_household_visits(visits).drop("visit_count"), "id", "left"
    )


def report_visits(
    visits: DataFrame, members: DataFrame, households: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the visits from ``start`` to ``end`` inclusive, with household and attendee names."""
    visits_in_range = visits.filter(col("visit_date").between(start, end))
    attendees = (
        visits_in_range.selectExpr(
            "id", "explode(array_distinct(attendee_ids)) AS attendee_id"
        )
        .join(members.selectExpr("id AS attendee_id", "full_name"), "attendee_id")
        .groupBy("id")
        .agg(
            collect_sorted_list("full_name").alias("names"),
            count("*").alias("attendee_count"),
        )
    )
    return (
        lookup_columns(
            visits_in_range, households, "household_id", household_name="household_name"
        )
        .join(attendees, "id", "left")
        .select(
            "id",
            "unit_id",
            "visit_date",
            "visit_type",
            "visit_title",
            "recorded_by_name",
            "household_name",
            or_empty("names").alias("attendee_names"),
            expr("coalesce(attendee_count, 0) AS attendee_count"),
        )
    )


def get_recent_visits(
    visits: DataFrame, limits: Mapping[str, int] = RECENT_VISIT_LIMITS
) -> DataFrame:
    """Return the most recent dated visits for each owner. ``limits`` sets the maximum count per owner kind."""
    stack_args = ", ".join(f"'{kind}', string({kind}_id)" for kind in limits)
    visits_by_owner = (
        visits.filter("visit_date IS NOT NULL")
        .selectExpr(
            f"stack({len(limits)}, {stack_args}) AS (owner_kind, owner_id)",
            "id AS visit_id",
            "visit_date",
            "visit_type",
        )
        .filter("owner_id IS NOT NULL")
    )
    return (
        top_per_key(
            visits_by_owner,
            ["owner_id", "owner_kind"],
            [desc("visit_date"), "visit_id"],
            max(limits.values()),
        )
        .filter(col("seq") <= translate("owner_kind", limits))
        .select("owner_kind", "owner_id", "seq", "visit_id", "visit_date", "visit_type")
    )


def estimate_visit_gaps(
    visits: DataFrame, households: DataFrame, as_of: date
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the days between visits, by household status.

    Visits are first deduplicated by date, so each household's window partition has at most one row per day.
    """
    visit_dates = (
        visits.filter(col("visit_date") <= as_of)
        .selectExpr("household_id AS id", "visit_date")
        .distinct()
    )
    quantiles = percentile_approx("gap", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    previous_visit_date = lag("visit_date").over(
        Window.partitionBy("id").orderBy("visit_date")
    )
    return (
        visit_dates.join(
            households.select("id", household_display_status().alias("status")), "id"
        )
        .select("status", datediff("visit_date", previous_visit_date).alias("gap"))
        .filter("gap IS NOT NULL")
        .groupBy("status")
        .agg(count("*").alias("gap_count"), quantiles.alias("q"))
        .selectExpr(
            "status",
            "gap_count",
            "q[0] AS p50_days",
            "q[1] AS p90_days",
            "q[2] AS p99_days",
        )
    )


def ministers(links: DataFrame, members: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per household and minister found in ``members``, with the minister's ``id``, name and status."""
    pairs = links.filter("household_id IS NOT NULL").selectExpr(
        "household_id", "minister_member_id AS id", *extra_keys
    )
    return pairs.distinct().join(members.select("id", "full_name", "lcr_status"), "id")


def measure_coverage(
    households: DataFrame, links: DataFrame, members: DataFrame
) -> DataFrame:
    """Return minister names, total count and available count per household and assignment type."""
    ministering_links = links.filter(col("assignment_type").isin(*MINISTERING_TYPES))
    coverage = (
        ministers(
            prefilter_children(ministering_links, "household_id", households),
            members,
            "assignment_type",
        )
        .groupBy("household_id", "assignment_type")
        .agg(
            collect_sorted_list("full_name").alias("minister_names"),
            count("*").alias("minister_count"),
            count_if(is_non_terminal()).alias("available_count"),
        )
    )
    types_sql = to_sql_list(MINISTERING_TYPES)
    return (
        households.selectExpr(
            "id AS household_id",
            f"explode(array{types_sql}) AS assignment_type",
            "unit_id",
            "household_name",
        )
        .join(coverage, ["household_id", "assignment_type"], "left")
        .withColumn("minister_names", or_empty("minister_names"))
        .fillna(0, ["minister_count", "available_count"])
    )


def list_households_due(
    households: DataFrame,
    members: DataFrame,
    visits: DataFrame,
    links: DataFrame,
    tasks: DataFrame,
    as_of: date,
) -> DataFrame:
    """List the occupied, contactable households that are overdue for a visit, least recently visited first."""

    def count_per_household(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy("household_id").count().toDF("id", count_column)

    contactable = households.filter(
        ~is_true(col("activity_status").isin(*NO_OUTREACH_STATUSES))
    )
    due = (
        with_last_visit(
            contactable.select("id", "unit_id", "household_name", "activity_status"),
            visits,
        )
        .filter(~is_true(days_since("last_visit_date", as_of) <= AGING_DAYS))
        .join(count_per_household(members.filter(is_expected()), "people"), "id")
        .join(
            count_per_household(ministers(links, members), "minister_count"),
            "id",
            "left",
        )
        .join(
            count_per_household(
                tasks.filter(col("status").isin(*OPEN_TASK_STATUSES)), "open_tasks"
            ),
            "id",
            "left",
        )
        .fillna(0, ["minister_count", "open_tasks"])
    )
    return number_within_unit(
        due, [asc_nulls_first("last_visit_date"), "household_name", "id"], households
    )


def derive_follow_up_tasks(visits: DataFrame, tasks: DataFrame) -> DataFrame:
    """Create a task for each visit that requires follow-up and has no task yet. Private visits produce private tasks."""
    visits_with_tasks = (
        tasks.filter("visit_id IS NOT NULL").selectExpr("visit_id AS id").distinct()
    )
    new_tasks = (
        visits.filter("follow_up_required")
        .join(visits_with_tasks, "id", "left_anti")
        .selectExpr(
            "id AS visit_id",
            "unit_id",
            "'Follow-up: ' || coalesce(nullif(visit_title, ''), nullif(visit_type, ''), 'Visit') AS task_title",
            "'Visit Follow-up' AS source",
            "'Not Started' AS status",
            "follow_up_description AS description",
            "household_id",
            "member_id",
            "assigned_to",
            "assigned_to_name",
            "assignment_org",
            "IF(private_to_bishop OR sensitivity = 'bishop_only', 1, permission_level) AS permission_level",
        )
    )
    return align_to_schema(
        "tasks",
        new_tasks.withColumn("id", deterministic_uuid("follow-up task", "visit_id")),
    )
