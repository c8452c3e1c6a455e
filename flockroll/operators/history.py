"""Derive change history and trends from the archive of full exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    dayofweek,
    expr,
    lag,
    last,
    lead,
    row_number,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from flockroll.functions.dates import to_utc_date
from flockroll.operators.exports import (
    HAS_NAME,
    HOUSEHOLD_NAME,
    PULL_KEY,
    deduplicate_records,
    build_pull_calendar,
)
from flockroll.operators.matching import NAME_KEY
from flockroll.operators.skew import skew_join
from flockroll.schemas import ROSTER_FIELDS
from flockroll.vocabulary import COMPLETE_PERCENT

PERSON_KEY = ["unit_id", "full_name"]

# 2**14 sketch entries give a standard error of 0.8%, and exact counts below that many values.
SKETCH_LG_ENTRIES = 14


def _build_person_snapshots(exports: DataFrame) -> DataFrame:
    """Keep the first record in sheet order per person and pull, and compare it with the person's previous snapshot."""
    snapshots = deduplicate_records(exports, [*NAME_KEY, "pull_ts"])
    person_window = Window.partitionBy(*NAME_KEY).orderBy("pull_ts")
    return snapshots.withColumns(
        {
            "last_listed": lag("pull_ts").over(person_window),
            "differs": lag("fingerprint").over(person_window) != col("fingerprint"),
        }
    )


def compare_pulls(
    exports: DataFrame, complete_percent: int = COMPLETE_PERCENT
) -> DataFrame:
    """Count each pull's arrivals, departures and changes since the unit's previous pull, and flag likely truncation."""
    change_counts = (
        _build_person_snapshots(exports)
        .groupBy(*PULL_KEY, "last_listed")
        .agg(count("*").alias("people"), count_if("differs").alias("changed"))
    )
    pull_counts = (
        build_pull_calendar(exports)
        .join(change_counts, PULL_KEY, "left")
        .groupBy(*PULL_KEY, "previous_pull_ts")
        .agg(
            expr("coalesce(sum(people), 0) AS people"),
            expr(
                "coalesce(sum(people) FILTER (WHERE last_listed = previous_pull_ts), 0) AS stayed"
            ),
            expr(
                "coalesce(sum(changed) FILTER (WHERE last_listed = previous_pull_ts), 0) AS changed"
            ),
        )
    )
    previous_count = lag("people").over(
        Window.partitionBy("unit_id").orderBy("pull_ts")
    )
    return pull_counts.withColumn("before", previous_count).selectExpr(
        *PULL_KEY,
        "previous_pull_ts",
        "people",
        "IF(before IS NULL, NULL, people - stayed) AS arrived",
        "before - stayed AS departed",
        "IF(before IS NULL, NULL, changed) AS changed",
        f"coalesce(100 * people < {int(complete_percent)} * before, false) AS looks_incomplete",
    )


def build_record_history(exports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive pulls in which a person's record is unchanged.

    Records are deduplicated first, so each window partition has at most one row per pull even if a pull repeats a name.
    """
    snapshots = deduplicate_records(exports, [*NAME_KEY, "pull_ts"])
    person_window = Window.partitionBy(*NAME_KEY).orderBy("pull_ts")
    unbounded_window = person_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = skew_join(snapshots, build_pull_calendar(exports), PULL_KEY).withColumns(
        {
            "listing_no": row_number().over(person_window),
            "listings": count("*").over(unbounded_window),
            "earlier_fingerprint": lag("fingerprint").over(person_window),
            "earlier_end": lag("next_pull_ts").over(person_window),
            "final_end": last("next_pull_ts").over(unbounded_window),
        }
    )
    version_starts = numbered.filter(
        "(earlier_end = pull_ts AND earlier_fingerprint = fingerprint) IS NOT TRUE"
    ).withColumns(
        {
            "version_no": row_number().over(person_window),
            "next_start": lead(struct("listing_no", "earlier_end")).over(person_window),
        }
    )
    return version_starts.selectExpr(
        *PERSON_KEY,
        "version_no",
        "pull_ts AS valid_from",
        "IF(next_start IS NULL, final_end, next_start.earlier_end) AS valid_to",
        "coalesce(next_start.listing_no, listings + 1) - listing_no AS pulls",
        *ROSTER_FIELDS,
        "household_name",
        "fingerprint",
    )


def estimate_distinct_counts(exports: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of people and households using mergeable sketches.

    Theta sketches keep the smallest hashes, so an estimate depends only on the set of values and
    not on duplicates or partitioning. After the scan, only one sketch per week is left to merge.
    """
    pull_date = to_utc_date("pull_ts")
    key_exprs = {
        "people": "xxhash64(unit_id, full_name)",
        "households": f"xxhash64(unit_id, {HOUSEHOLD_NAME})",
    }
    weekly_sketches = (
        exports.filter(HAS_NAME)
        .groupBy(date_sub(pull_date, dayofweek(pull_date) - 1).alias("week_start"))
        .agg(
            *(
                theta_sketch_agg(expr(key), SKETCH_LG_ENTRIES).alias(name)
                for name, key in key_exprs.items()
            )
        )
    )
    cumulative_window = Window.orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_sketches = {
        name: theta_union_agg(name, SKETCH_LG_ENTRIES).over(cumulative_window)
        for name in key_exprs
    }
    return weekly_sketches.select(
        "week_start",
        *(theta_sketch_estimate(name).alias(name) for name in key_exprs),
        *(
            theta_sketch_estimate(sketch).alias(f"{name}_so_far")
            for name, sketch in cumulative_sketches.items()
        ),
    )
