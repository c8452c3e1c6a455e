"""Weekly sync pipeline, from importing the latest exports to publishing the clerk report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit

from flockroll.operators.clerk import number_report_lines, build_report_lines
from flockroll.operators.exports import PULL_KEY
from flockroll.operators.matching import roster_members
from flockroll.operators.merging import with_origin
from flockroll.operators.skew import skew_join
from flockroll.plans.quality.repairs import merge_duplicate_members
from flockroll.plans.reports.clerk import build_clerk_lists
from flockroll.plans.roster.imports import roster_import
from flockroll.sources.scratch import scratch_space
from flockroll.sources.warehouse import Tables, Warehouse, cluster_by_unit

REPORT_KEY = ["unit_id", "section", "item"]
# Maps each member-level clerk list to its member id column.
MEMBER_ID_COLUMNS = {"missing_triage": "id", "calling_mismatches": "member_id"}


def _count_null_birth_dates(warehouse: Warehouse, output_column: str) -> DataFrame:
    members = roster_members(warehouse.read("members"))
    return members.groupBy("unit_id").agg(
        count_if(isnull("birth_date")).alias(output_column)
    )


def _save_baseline(warehouse: Warehouse) -> None:
    """Save the baseline for the end-of-cycle comparison, unless an interrupted cycle has already saved one."""
    if warehouse.written_in("lines_before_cycle") <= warehouse.written_in(
        "weekly_report"
    ):
        baseline = {
            "lines_before_cycle": build_report_lines(
                build_clerk_lists(warehouse)
            ).select(*REPORT_KEY),
            "nulls_before_cycle": _count_null_birth_dates(warehouse, "nulls_before"),
            "pulls_before_cycle": warehouse.read("pull_log").select(*PULL_KEY),
        }
        warehouse.publish(baseline)


def _build_verification_tables(warehouse: Warehouse) -> Tables:
    """Build the clerk's post-import checks: null birth date counts before and after, and members inserted as new."""
    null_counts = warehouse.read("nulls_before_cycle").join(
        _count_null_birth_dates(warehouse, "nulls_after"), "unit_id", "full"
    )
    arrivals = skew_join(
        *warehouse.read_all("arrival_log", "pulls_before_cycle"), PULL_KEY, "left_anti"
    )
    return {
        "weekly_null_birth_dates": null_counts.fillna(0),
        "weekly_new_arrivals": cluster_by_unit(arrivals),
    }


def _publish_report(warehouse: Warehouse) -> DataFrame:
    draft = warehouse.draft()
    clerk_lists = draft.write(
        {name: cluster_by_unit(df) for name, df in build_clerk_lists(warehouse).items()}
    )
    for name, id_column in MEMBER_ID_COLUMNS.items():
        list_with_origin = with_origin(
            clerk_lists[name], warehouse.read("arrival_log"), id_column
        )
        clerk_lists[name] = list_with_origin.withColumn(id_column, col("origin"))
    baseline_lines = warehouse.read("lines_before_cycle").withColumn(
        "is_new", lit(False)
    )
    lines = (
        number_report_lines(build_report_lines(clerk_lists))
        .join(baseline_lines, REPORT_KEY, "left")
        .fillna(True, ["is_new"])
    )
    report = draft.replace("weekly_report", lines)
    draft.commit()
    return report


def weekly_sync_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    guard_splits: bool = False,
    require_seen: bool = False,
    only_sound: bool = False,
) -> DataFrame:
    """Import and verify the latest pulls, merge the duplicates marked by clerks, and return the clerk report.

    ``is_new`` marks lines that were not in the report before the cycle. Members inserted by an import are identified
    by their origin. In addition to the tables and clerk lists, the job publishes ``weekly_null_birth_dates``,
    ``weekly_new_arrivals`` and ``weekly_report``. Each step publishes a version, and an interrupted cycle
    resumes from the last one. See ``roster_import`` for the options.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    with scratch_space(spark):
        _save_baseline(warehouse)
        if warehouse.written_in("weekly_new_arrivals") < warehouse.written_in(
            "lines_before_cycle"
        ):
            roster_import(
                spark, data_dir, warehouse.root, guard_splits, require_seen, only_sound
            )
            warehouse.refresh()
            warehouse.publish(_build_verification_tables(warehouse))
        merge_duplicate_members(spark, data_dir, warehouse.root)
        warehouse.refresh()
        return _publish_report(warehouse)
