"""Dry-run jobs that let a clerk review an import before it runs. None of them modifies the application tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockroll.operators.exports import (
    ROW_ID_COLUMNS,
    households_from_roster,
    get_latest_pulls,
    get_latest_records,
    normalize_roster,
    filter_rows_by_pulls,
)
from flockroll.operators.households import (
    detect_renames,
    enrich_renames,
    measure_overlap,
    get_household_members,
)
from flockroll.operators.matching import (
    MATCH_INDEXES,
    list_new_arrivals,
    mark_ambiguous,
    match_in_indexes,
    match_records,
    list_overwritten_values,
    build_member_snapshot,
    summarize_diff,
    find_unmatched_members,
)
from flockroll.operators.merging import has_common_names, list_missing_members
from flockroll.operators.screening import validate_pulls
from flockroll.operators.sizes import has_hot_key
from flockroll.operators.tables import assert_empty, union_all
from flockroll.sources.scratch import run_concurrently, stage
from flockroll.sources.warehouse import Tables, Warehouse, read_tables
from flockroll.vocabulary import ADDRESS_FIELDS

ROSTER_TABLES = ("roster_exports", "members", "households")

# Maps each saved change table to the plan summary column that its row count must match.
SAVED_COUNT_COLUMNS = {
    "planned_changes": "changed_records",
    "planned_renames": "renamed_records",
    "planned_inserts": "new_records",
    "planned_presence": "present_members",
}


def member_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every member's match keys and fingerprint as JSON, and return the snapshot read back from storage."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    draft = warehouse.draft()
    snapshot = draft.replace(
        "member_snapshot",
        build_member_snapshot(*warehouse.read_all("members", "households")),
        "json",
    )
    draft.commit()
    return snapshot


def has_current_indexes(warehouse: Warehouse) -> bool:
    """Return whether the match indexes were written after the last change to members and households."""
    return min(map(warehouse.written_in, MATCH_INDEXES)) > max(
        map(warehouse.written_in, ("members", "households"))
    )


def match_stored_members(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Match records to the warehouse's members, using the stored indexes if they are up to date."""
    if not has_current_indexes(warehouse):
        return match_records(
            records, build_member_snapshot(*warehouse.read_all("members", "households"))
        )
    join_keys = (
        ["full_name", "unit_id"],
        ["household_name", "preferred_name", "unit_id"],
    )
    is_skewed = any(has_hot_key(records, key) for key in join_keys)
    return match_in_indexes(records, *warehouse.read_all(*MATCH_INDEXES), is_skewed)


def diff_all_pulls(warehouse: Warehouse) -> DataFrame:
    """Label each record of every pull with its action and whether another record matches the same member."""
    diff = match_stored_members(
        warehouse, normalize_roster(warehouse.read("roster_exports"))
    )
    labels = diff.select(
        "unit_id", "pull_ts", "row_no", "full_name", "member_id", "match_pass", "action"
    )
    return mark_ambiguous(stage(labels))


def roster_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record of every pull as unchanged, changed, renamed or new against the stored members."""
    return diff_all_pulls(Warehouse(spark, data_dir))


def _check_saved_counts(saved_tables: Tables) -> None:
    actual_rows = union_all(
        saved_tables[table].selectExpr("unit_id", f"'{table}' AS kind", "1L AS surplus")
        for table in SAVED_COUNT_COLUMNS
    )
    stack_args = ", ".join(
        f"'{table}', -{count_column}"
        for table, count_column in SAVED_COUNT_COLUMNS.items()
    )
    negated_counts = saved_tables["planned_counts"].selectExpr(
        "unit_id", f"stack({len(SAVED_COUNT_COLUMNS)}, {stack_args})"
    )
    count_diffs = (
        actual_rows.union(negated_counts)
        .groupBy("unit_id", "kind")
        .agg(F.sum("surplus").alias("surplus"))
    )
    assert_empty(
        count_diffs.filter("surplus != 0"),
        "The saved change set differs from its counts",
    )


def roster_import_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dry-run the import: publish the pending changes by type and return their counts per unit."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    exports, members, households = warehouse.read_all(*ROSTER_TABLES)
    pulls = get_latest_pulls(exports)
    diff = stage(
        match_records(
            normalize_roster(filter_rows_by_pulls(exports, pulls)),
            build_member_snapshot(members, households),
        )
    )
    draft = warehouse.draft()
    saved_tables = draft.write(
        {
            "planned_households": households_from_roster(diff).drop(
                "member_full_names"
            ),
            "planned_changes": diff.filter("action = 'changed'"),
            "planned_renames": diff.filter("action = 'renamed'"),
            "planned_inserts": diff.filter("action = 'new'"),
            "planned_presence": diff.filter("action != 'new'")
            .select("unit_id", "pull_ts", "member_id")
            .distinct(),
            "planned_counts": summarize_diff(diff, exports, pulls),
        }
    )
    _check_saved_counts(saved_tables)
    draft.commit()
    return saved_tables["planned_counts"]


def pull_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pull against the stored members, flagging pulls that appear truncated or missing birth dates."""
    return validate_pulls(*read_tables(spark, data_dir, "roster_exports", "members"))


def new_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members that importing each unit's latest pull would insert."""
    exports, members, households = read_tables(spark, data_dir, *ROSTER_TABLES)
    return list_new_arrivals(get_latest_records(exports), members, households)


def member_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each field that importing the latest pull would overwrite."""
    exports, members, households = read_tables(spark, data_dir, *ROSTER_TABLES)
    return list_overwritten_values(get_latest_records(exports), members, households)


def missing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members that are expected in their unit's latest pull but missing from it."""
    exports, members, households = read_tables(spark, data_dir, *ROSTER_TABLES)
    pulls = get_latest_pulls(exports)
    diff = match_records(
        normalize_roster(filter_rows_by_pulls(exports, pulls)),
        build_member_snapshot(members, households),
    )
    return list_missing_members(
        find_unmatched_members(members, diff), pulls, drawn_from=members
    )


def household_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the member overlap between the latest pull's households and the stored ones, and flag rename candidates."""
    exports, members, households = read_tables(spark, data_dir, *ROSTER_TABLES)
    records = stage(
        get_latest_records(exports).select("unit_id", "full_name", "household_name")
    )
    return measure_overlap(
        records,
        get_household_members(members, households),
        households,
        small=not has_common_names(members),
    )


def get_latest_renames(
    exports: DataFrame,
    members: DataFrame,
    households: DataFrame,
    guard_splits: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the names and addresses in each unit's latest pull, and the household renames detected from them."""
    records, common_names = run_concurrently(
        exports.sparkSession,
        lambda: stage(
            get_latest_records(exports).select(
                *ROW_ID_COLUMNS, "full_name", "household_name", *ADDRESS_FIELDS
            )
        ),
        lambda: has_common_names(members),
    )
    household_members = get_household_members(members, households)
    return records, detect_renames(
        records,
        household_members,
        households,
        guard_splits=guard_splits,
        common_names=common_names,
    )


def household_renames(
    spark: SparkSession, data_dir: str, guard_splits: bool = False
) -> DataFrame:
    """Return the stored households that appear under a new name in the latest pull."""
    exports, members, households = read_tables(spark, data_dir, *ROSTER_TABLES)
    records, renames = get_latest_renames(exports, members, households, guard_splits)
    return enrich_renames(renames, records, households)
