"""Roster import jobs, covering both the end-to-end import and its individual steps."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from flockroll.operators.exports import (
    PULL_KEY,
    ROW_ID_COLUMNS,
    get_all_pulls,
    get_latest_pulls,
    normalize_roster,
    filter_rows_by_pulls,
)
from flockroll.operators.households import report_household_changes, upsert_households
from flockroll.operators.matching import (
    match_records,
    get_records_to_upsert,
    build_member_snapshot,
)
from flockroll.operators.merging import (
    WaveMerger,
    close_contact_changes,
    has_common_names,
    index_members,
    with_upcoming_pulls,
)
from flockroll.operators.quality import compare_null_counts
from flockroll.operators.tables import filter_by_units
from flockroll.plans.roster.importer import (
    WAVES_PER_VERSION,
    import_pulls,
    summarize_imported_members,
    filter_pending_pulls,
    filter_valid_pulls,
)
from flockroll.plans.roster.previews import ROSTER_TABLES, get_latest_renames
from flockroll.schemas import ROSTER_FIELDS
from flockroll.sources.export_files import (
    list_export_files,
    read_dated_tabs,
    read_export_files,
)
from flockroll.sources.scratch import scratch_space, run_concurrently, stage
from flockroll.sources.warehouse import Warehouse, read_tables
from flockroll.vocabulary import ADDRESS_FIELDS

logger = logging.getLogger(__name__)

HOUSEHOLD_STATE_COLUMNS = ("activity_status", "prior_activity_status", "updated_at")


def _get_pulls_to_import(
    warehouse: Warehouse, exports: DataFrame, pulls: DataFrame, only_sound: bool
) -> DataFrame:
    pulls = filter_pending_pulls(warehouse, pulls)
    return filter_valid_pulls(warehouse, exports, pulls) if only_sound else pulls


def roster_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    guard_splits: bool = False,
    require_seen: bool = False,
    only_sound: bool = False,
) -> DataFrame:
    """Import each unit's latest pull and return one row per member in the resulting version.

    Members, households and contact changes are published together, along with the counts in ``pull_log``,
    the inserted members in ``arrival_log``, and the ``import_missing_members`` and
    ``import_null_birth_dates`` reports. Previously imported pulls are skipped.

    Three options enable stricter checks. With ``guard_splits``, a household that is still listed is
    never treated as renamed. With ``require_seen``, contact changes are closed only if the member
    has a record in the pull. With ``only_sound``, pulls that fail ``pull_screening`` are skipped.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    exports = warehouse.read("roster_exports")
    eligible = (
        _get_pulls_to_import(warehouse, exports, get_all_pulls(exports), only_sound)
        if only_sound
        else exports
    )
    pulls = filter_pending_pulls(warehouse, get_latest_pulls(eligible))
    import_pulls(warehouse, exports, pulls, guard_splits, require_seen)
    return summarize_imported_members(warehouse)


def roster_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    guard_splits: bool = False,
    require_seen: bool = False,
    waves_per_version: int = WAVES_PER_VERSION,
    only_sound: bool = False,
) -> DataFrame:
    """Import all pending pulls, applying each to the result of its unit's previous pull.

    A version is published after every ``waves_per_version`` pulls per unit. An interrupted run
    resumes from the last version. See ``roster_import`` for the outputs and remaining options.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    exports = warehouse.read("roster_exports")
    pulls = _get_pulls_to_import(warehouse, exports, get_all_pulls(exports), only_sound)
    import_pulls(
        warehouse, exports, pulls, guard_splits, require_seen, waves_per_version
    )
    return summarize_imported_members(warehouse)


def _import_from_files(
    warehouse: Warehouse,
    exports: DataFrame,
    rejected_files: DataFrame,
    only_sound: bool,
    *options: bool,
) -> None:
    """Import the pulls read from files, excluding ``rejected_files``, which are published as ``refused_files``."""
    rejected_files = stage(rejected_files)
    if example := rejected_files.first():
        logger.warning(
            "Files without a Full Name column are not imported, such as %s",
            example["file"],
        )
    if example or warehouse.has("refused_files"):
        warehouse.publish({"refused_files": rejected_files})
    accepted_pulls = get_all_pulls(exports).join(rejected_files, PULL_KEY, "left_anti")
    import_pulls(
        warehouse,
        exports,
        _get_pulls_to_import(warehouse, exports, accepted_pulls, only_sound),
        *options,
    )


def import_export_files(
    spark: SparkSession,
    data_dir: str,
    export_dir: str,
    output_dir: str | None = None,
    sheet: str | None = None,
    guard_splits: bool = False,
    require_seen: bool = False,
    only_sound: bool = False,
) -> DataFrame:
    """Import each unit's latest pull directly from the CSV and XLSX files that clerks drop into ``export_dir``.

    Files are named ``<unit_id>_<pull time in epoch microseconds>``. Only the files for the pulls being imported
    are parsed, so old files can stay in the directory. A file without a Full Name column is listed in
    ``refused_files``, and its unit is unchanged until the file is corrected.
    See ``roster_import`` for the outputs and remaining options.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    with scratch_space(spark):
        export_files = stage(list_export_files(spark, export_dir))
        pulls = filter_pending_pulls(warehouse, get_latest_pulls(export_files))
        exports, rejected_files = read_export_files(
            spark, export_dir, stage(filter_rows_by_pulls(export_files, pulls)), sheet
        )
        _import_from_files(
            warehouse,
            stage(exports),
            rejected_files,
            only_sound,
            guard_splits,
            require_seen,
        )
    return summarize_imported_members(warehouse)


def import_workbook_tabs(
    spark: SparkSession,
    data_dir: str,
    export_dir: str,
    output_dir: str | None = None,
    guard_splits: bool = False,
    require_seen: bool = False,
    only_sound: bool = False,
) -> DataFrame:
    """Import all pending pulls from the ``<unit_id>.xlsx`` workbooks in ``export_dir``, one tab per pull.

    A tab is treated as a pull if its name contains a date such as ``2026-06-07`` or ``June 7, 2026``. Tabs without a
    Full Name column are listed in ``refused_files``. Otherwise this job behaves like ``roster_backfill``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    with scratch_space(spark):
        _import_from_files(
            warehouse,
            *read_dated_tabs(spark, export_dir),
            only_sound,
            guard_splits,
            require_seen,
        )
    return summarize_imported_members(warehouse)


def household_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert and publish the latest pull's household renames, addresses and new households, without flagging move-outs."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    exports, members, households = warehouse.read_all(*ROSTER_TABLES)
    records, renames = get_latest_renames(exports, members, households)
    merged = warehouse.publish(
        {"households": upsert_households(households, records, renames)}
    )["households"]
    return merged.selectExpr(
        "unit_id",
        "household_name",
        "id",
        "stored_id",
        "merge_action AS action",
        *ADDRESS_FIELDS,
        *HOUSEHOLD_STATE_COLUMNS,
    )


def _flag_by_latest_pulls(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return the households that would result from importing each unit's latest pull, along with those pulls."""
    exports, members, households, arrivals = warehouse.read_all(
        *ROSTER_TABLES, "arrival_log"
    )
    pulls = get_latest_pulls(exports).withColumn(
        "upcoming", array().cast("array<timestamp>")
    )
    export_rows = filter_rows_by_pulls(exports, pulls, "upcoming")
    required_columns = [
        *ROW_ID_COLUMNS,
        "upcoming",
        "full_name",
        "preferred_name",
        "household_name",
        "digest",
        *ADDRESS_FIELDS,
    ]
    records, member_index, common_names = run_concurrently(
        warehouse.spark,
        lambda: stage(
            normalize_roster(export_rows, "upcoming", digest=True).select(
                *required_columns
            )
        ),
        lambda: stage(
            index_members(with_upcoming_pulls(members, pulls), households, arrivals)
        ),
        lambda: has_common_names(members),
    )
    merger = WaveMerger(
        member_index,
        with_upcoming_pulls(households, pulls, "left"),
        common_names=common_names,
    )
    merger.merge(records)
    return merger.result().households, pulls


def moveout_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the households as merged, flagged and restored by the latest pull, and return the flag action for each."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    households, pulls = _flag_by_latest_pulls(warehouse)
    evaluated_households = filter_by_units(
        warehouse.publish({"households": households})["households"], pulls
    )
    return evaluated_households.selectExpr(
        "unit_id",
        "household_name",
        "stored_id",
        "eligible",
        "present",
        "flag_action AS action",
        *HOUSEHOLD_STATE_COLUMNS,
    )


def import_change_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a JSON report of the households renamed, flagged and restored by each unit's latest pull."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    draft = warehouse.draft()
    report = draft.replace(
        "import_change_report",
        report_household_changes(*_flag_by_latest_pulls(warehouse)),
        "json",
    )
    draft.commit()
    return report


def contact_changes_autoclear(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    require_seen: bool = False,
) -> DataFrame:
    """Close the contact changes reflected in the member's record after the latest pull, and publish the updated table."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    exports, members, households, changes = warehouse.read_all(
        *ROSTER_TABLES, "member_contact_changes"
    )
    pulls = get_latest_pulls(exports)
    matched = match_records(
        normalize_roster(filter_rows_by_pulls(exports, pulls)),
        build_member_snapshot(members, households),
    )
    updated_changes = close_contact_changes(
        changes, members, matched, pulls, require_seen
    )
    return warehouse.publish({"member_contact_changes": updated_changes})[
        "member_contact_changes"
    ].select(
        "id",
        "unit_id",
        "member_id",
        "field_name",
        "closed_now",
        "synced_to_lcr",
        "synced_at",
        "synced_by",
    )


def null_spike_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null counts per unit and roster field before and after the latest pull to detect a broken export."""
    exports, members, households = read_tables(spark, data_dir, *ROSTER_TABLES)
    pulls = get_latest_pulls(exports)
    upserts = stage(
        get_records_to_upsert(
            normalize_roster(filter_rows_by_pulls(exports, pulls)), members, households
        )
    )
    unchanged_members = members.join(
        upserts.selectExpr("member_id AS id"), "id", "left_anti"
    )
    return compare_null_counts(
        members,
        unchanged_members.unionByName(upserts, allowMissingColumns=True),
        pulls,
        list(ROSTER_FIELDS),
    )
