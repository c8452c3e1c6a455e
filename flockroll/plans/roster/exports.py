"""Jobs that ingest and analyze roster exports independently of the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from flockroll.operators.exports import (
    find_export_issues,
    households_from_roster,
    normalize_roster,
    parse_cells,
)
from flockroll.operators.history import (
    compare_pulls,
    estimate_distinct_counts,
    build_record_history,
)
from flockroll.operators.tables import assert_empty
from flockroll.sources.csv_exports import read_csv_exports
from flockroll.sources.export_files import (
    WORKBOOK_NAME_PATTERN,
    identify_pulls,
    extract_path_number,
)
from flockroll.sources.warehouse import Warehouse, read_table
from flockroll.sources.workbooks import read_workbooks


def ingest_csv_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected_rows: DataFrame | None = None,
) -> DataFrame:
    """Load a directory of CSV exports, one file per pull, into the ``raw_exports`` table.

    Nothing is published unless the written row counts match every source file. ``expected_rows`` optionally
    provides the sender's ``row_count`` per ``unit_id`` and ``pull_ts`` as an additional check.
    """
    raw_rows, files = read_csv_exports(spark, data_dir)
    draft = Warehouse(spark, data_dir, output_dir).draft()
    written = draft.replace("raw_exports", identify_pulls(raw_rows))

    expected_counts = identify_pulls(files.select("file", "row_count"))
    if expected_rows is not None:
        expected_counts = expected_counts.unionByName(expected_rows)
    counts = expected_counts.join(
        written.groupBy("unit_id", "pull_ts").count(), ["unit_id", "pull_ts"], "left"
    )
    assert_empty(
        counts.filter("row_count != coalesce(count, 0)"),
        "A pull does not have the expected number of rows",
    )
    draft.commit()
    return written


def ingest_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheet: str | None = None,
) -> DataFrame:
    """Load one sheet of each ``<unit_id>.xlsx`` in a directory into the typed ``workbook_records`` table."""
    raw_rows = read_workbooks(spark, data_dir, sheet).withColumn(
        "unit_id", extract_path_number(WORKBOOK_NAME_PATTERN)
    )
    records = parse_cells(raw_rows, "unit_id", "sheet_row")
    return Warehouse(spark, data_dir, output_dir).publish(
        {"workbook_records": records}
    )["workbook_records"]


def roster_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every pull into typed, fingerprinted records."""
    return normalize_roster(read_table(spark, data_dir, "roster_exports"))


def export_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the households in every pull, each with one address and its people in sheet order."""
    return households_from_roster(roster_normalize(spark, data_dir))


def export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the export rows and cells that an import would drop, so that they can be fixed upstream."""
    return find_export_issues(read_table(spark, data_dir, "roster_exports"))


def roster_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report additions, removals and changes between consecutive pulls, and flag pulls that appear truncated."""
    return compare_pulls(read_table(spark, data_dir, "roster_exports"))


def member_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every version of each person's record with its validity period (SCD Type 2), and return a summary."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    written = warehouse.publish(
        {"member_history": build_record_history(warehouse.read("roster_exports"))}
    )
    return written["member_history"].select(
        "unit_id",
        "full_name",
        "version_no",
        "valid_from",
        "valid_to",
        "pulls",
        "household_name",
        "address",
        "fingerprint",
    )


def approx_roster_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of the people and households in the exports."""
    return estimate_distinct_counts(read_table(spark, data_dir, "roster_exports"))
