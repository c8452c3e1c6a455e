"""Read a folder of export files into rows shaped like the ``roster_exports`` table."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    initcap,
    lit,
    raise_error,
    regexp_extract,
    substring_index,
    timestamp_micros,
    try_make_timestamp,
    try_to_timestamp,
)

from flockroll.functions.cells import MONTHS
from flockroll.operators.tables import assert_empty, union_all
from flockroll.sources.csv_exports import read_csv_exports
from flockroll.sources.scratch import stage
from flockroll.sources.task_files import case_insensitive_glob, list_files
from flockroll.sources.workbooks import read_workbooks

# A pull's path ends in <unit_id>/<pull time in epoch microseconds>.<format>. The separator may also be "_".
PULL_PATH_PATTERN = r"(-?\d+)[/_](-?\d+)\.\w+$"

# A workbook with multiple pulls is named after its unit. Each pull's tab name contains either a year-first date
# with an optional UTC time, such as "Roster 2026-06-07 14.30.05", or a text date, such as "June 7, 2026".
WORKBOOK_NAME_PATTERN = r"(?i)(-?\d+)\.xlsx$"
NUMERIC_TIME_PATTERN = (
    r"(\d{4})-(\d\d?)-(\d\d?)(?:[ T](\d\d)[.-]?(\d\d)(?:[.-]?(\d\d(?:\.\d{1,6})?))?)?"
)
TEXT_DATE_PATTERN = rf"(?i:({"|".join(MONTHS)})[a-z]*)\.? (\d\d?),? (\d{{4}})"
DATED_TAB_PATTERN = re.compile(f"{NUMERIC_TIME_PATTERN}|{TEXT_DATE_PATTERN}")


def extract_path_number(pattern: str, group: int = 1) -> Column:
    """Extract a number from the last two segments of the ``file`` path. Fail the job if none is found."""
    error_message = concat(lit(f"A path does not match {pattern}: "), "file")
    number_text = regexp_extract(substring_index("file", "/", -2), pattern, group)
    return coalesce(number_text.try_cast("bigint"), raise_error(error_message))


def _extract_pull_key() -> list[Column]:
    unit_id = extract_path_number(PULL_PATH_PATTERN, 1)
    micros = extract_path_number(PULL_PATH_PATTERN, 2)
    return [unit_id.alias("unit_id"), timestamp_micros(micros).alias("pull_ts")]


def identify_pulls(df: DataFrame) -> DataFrame:
    """Replace ``file`` with the ``unit_id`` and ``pull_ts`` parsed from its path."""
    return df.select(*_extract_pull_key(), "*").drop("file")


def list_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each CSV and XLSX ``file`` under a folder with its ``unit_id`` and ``pull_ts``, without opening it."""
    return list_files(spark, folder, case_insensitive_glob("csv", "xlsx")).select(
        *_extract_pull_key(), "file"
    )


def read_export_files(
    spark: SparkSession, folder: str, files: DataFrame, sheet: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of the given ``files`` in a folder, and the pulls whose file lacks a full name column.

    ``row_no`` counts the header as row 1.
    """
    csv_rows, csv_summaries = read_csv_exports(spark, folder, files)
    workbook_rows = stage(
        read_workbooks(spark, folder, sheet, files)
    ).withColumnRenamed("sheet_row", "row_no")
    csv_rows = csv_rows.selectExpr("* EXCEPT (seq)", "seq + 1 AS row_no")
    invalid_files = (
        df.filter("NOT has_name_column").select("file")
        for df in (csv_summaries, workbook_rows)
    )
    invalid_pulls = (
        union_all(invalid_files).distinct().select(*_extract_pull_key(), "file")
    )
    return (
        identify_pulls(csv_rows.unionByName(workbook_rows.select(*csv_rows.columns))),
        invalid_pulls,
    )


def _parse_tab_timestamp() -> Column:
    parts = [
        concat(lit("0"), regexp_extract("sheet", NUMERIC_TIME_PATTERN, group))
        for group in range(1, 7)
    ]
    numeric_ts = try_make_timestamp(
        *(part.cast("int") for part in parts[:5]),
        parts[5].cast("decimal(8, 6)"),
        lit("UTC"),
    )
    month, day, year = (
        regexp_extract("sheet", TEXT_DATE_PATTERN, group) for group in range(1, 4)
    )
    text_ts = try_to_timestamp(
        concat_ws(" ", initcap(month), day, year, lit("Z")), lit("MMM d yyyy X")
    )
    error_message = concat(
        lit("A tab has no real date: "), "sheet", lit(" in "), "file"
    )
    return coalesce(numeric_ts, text_ts, raise_error(error_message))


def read_dated_tabs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Like ``read_export_files``, but read the dated tabs of the ``<unit_id>.xlsx`` workbooks under a folder."""
    pull_key = {
        "unit_id": extract_path_number(WORKBOOK_NAME_PATTERN),
        "pull_ts": _parse_tab_timestamp(),
    }
    rows = stage(
        read_workbooks(spark, folder, DATED_TAB_PATTERN)
        .withColumns(pull_key)
        .withColumnRenamed("sheet_row", "row_no")
    )
    tabs = stage(rows.select(*pull_key, "file", "sheet", "has_name_column").distinct())
    assert_empty(
        tabs.groupBy(*pull_key).count().filter("count > 1"),
        "Two tabs claim to be the same pull",
    )
    return rows, tabs.filter("NOT has_name_column").select(*pull_key, "file")
