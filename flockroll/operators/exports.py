"""Parse raw export rows into typed records.

A *pull* is one export of one unit: all rows with the same ``unit_id`` and ``pull_ts``. A *record*
is a deduplicated, parsed row of a pull with a non-empty name.
"""

from collections.abc import Callable
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    floor,
    lag,
    lead,
    min_by,
    struct,
    unix_micros,
)

from flockroll.functions import cells
from flockroll.functions.dates import MICROS_PER_DAY
from flockroll.functions.values import collect_sorted_list, to_sql_list
from flockroll.operators.sizes import is_small, is_spread
from flockroll.operators.skew import first_per_key, skew_join
from flockroll.schemas import CELL_TYPES, MARITAL_FLAGS, ROSTER_FIELDS
from flockroll.sources.scratch import stage
from flockroll.vocabulary import ADDRESS_FIELDS, GENDERS

PULL_KEY = ["unit_id", "pull_ts"]
ROW_ID_COLUMNS = [*PULL_KEY, "row_no"]

# The same columns, ordered for faster sorting: the one that differs between adjacent rows comes first.
ROW_KEY = ["row_no", *PULL_KEY]

HAS_NAME = "full_name != ''"
HOUSEHOLD_NAME = f"coalesce({cells.parse_text('household_name')}, full_name)"

MAX_PERIODS = 16

CELLS_BY_TYPE = {
    dtype: [name for name in CELL_TYPES if CELL_TYPES[name] == dtype]
    for dtype in cells.PARSERS
}


def get_all_pulls(exports: DataFrame) -> DataFrame:
    """Return one row per pull, including pulls with no records."""
    return exports.select(*PULL_KEY).distinct()


def get_latest_pulls(exports: DataFrame) -> DataFrame:
    """Return the latest pull for each unit.

    For a large archive the result is staged so that Spark knows its actual size. If it is small
    enough, Spark can broadcast it to filter the archive instead of shuffling every old pull.
    """
    latest = exports.groupBy("unit_id").agg(F.max("pull_ts").alias("pull_ts"))
    return latest if is_small(exports) else stage(latest)


def _build_pull_range_filter(pulls: DataFrame) -> Column:
    """Build a ``pull_ts`` predicate of up to ``MAX_PERIODS`` ranges that cover all pulls and skip the largest gaps."""
    pull_micros = unix_micros("pull_ts")
    by_week = pulls.groupBy(floor(pull_micros / (7 * MICROS_PER_DAY))).agg(
        F.min(pull_micros), F.max(pull_micros)
    )
    week_bounds = sorted(week[1:] for week in by_week.collect())
    split_indices = nlargest(
        MAX_PERIODS - 1,
        range(1, len(week_bounds)),
        key=lambda i: week_bounds[i][0] - week_bounds[i - 1][1],
    )
    range_predicates = (
        f"pull_ts >= timestamp_micros({week_bounds[start][0]}) AND pull_ts <= timestamp_micros({week_bounds[end - 1][1]})"
        for start, end in pairwise(sorted({0, *split_indices, len(week_bounds)}))
    )
    return F.expr(" OR ".join(range_predicates) or "false")


def filter_rows_by_pulls(
    exports: DataFrame, pulls: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return the export rows that belong to the given pulls, adding ``passthrough_cols`` from ``pulls``.

    For a large archive the scan skips files and row groups outside the pulls' time ranges, so a unit that
    stopped exporting long ago does not force a scan of all data since then.
    """
    if not is_small(exports):
        exports = exports.filter(_build_pull_range_filter(pulls))
    return skew_join(
        exports,
        pulls.select(*PULL_KEY, *passthrough_cols),
        PULL_KEY,
        "inner" if passthrough_cols else "left_semi",
    )


def build_pull_calendar(exports: DataFrame) -> DataFrame:
    """Return every pull with the timestamps of its unit's previous and next pulls."""
    unit_window = Window.partitionBy("unit_id").orderBy("pull_ts")
    return get_all_pulls(exports).withColumns(
        {
            "previous_pull_ts": lag("pull_ts").over(unit_window),
            "next_pull_ts": lead("pull_ts").over(unit_window),
        }
    )


def parse_cells(
    df: DataFrame, *passthrough_cols: str, digest: bool = False
) -> DataFrame:
    """Parse rows that have a name into typed columns, keeping ``passthrough_cols``.

    Adds a ``fingerprint`` column or, if ``digest`` is set, the ``digest`` column that imports compare.
    """
    text_cols = [name for name in ROSTER_FIELDS if CELL_TYPES.get(name) == "string"]
    parsed = df.filter(HAS_NAME).selectExpr(
        *passthrough_cols,
        "full_name",
        f"{HOUSEHOLD_NAME} AS household_name",
        *(f"{cells.parse_text(name)} AS {name}" for name in text_cols),
        *(
            f"{cells.parse_all(dtype, names)} AS {dtype}s"
            for dtype, names in CELLS_BY_TYPE.items()
        ),
    )
    parsed_exprs = {
        name: f"{dtype}s[{index}]"
        for dtype, names in CELLS_BY_TYPE.items()
        for index, name in enumerate(names)
    }
    marital_clauses = " ".join(
        f"WHEN {parsed_exprs[flag]} THEN '{status}'"
        for flag, status in MARITAL_FLAGS.items()
    )
    parsed_exprs["marital_status"] = f"CASE {marital_clauses} END"
    field_exprs = {name: parsed_exprs.get(name, name) for name in ROSTER_FIELDS}
    # Hash the parsed arrays rather than the output columns. Otherwise the optimizer would track the hash
    # expression through every later alias of those columns, at a cost exponential in their number.
    hash_input = cells.field_text(field_exprs.values())
    return parsed.selectExpr(
        *passthrough_cols,
        "full_name",
        *(
            expr if expr == name else f"{expr} AS {name}"
            for name, expr in field_exprs.items()
        ),
        "household_name",
        (
            f"{cells.field_digest(hash_input)} AS digest"
            if digest
            else f"{cells.fingerprint(hash_input)} AS fingerprint"
        ),
    )


def deduplicate_records(
    exports: DataFrame,
    keys: list[str],
    *passthrough_cols: str,
    digest: bool = False,
    deal: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Keep the record with the lowest ``row_no`` per ``keys``. ``deal`` may repartition by a subset of the keys.

    A large archive is parsed before the shuffle, so only the columns the caller needs are shuffled.
    A small one is parsed after the shuffle, since its few row groups would leave most cores idle.
    """
    if is_spread(exports):
        return first_per_key(
            deal(
                parse_cells(exports, *ROW_ID_COLUMNS, *passthrough_cols, digest=digest)
            ),
            keys,
            ["row_no"],
        )
    return parse_cells(
        first_per_key(deal(exports), keys, ["row_no"]),
        *ROW_ID_COLUMNS,
        *passthrough_cols,
        digest=digest,
    )


def normalize_roster(
    exports: DataFrame, *passthrough_cols: str, digest: bool = False
) -> DataFrame:
    """Parse export rows into records, deduplicating rows that were delivered more than once."""
    return deduplicate_records(exports, ROW_KEY, *passthrough_cols, digest=digest)


def get_latest_records(exports: DataFrame) -> DataFrame:
    """Return the records from each unit's latest pull."""
    return normalize_roster(filter_rows_by_pulls(exports, get_latest_pulls(exports)))


def count_dropped_rows(exports: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return each pull with ``rows_dropped``, the number of distinct rows an import drops for a missing name."""
    unnamed_rows = filter_rows_by_pulls(exports, pulls).filter(
        "full_name IS NULL OR full_name = ''"
    )
    counts = unnamed_rows.groupBy(*PULL_KEY).agg(
        count_distinct("row_no").alias("rows_dropped")
    )
    return (
        pulls.select(*PULL_KEY)
        .join(counts, PULL_KEY, "left")
        .fillna(0, ["rows_dropped"])
    )


def households_from_roster(records: DataFrame) -> DataFrame:
    """Group records into households, taking the address from the first row and listing members in row order."""
    return (
        records.groupBy(*PULL_KEY, "household_name")
        .agg(
            min_by(struct(*ADDRESS_FIELDS), "row_no").alias("first_row"),
            collect_sorted_list("full_name", "row_no").alias("member_full_names"),
            count("*").alias("member_count"),
        )
        .select(
            *PULL_KEY,
            "household_name",
            "first_row.*",
            "member_full_names",
            "member_count",
        )
    )


def find_export_issues(exports: DataFrame) -> DataFrame:
    """Return one issue per export row that an import would drop, and per cell that it would set to null or reject."""

    def build_issue_struct(name: str, cell: str, problem: str) -> str:
        return (
            f"named_struct('column_name', {name}, 'cell', {cell}, 'problem', {problem})"
        )

    def build_cell_check(columns: list[str], problem: str, is_invalid_sql: str) -> str:
        issue_sql = build_issue_struct(
            f"array{to_sql_list(columns)}[place]", "cell", repr(problem)
        )
        issue_array_sql = f"transform(array({', '.join(columns)}), (cell, place) -> IF(cell != '' AND {is_invalid_sql}, {issue_sql}, NULL))"
        return f"array_compact({issue_array_sql})"

    cell_checks = [
        build_cell_check(
            CELLS_BY_TYPE["date"], "bad_date", f"{cells.parse_date('cell')} IS NULL"
        ),
        build_cell_check(
            CELLS_BY_TYPE["boolean"], "bad_flag", f"{cells.parse_flag('cell')} IS NULL"
        ),
        build_cell_check(
            ["gender"], "bad_gender", f"cell NOT IN {to_sql_list(GENDERS)}"
        ),
    ]
    is_blank_sql = f"concat_ws('', {', '.join(CELL_TYPES)}) = ''"
    missing_name_issue = build_issue_struct(
        "'full_name'", "full_name", f"IF({is_blank_sql}, 'blank_row', 'no_name')"
    )
    return (
        exports.selectExpr(
            *ROW_ID_COLUMNS,
            f"IF({HAS_NAME}, concat({', '.join(cell_checks)}), array({missing_name_issue})) AS findings",
        )
        .selectExpr(*ROW_ID_COLUMNS, "inline_outer(findings)")
        .filter("problem IS NOT NULL")
        .distinct()
    )
