"""Prevent late-arriving edits from overwriting newer edits applied by an earlier run.

Within a run, requests are sorted by event time. Across runs, the request log provides the latest write time for
every field of every row, regardless of request type. An edit skips any field that has a newer write. This gives
field-level last-write-wins semantics, so the final value does not depend on how edits are split across runs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_intersect,
    col,
    collect_list,
    explode,
    expr,
    json_object_keys,
    lit,
    struct,
    when,
)

from flockroll.functions.values import ColumnOrName, column, is_true
from flockroll.operators.requests import REQUEST_ORDER
from flockroll.operators.skew import skew_join
from flockroll.schemas import ROSTER_FIELDS

EDIT_TYPES = ("edit_contact", "edit_field", "edit_friend")
TARGET_ROW_KEY = ["target_id", "unit_id", "written_table"]


def _with_table_and_time(edits: DataFrame) -> DataFrame:
    written_table = expr("IF(request_type = 'edit_field', target_table, 'members')")
    return edits.withColumns(
        {"written_table": written_table, "made": struct(*REQUEST_ORDER, "source")}
    )


def _written_fields() -> Column:
    """Return the fields an edit writes: payload fields plus ``updated_at`` for ``edit_friend``, else ``field_name``."""
    payload_fields = array_intersect(
        json_object_keys("payload"), lit(["full_name", *ROSTER_FIELDS])
    )
    is_friend_edit = col("request_type") == "edit_friend"
    return when(is_friend_edit, array_append(payload_fields, "updated_at")).otherwise(
        array("field_name")
    )


def get_field_write_times(request_log: DataFrame) -> DataFrame:
    """Return ``clocks`` per edited row: each written ``field`` and the event time (``made``) of its latest applied edit.

    The array has at most one entry per column, regardless of how often the row was edited.
    """
    applied_edits = request_log.filter(
        (col("outcome") == "applied") & col("request_type").isin(*EDIT_TYPES)
    )
    return (
        _with_table_and_time(applied_edits)
        .select(*TARGET_ROW_KEY, "made", explode(_written_fields()).alias("field"))
        .groupBy(*TARGET_ROW_KEY, "field")
        .agg(F.max("made").alias("made"))
        .groupBy(*TARGET_ROW_KEY)
        .agg(collect_list(struct("field", "made")).alias("clocks"))
    )


def with_superseded_fields(edits: DataFrame, request_log: DataFrame) -> DataFrame:
    """Add ``overtaken``, the fields of each edit's target row that have a newer write in ``request_log``."""
    with_write_times = skew_join(
        _with_table_and_time(edits),
        get_field_write_times(request_log),
        TARGET_ROW_KEY,
        "left",
    )
    return with_write_times.selectExpr(
        *edits.columns, "filter(clocks, clock -> clock.made > made).field AS overtaken"
    )


def is_current(edits: DataFrame, field: ColumnOrName = "field_name") -> Column:
    """Check that no newer write supersedes the edit to ``field``. Always true if ``edits`` has no ``overtaken`` column."""
    if "overtaken" not in edits.columns:
        return lit(True)
    return ~is_true(array_contains("overtaken", column(field)))
