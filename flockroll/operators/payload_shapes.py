"""Profile JSON payloads of unknown schema using Spark's VARIANT type.

Each payload is parsed once. Its objects and arrays are then flattened level by level into one row per value,
with its path, until no nested values remain.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    when,
)

from flockroll.functions.payloads import json_type, parse_json_variant
from flockroll.functions.values import to_sql_list
from flockroll.operators.additions import FRIEND_FIELDS, TASK_FIELDS, VISIT_FIELDS
from flockroll.operators.friend_forms import FORM_FIELDS
from flockroll.operators.skew import first_per_key
from flockroll.session import with_settings
from flockroll.sources.scratch import StagedSeries

# The top-level keys that the app is expected to send, by source log and request type.
EXPECTED_KEYS = {
    ("app_requests", "add_friend"): FRIEND_FIELDS,
    ("app_requests", "add_record"): (
        *("visit_title", "visit_type", "visit_date", "summary", "attendee_ids"),
        *("task_title", "priority", "due_date"),
        *("calling_name", "organization"),
    ),
    ("app_requests", "set_role"): ("full_name",),
    ("form_requests", "edit_friend"): tuple(FORM_FIELDS),
    ("form_requests", "record_visit"): VISIT_FIELDS,
    ("form_requests", "assign_task"): TASK_FIELDS,
}

# Duplicate object keys resolve to the last value. Shredding is not worthwhile for values that are read only once.
VARIANT_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.variant.writeShredding.enabled": "false",
}
NESTING_LEVELS_PER_STEP = 4

REQUEST_KEY = ["source", "request_type", "request_id"]


def _is_expected(expected_keys: Mapping[tuple[str, str], Sequence[str]]) -> str:
    conditions = (
        f"((source, request_type) = {to_sql_list(source_and_type)} AND array_contains(array{to_sql_list(keys)}, child.key))"
        for source_and_type, keys in expected_keys.items()
        if keys
    )
    return " OR ".join(["false", *conditions])


def _with_json_type(values: DataFrame) -> DataFrame:
    """Fill in missing ``json_type`` values. Keep ``value`` only for objects and arrays that still need expanding."""
    typed = values.withColumn("json_type", coalesce("json_type", json_type("value")))
    return typed.withColumn(
        "value", when(col("json_type").isin("object", "array"), col("value"))
    )


def _expand_nested_values(values: DataFrame, is_expected: str) -> DataFrame:
    """Flatten one level of nesting, emitting each value followed by its direct children."""

    def build_struct(path: str, is_unexpected: str, value_type: str, value: str) -> str:
        return f"named_struct('path', {path}, 'stray', {is_unexpected}, 'json_type', {value_type}, 'value', {value})"

    key_path = r"path || '.' || regexp_replace(child.key, r'[.\[\\]', r'\\$0')"
    field = build_struct(
        key_path,
        f"stray OR (path = '$' AND NOT ({is_expected}))",
        "string(NULL)",
        "child.value",
    )
    element = build_struct("path || '[]'", "stray", "string(NULL)", "child")
    children = f"""CASE
        WHEN value IS NULL THEN array()
        WHEN json_type = 'array' THEN transform(CAST(value AS array<variant>), child -> {element})
        ELSE transform(map_entries(CAST(value AS map<string, variant>)), child -> {field})
    END"""
    parent = build_struct("path", "stray", "json_type", "CAST(NULL AS variant)")
    return _with_json_type(
        values.selectExpr(
            *REQUEST_KEY, f"inline_outer(concat(array({parent}), {children}))"
        )
    )


def _payload_error_type() -> Column:
    return when(isnull("payload"), "absent").when(isnull("value"), "invalid")


def audit_payloads(
    requests: DataFrame,
    expected_keys: Mapping[tuple[str, str], Sequence[str]] = EXPECTED_KEYS,
) -> DataFrame:
    """Count payload values by ``source``, request type, ``path`` and ``json_type``.

    A path is ``$`` followed by ``[]`` for an array element or ``.key`` for an object field. Dots, opening brackets
    and backslashes in keys are backslash-escaped. A null payload is ``absent``, and text that is not exactly one
    JSON value is ``invalid``. ``stray`` flags paths at or below a top-level key that is not in ``expected_keys``.
    """
    deduplicated = first_per_key(
        requests.select(*REQUEST_KEY, "payload"),
        ["request_id", "source"],
        ["request_id"],
    )
    steps = StagedSeries(requests.sparkSession)
    is_expected = _is_expected(expected_keys)
    has_more = True
    with with_settings(requests.sparkSession, VARIANT_SETTINGS):
        parsed = deduplicated.withColumn(
            "value", parse_json_variant("payload")
        ).withColumn("json_type", _payload_error_type())
        values = _with_json_type(
            parsed.selectExpr(
                *REQUEST_KEY, "'$' AS path", "false AS stray", "json_type", "value"
            )
        )
        while has_more:
            for _ in range(NESTING_LEVELS_PER_STEP):
                values = _expand_nested_values(values, is_expected)
            values = steps.stage(
                values.withColumn("is_closed", isnotnull("value"))
            ).filter("is_closed")
            has_more = not values.isEmpty()
    return (
        steps.all()
        .filter("NOT is_closed")
        .groupBy("source", "request_type", "path", "json_type", "stray")
        .agg(
            count("*").alias("value_count"),
            count_distinct("request_id").alias("request_count"),
        )
        .selectExpr("* EXCEPT (stray)", "stray")
    )
