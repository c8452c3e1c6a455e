"""Audit Parquet tables against the domain, check and foreign key constraints a database would enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flockroll.functions.values import to_sql_list
from flockroll.operators.tables import union_all
from flockroll.vocabulary import (
    ASSIGNMENT_STATUSES,
    GENDERS,
    HOUSEHOLD_STATUSES,
    INTERVIEW_GROUP,
    MEMBER_STATUSES,
    TASK_PRIORITIES,
    TASK_STATUSES,
    VISIT_TYPES,
)


@dataclass(frozen=True)
class Check:
    """A SQL condition that must not be false for any row of a table. Violations are reported on ``column``."""

    table: str
    column: str
    rule: str
    condition: str


@dataclass(frozen=True)
class ForeignKey:
    """A column whose values must be ids of the ``parent`` table."""

    table: str
    column: str
    parent: str


def domain(table: str, column: str, allowed_values: Sequence[str]) -> Check:
    """Build a check that a column contains only the allowed values."""
    return Check(table, column, "domain", f"{column} IN {to_sql_list(allowed_values)}")


CHECKS = (
    domain("households", "activity_status", HOUSEHOLD_STATUSES),
    domain("members", "lcr_status", MEMBER_STATUSES),
    domain("members", "gender", GENDERS),
    domain("calling_assignments", "status", ASSIGNMENT_STATUSES),
    domain("calling_assignments", "interview_assigned_group", [INTERVIEW_GROUP]),
    domain("visits", "visit_type", VISIT_TYPES),
    domain("tasks", "status", TASK_STATUSES),
    domain("tasks", "priority", TASK_PRIORITIES),
    Check(
        "calling_assignments",
        "interview_assigned_group",
        "single_target",
        "interview_assigned_to IS NULL OR interview_assigned_group IS NULL",
    ),
)

FOREIGN_KEYS = (
    ForeignKey("members", "household_id", "households"),
    ForeignKey("member_contact_changes", "member_id", "members"),
    ForeignKey("calling_assignments", "household_id", "households"),
    ForeignKey("calling_assignments", "member_id", "members"),
    ForeignKey("calling_assignments", "calling_id", "callings"),
    ForeignKey("calling_assignments", "interview_assigned_to", "app_users"),
    ForeignKey("calling_assignments", "released_by", "app_users"),
    ForeignKey("calling_assignments", "archived_by", "app_users"),
    ForeignKey("ministering_assignments", "household_id", "households"),
    ForeignKey("ministering_assignments", "minister_member_id", "members"),
    ForeignKey("visits", "household_id", "households"),
    ForeignKey("visits", "member_id", "members"),
    ForeignKey("tasks", "household_id", "households"),
    ForeignKey("tasks", "member_id", "members"),
    ForeignKey("tasks", "visit_id", "visits"),
)


def _explode_table_entries(
    tables: Mapping[str, DataFrame], entries: Sequence[tuple[str, str]], aliases: str
) -> DataFrame:
    """Scan each table once, exploding every row per matching entry. Entries are (table name, SQL struct) pairs."""
    return union_all(
        tables[table_name].selectExpr(
            f"'{table_name}' AS table_name",
            "id AS row_id",
            f"inline(array({', '.join(struct_expr for table, struct_expr in entries if table == table_name)})) AS ({aliases})",
        )
        for table_name in dict.fromkeys(table for table, _ in entries)
    )


def find_check_violations(
    tables: Mapping[str, DataFrame], checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Return one row per input row and failed check. As in SQL, a null result passes."""
    entries = [
        (
            c.table,
            f"struct('{c.column}' AS c, '{c.rule}' AS r, string({c.column}) AS v, ({c.condition}) AS ok)",
        )
        for c in checks
    ]
    return (
        _explode_table_entries(tables, entries, "column_name, rule, bad_value, holds")
        .filter("NOT holds")
        .drop("holds")
    )


def find_foreign_key_violations(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return one row per non-null foreign key with no matching parent row. All keys are checked in a single join."""
    entries = [
        (fk.table, f"struct('{fk.column}' AS c, '{fk.parent}' AS p, {fk.column} AS v)")
        for fk in foreign_keys
    ]
    parent_ids = union_all(
        tables[parent].selectExpr(f"'{parent}' AS parent", "id AS bad_value")
        for parent in dict.fromkeys(fk.parent for fk in foreign_keys)
    )
    return (
        _explode_table_entries(tables, entries, "column_name, parent, bad_value")
        .filter("bad_value IS NOT NULL")
        .join(
            parent_ids.withColumn("found", lit(True)), ["parent", "bad_value"], "left"
        )
        .filter("found IS NULL")
        .selectExpr(
            "table_name", "row_id", "column_name", "'reference' AS rule", "bad_value"
        )
    )
