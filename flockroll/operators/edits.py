"""Validate and apply requests that update a single field or delete a row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, try_element_at

from flockroll.functions.people import get_contact_value, is_friend
from flockroll.functions.values import empty_to_null, to_sql_list, deterministic_uuid
from flockroll.operators.late_writes import is_current
from flockroll.operators.policies import DELETABLE_TABLES, is_write_allowed
from flockroll.operators.requests import (
    REQUEST_ORDER,
    accept_first_per_key,
    accept_last_per_key,
    latest_request_agg,
    apply_validation_rules,
    with_actor,
    with_target,
)
from flockroll.operators.sizes import has_hot_key
from flockroll.operators.skew import with_previous
from flockroll.operators.tables import (
    align_to_schema,
    narrowed_to,
    union_all,
    update_rows,
)
from flockroll.schemas import TABLES
from flockroll.vocabulary import (
    ADDRESS_FIELDS,
    CONTACT_FIELDS,
    HOUSEHOLD_STATUSES,
    MEMBER_STATUSES,
    MOVEOUT_FLAG,
    TASK_STATUSES,
)

# Fields the app may edit and their allowed values, by request target. None allows any value.
EDITABLE_FIELDS = {
    "members": {"lcr_status": MEMBER_STATUSES, "notes": None},
    "households": {
        "activity_status": tuple(
            status for status in HOUSEHOLD_STATUSES if status != MOVEOUT_FLAG
        ),
        **dict.fromkeys(ADDRESS_FIELDS),
    },
    "tasks": {"status": TASK_STATUSES},
    "member_contact_changes": {"synced_to_lcr": ("true",)},
    "profiles": {"full_name": None},
}


def stored_table(target_table: str) -> str:
    """Return the physical table name for a request target. Profiles are stored in ``app_users``."""
    return "app_users" if target_table == "profiles" else target_table


def validate_contact_edits(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Validate edits to member contact fields and add the ``old_value`` that each one replaces."""
    enriched = with_target(
        requests, members, contacts=array(*CONTACT_FIELDS), of_friend=is_friend()
    )
    validated = apply_validation_rules(
        enriched,
        "applied",
        no_target="has_target",
        bad_field=col("field_name").isin(*CONTACT_FIELDS),
        superseded=is_current(requests),
    )
    written_value = expr("IF(outcome = 'applied', coalesce(new_value, ''), NULL)")
    prepared = validated.withColumns(
        {"stored_value": get_contact_value("contacts"), "written": written_value}
    ).drop("contacts")
    partition_keys = ["unit_id", "target_id", "field_name"]
    with_previous_value = with_previous(
        prepared,
        partition_keys,
        REQUEST_ORDER,
        "written",
        "earlier",
        hot=has_hot_key(requests, partition_keys),
    )
    old_value = empty_to_null(coalesce("earlier", "stored_value"))
    return with_previous_value.withColumn("old_value", old_value).drop(
        "written", "earlier", "stored_value"
    )


def build_contact_change_log(judged: DataFrame) -> DataFrame:
    """Build a pending contact change for each edit that changed a non-Friend's value. Keeps ``request_id``."""
    changes = judged.filter("outcome = 'applied' AND NOT of_friend").selectExpr(
        "request_id",
        "unit_id",
        "target_id AS member_id",
        "field_name",
        "old_value",
        "nullif(new_value, '') AS new_value",
        "actor_id AS changed_by",
        "requested_at AS changed_at",
        "false AS synced_to_lcr",
    )
    effective_changes = changes.filter(
        "old_value IS DISTINCT FROM new_value"
    ).withColumn("id", deterministic_uuid("change", "request_id"))
    return align_to_schema("member_contact_changes", effective_changes, "request_id")


def _apply_field_edits(
    table: str,
    rows: DataFrame,
    accepted: DataFrame,
    fields: list[str],
    extra_exprs: dict[str, Column] | None = None,
) -> DataFrame:
    """Set each field of each row to the value from its latest accepted request."""
    changes = accepted.groupBy(col("target_id").alias("id")).agg(
        *(
            latest_request_agg(
                "new_value", "actor_id", where=f"field_name = '{name}'"
            ).alias(name)
            for name in fields
        )
    )
    update_exprs = {
        name: expr(
            f"IF(change.{name} IS NULL, {name}, CAST(change.{name}.new_value AS {TABLES[table][name]}))"
        )
        for name in fields
    }
    return update_rows(rows, changes, update_exprs | (extra_exprs or {}))


def apply_contact_edits(members: DataFrame, judged: DataFrame) -> DataFrame:
    """Apply accepted contact field edits to members."""
    return _apply_field_edits(
        "members", members, judged.filter("outcome = 'applied'"), list(CONTACT_FIELDS)
    )


def _normalize_editable_rows(target: str, rows: DataFrame) -> DataFrame:
    """Project a table to a common schema, with a ``stored`` map of each editable field's value as a string.

    Users without a role have no profile and are excluded.
    """
    map_args_sql = ", ".join(
        f"'{name}', string({name})" for name in EDITABLE_FIELDS[target]
    )
    existing = rows.filter("role IS NOT NULL") if target == "profiles" else rows
    return existing.withColumn(
        "of_friend", is_friend() if target == "members" else lit(False)
    ).selectExpr(
        f"'{target}' AS target_table",
        "unit_id",
        "id",
        "of_friend",
        f"map({map_args_sql}) AS stored",
    )


def _value_is_allowed() -> Column:
    """Return whether a request's value is allowed for its target field, or null if the field is not editable."""
    when_clauses = " ".join(
        f"WHEN target_table = '{target}' AND field_name = '{name}' "
        + (
            f"THEN (new_value IN {to_sql_list(allowed_values)}) IS TRUE"
            if allowed_values
            else "THEN true"
        )
        for target, fields in EDITABLE_FIELDS.items()
        for name, allowed_values in fields.items()
    )
    return expr(f"CASE {when_clauses} END")


def validate_field_edits(
    requests: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    """Accept the latest valid edit per row and field. Adds ``old_value`` and ``written_value``."""
    editable_rows = union_all(
        _normalize_editable_rows(target, tables[stored_table(target)])
        for target in EDITABLE_FIELDS
    )
    targets = narrowed_to(editable_rows, requests, "target_id").withColumnRenamed(
        "id", "target_id"
    )
    validated = apply_validation_rules(
        requests.join(targets, ["target_id", "target_table", "unit_id"], "left"),
        bad_field=_value_is_allowed().isNotNull(),
        no_target=col("of_friend").isNotNull(),
        bad_value=_value_is_allowed()
        & expr("NOT (of_friend AND field_name = 'lcr_status')"),
        superseded=is_current(requests),
    )
    with_stored_value = validated.withColumn(
        "stored", try_element_at("stored", "field_name")
    )
    return (
        accept_last_per_key(
            with_stored_value, ["target_table", "target_id", "field_name"]
        )
        .selectExpr(
            "*",
            "IF(outcome = 'applied', stored, NULL) AS old_value",
            "IF(outcome = 'applied', new_value, NULL) AS written_value",
        )
        .drop("stored")
    )


def apply_field_edits(rows: DataFrame, judged: DataFrame, target: str) -> DataFrame:
    """Apply accepted edits to one editable table. Each edit affects only its target row: statuses never cascade."""
    audit_columns = {
        "member_contact_changes": {
            "synced_at": col("change.synced_to_lcr.requested_at"),
            "synced_by": col("change.synced_to_lcr.actor_id"),
        }
    }
    accepted = judged.filter(f"outcome = 'applied' AND target_table = '{target}'")
    return _apply_field_edits(
        stored_table(target),
        rows,
        accepted,
        list(EDITABLE_FIELDS[target]),
        audit_columns.get(target),
    )


def validate_deletions(
    requests: DataFrame, users: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    """Accept the first delete request per row, for tables whose policies allow deletion."""
    deletable_rows = union_all(
        tables[name].selectExpr(
            f"'{name}' AS target_table",
            "unit_id",
            "id AS target_id",
            "true AS has_target",
        )
        for name in DELETABLE_TABLES
    )
    validated = apply_validation_rules(
        with_actor(requests, users).join(
            deletable_rows, ["target_table", "unit_id", "target_id"], "left"
        ),
        denied=is_write_allowed() & (col("verb") == "delete"),
        no_target="has_target",
    )
    return accept_first_per_key(validated, ["target_table", "target_id"], "deleted")


def apply_removals(rows: DataFrame, judged: DataFrame, target: str) -> DataFrame:
    """Remove the rows of one table that have an accepted delete request."""
    deletions = judged.filter(f"outcome = 'deleted' AND target_table = '{target}'")
    return rows.join(deletions.selectExpr("target_id AS id"), "id", "left_anti")
