"""User administration, restricted to a unit's bishop."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_first,
    expr,
    lit,
    struct,
    when,
)

from flockroll.functions.payloads import parse_json_object
from flockroll.functions.values import to_sql_list
from flockroll.operators.requests import (
    REQUEST_ORDER,
    actor_has_role,
    accept_first_per_key,
    latest_request_agg,
    apply_validation_rules,
    with_actor,
    with_target,
)
from flockroll.operators.sizes import is_small
from flockroll.operators.skew import number_within_unit, spread_join
from flockroll.operators.tables import lookup_columns
from flockroll.vocabulary import ASSIGNABLE_ROLES, OFFICE_ROLES, SENIOR_ROLES

# Maps each capability to the SQL predicate that a user's row must satisfy.
CAPABILITIES = {
    "interview": "can_interview AND role IS NOT NULL",
    "manage_friends": f"role IN {to_sql_list(OFFICE_ROLES)}",
    "see_map": f"role IN {to_sql_list(SENIOR_ROLES)}",
}


def list_capabilities(users: DataFrame) -> DataFrame:
    """Return one row per user and granted capability."""
    capabilities_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in CAPABILITIES.items()
    )
    exploded = users.selectExpr(
        "id AS user_id",
        f"explode(array({capabilities_sql})) AS capability",
        "unit_id",
        "role",
        "full_name",
    )
    return exploded.filter("capability IS NOT NULL")


def list_users_for_bishops(users: DataFrame) -> DataFrame:
    """List the users in each bishop's unit, newest first. Each unit is ranked once, however many bishops it has."""
    detail_cols = ["email", "created_at", "last_sign_in_at", "role", "full_name"]
    accounts = users.fillna("none", ["role"]).selectExpr(
        "unit_id", "id AS user_id", *detail_cols
    )
    numbered = number_within_unit(
        accounts, [desc_nulls_first("created_at"), "user_id"], users
    )
    bishops = users.filter("role = 'bishop'").selectExpr("unit_id", "id AS viewer_id")
    return spread_join(numbered, bishops, ["unit_id"], is_small(users)).select(
        "viewer_id", "user_id", "seq", *detail_cols
    )


def validate_role_changes(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Accept a bishop's requests to give a user in the unit an assignable role. Permissions use pre-batch roles."""
    parsed = requests.withColumn(
        "given_name", parse_json_object("payload", "full_name")["full_name"]
    )
    return apply_validation_rules(
        with_target(with_actor(parsed, users), users),
        "applied",
        denied=actor_has_role("bishop"),
        no_target="has_target",
        bad_value=col("new_value").isin(*ASSIGNABLE_ROLES),
    )


def apply_role_changes(users: DataFrame, judged: DataFrame) -> DataFrame:
    """Apply each user's latest accepted role and name. ``action`` records whether a profile was inserted or updated."""
    changes = (
        judged.filter("outcome = 'applied'")
        .groupBy(col("target_id").alias("id"))
        .agg(
            latest_request_agg("new_value")["new_value"].alias("new_role"),
            latest_request_agg("given_name", where="given_name IS NOT NULL")[
                "given_name"
            ].alias("new_name"),
        )
    )
    update_exprs = {
        "role": coalesce("new_role", "role"),
        "full_name": coalesce("new_name", "full_name"),
        "action": expr(
            "CASE WHEN new_role IS NULL THEN 'none' WHEN role IS NULL THEN 'inserted' ELSE 'updated' END"
        ),
    }
    return (
        users.join(changes, "id", "left")
        .withColumns(update_exprs)
        .drop("new_role", "new_name")
    )


def validate_deletions(
    requests: DataFrame, users: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Accept a bishop's requests to delete another user in the unit.

    ``releases_cleared`` counts the assignments whose ``released_by`` references the deleted user.
    """
    validated = apply_validation_rules(
        with_target(with_actor(requests, users), users),
        denied=actor_has_role("bishop"),
        self=expr("target_id IS DISTINCT FROM actor_id"),
        no_target="has_target",
    )
    release_counts = assignments.groupBy(col("released_by").alias("id")).count()
    with_counts = lookup_columns(
        accept_first_per_key(validated, ["target_id"], "deleted"),
        release_counts,
        "target_id",
        releases="count",
    )
    return with_counts.selectExpr(
        "*", "IF(outcome = 'deleted', coalesce(releases, 0), 0) AS releases_cleared"
    )


def reject_deleted_targets(judged: DataFrame, deletions: DataFrame) -> DataFrame:
    """Reject applied requests whose target was removed by an earlier request in the validated ``deletions``."""
    request_order = struct(*REQUEST_ORDER)
    deleted = deletions.filter("outcome = 'deleted'").select(
        col("target_id").alias("id"), request_order.alias("time")
    )
    is_after_deletion = (col("outcome") == "applied") & (
        request_order > col("deleted_at")
    )
    outcome = when(is_after_deletion, "no_target").otherwise(col("outcome"))
    return (
        lookup_columns(judged, deleted, "target_id", deleted_at="time")
        .withColumn("outcome", outcome)
        .drop("deleted_at")
    )


def clear_releases(assignments: DataFrame, deleted: DataFrame) -> DataFrame:
    """Set an assignment's ``released_by`` to null where it references a ``deleted`` user."""
    flagged = lookup_columns(assignments, deleted, "released_by", gone=lit(True))
    return flagged.withColumn(
        "released_by", expr("IF(gone, NULL, released_by)")
    ).select(*assignments.columns)
