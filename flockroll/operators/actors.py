"""Point-in-time lookup of each request's actor, accounting for earlier role changes and user deletions.

Only a bishop can make these changes, and whether an actor is a bishop depends on prior changes. All changes are
therefore validated together, iterating to a fixed point. Each outcome depends only on earlier requests, so the
result matches sequential processing. This takes one iteration per change in the longest dependency chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull, struct

from flockroll.functions.payloads import parse_json_object
from flockroll.functions.values import is_true, to_sql_list
from flockroll.operators.requests import (
    REQUEST_ORDER,
    actor_has_role,
    with_actor,
    with_target,
)
from flockroll.operators.sizes import has_hot_key
from flockroll.operators.skew import forward_fill
from flockroll.sources.scratch import stage_and_measure
from flockroll.vocabulary import ASSIGNABLE_ROLES

ACTOR_COLUMNS = ("signed_in", "actor_role", "actor_name")
ORDER_COLUMNS = (*REQUEST_ORDER, "source")


def _apply_prior_actor_changes(
    requests: DataFrame, changes: DataFrame, is_skewed: bool
) -> DataFrame:
    """Derive ``ACTOR_COLUMNS`` from the ``stored`` values and the changes to the actor that precede each request."""
    change_columns = {
        "was_deleted": expr("IF(request_type = 'delete_user', true, NULL)"),
        "given_role": col("new_value"),
        "given_name": parse_json_object("payload", "full_name")["full_name"],
    }
    change_events = changes.withColumns(change_columns).selectExpr(
        "unit_id", "target_id AS actor_id", *ORDER_COLUMNS, *change_columns
    )
    events = requests.unionByName(change_events, allowMissingColumns=True).withColumn(
        "is_change", isnull("request_type")
    )
    filled = forward_fill(
        events,
        ["actor_id", "unit_id"],
        [*ORDER_COLUMNS, "is_change"],
        list(change_columns),
        is_skewed,
    ).filter("NOT is_change")
    return filled.selectExpr(
        *requests.columns,
        "stored.signed_in AND was_deleted IS NULL AS signed_in",
        "IF(was_deleted, NULL, coalesce(given_role, stored.actor_role)) AS actor_role",
        "IF(was_deleted, NULL, coalesce(given_name, stored.actor_name)) AS actor_name",
    )


def with_actor_as_of_request(
    requests: DataFrame, changes: DataFrame, users: DataFrame
) -> DataFrame:
    """Add the ``with_actor`` columns, applying earlier valid ``changes`` (``set_role``, ``delete_user``)."""

    def with_stored_actor(df: DataFrame) -> DataFrame:
        return with_actor(df, users).select(
            *df.columns, struct(*ACTOR_COLUMNS).alias("stored")
        )

    is_well_formed = f"""has_target AND CASE request_type
        WHEN 'set_role' THEN new_value IN {to_sql_list(ASSIGNABLE_ROLES)}
        WHEN 'delete_user' THEN target_id != actor_id
    END"""
    changes = with_stored_actor(with_target(changes, users).filter(is_well_formed))
    initial_changes = changes.selectExpr(
        "*", "stored.actor_role <=> 'bishop' AS counts"
    )
    changes, metrics = stage_and_measure(initial_changes, moved=count("*"))
    is_skewed = has_hot_key(
        requests.select("actor_id").union(changes.select("target_id")), ["actor_id"]
    )
    while metrics["moved"]:
        validated = _apply_prior_actor_changes(
            changes.withColumn("counted", col("counts")),
            changes.filter("counts"),
            is_skewed,
        )
        validated = validated.withColumn(
            "counts", is_true(actor_has_role("bishop"))
        ).drop(*ACTOR_COLUMNS)
        changes, metrics = stage_and_measure(
            validated, moved=count_if(col("counts") != col("counted"))
        )
    return _apply_prior_actor_changes(
        with_stored_actor(requests), changes.filter("counts"), is_skewed
    ).drop("stored")
