"""Shared helpers for app request handlers.

A handler validates requests and returns each one with an ``outcome``: the action taken or the
rejection reason. A second function applies the accepted requests to the stored tables. Requests are
ordered by ``requested_at``, then ``request_id``, regardless of delivery time. When two logs are
read, the log name in ``source`` is the final tiebreaker.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from flockroll.functions.values import ColumnOrName, is_true
from flockroll.operators.sizes import stage_for_reuse
from flockroll.operators.tables import lookup_columns, narrowed_to

REQUEST_ORDER = ("requested_at", "request_id")

# Outcomes of valid requests. Any other outcome is a rejection reason.
ACCEPTED_OUTCOMES = ("applied", "added", "created", "deleted", "superseded")


def get_requests_by_type(
    requests: DataFrame, request_type: str, *target_tables: str
) -> DataFrame:
    """Filter requests by type and, optionally, target table, deduplicating repeated deliveries."""
    filtered = requests.filter(col("request_type") == request_type)
    if target_tables:
        filtered = filtered.filter(col("target_table").isin(*target_tables))
    return filtered.drop("received_at").distinct()


def with_actor(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``signed_in``, ``actor_role`` and ``actor_name``. Users from other units are treated as not signed in.

    Requests that already have these columns keep their point-in-time values.
    """
    if "signed_in" in requests.columns:
        return requests
    enriched = lookup_columns(
        requests,
        users,
        "actor_id",
        same_unit=True,
        signed_in=lit(True),
        actor_role="role",
        actor_name="full_name",
    )
    return enriched.fillna(False, ["signed_in"])


def with_target(
    requests: DataFrame, table: DataFrame, **wanted: ColumnOrName
) -> DataFrame:
    """Look up each request's target row within its unit, adding ``has_target`` and the ``wanted`` columns."""
    targets = narrowed_to(table, requests, "target_id")
    enriched = lookup_columns(
        requests, targets, "target_id", same_unit=True, has_target=lit(True), **wanted
    )
    return enriched.fillna(False, ["has_target"])


def actor_has_role(*roles: str) -> Column:
    """Check whether the actor has any of the given roles."""
    return col("actor_role").isin(*roles)


def apply_validation_rules(
    requests: DataFrame, passed: str | None = None, **rules: ColumnOrName
) -> DataFrame:
    """Set each pending request's ``outcome`` to the name of the first rule it fails.

    A request that satisfies every rule gets ``passed``, or stays pending (null outcome) if that is None.
    """
    existing_outcome = ["outcome"] if "outcome" in requests.columns else []
    failures = [
        when(~is_true(condition), reason) for reason, condition in rules.items()
    ]
    return requests.withColumn(
        "outcome", coalesce(*existing_outcome, *failures, lit(passed).cast("string"))
    )


def _accept_one_per_key(
    requests: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    loser: str,
    passed: str | None,
) -> DataFrame:
    requests = stage_for_reuse(requests)
    id_cols = [name for name in ("request_id", "source") if name in requests.columns]
    accepted_ids = (
        requests.filter("outcome IS NULL")
        .groupBy(*keys)
        .agg(expr(f"{agg_func}(struct(requested_at, {', '.join(id_cols)})) AS winner"))
        .selectExpr(*(f"winner.{name}" for name in id_cols), "true AS wins")
    )
    return apply_validation_rules(
        requests.join(accepted_ids, id_cols, "left"), passed, **{loser: "wins"}
    ).drop("wins")


def accept_first_per_key(
    requests: DataFrame,
    keys: Sequence[str],
    passed: str | None,
    loser: str = "repeated",
) -> DataFrame:
    """Accept the earliest pending request per key and reject the rest with the ``loser`` outcome."""
    return _accept_one_per_key(requests, keys, "min", loser, passed)


def accept_last_per_key(
    requests: DataFrame, keys: Sequence[str], passed: str | None = "applied"
) -> DataFrame:
    """Accept the latest pending request per key and mark the rest as superseded."""
    return _accept_one_per_key(requests, keys, "max", "superseded", passed)


def latest_request_agg(*value_exprs: str, where: str = "true") -> Column:
    """Aggregate to a struct of the timestamp, ID and ``value_exprs`` of the latest request matching ``where``."""
    return expr(
        f"max(struct({', '.join([*REQUEST_ORDER, *value_exprs])})) FILTER (WHERE {where})"
    )


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests, with ``outcome`` renamed to ``reason``."""
    return validated.filter(~col("outcome").isin(*ACCEPTED_OUTCOMES)).withColumnRenamed(
        "outcome", "reason"
    )
