"""Status counts and migration of retired statuses. Household and member statuses are independent of each other."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lit, row_number

from flockroll.functions.people import migrate_status
from flockroll.functions.values import to_sql_list
from flockroll.operators.matching import roster_members
from flockroll.operators.tables import union_all
from flockroll.vocabulary import (
    HOUSEHOLD_STATUSES,
    MEMBER_STATUSES,
    RETIRED_HOUSEHOLD_STATUSES,
    RETIRED_MEMBER_STATUSES,
)


def _union_statuses(households: DataFrame, members: DataFrame) -> DataFrame:
    return households.selectExpr(
        "'household' AS entity", "unit_id", "activity_status AS status"
    ).unionByName(
        members.selectExpr("'member' AS entity", "unit_id", "lcr_status AS status")
    )


def count_statuses(households: DataFrame, members: DataFrame) -> DataFrame:
    """Count households and non-Friend members by status, per unit and overall (null unit), ranked largest first."""
    counts = (
        _union_statuses(households, roster_members(members))
        .groupBy("entity", "unit_id", "status")
        .count()
        .selectExpr(
            "entity", "explode(array(unit_id, NULL)) AS unit_id", "status", "count"
        )
        .groupBy("entity", "unit_id", "status")
        .agg(F.sum("count").alias("n"))
    )
    rank_window = Window.partitionBy("entity", "unit_id").orderBy(
        desc("n"), asc_nulls_last("status")
    )
    return counts.withColumn("seq", row_number().over(rank_window))


def migrate_households(households: DataFrame) -> DataFrame:
    """Replace retired household statuses in both the current and prior status columns."""
    status_cols = ("activity_status", "prior_activity_status")
    return households.withColumns(
        {name: migrate_status(name, RETIRED_HOUSEHOLD_STATUSES) for name in status_cols}
    )


def migrate_members(members: DataFrame) -> DataFrame:
    """Replace retired member statuses."""
    return members.withColumn(
        "lcr_status", migrate_status("lcr_status", RETIRED_MEMBER_STATUSES)
    )


def audit_status_migration(households: DataFrame, members: DataFrame) -> DataFrame:
    """Report each household's and member's status before and after migration, and whether the new one is valid."""

    def build_audit_rows(
        entity: str,
        migrated: DataFrame,
        status_col: str,
        prior_sql: str,
        valid_statuses: Sequence[str],
    ) -> DataFrame:
        return migrated.selectExpr(
            f"'{entity}' AS entity",
            "id",
            "unit_id",
            "old_status",
            f"{status_col} AS new_status",
            f"{prior_sql} AS new_prior_status",
            f"({status_col} IN {to_sql_list(valid_statuses)}) IS NOT FALSE AS is_valid",
        )

    new_households = migrate_households(
        households.withColumn("old_status", col("activity_status"))
    )
    new_members = migrate_members(members.withColumn("old_status", col("lcr_status")))
    return build_audit_rows(
        "household",
        new_households,
        "activity_status",
        "prior_activity_status",
        HOUSEHOLD_STATUSES,
    ).union(
        build_audit_rows(
            "member", new_members, "lcr_status", "string(NULL)", MEMBER_STATUSES
        )
    )


def compare_migration_counts(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Count household and member rows by status before and after a migration."""
    return (
        union_all(
            _union_statuses(tables["households"], tables["members"]).withColumn(
                "is_before", lit(tables is before)
            )
            for tables in (before, after)
        )
        .groupBy("entity", "status")
        .agg(
            expr("count_if(is_before) AS rows_before"),
            expr("count_if(NOT is_before) AS rows_after"),
        )
    )
