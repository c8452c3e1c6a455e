"""Data quality checks for matching and imports: duplicate keys, nulled fields, empty households and stale names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from flockroll.functions.people import is_friend, match_key, resolve_synced_names
from flockroll.functions.values import ColumnOrName, column, to_sql_list
from flockroll.operators.matching import roster_members


def find_duplicate_keys(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Return duplicate keys with their ``occurrences`` count. Nulls are treated as equal."""
    return (
        df.groupBy(*keys).agg(count("*").alias("occurrences")).filter("occurrences > 1")
    )


def find_ambiguous_match_keys(members: DataFrame, records: DataFrame) -> DataFrame:
    """Find keys from either matching pass shared by multiple stored members, or multiple records, in a unit."""

    def unpivot_match_keys(
        df: DataFrame, side: str, name_col: ColumnOrName, household_col: str
    ) -> DataFrame:
        return df.withColumn("name", column(name_col)).selectExpr(
            "unit_id",
            f"""stack(2, '{side}_name', name, string(NULL), '{side}_fallback', preferred_name, {household_col})
                AS (key_kind, value_1, value_2)""",
        )

    stored_keys = unpivot_match_keys(
        roster_members(members), "stored", match_key(), "household_id"
    )
    all_keys = stored_keys.unionByName(
        unpivot_match_keys(records, "export", "full_name", "household_name")
    )
    return find_duplicate_keys(all_keys, all_keys.columns)


def count_nulls(
    members: DataFrame, units: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Count non-Friend ``members`` and their ``nulls`` for each given unit and field."""
    non_null_counts = expr(
        f"array({', '.join(f'count({field})' for field in fields)}) AS filled"
    )
    counts = (
        roster_members(members)
        .groupBy("unit_id")
        .agg(count("*").alias("n"), non_null_counts)
    )
    return (
        units.select("unit_id")
        .join(counts, "unit_id", "left")
        .selectExpr(
            "*", f"posexplode(array{to_sql_list(fields)}) AS (place, field_name)"
        )
        .selectExpr(
            "unit_id",
            "field_name",
            "coalesce(n, 0) AS members",
            "coalesce(n - filled[place], 0) AS nulls",
        )
    )


def compare_null_counts(
    before: DataFrame, after: DataFrame, units: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Compare null counts between two member snapshots. A spike in one field suggests a broken export or parser."""
    before_counts = count_nulls(before, units, fields).toDF(
        "unit_id", "field_name", "members_before", "nulls_before"
    )
    after_counts = count_nulls(after, units, fields).toDF(
        "unit_id", "field_name", "members_after", "nulls_after"
    )
    return before_counts.join(after_counts, ["unit_id", "field_name"]).selectExpr(
        "*", "nulls_after - nulls_before AS rise"
    )


def count_people(households: DataFrame, members: DataFrame) -> DataFrame:
    """Count members and Friends per household, flagging households with neither as orphans."""
    counts = members.groupBy(col("household_id").alias("id")).agg(
        count_if(~is_friend()).alias("member_count"),
        count_if(is_friend()).alias("friend_count"),
    )
    return (
        households.select("id", "unit_id", "household_name")
        .join(counts, "id", "left")
        .fillna(0, ["member_count", "friend_count"])
        .selectExpr(
            "*",
            "member_count + friend_count AS people",
            "member_count + friend_count = 0 AS is_orphan",
        )
    )


def preview_name_sync(members: DataFrame) -> DataFrame:
    """Preview each member's synced names for both an insert and an update of their row."""
    return (
        members.selectExpr("*", "explode(array('insert', 'update')) AS operation")
        .withColumn("synced", resolve_synced_names("operation"))
        .selectExpr(
            "id",
            "operation",
            "synced.full_name",
            "synced.original_full_name",
            "NOT (synced.full_name <=> full_name AND synced.original_full_name <=> original_full_name) AS changed",
        )
    )
