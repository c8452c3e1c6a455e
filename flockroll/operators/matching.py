"""Match export records to stored members.

The upstream export has no ids, so members are matched by name within their unit. Pass 1 joins the
full name to the member's match key. Pass 2 handles changed full names by falling back to the
combination of preferred name and household name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from flockroll.functions import cells
from flockroll.functions.people import is_friend, match_key
from flockroll.functions.values import (
    empty_to_null,
    is_true,
    null_safe_text_equals,
    to_sql_list,
)
from flockroll.operators.exports import PULL_KEY, ROW_ID_COLUMNS, count_dropped_rows
from flockroll.operators.skew import first_per_key, skew_join
from flockroll.operators.tables import lookup_columns
from flockroll.schemas import ROSTER_FIELDS

# Keys start with a name: sorting is fastest on a high-cardinality leading column, and a large unit's rows share one id.
NAME_KEY = ["full_name", "unit_id"]
FALLBACK_KEY = ["household_name", "preferred_key", "unit_id"]

ACTIONS = ("unchanged", "changed", "renamed", "new")


def roster_members(members: DataFrame, friends: bool = False) -> DataFrame:
    """Return the members tracked upstream (non-Friends), or only the Friends if ``friends`` is set."""
    return members.filter(is_friend() if friends else ~is_friend())


def with_household_name(members: DataFrame, households: DataFrame) -> DataFrame:
    """Add each member's ``household_name``, looked up within the member's own unit."""
    return lookup_columns(
        members,
        households,
        "household_id",
        same_unit=True,
        household_name="household_name",
    )


def build_member_snapshot(members: DataFrame, households: DataFrame) -> DataFrame:
    """Return the join keys for both matching passes and a fingerprint for each non-Friend member."""
    projected = roster_members(members).select(
        "id",
        "unit_id",
        "household_id",
        match_key().alias("match_full_name"),
        "preferred_name",
        expr(cells.field_text()).alias("field_text"),
    )
    return with_household_name(projected, households).selectExpr(
        "id",
        "unit_id",
        "match_full_name",
        "preferred_name",
        "household_name",
        f"{cells.fingerprint()} AS fingerprint",
    )


def _with_preferred_key(df: DataFrame) -> DataFrame:
    """Add a non-null join key for the preferred name that distinguishes null from the empty string."""
    return df.selectExpr("*", "coalesce('=' || preferred_name, '') AS preferred_key")


def exact_index(snapshot: DataFrame, precedence: Sequence[str] = ("id",)) -> DataFrame:
    """Build the pass 1 index of ``exact_id`` and ``stored_fingerprint`` by name and unit.

    Duplicate names resolve to the member with the highest ``precedence`` values.
    """
    deduplicated = first_per_key(
        snapshot, ["match_full_name", "unit_id"], [desc(name) for name in precedence]
    )
    return deduplicated.selectExpr(
        "unit_id",
        "match_full_name AS full_name",
        "id AS exact_id",
        "fingerprint AS stored_fingerprint",
    )


def fallback_index(
    snapshot: DataFrame, precedence: Sequence[str] = ("id",)
) -> DataFrame:
    """Build the pass 2 index of ``fallback_id`` by household and preferred name. Null preferred names compare equal."""
    with_household = _with_preferred_key(snapshot.filter("household_name IS NOT NULL"))
    deduplicated = first_per_key(
        with_household, FALLBACK_KEY, [desc(name) for name in precedence]
    )
    return deduplicated.selectExpr(*FALLBACK_KEY, "id AS fallback_id")


# The join keys and builder of each index, by the table name it can be persisted under.
MATCH_INDEXES = {
    "exact_index": (NAME_KEY, exact_index),
    "fallback_index": (FALLBACK_KEY, fallback_index),
}


def match_records(
    records: DataFrame,
    snapshot: DataFrame,
    precedence: Sequence[str] = ("id",),
    handle_skew: bool = True,
) -> DataFrame:
    """Add ``member_id``, ``match_pass`` and ``action`` (unchanged, changed, renamed or new) to each record."""
    return match_in_indexes(
        records,
        exact_index(snapshot, precedence),
        fallback_index(snapshot, precedence),
        handle_skew,
    )


def match_in_indexes(
    records: DataFrame, exact: DataFrame, fallback: DataFrame, handle_skew: bool = True
) -> DataFrame:
    """Like ``match_records``, but with prebuilt indexes. Stored indexes are not shuffled unless ``handle_skew`` is set."""

    def join_index(index: DataFrame, df: DataFrame, keys: list[str]) -> DataFrame:
        return (
            skew_join(df, index, keys, "left")
            if handle_skew
            else df.join(index, keys, "left")
        )

    joined = join_index(
        fallback,
        _with_preferred_key(join_index(exact, records, NAME_KEY)),
        FALLBACK_KEY,
    )
    return joined.selectExpr(
        *records.columns,
        "coalesce(exact_id, fallback_id) AS member_id",
        "CASE WHEN exact_id IS NOT NULL THEN 1 WHEN fallback_id IS NOT NULL THEN 2 END AS match_pass",
        """CASE
            WHEN fingerprint = stored_fingerprint THEN 'unchanged'
            WHEN exact_id IS NOT NULL THEN 'changed'
            WHEN fallback_id IS NOT NULL THEN 'renamed'
            ELSE 'new'
        END AS action""",
    )


def mark_ambiguous(diff: DataFrame) -> DataFrame:
    """Add ``ambiguous``: whether another record of the same pull matched the same member."""
    keys = [*PULL_KEY, "member_id"]
    duplicate_matches = (
        diff.filter("member_id IS NOT NULL").groupBy(*keys).count().filter("count > 1")
    )
    return skew_join(diff, duplicate_matches, keys, "left").selectExpr(
        *diff.columns, "count IS NOT NULL AS ambiguous"
    )


def record_precedence_order() -> list[Column]:
    """Return the sort order for deduplicating a member's records in a pull: changed before renamed, then row number."""
    return [
        expr("CASE action WHEN 'changed' THEN 1 WHEN 'renamed' THEN 2 ELSE 3 END"),
        col("row_no"),
    ]


def deduplicate_matches(diff: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the highest-precedence record for each matched member, assuming one pull per unit."""
    return first_per_key(
        diff.filter("member_id IS NOT NULL"),
        ["member_id", *extra_keys],
        record_precedence_order(),
    )


def summarize_diff(diff: DataFrame, exports: DataFrame, pulls: DataFrame) -> DataFrame:
    """Count the rows read and dropped, the records per action and the distinct members affected for each pull."""
    per_member = diff.groupBy(*PULL_KEY, "member_id").agg(
        *(expr(f"count_if(action = '{action}') AS {action}") for action in ACTIONS)
    )
    totals = {
        "records": f"sum({' + '.join(ACTIONS)})",
        **{f"{action}_records": f"sum({action})" for action in ACTIONS},
        "updated_members": "count_if(changed > 0)",
        "renamed_members": "count_if(renamed > 0)",
        "present_members": "count_if(new = 0)",
    }
    per_pull = per_member.groupBy(*PULL_KEY).agg(
        *(expr(f"{total} AS {name}") for name, total in totals.items())
    )
    counts = (
        count_dropped_rows(exports, pulls)
        .join(per_pull, PULL_KEY, "left")
        .fillna(0, list(totals))
    )
    return counts.selectExpr(
        *PULL_KEY, "rows_dropped + records AS rows_read", "rows_dropped", *totals
    )


def find_unmatched_records(records: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the records that neither pass matches. Fingerprints are not required."""
    exact_keys = snapshot.selectExpr(
        "unit_id", "match_full_name AS full_name"
    ).distinct()
    fallback_keys = _with_preferred_key(snapshot).select(*FALLBACK_KEY).distinct()
    unmatched = skew_join(
        _with_preferred_key(records), exact_keys, NAME_KEY, "left_anti"
    )
    return skew_join(unmatched, fallback_keys, FALLBACK_KEY, "left_anti").drop(
        "preferred_key"
    )


def list_new_arrivals(
    records: DataFrame, members: DataFrame, households: DataFrame
) -> DataFrame:
    """List the people an import would insert.

    ``known_household`` and ``friend_namesake`` flag possible duplicates of people who are already stored.
    """
    known_households = households.selectExpr(
        "unit_id", "household_name", "true AS known_household"
    ).distinct()
    friends = (
        roster_members(members, friends=True)
        .select(
            "unit_id",
            match_key().alias("full_name"),
            lit(True).alias("friend_namesake"),
        )
        .distinct()
    )
    return (
        find_unmatched_records(records, build_member_snapshot(members, households))
        .transform(skew_join, known_households, ["household_name", "unit_id"], "left")
        .transform(skew_join, friends, NAME_KEY, "left")
        .select(
            *ROW_ID_COLUMNS,
            "full_name",
            "preferred_name",
            "household_name",
            "birth_date",
            "move_in_date",
            is_true("known_household").alias("known_household"),
            is_true("friend_namesake").alias("friend_namesake"),
        )
    )


def find_unmatched_members(members: DataFrame, diff: DataFrame) -> DataFrame:
    """Return the non-Friend members with no matching record in the diff."""
    matched_ids = (
        diff.filter("member_id IS NOT NULL").selectExpr("member_id AS id").distinct()
    )
    return roster_members(members).join(matched_ids, "id", "left_anti")


def list_overwritten_values(
    records: DataFrame, members: DataFrame, households: DataFrame
) -> DataFrame:
    """Return one row per roster value that importing ``records`` would overwrite, with old and new values as strings."""
    values_expr = cells.to_string_array(ROSTER_FIELDS)
    match_columns = [
        *ROW_ID_COLUMNS,
        "full_name",
        "preferred_name",
        "household_name",
        "fingerprint",
    ]
    incoming = records.selectExpr(*match_columns, f"{values_expr} AS new_value")
    diff = match_records(incoming, build_member_snapshot(members, households))
    stored = members.selectExpr("id AS member_id", f"{values_expr} AS old_value")
    zipped_expr = f"arrays_zip(array{to_sql_list(ROSTER_FIELDS)}, old_value, new_value)"
    return (
        deduplicate_matches(diff.filter("action != 'unchanged'"))
        .join(stored, "member_id")
        .selectExpr(
            "member_id",
            "unit_id",
            "row_no",
            "action",
            f"inline({zipped_expr}) AS (field_name, old, new)",
        )
        .filter(~null_safe_text_equals("old", "new"))
        .withColumns(
            {"old_value": empty_to_null("old"), "new_value": empty_to_null("new")}
        )
        .select(
            "member_id",
            "field_name",
            "unit_id",
            "row_no",
            "action",
            "old_value",
            "new_value",
        )
    )


def get_records_to_upsert(
    records: DataFrame, members: DataFrame, households: DataFrame
) -> DataFrame:
    """Return one record per updated member plus all new records, assuming one pull per unit."""
    diff = match_records(records, build_member_snapshot(members, households)).filter(
        "action != 'unchanged'"
    )
    return first_per_key(
        diff,
        ["unit_id", "member_id", expr("IF(action = 'new', row_no, NULL)")],
        record_precedence_order(),
    )
