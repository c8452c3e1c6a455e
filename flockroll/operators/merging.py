"""Merge pulls into the stored members, households and contact changes.

Each pull depends on the result of its unit's previous pull, but units are independent. Pulls are
therefore merged in batches called *waves*: every unit's first pull, then every unit's second, and so on.

Waves never process the wide member rows. They operate on a narrow index, ``people``, that holds the
match keys and references the record that last overwrote each member. The members table is rewritten
once, at the end, regardless of the number of waves.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, unix_micros, when

from flockroll.functions import cells
from flockroll.functions.people import (
    get_contact_value,
    is_expected,
    is_friend,
    is_non_terminal,
    match_key,
    is_seen_since,
)
from flockroll.functions.values import (
    vocabulary_sort_key,
    null_safe_text_equals,
    to_sql_list,
    deterministic_uuid,
)
from flockroll.operators.exports import HAS_NAME, PULL_KEY, ROW_ID_COLUMNS, ROW_KEY
from flockroll.operators.households import (
    HOUSEHOLD_KEY,
    MAX_PAIRED_NAMESAKES,
    detect_renames,
    flag_moveouts,
    compute_household_presence,
    upsert_households,
    with_household_key,
    disambiguate_households,
)
from flockroll.operators.matching import (
    deduplicate_matches,
    record_precedence_order,
    match_records,
    roster_members,
)
from flockroll.operators.sizes import is_small, largest_group_size
from flockroll.operators.skew import first_per_key, number_within_unit, skew_join
from flockroll.operators.tables import (
    align_to_schema,
    lookup_columns,
    narrowed_to,
    split_by_candidate_keys,
    union_all,
)
from flockroll.schemas import TABLES
from flockroll.sources.layout import BucketLayout
from flockroll.sources.scratch import StagedSeries, run_concurrently, stage
from flockroll.vocabulary import (
    CONTACT_FIELDS,
    IMPORT_ACTOR,
    MEMBER_STATUSES,
    NEW_MEMBER_STATUS,
)

# Duplicate names resolve to the last inserted member, then the highest id, so generated ids never break a tie.
PRECEDENCE_COLUMNS = ("origin_ts", "origin_row", "id")

# The member columns that an import never overwrites.
APP_OWNED_COLUMNS = ("lcr_status", "is_non_member", "latitude", "longitude", "notes")

_CONTACTS_EXPR = f"array({', '.join(CONTACT_FIELDS)}) AS contacts"
_REMAINING_PULLS_EXPR = "slice(upcoming, 2, size(upcoming))"
_FINGERPRINT_EXPR = "xxhash64(digest, household_name) AS fingerprint"


@dataclass(frozen=True)
class MergeResult:
    """The post-merge state of a set of units, and the combined ``diff`` of their pulls."""

    diff: DataFrame
    people: DataFrame
    households: DataFrame


def index_members(
    members: DataFrame,
    households: DataFrame,
    arrivals: DataFrame,
    layout: BucketLayout | None = None,
) -> DataFrame:
    """Build the ``people`` index of non-Friend members from the output of ``with_upcoming_pulls``.

    ``arrivals`` identifies the members inserted by earlier imports. If the households are bucketed by unit in
    ``layout``, the index is repartitioned to match before the join.
    """
    people = roster_members(members).select(
        "id",
        "unit_id",
        "household_id",
        "upcoming",
        match_key().alias("match_full_name"),
        "preferred_name",
        is_non_terminal().alias("is_expected"),
        "lcr_last_seen_at",
        F.expr(f"{cells.field_digest(cells.field_text())} AS digest"),
        F.expr("CAST(NULL AS timestamp) AS source_ts"),
        F.expr("CAST(NULL AS bigint) AS source_row"),
    )
    people_with_origin = lookup_columns(
        people, arrivals, "id", origin_ts="pull_ts", origin_row="row_no"
    )
    if layout is None:
        return with_household_key(people_with_origin, households).drop("household_id")
    household_keys = disambiguate_households(households).selectExpr(
        "id AS household_id", *HOUSEHOLD_KEY, "twin_id"
    )
    return (
        layout.arrange(people_with_origin)
        .join(household_keys, ["household_id", "unit_id"], "left")
        .drop("household_id")
    )


def has_common_names(members: DataFrame) -> bool:
    """Return whether too many members of any unit share a name to be joined pairwise."""
    names = members.select("unit_id", match_key().alias("full_name")).filter(HAS_NAME)
    return largest_group_size(names, names.columns) > MAX_PAIRED_NAMESAKES


def compute_unit_stats(
    members: DataFrame, households: DataFrame, exports: DataFrame, has_next_pull: Column
) -> DataFrame:
    """Compute each unit's ``size`` (its largest row count in any table or pull) and ``common_names`` flag.

    The flag is set if too many members share a name to be joined pairwise, either now or potentially after a
    pull that satisfies ``has_next_pull``.
    """

    def count_by_group(df: DataFrame, group_keys: list[str], name: Column) -> DataFrame:
        name_counts = df.groupBy(*group_keys, name.alias("full_name")).count()
        totals = F.expr("sum(count) AS size"), F.expr(
            f"max(IF({HAS_NAME}, count, 0)) AS namesakes"
        )
        return (
            name_counts.groupBy(*group_keys)
            .agg(*totals)
            .select("unit_id", "size", "namesakes")
        )

    source_counts = (
        count_by_group(members, ["unit_id"], match_key()),
        count_by_group(exports, PULL_KEY, when(has_next_pull, col("full_name"))),
        households.groupBy("unit_id")
        .count()
        .selectExpr("unit_id", "count AS size", "0L AS namesakes"),
    )
    common_names = (F.max("namesakes") > MAX_PAIRED_NAMESAKES).alias("common_names")
    return (
        union_all(source_counts)
        .groupBy("unit_id")
        .agg(F.max("size").alias("size"), common_names)
    )


def _match(records: DataFrame, people: DataFrame, handle_skew: bool) -> DataFrame:
    """Diff the records against the index, assigning a deterministic member id to each new record."""
    keys = records.selectExpr(
        *ROW_ID_COLUMNS,
        "upcoming",
        "full_name",
        "preferred_name",
        "household_name",
        "digest",
        _FINGERPRINT_EXPR,
    )
    diff = match_records(
        keys, people.selectExpr("*", _FINGERPRINT_EXPR), PRECEDENCE_COLUMNS, handle_skew
    ).drop("fingerprint")
    generated_id = deterministic_uuid(
        "member", "unit_id", unix_micros("pull_ts"), "row_no"
    )
    return diff.withColumn("member_id", coalesce("member_id", generated_id))


def _apply_diff_to_index(
    people: DataFrame, diff: DataFrame, renames: DataFrame, handle_skew: bool
) -> DataFrame:
    """Upsert changed, renamed and new records into the index, and update the last-seen time of all matched members."""
    deduplicated = deduplicate_matches(diff, "unit_id").selectExpr(
        "member_id AS id", "unit_id", "struct(*) AS record"
    )
    new_names = renames.selectExpr(
        "unit_id", "old_name AS household_name", "twin_id", "new_name"
    )
    current = skew_join(
        people, new_names, [*HOUSEHOLD_KEY, "twin_id"], "left", handle_skew
    )
    source_columns = {
        "match_full_name": "full_name",
        "preferred_name": "preferred_name",
        "digest": "digest",
        "source_ts": "pull_ts",
        "source_row": "row_no",
    }
    is_upsert = "record.action != 'unchanged'"
    is_insert = "record.action = 'new'"
    return current.join(deduplicated, ["id", "unit_id"], "full").selectExpr(
        "id",
        "unit_id",
        *(
            f"IF({is_upsert}, record.{source}, {name}) AS {name}"
            for name, source in source_columns.items()
        ),
        f"IF({is_upsert}, record.household_name, coalesce(new_name, household_name)) AS household_name",
        f"IF({is_upsert} OR new_name IS NOT NULL, '', twin_id) AS twin_id",
        f"IF({is_insert}, true, is_expected) AS is_expected",
        f"IF({is_insert}, record.pull_ts, origin_ts) AS origin_ts",
        f"IF({is_insert}, record.row_no, origin_row) AS origin_row",
        "coalesce(record.pull_ts, lcr_last_seen_at) AS lcr_last_seen_at",
        "coalesce(record.pull_ts, upcoming[0]) AS checked_at",
        f"coalesce(record.upcoming, {_REMAINING_PULLS_EXPR}) AS upcoming",
    )


def with_upcoming_pulls(
    df: DataFrame, first_pulls: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the timestamps of the unit's ``upcoming`` pulls to each row, avoiding a lookup in every wave."""
    schedules = first_pulls.selectExpr(
        "unit_id", "array_prepend(upcoming, pull_ts) AS upcoming"
    )
    return skew_join(df, schedules, ["unit_id"], how)


class WaveMerger:
    """Merges successive waves into ``people`` and ``households``, both prepared with ``with_upcoming_pulls``.

    A unit is processed until it has no upcoming pulls. Its rows then remain in the staged output of its last wave.

    Every step is scoped to a unit, so no wave needs a shuffle if the people, households and records are all bucketed
    by unit in the same ``layout`` and the session uses ``BUCKETED_JOIN_SETTINGS``.
    """

    def __init__(
        self,
        people: DataFrame,
        households: DataFrame,
        layout: BucketLayout | None = None,
        **rename_options: bool,
    ):
        self._spark = people.sparkSession
        self._rename_options = rename_options
        self._people = people
        self._households = disambiguate_households(households)
        self._flags_due, self._hot = False, layout is None
        self._renames, self._diffs, self._indexes, self._merges = (
            StagedSeries(self._spark, layout) for _ in range(4)
        )

    def merge(self, records: DataFrame) -> DataFrame:
        """Merge one pull per unit and return the diff. Matching uses the household names from before this wave's renames."""
        people = self._people
        households = self._households
        handle_skew = self._hot
        renames, diff = run_concurrently(
            self._spark,
            lambda: self._renames.stage(
                detect_renames(
                    records, people, households, hot=handle_skew, **self._rename_options
                )
            ),
            lambda: self._diffs.stage(_match(records, people, handle_skew)),
        )

        def merge_households() -> DataFrame:
            # The previous wave's move-out flags are deferred until now to avoid writing the households twice.
            flagged = (
                flag_moveouts(households, compute_household_presence(people))
                if self._flags_due
                else households
            )
            with_remaining_pulls = flagged.withColumn(
                "upcoming", F.expr(_REMAINING_PULLS_EXPR)
            )
            return self._merges.stage(
                upsert_households(with_remaining_pulls, records, renames, "upcoming")
            )

        merged_households, updated_index = run_concurrently(
            self._spark,
            merge_households,
            lambda: self._indexes.stage(
                _apply_diff_to_index(people, diff, renames, handle_skew)
            ),
        )
        self._people, self._households = (
            df.filter("size(upcoming) > 0") for df in (updated_index, merged_households)
        )
        self._flags_due = True
        return diff

    def result(self, keep_layout: bool = False) -> MergeResult:
        """Return each unit's state after its last wave. ``keep_layout`` preserves bucketing if there was only one wave."""
        diff, *states = (
            series.all(keep_layout)
            for series in (self._diffs, self._indexes, self._merges)
        )
        people, households = (df.filter("get(upcoming, 0) IS NULL") for df in states)
        return MergeResult(
            diff, people, flag_moveouts(households, compute_household_presence(people))
        )


def update_last_seen(members: DataFrame, people: DataFrame) -> DataFrame:
    """Return the members that no record overwrote, updating only ``lcr_last_seen_at``."""
    joined = members.join(
        people.selectExpr("id", "lcr_last_seen_at AS seen_at", "source_row"),
        "id",
        "left",
    )
    not_overwritten = joined.filter("source_row IS NULL").withColumn(
        "lcr_last_seen_at", coalesce("seen_at", "lcr_last_seen_at")
    )
    return not_overwritten.selectExpr(*TABLES["members"])


def update_last_seen_by_unit(members: DataFrame, people: DataFrame) -> DataFrame:
    """Like ``update_last_seen``, but requires ``people`` to index every non-Friend member of its units.

    Most members are unchanged in their unit's last pull. They get its timestamp from a per-unit lookup, which avoids
    shuffling their wide rows. Only those that may be overwritten, missing or have a duplicate id are joined by id.
    """
    id_hash = "xxhash64(id)"
    overwritten_or_missing = people.filter(
        "source_row IS NOT NULL OR lcr_last_seen_at IS DISTINCT FROM checked_at"
    )
    duplicate_hashes = (
        members.selectExpr(f"{id_hash} AS code")
        .groupBy("code")
        .count()
        .filter("count > 1")
    )
    hashes, last_pulls = run_concurrently(
        members.sparkSession,
        lambda: stage(
            overwritten_or_missing.selectExpr(f"{id_hash} AS code").union(
                duplicate_hashes.select("code")
            )
        ),
        lambda: stage(
            people.groupBy("unit_id").agg(F.max("checked_at").alias("checked_at"))
        ),
    )
    (candidates, remaining), (candidate_index, _) = (
        split_by_candidate_keys(df, hashes, "code", [id_hash])
        for df in (members, people)
    )
    seen_at = coalesce(when(~is_friend(), col("checked_at")), "lcr_last_seen_at")
    updated_by_unit = skew_join(remaining, last_pulls, ["unit_id"], "left").withColumn(
        "lcr_last_seen_at", seen_at
    )
    return update_last_seen(candidates, candidate_index).union(
        updated_by_unit.selectExpr(*TABLES["members"])
    )


def build_member_upserts(
    members: DataFrame, people: DataFrame, records: DataFrame, households: DataFrame
) -> DataFrame:
    """Build the member rows to upsert, with upstream columns from the record and app-owned columns from the stored row."""
    record_refs = people.filter("source_row IS NOT NULL").selectExpr(
        "id",
        *HOUSEHOLD_KEY,
        "lcr_last_seen_at",
        "source_ts AS pull_ts",
        "source_row AS row_no",
    )
    household_ids = first_per_key(households, HOUSEHOLD_KEY, ["id"]).selectExpr(
        *HOUSEHOLD_KEY, "id AS household_id"
    )
    app_owned = members.selectExpr("id", "true AS stored", *APP_OWNED_COLUMNS)
    column_exprs = {
        "original_full_name": "full_name",
        "full_name": "coalesce(preferred_name, full_name)",
        "lcr_status": f"IF(stored, lcr_status, '{NEW_MEMBER_STATUS}')",
        "is_non_member": "IF(stored, is_non_member, false)",
        "updated_at": "pull_ts",
    }
    enriched = skew_join(record_refs, household_ids, HOUSEHOLD_KEY).join(
        app_owned, "id", "left"
    )
    upserts = enriched.join(records.drop("household_name"), ROW_KEY)
    return align_to_schema(
        "members",
        upserts.withColumns(
            {name: F.expr(expr) for name, expr in column_exprs.items()}
        ),
    )


def rewrite_members(
    members: DataFrame,
    merged: MergeResult,
    records: DataFrame,
    layout: BucketLayout | None = None,
) -> DataFrame:
    """Return the full members table after a merge. No rows are deleted and stored statuses are preserved.

    If the table is bucketed in ``layout``, the upserts are repartitioned to match and the other rows are not shuffled.
    """
    people = merged.people
    households = merged.households
    if layout or is_small(members):
        upserts = build_member_upserts(members, people, records, households)
        return update_last_seen(members, people).union(
            layout.arrange(upserts) if layout else upserts
        )
    overwritten = narrowed_to(members, people.filter("source_row IS NOT NULL"), "id")
    return update_last_seen_by_unit(members, people).union(
        build_member_upserts(overwritten, people, records, households)
    )


def close_contact_changes(
    changes: DataFrame,
    members: DataFrame,
    matched: DataFrame,
    first_pulls: DataFrame,
    require_seen: bool = False,
) -> DataFrame:
    """Close each pending contact change at the first pull after which its member has the new value.

    ``matched`` holds the match results of any number of pulls. The stored value applies until a record
    overwrites the member. A member missing upstream therefore keeps the value written by the app, which
    also closes the change unless ``require_seen`` is set. Adds a ``closed_now`` column.
    """
    pending = changes.filter(
        f"NOT synced_to_lcr AND field_name IN {to_sql_list(CONTACT_FIELDS)}"
    )
    relevant = matched.filter(
        "action != 'new'" if require_seen else "action IN ('changed', 'renamed')"
    )
    incoming = narrowed_to(relevant, pending, "member_id", "member_id").selectExpr(
        *ROW_ID_COLUMNS, "member_id", "action", _CONTACTS_EXPR
    )
    contact_values = first_per_key(
        incoming, ["member_id", "pull_ts"], record_precedence_order()
    )
    if not require_seen:
        stored = narrowed_to(members, pending, "member_id").selectExpr(
            "unit_id", "id AS member_id", _CONTACTS_EXPR
        )
        contact_values = contact_values.unionByName(stored, allowMissingColumns=True)
    candidates = (
        skew_join(
            pending,
            first_pulls.selectExpr("unit_id", "pull_ts AS first_pull_ts"),
            ["unit_id"],
        )
        .transform(skew_join, contact_values, ["member_id", "unit_id"])
        .withColumn(
            "reflected",
            null_safe_text_equals(get_contact_value("contacts"), "new_value"),
        )
        .selectExpr(
            "id",
            "coalesce(pull_ts, first_pull_ts) AS pull_ts",
            "action",
            "row_no",
            "reflected",
        )
    )
    deduplicated = first_per_key(
        candidates, ["id", "pull_ts"], record_precedence_order()
    )
    closed = (
        deduplicated.filter("reflected")
        .groupBy("id")
        .agg(F.expr("min(pull_ts) AS closed_at"))
    )
    sync_exprs = {
        "synced_to_lcr": "true",
        "synced_at": "closed_at",
        "synced_by": f"'{IMPORT_ACTOR}'",
    }
    sync_columns = {
        name: F.expr(f"IF(closed_at IS NULL, {name}, {expr})")
        for name, expr in sync_exprs.items()
    }
    updated = changes.join(closed, "id", "left").withColumns(sync_columns)
    return updated.selectExpr(
        "* EXCEPT (closed_at)", "closed_at IS NOT NULL AS closed_now"
    )


def list_missing_members(
    members: DataFrame, pulls: DataFrame, drawn_from: DataFrame | None = None
) -> DataFrame:
    """List the expected members not seen in their unit's pull, numbered by status and name for a clerk to review."""
    missing = (
        members.filter(is_expected())
        .transform(skew_join, pulls.select(*PULL_KEY), ["unit_id"])
        .filter(~is_seen_since("pull_ts"))
        .select(
            "id",
            "unit_id",
            "full_name",
            "household_id",
            "lcr_status",
            "lcr_last_seen_at",
        )
    )
    order = [vocabulary_sort_key("lcr_status", MEMBER_STATUSES), "full_name", "id"]
    return number_within_unit(
        missing, order, members if drawn_from is None else drawn_from
    )


def with_origin(
    df: DataFrame, arrivals: DataFrame, member_id_column: str = "id"
) -> DataFrame:
    """Add ``origin``: the pull timestamp and row number that inserted the member, falling back to the member id."""
    joined = lookup_columns(
        df,
        arrivals,
        member_id_column,
        origin=concat_ws(":", unix_micros("pull_ts"), "row_no"),
    )
    return joined.withColumn("origin", coalesce("origin", member_id_column))


def summarize_members(
    members: DataFrame, households: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Return one summary row per member after an import, including origin, household and fingerprint."""
    with_household = lookup_columns(
        members.selectExpr("*", f"{cells.field_text()} AS field_text"),
        households,
        "household_id",
        same_unit=True,
        household_name="household_name",
        activity_status="activity_status",
    ).selectExpr("*", f"{cells.fingerprint()} AS fingerprint")
    return with_origin(with_household, arrivals).select(
        "unit_id",
        "origin",
        "id",
        "full_name",
        "original_full_name",
        "household_name",
        "activity_status",
        "lcr_status",
        "is_non_member",
        "lcr_last_seen_at",
        "updated_at",
        "fingerprint",
    )
