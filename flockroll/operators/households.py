"""Household import operators: detect renames, upsert by name and flag move-outs.

Upstream names a household after its heads, so the name changes with a marriage or a corrected
spelling. A new name whose members mostly come from one stored household is treated as a rename.
Inserting it instead would orphan the old row's status and visit history.

The ``records`` passed to these operators must contain at most one pull per unit.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    desc,
    lit,
    unix_micros,
    when,
    xxhash64,
)

from flockroll.functions.people import match_key, is_seen_since
from flockroll.functions.values import (
    collect_sorted_list,
    to_sql_list,
    deterministic_uuid,
)
from flockroll.operators.matching import NAME_KEY, roster_members
from flockroll.operators.skew import first_per_key, skew_join, spread_join
from flockroll.operators.tables import lookup_columns
from flockroll.schemas import TABLES
from flockroll.sources.scratch import stage
from flockroll.vocabulary import ADDRESS_FIELDS, MOVEOUT_FLAG, UNKNOWN_HOUSEHOLD_STATUS

# Minimum fraction of an incoming household that must come from one stored household to count as a rename.
RENAME_OVERLAP_THRESHOLD = 0.5

# A name found in more than this many households of a unit is treated as common and is not joined to all of them.
MAX_PAIRED_NAMESAKES = 100

HOUSEHOLD_KEY = ["household_name", "unit_id"]
INCOMING_KEY = ["incoming_name", "unit_id"]
STORED_KEY = ["stored_name", "twin_id"]


def disambiguate_households(households: DataFrame) -> DataFrame:
    """Add ``twin_id`` to distinguish same-named households in a unit: empty for the lowest id, otherwise the id."""
    if "twin_id" in households.columns:
        return households
    is_first = col("id") == F.min("id").over(Window.partitionBy(*HOUSEHOLD_KEY))
    return households.withColumn("twin_id", when(is_first, "").otherwise(col("id")))


def with_household_key(people: DataFrame, households: DataFrame) -> DataFrame:
    """Add the ``household_name`` and ``twin_id`` of each person's household in their own unit."""
    column_mapping = {name: name for name in ("household_name", "twin_id")}
    return lookup_columns(
        people,
        disambiguate_households(households),
        "household_id",
        same_unit=True,
        **column_mapping,
    )


def get_household_members(members: DataFrame, households: DataFrame) -> DataFrame:
    """Return the match key and household of each non-Friend member."""
    keyed_members = roster_members(members).select(
        "unit_id", match_key().alias("match_full_name"), "household_id"
    )
    return with_household_key(keyed_members, households)


def _count_incoming_names(records: DataFrame) -> DataFrame:
    return (
        records.groupBy(*HOUSEHOLD_KEY, "full_name")
        .count()
        .toDF(*INCOMING_KEY, "full_name", "listed")
    )


def _count_stored_names(people: DataFrame, *extra_keys: str) -> DataFrame:
    household_members = people.filter("household_name IS NOT NULL")
    counts = household_members.groupBy(
        "match_full_name", "unit_id", *extra_keys, "household_name"
    ).count()
    return counts.toDF(*NAME_KEY, *extra_keys, "stored_name", "held")


def _compute_incoming_sizes(records: DataFrame) -> DataFrame:
    return records.groupBy(*HOUSEHOLD_KEY).count().toDF(*INCOMING_KEY, "incoming_size")


def _sum_overlap(shared_names: DataFrame, *extra_keys: str) -> DataFrame:
    return shared_names.groupBy(*INCOMING_KEY, *extra_keys, "stored_name").agg(
        F.expr("sum(listed * held) AS overlap_count")
    )


def measure_overlap(
    records: DataFrame,
    people: DataFrame,
    households: DataFrame,
    threshold: float = RENAME_OVERLAP_THRESHOLD,
    small: bool = False,
) -> DataFrame:
    """Count the member names shared by each pair of incoming and stored households, and flag rename candidates.

    Duplicate names are pre-aggregated on each side and their counts multiplied to avoid join fan-out.
    """
    shared_names = spread_join(
        _count_incoming_names(records),
        _count_stored_names(people, "household_id"),
        NAME_KEY,
        small,
    )
    existing_names = households.selectExpr(
        "unit_id", "household_name AS incoming_name", "true AS on_file"
    ).distinct()
    return (
        _sum_overlap(shared_names, "household_id")
        .transform(
            skew_join,
            _compute_incoming_sizes(records).join(existing_names, INCOMING_KEY, "left"),
            INCOMING_KEY,
        )
        .selectExpr(
            "unit_id",
            "incoming_name",
            "household_id",
            "stored_name",
            "overlap_count",
            "incoming_size",
            "overlap_count / incoming_size AS overlap_share",
            f"overlap_count / incoming_size >= {float(threshold)}D AND on_file IS NULL AS is_candidate",
        )
    )


def _select_best_overlap(overlaps: DataFrame) -> DataFrame:
    return first_per_key(overlaps, INCOMING_KEY, [desc("overlap_count"), *STORED_KEY])


def _best_overlap_skipping_top_name(
    incoming: DataFrame, stored: DataFrame
) -> DataFrame:
    """Find each incoming household's best overlap while avoiding join fan-out on its most common name.

    Among stored households that share only that name, the best match is the one with the most occurrences
    of it, regardless of the incoming household. The name therefore generates a single candidate, and its
    contribution to every candidate's overlap is added afterwards by lookup.
    """
    top_household = F.expr(f"min((-held, {', '.join(STORED_KEY)})) AS top")
    name_stats = stored.groupBy(*NAME_KEY).agg(
        F.expr("count(*) AS holders"), top_household
    )
    top_names = stage(
        first_per_key(
            skew_join(incoming, name_stats, NAME_KEY),
            INCOMING_KEY,
            [desc("holders"), "full_name"],
        )
    )
    other_name_matches = spread_join(
        incoming.join(top_names, [*INCOMING_KEY, "full_name"], "left_anti"),
        stored,
        NAME_KEY,
    )
    top_name_candidates = top_names.selectExpr(
        *INCOMING_KEY,
        *(f"top.{name}" for name in STORED_KEY),
        "0 AS listed",
        "0 AS held",
    )
    return _select_best_overlap(
        _sum_overlap(
            other_name_matches.drop("full_name").unionByName(top_name_candidates),
            "twin_id",
        )
        .transform(
            skew_join,
            top_names.select(*INCOMING_KEY, "full_name", "listed"),
            INCOMING_KEY,
        )
        .join(stored, [*NAME_KEY, *STORED_KEY], "left")
        .selectExpr(
            *INCOMING_KEY,
            *STORED_KEY,
            "overlap_count + listed * coalesce(held, 0) AS overlap_count",
        )
    )


def _compute_name_signatures(
    name_counts: DataFrame, household_key: list[str], count_column: str
) -> DataFrame:
    """Compute each household's signature (``mix``), an order-independent hash of its names and their counts."""
    hash_sums = (
        F.sum(xxhash64(lit(seed), "full_name", count_column).cast("decimal(38)"))
        for seed in (1, 2)
    )
    return stage(
        name_counts.groupBy(*household_key).agg(concat_ws(":", *hash_sums).alias("mix"))
    )


def _best_overlap_by_common_names(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Find each incoming household's best overlap on common names, comparing one representative per signature."""
    incoming_signatures = _compute_name_signatures(incoming, INCOMING_KEY, "listed")
    stored_signatures = _compute_name_signatures(
        stored, ["unit_id", *STORED_KEY], "held"
    )
    incoming_representatives = first_per_key(
        incoming_signatures, ["mix", "unit_id"], ["incoming_name"]
    )
    stored_representatives = first_per_key(
        stored_signatures, ["mix", "unit_id"], STORED_KEY
    )
    best_overlaps = _best_overlap_skipping_top_name(
        stage(skew_join(incoming, incoming_representatives, INCOMING_KEY, "left_semi")),
        stage(
            skew_join(
                stored, stored_representatives, ["unit_id", *STORED_KEY], "left_semi"
            )
        ),
    )
    return skew_join(
        incoming_signatures,
        stage(
            best_overlaps.join(incoming_representatives, INCOMING_KEY).drop(
                "incoming_name"
            )
        ),
        ["mix", "unit_id"],
    ).drop("mix")


def _find_candidate_overlaps(
    incoming: DataFrame, stored: DataFrame, incoming_sizes: DataFrame, threshold: float
) -> DataFrame:
    """Find candidate overlaps under name skew, including each incoming household's best if it meets the threshold.

    Only rare names are joined to every matching household. The common names together generate one more candidate.
    Their contribution is then added by lookup, after pruning candidates that cannot reach the threshold.
    """
    incoming, stored = stage(incoming), stage(stored)
    common_name_keys = stage(
        stored.groupBy(*NAME_KEY)
        .count()
        .filter(col("count") > MAX_PAIRED_NAMESAKES)
        .drop("count")
    )
    (incoming_rare, incoming_common), (stored_rare, stored_common) = (
        [
            skew_join(df, common_name_keys, NAME_KEY, how)
            for how in ("left_anti", "left_semi")
        ]
        for df in (incoming, stored)
    )
    best_common_overlaps = stage(
        _best_overlap_by_common_names(incoming_common, stored_common)
    )
    common_candidates = best_common_overlaps.selectExpr(
        *INCOMING_KEY, *STORED_KEY, "0 AS listed", "0 AS held"
    )
    upper_bounds = incoming_sizes.join(
        best_common_overlaps.selectExpr(*INCOMING_KEY, "overlap_count AS most"),
        INCOMING_KEY,
        "left",
    )
    candidates = (
        _sum_overlap(
            skew_join(incoming_rare, stored_rare, NAME_KEY)
            .drop("full_name")
            .unionByName(common_candidates),
            "twin_id",
        )
        .transform(skew_join, upper_bounds, INCOMING_KEY)
        .filter(
            f"(overlap_count + coalesce(most, 0)) / incoming_size >= {float(threshold)}D"
        )
    )
    return (
        skew_join(candidates, incoming_common, INCOMING_KEY, "left")
        .transform(skew_join, stored_common, [*NAME_KEY, *STORED_KEY], "left")
        .groupBy(*INCOMING_KEY, *STORED_KEY, "incoming_size")
        .agg(
            F.expr(
                "max(overlap_count) + coalesce(sum(listed * held), 0) AS overlap_count"
            )
        )
    )


def detect_renames(
    records: DataFrame,
    people: DataFrame,
    households: DataFrame,
    threshold: float = RENAME_OVERLAP_THRESHOLD,
    guard_splits: bool = False,
    common_names: bool = False,
    hot: bool = True,
) -> DataFrame:
    """Match each ``new_name`` one-to-one to the ``old_name`` and ``twin_id`` of the household it replaces.

    Each new name is matched to the stored household it overlaps most, then only the best match per
    stored household is kept. One person leaving a family has 100% overlap, which also counts as a
    rename unless ``guard_splits`` excludes households whose old name is still in the export.
    ``common_names`` selects a longer query plan that gives the same result but avoids join fan-out
    on common names. See ``skew_join`` for ``hot``.
    """
    existing_names = households.selectExpr("unit_id", "household_name AS incoming_name")
    incoming_sizes = _compute_incoming_sizes(records).join(
        existing_names, INCOMING_KEY, "left_anti"
    )
    unmatched_records = skew_join(
        records,
        incoming_sizes.withColumnRenamed("incoming_name", "household_name"),
        HOUSEHOLD_KEY,
        hot=hot,
    )
    if guard_splits:
        people = skew_join(
            people,
            records.select(*HOUSEHOLD_KEY).distinct(),
            HOUSEHOLD_KEY,
            "left_anti",
            hot,
        )
    if common_names:
        overlaps = _find_candidate_overlaps(
            _count_incoming_names(unmatched_records),
            _count_stored_names(people, "twin_id"),
            incoming_sizes,
            threshold,
        )
    else:
        incoming = unmatched_records.selectExpr(
            *NAME_KEY,
            "household_name AS incoming_name",
            "incoming_size",
            "1L AS listed",
        )
        stored = people.filter("household_name IS NOT NULL").selectExpr(
            "unit_id",
            "match_full_name AS full_name",
            "household_name AS stored_name",
            "twin_id",
            "1L AS held",
        )
        overlaps = _sum_overlap(
            incoming.join(stored, NAME_KEY), "incoming_size", "twin_id"
        )
    rename_candidates = (
        _select_best_overlap(overlaps)
        .filter(f"overlap_count / incoming_size >= {float(threshold)}D")
        .withColumnsRenamed({"stored_name": "old_name", "incoming_name": "new_name"})
        .select(
            "unit_id",
            "old_name",
            "twin_id",
            "new_name",
            "overlap_count",
            "incoming_size",
        )
    )
    return first_per_key(
        rename_candidates,
        ["unit_id", "old_name", "twin_id"],
        [desc("overlap_count"), "new_name"],
    )


def enrich_renames(
    renames: DataFrame, records: DataFrame, households: DataFrame
) -> DataFrame:
    """Add ``household_id`` and ``looks_like_split``, which is true if the export still lists the old name."""
    household_ids = disambiguate_households(households).selectExpr(
        "unit_id", "household_name AS old_name", "twin_id", "id AS household_id"
    )
    incoming_names = records.selectExpr(
        "unit_id", "household_name AS old_name", "true AS listed"
    ).distinct()
    enriched = renames.join(household_ids, ["unit_id", "old_name", "twin_id"]).join(
        incoming_names, ["unit_id", "old_name"], "left"
    )
    return enriched.selectExpr(
        "household_id",
        *renames.drop("twin_id").columns,
        "listed IS NOT NULL AS looks_like_split",
    )


def apply_renames(
    households: DataFrame, renames: DataFrame, *extra_columns: str
) -> DataFrame:
    """Update household names, setting ``old_name`` on the renamed rows."""
    new_names = renames.selectExpr(
        "unit_id", "old_name AS household_name", "twin_id", "old_name", "new_name"
    )
    stored = disambiguate_households(households).selectExpr(
        *TABLES["households"], "twin_id", *extra_columns
    )
    update_exprs = {
        "household_name": "coalesce(new_name, household_name)",
        "twin_id": "IF(new_name IS NULL, twin_id, '')",
    }
    renamed = stored.join(new_names, [*HOUSEHOLD_KEY, "twin_id"], "left")
    return renamed.withColumns(
        {name: F.expr(expr) for name, expr in update_exprs.items()}
    ).drop("new_name")


def upsert_households(
    households: DataFrame, records: DataFrame, renames: DataFrame, *extra_columns: str
) -> DataFrame:
    """Apply renames, then upsert the households in ``records``.

    Upstream is the source of truth for addresses, so its nulls also overwrite stored values. Statuses
    and coordinates are preserved. Returns the table's columns plus ``stored_id``, ``twin_id``,
    ``old_name``, ``merge_action`` and the ``extra_columns``, which a new household takes from its record.
    """
    incoming = first_per_key(records, HOUSEHOLD_KEY, ["row_no"]).selectExpr(
        *HOUSEHOLD_KEY,
        "pull_ts",
        f"struct({', '.join([*ADDRESS_FIELDS, *extra_columns])}) AS listed",
    )
    new_id = deterministic_uuid(
        "household", "unit_id", unix_micros("pull_ts"), "household_name"
    )
    merged = apply_renames(households, renames, *extra_columns).join(
        incoming, HOUSEHOLD_KEY, "full"
    )
    return merged.withColumn("fresh_id", new_id).selectExpr(
        "coalesce(id, fresh_id) AS id",
        "unit_id",
        "household_name",
        *(
            f"IF(listed IS NULL, {field}, listed.{field}) AS {field}"
            for field in ADDRESS_FIELDS
        ),
        f"IF(id IS NULL, '{UNKNOWN_HOUSEHOLD_STATUS}', activity_status) AS activity_status",
        "prior_activity_status",
        "latitude",
        "longitude",
        "coalesce(pull_ts, updated_at) AS updated_at",
        *(f"coalesce({name}, listed.{name}) AS {name}" for name in extra_columns),
        "id AS stored_id",
        "coalesce(twin_id, '') AS twin_id",
        "old_name",
        """CASE
            WHEN id IS NULL THEN 'inserted'
            WHEN old_name IS NOT NULL THEN 'renamed'
            WHEN listed IS NOT NULL THEN 'refreshed'
            ELSE 'untouched'
        END AS merge_action""",
    )


def compute_household_presence(people: DataFrame) -> DataFrame:
    """Count, per household, the people expected in the pull at ``checked_at`` and how many of them were present."""
    return (
        people.filter(
            "is_expected AND checked_at IS NOT NULL AND household_name IS NOT NULL"
        )
        .groupBy(*HOUSEHOLD_KEY)
        .agg(
            F.expr("count(*) AS eligible"),
            count_if(is_seen_since("checked_at")).alias("present"),
            F.expr("max(checked_at) AS checked_at"),
        )
    )


def flag_moveouts(
    households: DataFrame, presence: DataFrame, restored_status: str = "Active"
) -> DataFrame:
    """Flag households whose expected members are all missing, and restore flagged ones when a member reappears.

    Flagging saves the prior status so it can be restored later; ``restored_status`` is the fallback if
    none was saved. Adds ``eligible``, ``present`` and ``flag_action``.
    """
    flag_action_sql = f"""CASE
        WHEN present = 0 AND activity_status IS DISTINCT FROM '{MOVEOUT_FLAG}' THEN 'flagged'
        WHEN present > 0 AND activity_status = '{MOVEOUT_FLAG}' THEN 'restored'
        ELSE 'none'
    END AS flag_action"""
    update_exprs = {
        "activity_status": f"""CASE flag_action
            WHEN 'flagged' THEN '{MOVEOUT_FLAG}'
            WHEN 'restored' THEN coalesce(prior_activity_status, {to_sql_list([restored_status])})
            ELSE activity_status
        END""",
        "prior_activity_status": """CASE flag_action
            WHEN 'flagged' THEN coalesce(prior_activity_status, activity_status)
            WHEN 'none' THEN prior_activity_status
        END""",
        "updated_at": "IF(flag_action = 'none', updated_at, checked_at)",
        "eligible": "coalesce(eligible, 0)",
        "present": "coalesce(present, 0)",
    }
    with_action = households.join(presence, HOUSEHOLD_KEY, "left").selectExpr(
        "*", flag_action_sql
    )
    return with_action.withColumns(
        {name: F.expr(expr) for name, expr in update_exprs.items()}
    ).drop("checked_at")


def report_household_changes(
    flagged_households: DataFrame, pulls: DataFrame
) -> DataFrame:
    """Summarize the households renamed, flagged and restored by each pull. Empty lists are returned as null."""
    event_conditions = {
        "renamed": col("old_name").isNotNull(),
        "flagged": col("flag_action") == "flagged",
        "restored": col("flag_action") == "restored",
    }
    changes_by_unit = (
        flagged_households.filter("old_name IS NOT NULL OR flag_action != 'none'")
        .groupBy("unit_id")
        .agg(
            collect_sorted_list(
                "old_name", "household_name", where=event_conditions["renamed"]
            ).alias("old_names"),
            *(
                collect_sorted_list("household_name", where=condition).alias(event)
                for event, condition in event_conditions.items()
            ),
        )
    )

    def build_count_sql(event: str) -> str:
        return f"bigint(coalesce(array_size({event}), 0)) AS {event}_count"

    def null_if_empty(array_column: str, alias: str) -> str:
        return f"IF(array_size({array_column}) > 0, {array_column}, NULL) AS {alias}"

    return pulls.join(changes_by_unit, "unit_id", "left").selectExpr(
        "unit_id",
        "pull_ts",
        build_count_sql("renamed"),
        null_if_empty("old_names", "renamed_from"),
        null_if_empty("renamed", "renamed_to"),
        build_count_sql("flagged"),
        null_if_empty("flagged", "flagged_households"),
        build_count_sql("restored"),
        null_if_empty("restored", "restored_households"),
    )
