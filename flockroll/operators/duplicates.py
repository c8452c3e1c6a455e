"""Member deduplication: find candidate duplicate pairs and merge those confirmed by a clerk."""

from collections.abc import Iterable
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    expr,
    lower,
    map_from_entries,
    posexplode,
    struct,
)

from flockroll.functions.people import match_key
from flockroll.functions.values import collect_sorted_list
from flockroll.operators.chains import resolve_chain_ends
from flockroll.operators.matching import roster_members
from flockroll.operators.requests import (
    accept_last_per_key,
    apply_validation_rules,
    with_target,
)
from flockroll.operators.sizes import max_group_rows
from flockroll.operators.skew import first_per_key, skew_join, spread_join
from flockroll.operators.tables import (
    transform_matching_rows,
    lookup_columns,
    narrowed_to,
    union_all,
    update_rows,
    exclude_ids,
)
from flockroll.session import task_count
from flockroll.sources.scratch import stage, stage_and_measure

MAX_NAME_DISTANCE = 2
NUM_NAME_SEGMENTS = 4

BIRTH_DATE_BLOCKING_KEY = ["unit_id", "birth_date"]

# Foreign key columns that reference a member, by table.
MEMBER_LINKS = {
    "visits": ("member_id", "attendee_ids"),
    "tasks": ("member_id",),
    "calling_assignments": ("member_id", "releasing_member_id"),
    "member_contact_changes": ("member_id",),
    "ministering_assignments": ("minister_member_id",),
    "leadership_notes": ("member_id",),
    "bishop_notes": ("member_id",),
}


def _enumerate_segment_pairs(
    length_deltas: Iterable[tuple[int, int]],
) -> list[tuple[int, int, int, int]]:
    """List every pair of segments with their length deltas. For adjacent segments only the sum matters."""
    segment_pairs = combinations(range(NUM_NAME_SEGMENTS), 2)
    return sorted(
        {
            (i, j, a, b) if j > i + 1 else (i, j, a + b, 0)
            for (i, j), (a, b) in product(segment_pairs, length_deltas)
        }
    )


def _build_deletion_signatures(
    names: DataFrame, length_deltas: Iterable[tuple[int, int]]
) -> DataFrame:
    """Hash each name's blocking key with the text that remains after deleting each pair of its segments.

    Two edits affect at most two segments of the shorter name, so two similar names share a remainder
    for some segment pair. The longer name is split at the shorter name's segment boundaries, adjusted
    for each pair of length changes in ``length_deltas`` that the edits could have caused.
    """
    start_i, end_i, start_j, end_j = (
        f"int({index} * size div {NUM_NAME_SEGMENTS})"
        for index in ("i", "(i + 1)", "j", "(j + 1)")
    )
    blocking_key_sql = ", ".join(name for name in names.columns if name != "name")
    return (
        names.selectExpr(
            "*",
            f"inline(array({', '.join(map(str, _enumerate_segment_pairs(length_deltas)))})) AS (i, j, grow_i, grow_j)",
        )
        .selectExpr("*", "length(name) - grow_i - grow_j AS size")
        .selectExpr(
            *names.columns,
            f"""xxhash64(
                {blocking_key_sql}, size, i, j,
                substr(name, 1, {start_i}),
                substr(name, 1 + {end_i} + grow_i, {start_j} - {end_i}),
                substr(name, 1 + {end_j} + grow_i + grow_j)
            ) AS remainder""",
        )
    )


def find_similar_names(
    names: DataFrame, blocking_key: list[str], blocks_are_small: bool = False
) -> DataFrame:
    """Find (``name``, ``other_name``) pairs in each block with edit distance at most two, including exact matches.

    ``names`` must have one row per block and name. Only names that share half their text are compared.
    """
    delta_range = range(-1, MAX_NAME_DISTANCE + 1)
    length_deltas = [
        (a, b)
        for a in delta_range
        for b in delta_range
        if a + b >= 0 and abs(a) + abs(b) <= MAX_NAME_DISTANCE
    ]
    names = names.repartition(task_count(names.sparkSession))
    longer_name_signatures = _build_deletion_signatures(
        names, length_deltas
    ).selectExpr("remainder", "name AS other_name")
    fuzzy_matches = (
        spread_join(
            longer_name_signatures,
            _build_deletion_signatures(names, [(0, 0)]),
            ["remainder"],
            blocks_are_small,
        )
        .filter(
            f"name != other_name AND levenshtein(name, other_name, {MAX_NAME_DISTANCE}) > 0"
        )
        .selectExpr(
            *blocking_key,
            "least(name, other_name) AS name",
            "greatest(name, other_name) AS other_name",
        )
        .distinct()
    )
    return fuzzy_matches.unionByName(
        names.selectExpr(*blocking_key, "name", "name AS other_name")
    )


def find_duplicate_candidates(members: DataFrame) -> DataFrame:
    """Find pairs of non-Friends with the same unit and birth date, and equal given names or similar full names.

    Each condition uses a separate equi-join, so people who only share a birth date are never paired.
    """
    with_birth_date = roster_members(members).filter("birth_date IS NOT NULL")
    candidate_blocks = (
        with_birth_date.groupBy(*BIRTH_DATE_BLOCKING_KEY).count().filter("count > 1")
    )
    candidates, metrics = stage_and_measure(
        skew_join(with_birth_date, candidate_blocks, BIRTH_DATE_BLOCKING_KEY)
        .select(
            *BIRTH_DATE_BLOCKING_KEY,
            "count",
            "id",
            "household_id",
            lower(match_key()).alias("name"),
        )
        .selectExpr("*", "nullif(get(split(name, ', ', 2), 1), '') AS given"),
        block=expr("coalesce(max(count), 0)"),
    )
    blocks_are_small = metrics["block"] ** 2 <= max_group_rows(members.sparkSession)
    left = candidates.selectExpr(
        *BIRTH_DATE_BLOCKING_KEY,
        "name",
        "given",
        "struct(id, household_id, name, given) AS a",
    )
    right = candidates.selectExpr(
        *BIRTH_DATE_BLOCKING_KEY,
        "name AS other_name",
        "given",
        "struct(id, household_id, name, given) AS b",
    )

    given_name_matches = spread_join(
        left, right, [*BIRTH_DATE_BLOCKING_KEY, "given"], blocks_are_small
    ).filter("a.id < b.id")
    similar_names = find_similar_names(
        candidates.select(*BIRTH_DATE_BLOCKING_KEY, "name").distinct(),
        BIRTH_DATE_BLOCKING_KEY,
        blocks_are_small,
    )
    expanded_left = left.drop("given").join(
        similar_names if blocks_are_small else stage(similar_names),
        [*BIRTH_DATE_BLOCKING_KEY, "name"],
    )
    similar_pairs = spread_join(
        expanded_left,
        right.drop("given"),
        [*BIRTH_DATE_BLOCKING_KEY, "other_name"],
        blocks_are_small,
    )
    edit_distance_matches = similar_pairs.filter(
        "(a.given = b.given) IS NOT TRUE AND (a.id < b.id OR a.name != b.name)"
    )
    return union_all(
        pairs.select(*BIRTH_DATE_BLOCKING_KEY, "a", "b")
        for pairs in (given_name_matches, edit_distance_matches)
    ).selectExpr(
        "least(a.id, b.id) AS id_a",
        "greatest(a.id, b.id) AS id_b",
        *BIRTH_DATE_BLOCKING_KEY,
        "(a.given = b.given) IS TRUE AS same_given",
        "levenshtein(a.name, b.name) AS name_distance",
        "(a.household_id = b.household_id) IS TRUE AS same_household",
    )


def validate_merges(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Validate merge requests and resolve each applied one to the ``survivor_id`` at the end of its merge chain."""
    referenced_members = narrowed_to(members, requests, "new_value")
    enriched = lookup_columns(
        with_target(requests, members),
        referenced_members,
        "new_value",
        same_unit=True,
        kept_id="id",
    )
    validated = apply_validation_rules(
        enriched, no_target="has_target", bad_value=col("kept_id") != col("target_id")
    )
    staged = stage(accept_last_per_key(validated, ["target_id"], passed=None))
    edges = staged.filter("outcome IS NULL").selectExpr(
        "target_id AS id", "kept_id AS next_id"
    )
    resolved = lookup_columns(
        staged, resolve_chain_ends(edges), "target_id", survivor_id="end_id"
    )
    return apply_validation_rules(
        resolved, "applied", loop=col("survivor_id").isNotNull()
    )


def absorptions(judged: DataFrame) -> DataFrame:
    """Return the mapping from each merged duplicate's ``id`` to its ``survivor_id``."""
    return judged.filter("outcome = 'applied'").selectExpr(
        "target_id AS id", "survivor_id"
    )


def add_survivor_self_mappings(absorbed: DataFrame) -> DataFrame:
    """Extend the merge mapping with a row that maps each survivor to itself."""
    return absorbed.unionByName(
        absorbed.selectExpr("survivor_id AS id", "survivor_id").distinct()
    )


def absorb_members(members: DataFrame, absorbed: DataFrame) -> DataFrame:
    """Drop merged duplicates and give each survivor the match key of the row in its cluster last seen upstream.

    That key also becomes the display name, unless the survivor has a preferred name.
    """
    clusters = add_survivor_self_mappings(absorbed)
    match_keys = members.select(
        "id", "lcr_last_seen_at", match_key().alias("original_full_name")
    )
    cluster_keys = narrowed_to(match_keys, clusters, "id").join(clusters, "id")
    latest_keys = first_per_key(
        cluster_keys, ["survivor_id"], [desc_nulls_last("lcr_last_seen_at"), desc("id")]
    )
    survivor_updates = latest_keys.selectExpr(
        "survivor_id AS id", "original_full_name", "lcr_last_seen_at"
    )
    update_exprs = {
        name: col(f"change.{name}")
        for name in ("original_full_name", "lcr_last_seen_at")
    }
    display_name = expr(
        "coalesce(nullif(preferred_name, ''), nullif(change.original_full_name, ''), full_name)"
    )

    def merge_duplicates(rows: DataFrame) -> DataFrame:
        return update_rows(
            rows.join(absorbed, "id", "left_anti"),
            survivor_updates,
            update_exprs | {"full_name": display_name},
        )

    return transform_matching_rows(members, clusters, merge_duplicates)


def remap_member_ids(
    rows: DataFrame, absorbed: DataFrame, *foreign_keys: str
) -> DataFrame:
    """Replace merged member IDs with their survivor IDs in the ``foreign_keys`` columns."""

    def remap_keys(df: DataFrame) -> DataFrame:
        for foreign_key in foreign_keys:
            with_survivor = lookup_columns(
                df, absorbed, foreign_key, survivor_id="survivor_id"
            )
            df = with_survivor.withColumn(
                foreign_key, coalesce("survivor_id", foreign_key)
            ).drop("survivor_id")
        return df.select(*rows.columns)

    return transform_matching_rows(rows, absorbed, remap_keys, foreign_keys)


def remap_attendees(visits: DataFrame, absorbed: DataFrame) -> DataFrame:
    """Replace merged member IDs in attendee lists, preserving order and deduplicating the survivors."""
    attendees = visits.select(
        "id", posexplode("attendee_ids").alias("seat", "attendee_id")
    )
    replacements = (
        narrowed_to(attendees, absorbed, "id", "attendee_id")
        .join(absorbed.withColumnRenamed("id", "attendee_id"), "attendee_id")
        .groupBy("id")
        .agg(
            map_from_entries(collect_sorted_list(struct("seat", "survivor_id"))).alias(
                "by_seat"
            )
        )
    )
    remapped_sql = "transform(attendee_ids, (attendee, seat) -> coalesce(try_element_at(change.by_seat, seat), attendee))"
    is_duplicate_sql = f"array_contains(map_values(change.by_seat), person) AND array_position({remapped_sql}, person) <= place"
    deduplicated_ids = expr(
        f"filter({remapped_sql}, (person, place) -> ({is_duplicate_sql}) IS NOT TRUE)"
    )
    return update_rows(visits, replacements, {"attendee_ids": deduplicated_ids})


def remap_ministers(assignments: DataFrame, absorbed: DataFrame) -> DataFrame:
    """Remap merged members' ministering assignments to their survivors, dropping any that would be duplicates."""
    clusters = add_survivor_self_mappings(absorbed)
    prefiltered = narrowed_to(assignments, clusters, "id", "minister_member_id")
    affected = skew_join(
        prefiltered,
        clusters.withColumnRenamed("id", "minister_member_id"),
        ["minister_member_id"],
    )
    affected = affected.withColumn(
        "is_moved", expr("minister_member_id != survivor_id")
    )
    deduplicated = first_per_key(
        affected, ["survivor_id", "household_id", "assignment_type"], ["is_moved", "id"]
    )
    duplicates = affected.filter("is_moved").join(
        deduplicated.select("id"), "id", "left_anti"
    )
    return remap_member_ids(
        exclude_ids(assignments, duplicates), absorbed, "minister_member_id"
    )


def repoint_history(rows: DataFrame, table: str, absorbed: DataFrame) -> DataFrame:
    """Replace merged member IDs with their survivor IDs in one of the ``MEMBER_LINKS`` tables."""
    if table == "visits":
        return remap_member_ids(remap_attendees(rows, absorbed), absorbed, "member_id")
    if table == "ministering_assignments":
        return remap_ministers(rows, absorbed)
    return remap_member_ids(rows, absorbed, *MEMBER_LINKS[table])


def summarize_merge(
    members: DataFrame, tables: dict[str, DataFrame], absorbed: DataFrame
) -> DataFrame:
    """Count the duplicates merged into each remaining member and the history rows that now reference it."""
    count_sources = {
        "absorbed": absorbed.selectExpr("survivor_id AS member_id"),
        "visit_count": tables["visits"],
        "task_count": tables["tasks"],
        "assignment_count": tables["calling_assignments"],
        "change_count": tables["member_contact_changes"],
    }
    counts = (
        union_all(
            rows.selectExpr("member_id AS id", f"'{name}' AS kind")
            for name, rows in count_sources.items()
        )
        .groupBy("id")
        .agg(*(expr(f"count_if(kind = '{name}') AS {name}") for name in count_sources))
    )
    match_keys = members.select(
        "id",
        "unit_id",
        match_key().alias("match_key"),
        "lcr_last_seen_at",
        "lcr_status",
    )
    return match_keys.join(counts, "id", "left").fillna(0, list(count_sources))
