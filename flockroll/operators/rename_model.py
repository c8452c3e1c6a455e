"""Probabilistic record linkage for records that both matching passes missed.

A member whose name and household name change together, for example on marriage, looks like a new member.
Their other fields still agree with the stored row. The model learns field agreement weights from exact
matches, with negative samples drawn from members who share a household, birth date or unit.

The input ``records`` must contain at most one pull per unit.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, xxhash64

from flockroll.functions.people import match_key
from flockroll.functions.values import collect_sorted_list
from flockroll.operators.logistic import fit_logistic, with_score
from flockroll.operators.matching import (
    match_records,
    roster_members,
    build_member_snapshot,
)
from flockroll.operators.skew import first_per_key, skew_join, top_per_key
from flockroll.sources.scratch import stage

# Fields compared for each pair. Full names are excluded because they agree in every exact match by definition.
COMPARISON_FIELDS = (
    "birth_date",
    "gender",
    "birthplace",
    "move_in_date",
    "baptism_date",
    "confirmation_date",
    "endowment_date",
    "is_born_in_covenant",
    "individual_email",
    "individual_phone",
)
FEATURES = [
    f"{prefix}_{field}" for field in COMPARISON_FIELDS for prefix in ("same", "other")
]

# Field combinations that can identify a person. A key yields a candidate only if it matches exactly one member.
BLOCKING_KEYS = (
    ("birth_date",),
    ("birth_date", "gender"),
    ("birth_date", "gender", "move_in_date"),
    ("birth_date", "given_names"),
    ("birth_date", "birthplace", "baptism_date"),
    ("individual_email", "gender"),
    ("individual_phone", "gender"),
    ("given_names", "gender", "move_in_date"),
)
NEGATIVE_SAMPLING_KEYS = (("address",), ("birth_date",), ("gender",))

MIN_SCORE = 0.5


def _hashed_profile_expr(name_col: str) -> str:
    """Build a SQL struct of hashed fields, null where unset. Hashes suffice because only equality is tested."""
    field_exprs = {
        field: f"string({field})" for field in (*COMPARISON_FIELDS, "address")
    }
    field_exprs["given_names"] = f"get(split({name_col}, ', ', 2), 1)"
    hash_exprs = ", ".join(
        f"IF({expr} != '', xxhash64({expr}), NULL) AS {field}"
        for field, expr in field_exprs.items()
    )
    return f"struct({hash_exprs})"


def _explode_blocking_keys(df: DataFrame, profile_col: str, keys: tuple) -> DataFrame:
    """Explode each row into one row per blocking key with no null fields, hashing the unit and those fields."""
    hash_exprs = []
    for key_index, fields in enumerate(keys):
        key_cols = [f"{profile_col}.{field}" for field in fields]
        all_non_null = " AND ".join(f"{key_col} IS NOT NULL" for key_col in key_cols)
        hash_exprs.append(
            f"IF({all_non_null}, xxhash64(unit_id, {key_index}, {', '.join(key_cols)}), NULL)"
        )
    return df.selectExpr("*", f"explode(array({', '.join(hash_exprs)})) AS key").filter(
        "key IS NOT NULL"
    )


def _build_pair_features(
    pairs: DataFrame, profiles: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Build comparison features for (``incoming``, ``candidate_id``) pairs. Nulls neither agree nor disagree."""
    feature_exprs = (
        f"double((incoming.{field} {operator} stored.{field}) IS TRUE) AS {prefix}_{field}"
        for field in COMPARISON_FIELDS
        for prefix, operator in (("same", "="), ("other", "!="))
    )
    return pairs.join(
        profiles.select("candidate_id", "stored"), "candidate_id"
    ).selectExpr(*extra_exprs, *feature_exprs)


def build_member_profiles(members: DataFrame) -> DataFrame:
    """Build the ``stored`` profile of each non-Friend member, keyed by ``candidate_id``."""
    named_members = roster_members(members).withColumn("name", match_key())
    return named_members.selectExpr(
        "unit_id", "id AS candidate_id", f"{_hashed_profile_expr('name')} AS stored"
    )


def build_record_profiles(
    records: DataFrame, members: DataFrame, households: DataFrame
) -> DataFrame:
    """Build the ``incoming`` profile of each record and attach its match result."""
    keys = [
        "unit_id",
        "row_no",
        "full_name",
        "preferred_name",
        "household_name",
        "fingerprint",
    ]
    record_profiles = records.selectExpr(
        *keys, f"{_hashed_profile_expr('full_name')} AS incoming"
    )
    match_results = match_records(
        record_profiles, build_member_snapshot(members, households)
    )
    return match_results.select(
        "unit_id", "row_no", "full_name", "member_id", "match_pass", "incoming"
    )


def fit_rename_model(
    match_results: DataFrame, profiles: DataFrame, negatives_per_key: int = 1
) -> PipelineModel:
    """Fit the model on exact matches, each with up to ``negatives_per_key`` negatives per sampling key.

    Negatives are sampled from each key's members by a hash of the key and member ID.
    Pairs with the same agreement pattern are aggregated into one weighted example, so the training set
    does not grow with the data.
    """
    exact_matches = match_results.filter("match_pass = 1").withColumn(
        "member_id", xxhash64("member_id")
    )
    profiles = profiles.withColumn("candidate_id", xxhash64("candidate_id"))
    member_keys = _explode_blocking_keys(
        profiles, "stored", NEGATIVE_SAMPLING_KEYS
    ).select("key", "candidate_id")
    sampled = top_per_key(
        member_keys, ["key"], [xxhash64("key", "candidate_id")], negatives_per_key + 1
    )
    negative_ids_expr = (
        f"slice(array_remove(drawn, member_id), 1, {int(negatives_per_key)})"
    )
    negative_pairs = (
        _explode_blocking_keys(exact_matches, "incoming", NEGATIVE_SAMPLING_KEYS)
        .transform(
            skew_join,
            sampled.groupBy("key").agg(
                collect_sorted_list("candidate_id", "seq").alias("drawn")
            ),
            ["key"],
        )
        .selectExpr(
            "incoming", "member_id", f"explode({negative_ids_expr}) AS candidate_id"
        )
    )
    pairs = exact_matches.selectExpr(
        "incoming", "member_id", "member_id AS candidate_id"
    ).union(negative_pairs)
    patterns = _build_pair_features(
        pairs, profiles, "int(candidate_id = member_id) AS label"
    ).groupBy("label", *FEATURES)
    return fit_logistic(
        stage(patterns.agg(F.expr("double(count(*)) AS weight"))), FEATURES
    )


def suggest_member_matches(
    match_results: DataFrame,
    profiles: DataFrame,
    model: PipelineModel,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each unmatched record with its best-scoring unmatched member, if any. No member is suggested twice.

    Pairs with conflicting birth dates are excluded because siblings agree on almost every other field.
    """
    unmatched_records = match_results.filter("member_id IS NULL")
    matched_ids = (
        match_results.filter("member_id IS NOT NULL")
        .selectExpr("member_id AS candidate_id")
        .distinct()
    )
    unique_candidates = (
        _explode_blocking_keys(
            profiles.join(matched_ids, "candidate_id", "left_anti"),
            "stored",
            BLOCKING_KEYS,
        )
        .groupBy("key")
        .agg(count("*").alias("fits"), F.min("candidate_id").alias("candidate_id"))
        .filter("fits = 1")
    )
    pairs = skew_join(
        _explode_blocking_keys(unmatched_records, "incoming", BLOCKING_KEYS),
        unique_candidates,
        ["key"],
    )
    pair_features = _build_pair_features(
        pairs, profiles, "unit_id", "row_no", "candidate_id"
    ).filter("other_birth_date = 0")
    likely_matches = with_score(pair_features, model).filter(col("score") >= min_score)
    best_per_record = first_per_key(
        likely_matches, ["unit_id", "row_no"], [desc("score"), "candidate_id"]
    )
    best_per_member = first_per_key(
        best_per_record, ["candidate_id"], [desc("score"), "row_no"]
    )
    suggestions = best_per_member.selectExpr(
        "unit_id", "row_no", "candidate_id AS member_id", "score"
    )
    return unmatched_records.select("unit_id", "row_no", "full_name").join(
        suggestions, ["unit_id", "row_no"], "left"
    )
