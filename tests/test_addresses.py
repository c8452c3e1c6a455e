"""Test fuzzy geocoding against a brute-force, all-pairs comparison. All addresses are synthetic."""

from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flockroll.operators.set_similarity import find_most_similar
from flockroll.plans.maps.addresses import address_matching, household_address_edits
from flockroll.sources.warehouse import read_table
from tests.builders import listed, requests, collect_rows
from tests.comparing import assert_same_rows, assert_rows

TOWN = {"city": "Sampleton", "state": "ZZ", "zip": "01234"}
ENTRIES = [
    (1, "1 Elm Ave", 1, 1),
    (2, "2 Elm Ave", 2, 2),
    (3, "5 Oak St", 5, 5),
    (4, "5 OAK St.", 5, 5),
]
GAZETTEER = [
    TOWN | row
    for row in listed(
        "entry_id address latitude longitude", *ENTRIES, (5, "7 Ash Rd", 7.0)
    )
]


@pytest.mark.parametrize(
    "threshold, crowd",
    [(Fraction(7, 10), 10**9), (Fraction(7, 10), 8), (Fraction(1, 2), 0)],
)
def test_prefix_and_subset_joins_match_brute_force(
    spark, hot_groups, monkeypatch, threshold, crowd
):
    monkeypatch.setattr("flockroll.operators.set_similarity.CROWD", crowd)
    rng = Random(1)
    sizes = rng.choices([1, 3, 7, 8, 10, 14, 40], k=150)
    candidates = [
        {str(int(rng.expovariate(0.08))) for _ in range(size)} for size in sizes
    ]

    def perturb_tokens(tokens: set) -> set:
        added = {str(rng.randrange(90)) for _ in range(rng.randint(0, 2))}
        return {token for token in tokens if rng.random() < 0.9} | added

    candidates += [
        perturb_tokens(sorted(tokens)) for tokens in rng.choices(candidates, k=150)
    ]
    queries = {
        tuple(sorted(perturb_tokens(sorted(tokens))))
        for tokens in rng.choices(candidates, k=300)
    }
    expected = []
    for tokens in filter(None, queries):
        scores = [
            Fraction(len(candidate & set(tokens)), len(candidate | set(tokens)))
            for candidate in candidates
        ]
        if (best_score := max(scores)) >= threshold:
            aggregates = {
                "rows": scores.count(best_score),
                "first": scores.index(best_score),
            }
            expected.append(
                {"words": list(tokens), "similarity": float(best_score)} | aggregates
            )
    candidate_rows = [
        (sorted(tokens), 1, index) for index, tokens in enumerate(candidates)
    ] + [(None, 1, -1)]
    matches_df = find_most_similar(
        spark.createDataFrame(
            [(tokens,) for tokens in [*queries, *queries, None]], "words array<string>"
        ),
        spark.createDataFrame(
            candidate_rows, "words array<string>, rows bigint, first bigint"
        ),
        threshold,
        {"rows": F.sum, "first": F.min},
    )
    assert_same_rows(collect_rows(matches_df), expected)


def test_counts_matches_on_a_long_street_without_pairwise_comparison(spark):
    addresses_df = spark.range(40_000).selectExpr(
        "id", "array(string(id), 'ave', 'elm', 'sampleton', 'zip', 'zz') AS words"
    )
    candidates_df = addresses_df.filter("id % 2 = 0").withColumn("rows", lit(1))
    matches_df = find_most_similar(
        addresses_df.filter("id % 2 = 1"),
        candidates_df,
        Fraction(7, 10),
        {"rows": F.sum},
    )
    assert_rows(
        matches_df.groupBy("similarity", "rows").count(),
        "similarity rows count",
        (5 / 7, 20_000, 20_000),
    )


def test_fills_only_missing_coordinates_and_flags_ambiguous_matches_for_review(
    spark, tables, output_dir
):
    households = [
        ("typo", "1 Elmm Ave"),
        ("pinned", "5 Oak", 9.0, 9.0),
        ("between", "3 Elm Ave"),
        ("exact", "2 elm ave"),
    ]
    households += [("far", "7 Ash Rd"), ("blank", ". ")]
    data_dir = tables(
        households=[
            TOWN | row for row in listed("id address latitude longitude", *households)
        ],
        members=[
            TOWN
            | {
                "id": "friend",
                "is_non_member": True,
                "address": "Elm Ave 2",
                "zip": None,
                "latitude": 8.0,
            }
        ],
        gazetteer=GAZETTEER,
    )
    assert_rows(
        address_matching(spark, data_dir, output_dir),
        "id outcome similarity best_count entry_id latitude",
        ("typo", "matched", 5 / 7, 1, 1, 1.0),
        ("pinned", "matched", 5 / 6, 2, 3, 5.0),
        ("between", "ambiguous", 5 / 7, 2, 1, None),
        ("far", "none", None, 0, None, None),
        ("friend", "matched", 5 / 6, 1, 2, 2.0),
    )
    geocoded_df = read_table(spark, output_dir, "households").dropna(subset="latitude")
    assert_rows(geocoded_df, "id latitude", ("typo", 1.0), ("pinned", 9.0))
    assert_rows(
        read_table(spark, output_dir, "members"), "latitude longitude", (2.0, 2.0)
    )
    assert_rows(
        read_table(spark, output_dir, "ambiguous_addresses"),
        "id address",
        ("between", "3 Elm Ave"),
    )


def test_address_edit_updates_or_clears_coordinates(spark, tables, output_dir):
    address_changes = [
        ("moved", "5 Oak St"),
        ("moved", "2 Elm Ave"),
        ("typo", "5 Oke St"),
        ("lost", "3 Elm Ave"),
        ("blank",),
    ]
    details = (
        {"field_name": "address"} | row
        for row in listed("target_id new_value", *address_changes)
    )
    edits = requests("edit_field", "households", *details)
    cross_unit_edit = edits[0] | {"request_id": 9, "unit_id": 2, "target_id": "still"}
    base_household = TOWN | {"address": "1 Elm Ave", "latitude": 1.5, "longitude": 1.5}
    households = [
        base_household | {"id": name}
        for name in ("moved", "typo", "lost", "blank", "still")
    ]
    data_dir = tables(
        households=households,
        gazetteer=GAZETTEER,
        app_requests=[*edits, *edits, cross_unit_edit],
    )
    request_times = [edit["requested_at"] for edit in edits]
    assert_rows(
        household_address_edits(spark, data_dir, output_dir),
        "id address updated_at located entry_id latitude",
        ("moved", "2 Elm Ave", request_times[1], "exact", 2, 2.0),
        ("typo", "5 Oke St", request_times[2], "similar", 3, 5.0),
        ("lost", "3 Elm Ave", request_times[3], "none", None, None),
        ("blank", None, request_times[4], "none", None, None),
        ("still", "1 Elm Ave", None, "unedited", None, 1.5),
    )
    assert_rows(
        read_table(spark, output_dir, "unpinned_households"), "id", ["lost"], ["blank"]
    )
