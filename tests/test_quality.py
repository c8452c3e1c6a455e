"""Tests for duplicate detection, checked against a brute-force pairwise comparison, and the status migration."""

from collections import Counter
from itertools import combinations
from random import Random

from flockroll.plans.quality.audits import duplicate_person_candidates
from flockroll.plans.quality.repairs import status_migration
from tests.builders import load_rows, read_published_rows, collect_rows
from tests.comparing import assert_same_rows
from tests.messy import generate_messy_tables
from tests.plain_import import match_key


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def brute_force_candidates(members: list[dict]) -> list[dict]:
    eligible_members = [
        row for row in members if row["birth_date"] and not row["is_non_member"]
    ]
    candidates = []
    for a, b in combinations(sorted(eligible_members, key=lambda row: row["id"]), 2):
        if (a["unit_id"], a["birth_date"]) != (b["unit_id"], b["birth_date"]):
            continue
        names = [match_key(row).lower() for row in (a, b)]
        given_names = [name.partition(", ")[2] for name in names]
        pair = {
            "id_a": a["id"],
            "id_b": b["id"],
            "unit_id": a["unit_id"],
            "birth_date": a["birth_date"],
        }
        pair |= {
            "same_given": given_names[0] == given_names[1] != "",
            "name_distance": edit_distance(*names),
        }
        if pair["same_given"] or pair["name_distance"] <= 2:
            candidates.append(
                pair
                | {"same_household": a["household_id"] == b["household_id"] is not None}
            )
    return candidates


def test_duplicate_candidates_match_brute_force(spark, tables):
    rng = Random(5)
    members = (
        generate_messy_tables(seed=1)["members"]
        + generate_messy_tables(seed=2)["members"]
    )
    # Synthetic names of varying length, including empty, with random typos.
    for member in members[30:]:
        letters = list(rng.choice(["", "ab", "abcd", "Abab, ba", "Samplér𠮷, Pat Lee"]))
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(letters) + 1)
            letters[index : index + rng.randrange(2)] = rng.choice(["", "a", "B", "𠮷"])
        member |= {"original_full_name": "".join(letters), "unit_id": 1}
    data_dir = tables(members=members)
    expected = brute_force_candidates(load_rows(data_dir, "members"))
    assert {pair["name_distance"] for pair in expected} > {0, 1, 2}
    assert_same_rows(
        collect_rows(duplicate_person_candidates(spark, data_dir)), expected
    )


def test_duplicate_candidates_with_skewed_groups(spark, sample_dir, hot_groups):
    expected = brute_force_candidates(load_rows(sample_dir, "members"))
    assert_same_rows(
        collect_rows(duplicate_person_candidates(spark, sample_dir)), expected
    )


def test_migration_consolidates_statuses_preserves_totals_and_is_idempotent(
    spark, tables, output_dir
):
    unchanged = {"Odd": 1, None: 1}
    before = Counter(
        {
            "Active - Serving": 4,
            "Active": 3,
            "Active - Hold": 2,
            "Not Active - Unknown": 5,
        }
        | unchanged
    )
    households = [
        {"id": str(index), "activity_status": status}
        for index, status in enumerate(before.elements())
    ]
    data_dir = tables(households=households)
    status_migration(spark, data_dir, output_dir)
    counts = read_published_rows(spark, output_dir, "migration_counts")
    assert +Counter({row["status"]: row["rows_before"] for row in counts}) == before
    assert (
        +Counter({row["status"]: row["rows_after"] for row in counts})
        == {"Active": 9, "Unknown": 5} | unchanged
    )
    assert [
        row["new_status"]
        for row in read_published_rows(spark, output_dir, "migration_leftovers")
    ] == ["Odd"]
    assert all(
        row["old_status"] == row["new_status"]
        for row in collect_rows(status_migration(spark, data_dir, output_dir))
    )
