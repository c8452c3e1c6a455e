"""Test approximate aggregates against exact counts, and models against held-out or known labels."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.ml import PipelineModel

from flockroll.operators.history import estimate_distinct_counts
from flockroll.plans.models.hints import household_status_model, renamed_person_model
from flockroll.plans.reports.outreach import approx_visit_gaps
from flockroll.plans.roster.exports import approx_roster_reach
from flockroll.plans.sql import load_sql
from flockroll.sources.warehouse import Warehouse
from flockroll.vocabulary import REPORT_DATE
from tests.builders import (
    NOON,
    collect_by_key,
    load_rows,
    read_published_rows,
    make_pull,
    collect_rows,
)
from tests.comparing import run_sql


def test_distinct_counts_are_exact_for_small_archives(spark, messy_dir):
    keys_by_week = defaultdict(lambda: {"people": set(), "households": set()})
    for row in load_rows(messy_dir, "roster_exports"):
        if row["full_name"]:
            week_keys = keys_by_week[
                row["pull_ts"].date() - timedelta(row["pull_ts"].isoweekday() % 7)
            ]
            week_keys["people"].add((row["unit_id"], row["full_name"]))
            week_keys["households"].add(
                (row["unit_id"], row["household_name"] or row["full_name"])
            )
    estimates = collect_by_key(approx_roster_reach(spark, messy_dir), "week_start")
    assert set(estimates) == set(keys_by_week)
    for week_start, row in estimates.items():
        for metric in ("people", "households"):
            assert row[metric] == len(keys_by_week[week_start][metric])
            assert row[f"{metric}_so_far"] == len(
                set().union(
                    *(
                        keys_by_week[week][metric]
                        for week in keys_by_week
                        if week <= week_start
                    )
                )
            )


def test_distinct_counts_for_large_archives_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    exports_df = spark.range(200_000).selectExpr(
        "id % 7 AS unit_id",
        "string(id) AS full_name",
        "'' AS household_name",
        "timestamp_seconds(id % 2 * 604800) AS pull_ts",
    )
    estimates = collect_by_key(estimate_distinct_counts(exports_df), "week_start")
    assert [
        estimates[week]["people_so_far"] for week in sorted(estimates)
    ] == pytest.approx([100_000, 200_000], rel=0.05)
    assert (
        collect_by_key(
            estimate_distinct_counts(exports_df.union(exports_df).repartition(5)),
            "week_start",
        )
        == estimates
    )


@pytest.mark.parametrize("folder", ["messy_dir", "sample_dir"])
def test_visit_gap_quantile_rank_error_is_within_one_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    visit_dates = defaultdict(set)
    gaps = defaultdict(list)
    for visit in load_rows(data_dir, "visits"):
        if visit["visit_date"] and visit["visit_date"] <= REPORT_DATE:
            visit_dates[visit["household_id"]].add(visit["visit_date"])
    for household in load_rows(data_dir, "households"):
        for earlier, later in pairwise(sorted(visit_dates[household["id"]])):
            gaps[household["activity_status"] or "Unknown"].append(
                (later - earlier).days
            )
    estimates = collect_by_key(approx_visit_gaps(spark, data_dir), "status")
    assert {status: row["gap_count"] for status, row in estimates.items()} == {
        s: len(g) for s, g in gaps.items()
    }
    for status, values in gaps.items():
        for percentile in (50, 90, 99):
            estimate = estimates[status][f"p{percentile}_days"]
            assert estimate in values
            assert 100 * sum(value <= estimate for value in values) >= (
                percentile - 1
            ) * len(values)
            assert 100 * sum(value < estimate for value in values) <= (
                percentile + 1
            ) * len(values)


def roc_auc(labels_and_scores: list[tuple[int, float]]) -> float:
    positives, negatives = (
        [score for label, score in labels_and_scores if label == target]
        for target in (1, 0)
    )
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )


def test_status_model_outperforms_calling_ratio_baseline(spark, data_root, output_dir):
    data_dir = str(data_root / "sf0.1")
    predictions = collect_rows(household_status_model(spark, data_dir, output_dir))
    calling_flags = defaultdict(list)
    for member in load_rows(data_dir, "members"):
        calling_flags[member["household_id"]].append(bool(member["callings"]))
    test_rows = [row for row in predictions if row["split"] == "test"]
    baseline_auc = roc_auc(
        [
            (
                row["label"],
                sum(calling_flags[row["id"]]) / max(len(calling_flags[row["id"]]), 1),
            )
            for row in test_rows
        ]
    )
    model_auc = roc_auc([(row["label"], row["score"]) for row in test_rows])
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert model_auc > baseline_auc + 0.05

    reported_auc = {
        row["ranking"]: row["roc_auc"]
        for row in read_published_rows(spark, output_dir, "status_model_quality")
    }
    assert reported_auc == pytest.approx(
        {"model": model_auc, "baseline": baseline_auc}, abs=0.002
    )
    assert (
        len(
            PipelineModel.load(
                *Warehouse(spark, output_dir).paths("status_model")
            ).stages
        )
        == 2
    )


def test_status_model_learns_synthetic_signal_from_noisy_data(spark, tables):
    rng, households, members = Random(8), [], []
    for household_index in range(400):
        status = rng.choice(
            ["Active", "Active", "Less Active", "Not Active", "Unknown", "", None]
        )
        households.append(
            {
                "id": f"{household_index:x}",
                "household_name": str(household_index),
                "activity_status": status,
            }
        )
        for member_index in range(rng.choice([0, 1, 2, 2, 3])):
            has_signal = rng.random() < (0.9 if status == "Active" else 0.1)
            recommend_status = (
                "Active" if has_signal else rng.choice(["Expired", "", None])
            )
            noise = {
                "callings": rng.choice([None, "", "Organist"]),
                "gender": rng.choice(["M", "f", None]),
            }
            keys = {
                "id": f"{household_index}/{member_index}",
                "household_id": f"{household_index:x}",
            }
            members.append(keys | noise | {"temple_recommend_status": recommend_status})
    visits = [
        {"id": "undated", "household_id": "1"},
        {"id": "future", "household_id": "2", "visit_date": date.max},
    ]

    predictions = collect_rows(
        household_status_model(
            spark, tables(households=households, members=members, visits=visits)
        )
    )
    assert sorted(row["id"] for row in predictions) == sorted(
        household["id"] for household in households if household["activity_status"]
    )
    assert (
        roc_auc(
            [
                (row["label"], row["score"])
                for row in predictions
                if row["split"] == "test"
            ]
        )
        > 0.85
    )


@pytest.mark.parametrize("statuses", [[], ["Unknown"], ["Active", "Active", "Unknown"]])
def test_status_model_handles_missing_label_classes(spark, tables, statuses):
    households = [
        {"id": household_id, "activity_status": status}
        for household_id, status in zip("abc", statuses)
    ]
    scores = collect_by_key(
        household_status_model(spark, tables(households=households)), "id", "score"
    )
    assert len(scores) == len(statuses) and all(
        0 < score < 1 for score in scores.values()
    )


def test_held_out_labels_and_member_statuses_do_not_affect_scores(
    spark, messy_dir, tables
):
    flipped_statuses = {
        "Active": "Not Active",
        "Not Active": "Active",
        "Less Active": "Active",
    }
    households = load_rows(messy_dir, "households")
    for household in households:
        if household["id"][-1] in "0123":
            household["activity_status"] = flipped_statuses.get(
                household["activity_status"], household["activity_status"]
            )
    members = [
        member | {"lcr_status": None} for member in load_rows(messy_dir, "members")
    ]
    modified_dir = tables(
        households=households, members=members, visits=load_rows(messy_dir, "visits")
    )
    before, after = (
        collect_by_key(household_status_model(spark, data_dir), "id", "score")
        for data_dir in (messy_dir, modified_dir)
    )
    assert after == pytest.approx(before)


def test_rename_model_matches_renamed_members_but_not_newborn_siblings(spark, tables):
    members, export_rows, expected = [], [], {}
    # Synthetic members in families of four. Every tenth marries and changes name, and their family has a new child.
    for i in range(120):
        date_fields = {
            "birth_date": date(1980, 1, 1) + timedelta(i),
            "move_in_date": date(1990 + i // 4, 1, 1),
        }
        string_fields = {
            "gender": "MF"[i % 2],
            "address": f"{i // 4} Elm St",
            "birthplace": ["", None][i % 2],
        }
        members.append(
            {"id": str(i), "full_name": f"Test, {i}"} | date_fields | string_fields
        )
        row = (
            {"full_name": f"Test, {i}"}
            | {name: value.isoformat() for name, value in date_fields.items()}
            | string_fields
        )
        if i % 10:
            export_rows.append(row)
        else:
            married_name = f"Wed, {i}"
            newborn_name = f"Test, Baby {i}"
            export_rows += [
                row | {"full_name": married_name},
                row | {"full_name": newborn_name, "birth_date": "1 May 2026"},
            ]
            expected |= {married_name: str(i), newborn_name: None}
    exports = make_pull(NOON, *export_rows, {"full_name": "No details"}, {}) * 2
    suggestions_df = renamed_person_model(
        spark, tables(members=members, roster_exports=exports)
    )
    assert collect_by_key(suggestions_df, "full_name", "member_id") == expected | {
        "No details": None
    }


def test_rename_model_suggests_no_match_without_training_data(spark, tables):
    suggestions_df = renamed_person_model(
        spark, tables(roster_exports=make_pull(NOON, {"full_name": "New, Nat"}))
    )
    assert collect_by_key(suggestions_df, "full_name", "member_id") == {
        "New, Nat": None
    }


def test_rename_model_matches_renamed_members_but_not_new_members(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    suggestions = {
        (row["unit_id"], row["row_no"]): row
        for row in collect_rows(renamed_person_model(spark, data_dir))
    }
    diff = run_sql(load_sql("latest_diff"), data_dir).to_pylist()
    matched_ids = {record["member_id"] for record in diff}
    unmatched_by_unit = defaultdict(list)
    for member in load_rows(data_dir, "members"):
        if not member["is_non_member"] and member["id"] not in matched_ids:
            unmatched_by_unit[member["unit_id"]].append(member)

    rename_results = []
    new_member_results = []
    match_columns = ("birth_date", "gender", "move_in_date")
    for record in (record for record in diff if record["action"] == "new"):
        suggestion, candidates = (
            suggestions.pop((record["unit_id"], record["row_no"])),
            unmatched_by_unit[record["unit_id"]],
        )
        assert suggestion["member_id"] in [
            None,
            *(member["id"] for member in candidates),
        ]
        assert (suggestion["member_id"] is None) == (suggestion["score"] is None)
        assert (
            suggestion["member_id"] is None
            or suggestion["member_id"] not in matched_ids
        )
        matched_ids.add(suggestion["member_id"])
        exact_match_ids = [
            m["id"]
            for m in candidates
            if all(record[column] == m[column] is not None for column in match_columns)
        ]
        if len(exact_match_ids) == 1:
            rename_results.append(suggestion["member_id"] == exact_match_ids[0])
        if record["birth_date"] not in [
            None,
            *(member["birth_date"] for member in candidates),
        ]:
            new_member_results.append(suggestion["member_id"] is None)
    assert not suggestions and min(len(rename_results), len(new_member_results)) >= 20
    assert sum(rename_results) >= 0.9 * len(rename_results)
    assert sum(new_member_results) >= 0.95 * len(new_member_results)
