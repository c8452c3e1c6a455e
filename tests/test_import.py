"""Roster import tests: individual rules, parity with a reference implementation, and resuming after interruption."""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from flockroll.operators.exports import get_latest_records, normalize_roster
from flockroll.operators.households import detect_renames, get_household_members
from flockroll.plans.roster.imports import (
    contact_changes_autoclear,
    import_change_report,
    roster_backfill,
    roster_import,
)
from flockroll.plans.roster.previews import (
    household_renames,
    pull_screening,
    roster_import_plan,
)
from flockroll.schemas import TABLES
from flockroll.sources.warehouse import Warehouse, read_table, read_tables
from flockroll.vocabulary import MOVEOUT_FLAG
from tests.builders import (
    NOON,
    WEEK,
    append_table_file,
    collect_by_key,
    read_published_rows,
    make_pull,
    collect_rows,
    write_tables,
)
from tests.comparing import assert_same_rows
from tests.plain_import import PlainImport

# Synthetic data, one household per test case.
HOUSEHOLDS = [
    {"id": "nick", "household_name": "Doe", "activity_status": "Active"},
    {
        "id": "renamed",
        "household_name": "Test, Pat",
        "activity_status": "Less Active",
        "address": "1 Old Rd",
    },
    {"id": "gone", "household_name": "Gone", "activity_status": "Not Active"},
    {"id": "late", "household_name": "Late", "activity_status": "Active"},
    {"id": "back", "household_name": "Back", "activity_status": MOVEOUT_FLAG},
    {"id": "split", "household_name": "Split", "activity_status": "Active"},
]
MEMBERS = [
    {"lcr_status": "active", "lcr_last_seen_at": NOON - WEEK} | member
    for member in [
        {
            "id": "sam",
            "household_id": "nick",
            "full_name": "Sam",
            "original_full_name": "Doe, Samuel",
        }
        | {"preferred_name": "Sam", "individual_phone": "555-0100", "notes": "kept"},
        {"id": "ann", "household_id": "nick", "full_name": "Doe, Ann"},
        {"id": "pat", "household_id": "renamed", "full_name": "Test, Pat"},
        {
            "id": "gil",
            "household_id": "gone",
            "full_name": "Gone, Gil",
            "lcr_status": "less_active",
            "city": "Here",
        },
        {
            "id": "lou",
            "household_id": "late",
            "full_name": "Late, Lou",
            "lcr_status": "deceased",
        },
        {
            "id": "bo",
            "household_id": "back",
            "full_name": "Back, Bo",
            "lcr_last_seen_at": NOON - timedelta(hours=1),
        },
        {"id": "stays", "household_id": "split", "full_name": "Split, Stays"},
        {"id": "leaves", "household_id": "split", "full_name": "Split, Leaves"},
        {"id": "friend", "full_name": "Pal, Kim", "is_non_member": True},
    ]
]
EXPORT = make_pull(
    NOON,
    {
        "full_name": "Doe, Samuel",
        "preferred_name": "Sammy",
        "household_name": "Doe",
        "birth_date": "17 Mar 2011",
    },
    {"full_name": "Doe, Anne", "household_name": "Doe"},
    {"full_name": "Test, Pat", "household_name": "O'Test, Pat"},
    {"full_name": "Split, Stays", "household_name": "Split"},
    {"full_name": "Split, Leaves"},
    {"full_name": "Pal, Kim"},
    {"city": "Nameless"},
    {},
)
CHANGES = [
    {"synced_to_lcr": False} | change
    for change in [
        {
            "id": "typed in",
            "member_id": "sam",
            "field_name": "individual_phone",
            "new_value": "",
        },
        {
            "id": "overruled",
            "member_id": "sam",
            "field_name": "individual_phone",
            "new_value": "555-0100",
        },
        {
            "id": "unlisted",
            "member_id": "gil",
            "field_name": "city",
            "new_value": "Here",
        },
    ]
]


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    rows_by_table = {
        "households": HOUSEHOLDS,
        "members": MEMBERS,
        "member_contact_changes": CHANGES,
    }
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        roster_exports=EXPORT + EXPORT[:2],
        **rows_by_table,
    )


@pytest.fixture(scope="module")
def imported_dir(spark, cases_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("imported"))
    roster_import(spark, cases_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def members(spark, imported_dir):
    return collect_by_key(read_table(spark, imported_dir, "members"), "id")


@pytest.fixture(scope="module")
def households(spark, imported_dir):
    return collect_by_key(read_table(spark, imported_dir, "households"), "id")


def test_nickname_creates_no_duplicate_and_app_columns_are_preserved(members):
    sam = members["sam"]
    assert len(members) == len(MEMBERS) + 1
    assert (sam["full_name"], sam["original_full_name"]) == ("Sammy", "Doe, Samuel")
    assert (sam["individual_phone"], sam["birth_date"], sam["updated_at"]) == (
        None,
        date(2011, 3, 17),
        NOON,
    )
    assert (sam["lcr_status"], sam["notes"]) == ("active", "kept")


def test_second_pass_updates_match_key(members):
    assert members["ann"]["original_full_name"] == "Doe, Anne"


def test_unchanged_member_is_only_marked_present(members):
    assert (members["stays"]["lcr_last_seen_at"], members["stays"]["updated_at"]) == (
        NOON,
        None,
    )


def test_record_sharing_non_member_name_is_inserted_as_new_member(
    spark, imported_dir, members
):
    [arrival] = read_published_rows(spark, imported_dir, "arrival_log")
    new_member = members[arrival["id"]]
    assert (
        new_member["full_name"],
        new_member["lcr_status"],
        new_member["is_non_member"],
    ) == ("Pal, Kim", "unknown", False)
    assert members["friend"]["lcr_last_seen_at"] == NOON - WEEK


def test_household_rename_preserves_id_status_and_unescaped_apostrophe(
    households, members
):
    household = households["renamed"]
    assert (
        household["household_name"],
        household["activity_status"],
        household["address"],
    ) == ("O'Test, Pat", "Less Active", None)
    assert members["pat"]["household_id"] == "renamed"


def test_households_are_flagged_and_restored_based_on_eligible_members(households):
    statuses = {
        household_id: (row["activity_status"], row["prior_activity_status"])
        for household_id, row in households.items()
    }
    assert statuses["gone"] == (MOVEOUT_FLAG, "Not Active")
    assert statuses["late"] == statuses["back"] == ("Active", None)


def test_import_reports_counts_missing_members_and_null_birth_dates(
    spark, imported_dir
):
    [counts] = read_published_rows(spark, imported_dir, "pull_log")
    assert [
        counts[name]
        for name in ("rows_read", "rows_dropped", "renamed_members", "new_records")
    ] == [8, 2, 1, 1]
    assert [
        row["id"]
        for row in read_published_rows(spark, imported_dir, "import_missing_members")
    ] == ["gil"]
    [null_counts] = read_published_rows(spark, imported_dir, "import_null_birth_dates")
    assert (null_counts["members"], null_counts["nulls"]) == (9, 8)


def test_reimporting_same_pull_publishes_no_new_version(
    spark, cases_dir, imported_dir, members
):
    assert set(
        collect_by_key(roster_import(spark, cases_dir, imported_dir), "id")
    ) == set(members)
    assert Warehouse(spark, imported_dir).version == 1


def test_autoclear_closes_unlisted_member_change_unless_require_seen(
    spark, cases_dir, imported_dir
):
    closed = collect_by_key(
        read_table(spark, imported_dir, "member_contact_changes"), "id", "synced_to_lcr"
    )
    assert closed == {"typed in": True, "overruled": False, "unlisted": True}
    strict_df = contact_changes_autoclear(spark, cases_dir, require_seen=True)
    assert collect_by_key(strict_df, "id", "closed_now") == closed | {"unlisted": False}


def test_household_split_is_treated_as_rename_unless_guard_splits(spark, cases_dir):
    splits = collect_by_key(
        household_renames(spark, cases_dir), "household_id", "looks_like_split"
    )
    assert splits == {"renamed": False, "split": True}
    assert set(
        collect_by_key(
            household_renames(spark, cases_dir, guard_splits=True), "household_id"
        )
    ) == {"renamed"}


def test_only_overlapping_household_is_renamed_when_names_are_duplicated(
    spark, tables, output_dir
):
    data_dir = tables(
        households=[{"id": key, "household_name": "Same"} for key in "ab"],
        members=[{"id": key, "full_name": key, "household_id": key} for key in "ab"],
        roster_exports=make_pull(NOON, {"full_name": "b", "household_name": "New"}),
    )
    assert collect_by_key(
        household_renames(spark, data_dir), "household_id", "new_name"
    ) == {"b": "New"}
    assert collect_by_key(
        roster_import(spark, data_dir, output_dir), "id", "household_name"
    ) == {"a": "Same", "b": "New"}
    assert collect_by_key(
        read_table(spark, output_dir, "households"), "id", "household_name"
    ) == {"a": "Same", "b": "New"}


def test_names_shared_by_all_households_do_not_cause_join_explosion(spark):
    num_households = 50_000
    people_df = spark.range(2 * num_households).selectExpr(
        "1L AS unit_id", "string(id % 2) AS full_name", "id div 2 AS home"
    )
    records_df = people_df.selectExpr(
        "unit_id", "full_name", "'new ' || home AS household_name"
    )
    stored_df = people_df.selectExpr(
        "*",
        "full_name AS match_full_name",
        "'old ' || home AS household_name",
        "'' AS twin_id",
    )
    [rename] = collect_rows(
        detect_renames(records_df, stored_df, stored_df, common_names=True)
    )
    assert (rename["old_name"], rename["new_name"], rename["overlap_count"]) == (
        "old 0",
        "new 0",
        2,
    )


@pytest.mark.parametrize("most_paired", [0, 2])
def test_common_names_plan_detects_same_renames_as_default_plan(
    spark, messy_dir, monkeypatch, most_paired
):
    monkeypatch.setattr(
        "flockroll.operators.households.MAX_PAIRED_NAMESAKES", most_paired
    )
    exports_df, members_df, households_df = read_tables(
        spark, messy_dir, "roster_exports", "members", "households"
    )
    records_df = get_latest_records(exports_df).selectExpr(
        "unit_id", "full_name", "'new ' || row_no div 5 AS household_name"
    )
    expected, actual = (
        collect_rows(
            detect_renames(
                records_df,
                get_household_members(members_df, households_df),
                households_df,
                common_names=flag,
            )
        )
        for flag in (False, True)
    )
    assert len(expected) > 3
    assert_same_rows(actual, expected)


def test_normalized_records_support_self_join_after_renaming_all_columns(
    spark, messy_dir
):
    records_df = normalize_roster(read_table(spark, messy_dir, "roster_exports"))
    renamed_df = records_df.toDF(*(f"other_{name}" for name in records_df.columns))
    assert (
        collect_rows(
            renamed_df.join(
                records_df,
                renamed_df["other_fingerprint"] == records_df["fingerprint"],
                "left_anti",
            )
        )
        == []
    )


def test_dry_run_writes_empty_outputs_with_schema_and_leaves_tables_unchanged(
    spark, tables, output_dir
):
    data_dir = tables(roster_exports=make_pull(NOON, {"full_name": "New, Nat"}))
    roster_import_plan(spark, data_dir, output_dir)
    renames_df, inserts_df, members_df = read_tables(
        spark, output_dir, "planned_renames", "planned_inserts", "members"
    )
    assert (renames_df.count(), inserts_df.count(), members_df.count()) == (0, 1, 0)
    assert renames_df.schema == inserts_df.schema


def test_change_report_writes_null_lists_explicitly(spark, tables, output_dir):
    import_change_report(spark, tables(roster_exports=make_pull(NOON, {})), output_dir)
    [report] = [
        json.loads(line)
        for path in Path(output_dir).rglob("part-*.json")
        for line in path.open()
    ]
    assert (report["renamed_count"], report["renamed_to"]) == (0, None)


def test_import_with_only_sound_skips_invalid_pulls(spark, tables, output_dir):
    people = [
        {"full_name": f"Test, {letter}", "birth_date": "7 Mar 2011"}
        for letter in "ABCDE"
    ]
    stored_fields = {"birth_date": date(2011, 3, 7), "lcr_status": "active"}
    bad_date_rows = [person | {"birth_date": "7 March 2011"} for person in people]
    exports = (
        make_pull(NOON, *people[:4])
        + make_pull(NOON + WEEK, *people[:3]) * 2
        + make_pull(NOON + 2 * WEEK, *bad_date_rows)
    )
    data_dir = tables(
        roster_exports=exports,
        members=[row | stored_fields | {"id": row["full_name"]} for row in people],
    )
    verdicts = collect_by_key(pull_screening(spark, data_dir), "pull_ts", "verdict")
    assert verdicts == {
        NOON: "sound",
        NOON + WEEK: "cut_short",
        NOON + 2 * WEEK: "birth_dates_lost",
    }

    roster_import(spark, data_dir, output_dir, only_sound=True)
    assert [
        row["pull_ts"] for row in read_published_rows(spark, output_dir, "pull_log")
    ] == [NOON]
    assert {
        row["birth_date"] for row in read_published_rows(spark, output_dir, "members")
    } == {stored_fields["birth_date"]}


def test_resumed_backfill_matches_reference_import(
    spark, messy_dir, output_dir, stop_at_version
):
    with stop_at_version(2):
        roster_backfill(spark, messy_dir, output_dir, waves_per_version=1)
    assert sorted(
        row["unit_id"] for row in read_published_rows(spark, output_dir, "pull_log")
    ) == [1, 2, 4]

    expected = PlainImport(messy_dir).backfill()
    assert_same_rows(
        collect_rows(roster_backfill(spark, messy_dir, output_dir)),
        expected.described(),
    )
    assert_same_rows(
        read_published_rows(spark, output_dir, "member_contact_changes"),
        expected.changes,
    )
    for table, rows in {
        "members": expected.members,
        "households": expected.households,
    }.items():
        columns = [name for name in TABLES[table] if name not in ("id", "household_id")]
        written = collect_rows(read_table(spark, output_dir, table).select(*columns))
        assert_same_rows(
            written, [{name: row[name] for name in columns} for row in rows]
        )
    logged_pulls = [
        (row["unit_id"], row["pull_ts"])
        for row in read_published_rows(spark, output_dir, "pull_log")
    ]
    assert sorted(logged_pulls) == sorted(expected.arrivals)
    assert sorted(
        row["unit_id"]
        for row in read_published_rows(spark, output_dir, "import_null_birth_dates")
    ) == [1, 2, 4]


def test_unit_report_is_preserved_when_other_units_are_imported(
    spark, tables, output_dir
):
    missing_members = [
        {
            "id": str(unit_id),
            "unit_id": unit_id,
            "full_name": "Gone, Gil",
            "lcr_status": "active",
        }
        for unit_id in (1, 2)
    ]
    data_dir = tables(members=missing_members, roster_exports=make_pull(NOON, {}))
    roster_import(spark, data_dir, output_dir)
    append_table_file(data_dir, "roster_exports", make_pull(NOON, {}, unit_id=2))
    roster_import(spark, data_dir, output_dir)
    assert sorted(
        row["id"]
        for row in read_published_rows(spark, output_dir, "import_missing_members")
    ) == ["1", "2"]
