"""Test each import step on a small synthetic dataset against hand-written expected rows."""

from datetime import date, timedelta
from hashlib import md5

import pytest

from flockroll.plans.quality.audits import duplicate_match_keys
from flockroll.plans.roster.exports import (
    export_validation,
    member_history,
    roster_churn,
)
from flockroll.plans.roster.imports import (
    household_upsert,
    moveout_flags,
    null_spike_audit,
)
from flockroll.plans.roster.previews import (
    household_overlap,
    member_field_changes,
    member_snapshot,
    new_arrivals,
    roster_diff,
)
from flockroll.vocabulary import MOVEOUT_FLAG
from tests.builders import NOON, WEEK, listed, make_pull, write_tables
from tests.comparing import assert_rows

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def unit(tmp_path_factory) -> str:
    members = listed(
        "id full_name original_full_name preferred_name household_id city is_non_member",
        ("ann1", "Ann", None, None, "a"),
        ("ann2", "Ann", None, None, "a", ""),
        ("bo", "Bo", "Robert", "Bo", "b", "Old"),
        ("cy", "Cy", "", "Cy", "a", "Old"),
        ("pal", "Pal", None, None, "a", None, True),
    )
    export_rows = listed(
        "full_name preferred_name household_name city",
        ("Ann", None, "A"),
        ("ANN", "", "A", "Ignored"),
        ("Robert", "Bo", "B2", "New"),
        ("Cyrus", "Cy", "A"),
        ("Pal", "P", "B2"),
        ("Zoe", None, None),
        ("Zoe", None, None),
    )
    households = ("a", "A", "Active", "Old"), ("b", "B"), ("c", "C")
    return write_tables(
        tmp_path_factory.mktemp("unit"),
        members=[
            *members,
            {"id": "far", "unit_id": 2, "full_name": "Zoe", "household_id": "a"},
        ],
        households=listed("id household_name activity_status city", *households),
        roster_exports=make_pull(NOON, *export_rows) * 2,
    )


def test_member_snapshot(spark, unit):
    def compute_fingerprint(preferred_name: str, city: str, household_name: str) -> str:
        return md5(
            "|".join(
                [preferred_name, "", "", "", city, *[""] * 38, household_name]
            ).encode()
        ).hexdigest()

    assert_rows(
        member_snapshot(spark, unit),
        "id match_full_name household_name fingerprint",
        ("ann1", "Ann", "A", compute_fingerprint("", "", "A")),
        ("ann2", "Ann", "A", compute_fingerprint("", "", "A")),
        ("bo", "Robert", "B", compute_fingerprint("Bo", "Old", "B")),
        ("cy", "", "A", compute_fingerprint("Cy", "Old", "A")),
        ("far", "Zoe", None, compute_fingerprint("", "", "")),
    )


def test_roster_diff(spark, unit):
    assert_rows(
        roster_diff(spark, unit),
        "row_no member_id match_pass action ambiguous",
        (1, "ann2", 1, "unchanged", True),
        (2, "ann2", 2, "renamed", True),
        (3, "bo", 1, "changed", False),
        (4, "cy", 2, "renamed", False),
        *((row_no, None, None, "new", False) for row_no in (5, 6, 7)),
    )


def test_new_arrivals(spark, unit):
    expected = (
        (5, "B2", False, True),
        (6, "Zoe", False, False),
        (7, "Zoe", False, False),
    )
    assert_rows(
        new_arrivals(spark, unit),
        "row_no household_name known_household friend_namesake",
        *expected,
    )


def test_member_field_changes(spark, unit):
    assert_rows(
        member_field_changes(spark, unit),
        "member_id field_name row_no action old_value new_value",
        ("ann2", "city", 2, "renamed", None, "Ignored"),
        ("bo", "city", 3, "changed", "Old", "New"),
        ("cy", "city", 4, "renamed", "Old", None),
    )


def test_null_spike_audit(spark, unit):
    assert_rows(
        null_spike_audit(spark, unit).filter("field_name IN ('city', 'zip')"),
        "unit_id field_name members_before nulls_before members_after nulls_after rise",
        (1, "city", 4, 1, 7, 5, 4),
        (1, "zip", 4, 4, 7, 7, 3),
    )


def test_duplicate_match_keys(spark, unit):
    assert_rows(
        duplicate_match_keys(spark, unit),
        "key_kind value_1 value_2 occurrences",
        ("stored_name", "Ann", None, 2),
        ("stored_fallback", None, "a", 2),
        ("export_name", "Zoe", None, 2),
        ("export_fallback", None, "A", 2),
        ("export_fallback", None, "Zoe", 2),
    )


def test_household_overlap(spark, unit):
    assert_rows(
        household_overlap(spark, unit),
        "incoming_name household_id overlap_count incoming_size overlap_share is_candidate",
        ("A", "a", 2, 3, 2 / 3, False),
        ("B2", "b", 1, 2, 0.5, True),
    )


def test_household_upsert(spark, unit):
    assert_rows(
        household_upsert(spark, unit),
        "household_name stored_id action city activity_status updated_at",
        ("A", "a", "refreshed", None, "Active", NOON),
        ("B2", "b", "renamed", "New", None, NOON),
        ("C", "c", "untouched", None, None, None),
        ("Zoe", None, "inserted", None, "Unknown", NOON),
    )


def test_moveout_flags(spark, tables):
    cases = [
        ("gone", "Moved Out", None, "active", NOON - HOUR - timedelta(microseconds=1)),
        ("gone again", "Active", "Unknown", "active", None),
        ("in grace", "Active", None, "active", NOON - HOUR),
        ("back", MOVEOUT_FLAG, "Less Active", "active", NOON),
        ("back without prior", MOVEOUT_FLAG, None, "active", NOON),
        ("still gone", MOVEOUT_FLAG, None, "active", None),
        ("deceased", "Active", None, "deceased", None),
        ("no status", None, None, None, None),
    ]
    data_dir = tables(
        households=listed(
            "id household_name activity_status prior_activity_status",
            *(c[:1] + c[:3] for c in cases),
        ),
        members=listed(
            "id full_name household_id lcr_status lcr_last_seen_at",
            *(c[:1] * 3 + c[3:] for c in cases),
        ),
        roster_exports=make_pull(NOON, {}),
    )
    assert_rows(
        moveout_flags(spark, data_dir),
        "stored_id eligible present action activity_status prior_activity_status updated_at",
        ("gone", 1, 0, "flagged", MOVEOUT_FLAG, "Moved Out", NOON),
        ("gone again", 1, 0, "flagged", MOVEOUT_FLAG, "Unknown", NOON),
        ("in grace", 1, 1, "none", "Active", None, None),
        ("back", 1, 1, "restored", "Less Active", None, NOON),
        ("back without prior", 1, 1, "restored", "Active", None, NOON),
        ("still gone", 1, 0, "none", MOVEOUT_FLAG, None, None),
        ("deceased", 0, 0, "none", "Active", None, None),
        ("no status", 0, 0, "none", None, None, None),
    )


def test_export_validation(spark, tables):
    export_rows = listed(
        "full_name gender birth_date is_married",
        ("", ""),
        (None, "x", "soon"),
        ("Ann", "f", "31 Feb 2011", " "),
        ("Bo", "M", date(2011, 3, 7).isoformat(), " YES "),
    )
    assert_rows(
        export_validation(
            spark, tables(roster_exports=make_pull(NOON, *export_rows) * 2)
        ),
        "row_no column_name cell problem",
        (1, "full_name", "", "blank_row"),
        (2, "full_name", None, "no_name"),
        (3, "gender", "f", "bad_gender"),
        (3, "birth_date", "31 Feb 2011", "bad_date"),
        (3, "is_married", " ", "bad_flag"),
    )


def test_member_history_and_roster_churn(spark, tables):
    first, second, third, fourth = (NOON + week * WEEK for week in range(4))
    ann, bo, moved_bo = listed(
        "full_name address", ("Ann",), ("Bo",), ("Bo", "2 Oak St")
    )
    exports = (
        make_pull(first, ann, bo, moved_bo)
        + make_pull(second, ann, moved_bo)
        + make_pull(third, {})
        + make_pull(fourth, ann)
    )
    data_dir = tables(roster_exports=exports[::-1])
    assert_rows(
        member_history(spark, data_dir),
        "full_name version_no valid_from valid_to pulls address",
        ("Ann", 1, first, third, 2, None),
        ("Ann", 2, fourth, None, 1, None),
        ("Bo", 1, first, second, 1, None),
        ("Bo", 2, second, third, 1, "2 Oak St"),
    )
    assert_rows(
        roster_churn(spark, data_dir),
        "pull_ts previous_pull_ts people arrived departed changed looks_incomplete",
        (first, None, 2, None, None, None, False),
        (second, first, 2, 0, 0, 1, False),
        (third, second, 0, 0, 2, 0, True),
        (fourth, third, 1, 1, 0, 0, False),
    )
