"""Test column expressions with synthetic values."""

from datetime import UTC, date, datetime, timedelta
from uuid import UUID

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from flockroll.functions import cells
from flockroll.functions.callings import (
    append_proposed_notes,
    interviewer_display_name,
    format_interviewer_selection,
    parse_interviewer,
)
from flockroll.functions.dates import (
    recency_band,
    parse_strict_iso_date,
    to_utc_date,
    visit_label,
)
from flockroll.functions.geo import haversine_m, pixel_x, pixel_y
from flockroll.functions.payloads import parse_json_array, parse_json_object
from flockroll.functions.values import (
    vocabulary_sort_key,
    deterministic_uuid,
    translate,
)
from flockroll.vocabulary import REPORT_DATE

USER_ID = "0a1b2c3d-0000-4000-8000-00000000000f"


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on the ``value`` column maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict) -> None:
        input_df = spark.createDataFrame(pa.table({"value": list(cases)}))
        assert (
            dict(zip(cases, input_df.select(expression).toArrow()[0].to_pylist()))
            == cases
        )

    return assert_cases


def test_parse_flag_accepts_only_yes_or_no(check):
    valid_cases = {"Yes": True, " NO\t": False, "\u00a0yEs\n": True, "No": False}
    check(
        expr(cells.parse_flag("value")),
        valid_cases | dict.fromkeys(["y", "1", "true", "n o", "", " ", None]),
    )


def test_parse_date_accepts_three_formats(check):
    valid_dates = [
        "7 Mar 2011",
        "07 mar 2011",
        "7  MAR\t2011\n",
        "2011-3-7",
        " 2011-03-07 ",
        "3/7/2011",
        "03/07/2011\t",
    ]
    invalid_dates = [
        "31 Feb 2011",
        "29 Feb 2011",
        "2011-13-1",
        "13/1/2011",
        "0 Mar 2011",
        "7 Mrz 2011",
        "0000-01-01",
    ]
    unsupported_formats = [
        "17 March 2011",
        "3/7/11",
        "2011-03-07 00:00:00",
        "2011-03",
        "2011",
        "Mar 2011",
        "7Mar2011",
    ]
    cases = dict.fromkeys(valid_dates, date(2011, 3, 7)) | dict.fromkeys(
        [*invalid_dates, *unsupported_formats, "", None]
    )
    check(
        expr(cells.parse_date("value")),
        cases | {"29 Feb 2012": date(2012, 2, 29), "1/1/1500": date(1500, 1, 1)},
    )


def test_request_dates_must_be_zero_padded_iso(check):
    invalid_cases = dict.fromkeys(
        ["2026-6-1", "2026-02-30", "2026-06-01\n", "2026-06-01T00:00", ""]
    )
    check(
        parse_strict_iso_date("value"), invalid_cases | {"2026-06-01": date(2026, 6, 1)}
    )


def test_to_utc_date_ignores_session_time_zone(check):
    timestamps = [
        datetime(2026, 6, 7, 23, 59, 59, 999999, UTC),
        datetime(2026, 6, 8, tzinfo=UTC),
    ]
    check(
        to_utc_date("value"),
        {ts: ts.date() for ts in [*timestamps, datetime(1969, 12, 31, 23, tzinfo=UTC)]},
    )


def test_recency_band_upper_bounds_are_inclusive(check):
    bands = {-1: "recent", 30: "recent", 31: "aging", 90: "aging", 91: "overdue"}
    cases = {REPORT_DATE - timedelta(days): band for days, band in bands.items()}
    check(recency_band("value", REPORT_DATE), cases | {None: "none"})
    check(
        visit_label("value"),
        {date(2011, 3, 7): "Mar 7, 2011", None: "No visits recorded"},
    )


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (USER_ID.upper(), (USER_ID, None, USER_ID, "A. User")),
        ("bishopric", (None, "bishopric", "bishopric", "Bishopric")),
        ("none", (None, None, "", None)),
    ],
)
def test_interviewer_selection_round_trips(spark, selection, expected):
    parsed_df = (
        spark.range(1)
        .select(parse_interviewer(lit(selection), strict=True).alias("chosen"))
        .select("chosen.*")
    )
    user_name = translate("interview_assigned_to", {USER_ID: "A. User"})
    assert (
        tuple(
            parsed_df.select(
                "*", format_interviewer_selection(), interviewer_display_name(user_name)
            ).first()
        )
        == expected
    )


def test_invalid_interviewer_is_rejected(spark, check):
    check(
        parse_interviewer("value"),
        dict.fromkeys(["Bishopric", USER_ID + "\n", "invalid"]),
    )
    with pytest.raises(Exception, match="valid interviewer"):
        spark.range(1).select(parse_interviewer(lit("invalid"), strict=True)).collect()


def test_proposal_notes_are_appended_under_a_header(check):
    header_date = lit(date(2026, 6, 7))
    appended_notes = "From proposal (Jun 07 2026):\nnew"
    check(
        append_proposed_notes("value", lit("new"), header_date),
        {None: appended_notes, "": appended_notes, "old": f"old\n\n{appended_notes}"},
    )
    check(
        append_proposed_notes("value", lit(""), header_date),
        {None: None, "": "", "old": "old"},
    )


def test_payload_must_be_exactly_one_json_object(check):
    malformed = [
        '{"a": "x"',
        '{"a": "x",}',
        '{"a": "x", "b": [1}',
        "{'a': 'x'}",
        '{"a": NaN}',
        "",
        None,
    ]
    non_objects = ['[{"a": "x"}]', '"x"', '""', "1", "null"]
    trailing_content = [
        '{"a": "x"} y',
        '{"a": "x"}}',
        '{"a": "x"}]',
        '{"a": "x"}, {}',
        '{"a": "x"}, "b": {}',
    ]
    valid_cases = {
        ' {"a": "\\u00e9\\n", "b": {}}\n': {"a": "é\n"},
        "{}": {"a": None},
        '{"a": 5}': {"a": "5"},
    }
    check(
        parse_json_object("value", "a"),
        valid_cases | dict.fromkeys(malformed + non_objects + trailing_content),
    )


def test_parse_json_array_applies_element_schema(check):
    cases = {
        '[{"n": 1, "names": ["O\'Test"]}]': [{"n": 1, "names": ["O'Test"]}],
        "[]": [],
        None: None,
    }
    check(parse_json_array("value", "struct<n: int, names: array<string>>"), cases)


def test_vocabulary_sort_key_orders_unknown_values_last(check):
    check(
        vocabulary_sort_key("value", ["it's", "a\\b"]),
        {"it's": 0, "a\\b": 1, "other": 2, None: 2},
    )


def test_deterministic_uuids_are_unique_and_stable_across_partitioning(spark):
    ids_df = spark.range(100).select(deterministic_uuid("member", "id"))
    ids = [row[0] for row in ids_df.collect()]
    assert {UUID(value).version for value in ids} == {3} and len(set(ids)) == 100
    assert {
        row[0]
        for row in spark.range(100)
        .repartition(3)
        .select(deterministic_uuid("member", "id"))
        .collect()
    } == set(ids)


def test_projection_and_distance(check):
    check(pixel_x("value", 1), {-180.0: 0.0, 0.0: 256.0, 180.0: 512.0})
    check(F.round(pixel_y("value"), 6), {90.0: 0.0, 0.0: 128.0, -89.0: 256.0})
    check(
        F.round(haversine_m(lit(0.0), lit(179.5), lit(0.0), "value")),
        {-179.5: 111195.0, 179.5: 0.0},
    )
