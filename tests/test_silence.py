"""Test that silent units are detected by an inactivity timeout, regardless of how their rows are batched."""

from datetime import UTC, date, datetime, timedelta
from itertools import batched
from random import Random

import pytest

from flockroll.plans.sql import load_sql
from flockroll.sources.warehouse import Warehouse
from flockroll.streaming.silence import stream_unit_silence
from tests.builders import NOON, append_table_file, read_published_rows, make_pull
from tests.comparing import assert_matches_sql, assert_rows
from tests.test_retention import get_versions_and_orphan_files

pytestmark = pytest.mark.usefixtures("few_state_stores")

DAY = timedelta(days=1)
MOMENT = timedelta(microseconds=1)
PATIENCE = timedelta(hours=240)
TODAY = datetime(2026, 7, 1, tzinfo=UTC)
EVENT_COLUMNS = "unit_id event event_at last_heard_at"


def heard(*arrivals: tuple[int, datetime]) -> list[dict]:
    return [
        row
        for unit_id, timestamp in arrivals
        for row in make_pull(timestamp, {}, {}, unit_id=unit_id)
    ]


def test_matches_batch_replay_after_restart(spark, tables, output_dir, stop_at_version):
    rng = Random(1)
    arrivals = [(98, TODAY - PATIENCE), (99, TODAY - PATIENCE - MOMENT)]
    data_dir = tables()
    for unit_id in range(15):
        timestamp = TODAY - rng.randint(10, 120) * DAY
        while timestamp < TODAY and rng.random() < 0.9:
            arrivals.append((unit_id, timestamp))
            timestamp += rng.choice(
                [MOMENT, DAY, PATIENCE, PATIENCE + MOMENT, 3 * PATIENCE]
            )
    for batch in batched(
        sorted(arrivals, key=lambda arrival: arrival[1]), len(arrivals) // 3 + 1
    ):
        append_table_file(data_dir, "roster_exports", heard(*batch))
    with stop_at_version(2, after_commit=True):
        stream_unit_silence(spark, data_dir, output_dir, files_per_batch=1)
    paths_before_restart = Warehouse(spark, output_dir).paths("silence_events")
    events_df = stream_unit_silence(spark, data_dir, output_dir, files_per_batch=1)
    assert assert_matches_sql(events_df, load_sql("stream_unit_silence"), data_dir) > 30
    assert (
        Warehouse(spark, output_dir).paths("silence_events")[:2] == paths_before_restart
    )


def test_timers_fire_without_input_and_late_rows_retract_invalidated_events(
    spark, tables, output_dir
):
    data_dir = tables(roster_exports=heard((1, NOON), (2, NOON + 5 * DAY)))
    assert_rows(
        stream_unit_silence(spark, data_dir, output_dir, as_of=date(2026, 6, 17)),
        EVENT_COLUMNS,
    )
    events_df = stream_unit_silence(
        spark, data_dir, output_dir, as_of=date(2026, 6, 18)
    )
    assert_rows(events_df, EVENT_COLUMNS, (1, "silent", NOON + PATIENCE, NOON))

    append_table_file(
        data_dir, "roster_exports", heard((1, NOON + 2 * DAY), (3, NOON - 30 * DAY))
    )
    events_df = stream_unit_silence(
        spark, data_dir, output_dir, as_of=date(2026, 6, 18)
    )
    assert_rows(
        events_df, EVENT_COLUMNS, (3, "silent", NOON - 20 * DAY, NOON - 30 * DAY)
    )
    assert len(read_published_rows(spark, output_dir, "silence_events")) == 1


def test_latest_row_advances_event_time_with_microsecond_precision(spark, tables):
    latest_ts = TODAY + 20 * DAY + 500 * MOMENT
    data_dir = tables(
        roster_exports=heard(
            (1, latest_ts),
            (2, latest_ts - PATIENCE),
            (3, latest_ts - PATIENCE - MOMENT),
        )
    )
    assert_rows(
        stream_unit_silence(spark, data_dir),
        "unit_id event_at",
        (3, latest_ts - MOMENT),
    )


def test_wall_clock_triggers_events_while_source_is_idle(
    spark, tables, output_dir, monkeypatch
):
    data_dir = tables(roster_exports=heard((1, NOON), (2, NOON + DAY)))
    half_hour = timedelta(minutes=30)

    def fake_polls(_):
        yield NOON + PATIENCE + half_hour
        assert read_published_rows(spark, output_dir, "silence_events") == []
        yield NOON + PATIENCE + DAY + half_hour

    monkeypatch.setattr("flockroll.streaming.silence.polls", fake_polls)
    events_df = stream_unit_silence(
        spark, data_dir, output_dir, by_clock=True, keep_versions=1
    )
    assert_rows(events_df, EVENT_COLUMNS, (1, "silent", NOON + PATIENCE, NOON))
    assert get_versions_and_orphan_files(output_dir) == ([2], set())
