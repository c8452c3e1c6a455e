"""Streaming results must match their batch equivalents, regardless of micro-batch boundaries or restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from random import Random
from time import monotonic, sleep

import pytest

from flockroll.plans.sql import load_sql
from flockroll.sources.warehouse import Warehouse
from flockroll.streaming.contact_values import stream_contact_edits
from flockroll.streaming.presence import stream_presence
from flockroll.streaming.roster_sync import stream_roster_sync
from flockroll.streaming.visit_recency import stream_visit_recency
from tests.builders import (
    NOON,
    WEEK,
    append_table_file,
    create_df,
    collect_by_key,
    read_published_rows,
    make_pull,
    collect_rows,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.messy import generate_messy_tables
from tests.plain_import import PlainImport


def test_roster_sync_imports_pulls_once_and_skips_superseded_pulls(
    spark, tables, output_dir, stop_at_version
):
    rows = generate_messy_tables(seed=3)
    pull_times = sorted(
        {row["pull_ts"] for row in rows["roster_exports"] if row["unit_id"] == 1}
    )
    arrival_times = {pull_times[1]: NOON + 3 * WEEK, pull_times[0]: NOON + 4 * WEEK}
    exports = [
        row | {"received_at": arrival_times.get(row["pull_ts"], NOON + 5 * WEEK)}
        for row in rows["roster_exports"]
    ]
    early_rows = [row for row in exports if row["pull_ts"] in arrival_times]
    data_dir = tables(**rows | {"roster_exports": early_rows})
    with stop_at_version(2):
        stream_roster_sync(spark, data_dir, output_dir)

    append_table_file(data_dir, "roster_exports", exports)
    result = stream_roster_sync(spark, data_dir, output_dir)
    expected = PlainImport(data_dir)
    outcomes = expected.sync()
    assert set(outcomes.values()) == {"applied", "skipped"}
    assert_same_rows(collect_rows(result), expected.described())
    logged = [
        ((row["unit_id"], row["pull_ts"]), row["outcome"])
        for row in read_published_rows(spark, output_dir, "pull_log")
    ]
    assert sorted(logged) == sorted(outcomes.items())


def test_presence_events_match_sql_across_batches_and_restart(
    spark, tables, output_dir, stop_at_version
):
    exports = generate_messy_tables(seed=2)["roster_exports"]
    data_dir = tables()
    for pull_ts in sorted({row["pull_ts"] for row in exports}):
        append_table_file(
            data_dir,
            "roster_exports",
            [row for row in exports if row["pull_ts"] == pull_ts],
        )
    with stop_at_version(2, after_commit=True):
        stream_presence(spark, data_dir, output_dir, files_per_batch=2)
    result = stream_presence(spark, data_dir, output_dir, files_per_batch=1)
    assert assert_matches_sql(result, load_sql("stream_presence"), data_dir) > 10


def write_shuffled_exports(data_dir: str, exports: list[dict], num_splits: int) -> None:
    """Write export rows in random order so that every pull spans several files."""
    shuffled = Random(1).sample(exports, len(exports))
    for rows in [
        shuffled[:1],
        *(shuffled[offset::num_splits] for offset in range(num_splits)),
    ]:
        append_table_file(data_dir, "roster_exports", rows)


def test_pulls_split_across_files_are_fully_imported(
    spark, tables, output_dir, stop_at_version
):
    rows = generate_messy_tables(seed=3)
    data_dir = tables(**rows | {"roster_exports": []})
    write_shuffled_exports(data_dir, rows["roster_exports"], 3)
    with stop_at_version(1, after_commit=True):
        stream_roster_sync(spark, data_dir, output_dir, files_per_batch=1)
    result = stream_roster_sync(spark, data_dir, output_dir, files_per_batch=1)
    expected = PlainImport(data_dir)
    logged = [
        ((row["unit_id"], row["pull_ts"]), row["outcome"])
        for row in read_published_rows(spark, output_dir, "pull_log")
    ]
    assert sorted(logged) == sorted(expected.sync().items())
    assert_same_rows(collect_rows(result), expected.described())


def test_late_arriving_rows_are_imported_or_logged(spark, tables, output_dir):
    people = [{"full_name": name, "household_name": name} for name in "AB"]
    first_pull = make_pull(NOON, *people)
    second_pull = make_pull(NOON + WEEK, *people)
    data_dir = tables(
        members=[
            {
                "id": name,
                "full_name": name,
                "household_id": name,
                "lcr_status": "active",
            }
            for name in "AB"
        ],
        households=[
            {"id": name, "household_name": name, "activity_status": "Active"}
            for name in "AB"
        ],
        roster_exports=first_pull[:1] + second_pull[:1],
    )
    stream_roster_sync(
        spark, data_dir, strict_output_dir := f"{output_dir}-careful", only_sound=True
    )
    assert [
        row["outcome"]
        for row in read_published_rows(spark, strict_output_dir, "pull_log")
    ] == ["held", "held"]

    stream_roster_sync(spark, data_dir, output_dir)
    append_table_file(data_dir, "roster_exports", first_pull[1:] + second_pull[1:])
    result = stream_roster_sync(spark, data_dir, output_dir)
    assert collect_by_key(result, "id", "activity_status") == {
        "A": "Active",
        "B": "Active",
    }
    log = sorted(
        (row["pull_ts"], row["rows_read"], row["outcome"])
        for row in read_published_rows(spark, output_dir, "pull_log")
    )
    assert [entry[1:] for entry in log] == [
        (1, "applied"),
        (2, "skipped"),
        (1, "applied"),
        (2, "applied"),
    ]


def test_presence_handles_split_and_late_arriving_pulls(
    spark, tables, output_dir, stop_at_version
):
    exports = generate_messy_tables(seed=2)["roster_exports"]
    data_dir = tables()
    second_pull_ts = sorted({row["pull_ts"] for row in exports if row["unit_id"] == 1})[
        1
    ]
    late_rows = [
        row
        for row in exports
        if (
            row["pull_ts"] == second_pull_ts
            if row["unit_id"] == 1
            else row["row_no"] == 2
        )
    ]
    write_shuffled_exports(
        data_dir, [row for row in exports if row not in late_rows], 3
    )
    with stop_at_version(1, after_commit=True):
        stream_presence(spark, data_dir, output_dir, files_per_batch=1)
    for new_rows in ([], late_rows):
        append_table_file(data_dir, "roster_exports", new_rows)
        result = stream_presence(spark, data_dir, output_dir, files_per_batch=1)
        assert assert_matches_sql(result, load_sql("stream_presence"), data_dir) > 5


def test_repeat_pull_within_one_hour_emits_no_event(spark, tables):
    person = {"full_name": "Test, Pat"}
    hour = timedelta(hours=1)
    exports = (
        make_pull(NOON, person)
        + make_pull(NOON + hour, {})
        + make_pull(NOON + 2 * hour, {})
        + make_pull(NOON + WEEK, person)
    )
    events = sorted(
        collect_rows(stream_presence(spark, tables(roster_exports=exports))),
        key=lambda row: row["pull_ts"],
    )
    assert [(row["event"], row["pull_ts"], row["last_seen_at"]) for row in events] == [
        ("missing", NOON + 2 * hour, NOON),
        ("restored", NOON + WEEK, NOON),
    ]


def test_visits_are_not_double_counted_after_restart(
    spark, tables, output_dir, stop_at_version
):
    rows = generate_messy_tables(seed=2)
    data_dir = tables(households=rows["households"], visits=rows["visits"][:40])
    append_table_file(data_dir, "visits", rows["visits"][40:])
    with stop_at_version(1, after_commit=True):
        stream_visit_recency(spark, data_dir, output_dir, files_per_batch=1)
    result = stream_visit_recency(spark, data_dir, output_dir, files_per_batch=1)
    assert_matches_sql(result, load_sql("stream_visit_recency"), data_dir)
    assert_same_rows(
        read_published_rows(spark, output_dir, "visit_recency"), collect_rows(result)
    )


def test_late_and_duplicate_contact_edits_match_sql(
    spark, tables, output_dir, stop_at_version
):
    rows = generate_messy_tables(seed=2)
    data_dir = tables(members=rows["members"], app_requests=rows["app_requests"][:1200])
    with stop_at_version(1):
        stream_contact_edits(spark, data_dir, output_dir)
    append_table_file(data_dir, "app_requests", rows["app_requests"][900:])
    assert_matches_sql(
        stream_contact_edits(spark, data_dir, output_dir),
        load_sql("stream_contact_edits"),
        data_dir,
    )


def test_running_stream_reads_versions_published_between_batches(
    spark, tables, output_dir
):
    households = [{"id": name, "household_name": name} for name in ("old", "new")]
    data_dir = tables(
        households=households[:1], visits=[{"id": "first", "household_id": "old"}]
    )

    def wait_for_version(version: int) -> Warehouse:
        deadline = monotonic() + 120
        while (warehouse := Warehouse(spark, data_dir, output_dir)).version < version:
            assert monotonic() < deadline and not stream_future.done()
            sleep(0.1)
        return warehouse

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_visit_recency, spark, data_dir, output_dir, poll_seconds=1
        )
        try:
            wait_for_version(1).publish(
                {"households": create_df(spark, "households", households)}
            )
            append_table_file(
                data_dir, "visits", [{"id": "second", "household_id": "new"}]
            )
            recency_df = wait_for_version(3).read("visit_recency")
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_by_key(recency_df, "household_id", "visit_count") == {
        "old": 1,
        "new": 1,
    }


@pytest.mark.parametrize(
    "job, log", [(stream_presence, "presence_checks"), (stream_roster_sync, "pull_log")]
)
def test_micro_batch_reads_only_files_containing_its_pulls(
    spark, tables, output_dir, job, log
):
    person = {"full_name": "Test, Pat"}
    data_dir = tables(
        roster_exports=[
            row
            for unit in range(1, 40)
            for row in make_pull(NOON, person, unit_id=unit)
        ]
    )
    job(spark, data_dir, output_dir)
    for path in Path(data_dir, "roster_exports.parquet").iterdir():
        # Corrupt the processed files so that any attempt to reread them fails.
        path.write_bytes(b"no longer Parquet")
    append_table_file(
        data_dir,
        "roster_exports",
        make_pull(NOON - 99 * WEEK, person, unit_id=99)
        + make_pull(NOON + WEEK, person, person),
    )
    job(spark, data_dir, output_dir)
    entries = read_published_rows(spark, output_dir, log)
    rows_read_by_unit = {
        row["unit_id"]: row["rows_read"] for row in entries if row["pull_ts"] != NOON
    }
    assert rows_read_by_unit == {99: 1, 1: 2}
