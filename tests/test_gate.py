"""Test the streaming gate against a reference implementation that sessionizes each pull's rows in arrival order."""

from datetime import timedelta
from itertools import batched
from random import Random

import pytest

from flockroll.sources.warehouse import Warehouse, read_table
from flockroll.streaming.gate import gate_pulls
from flockroll.streaming.roster_sync import gated_roster_sync, stream_roster_sync
from tests.builders import (
    NOON,
    WEEK,
    append_table_file,
    collect_by_key,
    listed,
    read_published_rows,
    make_pull,
    collect_rows,
)
from tests.comparing import assert_same_rows, assert_rows
from tests.test_retention import get_versions_and_orphan_files

pytestmark = pytest.mark.usefixtures("few_state_stores")

MINUTE = timedelta(minutes=1)
MOMENT = timedelta(microseconds=1)
QUIET = timedelta(minutes=10)


def reference_export_validation(
    exports: list[dict],
) -> tuple[list[dict], dict[str, list[dict]]]:
    """Return the expected deliveries and the deduplicated rows grouped by outcome."""
    deliveries_by_pull = {}
    rows_by_outcome = {"released": [], "late": []}
    seen = set()
    for row in sorted(exports, key=lambda row: row["received_at"]):
        pull_key = (row["unit_id"], row["pull_ts"])
        received_at = row["received_at"]
        if (pull_key, row["row_no"]) not in seen:
            seen.add((pull_key, row["row_no"]))
            deliveries = deliveries_by_pull.setdefault(pull_key, [])
            if not deliveries or received_at > deliveries[-1]["closed_at"]:
                new_delivery = {
                    "delivery_no": len(deliveries) + 1,
                    "opened_at": received_at,
                    "outcome": "late" if deliveries else "released",
                }
                deliveries.append(
                    {"unit_id": pull_key[0], "pull_ts": pull_key[1], "row_count": 0}
                    | new_delivery
                )
            deliveries[-1] |= {
                "closed_at": received_at + QUIET,
                "row_count": deliveries[-1]["row_count"] + 1,
            }
            rows_by_outcome[deliveries[-1]["outcome"]].append(row)
    return [
        delivery
        for deliveries in deliveries_by_pull.values()
        for delivery in deliveries
    ], rows_by_outcome


def arriving(unit_id: int, row_no: int, delay: timedelta) -> dict:
    return make_pull(
        NOON,
        {"full_name": str(row_no), "row_no": row_no},
        unit_id=unit_id,
        received_at=NOON + delay,
    )[0]


def test_gate_output_is_independent_of_batching_and_restarts(
    spark, tables, output_dir, stop_at_version
):
    rng, exports, data_dir = Random(1), [], tables()
    for pull_index in range(12):
        delay = pull_index * MINUTE
        for row_no in range(20):
            delay += rng.choice(
                [0 * MINUTE, MOMENT, MINUTE, MINUTE, QUIET, QUIET, QUIET + MOMENT]
            )
            exports.append(
                arriving(pull_index // 2, row_no, delay)
                | {"pull_ts": NOON + pull_index % 2 * WEEK}
            )
    exports += rng.sample(exports, 30)
    for batch in batched(sorted(exports, key=lambda row: row["received_at"]), 90):
        append_table_file(data_dir, "roster_exports", list(batch))
    with stop_at_version(2, after_commit=True):
        gate_pulls(spark, data_dir, output_dir, files_per_batch=1)

    expected_deliveries, rows_by_outcome = reference_export_validation(exports)
    assert_same_rows(
        collect_rows(
            gate_pulls(spark, data_dir, output_dir, files_per_batch=1, drain=True)
        ),
        expected_deliveries,
    )
    assert_same_rows(
        read_published_rows(spark, output_dir, "roster_exports"),
        rows_by_outcome["released"],
    )
    assert_same_rows(
        read_published_rows(spark, output_dir, "late_exports"), rows_by_outcome["late"]
    )
    assert read_published_rows(spark, output_dir, "held_files") == []


def test_rows_behind_watermark_are_retained_and_deduplicated(spark, tables, output_dir):
    initial_rows = [
        arriving(1, 1, MINUTE),
        arriving(9, 1, 100 * MINUTE),
        arriving(3, 1, 90 * MINUTE),
    ]
    data_dir = tables(roster_exports=initial_rows)
    assert_rows(
        gate_pulls(spark, data_dir, output_dir), "unit_id outcome", (1, "released")
    )
    late_rows = [
        arriving(1, 1, MINUTE),
        arriving(1, 2, 2 * MINUTE),
        arriving(2, 1, MINUTE),
    ]
    append_table_file(
        data_dir,
        "roster_exports",
        [*late_rows, arriving(3, 2, 100 * MINUTE), arriving(9, 2, 200 * MINUTE)],
    )
    assert_rows(
        gate_pulls(spark, data_dir, output_dir),
        "unit_id delivery_no row_count",
        *[(1, 1, 1), (1, 2, 1), (2, 1, 1), (3, 1, 2), (9, 1, 1)],
    )


def test_partial_pull_is_buffered_across_restart_without_renaming_household(
    spark, tables, output_dir
):
    # Given only the first row, every member of household New belongs to Old, so Old would be misdetected as renamed.
    people = listed(
        "full_name household_name",
        ("A", "New"),
        ("X", "New"),
        ("Y", "New"),
        ("B", "Old"),
    )
    first_row, *remaining_rows = make_pull(NOON, *people)
    data_dir = tables(
        members=listed(
            "id full_name household_id lcr_status",
            ("a", "A", "h", "active"),
            ("b", "B", "h", "active"),
        ),
        households=[{"id": "h", "household_name": "Old"}],
        roster_exports=[first_row],
    )
    gate_dir = f"{output_dir}-gate"
    assert collect_rows(gate_pulls(spark, data_dir, gate_dir)) == []
    assert (
        stream_roster_sync(spark, gate_dir, output_dir)
        .filter("lcr_last_seen_at IS NOT NULL")
        .isEmpty()
    )

    append_table_file(
        data_dir,
        "roster_exports",
        [row | {"received_at": NOON + 8 * MINUTE} for row in remaining_rows],
    )
    append_table_file(data_dir, "roster_exports", [arriving(2, 1, 30 * MINUTE)])
    assert_rows(
        gate_pulls(spark, data_dir, gate_dir),
        "unit_id row_count closed_at",
        (1, 4, NOON + 18 * MINUTE),
    )
    stream_roster_sync(spark, gate_dir, output_dir)
    households = collect_by_key(
        read_table(spark, output_dir, "households"), "household_name"
    )
    assert households.keys() == {"Old", "New"}
    assert (households["Old"]["id"], households["Old"]["activity_status"]) == (
        "h",
        None,
    )
    assert_rows(
        read_table(spark, output_dir, "pull_log"),
        "unit_id outcome rows_read",
        (1, "applied", 4),
    )
    assert read_table(spark, output_dir, "roster_exports").count() == 4


def test_gated_sync_recovers_from_failure_between_release_and_import(
    spark, tables, output_dir, monkeypatch
):
    first_row, *remaining_rows = make_pull(
        NOON,
        *listed("full_name household_name", ("A", "New"), ("X", "New"), ("Y", "New")),
    )
    data_dir = tables(
        members=[{"id": "a", "full_name": "A", "household_id": "h"}],
        households=[{"id": "h", "household_name": "Old"}],
        roster_exports=[first_row],
    )
    assert collect_by_key(
        gated_roster_sync(spark, data_dir, output_dir), "full_name", "household_name"
    ) == {"A": "Old"}

    def fail_batch(*_, **__) -> None:
        raise RuntimeError("stopped by the test")

    delayed_rows = [row | {"received_at": NOON + 8 * MINUTE} for row in remaining_rows]
    append_table_file(
        data_dir, "roster_exports", [*delayed_rows, arriving(1, 9, 30 * MINUTE)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr("flockroll.streaming.roster_sync.sync_batch", fail_batch)
        gated_roster_sync(spark, data_dir, output_dir)

    members_df = gated_roster_sync(
        spark, data_dir, output_dir, drain=True, keep_versions=1
    )
    assert collect_by_key(members_df, "full_name", "household_name") == dict.fromkeys(
        "AXY", "New"
    )
    assert (
        collect_by_key(
            read_table(spark, output_dir, "households"), "id", "household_name"
        )["h"]
        == "Old"
    )
    assert_rows(
        read_table(spark, output_dir, "pull_log"), "outcome rows_read", ("applied", 3)
    )
    assert_rows(read_table(spark, f"{output_dir}/gate", "late_exports"), "row_no", [9])


def test_wall_clock_timeout_releases_last_pull_only_after_pending_files(
    spark, tables, output_dir, monkeypatch
):
    exports = [
        arriving(1, 1, 0 * MINUTE),
        arriving(1, 2, 8 * MINUTE),
        arriving(2, 1, 8 * MINUTE + MOMENT),
    ]
    data_dir = tables(roster_exports=exports[:1])
    append_table_file(data_dir, "roster_exports", exports[1:])

    def fake_polls(_):
        yield NOON + 20 * MINUTE + MOMENT
        gate_warehouse = Warehouse(spark, output_dir)
        assert_rows(gate_warehouse.read("deliveries"), "unit_id row_count", (1, 2))
        yield NOON + 20 * MINUTE + MOMENT
        assert Warehouse(spark, output_dir).version == gate_warehouse.version
        exports.append(arriving(1, 3, 40 * MINUTE))
        append_table_file(data_dir, "roster_exports", exports[-1:])
        yield NOON + 60 * MINUTE

    monkeypatch.setattr("flockroll.streaming.gate.polls", fake_polls)
    deliveries_df = gate_pulls(
        spark,
        data_dir,
        output_dir,
        files_per_batch=1,
        disorder_minutes=2,
        by_clock=True,
    )
    expected_deliveries, rows_by_outcome = reference_export_validation(exports)
    assert_same_rows(collect_rows(deliveries_df), expected_deliveries)
    assert_same_rows(
        read_published_rows(spark, output_dir, "roster_exports"),
        rows_by_outcome["released"],
    )
    assert_same_rows(
        read_published_rows(spark, output_dir, "late_exports"), rows_by_outcome["late"]
    )


def test_gate_version_cleanup_leaves_import_versions_intact(spark, tables, output_dir):
    data_dir = tables(
        roster_exports=[arriving(1, 1, MINUTE), arriving(2, 1, 30 * MINUTE)]
    )
    members_df = gated_roster_sync(
        spark, data_dir, output_dir, by_clock=True, keep_versions=1
    )
    assert_rows(members_df, "unit_id full_name", (1, "1"), (2, "1"))
    versions, orphan_files = get_versions_and_orphan_files(f"{output_dir}/gate")
    assert len(versions) == 1 and not orphan_files
    assert len(get_versions_and_orphan_files(output_dir)[0]) == 1
