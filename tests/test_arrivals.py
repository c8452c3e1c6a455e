"""Test row counts for incoming roster snapshots."""

from flockroll.streaming.pulls import count_arrivals
from tests.builders import NOON, WEEK, create_df, collect_by_key
from tests.costs import shuffle_files


def test_distinct_count_shuffles_less_than_one_byte_per_row(spark):
    row_numbers = {
        1: [*range(50_000), 7, 63],
        2: [-1, -64, -65, 63, 2**63 - 1, -(2**63), -1, None],
        3: [None],
    }
    rows = [
        {"unit_id": unit, "pull_ts": NOON, "row_no": row_no}
        for unit in row_numbers
        for row_no in row_numbers[unit]
    ]
    rows[0]["received_at"], rows[100]["received_at"] = NOON + WEEK, NOON
    with shuffle_files(spark) as file_sizes:
        snapshots = collect_by_key(
            count_arrivals(create_df(spark, "roster_exports", rows)), "unit_id"
        )
    assert {unit: snapshot["rows_read"] for unit, snapshot in snapshots.items()} == {
        1: 50_000,
        2: 6,
        3: 0,
    }
    assert snapshots[1]["arrived_at"] == NOON + WEEK
    assert file_sizes.total() < 50_000
