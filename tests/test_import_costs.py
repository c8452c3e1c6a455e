"""Import waves shuffle only the rows of units that exceed the group size limit."""

import pytest

from flockroll.operators.merging import WaveMerger
from flockroll.operators.sizes import MAX_GROUP_ROWS_SETTING
from flockroll.plans.roster.imports import roster_backfill
from flockroll.plans.roster.weekly import weekly_sync_cycle
from tests.builders import NOON, WEEK, read_published_rows, make_pull, collect_rows
from tests.comparing import assert_same_rows
from tests.costs import shuffle_files


@pytest.fixture
def data_dir(tables) -> str:
    """Write two six-member pulls for unit 1 and three two-member pulls each for units 2-5. Cities change weekly."""
    exports = []
    for unit_id, num_members, num_weeks in [
        (1, 6, 2),
        *((unit_id, 2, 3) for unit_id in range(2, 6)),
    ]:
        for week in range(num_weeks):
            records = (
                {"full_name": f"Test, {number}", "city": f"Town {week}"}
                for number in range(num_members)
            )
            exports += make_pull(NOON + week * WEEK, *records, unit_id=unit_id)
    return tables(
        roster_exports=exports
        + exports[::3]
        + make_pull(NOON + 3 * WEEK, {}, unit_id=2)
    )


@pytest.fixture
def bytes_per_wave(spark, monkeypatch) -> list[int]:
    shuffle_bytes = []
    original_merge = WaveMerger.merge

    def instrumented_merge(merger, records):
        with shuffle_files(spark) as files:
            diff = original_merge(merger, records)
        shuffle_bytes.append(files.total())
        return diff

    monkeypatch.setattr(WaveMerger, "merge", instrumented_merge)
    return shuffle_bytes


def test_only_oversized_unit_is_shuffled_and_result_is_unchanged(
    spark, data_dir, settings, bytes_per_wave
):
    bucketed_rows = collect_rows(roster_backfill(spark, data_dir, guard_splits=True))
    assert bytes_per_wave == [0] * 4 and len(bucketed_rows) == 14
    settings({MAX_GROUP_ROWS_SETTING: "3"})
    assert_same_rows(
        collect_rows(
            roster_backfill(spark, data_dir, guard_splits=True, waves_per_version=2)
        ),
        bucketed_rows,
    )
    assert [size > 0 for size in bytes_per_wave[4:]] == [
        False,
        False,
        True,
        True,
        False,
        False,
    ]


def test_weekly_cycle_merges_pulls_without_shuffle(
    spark, data_dir, output_dir, bytes_per_wave
):
    weekly_sync_cycle(spark, data_dir, output_dir)
    assert bytes_per_wave == [0]
    assert len(read_published_rows(spark, output_dir, "weekly_new_arrivals")) == 12
