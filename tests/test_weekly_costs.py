"""The weekly sync cycle must not shuffle unchanged wide rows."""

from collections.abc import Callable
from random import Random

import pytest

from flockroll.operators.duplicates import absorptions, remap_member_ids
from flockroll.operators.merging import update_last_seen, update_last_seen_by_unit
from flockroll.plans.roster.weekly import weekly_sync_cycle
from flockroll.sources.scratch import StagedSeries
from flockroll.sources.warehouse import read_table
from tests.builders import (
    NOON,
    WEEK,
    collect_by_key,
    listed,
    make_pull,
    requests,
    collect_rows,
)
from tests.comparing import assert_same_rows
from tests.costs import shuffle_files

# Synthetic notes use random hex strings, which compress poorly in shuffle files.
NOTES = {str(seed): Random(seed).randbytes(10_000).hex() for seed in range(300)}


@pytest.fixture(params=[False, True], ids=["sparse sieve", "crowded sieve"])
def any_sieve(request, monkeypatch, hot_groups) -> None:
    if request.param:
        monkeypatch.setattr("flockroll.operators.tables.SIEVE_WORDS", 1)


def with_merge_join_hint(func: Callable) -> Callable:
    return lambda *args: func(*args).hint("merge")


def test_weekly_cycle_does_not_shuffle_unchanged_members_or_visits(
    spark, tables, output_dir, settings
):
    data_dir = tables(
        members=[
            {"id": key, "full_name": key, "household_id": "h", "notes": note}
            for key, note in NOTES.items()
        ],
        households=[{"id": "h", "household_name": "H"}],
        roster_exports=make_pull(
            NOON,
            *({"full_name": key, "household_name": "H"} for key in NOTES if key != "9"),
        ),
        visits=[
            {"id": key, "member_id": key, "summary": note}
            for key, note in NOTES.items()
        ],
        app_requests=requests(
            "merge_member", "members", {"target_id": "7", "new_value": "8"}
        ),
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    with shuffle_files(spark) as files, pytest.MonkeyPatch.context() as patch:
        # Simulate production scale: unit-level tables may be broadcast, but member-level tables may not.
        patch.setattr(
            "flockroll.plans.quality.repairs.absorptions",
            with_merge_join_hint(absorptions),
        )
        patch.setattr(StagedSeries, "all", with_merge_join_hint(StagedSeries.all))
        weekly_sync_cycle(spark, data_dir, output_dir)
    last_seen_by_member = collect_by_key(
        read_table(spark, output_dir, "members"), "id", "lcr_last_seen_at"
    )
    assert last_seen_by_member == {key: NOON for key in NOTES if key != "7"} | {
        "9": None
    }
    member_by_visit = collect_by_key(
        read_table(spark, output_dir, "visits"), "id", "member_id"
    )
    assert member_by_visit == {key: key for key in NOTES} | {"7": "8"}
    assert files.total() < sum(map(len, NOTES.values())) / 10


def test_update_last_seen_by_unit_matches_update_by_id(spark, tables, any_sieve):
    regular_ids = [str(i) for i in range(40)]
    last_week = NOON - WEEK
    member_values = [
        (key, 1)
        for key in [
            *regular_ids,
            "missed",
            "overwritten",
            "twice",
            "twice",
            "both",
            None,
        ]
    ]
    member_values += [
        ("both", 1, True),
        ("friend", 1, True),
        ("earlier", 2),
        ("no pull", 3),
    ]
    rows = [
        row | {"lcr_last_seen_at": last_week - WEEK}
        for row in listed("id unit_id is_non_member", *member_values)
    ]
    members_df = read_table(spark, tables(members=rows), "members")
    index_rows = [
        (key, 1, NOON, NOON, None) for key in [*regular_ids, "twice", "twice", "both"]
    ]
    index_rows += [
        (key, 1, NOON, NOON, 5)
        for key in ["overwritten", *(f"new {key}" for key in regular_ids)]
    ]
    index_rows += [
        (key, 1, last_week - WEEK, NOON, None) for key in ("missed", None)
    ] + [("earlier", 2, last_week, last_week, None)]
    index_df = spark.createDataFrame(
        index_rows, ["id", "unit_id", "lcr_last_seen_at", "checked_at", "source_row"]
    )
    assert_same_rows(
        collect_rows(update_last_seen_by_unit(members_df, index_df)),
        collect_rows(update_last_seen(members_df, index_df)),
    )


def test_remap_member_ids_updates_every_foreign_key(spark, tables, any_sieve):
    fk_columns = ("member_id", "releasing_member_id")
    member_ids = [None, *map(str, range(30))]
    pairs = [(first, second) for first in member_ids for second in member_ids]
    data_dir = tables(
        calling_assignments=[dict(zip(fk_columns, pair)) for pair in pairs]
    )
    survivor_by_id = {str(i): "kept" for i in range(15)}
    id_mapping_df = spark.createDataFrame(
        list(survivor_by_id.items()), ["id", "survivor_id"]
    )
    remapped_df = remap_member_ids(
        read_table(spark, data_dir, "calling_assignments"), id_mapping_df, *fk_columns
    )
    expected = [
        {column: survivor_by_id.get(key, key) for column, key in zip(fk_columns, pair)}
        for pair in pairs
    ]
    assert_same_rows(collect_rows(remapped_df.select(*fk_columns)), expected)
