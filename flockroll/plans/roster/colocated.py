"""Jobs that pre-bucket the member side of the import joins, so that only incoming data is shuffled."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flockroll.operators.matching import MATCH_INDEXES, build_member_snapshot
from flockroll.plans.roster.imports import roster_import
from flockroll.plans.roster.previews import diff_all_pulls, has_current_indexes
from flockroll.sources.scratch import scratch_space, run_concurrently, stage
from flockroll.sources.warehouse import Draft, Warehouse, choose_layout


def _write_bucketed(
    draft: Draft, name: str, rows: DataFrame, keys: Sequence[str], buckets: int | None
) -> None:
    layout = choose_layout(rows, keys, buckets)
    draft.lay_out(name, layout.arrange(rows), layout)


def bucket_table_by_id(
    warehouse: Warehouse, name: str, buckets: int | None = None
) -> None:
    """Publish a table bucketed by ``id``, unless it already has that layout. Later rewrites preserve the bucketing."""
    current_layout = warehouse.layout(name)
    if not current_layout or buckets not in (None, current_layout.buckets):
        draft = warehouse.draft()
        _write_bucketed(draft, name, warehouse.read(name), ["id"], buckets)
        draft.commit()


def store_match_indexes(warehouse: Warehouse, buckets: int | None = None) -> None:
    """Publish a key-to-member index for each matching pass, unless up-to-date indexes already exist."""
    if has_current_indexes(warehouse):
        return
    with scratch_space(warehouse.spark):
        draft = warehouse.draft()
        snapshot = stage(
            build_member_snapshot(*warehouse.read_all("members", "households"))
        )
        write_tasks = (
            partial(_write_bucketed, draft, name, build_index(snapshot), keys, buckets)
            for name, (keys, build_index) in MATCH_INDEXES.items()
        )
        run_concurrently(warehouse.spark, *write_tasks)
        draft.commit()


def colocated_roster_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the members table by ``id``, then import each unit's latest pull with ``roster_import``.

    This and all later imports and edits in ``output_dir`` merge their changes per bucket, without shuffling the wide
    member rows. Each run rewrites all buckets, so this layout suits runs that affect most units, such as the
    weekly import. For incremental imports of single pulls, the default bucketing by unit is cheaper.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    bucket_table_by_id(warehouse, "members", buckets)
    return roster_import(spark, data_dir, warehouse.root)


def indexed_roster_diff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Store bucketed member match indexes, and use them to classify every record as ``roster_diff`` does.

    Until members or households change, later diffs of ``output_dir`` neither read nor shuffle those two tables.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    store_match_indexes(warehouse, buckets)
    return diff_all_pulls(warehouse)
