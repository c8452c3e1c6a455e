"""Jobs that publish repaired tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flockroll.operators.duplicates import (
    MEMBER_LINKS,
    absorb_members,
    absorptions,
    validate_merges,
    repoint_history,
    summarize_merge,
    add_survivor_self_mappings,
)
from flockroll.operators.statuses import (
    compare_migration_counts,
    migrate_households,
    migrate_members,
    audit_status_migration,
)
from flockroll.operators.tables import find_references, assert_empty
from flockroll.plans.request_batch import RequestBatch, get_pending_requests
from flockroll.sources.warehouse import Warehouse


def status_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate deprecated statuses, and return each row's old and new status.

    Publishes both migrated tables, ``migration_counts``, and ``migration_leftovers`` with the rows that
    still have no valid status.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    source_tables = warehouse.read_by_name("households", "members")
    audit = audit_status_migration(**source_tables)
    draft = warehouse.draft()
    migrated_tables = draft.write(
        {
            "households": migrate_households(source_tables["households"]),
            "members": migrate_members(source_tables["members"]),
            "migration_leftovers": audit.filter("NOT is_valid"),
        }
    )
    counts = draft.replace(
        "migration_counts", compare_migration_counts(source_tables, migrated_tables)
    )
    count_diffs = counts.groupBy("entity").agg(
        expr("sum(rows_before - rows_after) AS lost")
    )
    assert_empty(
        count_diffs.filter("lost != 0"), "The migration changed the number of rows"
    )
    draft.commit()
    return audit


def merge_duplicate_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicates into the surviving members chosen by clerks, and reassign their history to the survivors."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    members = warehouse.read("members")
    batch = RequestBatch(
        warehouse,
        validate_merges(get_pending_requests(warehouse, "merge_member"), members),
    )
    merge_mapping = absorptions(batch.judged)
    changes = dict(
        batch.update("members", lambda df, _: absorb_members(df, merge_mapping))
    )
    for name in filter(warehouse.has, MEMBER_LINKS):
        references = find_references(
            warehouse.read(name),
            add_survivor_self_mappings(merge_mapping),
            *MEMBER_LINKS[name]
        )
        changes[name] = warehouse.part(name, references).changed(
            repoint_history, name, merge_mapping
        )
    batch.publish(changes)
    return summarize_merge(
        warehouse.read("members"), warehouse.read_by_name(*MEMBER_LINKS), merge_mapping
    )
