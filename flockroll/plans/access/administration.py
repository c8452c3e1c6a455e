"""Jobs for user administration and row-level security policies."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from flockroll.operators import policies, users
from flockroll.operators.tables import find_references, union_all
from flockroll.plans.request_batch import RequestBatch, get_pending_requests
from flockroll.sources.scratch import run_concurrently
from flockroll.sources.warehouse import Changes, Warehouse, read_table, read_tables


def admin_user_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's user accounts, visible only to that unit's bishops."""
    return users.list_users_for_bishops(read_table(spark, data_dir, "app_users"))


def user_capabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which users can conduct interviews, manage Friends or view the map."""
    return users.list_capabilities(read_table(spark, data_dir, "app_users"))


def role_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the user profiles requested by bishops. Returns every user with the action taken."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    app_users = warehouse.read("app_users")
    batch = RequestBatch(
        warehouse,
        users.validate_role_changes(
            get_pending_requests(warehouse, "set_role"), app_users
        ),
    )
    batch.publish(batch.update("app_users", users.apply_role_changes))
    return users.apply_role_changes(app_users, batch.judged).select(
        "id", "unit_id", "role", "full_name", "action"
    )


def _build_release_changes(warehouse: Warehouse, deleted_ids: DataFrame) -> Changes:
    references = find_references(
        warehouse.read("calling_assignments"), deleted_ids, "released_by"
    )
    return {
        "calling_assignments": warehouse.part(
            "calling_assignments", references
        ).changed(users.clear_releases, deleted_ids)
    }


def user_deletion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete users as requested by bishops and clear their release references. Returns each request's outcome."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    app_users, assignments = warehouse.read_all("app_users", "calling_assignments")
    batch = RequestBatch(
        warehouse,
        users.validate_deletions(
            get_pending_requests(warehouse, "delete_user"), app_users, assignments
        ),
    )
    deleted_ids = batch.accepted.selectExpr("target_id AS id")
    release_changes = _build_release_changes(warehouse, deleted_ids)
    batch.publish(
        batch.update("app_users", lambda df, _: df.join(deleted_ids, "id", "left_anti"))
        | release_changes
    )
    return batch.judged.select("request_id", "target_id", "outcome", "releases_cleared")


def apply_user_changes(warehouse: Warehouse) -> None:
    """Publish pending role changes and deletions as one version, so an interrupted run cannot apply only one set."""
    app_users, assignments = warehouse.read_all("app_users", "calling_assignments")
    deletions = users.validate_deletions(
        get_pending_requests(warehouse, "delete_user"), app_users, assignments
    )
    role_changes = users.reject_deleted_targets(
        users.validate_role_changes(
            get_pending_requests(warehouse, "set_role"), app_users
        ),
        deletions,
    )
    batch = RequestBatch(
        warehouse, role_changes.unionByName(deletions, allowMissingColumns=True)
    )
    deleted_ids = batch.judged.filter("outcome = 'deleted'").selectExpr(
        "target_id AS id"
    )

    def apply_changes(df: DataFrame, validated: DataFrame) -> DataFrame:
        return users.apply_role_changes(df, validated).join(
            deleted_ids, "id", "left_anti"
        )

    batch.publish(
        batch.update("app_users", apply_changes)
        | _build_release_changes(warehouse, deleted_ids)
    )


def write_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the row-level policies allow each write request."""
    return policies.audit_writes(
        *read_tables(spark, data_dir, "app_requests", "app_users")
    )


def read_policy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each user can read in each table under the row-level policies."""
    warehouse = Warehouse(spark, data_dir)
    tables = warehouse.read_by_name(*policies.UNIT_TABLES, "callings")
    return policies.count_readable_rows(
        warehouse.read("app_users"), tables, warehouse.read("app_requests")
    )


def role_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the visits and tasks visible to each rank, partitioned by rank. Returns an index of the written rows."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    draft = warehouse.draft()

    def write_extract(
        table: str, max_viewer_rank: Column, title_column: str
    ) -> DataFrame:
        exploded = policies.explode_by_viewer_rank(
            warehouse.read(table), max_viewer_rank
        )
        written = draft.replace(
            f"{table}_by_rank", exploded, partition_by=["viewer_rank"]
        )
        return written.selectExpr(
            "viewer_rank",
            f"'{table}' AS table_name",
            "id",
            "unit_id",
            f"{title_column} AS title",
        )

    extracts = run_concurrently(
        spark,
        partial(
            write_extract, "visits", policies.visit_max_viewer_rank(), "visit_title"
        ),
        partial(write_extract, "tasks", policies.task_max_viewer_rank(), "task_title"),
    )
    draft.commit()
    return union_all(extracts)
