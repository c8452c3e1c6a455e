"""Numbered revision history for mirrored files.

The history is stored next to the mirror as one immutable file per revision, plus a versioned table that indexes
them. New content is first written to the history, then recorded in the table, and only then copied to the mirror.
An interrupted run therefore never loses or duplicates a revision, and the next run completes the work.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from flockroll.operators.skew import first_per_key
from flockroll.sources.mirror import copy_files, file_manifest, build_mirror_plan
from flockroll.sources.warehouse import Warehouse, empty_table

REVISION_COLUMNS = {
    "path": "string",
    "revision_no": "int",
    "run_date": "date",
    "size_bytes": "bigint",
    "md5": "string",
}

# Storage path of a revision. Including the checksum avoids collisions with files left by an interrupted run.
REVISION_PATH_SQL = "path || '/' || revision_no || '.' || md5"


class RevisionHistory:
    """Revision history of the mirror in ``mirror_dir``, stored in ``<mirror_dir>.revisions``."""

    def __init__(self, spark: SparkSession, mirror_dir: str):
        folder = f"{mirror_dir.rstrip('/')}.revisions"
        self.tables = Warehouse(spark, folder, folder)
        self._files = f"{folder}/files"

    def revisions(self) -> DataFrame:
        """Return all revisions of every path, each with the ``run_date`` on which it was created."""
        if self.tables.has("revisions"):
            return self.tables.read("revisions")
        return empty_table(self.tables.spark, REVISION_COLUMNS)

    def current(self, as_of: date = date.max) -> DataFrame:
        """Return each path's latest revision created on or before ``as_of``."""
        return first_per_key(
            self.revisions().filter(col("run_date") <= as_of),
            ["path"],
            [desc("revision_no")],
        )

    def record(self, manifest: DataFrame, folder: str, run_date: date) -> DataFrame:
        """Create a revision for each new or changed file in the manifest of ``folder``, and return the actions."""
        current = self.current()
        plan = build_mirror_plan(manifest, current).join(
            current.select("path", "revision_no"), "path", "left"
        )
        revision_plan = plan.withColumn(
            "revision_no", expr("coalesce(revision_no, 0) + 1")
        )
        results = copy_files(
            revision_plan.withColumn("copy_to", expr(REVISION_PATH_SQL)),
            folder,
            self._files,
        )
        new_revisions = results.filter("action IN ('created', 'updated')").withColumn(
            "run_date", lit(run_date)
        )
        if not new_revisions.isEmpty():
            self.tables.publish(
                append={"revisions": new_revisions.select(*REVISION_COLUMNS)}
            )
        return results.select(*manifest.columns, "action")

    def check_out(
        self,
        revisions: DataFrame,
        folder: str,
        target_manifest: DataFrame | None = None,
    ) -> DataFrame:
        """Copy one given revision per path to that path in ``folder``, skipping any already in ``target_manifest``.

        Return the actions taken. ``check_out(current(as_of), folder)`` restores the mirror as of that date.
        """
        target_manifest = (
            file_manifest(self.tables.spark, folder)
            if target_manifest is None
            else target_manifest
        )
        source_manifest = revisions.selectExpr(
            "path",
            "size_bytes",
            "md5",
            "string(NULL) AS error",
            f"{REVISION_PATH_SQL} AS copy_from",
        )
        return copy_files(
            build_mirror_plan(source_manifest, target_manifest), self._files, folder
        ).drop("copy_from")
