"""Reassemble full pulls from a micro-batch of export files.

A pull may span many files, and files can arrive out of order, so a batch only identifies the units with new
data. Their pulls are then read from the source table, including all rows received so far. ``pull_files`` indexes
the files of each pull, so a batch reads only the files it needs, regardless of archive size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, shiftright

from flockroll.operators.exports import PULL_KEY
from flockroll.operators.skew import skew_join
from flockroll.operators.tables import filter_by_units, union_all
from flockroll.sources.scratch import stage, stage_and_measure
from flockroll.sources.task_files import filter_by_files, list_files
from flockroll.sources.warehouse import Tables, Warehouse
from flockroll.streaming.runner import read_stream


def read_export_events(
    warehouse: Warehouse, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the pull key of each incoming row, or the new version files if ``data_dir`` is the gate's output."""
    if warehouse.is_behind_gate:
        return warehouse.spark.readStream.text(
            f"{data_dir}/_versions/*.json", wholetext=True
        )
    return read_stream(
        warehouse.spark, "roster_exports", data_dir, files_per_batch
    ).select(*PULL_KEY)


def count_arrivals(exports: DataFrame) -> DataFrame:
    """Return each pull's distinct row count (``rows_read``) and latest arrival time (``arrived_at``).

    Row numbers are packed into 64-bit bitmaps to avoid shuffling one record per row.
    """
    bits = expr("bit_or(shiftleft(1L, int(row_no & 63))) AS bits")
    bitmaps = exports.groupBy(*PULL_KEY, shiftright("row_no", 6)).agg(
        bits, F.max("received_at").alias("received_at")
    )
    rows_read = expr("coalesce(sum(bit_count(bits)), 0) AS rows_read")
    return bitmaps.groupBy(*PULL_KEY).agg(
        rows_read, F.max("received_at").alias("arrived_at")
    )


class Archive:
    """Index of the current export files and the pulls in each. Only files that are not yet indexed are scanned."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        file_index = warehouse.read("pull_files")
        current_files = list_files(
            warehouse.spark, warehouse.paths("roster_exports"), "*"
        ).select("file")
        unindexed_rows = warehouse.read_files(
            "roster_exports", current_files.join(file_index, "file", "left_anti")
        )
        self._found, counts = stage_and_measure(
            unindexed_rows.select(*PULL_KEY, "file").distinct(), entries=count("*")
        )
        self._entries = filter_by_files(file_index, current_files).unionByName(
            self._found
        )
        # Index entries to append in this batch's version, so that later batches do not rescan these files.
        self.to_record: Tables = (
            {"pull_files": self._found} if counts["entries"] else {}
        )

    def files_of(self, pulls: DataFrame) -> DataFrame:
        """Read all export rows from the files that contain any of the given pulls."""
        return self._warehouse.read_files(
            "roster_exports", self._entries.join(pulls, PULL_KEY, "left_semi")
        ).drop("file")

    def unseen_pulls(self, batch: DataFrame, log: DataFrame) -> DataFrame:
        """Return the pulls of a batch's units whose row count exceeds the ``rows_read`` recorded in ``log``.

        Each pull includes its current ``rows_read``, ``arrived_at`` and ``last_logged``, the timestamp of its unit's
        latest logged pull. A gate version may affect any unit, but never adds rows to an existing pull.
        """
        candidates = self._entries.join(log, PULL_KEY, "left_anti").select(*PULL_KEY)
        if not self._warehouse.is_behind_gate:
            batch_pulls = batch.distinct()
            candidates = filter_by_units(
                union_all([candidates, self._found.select(*PULL_KEY), batch_pulls]),
                batch_pulls,
            )
        candidates = stage(candidates.distinct())
        return (
            count_arrivals(
                skew_join(self.files_of(candidates), candidates, PULL_KEY, "left_semi")
            )
            .join(
                log.groupBy(*PULL_KEY).agg(F.max("rows_read").alias("rows_logged")),
                PULL_KEY,
                "left",
            )
            .filter("rows_read > coalesce(rows_logged, 0)")
            .join(
                log.groupBy("unit_id").agg(F.max("pull_ts").alias("last_logged")),
                "unit_id",
                "left",
            )
            .drop("rows_logged")
        )
