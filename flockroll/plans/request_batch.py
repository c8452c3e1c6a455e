"""Handling app requests exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set, lit, when

from flockroll.operators.late_writes import with_superseded_fields
from flockroll.operators.requests import (
    ACCEPTED_OUTCOMES,
    get_rejected_requests,
    get_requests_by_type,
)
from flockroll.operators.tables import align_to_schema
from flockroll.sources.warehouse import Changes, Tables, Warehouse

APP_LOG = "app_requests"
FORM_LOG = "form_requests"


def unhandled(warehouse: Warehouse, *sources: str) -> DataFrame:
    """The rows of the given request logs that no published version has handled, each with its ``source``."""
    first, *others = (
        warehouse.read(source).withColumn("source", lit(source)) for source in sources
    )
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    if not warehouse.has("request_log"):
        return first
    # Entries from before there was a second log have no source. With the type among the keys, a filter on it
    # reaches the scans of both sides.
    handled = warehouse.read("request_log").fillna(APP_LOG, ["source"])
    return first.join(handled, ["request_id", "source", "request_type"], "left_anti")


def get_pending_requests(
    warehouse: Warehouse, request_type: str, *target_tables: str, source: str = APP_LOG
) -> DataFrame:
    """The distinct requests of one type that no published version has handled yet."""
    return get_requests_by_type(
        unhandled(warehouse, source), request_type, *target_tables
    )


def get_pending_edits(
    warehouse: Warehouse, request_type: str, *target_tables: str, source: str = APP_LOG
) -> DataFrame:
    """As ``new_requests``, each with the fields of its row that newer edits have written in earlier runs."""
    edits = get_pending_requests(warehouse, request_type, *target_tables, source=source)
    if not warehouse.has("request_log"):
        return edits
    return with_superseded_fields(
        edits, warehouse.read("request_log").fillna(APP_LOG, ["source"])
    )


class RequestBatch:
    """Judged requests on their way into the next version.

    Their log is published in the same version as their effects. A run that stops before that has
    done nothing, and a run after it finds the requests in the log and leaves them alone.
    """

    def __init__(self, warehouse: Warehouse, judged: DataFrame):
        is_accepted = col("outcome").isin(*ACCEPTED_OUTCOMES)
        observation = Observation()
        observed = judged.observe(
            observation,
            collect_set(when(is_accepted, col("target_table"))).alias("names"),
        )
        self._warehouse = warehouse
        self._draft = warehouse.draft()
        self.judged = self._draft.append("request_log", observed)
        self.accepted = self.judged.filter(is_accepted)
        # The tables that accepted requests are aimed at.
        self.targets = set(observation.get["names"])

    def update(
        self, table: str, change: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> Changes:
        """``change(rows, judged)`` on the part of a table in the units with accepted requests, if there are any."""
        if not self.targets:
            return {}
        return {
            table: self._warehouse.part(table, self.accepted).changed(
                change, self.judged
            )
        }

    def publish(
        self, replace: Changes | None = None, append: Tables | None = None
    ) -> Tables:
        """Publish the effects, the log and the rejected requests with their reasons. Returns what was written.

        If no request was accepted, there are no effects to write.
        """
        rejected = {
            "rejected_requests": align_to_schema(
                "rejected_requests", get_rejected_requests(self.judged)
            )
        }
        append = append or {}
        if self.targets:
            written = self._draft.write(replace, append | rejected)
        else:
            written = self._draft.write(append=rejected) | {
                name: rows.limit(0) for name, rows in append.items()
            }
        self._draft.commit()
        return written
