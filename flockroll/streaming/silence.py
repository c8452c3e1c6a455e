"""Emit events when a unit stops sending exports and when it resumes.

Each unit's state is a small list of activity *spans*: intervals with no gap longer than the inactivity threshold
(``patience``). An event-time timeout fires at the deadline after the last span, so silence is detected without
input from that unit. The watermark is advanced by all units' rows and by heartbeat files (*ticks*) that each run
writes to the output directory.

All times are epoch microseconds, which keeps them independent of time zones.
"""

from collections.abc import Iterator
from datetime import date
from functools import partial
from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    timestamp_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flockroll.functions.dates import MICROS_PER_DAY
from flockroll.schemas import TABLES, to_ddl
from flockroll.sources.folders import Folder
from flockroll.sources.scratch import stage_and_measure
from flockroll.sources.warehouse import Warehouse
from flockroll.streaming.runner import follow, polls, read_stream
from flockroll.vocabulary import REPORT_DATE, SILENCE_HOURS

Span = tuple[int, int]

SPAN_SCHEMA = "unit_id bigint, first_at bigint, last_at bigint"
STATE_SCHEMA = "firsts array<bigint>, lasts array<bigint>, is_silent boolean"
CHANGE_COLUMNS = {
    "unit_id": "bigint",
    "change": "string",
    "event_at": "bigint",
    "event": "string",
    "last_heard_at": "bigint",
}


def _preaggregate_spans(
    patience: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate rows into spans before the shuffle. A time bucket of width ``patience`` cannot contain a longer gap."""
    for batch in batches:
        bucketed = pa.table(batch).append_column(
            "period", pa.array(batch["at"].to_numpy() // patience)
        )
        spans = bucketed.group_by(["unit_id", "period"], use_threads=False).aggregate(
            [("at", "min"), ("at", "max")]
        )
        yield from spans.drop_columns("period").rename_columns(
            ["unit_id", "first_at", "last_at"]
        ).to_batches()


def _merge_spans(spans: list[Span], patience: int) -> list[Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1] + patience:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _derive_events(
    spans: list[Span], is_silent: bool, patience: int
) -> set[tuple[int, str, int]]:
    silent_events = {
        (end + patience, "silent", end)
        for _, end in (spans if is_silent else spans[:-1])
    }
    return silent_events | {
        (next_start, "resumed", end) for (_, end), (next_start, _) in pairwise(spans)
    }


def _update_unit_state(
    patience: int, key: tuple, news: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a unit's new spans (none on a timeout) into its state, and yield the resulting event changes."""
    starts, ends, was_silent = state.get if state.exists else ([], [], False)
    stored_spans = list(zip(starts, ends))
    new_spans = [
        span
        for pdf in news
        for span in zip(pdf["first_at"].tolist(), pdf["last_at"].tolist())
    ]
    spans = _merge_spans(stored_spans + new_spans, patience)
    last_received_at = spans[-1][1]
    deadline_ms = (last_received_at + patience) // 1000
    is_silent = deadline_ms < state.getCurrentWatermarkMs()
    state.update((*map(list, zip(*spans)), is_silent))
    if not is_silent:
        state.setTimeoutTimestamp(deadline_ms)

    old_events = _derive_events(stored_spans, was_silent, patience)
    new_events = _derive_events(spans, is_silent, patience)
    changes = {
        "heard": [(last_received_at, None, last_received_at)],
        "raised": new_events - old_events,
        "withdrawn": old_events - new_events,
    }
    rows = [
        (*key, change, *event) for change, events in changes.items() for event in events
    ]
    yield pd.DataFrame(rows, columns=list(CHANGE_COLUMNS))


def _build_event_changes(
    exports: DataFrame, ticks: DataFrame, patience: int
) -> DataFrame:
    spans = exports.selectExpr("unit_id", "unix_micros(received_at) AS at").mapInArrow(
        partial(_preaggregate_spans, patience), SPAN_SCHEMA
    )
    # Timeouts have millisecond precision, so round the clock up. Events are returned once their exact time has passed.
    watermarked = (
        spans.union(ticks.selectExpr("bigint(NULL)", "bigint(value)", "bigint(value)"))
        .withColumn("clock", expr("timestamp_micros(last_at + 999)"))
        .withWatermark("clock", "0 seconds")
    )
    # Referencing the clock column prevents predicate pushdown below the watermark, which must see the ticks.
    unit_spans = watermarked.where("unit_id IS NOT NULL OR clock IS NULL")
    # Spark drops rows behind the watermark. Null out the event time so that late rows still reach the state function.
    null_event_time = (
        lit(None)
        .cast("timestamp")
        .alias("clock", metadata=watermarked.schema["clock"].metadata)
    )
    update_state = partial(_update_unit_state, patience)
    timeout_conf = GroupStateTimeout.EventTimeTimeout
    spans_by_unit = unit_spans.select(*spans.columns, null_event_time).groupBy(
        "unit_id"
    )
    changes = spans_by_unit.applyInPandasWithState(
        update_state, to_ddl(CHANGE_COLUMNS), STATE_SCHEMA, "append", timeout_conf
    )
    return changes.withColumns(
        {name: timestamp_micros(name) for name in ("event_at", "last_heard_at")}
    )


def _write_events(warehouse: Warehouse, batch: DataFrame) -> None:
    """Append events that are not already stored. Existing events are rewritten only if the batch withdraws one."""
    is_withdrawn = col("change") == "withdrawn"
    columns = list(TABLES["silence_events"])
    changes, counts = stage_and_measure(
        batch, all=count("*"), withdrawn=count_if(is_withdrawn)
    )
    if not counts["all"]:
        return
    events, clock = warehouse.read_all("silence_events", "silence_clock")
    new_events = (
        changes.where("change = 'raised'")
        .select(*columns)
        .join(events, columns, "left_anti")
    )
    replace = {
        "silence_clock": clock.union(changes.select("last_heard_at")).agg(
            F.max("heard_at").alias("heard_at")
        )
    }
    if counts["withdrawn"]:
        part = warehouse.part("silence_events", changes)
        retained_events = part.rows.join(
            changes.where(is_withdrawn), columns, "left_anti"
        )
        warehouse.publish(
            replace
            | {
                "silence_events": part.changed(
                    lambda _: retained_events.union(new_events)
                )
            }
        )
    else:
        warehouse.publish(replace, {"silence_events": new_events})


def _advance_clock(ticks_dir: Folder, micros: int) -> int:
    """Write a tick if ``micros`` is later than all existing ticks, and return the latest tick time."""
    latest_tick = max(
        (int(name) for name in ticks_dir.names() if name.isdigit()), default=-1
    )
    if micros > latest_tick:
        ticks_dir.create_text(str(micros), str(micros))
    return max(latest_tick, micros)


def stream_unit_silence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    hours: int = SILENCE_HOURS,
    as_of: date = REPORT_DATE,
    by_clock: bool = False,
    keep_versions: int | None = None,
) -> DataFrame:
    """Emit events when a unit sends no export for more than ``hours`` and when it resumes. Return all events so far.

    Event time is the latest ``received_at``, and advances to the start of ``as_of`` in UTC once pending files are read.
    With ``by_clock``, each poll advances it to the start of the current hour instead, so events are emitted even when
    all units stop sending at once.

    Events are appended to ``silence_events``. Late rows are never dropped: if a row's ``received_at`` falls within
    a reported silence, the events that it invalidates are withdrawn.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    patience = hours * MICROS_PER_DAY // 24
    exports = read_stream(spark, "roster_exports", data_dir, files_per_batch)
    ticks_dir = Folder(spark, f"{warehouse.root}/_streams/silence_ticks")
    _advance_clock(ticks_dir, 0)
    changes = _build_event_changes(
        exports, spark.readStream.text(ticks_dir.uri()), patience
    )
    run_query = partial(
        follow,
        changes,
        warehouse,
        "silence",
        partial(_write_events, warehouse),
        keep_versions=keep_versions,
    )

    def advance_to(micros: int, poll_seconds: int | None = None) -> int:
        if files_per_batch:
            # Process the backlog first so that the tick does not advance the watermark past pending files.
            run_query()
        tick_micros = _advance_clock(ticks_dir, micros)
        run_query(poll_seconds=poll_seconds)
        return tick_micros

    if by_clock:
        for poll_time in polls(poll_seconds):
            latest_tick = advance_to(
                int(poll_time.replace(minute=0, second=0).timestamp()) * 10**6
            )
    else:
        latest_tick = advance_to(
            (as_of - date(1970, 1, 1)).days * MICROS_PER_DAY, poll_seconds
        )
    now = greatest(
        timestamp_micros(lit(latest_tick)),
        warehouse.read("silence_clock").agg(F.max("heard_at")).scalar(),
    )
    return warehouse.read("silence_events").where(
        (col("event") == "resumed") | (col("event_at") < now)
    )
