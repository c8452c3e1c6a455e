"""Import roster pulls into a versioned warehouse.

Pulls are merged in waves, where wave N contains each unit's Nth pull. Units are independent, so each unit's rows
are shuffled into a single bucket once, and that bucketing is reused across all waves.
A skewed unit (too large for one task, or with high-frequency names) is shuffled on finer-grained keys at every step.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, lit

from flockroll.operators.exports import (
    PULL_KEY,
    ROW_ID_COLUMNS,
    ROW_KEY,
    deduplicate_records,
    normalize_roster,
    filter_rows_by_pulls,
)
from flockroll.operators.matching import summarize_diff
from flockroll.operators.merging import (
    MergeResult,
    WaveMerger,
    close_contact_changes,
    summarize_members,
    index_members,
    list_missing_members,
    compute_unit_stats,
    rewrite_members,
    with_upcoming_pulls,
)
from flockroll.operators.quality import count_nulls
from flockroll.operators.screening import validate_pulls
from flockroll.operators.sizes import max_group_rows
from flockroll.operators.tables import align_to_schema, replace_units, union_all
from flockroll.session import with_settings
from flockroll.sources.layout import (
    BUCKETED_JOIN_SETTINGS,
    PRESERVE_BUCKETING_SETTINGS,
    BucketLayout,
)
from flockroll.sources.scratch import (
    StagedSeries,
    scratch_folder,
    scratch_space,
    run_concurrently,
    stage,
    stage_and_measure,
)
from flockroll.sources.warehouse import Draft, Part, Warehouse, to_bucketed_part

logger = logging.getLogger(__name__)

# Trades write cost against recovery time: each version rewrites the members of its units,
# and an interrupted run loses the waves merged since the last version.
WAVES_PER_VERSION = 8

IMPORTED_TABLES = ("members", "households", "member_contact_changes")

# The minimum bucket size avoids small files. The maximum bucket count is Spark's limit.
MIN_BUCKET_ROWS = 2_000
MAX_UNIT_BUCKETS = 100_000


def with_last_applied(warehouse: Warehouse, pulls: DataFrame) -> DataFrame:
    """Add ``last_applied``, the timestamp of the latest imported pull for each pull's unit."""
    applied = warehouse.read("pull_log").filter("outcome = 'applied'")
    return pulls.join(
        applied.groupBy("unit_id").agg(F.max("pull_ts").alias("last_applied")),
        "unit_id",
        "left",
    )


def filter_pending_pulls(warehouse: Warehouse, pulls: DataFrame) -> DataFrame:
    """Return the pulls that are newer than their unit's last imported pull."""
    return (
        with_last_applied(warehouse, pulls)
        .filter("(pull_ts <= last_applied) IS NOT TRUE")
        .drop("last_applied")
    )


def filter_valid_pulls(
    warehouse: Warehouse, exports: DataFrame, pulls: DataFrame
) -> DataFrame:
    """Return the pulls that pass ``validate_pulls`` against the current members."""
    return (
        validate_pulls(filter_rows_by_pulls(exports, pulls), warehouse.read("members"))
        .filter("verdict = 'sound'")
        .select(*PULL_KEY)
    )


def summarize_imported_members(warehouse: Warehouse) -> DataFrame:
    """Return one row per member in the current version, with origin, household and fingerprint."""
    return summarize_members(
        *warehouse.read_all("members", "households", "arrival_log")
    )


@dataclass(frozen=True)
class _Backlog:
    """A batch of ``pulls`` to import, each with its ``wave`` number, and their ``records`` parsed from ``exports``.

    ``writing`` contains at least every record that updates or inserts a member, and may be much smaller than ``records``.
    """

    exports: DataFrame
    pulls: DataFrame
    records: DataFrame
    writing: DataFrame


@dataclass(frozen=True)
class _MergedBacklog:
    """The result of merging a ``backlog`` into the ``stored`` table parts, ready to be published."""

    warehouse: Warehouse
    stored: Mapping[str, Part]
    backlog: _Backlog
    merged: MergeResult
    is_one_wave: bool
    require_seen: bool

    def publish(self) -> None:
        """Publish members, households and contact changes as one version, along with the logs and clerk reports."""
        draft = self.warehouse.draft()
        writers = (
            self._write_members,
            self._write_households,
            self._write_changes,
            self._write_logs,
        )
        with with_settings(self.warehouse.spark, PRESERVE_BUCKETING_SETTINGS):
            run_concurrently(
                self.warehouse.spark, *(partial(writer, draft) for writer in writers)
            )
        draft.commit()

    def _pull_per_unit(self, agg_func: Callable[[str], Column]) -> DataFrame:
        if self.is_one_wave:
            return self.backlog.pulls
        return self.backlog.pulls.groupBy("unit_id").agg(
            agg_func("pull_ts").alias("pull_ts")
        )

    def _report(self, table: str, df: DataFrame) -> Part:
        """Replace the imported units' rows in a report table with ``df``, preserving the rows of other units."""
        if not self.warehouse.has(table):
            return to_bucketed_part(df)
        return self.warehouse.part(table, self.backlog.pulls).changed(
            replace_units, self.backlog.pulls, df
        )

    def _write_members(self, draft: Draft) -> None:
        layout = self.warehouse.layout("members")
        rewritten = self.stored["members"].changed(
            rewrite_members, self.merged, self.backlog.writing, layout
        )
        members = (
            draft.lay_out("members", rewritten.rows, layout)
            if layout
            else draft.rewrite("members", rewritten)
        )
        latest_pulls = self._pull_per_unit(F.max)
        reports = {
            "import_missing_members": list_missing_members(members, latest_pulls),
            "import_null_birth_dates": count_nulls(
                members, latest_pulls, ["birth_date"]
            ),
        }
        draft.write({name: self._report(name, df) for name, df in reports.items()})

    def _write_households(self, draft: Draft) -> None:
        households = align_to_schema("households", self.merged.households)
        draft.rewrite(
            "households",
            self.stored["households"].changed(
                replace_units, self.backlog.pulls, households
            ),
        )

    def _write_changes(self, draft: Draft) -> None:
        changes = self.stored["member_contact_changes"]
        members = self.stored["members"].rows
        records = self.backlog.records if self.require_seen else self.backlog.writing
        matched = self.merged.diff.select(*ROW_KEY, "member_id", "action").join(
            records, ROW_KEY
        )
        updated_changes = changes.changed(
            close_contact_changes,
            members,
            matched,
            self._pull_per_unit(F.min),
            self.require_seen,
        )
        draft.rewrite(
            "member_contact_changes",
            updated_changes.changed(lambda df: df.drop("closed_now")),
        )

    def _write_logs(self, draft: Draft) -> None:
        counts = summarize_diff(
            self.merged.diff, self.backlog.exports, self.backlog.pulls
        )
        logs = {
            "pull_log": counts.withColumn("outcome", lit("applied")),
            "arrival_log": self.merged.diff.filter("action = 'new'").withColumnRenamed(
                "member_id", "id"
            ),
        }
        draft.write(
            append={
                name: align_to_schema(name, entries) for name, entries in logs.items()
            }
        )


class _Cohort:
    """A group of units whose waves are merged together. ``layout`` buckets them by unit, or is None for skewed units."""

    def __init__(
        self,
        exports: DataFrame,
        pulls: DataFrame,
        last_wave: int,
        layout: BucketLayout | None,
        common_names: bool,
    ):
        self.last_wave = last_wave
        self._exports = exports
        self._pulls = pulls
        self._layout = layout
        self._common_names = common_names
        self._spark = exports.sparkSession
        self._folder = scratch_folder(exports.sparkSession)

    @cached_property
    def _records(self) -> DataFrame:
        """The records of all waves, parsed and staged on first access and partitioned by wave."""
        export_rows = filter_rows_by_pulls(
            self._exports, self._pulls, "wave", "upcoming"
        )
        if self._layout is None:
            parsed = normalize_roster(export_rows, "wave", "upcoming", digest=True)
            parsed.write.parquet(self._folder, partitionBy="wave")
        else:
            # A single shuffle creates one partition per (wave, bucket) and also co-locates duplicate rows.
            num_buckets = self._layout.buckets
            export_rows = export_rows.selectExpr(
                "*",
                f"(wave - 1) * {num_buckets} + pmod(hash(unit_id), {num_buckets}) AS slot",
            )

            def repartition_by_slot(df: DataFrame) -> DataFrame:
                return df.repartitionById(self.last_wave * num_buckets, "slot")

            parsed = deduplicate_records(
                export_rows,
                [*ROW_ID_COLUMNS, "slot"],
                "wave",
                "upcoming",
                "slot",
                digest=True,
                deal=repartition_by_slot,
            )
            parsed = parsed.drop("slot")
            self._layout.write_scratch(parsed, self._folder, "wave")
        return self._spark.read.schema(parsed.schema).parquet(self._folder)

    def _records_of(self, wave: int) -> DataFrame:
        records = self._records.filter(col("wave") == wave).drop("wave")
        if self._layout is None:
            return records
        return self._layout.read(
            self._spark, records.schema.toDDL(), f"{self._folder}/wave={wave}"
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return StagedSeries(self._spark, self._layout).stage(
            self._layout.arrange(df) if self._layout else df
        )

    def merge(
        self,
        stored: Mapping[str, Part],
        arrivals: DataFrame,
        wave_numbers: Sequence[int],
        guard_splits: bool,
        keep_unit_buckets: bool,
    ) -> tuple[MergeResult, DataFrame, DataFrame]:
        """Merge the given waves and return the result, all their records, and a superset of the records to upsert.

        ``keep_unit_buckets`` preserves bucketing by unit for publishing, which is unsuitable if members are bucketed by id.
        """
        first_pulls = self._pulls.filter(col("wave") == wave_numbers[0])
        members, stored_households = (
            stored[name].rows for name in ("members", "households")
        )

        def build_member_index() -> tuple[DataFrame, DataFrame]:
            households = self._laid_out(
                with_upcoming_pulls(stored_households, first_pulls)
            )
            member_index = index_members(
                with_upcoming_pulls(members, first_pulls),
                households,
                arrivals,
                self._layout,
            )
            return self._laid_out(member_index), households

        with with_settings(
            self._spark, PRESERVE_BUCKETING_SETTINGS if self._layout else {}
        ):
            records, (member_index, households) = run_concurrently(
                self._spark,
                lambda: self._records.filter(col("wave").isin(*wave_numbers)).drop(
                    "wave"
                ),
                build_member_index,
            )
        merger = WaveMerger(
            member_index,
            households,
            self._layout,
            guard_splits=guard_splits,
            common_names=self._common_names,
        )
        with with_settings(self._spark, BUCKETED_JOIN_SETTINGS if self._layout else {}):
            upserts = []
            for wave_records in (
                self._records_of(wave)
                for wave in wave_numbers
                if wave <= self.last_wave
            ):
                diff = merger.merge(wave_records)
                upserts.append(
                    wave_records.join(
                        diff.filter("action != 'unchanged'"),
                        ROW_ID_COLUMNS,
                        "left_semi",
                    )
                )
            # Filtering down to the upserts needs a shuffle unless the data is bucketed.
            return (
                merger.result(keep_unit_buckets),
                records,
                stage(union_all(upserts)) if self._layout else records,
            )


def _split_cohorts(
    warehouse: Warehouse, exports: DataFrame, pulls: DataFrame, last_wave: int
) -> list[_Cohort]:
    """Split the pulls' units into non-skewed and skewed cohorts, omitting empty cohorts."""
    members, households = (
        warehouse.part(name, pulls).rows for name in ("members", "households")
    )
    unit_stats = compute_unit_stats(
        members,
        households,
        filter_rows_by_pulls(exports, pulls, "wave"),
        col("wave") < last_wave,
    )
    max_rows = max_group_rows(warehouse.spark)
    parallelism = warehouse.spark.sparkContext.defaultParallelism
    is_skewed_expr = f"(size > {max_rows} OR common_names) IS TRUE AS is_crowded"
    pulls_with_stats = stage(
        pulls.join(unit_stats, "unit_id", "left").selectExpr("*", is_skewed_expr)
    )

    def build_cohort(
        is_skewed: bool, num_waves: int, row_count: int, common_names: bool
    ) -> _Cohort:
        num_buckets = max(
            ceil(row_count / max_rows),
            min(ceil(row_count / MIN_BUCKET_ROWS), parallelism),
            1,
        )
        layout = (
            None
            if is_skewed
            else BucketLayout(["unit_id"], min(num_buckets, MAX_UNIT_BUCKETS))
        )
        cohort_pulls = pulls_with_stats.filter(col("is_crowded") == is_skewed).select(
            *pulls.columns
        )
        return _Cohort(exports, cohort_pulls, num_waves, layout, common_names)

    agg_exprs = (
        "max(wave)",
        "coalesce(sum(IF(wave = 1, size, 0)), 0)",
        "any(common_names) IS TRUE",
    )
    return [
        build_cohort(*row)
        for row in sorted(
            pulls_with_stats.groupBy("is_crowded").agg(*map(expr, agg_exprs)).collect()
        )
    ]


def _union_merged(results: Sequence[MergeResult]) -> MergeResult:
    return MergeResult(
        *map(
            union_all,
            zip(
                *((result.diff, result.people, result.households) for result in results)
            ),
        )
    )


def _plan_waves(pulls: DataFrame, waves_per_version: int) -> DataFrame:
    """Assign each pull a ``wave`` number and ``upcoming``, the timestamps of its unit's later pulls in the same version."""
    numbered = pulls.selectExpr(
        *PULL_KEY, "row_number() OVER (PARTITION BY unit_id ORDER BY pull_ts) AS wave"
    )
    version_window = Window.partitionBy(
        "unit_id", expr(f"(wave - 1) div {waves_per_version}")
    )
    upcoming_window = version_window.orderBy("pull_ts").rowsBetween(
        1, Window.unboundedFollowing
    )
    return numbered.withColumn(
        "upcoming", collect_list("pull_ts").over(upcoming_window)
    )


def import_pulls(
    warehouse: Warehouse,
    exports: DataFrame,
    pulls: DataFrame,
    guard_splits: bool = False,
    require_seen: bool = False,
    waves_per_version: int = WAVES_PER_VERSION,
) -> None:
    """Import the given pulls from ``exports`` in chronological order per unit. Publish nothing if there are no pulls.

    The exports are parsed once. Each version contains only complete pulls and records them in ``pull_log``.
    A version's waves start from the published tables, and each wave processes only the units that have a pull in it.
    """
    with scratch_space(warehouse.spark):
        wave_plan = _plan_waves(pulls, waves_per_version)
        pulls, metrics = stage_and_measure(
            wave_plan, pulls=count("*"), waves=expr("coalesce(max(wave), 0)")
        )
        logger.info("Importing %(pulls)d pulls in %(waves)d waves", metrics)
        if not metrics["pulls"]:
            return
        cohorts = _split_cohorts(warehouse, exports, pulls, metrics["waves"])
        keep_unit_buckets = warehouse.layout("members") is None
        for wave_numbers in batched(range(1, metrics["waves"] + 1), waves_per_version):
            with scratch_space(warehouse.spark):
                first_pulls, arrivals = pulls.filter(
                    col("wave") == wave_numbers[0]
                ), warehouse.read("arrival_log")
                stored = {
                    name: warehouse.part(name, first_pulls) for name in IMPORTED_TABLES
                }
                active_cohorts = (
                    cohort for cohort in cohorts if cohort.last_wave >= wave_numbers[0]
                )
                results = [
                    cohort.merge(
                        stored, arrivals, wave_numbers, guard_splits, keep_unit_buckets
                    )
                    for cohort in active_cohorts
                ]
                merged, records, upserts = zip(*results)
                batch_pulls = pulls.filter(col("wave").isin(*wave_numbers))
                backlog = _Backlog(
                    exports, batch_pulls, union_all(records), union_all(upserts)
                )
                _MergedBacklog(
                    warehouse,
                    stored,
                    backlog,
                    _union_merged(merged),
                    len(wave_numbers) == 1,
                    require_seen,
                ).publish()
