"""Backup, verification and restore jobs."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, explode, expr, lit

from flockroll.operators.digests import (
    DIFFERENCE_TYPES,
    find_mismatched_ranges,
    find_differences,
    range_digests,
    compute_row_digests,
)
from flockroll.operators.tables import assert_empty, union_all, upsert
from flockroll.schemas import PERSISTED_TABLES, NOTE_TABLES, STORED_TABLES
from flockroll.sources.folders import Folder
from flockroll.sources.json_dumps import read_json_dump, write_json_dump
from flockroll.sources.mirror import copy_files, file_manifest, build_mirror_plan
from flockroll.sources.revisions import RevisionHistory
from flockroll.sources.scratch import new_folder, scratch_space, run_concurrently
from flockroll.sources.warehouse import Draft, Tables, Warehouse
from flockroll.vocabulary import REPORT_DATE


def _read_persisted_tables(warehouse: Warehouse) -> Tables:
    return warehouse.read_by_name(*filter(warehouse.has, PERSISTED_TABLES))


def _add_total_row(counts: DataFrame) -> DataFrame:
    return (
        counts.rollup("table_name")
        .agg(F.sum("row_count").alias("row_count"))
        .fillna("Total", ["table_name"])
    )


def _create_table_names_df(
    spark: SparkSession, table_names: Iterable[str]
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(table_names))).alias("table_name")
    )


def _count_rows(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the ``row_count`` of each table, including empty tables, plus a total row."""
    rows = union_all(
        df.selectExpr(f"'{name}' AS table_name", "1 AS row_count")
        for name, df in tables.items()
    )
    return _add_total_row(
        rows.union(_create_table_names_df(spark, tables).select("*", lit(0)))
    )


def _check_counts(actual: DataFrame, expected: DataFrame) -> None:
    joined = actual.join(
        expected.selectExpr("table_name", "row_count AS expected_rows"), "table_name"
    )
    assert_empty(
        joined.filter("row_count != expected_rows"),
        "A table does not have the expected number of rows",
    )


def _publish_counts(
    draft: Draft, backup_counts: DataFrame, sources: Tables
) -> DataFrame:
    """Mark a backup as complete by publishing its ``row_counts``. Raises if they differ from the source counts."""
    counts = draft.replace("row_counts", backup_counts, "json")
    _check_counts(counts, _count_rows(backup_counts.sparkSession, sources))
    draft.commit()
    return counts


def database_backup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Copy all stored tables to the snapshot ``<output_dir>/<as_of>`` and return its verified row counts.

    Any job can use a snapshot as its data directory. The snapshot is committed only after it has been read back and
    its ``range_digests`` match the sources. Rerunning the backup for a date overwrites only that date's snapshot.
    Notes and logs are also copied and verified, so jobs resumed from the snapshot do not repeat work. The returned
    counts cover only the app's main tables; ``row_counts`` in the snapshot covers every table.
    """
    sources = _read_persisted_tables(Warehouse(spark, data_dir))
    snapshot_dir = f"{output_dir or new_folder(spark)}/{as_of.isoformat()}"
    snapshot_date = lit(as_of).alias("snapshot_date")
    draft = Warehouse(spark, snapshot_dir, snapshot_dir).draft()
    copies = draft.write(
        sources | {"range_digests": range_digests(compute_row_digests(sources))}
    )
    digests = copies.pop("range_digests")
    counts = digests.select("table_name", "row_count").union(
        _create_table_names_df(spark, sources).select("*", lit(0))
    )
    counts, _ = run_concurrently(
        spark,
        lambda: draft.replace(
            "row_counts", _add_total_row(counts).select(snapshot_date, "*"), "json"
        ),
        lambda: assert_empty(
            find_mismatched_ranges(digests, range_digests(compute_row_digests(copies))),
            "The copy differs",
        ),
    )
    draft.commit()
    return _add_total_row(counts.filter(col("table_name").isin(*STORED_TABLES))).select(
        snapshot_date, "*"
    )


def _open_snapshot(spark: SparkSession, snapshot_dir: str) -> Warehouse:
    if not Folder(spark, snapshot_dir).exists():
        raise FileNotFoundError(f"There is no snapshot at {snapshot_dir}")
    return Warehouse(spark, snapshot_dir)


def verify_backup(
    spark: SparkSession, data_dir: str, snapshot_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare a snapshot's contents with the stored tables and notes, and return every row that differs.

    The differences are published as ``backup_problems``, and each table's status and counts per problem type as
    ``backup_status``. The source tables and the snapshot are not modified.
    """
    source = Warehouse(spark, data_dir)
    snapshot = _open_snapshot(spark, snapshot_dir)
    table_names = [*STORED_TABLES, *NOTE_TABLES]
    report_dir = output_dir or new_folder(spark)
    draft = Warehouse(spark, report_dir, report_dir).draft()
    with scratch_space(spark):
        differences = find_differences(
            source.read_by_name(*table_names), snapshot.read_by_name(*table_names)
        )
        problems = draft.replace("backup_problems", differences)
    count_exprs = (
        count_if(col("problem") == problem).alias(problem)
        for problem in DIFFERENCE_TYPES
    )
    grouped = problems.unionByName(
        _create_table_names_df(spark, table_names), allowMissingColumns=True
    ).groupBy("table_name")
    draft.replace(
        "backup_status",
        grouped.agg(
            expr("IF(count(problem) = 0, 'intact', 'damaged') AS status"), *count_exprs
        ),
    )
    draft.commit()
    return problems


def audit_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a snapshot against its stored digests and return each table's integrity status.

    This does not need the source tables, which may have changed since the backup. It counts each table's
    ``damaged_ranges`` but cannot identify individual rows.
    """
    snapshot = _open_snapshot(spark, data_dir)
    tables = _read_persisted_tables(snapshot)
    mismatched_ranges = find_mismatched_ranges(
        snapshot.read("range_digests"), range_digests(compute_row_digests(tables))
    )
    counts = mismatched_ranges.unionByName(
        _create_table_names_df(spark, tables), allowMissingColumns=True
    ).groupBy("table_name")
    counts = counts.agg(count("key_range").alias("damaged_ranges"))
    return counts.selectExpr(
        "table_name",
        "IF(damaged_ranges = 0, 'intact', 'damaged') AS status",
        "damaged_ranges",
    )


def dump_tables(
    spark: SparkSession, data_dir: str, dump_dir: str | None = None
) -> DataFrame:
    """Dump all stored tables, notes and logs as JSON to the new directory ``dump_dir`` and return their row counts.

    The counts are verified against the sources. Unlike a snapshot, a dump can be read without Spark. Use
    ``restore_dumps`` to load it back into tables.
    """
    sources = _read_persisted_tables(Warehouse(spark, data_dir))
    target_dir = dump_dir or new_folder(spark)

    def dump_table(name: str) -> DataFrame:
        write_json_dump(sources[name], f"{target_dir}/{name}")
        return read_json_dump(
            spark,
            f"{target_dir}/{name}",
            dict(list(PERSISTED_TABLES[name].items())[:1]),
        )

    copies = dict(
        zip(
            sources,
            run_concurrently(spark, *(partial(dump_table, name) for name in sources)),
        )
    )
    return _publish_counts(
        Warehouse(spark, target_dir, target_dir).draft(),
        _count_rows(spark, copies),
        sources,
    )


def restore_dumps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = (),
) -> DataFrame:
    """Atomically restore tables from the JSON dumps in ``<data_dir>/<table>``. Returns the first restored table.

    Defaults to the stored tables plus any notes and logs dumped with them. If ``dump_tables`` wrote row counts,
    the restored tables are checked against them to detect missing files.
    """
    source = Warehouse(spark, data_dir)
    draft = Warehouse(spark, data_dir, output_dir).draft()
    candidate_tables = {*STORED_TABLES, *Folder(spark, data_dir).names()}
    if source.has("row_counts"):
        candidate_tables.update(
            source.read("row_counts").agg(collect_set("table_name")).first()[0]
        )
    tables = tables or [name for name in PERSISTED_TABLES if name in candidate_tables]
    dumps = run_concurrently(
        spark,
        *(
            partial(read_json_dump, spark, f"{data_dir}/{name}", PERSISTED_TABLES[name])
            for name in tables
        ),
    )
    restored = draft.write(dict(zip(tables, dumps)))
    if source.has("row_counts"):
        _check_counts(
            _count_rows(spark, restored),
            source.read("row_counts").filter("table_name != 'Total'"),
        )
    draft.commit()
    return restored[tables[0]]


def mirror_folder(
    spark: SparkSession, data_dir: str, mirror_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the files in ``data_dir`` to ``mirror_dir`` and return the action taken for each file.

    The result is published as ``mirror_log``, and the totals per action as ``mirror_totals``. A file
    that cannot be read or copied is logged as failed and retried on the next run.
    """
    if not Folder(spark, data_dir).exists():
        raise FileNotFoundError(f"There is no folder to mirror at {data_dir}")
    manifests = run_concurrently(
        spark, *(partial(file_manifest, spark, root) for root in (data_dir, mirror_dir))
    )
    log = copy_files(build_mirror_plan(*manifests), data_dir, mirror_dir)
    totals = log.groupBy("action").agg(
        count("*").alias("files"), F.sum("size_bytes").alias("size_bytes")
    )
    report_dir = output_dir or new_folder(spark)
    return Warehouse(spark, report_dir, report_dir).publish(
        {"mirror_log": log, "mirror_totals": totals}
    )["mirror_log"]


def mirror_with_revisions(
    spark: SparkSession, data_dir: str, mirror_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Mirror the files in ``data_dir``, keeping a full revision history for each. Returns all revisions.

    A file whose bytes differ from its current revision gets the next revision number, dated ``as_of``. Revisions are
    stored in ``<mirror_dir>.revisions``, can be restored with ``RevisionHistory.check_out`` and are used to repair
    corrupted mirror files. Each run's actions, including failures, are published there as ``mirror_log``.
    """
    if not Folder(spark, data_dir).exists():
        raise FileNotFoundError(f"There is no folder to mirror at {data_dir}")
    history = RevisionHistory(spark, mirror_dir)
    with scratch_space(spark):
        source_manifest, mirror_manifest = run_concurrently(
            spark,
            *(partial(file_manifest, spark, root) for root in (data_dir, mirror_dir)),
        )
        # For files mirrored before revision tracking began, record the mirrored copy as the first revision.
        untracked = mirror_manifest.join(source_manifest, "path", "left_semi").join(
            history.revisions(), "path", "left_anti"
        )
        if not untracked.isEmpty():
            backfill_log = history.record(untracked, mirror_dir, as_of)
            assert_empty(
                backfill_log.filter("action = 'failed'"),
                "A mirrored file cannot be saved before it is replaced",
            )
        revision_log = history.record(source_manifest, data_dir, as_of)
        checkout_log = history.check_out(history.current(), mirror_dir, mirror_manifest)
        history.tables.publish(
            {
                "mirror_log": upsert(
                    checkout_log, revision_log.filter("action = 'failed'"), ["path"]
                )
            }
        )
    is_current = col("revision_no") == F.max("revision_no").over(
        Window.partitionBy("path")
    )
    return history.revisions().withColumn("is_current", is_current)
