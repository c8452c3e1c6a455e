"""Versioned Parquet tables with atomic commits.

Jobs never overwrite a file. They write to a new folder and then add one small manifest that lists
the current paths of every table. Readers use the latest manifest, so they see all of a job's tables
or none, and a job that fails partway leaves no visible changes::

    output_dir/
        _versions/00000001.json
        00000001-<attempt>/members/part-....parquet
        00000001-<attempt>/visits/bucket_of_64=17/part-....parquet

A large table is bucketed by unit, with one folder per bucket. An update rewrites only the buckets of
the affected units, and the manifest keeps the existing paths of the rest. A table may instead be given a
``BucketLayout`` for joins, which is recorded in the manifest and preserved by all later versions.

Only one job at a time may publish to a folder.
"""

import json
import logging
import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from flockroll.operators.sizes import source_bytes
from flockroll.schemas import (
    FORM_TABLES,
    GATE_STATE_TABLES,
    GATED_TABLES,
    INPUT_TABLES,
    LOG_TABLES,
    NOTE_TABLES,
    STORED_TABLES,
    TABLES,
    Columns,
    to_ddl,
)
from flockroll.session import task_count
from flockroll.sources.folders import Folder
from flockroll.sources.layout import BucketLayout
from flockroll.sources.retention import VersionRetention
from flockroll.sources.scratch import new_folder, run_concurrently
from flockroll.sources.task_files import collect_scan_paths

logger = logging.getLogger(__name__)

Tables = dict[str, DataFrame]

MAX_FOLDERS_PER_TABLE = 100
MAX_FOLDERS_PER_BUCKET = 8
MAX_BUCKETS = 1 << 14
# Up to this many buckets, each task writes one file per bucket instead of shuffling its rows.
MAX_FILES_PER_TASK = 16
BUCKET_BYTES_SETTING = "spark.flockroll.bucketBytes"
DEFAULT_BUCKET_BYTES = 256 << 20

# A bucket's folder name encodes the table's bucket count (a power of two) and the bucket ID.
_BUCKET_FOLDER_PATTERN = re.compile(r"bucket_of_(\d+)=(\d+)$")

# Preserves null fields and full timestamp precision in JSON files.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    values = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {values} LIMIT 0")


def _read_latest_manifest(spark: SparkSession, root: str | None) -> dict | None:
    if root is None:
        return None
    folder = Folder(spark, f"{root}/_versions")
    names = [name for name in folder.names() if name.endswith(".json")]
    return json.loads(folder.read_text(max(names))) if names else None


def _infer_manifest(spark: SparkSession, data_dir: str) -> dict:
    optional = (
        name
        for name in NOTE_TABLES | FORM_TABLES
        if Folder(spark, f"{data_dir}/{name}.parquet").exists()
    )
    names = [*STORED_TABLES, *INPUT_TABLES, *optional]
    tables = {
        name: {"format": "parquet", "paths": [f"{data_dir}/{name}.parquet"]}
        for name in names
    }
    return {"version": 0, "tables": tables}


def _load_table(spark: SparkSession, name: str, entry: dict) -> DataFrame:
    has_fixed_schema = name in TABLES and "selected_from" not in entry
    schema = (
        to_ddl(TABLES[name])
        if has_fixed_schema
        else StructType.fromJson(entry["schema"])
    )
    # Appended rows remain unbucketed until the table is next rewritten.
    if "layout" in entry and len(entry["paths"]) == 1:
        return BucketLayout(*entry["layout"]).read(
            spark, schema if has_fixed_schema else schema.toDDL(), *entry["paths"]
        )
    return spark.read.schema(schema).format(entry["format"]).load(entry["paths"])


def _parse_bucket_path(path: str) -> tuple[int, int] | None:
    match = _BUCKET_FOLDER_PATTERN.search(path)
    return match and (int(match[1]), int(match[2]))


def _compute_bucket_id(key: str, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets))


@dataclass(frozen=True)
class Part:
    """The ``rows`` in a subset of a table's folders. Publishing it leaves the paths in ``others`` unchanged."""

    rows: DataFrame
    key: str = "unit_id"
    others: Sequence[str] = ()
    buckets: int = 1

    def changed(self, transform: Callable[..., DataFrame], *args) -> "Part":
        """Return a copy of this part with its rows replaced by ``transform(rows, *args)``."""
        df = transform(self.rows, *args)
        # An initially empty table derives its bucket count from the incoming rows.
        return (
            Part(df, self.key, self.others, self.buckets)
            if self.buckets
            else to_bucketed_part(df, self.key)
        )


Changes = Mapping[str, DataFrame | Part]


def to_bucketed_part(df: DataFrame, key: str = "unit_id") -> Part:
    """Wrap a whole table in a ``Part``, deriving the bucket count from the size of its sources."""
    bucket_bytes = int(
        df.sparkSession.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
    )
    return Part(
        df,
        key,
        buckets=min(1 << (source_bytes(df) // bucket_bytes).bit_length(), MAX_BUCKETS),
    )


def choose_layout(
    df: DataFrame, keys: Sequence[str], num_buckets: int | None = None
) -> BucketLayout:
    """Choose a layout sized for ``df``. Spark may ignore it if it has fewer buckets than shuffle partitions."""
    return BucketLayout(
        keys,
        num_buckets or max(to_bucketed_part(df).buckets, task_count(df.sparkSession)),
    )


class Warehouse:
    """The tables in ``data_dir``, as updated by the versions published in ``output_dir``.

    ``data_dir`` contains one ``<table>.parquet`` file or folder per table, or is the output folder of
    earlier jobs. Exports, requests and the gazetteer are always read from it. Without ``output_dir``,
    versions are written to a new folder under ``spark.checkpoint.dir``. If ``data_dir`` is the output
    folder of the pull gate, only the exports that the gate has released are read.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self._data_dir = Folder(spark, data_dir).uri()
        self._output_dir = output_dir
        self._own_versions = VersionRetention(spark)
        self.refresh()

    def refresh(self) -> None:
        """Load the latest version, which another job may have published."""
        source = _read_latest_manifest(self.spark, self._data_dir) or _infer_manifest(
            self.spark, self._data_dir
        )
        current = _read_latest_manifest(self.spark, self._output_dir) or source
        self.version = current["version"]
        self.is_behind_gate = "held_files" in source["tables"]
        inputs = (
            INPUT_TABLES | FORM_TABLES | (GATED_TABLES if self.is_behind_gate else {})
        )
        self._tables = {
            name: entry
            for name, entry in current["tables"].items()
            if name not in inputs
        }
        self._tables |= {
            name: entry for name, entry in source["tables"].items() if name in inputs
        }
        if self.is_behind_gate:
            empty_entry = {"format": "parquet", "paths": []}
            self._tables["roster_exports"] = source["tables"].get(
                "released_exports", empty_entry
            )

    @property
    def root(self) -> str:
        """The folder that versions are published to. Resolved lazily, since read-only jobs do not need one."""
        self._output_dir = self._output_dir or new_folder(self.spark)
        return Folder(self.spark, self._output_dir).uri()

    def has(self, name: str) -> bool:
        """Return whether the table is an input or has been published."""
        return name in self._tables

    def paths(self, name: str) -> list[str]:
        """Return the files or folders that make up a table."""
        return list(self._tables[name]["paths"]) if self.has(name) else []

    def written_in(self, name: str) -> int:
        """Return the version that last wrote to a table, or 0 if none has."""
        return self._tables.get(name, {}).get("version", 0)

    def layout(self, name: str) -> BucketLayout | None:
        """Return a table's bucket layout for joins, if it has one."""
        entry = self._tables.get(name, {})
        return BucketLayout(*entry["layout"]) if "layout" in entry else None

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows with its fixed schema."""
        if self.has(name):
            return _load_table(self.spark, name, self._tables[name])
        if name in LOG_TABLES | NOTE_TABLES | FORM_TABLES:
            return empty_table(self.spark, TABLES[name])
        raise KeyError(
            f"No table {name!r} has been published; there are {sorted(self._tables)}"
        )

    def read_files(self, name: str, files_df: DataFrame) -> DataFrame:
        """Scan only the table's files listed in ``files_df``, adding each row's source ``file`` as a column."""
        paths, (root, *other_roots) = collect_scan_paths(files_df), self.paths(
            name
        ) or [""]
        if not paths:
            return empty_table(self.spark, TABLES[name] | {"file": "string"})
        # Partition columns may be encoded in the table's subfolder names.
        options = (
            {"basePath": root}
            if not other_roots and paths[0].startswith(f"{root}/")
            else {}
        )
        df = self.spark.read.load(paths, "parquet", to_ddl(TABLES[name]), **options)
        return df.selectExpr(*TABLES[name], "_metadata.file_path AS file")

    def part(self, name: str, keys_df: DataFrame, key: str = "unit_id") -> Part:
        """Read the buckets that may contain a ``key`` value from ``keys_df``. Use one bucket key per table.

        The part also includes unbucketed folders and buckets fragmented across many folders.
        """
        buckets = {
            path: bucket
            for path in self.paths(name)
            if (bucket := _parse_bucket_path(path))
        }
        if not buckets:
            return (
                to_bucketed_part(self.read(name), key)
                if self.has(name)
                else Part(self.read(name), key, buckets=0)
            )
        folder_counts = Counter(buckets.values())
        max_bucket_count = max(buckets.values())[0]
        bucket_ids = keys_df.agg(
            collect_set(_compute_bucket_id(key, max_bucket_count))
        ).first()[0]
        affected = {
            (count, bucket_id % count)
            for count in {count for count, _ in folder_counts}
            for bucket_id in bucket_ids
        }
        affected |= {
            bucket
            for bucket, count in folder_counts.items()
            if count >= MAX_FOLDERS_PER_BUCKET
        }
        scan_paths = [
            path
            for path in self.paths(name)
            if path not in buckets or buckets[path] in affected
        ]
        part = to_bucketed_part(
            _load_table(self.spark, name, self._tables[name] | {"paths": scan_paths}),
            key,
        )
        return Part(
            part.rows,
            key,
            [path for path in buckets if buckets[path] not in affected],
            max(part.buckets, max_bucket_count),
        )

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read several tables from the same version."""
        return [self.read(name) for name in names]

    def read_by_name(self, *names: str) -> Tables:
        """Read several tables into a dict keyed by name."""
        return {name: self.read(name) for name in names}

    def draft(self) -> "Draft":
        """Start a draft of the next version."""
        return Draft(self, f"{self.root}/{self.version + 1:08d}-{uuid4().hex[:12]}")

    def commit(self, draft: "Draft") -> None:
        """Write the manifest that makes a draft the next version. Fails if another job already committed that version."""
        version = self.version + 1
        tables = self._tables | {
            name: entry | {"version": version} for name, entry in draft.tables.items()
        }
        unfiltered = {
            name: entry["selected_from"]
            for name, entry in self._tables.items()
            if "selected_from" in entry
        }
        entries = {
            name: entry for name, entry in (tables | unfiltered).items() if entry
        }
        if self.is_behind_gate and self._data_dir != self.root:
            # Only the gate's own versions may reference files that it will delete.
            for name in entries.keys() & GATE_STATE_TABLES:
                non_gate_paths = [
                    path
                    for path in entries[name]["paths"]
                    if path.rsplit("/", 2)[0] != self._data_dir
                ]
                entries[name] = entries[name] | {"paths": non_gate_paths}
        manifest = json.dumps({"version": version, "tables": entries}, indent=1)
        Folder(self.spark, f"{self.root}/_versions").create_text(
            f"{version:08d}.json", manifest
        )
        self._own_versions.note(f"{version:08d}.json", draft.folder, draft.tables)
        self.version, self._tables = version, tables
        logger.info(
            "Published version %d in %s: %s",
            version,
            self.root,
            ", ".join(sorted(draft.tables)),
        )

    def publish(
        self, replace: Changes | None = None, append: Tables | None = None
    ) -> Tables:
        """Write and commit a version in one step, and return the written data read back from storage."""
        draft = self.draft()
        written = draft.write(replace, append)
        self.commit(draft)
        return written

    def expire(self, keep_versions: int) -> None:
        """Delete the versions published by this instance, except the latest ``keep_versions`` (at least one)."""
        if keep_versions < 1:
            raise ValueError("At least one version must be kept")
        self._own_versions.expire(f"{self.root}/_versions", keep_versions)

    def with_inputs(self, filtered_inputs: Tables, folder: str) -> str:
        """Create a data folder at ``folder`` that mirrors this one, with some input tables limited to the given rows.

        Extra columns are preserved. Versions that jobs publish from the folder still reference the unfiltered
        tables, so it can be deleted afterwards.
        """
        draft = Warehouse(self.spark, self._data_dir, folder).draft()
        draft.write(filtered_inputs)
        for name, df in filtered_inputs.items():
            draft.tables[name] |= {
                "selected_from": self._tables.get(name),
                "schema": df.schema.jsonValue(),
            }
        draft.commit()
        return folder


class Draft:
    """An uncommitted version, whose tables are written but not yet visible to readers."""

    def __init__(self, warehouse: Warehouse, folder: str):
        self.tables: dict[str, dict] = {}
        self.folder = folder
        self._warehouse = warehouse

    def reserve(self, name: str, file_format: str) -> str:
        """Register a manifest entry in this version and return its output path."""
        self.tables[name] = {"format": file_format, "paths": [f"{self.folder}/{name}"]}
        return f"{self.folder}/{name}"

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace a table's full contents, and return them read back from storage.

        Columns outside a table's fixed schema, such as the request that produced a row, are returned here
        for the job's own report. Later readers of the table do not see them.
        """
        if layout := self._warehouse.layout(name):
            return self.lay_out(name, layout.arrange(df), layout)
        return self._write_folder(name, df, file_format, partition_by)

    def lay_out(self, name: str, df: DataFrame, layout: BucketLayout) -> DataFrame:
        """Replace a table with rows already arranged for ``layout``, and return them read back from storage."""
        spark = self._warehouse.spark
        path = self.reserve(name, "parquet")
        layout.write(df, path)
        self.tables[name] |= {
            "layout": layout,
            "schema": df.schema.toNullable().jsonValue(),
        }
        return _load_table(spark, name, self.tables[name])

    def _write_folder(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        path = self.reserve(name, file_format)
        options = JSON_OPTIONS if file_format == "json" else {}
        df.write.save(
            path, file_format, partitionBy=list(partition_by) or None, **options
        )
        if name not in TABLES:
            self.tables[name]["schema"] = df.schema.jsonValue()
        return self._warehouse.spark.read.load(path, file_format, df.schema)

    def rewrite(self, name: str, part: Part) -> DataFrame:
        """Rewrite part of a table, and return that part read back from storage."""
        if part.buckets <= 1 or self._warehouse.layout(name):
            return self.replace(name, part.rows)
        spark = self._warehouse.spark
        bucket_col = f"bucket_of_{part.buckets}"
        path = self.reserve(name, "parquet")
        df = part.rows.withColumn(
            bucket_col, _compute_bucket_id(part.key, part.buckets)
        )
        if part.buckets > MAX_FILES_PER_TASK:
            # Rebalancing writes few files per bucket, while still splitting a bucket skewed by a huge unit across tasks.
            df = df.hint("rebalance", bucket_col)
        df.write.parquet(path, partitionBy=bucket_col)
        new_paths = [
            f"{path}/{folder}"
            for folder in sorted(Folder(spark, path).names())
            if _parse_bucket_path(folder)
        ]
        self.tables[name] |= {
            "paths": [*part.others, *new_paths],
            "schema": part.rows.schema.jsonValue(),
        }
        return spark.read.load(new_paths, "parquet", part.rows.schema)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, and return them read back from storage.

        Each append adds a folder. Earlier folders are periodically compacted into one, so that
        opening the table does not get slower with every run.
        """
        existing_paths = self._warehouse.paths(name)
        unbucketed = [path for path in existing_paths if not _parse_bucket_path(path)]
        if len(unbucketed) >= MAX_FOLDERS_PER_TABLE and name not in GATED_TABLES:
            existing_paths = [
                *filter(_parse_bucket_path, existing_paths),
                f"{self.folder}/{name}-earlier",
            ]
            _load_table(
                self._warehouse.spark, name, {"format": "parquet", "paths": unbucketed}
            ).write.parquet(existing_paths[-1])
        appended_df = self._write_folder(name, df)
        self.tables[name]["paths"] = existing_paths + self.tables[name]["paths"]
        if layout := self._warehouse.layout(name):
            self.tables[name]["layout"] = layout
        return appended_df

    def write(
        self, replace: Changes | None = None, append: Tables | None = None
    ) -> Tables:
        """Replace several tables or table parts and append to others, running the writes concurrently."""
        writes = {
            name: partial(
                self.rewrite if isinstance(content, Part) else self.replace,
                name,
                content,
            )
            for name, content in (replace or {}).items()
        }
        writes |= {
            name: partial(self.append, name, df) for name, df in (append or {}).items()
        }
        return dict(
            zip(writes, run_concurrently(self._warehouse.spark, *writes.values()))
        )

    def commit(self) -> None:
        """Atomically make all writes visible to readers."""
        self._warehouse.commit(self)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables from an unversioned data folder, or from the latest version in an output folder."""
    return Warehouse(spark, data_dir).read_all(*names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; filters and projections on the result are pushed down to the Parquet scan."""
    return Warehouse(spark, data_dir).read(name)


def cluster_by_unit(df: DataFrame) -> DataFrame:
    """Cluster rows so that a filter on ``unit_id`` skips other units' files.

    Range partitioning avoids a tiny folder per unit. Including the first column, an ID, lets a huge unit span many files.
    """
    cluster_cols = ["unit_id", df.columns[0]]
    return df.repartitionByRange(*cluster_cols).sortWithinPartitions(*cluster_cols)
