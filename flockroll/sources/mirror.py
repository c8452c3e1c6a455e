"""Mirror a folder by checksum, copying new and changed files without deleting any.

Listing, hashing and copying run on the executors. Spark's built-in file listing is unsuitable for
backups because it skips empty files and names that start with a dot or an underscore.
"""

import hashlib
import posixpath
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import suppress
from functools import partial
from shutil import copyfileobj
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flockroll.operators.tables import union_all
from flockroll.sources.folders import Folder
from flockroll.sources.scratch import stage, stage_and_measure
from flockroll.sources.task_files import open_location

# File and folder names excluded from mirroring.
IGNORED_FILES = (".DS_Store",)
IGNORED_FOLDERS = (".git", "node_modules")

CHUNK_BYTES = 1 << 20
BYTES_PER_TASK = 256 << 20
FILES_PER_TASK = 1000


def _map_paths(
    df: DataFrame,
    num_tasks: int,
    func: Callable[..., Iterable[dict]],
    schema: str,
    *roots: str,
) -> DataFrame:
    """Repartition ``df`` and call ``func`` with each row and a file system for each of the ``roots``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystems = [
            fs.SubTreeFileSystem(path, base_fs)
            for base_fs, path in map(open_location, roots)
        ]
        for batch in batches:
            results = [
                result
                for row in batch.to_pylist()
                for result in func(row, *filesystems)
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.repartition(max(num_tasks, 1), "path").mapInArrow(
        process_batches, spark_schema
    )


def _task_count(spark: SparkSession, files: int, size_bytes: int | None) -> int:
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        files // FILES_PER_TASK,
        (size_bytes or 0) // BYTES_PER_TASK,
    )
    return min(files, num_tasks)


def _list_folder(
    ignored_files: Collection[str],
    ignored_folders: Collection[str],
    folder: dict,
    tree: fs.FileSystem,
):
    for entry in tree.get_file_info(
        fs.FileSelector(folder["path"], allow_not_found=True)
    ):
        is_folder = entry.type == fs.FileType.Directory
        if entry.base_name not in (ignored_folders if is_folder else ignored_files):
            yield {"path": entry.path, "size_bytes": entry.size, "is_folder": is_folder}


def _compute_md5(tree: fs.FileSystem, path: str) -> str:
    digest = hashlib.md5(usedforsecurity=False)
    with tree.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            digest.update(chunk)
    return digest.hexdigest()


def _checksum_file(file: dict, tree: fs.FileSystem):
    try:
        yield file | {"md5": _compute_md5(tree, file["path"])}
    except OSError as error:
        yield file | {"error": str(error)}


def _copy_file(file: dict, source: fs.FileSystem, mirror: fs.FileSystem):
    """Copy to a temporary path and verify the checksum before renaming, so the target is never partial or corrupt."""
    source_path = file.get("copy_from", file["path"])
    target_path = file.get("copy_to", file["path"])
    folder = posixpath.dirname(target_path)
    temp_path = posixpath.join(folder, f".{uuid4().hex}.partial")
    try:
        mirror.base_fs.create_dir(posixpath.join(mirror.base_path, folder))
        with (
            source.open_input_stream(source_path, compression=None) as reader,
            mirror.open_output_stream(temp_path, compression=None) as writer,
        ):
            copyfileobj(reader, writer, CHUNK_BYTES)
        if _compute_md5(mirror, temp_path) != file["md5"]:
            raise OSError(
                f"The copy of {source_path} does not have the expected checksum"
            )
        mirror.move(temp_path, target_path)
    except OSError as error:
        with suppress(OSError):
            mirror.delete_file(temp_path)
        yield file | {"action": "failed", "error": str(error)}
    else:
        yield file


def file_manifest(
    spark: SparkSession,
    root: str,
    ignored_files: Collection[str] = IGNORED_FILES,
    ignored_folders: Collection[str] = IGNORED_FOLDERS,
) -> DataFrame:
    """List every file under ``root`` with its relative ``path``, ``size_bytes``, and ``md5`` or read ``error``.

    The directory tree is traversed breadth-first, listing all folders at each level in parallel.
    """
    root = Folder(spark, root).uri()
    list_folder = partial(_list_folder, ignored_files, ignored_folders)
    folders = spark.sql("SELECT '' AS path")
    folder_count = 1
    files_by_level, file_count, size_bytes = [], 0, 0
    while folder_count:
        num_tasks = _task_count(spark, folder_count, 0)
        entries, totals = stage_and_measure(
            _map_paths(
                folders,
                num_tasks,
                list_folder,
                "path string, size_bytes bigint, is_folder boolean",
                root,
            ),
            folders=count_if("is_folder"),
            files=count_if(~col("is_folder")),
            size_bytes=expr("coalesce(sum(size_bytes), 0)"),
        )
        files_by_level.append(entries.where("NOT is_folder").drop("is_folder"))
        folders = entries.where("is_folder").select("path")
        folder_count = totals["folders"]
        file_count = file_count + totals["files"]
        size_bytes = size_bytes + totals["size_bytes"]
    schema = "path string, size_bytes bigint, md5 string, error string"
    return stage(
        _map_paths(
            union_all(files_by_level),
            _task_count(spark, file_count, size_bytes),
            _checksum_file,
            schema,
            root,
        )
    )


def build_mirror_plan(source: DataFrame, mirror: DataFrame) -> DataFrame:
    """Add an ``action`` for each file in the source manifest. A mirrored file with no checksum counts as changed."""
    mirrored_files = mirror.selectExpr("path", "true AS mirrored", "md5 AS mirror_md5")
    return source.join(mirrored_files, "path", "left").selectExpr(
        *source.columns,
        """CASE
            WHEN md5 IS NULL THEN 'failed'
            WHEN mirrored IS NULL THEN 'created'
            WHEN md5 = mirror_md5 THEN 'skip'
            ELSE 'updated'
        END AS action""",
    )


def copy_files(plan: DataFrame, source_root: str, mirror_root: str) -> DataFrame:
    """Execute a mirror plan and return it, marking unsuccessful copies with the action ``failed`` and an ``error``.

    The optional ``copy_from`` and ``copy_to`` columns override ``path`` for the source and target respectively.
    """
    spark = plan.sparkSession
    needs_copy = col("action").isin("created", "updated")
    plan, totals = stage_and_measure(
        plan,
        files=count_if(needs_copy),
        size_bytes=F.sum(when(needs_copy, col("size_bytes"))),
    )
    roots = (Folder(spark, root).uri() for root in (source_root, mirror_root))
    results = _map_paths(
        plan.where(needs_copy),
        _task_count(spark, **totals),
        _copy_file,
        plan.schema.toDDL(),
        *roots,
    )
    return plan.where(~needs_copy).unionByName(stage(results))
