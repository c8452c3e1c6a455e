"""Stage intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, and the result survives executor loss. Unlike a cached DataFrame,
it supports column pruning and has an accurate size, which Spark uses to choose join strategies.
"""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from flockroll.sources.folders import Folder
from flockroll.sources.layout import BucketLayout

_active_scratch_dir: ContextVar[str | None] = ContextVar("scratch_space", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flockroll-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/flockroll/{uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged within this context on exit. Published tables are unaffected.

    DataFrames built inside the context must be written or collected before it exits.
    """
    with Folder(
        spark, f"{shared_folder(spark)}/flockroll"
    ).temporary_subfolder() as folder:
        token = _active_scratch_dir.set(folder)
        try:
            yield
        finally:
            _active_scratch_dir.reset(token)


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the active scratch space, or under the checkpoint directory if none is active."""
    scratch_dir = _active_scratch_dir.get()
    return f"{scratch_dir}/{uuid4().hex}" if scratch_dir else new_folder(spark)


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet for reuse by multiple consumers or the next loop iteration."""
    path = scratch_folder(rows.sparkSession)
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class StagedSeries:
    """A sequence of staged tables that share a schema and can be read back in a single scan."""

    def __init__(self, spark: SparkSession, layout: BucketLayout | None = None):
        self._spark = spark
        self._layout = layout
        self._paths = []
        self._schema = None

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage another table and read it back. With a bucket layout, ``rows`` must already be partitioned to match."""
        path, self._schema = scratch_folder(self._spark), rows.schema
        self._paths.append(path)
        if self._layout:
            self._layout.write_scratch(rows, path)
            return self._layout.read(
                self._spark, rows.schema.toNullable().toDDL(), path
            )
        rows.write.parquet(path)
        return self._spark.read.schema(self._schema).parquet(path)

    def all(self, keep_layout: bool = False) -> DataFrame:
        """Read all tables staged so far. ``keep_layout`` preserves bucketing only if there is exactly one table."""
        if keep_layout and self._layout and len(self._paths) == 1:
            return self._layout.read(
                self._spark, self._schema.toNullable().toDDL(), *self._paths
            )
        return self._spark.read.schema(self._schema).parquet(*self._paths)


def stage_and_measure(rows: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
    """Stage ``rows`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    staged = stage(
        rows.observe(
            observation, *(measure.alias(name) for name, measure in measures.items())
        )
    )
    return staged, observation.get


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
