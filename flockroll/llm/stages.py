"""Run a resumable corpus pipeline, skipping completed stages and cleaning up intermediate tables."""

import json
import logging
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flockroll.llm.tables import STEP_SPARK_CONF, read_corpus_table
from flockroll.session import with_settings
from flockroll.sources.folders import Folder
from flockroll.sources.scratch import new_folder, scratch_folder, scratch_space

logger = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def _materialize_stage(
    stage: Stage, docs: DataFrame, data_dir: str, folder: Folder, lineage: list[str]
) -> str:
    """Run a stage unless it has already completed, and return its output path.

    Each attempt writes to a new directory, and a commit marker records the one that succeeded.
    """
    (name, apply_stage), spark = stage, docs.sparkSession
    if f"{name}.json" not in folder.names():
        logger.info("Running stage %s", name)
        attempt_dir = f"{name}-{uuid4().hex[:12]}"
        with scratch_space(spark), with_settings(spark, STEP_SPARK_CONF):
            apply_stage(spark, docs, data_dir).write.parquet(
                f"{folder.uri()}/{attempt_dir}"
            )
        folder.create_text(
            f"{name}.json", json.dumps({"result": attempt_dir, "made_from": lineage})
        )
    marker = json.loads(folder.read_text(f"{name}.json"))
    if marker["made_from"] != lineage:
        raise ValueError(
            f"Stage {name} in {folder.uri()} was made from {marker['made_from']}; use a new output folder"
        )
    return f"{folder.uri()}/{marker['result']}"


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the stages in order on the documents in ``data_dir``, passing each stage's output to the next.

    Stages already completed in ``output_dir`` are skipped, so only reuse it for the same version of the same
    corpus. If it is omitted, all outputs except the last are deleted at the end.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    lineage = [Folder(spark, data_dir).uri()]
    with scratch_space(spark):
        for stage_number, stage in enumerate(stages, 1):
            stage_dir = output_dir or (
                new_folder if stage_number == len(stages) else scratch_folder
            )(spark)
            docs = spark.read.parquet(
                _materialize_stage(
                    stage, docs, data_dir, Folder(spark, stage_dir), lineage
                )
            )
            lineage = [*lineage, stage[0]]
    return docs
