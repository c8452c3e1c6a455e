"""Read and write tables as JSON dump files.

A dump file contains an array of row objects. Older dumps wrap that array in an object, under the key
``snapshot``. A table's dump may span any number of files in either format.
"""

from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)

from flockroll.operators.sizes import count_files
from flockroll.operators.tables import union_all
from flockroll.schemas import Columns, to_ddl
from flockroll.session import task_count
from flockroll.sources.dump_slices import find_arrays, read_slices
from flockroll.sources.task_files import collect_scan_paths
from flockroll.sources.warehouse import JSON_OPTIONS

ENVELOPE_KEY = "snapshot"

# Each file is written by a single task, so the file size bounds the memory needed to write it.
ROWS_PER_FILE = 50_000
# Larger files are read in slices of about this size.
SLICE_BYTES = 16 << 20


def write_json_dump(
    df: DataFrame, path: str, wrapped: bool = False, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Dump a table to a new folder, in files of about ``rows_per_file`` rows."""
    file_count = max(1, ceil(df.count() / rows_per_file))
    num_partitions = min(file_count, task_count(df.sparkSession))
    lines = df.select(to_json(struct("*"), JSON_OPTIONS).alias("line"))
    lines = lines.selectExpr(f"int(pmod(xxhash64(line), {file_count})) AS file", "line")
    # Every partition needs at least one document: an empty one may write a zero-byte file, which is invalid JSON.
    placeholder_rows = df.sparkSession.range(file_count).selectExpr(
        "int(id) AS file", "string(NULL) AS line"
    )
    prefix, suffix = (f'{{"{ENVELOPE_KEY}": [\n', "\n]}") if wrapped else ("[\n", "\n]")
    documents = (
        lines.union(placeholder_rows)
        .withColumn("task", col("file") % num_partitions)
        .repartitionById(num_partitions, "task")
        .groupBy("task", "file")
        .agg(
            concat(
                lit(prefix), array_join(collect_list("line"), ",\n"), lit(suffix)
            ).alias("text")
        )
    )
    documents.select("text").write.option("maxRecordsPerFile", 1).text(path)


def _read_json_files(
    spark: SparkSession, paths: list[str], columns: Columns
) -> DataFrame:
    combined_schema = (
        f"{to_ddl(columns)}, {ENVELOPE_KEY} array<struct<{to_ddl(columns)}>>"
    )
    reader = spark.read.options(
        recursiveFileLookup=True, multiLine=True, mode="FAILFAST", timeZone="UTC"
    )
    return reader.load(paths, "json", combined_schema).selectExpr(
        f"explode(coalesce({ENVELOPE_KEY}, array(struct({', '.join(columns)})))) AS row",
        "_metadata.file_path AS file",
    )


def _parse_json_slices(slices: DataFrame, columns: Columns) -> DataFrame:
    schema = f"{ENVELOPE_KEY} array<struct<{to_ddl(columns)}>>, unreadable string"
    parsed = from_json(
        "text", schema, {"columnNameOfCorruptRecord": "unreadable", "timeZone": "UTC"}
    )
    rows_expr = f"IF(unreadable IS NULL, {ENVELOPE_KEY}, raise_error('Broken JSON or a wrong type in ' || path))"
    # Wrapping from_json in a generator makes Spark parse each slice once rather than once per field.
    return slices.select("path", inline(array(parsed))).selectExpr(
        f"explode({rows_expr}) AS row", "path AS file"
    )


def read_json_dump(
    spark: SparkSession, path: str, columns: Columns, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Read typed rows from a dump file, or from all dump files under a folder.

    UTF-8 files larger than ``slice_bytes`` are split across tasks, even if they have no line breaks.
    A missing or empty file raises immediately. Malformed JSON, a type mismatch or a missing ``id``
    fails the first action on the result, with an error that names the file.
    """
    try:
        listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    except AnalysisException as error:
        raise FileNotFoundError(f"There is no dump at {path}") from error
    file_count = count_files(listing)
    if not file_count:
        raise FileNotFoundError(f"There is no dump file in {path}")
    non_empty_count, max_file_bytes = listing.selectExpr(
        "count_if(length > 0)", "max(length)"
    ).first()
    if non_empty_count < file_count:
        raise ValueError(f"The dump at {path} has a file of zero bytes")

    dfs, unsplit_paths = [], [path]
    if max_file_bytes > slice_bytes:
        files = listing.selectExpr("path", "length", "_metadata.file_path AS file")
        arrays = find_arrays(files.filter(col("length") > slice_bytes), ENVELOPE_KEY)
        dfs.append(
            _parse_json_slices(read_slices(arrays, ENVELOPE_KEY, slice_bytes), columns)
        )
        unsplit_paths = collect_scan_paths(files.join(arrays, "path", "left_anti"))
    if unsplit_paths:
        dfs.append(_read_json_files(spark, unsplit_paths, columns))
    required_id_expr = "coalesce(row.id, raise_error('A row has no id in the dump file ' || file)) AS id"
    return union_all(dfs).selectExpr(
        *(required_id_expr if name == "id" else f"row.{name}" for name in columns)
    )
