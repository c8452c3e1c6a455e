"""Read roster CSV exports whose column order and count vary between files.

Spark's CSV reader applies one schema to all files and cannot split a file across tasks in multiline
mode. This module instead reads the files as text blocks and reassembles the lines into records.
Cells are then mapped to columns using each file's own header.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
)

from flockroll.functions.values import collect_sorted_list
from flockroll.operators.skew import skew_join
from flockroll.schemas import CELL_HEADERS
from flockroll.session import with_settings
from flockroll.sources.scratch import stage
from flockroll.sources.task_files import case_insensitive_glob, collect_scan_paths

BLOCK_KEY = ["file", "block"]
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# An RFC 4180 record: each cell is either fully quoted or contains no quotes.
_STRICT_CELL_PATTERN = r'(?:(?:"[^"]*+")++|[^",\n]*+)'
VALID_RECORD_PATTERN = rf"\A{_STRICT_CELL_PATTERN}(?:,{_STRICT_CELL_PATTERN})*+\z"

# Matches a cell and its trailing comma. Group 2 captures the text without any enclosing quotes.
NEXT_CELL_PATTERN = r'\G("?)((?<=")(?:[^"]++|"")*+|(?<!")[^,]*+)\1,'


def _count_char_sql(character: str, text_expr: str) -> str:
    return (
        f"octet_length({text_expr}) - octet_length(replace({text_expr}, '{character}'))"
    )


def _read_lines(spark: SparkSession, folder: str, files: DataFrame | None) -> DataFrame:
    """Read the files as lines, with running counts within each file block.

    A line ends a record if the file's cumulative quote count is even at the end of that line. The count
    from preceding blocks is not yet known, so ``ends`` holds record counts for both even and odd parity.
    """
    window = (
        Window.partitionBy(*BLOCK_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    record_counts = (
        expr(f"count_if(parity = {parity} AND NOT is_blank)").over(window)
        for parity in (0, 1)
    )
    paths = folder if files is None else collect_scan_paths(files)
    # Limit listing parallelism: by default, Spark launches one task per path just to get the file size.
    with with_settings(
        spark, {LISTING_TASKS_SETTING: str(spark.sparkContext.defaultParallelism)}
    ):
        lines = spark.read.text(
            paths,
            lineSep="\n",
            recursiveFileLookup=True,
            pathGlobFilter=case_insensitive_glob("csv"),
        )
    return (
        lines.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "value AS line",
        )
        .selectExpr(
            "*",
            r"line IN ('', '\r') AS is_blank",
            _count_char_sql('"', "line") + " AS quotes",
        )
        .withColumn("parity", (F.sum("quotes").over(window) % 2).cast("int"))
        .withColumn("ends", array(*record_counts))
    )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote parity, count of ``records`` ending in it, and ``records_before`` offset."""
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lines.groupBy(*BLOCK_KEY)
        .agg(
            F.sum("quotes").alias("quotes"),
            expr("array(max(ends[0]), max(ends[1])) AS ends"),
        )
        .withColumn(
            "parity_before",
            (coalesce(F.sum("quotes").over(preceding_blocks), lit(0)) % 2).cast("int"),
        )
        .withColumn("records", expr("ends[parity_before]"))
        .withColumn(
            "records_before", coalesce(F.sum("records").over(preceding_blocks), lit(0))
        )
        .drop("quotes", "ends")
    )


def _assemble_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each record's ``text`` and its position ``seq`` in the file. The header is record 0.

    Only the few multiline records are shuffled. A misplaced quote fails the job, since it would
    otherwise merge separate rows.
    """
    numbered_lines = (
        lines.join(blocks, BLOCK_KEY)
        .withColumn("ends_record", expr("parity = parity_before"))
        .filter("NOT (ends_record AND is_blank)")
        .selectExpr(
            *BLOCK_KEY,
            "place",
            "records_before + ends[parity_before] - int(ends_record) AS seq",
            r"IF(ends_record AND endswith(line, '\r'), left(line, length(line) - 1), line) AS text",
            "ends_record AND quotes % 2 = 0 AS is_whole",
        )
    )
    error_expr = (
        "raise_error('A quote is out of place in row ' || seq || ' of ' || file)"
    )
    multiline_records = (
        numbered_lines.filter("NOT is_whole")
        .groupBy("seq", "file")
        .agg(
            array_join(collect_sorted_list("text", "block", "place"), "\n").alias(
                "text"
            )
        )
        .selectExpr(
            "file",
            "seq",
            f"IF(text RLIKE r'{VALID_RECORD_PATTERN}', text, {error_expr}) AS text",
        )
    )
    return (
        numbered_lines.filter("is_whole")
        .select(*multiline_records.columns)
        .unionByName(multiline_records)
    )


def _split_cells(records: DataFrame) -> DataFrame:
    """Split each record into a ``cells`` array, leaving escaped quotes doubled.

    ``from_csv`` is unsuitable: it needs the column count in advance and drops NUL and anything after U+FFFF.
    """
    return records.withColumn(
        "cells", regexp_extract_all(expr("text || ','"), lit(NEXT_CELL_PATTERN), 2)
    )


def _map_header_positions(headers: DataFrame) -> DataFrame:
    """Return the position of each export column in each file, or null if the column is missing."""
    position_exprs = (
        f"max(position) FILTER (WHERE header = '{header}')"
        for header in CELL_HEADERS.values()
    )
    # With a non-outer explode, Spark infers a filter on the cells and pushes it down to every line of every file.
    return (
        headers.selectExpr("file", "posexplode_outer(cells) AS (position, header)")
        .withColumn("header", regexp_replace("header", r"^[\s\h]+|[\s\h]+$", ""))
        .groupBy("file")
        .agg(expr(f"array({', '.join(position_exprs)}) AS positions"))
    )


def read_csv_exports(
    spark: SparkSession, folder: str, files: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read a folder's CSV exports, or only the given ``files``, and return the rows and per-file summaries.

    Each summary contains ``file``, ``row_count`` and ``has_name_column``.
    Each row contains ``file``, its 1-based position ``seq``, and one column per export cell. Columns are
    matched by trimmed header, using the last occurrence of a duplicate header. Missing columns are null.
    """
    # File splits depend on the available executors, so materialize the lines to keep block boundaries stable.
    lines = stage(_read_lines(spark, folder, files))
    blocks = stage(_compute_block_offsets(lines))
    records = _assemble_records(lines, blocks)
    header_positions = stage(
        _map_header_positions(_split_cells(records.filter("seq = 0")))
    )
    cell_exprs = (
        f"""nullif(replace(get(cells, positions[{index}]), '""', '"'), '') AS {name}"""
        for index, name in enumerate(CELL_HEADERS)
    )
    records_with_positions = skew_join(
        records.filter("seq > 0"), header_positions, ["file"], "left"
    )
    rows = _split_cells(records_with_positions).selectExpr("file", "seq", *cell_exprs)
    row_counts = blocks.groupBy("file").agg(
        expr("greatest(sum(records) - 1, 0) AS row_count")
    )
    has_name_expr = f"positions[{list(CELL_HEADERS).index('full_name')}] IS NOT NULL AS has_name_column"
    return rows, row_counts.join(header_positions, "file", "left").selectExpr(
        "file", "row_count", has_name_expr
    )
