"""Split the row array of a large JSON dump file at row boundaries so that it can be read in parallel.

Whether a comma separates two rows depends on all preceding quotes and brackets. Each task therefore summarizes a
block for two cases: starting outside a string and starting inside one. Cumulative sums over the summaries resolve
each block's actual case and initial nesting depth, and thus whether its candidate comma is a valid split point.
This does not require line breaks, and leaves JSON parsing to Spark.
"""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flockroll.session import task_count
from flockroll.sources.scratch import stage
from flockroll.sources.task_files import open_location

# Number of bytes at the start of a file to search for the row array.
HEAD_BYTES = 1 << 20
LOOK_BACK_BYTES = 1 << 12

ARRAY_SCHEMA = "path string, length bigint, start bigint, is_wrapped boolean"
# Nesting depths are relative to the block start. ``comma`` is the offset of the block's first comma at minimum depth.
BLOCK_SUMMARY_SCHEMA = "path string, start bigint, quotes bigint, cases array<struct<rise: bigint, lowest: bigint, comma: bigint>>"


def _map_files(
    df: DataFrame, func: Callable[[dict, pa.NativeFile], Iterator[dict]], schema: str
) -> DataFrame:
    """Repartition ``df`` and call ``func`` with each row and the open file at its ``path``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            filesystem, path = open_location(row["path"])
            with filesystem.open_input_file(path) as file:
                yield pa.RecordBatch.from_pylist(list(func(row, file)), arrow_schema)

    return df.repartition(task_count(df.sparkSession), *df.columns).mapInArrow(
        process_batches, schema
    )


def _find_array(key: str, row: dict, file: pa.NativeFile) -> Iterator[dict]:
    head = file.read(HEAD_BYTES)
    for match in re.finditer(rb'\A[^\[{]*\[|("%b"\s*:\s*\[)' % key.encode(), head):
        with suppress(ValueError):
            parsed_prefix = json.loads(
                head[: match.end()].decode("utf-8-sig") + ("]}" if match[1] else "]")
            )
            if not match[1] or parsed_prefix.get(key) == []:
                yield row | {"start": match.end(), "is_wrapped": bool(match[1])}
                return


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    backslash_start = offset
    while chunk := file.read_at(
        min(backslash_start, LOOK_BACK_BYTES), max(backslash_start - LOOK_BACK_BYTES, 0)
    ):
        stripped_length = len(chunk.rstrip(b"\\"))
        backslash_start -= len(chunk) - stripped_length
        if stripped_length:
            break
    return (offset - backslash_start) % 2 == 1


def _summarize_block(
    block_bytes: int, block: dict, file: pa.NativeFile
) -> Iterator[dict]:
    text = file.read_at(block_bytes, block["start"])
    text = b"_" + text[1:] if _is_escaped(file, block["start"]) else text
    data = np.frombuffer(text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    token_offsets = np.flatnonzero(np.isin(data, list(b'",[]{}')))
    tokens = data[token_offsets]
    is_quote = tokens == ord('"')
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int8) - np.isin(
        tokens, list(b"]}")
    )
    cases = []
    for parity in (0, 1):
        is_outside_string = np.cumsum(is_quote) % 2 == parity
        depths = np.cumsum(np.append(0, depth_deltas * is_outside_string))
        comma_offsets = token_offsets[
            is_outside_string & (tokens == ord(",")) & (depths[1:] == depths.min())
        ]
        first_comma = (
            block["start"] + int(comma_offsets[0]) if len(comma_offsets) else None
        )
        cases.append(
            {"rise": int(depths[-1]), "lowest": int(depths.min()), "comma": first_comma}
        )
    yield block | {"quotes": int(is_quote.sum()), "cases": cases}


def _find_split_offsets(arrays: DataFrame, block_bytes: int) -> DataFrame:
    """Find each slice's ``start`` except a file's first: just after a row-separating comma, at most one per block."""
    blocks = arrays.selectExpr(
        "path", f"explode(sequence(start, length, {int(block_bytes)})) AS start"
    )
    window = Window.partitionBy("path").orderBy("start")
    return (
        _map_files(blocks, partial(_summarize_block, block_bytes), BLOCK_SUMMARY_SCHEMA)
        .withColumn(
            "parity", ((F.sum("quotes").over(window) - col("quotes")) % 2).cast("int")
        )
        .selectExpr("path", "start", "inline(array(cases[parity]))")
        .withColumn("lowest", F.sum("rise").over(window) - col("rise") + col("lowest"))
        .withColumn("is_in_array", F.min("lowest").over(window) >= 0)
        .where("is_in_array AND lowest = 0 AND comma IS NOT NULL")
        .selectExpr("path", "comma + 1 AS start")
    )


def _read_slice(key: str, row: dict, file: pa.NativeFile) -> Iterator[dict]:
    # The last slice already includes the file's closing brackets.
    end, suffix = (
        (row["next"] - 1, b"]}")
        if row["next"]
        else (row["length"], b"" if row["is_wrapped"] else b"}")
    )
    yield row | {
        "text": b'{"%b":[%b%b'
        % (key.encode(), file.read_at(end - row["start"], row["start"]), suffix)
    }


def find_arrays(files: DataFrame, key: str) -> DataFrame:
    """Find ``files`` (``path``, ``length``) with a UTF-8 JSON array near the start, top-level or under ``key``."""
    return stage(
        _map_files(
            files.select("path", "length"), partial(_find_array, key), ARRAY_SCHEMA
        )
    )


def read_slices(arrays: DataFrame, key: str, block_bytes: int) -> DataFrame:
    """Return each slice's ``path`` and ``text``, a JSON object with about ``block_bytes`` of rows under ``key``."""
    start_offsets = arrays.select("path", "start").union(
        _find_split_offsets(arrays, block_bytes)
    )
    slices = start_offsets.withColumn(
        "next", lead("start").over(Window.partitionBy("path").orderBy("start"))
    )
    read_plan = stage(slices.join(arrays.drop("start"), "path"))
    raw_slices = _map_files(
        read_plan, partial(_read_slice, key), "path string, text binary"
    )
    return raw_slices.withColumn("text", col("text").cast("string"))
