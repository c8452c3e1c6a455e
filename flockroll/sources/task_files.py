"""Distribute files to tasks and open them there, for formats and file copies that Spark has no reader or writer for."""

import re
from urllib.parse import quote, unquote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from flockroll.operators.skew import skew_join

# Maps Hadoop object store URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def case_insensitive_glob(*extensions: str) -> str:
    """Build a glob that matches file names with any of the given extensions, ignoring case."""
    patterns = (
        "".join(f"[{letter}{letter.upper()}]" for letter in extension)
        for extension in extensions
    )
    return f"*.{{{','.join(patterns)}}}"


def list_files(spark: SparkSession, folder: str | list[str], pattern: str) -> DataFrame:
    """Recursively list files matching a glob, with the ``path`` to open and the ``file`` URI that scans report."""
    listing_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    # No file is opened, so coalesce to avoid the overhead of Spark's default of one task per few dozen files.
    return listing_df.selectExpr("path", "_metadata.file_path AS file").coalesce(
        spark.sparkContext.defaultParallelism
    )


def filter_by_files(df: DataFrame, files_df: DataFrame | None) -> DataFrame:
    """Return the rows whose ``file`` is in ``files_df``, or all rows if ``files_df`` is None."""
    return df if files_df is None else skew_join(df, files_df, ["file"], "left_semi")


def collect_scan_paths(files_df: DataFrame) -> list[str]:
    """Collect each distinct ``file`` as a glob-escaped path that matches only that file.

    Spark plans every scan from a file list anyway, and this list is smaller than the full folder listing.
    """
    uris = files_df.select("file").distinct().toArrow()["file"].to_pylist()
    return sorted(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris)


def open_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI such as ``hdfs://host/data`` to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
