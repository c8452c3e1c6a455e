"""Read roster exports from XLSX workbooks.

Spark has no XLSX reader, and a zipped sheet can only be decompressed sequentially. One task per
workbook therefore decompresses the selected sheets and splits their XML into chunks (pieces) of whole
rows, which is cheap. The chunks of a long workbook are repartitioned so that its cells are decoded in
parallel; a short one is decoded without a shuffle. Cells are returned as strings, and are parsed
downstream by the same expressions as every other export.

Most string cells store an index into the workbook's shared strings table. The decompressing task
resolves them in memory only if the table's measured size is small. Otherwise Spark joins it to the chunks.
"""

import posixpath
import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import IO
from xml.etree.ElementTree import Element, fromstring
from xml.sax.saxutils import escape
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flockroll.operators.skew import skew_join
from flockroll.session import task_count
from flockroll.sources.scratch import stage, stage_and_measure
from flockroll.sources.sheet_cells import decode_pieces
from flockroll.sources.task_files import (
    filter_by_files,
    case_insensitive_glob,
    list_files,
    open_location,
)

PIECE_BYTES = 256 << 10
# A workbook's chunks are repartitioned if its selected sheets produce more than this many.
MAX_BUFFERED_PIECES = 32
# Maximum size of the shared strings XML that a single task loads into memory.
MAX_HELD_BYTES = 64 << 20

SHARED_STRINGS_PATH = "xl/sharedStrings.xml"
SIZE_SCHEMA = pa.schema(
    {"file": pa.string(), "text_bytes": pa.int64(), "sheet_bytes": pa.int64()}
)
# A batch of consecutive shared strings, with the index of the first.
SHARED_STRINGS_SCHEMA = pa.schema(
    {"file": pa.string(), "first": pa.int64(), "texts": pa.list_(pa.binary())}
)

# A sheet chunk, with all the metadata needed to decode it.
PIECE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "sheet": pa.string(),
        "row_numbers": pa.list_(pa.int64()),
        "xml": pa.string(),
        "date_styles": pa.list_(pa.string()),
        "from_1904": pa.bool_(),
        "header": pa.string(),
        "header_row": pa.int64(),
    }
)

# A sheet name, a regex matching any number of sheet names, or None for the active sheet.
SheetSelector = str | re.Pattern | None

# The built-in number formats that display a date (ECMA-376 part 1, 18.8.30).
DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 37), *range(50, 59)}

_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
_ROW_NUMBER_PATTERN = re.compile(rb"""<(?:\w+:)?row\b(?:[^>]*?\sr=["'](\d+))?""")
_SHARED_STRING_PATTERN = re.compile(
    rb"""(t=["']s["'][^>]*>\s*<(?:\w+:)?v>)\s*(\d+)\s*"""
)


def _split_xml(
    stream: IO[bytes], element_path: list[str], piece_bytes: int
) -> Iterator[bytes]:
    """Split an XML document into smaller documents on its repeated element, the last in ``element_path``."""
    *parents, item_tag = (name.encode() for name in element_path)
    buffer = b""
    while not (match := re.search(rb"<((?:\w+:)?)%b[\s/>]" % item_tag, buffer)):
        if not (block := stream.read(piece_bytes)):
            return
        buffer += block
    head = buffer[: match.start()]
    buffer = buffer[match.start() :]
    prefix = match[1]
    tail = b"".join(b"</%b%b>" % (prefix, name) for name in reversed(parents))
    while block := stream.read(piece_bytes):
        items, closing_tag, rest = buffer.rpartition(b"</%b%b>" % (prefix, item_tag))
        if closing_tag:
            yield head + items + closing_tag + tail
        buffer = rest + block
    yield head + buffer


def _extract_shared_string(item: Element) -> bytes:
    """Return an XML-escaped shared string, concatenating its rich text runs and dropping phonetic hints."""
    runs = (
        item
        if len(item) == 1 and not len(item[0])
        else item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
    return escape("".join(run.text or "" for run in runs), {"\r": "&#13;"}).encode()


def _measure_workbook(choice: SheetSelector, archive: ZipFile) -> Iterator[dict]:
    sheets = _resolve_sheet_paths(
        archive, fromstring(archive.read("xl/workbook.xml")), choice
    )
    yield {
        "text_bytes": sum(
            entry.file_size
            for entry in archive.infolist()
            if entry.filename == SHARED_STRINGS_PATH
        ),
        "sheet_bytes": sum(archive.getinfo(path).file_size for _, path in sheets),
    }


def _read_shared_strings(piece_bytes: int, archive: ZipFile) -> Iterator[dict]:
    if SHARED_STRINGS_PATH not in archive.namelist():
        return
    with archive.open(SHARED_STRINGS_PATH) as stream:
        offset = 0
        for chunk in _split_xml(stream, ["sst", "si"], piece_bytes):
            strings = [
                _extract_shared_string(item)
                for item in fromstring(chunk).findall("{*}si")
            ]
            yield {"first": offset, "texts": strings}
            offset += len(strings)


def _inline_shared_strings(
    strings: list[bytes] | dict[int, bytes], xml: bytes
) -> bytes:
    return _SHARED_STRING_PATTERN.sub(
        lambda match: match[1] + strings[int(match[2])], xml
    )


def _read_date_styles(archive: ZipFile) -> list[str]:
    if "xl/styles.xml" not in archive.namelist():
        return []
    styles = fromstring(archive.read("xl/styles.xml"))
    date_formats = DATE_FORMAT_IDS | {
        int(custom.get("numFmtId"))
        for custom in styles.findall("{*}numFmts/{*}numFmt")
        if re.search(
            "[dy]",
            _FORMAT_LITERAL_PATTERN.sub("", custom.get("formatCode")),
            re.IGNORECASE,
        )
    }
    cell_styles = styles.findall("{*}cellXfs/{*}xf")
    return [
        str(index)
        for index, style in enumerate(cell_styles)
        if int(style.get("numFmtId", 0)) in date_formats
    ]


def _resolve_sheet_paths(
    archive: ZipFile, workbook: Element, choice: SheetSelector
) -> Iterator[tuple[str, str]]:
    """Yield the name and archive path of each selected sheet."""
    sheets = {
        sheet.get("name"): sheet for sheet in workbook.findall("{*}sheets/{*}sheet")
    }
    view = workbook.find("{*}bookViews/{*}workbookView")
    active = list(sheets)[0 if view is None else int(view.get("activeTab", 0))]
    targets = {
        rel.get("Id"): rel.get("Target")
        for rel in fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    }
    for name in (
        filter(choice.search, sheets)
        if isinstance(choice, re.Pattern)
        else [choice or active]
    ):
        rel_id = next(
            value for key, value in sheets[name].items() if key.endswith("}id")
        )
        yield name, posixpath.normpath(posixpath.join("/xl", targets[rel_id])).lstrip(
            "/"
        )


def _split_sheet(
    stream: IO[bytes], strings: list[bytes] | None, metadata: dict, piece_bytes: int
) -> Iterator[dict]:
    """Yield a sheet's chunks, normalizing line endings per the XML spec and inlining shared strings if provided."""
    row_number = 0
    for xml in _split_xml(stream, ["worksheet", "sheetData", "row"], piece_bytes):
        if not xml.rstrip().endswith(b"worksheet>"):
            raise SyntaxError("the sheet is cut short")
        row_numbers = [
            row_number := int(explicit or row_number + 1)
            for explicit in _ROW_NUMBER_PATTERN.findall(xml)
        ]
        xml = xml.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
        xml = xml if strings is None else _inline_shared_strings(strings, xml)
        if "header" not in metadata:
            metadata["header_row"], metadata["header"] = (
                row_numbers[0],
                _ROW_NUMBER_PATTERN.split(xml, 2)[2],
            )
        yield metadata | {"row_numbers": row_numbers, "xml": xml}


def _pieces(
    choice: SheetSelector, piece_bytes: int, archive: ZipFile, hold_texts: bool
) -> Iterator[dict]:
    workbook = fromstring(archive.read("xl/workbook.xml"))
    strings = (
        [
            text
            for batch in _read_shared_strings(piece_bytes, archive)
            for text in batch["texts"]
        ]
        if hold_texts
        else None
    )
    from_1904 = any(
        settings.get("date1904") in ("1", "true")
        for settings in workbook.findall("{*}workbookPr")
    )
    metadata = {"date_styles": _read_date_styles(archive), "from_1904": from_1904}
    for name, path in _resolve_sheet_paths(archive, workbook, choice):
        with archive.open(path) as stream:
            yield from _split_sheet(
                stream, strings, metadata | {"sheet": name}, piece_bytes
            )


def _map_workbooks(
    sheet: SheetSelector,
    read: Callable,
    schema: pa.Schema,
    listings: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for uri in (uri for listing in listings for uri in listing["file"].to_pylist()):
        filesystem, path = open_location(uri)
        try:
            with filesystem.open_input_file(path) as stream, ZipFile(stream) as archive:
                for row in read(archive):
                    yield pa.RecordBatch.from_pylist([row | {"file": uri}], schema)
        except (BadZipFile, LookupError, SyntaxError) as error:
            raise ValueError(
                f"Cannot read sheet {sheet or '(active)'} of {uri}: {error!r}"
            ) from error


def _inline_batch_strings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        strings = dict(chunk["texts"] or ())
        try:
            inlined = {
                name: _inline_shared_strings(strings, chunk[name].encode())
                for name in ("xml", "header")
            }
        except KeyError as error:
            raise ValueError(
                f"Cannot read {chunk['file']}: it has no shared text {error}"
            ) from error
        yield pa.RecordBatch.from_pylist([chunk | inlined], PIECE_SCHEMA)


def _join_shared_strings(chunks_df: DataFrame, strings_df: DataFrame) -> DataFrame:
    """Join each chunk to only the shared strings it references, and inline them into its XML."""
    chunks_df = stage(chunks_df.withColumn("piece", monotonically_increasing_id()))
    indexes = regexp_extract_all(
        concat("header", "xml"), lit(_SHARED_STRING_PATTERN.pattern.decode()), 2
    )
    refs_df = chunks_df.select(
        "piece",
        "file",
        explode(array_distinct(indexes.cast("array<bigint>"))).alias("number"),
    )
    strings_df = strings_df.repartition(
        task_count(strings_df.sparkSession), "file", "first"
    )
    strings_df = strings_df.selectExpr("*", "posexplode(texts)").selectExpr(
        "file", "first + pos AS number", "col AS text"
    )
    string_map = map_from_entries(collect_list(struct("number", "text"))).alias("texts")
    lookup_df = (
        skew_join(refs_df, strings_df, ["number", "file"])
        .groupBy("piece")
        .agg(string_map)
    )
    return chunks_df.join(lookup_df, "piece", "left").mapInArrow(
        _inline_batch_strings, from_arrow_schema(PIECE_SCHEMA)
    )


def read_workbooks(
    spark: SparkSession,
    folder: str,
    sheet: SheetSelector = None,
    files_df: DataFrame | None = None,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Read the selected sheets (default: the active one) of a folder's workbooks, optionally limited to ``files_df``.

    Each row has ``file``, ``sheet``, ``sheet_row``, a per-sheet ``has_name_column`` flag, and one string
    column per export cell, matched by trimmed header.
    """

    def scan_workbooks(
        workbooks_df: DataFrame, read: Callable, schema: pa.Schema
    ) -> DataFrame:
        repartitioned_df = workbooks_df.repartition(task_count(spark), "file")
        return repartitioned_df.mapInArrow(
            partial(_map_workbooks, sheet, read, schema), from_arrow_schema(schema)
        )

    def read_chunks(workbooks_df: DataFrame, hold_texts: bool = True) -> DataFrame:
        return scan_workbooks(
            workbooks_df,
            partial(_pieces, sheet, piece_bytes, hold_texts=hold_texts),
            PIECE_SCHEMA,
        )

    def read_and_repartition(workbooks_df: DataFrame, hold_texts: bool) -> DataFrame:
        return read_chunks(workbooks_df, hold_texts).repartition(
            task_count(spark), "file", "sheet", "row_numbers"
        )

    workbooks_df = filter_by_files(
        list_files(spark, folder, case_insensitive_glob("xlsx")), files_df
    ).selectExpr("path AS file")
    has_large_strings = col("text_bytes") > MAX_HELD_BYTES
    has_long_sheets = ~has_large_strings & (
        col("sheet_bytes") > MAX_BUFFERED_PIECES * piece_bytes
    )
    sizes_df = scan_workbooks(
        workbooks_df, partial(_measure_workbook, sheet), SIZE_SCHEMA
    )
    workbooks_df, counts = stage_and_measure(
        sizes_df, large=count_if(has_large_strings), long=count_if(has_long_sheets)
    )
    chunks_df = read_chunks(workbooks_df.where(~has_large_strings & ~has_long_sheets))
    if counts["long"]:
        chunks_df = chunks_df.union(
            read_and_repartition(workbooks_df.where(has_long_sheets), hold_texts=True)
        )
    if counts["large"]:
        strings_df = scan_workbooks(
            workbooks_df.where(has_large_strings),
            partial(_read_shared_strings, piece_bytes),
            SHARED_STRINGS_SCHEMA,
        )
        chunks_df = chunks_df.union(
            _join_shared_strings(
                read_and_repartition(
                    workbooks_df.where(has_large_strings), hold_texts=False
                ),
                strings_df,
            )
        )
    return decode_pieces(chunks_df)
