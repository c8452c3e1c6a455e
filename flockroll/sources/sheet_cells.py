"""Decode worksheet XML cells into the strings a CSV export would contain, using built-in Spark functions.

Cell XML is flat enough to parse with regular expressions, which are faster here than ``from_xml``.
"""

from pyspark.sql import DataFrame

from flockroll.functions.values import to_sql_list
from flockroll.schemas import CELL_HEADERS

# These two characters are invalid in XML, so they are safe delimiters for cells and their fields.
_NEXT_CELL, _NEXT_PART = "\x01", "\x02"

_TAG_OPEN_PATTERN = r"<(?:\w++:)?"
_CELL_TAG_PATTERN = (
    rf"{_TAG_OPEN_PATTERN}c(?:\s++(?:r=.([A-Z]++)|t=.(\w++)|s=.(\d++))?[^\s>]*+)*/?>"
)
_CDATA_PATTERN = r"<!\[CDATA\[.*?]]>"
# Strips all markup and phonetic hints, keeping only the content of values and text runs.
_MARKUP_PATTERN = (
    rf"(?s)<(?:(?:\w++:)?(?:[vt](?:\s[^>]*+)?(?<!/)>((?:[^<]++|{_CDATA_PATTERN})*+)<|rPh\b.*?</(?:\w++:)?rPh))?"
    rf"[^<{_NEXT_CELL}]*+"
)
_LETTERS, _KIND, _STYLE, _CONTENT = (f"cell[{index}]" for index in range(4))

_DECODE_ENTITY_SQL = """CASE
    WHEN startswith(part, '<') THEN substr(part, 10, length(part) - 12)
    WHEN startswith(part, '&#') THEN decode(
        unhex(lpad(conv(translate(part, '&#x;', ''), IF(contains(part, 'x'), 16, 10), 16), 8, '0')), 'UTF-32')
    ELSE decode(part, '&lt;', '<', '&gt;', '>', '&amp;', '&', '&quot;', '"', '&apos;', chr(39), part)
END"""
# Characters that are invalid in XML are escaped as _xHHHH_ UTF-16 code units.
_DECODE_ESCAPE_SQL = "IF(startswith(part, '_x'), decode(unhex(translate(part, '_x', '')), 'UTF-16BE'), part)"

# Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
_EXCEL_EPOCH_SQL = f"IF(from_1904, DATE '1904-01-01', IF(double({_CONTENT}) < 60, DATE '1899-12-31', DATE '1899-12-30'))"


def _replace_matches_sql(text: str, pattern: str, replacement: str) -> str:
    return f"array_join(transform(regexp_extract_all({text}, r'{pattern}', 0), part -> {replacement}), '')"


def _cell_value_sql() -> str:
    """Build SQL that converts a ``cell`` of any type to a string."""
    text = _replace_matches_sql(
        _CONTENT, rf"(?s)[^&<]++|&#?\w++;|{_CDATA_PATTERN}|&", _DECODE_ENTITY_SQL
    )
    text = _replace_matches_sql(
        text, r"(?:_x\p{XDigit}{4}_)++|[^_]++|_", _DECODE_ESCAPE_SQL
    )
    is_escaped = " OR ".join(
        f"contains({_CONTENT}, '{marker}')" for marker in ("&", "<", "_x")
    )
    error_message = f"'Cannot read the number ' || {_CONTENT} || ' in ' || file"
    return f"""CASE
        WHEN cell IS NULL OR {_CONTENT} = '' OR {_KIND} = 'e' THEN NULL
        WHEN {_KIND} IN ('inlineStr', 's', 'str') THEN IF({is_escaped}, {text}, {_CONTENT})
        WHEN {_KIND} = 'd' THEN substring_index({_CONTENT}, 'T', 1)
        WHEN {_KIND} = 'b' THEN IF({_CONTENT} = '1', 'True', 'False')
        WHEN try_cast({_CONTENT} AS double) IS NULL THEN raise_error({error_message})
        WHEN array_contains(date_styles, {_STYLE}) THEN string(date_add({_EXCEL_EPOCH_SQL}, int(double({_CONTENT}))))
        ELSE format_number(double({_CONTENT}), '0.{"#" * 30}')
    END"""


def _parse_cells_sql(row_xml: str) -> str:
    """Build SQL that parses a row's XML into cells, each an array of column letters, type, style and content."""
    # The empty tag ensures that any whitespace after a cell's opening tag is stripped with the markup.
    cell_prefix = _NEXT_CELL + _NEXT_PART.join(["$1", "$2", "$3", "<>"])
    stripped = f"regexp_replace(regexp_replace({row_xml}, r'{_CELL_TAG_PATTERN}', '{cell_prefix}'), r'{_MARKUP_PATTERN}', '$1')"
    return f"transform(slice(split({stripped}, '{_NEXT_CELL}'), 2, {2**20}), cell -> split(cell, '{_NEXT_PART}'))"


def _column_numbers_sql(cells: str) -> str:
    """Build SQL for each cell's 1-based column number. A cell without a reference follows the previous cell."""
    number = " + ".join(
        f"ascii(substr({_LETTERS}, {-1 - index}, 1)) % 32 * {26**index}"
        for index in range(3)
    )
    explicit = f"transform({cells}, cell -> {number})"
    merge_fn = "(before, own) -> array_append(before, IF(own > 0, own, coalesce(try_element_at(before, -1), 0) + 1))"
    inferred = f"aggregate({explicit}, CAST(array() AS array<int>), {merge_fn})"
    return f"IF(exists({cells}, cell -> {_LETTERS} = ''), {inferred}, {explicit})"


def _add_non_inlined_column(rows: DataFrame, name: str, value: str) -> DataFrame:
    """Add a column that the optimizer cannot inline into a lambda, where it would be recomputed for every cell."""
    return rows.selectExpr("*", f"explode_outer(array({value})) AS {name}")


def decode_pieces(chunks_df: DataFrame) -> DataFrame:
    """Decode sheet chunks into one row per non-header entry of ``row_numbers``, with a string column per export cell.

    Shared string indexes in each chunk's ``xml`` and ``header`` must already be replaced with their values.
    Headers are trimmed, and the last of any duplicates is used. Empty cells and error cells are null.
    """
    headers = rf"transform(reverse(header_cells), cell -> regexp_replace({_cell_value_sql()}, r'(?U)^\s+|\s+$', ''))"
    expected_headers = f"array{to_sql_list(CELL_HEADERS.values())}"
    columns = f"transform({expected_headers}, name -> get(places, int(array_position(headers, name)) - 1))"
    rows = rf"slice(split(xml, r'{_TAG_OPEN_PATTERN}row\b'), 2, size(row_numbers))"
    selected_cells = "transform(columns, number -> get(cells, int(array_position(numbers, number)) - 1))"
    return (
        _add_non_inlined_column(chunks_df, "header_cells", _parse_cells_sql("header"))
        .transform(_add_non_inlined_column, "headers", headers)
        .transform(
            _add_non_inlined_column,
            "places",
            f"reverse({_column_numbers_sql('header_cells')})",
        )
        .transform(_add_non_inlined_column, "columns", columns)
        .selectExpr(
            "*",
            f"inline_outer(arrays_zip(row_numbers, {rows})) AS (sheet_row, row_xml)",
        )
        .filter("sheet_row != header_row")
        .transform(_add_non_inlined_column, "cells", _parse_cells_sql("row_xml"))
        .transform(_add_non_inlined_column, "numbers", _column_numbers_sql("cells"))
        .transform(
            _add_non_inlined_column,
            "decoded",
            f"transform({selected_cells}, cell -> {_cell_value_sql()})",
        )
        .selectExpr(
            "file",
            "sheet",
            f"columns[{list(CELL_HEADERS).index('full_name')}] IS NOT NULL AS has_name_column",
            "sheet_row",
            *(f"decoded[{index}] AS {name}" for index, name in enumerate(CELL_HEADERS)),
        )
    )
