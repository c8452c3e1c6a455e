"""Parsing and fingerprinting of export cells.

These functions take and return Spark SQL strings for use with ``selectExpr`` and ``expr``. They are
applied to dozens of columns at once, and building that many expressions from ``Column`` objects takes
longer than running a small import.
"""

from collections.abc import Iterable

from flockroll.schemas import ROSTER_FIELDS

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WHITE_SPACE = r"[\s\h\v]"

# Date formats used in exports: 7 Mar 2011, 2011-3-7 and 3/7/2011.
NAMED_MONTH_DATE_PATTERN = r"\A\d\d? [A-Za-z]{3} (?!0000)\d{4}\z"
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"
MONTH_FIRST_DATE_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"


def parse_text(cell: str) -> str:
    """Convert an empty cell to null, leaving other values unchanged."""
    return f"nullif({cell}, '')"


def parse_flag(cell: str) -> str:
    """Parse yes/no as a boolean, ignoring case and surrounding whitespace. Other values become null."""
    return rf"""CASE
        WHEN {cell} = 'No' THEN false
        WHEN {cell} = 'Yes' THEN true
        WHEN {cell} IS NULL OR {cell} = '' THEN NULL
        WHEN {cell} RLIKE r'(?i)\A{WHITE_SPACE}*no{WHITE_SPACE}*\z' THEN false
        WHEN {cell} RLIKE r'(?i)\A{WHITE_SPACE}*yes{WHITE_SPACE}*\z' THEN true
    END"""


def _parse_standard_date(text: str, month_number: str) -> str:
    year = f"substr({text}, -4)"
    month_and_day = f"replace(substring_index({text}, '/', 2), '/', '-')"
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{NAMED_MONTH_DATE_PATTERN}' THEN concat({year}, '-', string({month_number}), '-', substr({text}, 1, 2))
        WHEN {text} RLIKE r'{ISO_DATE_PATTERN}' THEN {text}
        WHEN {text} RLIKE r'{MONTH_FIRST_DATE_PATTERN}' THEN concat({year}, '-', {month_and_day})
    END AS date)"""


def parse_date(cell: str) -> str:
    """Parse a date in one of the three export formats. Other formats and invalid dates become null.

    Normalizing whitespace and case costs more than parsing, so it is only a fallback for cells that fail to parse.
    """
    fast_path = _parse_standard_date(
        cell, f"find_in_set(substr({cell}, -8, 3), '{','.join(MONTHS)}')"
    )
    month_cases = " ".join(
        f"WHEN tidy RLIKE '(?i){month}' THEN {number}"
        for number, month in enumerate(MONTHS, 1)
    )
    normalized = f"trim(regexp_replace({cell}, r'{WHITE_SPACE}+', ' '))"
    fallback = f"transform(array({normalized}), tidy -> {_parse_standard_date('tidy', f'CASE {month_cases} END')})[0]"
    return f"IF({cell} != '', coalesce({fast_path}, {fallback}), NULL)"


PARSERS = {"boolean": parse_flag, "date": parse_date}


def parse_all(data_type: str, cells: list[str]) -> str:
    """Parse cells of the same data type into an array.

    Inlining the parser once per cell would push a row's generated code past the JVM's JIT
    compilation size limit and halve throughput.
    """
    return f"transform(array({', '.join(cells)}), cell -> {PARSERS[data_type]('cell')})"


def to_string_array(values: Iterable[str]) -> str:
    """Cast typed values to an array of strings: booleans as true or false, dates as yyyy-MM-dd."""
    return f"array({', '.join(f'string({value})' for value in values)})"


def field_text(values: Iterable[str] = tuple(ROSTER_FIELDS)) -> str:
    """Concatenate the roster fields for hashing. One string shuffles much faster than 43 columns."""
    return f"array_join({to_string_array(values)}, '|', '')"


def fingerprint(fields: str = "field_text") -> str:
    """Compute the MD5 of the concatenated ``fields`` and household name, to detect upstream changes to a person."""
    return f"md5({fields} || '|' || coalesce(household_name, ''))"


def field_digest(fields: str = "field_text") -> str:
    """Compute a 64-bit hash of the concatenated ``fields`` only, so it is stable across household renames."""
    return f"xxhash64({fields})"
