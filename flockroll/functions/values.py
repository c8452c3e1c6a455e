"""General-purpose expressions for strings, lookup tables, ids and arrays."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    contains,
    equal_null,
    expr,
    lit,
    lower,
    md5,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. An existing ``Column`` is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def null_safe_text_equals(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compare strings exactly, treating null and the empty string as equal. Never returns null."""
    return equal_null(empty_to_null(left), empty_to_null(right))


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a nullable condition, treating null as false."""
    return equal_null(condition, lit(True))


def contains_text(text: ColumnOrName, substring: str) -> Column:
    """Check for a literal substring. The match is case-insensitive but accent-sensitive."""
    return contains(lower(text), lit(substring.lower()))


def sql_literal(value: str | int) -> str:
    """Format a constant as an escaped SQL literal."""
    return (
        str(value)
        if isinstance(value, int)
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def to_sql_list(values: Iterable[str | int]) -> str:
    """Format constants as a parenthesized SQL list for use after ``IN``, ``array`` or ``map``."""
    return f"({', '.join(map(sql_literal, values))})"


def translate(value: ColumnOrName, mapping: Mapping[str, str | int]) -> Column:
    """Look up a value in a small literal map, returning null if the key is missing."""
    return try_element_at(
        expr(f"map{to_sql_list(chain(*mapping.items()))}"), column(value)
    )


def vocabulary_sort_key(value: ColumnOrName, vocabulary: Sequence[str]) -> Column:
    """Return the value's index in ``vocabulary`` as a sort key. Unknown values and nulls tie for last."""
    index_by_term = {term: index for index, term in enumerate(vocabulary)}
    return coalesce(translate(value, index_by_term), lit(len(vocabulary)))


def deterministic_uuid(namespace: str, *key_cols: ColumnOrName) -> Column:
    """Generate a name-based UUID, so task retries and reruns assign the same id to a new row."""
    digest = md5(concat_ws("|", lit(namespace), *key_cols))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def collect_sorted_list(
    item: ColumnOrName, *keys: ColumnOrName, where: Column | None = None
) -> Column:
    """Aggregate a group's items into an array sorted ascending by ``keys``, optionally filtered by ``where``."""
    sort_keys = [column(key).alias(f"key_{index}") for index, key in enumerate(keys)]
    entry = struct(*sort_keys, column(item).alias("item"))
    return sort_array(collect_list(entry if where is None else when(where, entry)))[
        "item"
    ]


def or_empty(items: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())
