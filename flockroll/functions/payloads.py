"""Strict parsing of JSON request payloads."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    is_variant_null,
    json_array_length,
    lit,
    lower,
    schema_of_variant,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from flockroll.functions.values import ColumnOrName, column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: ColumnOrName, *fields: str) -> Column:
    """Parse the given fields into a struct of strings. Return null unless ``text`` is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the input is
    parsed twice, wrapped in an object and in an array: trailing content invalidates at least one of the two.
    """
    fields_ddl = ", ".join(f"{field}: string" for field in fields)
    wrapped_object = from_json(
        concat(lit('{"body":'), text, lit("}")),
        f"map<string, struct<{fields_ddl}>>",
        STRICT_JSON_OPTIONS,
    )
    value_count = json_array_length(concat(lit("["), text, lit("]")))
    return when(value_count == 1, try_element_at(wrapped_object, lit("body")))


def parse_json_booleans(text: ColumnOrName, *fields: str) -> Column:
    """Parse the given fields of a JSON object into a struct. Values other than JSON booleans become null."""
    return from_json(
        text, ", ".join(f"{field} boolean" for field in fields), STRICT_JSON_OPTIONS
    )


def parse_json_array(text: ColumnOrName, element_type: str = "string") -> Column:
    """Parse a JSON array into a typed array for use with ``explode`` or, for struct elements, ``inline``."""
    return from_json(text, f"array<{element_type}>", STRICT_JSON_OPTIONS)


def parse_json_variant(text: ColumnOrName) -> Column:
    """Parse any JSON into a VARIANT. Return null unless ``text`` is exactly one value (see ``parse_json_object``)."""
    wrapped_array = try_parse_json(concat(lit("["), text, lit("]")))
    wrapped_object = try_parse_json(concat(lit('{"body":'), text, lit("}")))
    return when(
        wrapped_array.isNotNull(), try_variant_get(wrapped_object, "$.body", "variant")
    )


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a VARIANT: object, array, string, number, boolean or null."""
    value, variant_schema = column(value), schema_of_variant(value)
    return (
        when(value.isNull() | is_variant_null(value), "null")
        .when(value.try_cast("map<string, variant>").isNotNull(), "object")
        .when(value.try_cast("array<variant>").isNotNull(), "array")
        .when(variant_schema.isin("STRING", "BOOLEAN"), lower(variant_schema))
        .otherwise("number")
    )
