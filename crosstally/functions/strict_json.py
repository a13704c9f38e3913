"""Strict JSON parsing that accepts exactly one valid document.

By default, ``from_json`` allows single quotes and ignores trailing content after the first value, so a
malformed upload could be accepted as valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    ltrim,
    schema_of_variant,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Return true if the text is exactly one valid JSON value, otherwise false or null."""
    # In "[<text>,<sentinel>]" the sentinel is the second element only if the text is exactly one value.
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    return get(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1) == sentinel


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether the text starts with ``bracket``, ignoring leading JSON whitespace."""
    return ltrim(text, lit(" \t\r\n")).startswith(bracket)


def parse_json_array(text: Column, element_type: str) -> Column:
    """Parse a JSON array; return null for anything else."""
    return when(
        starts_with_bracket(text, "[") & is_json(text),
        from_json(text, f"array<{element_type}>", _STRICT_JSON_OPTIONS),
    )


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse a JSON object using ``schema``; return null for anything else."""
    return when(
        starts_with_bracket(text, "{") & is_json(text),
        from_json(text, schema, _STRICT_JSON_OPTIONS),
    )


def json_string(value: Column) -> Column:
    """Extract a JSON string from a variant; return null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Extract a JSON number from a variant as a double; return null for any other type."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )
