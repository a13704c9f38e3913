"""Parse numbers, timestamps, booleans and lists from user-entered text. Invalid input yields null, never an error.

All functions expect trimmed text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

from crosstally.functions.names import is_full_match
from crosstally.functions.strict_json import parse_json_array, parse_json_object
from crosstally.functions.text import clean_items

# Accepted boolean values in Spanish and English.
TRUE_VALUES = ("si", "sí", "s", "yes", "y", "true", "1")
FALSE_VALUES = ("no", "n", "false", "0")

_PLAIN_NUMBER = "[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"
_ISO_TIME = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"
_DAY_FIRST_DATE = "([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4})"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinity with null in a double column."""
    return when(F.abs(number) < float("inf"), number)


def parse_number(text: Column) -> Column:
    """Parse a finite number with an optional decimal point and exponent."""
    return when(
        is_full_match(text, _PLAIN_NUMBER), finite_or_null(text.try_cast("double"))
    )


def parse_time(text: Column) -> Column:
    """Parse a valid date or timestamp such as ``2025-03-14``, ``2025-03-14 08:30:00`` (or with T) or ``14/03/2025``."""
    iso = when(is_full_match(text, _ISO_TIME), text).when(
        is_full_match(text, _DAY_FIRST_DATE),
        regexp_replace(text, _DAY_FIRST_DATE, "$3-$2-$1"),
    )
    return iso.try_cast("timestamp_ntz")


def parse_boolean(text: Column) -> Column:
    """Parse a yes/no value as a boolean, ignoring case."""
    lowercased = lower(text)
    return when(lowercased.isin(*TRUE_VALUES), True).when(
        lowercased.isin(*FALSE_VALUES), False
    )


def parse_measure(text: Column, decimal_mark: str = ".") -> Column:
    """Parse a number with an optional unit, such as ``1,645.10 kg``, into a struct of ``amount`` and ``unit``.

    The thousands separator is whichever of point and comma is not ``decimal_mark``. ``amount`` is null
    if parsing fails. ``unit`` is lowercased, and empty if there is no unit or no amount.
    """
    thousands_sep = "," if decimal_mark == "." else "."
    number_pattern = f"[+-]?(?:[0-9]++|[0-9]{{1,3}}(?:[{thousands_sep}][0-9]{{3}})++)(?:[{decimal_mark}][0-9]++)?"
    measure_pattern = rf"(?s)\A({number_pattern}) *+([^0-9 .,].*)?\z"
    amount_text = replace(regexp_extract(text, measure_pattern, 1), lit(thousands_sep))
    amount = replace(amount_text, lit(decimal_mark), lit(".")).try_cast("double")
    return struct(
        amount.alias("amount"),
        lower(regexp_extract(text, measure_pattern, 2)).alias("unit"),
    )


def parse_json_entries(text: Column) -> Column:
    """Parse a JSON array or ``{"columns": [...]}`` into an array of strings; return null for anything else."""
    entries = coalesce(
        parse_json_array(text, "string"),
        parse_json_object(text, "columns array<string>")["columns"],
    )
    return transform(entries, lambda entry: coalesce(entry, lit("null")))


def parse_list(text: Column) -> Column:
    """Parse a list in either JSON format, falling back to comma-separated values, and drop blank items."""
    return clean_items(coalesce(parse_json_entries(text), split(text, ",")))
