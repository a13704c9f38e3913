"""Text cleaning helpers shared by all jobs. Every function propagates nulls unless documented otherwise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    lower,
    nullif,
    reflect,
    regexp_replace,
    split,
    transform,
    try_reflect,
    when,
)

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
COMBINING_ACCENTS = "[\u0300-\u036f]"
KEY_SEPARATOR = "|"

# Makes line feed the only line terminator for '.', '^' and '$', as in Perl.
UNIX_LINES_FLAG = "(?d)"


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return nullif(trimmed(text), lit(""))


def normalized(text: Column | str) -> Column:
    """Trim and lowercase the text, preserving accents and inner whitespace."""
    return lower(trimmed(text))


def strip_accents(text: Column | str) -> Column:
    """Normalize the text to NFD and remove combining accents.

    Spark has no Unicode normalization function, but it bundles ICU for collations. Calling ICU keeps
    the rows inside the JVM.
    """
    decomposed = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(False)
    )
    return when(isnotnull(text), regexp_replace(decomposed, COMBINING_ACCENTS, ""))


def valid_regex_or_null(pattern: Column | str) -> Column:
    """Prepare a user-supplied pattern for Spark's regex functions; return null if it does not compile."""
    regex = concat(lit(UNIX_LINES_FLAG), pattern)
    return when(
        isnotnull(pattern),
        try_reflect(lit("java.util.regex.Pattern"), lit("compile"), regex),
    )


def clean_items(items: Column | str) -> Column:
    """Trim array elements and drop null or blank ones, preserving order and duplicates."""
    return F.filter(
        transform(items, lambda item: trimmed(item)), lambda item: item != ""
    )


def empty_array_if_null(items: Column | str) -> Column:
    """Replace a null string array with an empty array."""
    return coalesce(items, array().cast("array<string>"))


def item_set(items: Column | str) -> Column:
    """Deduplicate a string array and drop null elements."""
    return array_except(items, array(lit(None).cast("string")))


def split_items(text: Column | str, separator: str = ",") -> Column:
    """Split the text on a literal separator into trimmed, non-blank items."""
    escaped_separator = "".join(
        f"\\{char}" if char in r"\.[]{}()*+?^$|" else char for char in separator
    )
    return clean_items(split(text, escaped_separator))


def build_composite_key(*parts: Column) -> Column:
    """Concatenate the parts with ``|``; return null if any part is null or none are given."""
    if not parts:
        return lit(None).cast("string")
    separator = lit(KEY_SEPARATOR)
    return concat(parts[0], *[expr for part in parts[1:] for expr in (separator, part)])


def names_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return array_remove(
        array(*[when(cond, name).otherwise("") for name, cond in conditions.items()]),
        "",
    )
