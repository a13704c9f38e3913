"""Naming rules implemented as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    substr,
    substring,
    transform,
    upper,
    when,
)

from crosstally.functions.text import strip_accents, trimmed

# Schema, table and column names must match this pattern to be used in a job.
IDENTIFIER_PATTERN = "[A-Za-z_][A-Za-z0-9_]*"
# One token of a friendly name; an uppercase letter after a lowercase letter or digit starts a new token.
NAME_TOKEN_PATTERN = "[A-Z]+[a-z0-9]*|[a-z0-9]+"
# Prefixes of generated tables, and the separator between the column names in a pair label.
RESULT_PREFIX = "c_results_"
WORK_PREFIX = "w_table_"
LABEL_SEPARATOR = " / "


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the pattern matches the entire string."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def is_identifier(name: Column | str) -> Column:
    """Check whether the name is a valid identifier, without trimming it."""
    return is_full_match(name, IDENTIFIER_PATTERN)


def identifier_verdict(name: Column | str) -> Column:
    """Classify the trimmed name as ``valid``, ``blank``, ``numeric`` or ``invalid``."""
    trimmed_name = trimmed(name)
    return (
        when(is_identifier(trimmed_name), "valid")
        .when(trimmed_name == "", "blank")
        .when(is_full_match(trimmed_name, "[0-9]+"), "numeric")
        .otherwise("invalid")
    )


def tokenize_name(name: Column | str) -> Column:
    """Split a name into lowercase ASCII tokens: ``pesoTotal año`` yields peso, total and ano."""
    tokens = regexp_extract_all(strip_accents(name), lit(NAME_TOKEN_PATTERN), 0)
    return transform(tokens, lambda token: lower(token))


def camel_name(name: Column | str) -> Column:
    """Convert a friendly name to a camelCase identifier, or null if it has no tokens."""

    def capitalize_unless_first(token: Column, position: Column) -> Column:
        rest = substr(token, lit(2))
        return when(position == 0, token).otherwise(
            concat(upper(substring(token, 1, 1)), rest)
        )

    joined = array_join(transform(tokenize_name(name), capitalize_unless_first), "")
    return nullif(regexp_replace(joined, "^(?=[0-9])", "_"), lit(""))


def pair_label(column_a: Column | str, column_b: Column | str) -> Column:
    """Build the user-facing label for a column pair, such as ``PESO / PESO_REAL``."""
    return concat(upper(column_a), lit(LABEL_SEPARATOR), upper(column_b))
