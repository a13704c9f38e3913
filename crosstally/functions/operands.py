"""Coerce a column of any type to the operand type that a comparison method expects.

Strings are parsed, and values that cannot be converted become null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from crosstally.functions.parsing import (
    finite_or_null,
    parse_boolean,
    parse_list,
    parse_number,
    parse_time,
)
from crosstally.functions.text import item_set, trimmed, valid_regex_or_null

Reader = Callable[[Column, DataType], Column]

TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def as_text(value: Column, data_type: DataType) -> Column:
    """Convert to a string, formatting integers as plain digits."""
    return value if isinstance(data_type, StringType) else value.cast("string")


def as_number(value: Column, data_type: DataType) -> Column:
    """Convert exact numeric types to a decimal and anything else to a finite double."""
    if isinstance(data_type, DecimalType):
        return value
    if isinstance(data_type, IntegralType):
        return value.cast("decimal(19,0)")
    if isinstance(data_type, FractionalType):
        return finite_or_null(value.cast("double"))
    return parse_number(trimmed(as_text(value, data_type)))


def as_time(value: Column, data_type: DataType) -> Column:
    """Convert to a timestamp without time zone."""
    if isinstance(data_type, TIME_TYPES):
        return value.cast("timestamp_ntz")
    return parse_time(trimmed(as_text(value, data_type)))


def as_flag(value: Column, data_type: DataType) -> Column:
    """Convert to a boolean."""
    return (
        value
        if isinstance(data_type, BooleanType)
        else parse_boolean(trimmed(as_text(value, data_type)))
    )


def as_list(value: Column, data_type: DataType) -> Column:
    """Convert to an array of strings."""
    if isinstance(data_type, ArrayType):
        return value.cast("array<string>")
    return parse_list(trimmed(as_text(value, data_type)))


def as_set(value: Column, data_type: DataType) -> Column:
    """Convert to an array of distinct, non-null strings."""
    return item_set(as_list(value, data_type))


def as_pattern(value: Column, data_type: DataType) -> Column:
    """Convert to a regex pattern, or null if it does not compile."""
    return valid_regex_or_null(as_text(value, data_type))


def as_presence(value: Column, data_type: DataType) -> Column:
    """Replace non-null values with true, to avoid shuffling large values just for a null check."""
    return when(value.isNotNull(), True)


def _get_reader_for_type(data_type: DataType) -> Reader:
    type_readers = (
        (NumericType, as_number),
        (TIME_TYPES, as_time),
        (BooleanType, as_flag),
        (ArrayType, as_list),
    )
    return next(
        (reader for types, reader in type_readers if isinstance(data_type, types)),
        as_text,
    )


def get_common_reader(type_a: DataType, type_b: DataType) -> Reader:
    """Choose a shared conversion: a string takes the other side's type; incompatible types fall back to string."""
    typed_readers = {_get_reader_for_type(type_a), _get_reader_for_type(type_b)} - {
        as_text
    }
    return typed_readers.pop() if len(typed_readers) == 1 else as_text
