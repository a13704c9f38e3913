"""The 23 comparison methods, each a function of two columns and its options.

Each method expects operands of a specific type (number, string, timestamp, set or boolean); ``operands``
provides the conversions. The result is null if either input is null, except for ``null_check``.
"""

from __future__ import annotations

import inspect
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_size,
    arrow_udf,
    concat,
    datediff,
    greatest,
    length,
    levenshtein,
    lit,
    regexp_like,
    sort_array,
    try_add,
    try_divide,
    try_subtract,
    when,
)
from pyspark.sql.types import DataType, DoubleType

from crosstally.errors import Refused
from crosstally.functions import operands
from crosstally.functions.jaro import jaro_winkler_batch
from crosstally.functions.operands import Reader
from crosstally.functions.text import UNIX_LINES_FLAG, normalized

DEFAULT_METHOD = "math_sub"
FALLBACK_METHOD = "strict_equal"


def decimal_literal(number: float | Decimal) -> Column:
    """Build a decimal literal, so that a tolerance such as 0.01 is exact rather than the nearest double."""
    return lit(Decimal(f"{Decimal(str(number)):f}"))


def math_add(a: Column, b: Column) -> Column:
    """Return a + b."""
    return try_add(a, b)


def math_sub(a: Column, b: Column) -> Column:
    """Return a - b."""
    return try_subtract(a, b)


def reversed_difference(a: Column, b: Column) -> Column:
    """Return b - a."""
    return math_sub(b, a)


def math_diff_abs(a: Column, b: Column) -> Column:
    """Return the absolute value of a - b."""
    return F.abs(math_sub(a, b))


def math_ratio(a: Column, b: Column) -> Column:
    """Return a / b, or null if b is zero."""
    return try_divide(a.cast("double"), b.cast("double"))


def math_diff_pct(a: Column, b: Column) -> Column:
    """Return a - b as a signed percentage of b, or null if b is zero."""
    return math_ratio(math_sub(a, b).cast("double") * 100, b)


def math_tolerance(a: Column, b: Column, *, tolerance: float = 0.01) -> Column:
    """Check whether the numbers differ by at most ``tolerance``."""
    return math_diff_abs(a, b) <= decimal_literal(tolerance)


def equal(a: Column, b: Column) -> Column:
    """Check whether the values are equal."""
    return a == b


def normalized_equal(a: Column, b: Column) -> Column:
    """Check whether the strings are equal after trimming and lowercasing."""
    return (a == b) | (normalized(a) == normalized(b))


def fuzzy_levenshtein(
    a: Column, b: Column, *, threshold: float | None = None
) -> Column:
    """Return 1 - edit distance / max length, or whether it meets ``threshold`` (using exact arithmetic)."""
    distance = when(a == b, 0).otherwise(levenshtein(a, b))
    max_len = greatest(length(a), length(b), lit(1))
    return (
        1 - distance / max_len
        if threshold is None
        else max_len - distance >= max_len * decimal_literal(threshold)
    )


def fuzzy_jaro_winkler(
    a: Column, b: Column, *, threshold: float | None = None
) -> Column:
    """Return the Jaro-Winkler similarity, or whether it meets ``threshold``."""
    # Spark evaluates a Python UDF on every row, so pass empty strings for equal or null pairs, which need no scoring.
    is_different = a != b
    udf_score = arrow_udf(jaro_winkler_batch, DoubleType())(
        *[when(is_different, text).otherwise("") for text in (a, b)]
    )
    score = when(is_different, udf_score).when(~is_different, 1.0)
    return score if threshold is None else score >= float(threshold)


def contains_check(a: Column, b: Column, *, direction: str = "b_in_a") -> Column:
    """Check whether one string is a substring of the other."""
    return {
        "b_in_a": a.contains(b),
        "a_in_b": b.contains(a),
        "either": a.contains(b) | b.contains(a),
    }[direction]


def regex_match(a: Column, b: Column, *, pattern: str | None = None) -> Column:
    """Check whether a matches the regex in b or, if ``pattern`` is given, whether both match it."""
    if pattern is None:
        return regexp_like(a, b)
    return boolean_logic(
        a.rlike(UNIX_LINES_FLAG + pattern), b.rlike(UNIX_LINES_FLAG + pattern)
    )


def date_diff_seconds(a: Column, b: Column) -> Column:
    """Return a - b in seconds, truncated toward zero and independent of the session time zone."""
    return (a - b).cast("bigint")


def date_diff_days(a: Column, b: Column) -> Column:
    """Return a - b in calendar days."""
    return datediff(a.cast("date"), b.cast("date"))


def date_equal(a: Column, b: Column) -> Column:
    """Check whether the timestamps fall on the same calendar day."""
    return date_diff_days(a, b) == 0


def date_tolerance(a: Column, b: Column, *, seconds: float = 60) -> Column:
    """Check whether the timestamps differ by at most ``seconds`` whole seconds."""
    return F.abs(date_diff_seconds(a, b)) <= float(seconds)


def array_intersection(a: Column, b: Column) -> Column:
    """Return the sorted intersection of the two sets."""
    return sort_array(array_intersect(a, b))


def array_difference(a: Column, b: Column) -> Column:
    """Return the sorted symmetric difference of the two sets."""
    return sort_array(concat(array_except(a, b), array_except(b, a)))


def array_jaccard(a: Column, b: Column) -> Column:
    """Return the Jaccard similarity (intersection over union), or 1 if both sets are empty."""
    total_size = array_size(a) + array_size(b)
    intersection_size = array_size(array_intersect(a, b))
    # Avoid a conditional branch so that Spark computes the intersection only once for both uses.
    both_empty = (total_size == 0).cast("int")
    return (intersection_size + both_empty) / (
        total_size - intersection_size + both_empty
    )


def null_check(a: Column, b: Column, *, mode: str = "any") -> Column:
    """Check for nulls on the sides selected by ``mode``: ``any``, ``both``, ``a`` or ``b``."""
    a_is_null, b_is_null = a.isNull(), b.isNull()
    return {
        "any": a_is_null | b_is_null,
        "both": a_is_null & b_is_null,
        "a": a_is_null,
        "b": b_is_null,
    }[mode]


def boolean_logic(a: Column, b: Column, *, op: str = "AND") -> Column:
    """Apply AND, OR or XOR. Unlike SQL's three-valued logic, a null operand always yields null."""
    return when(
        a.isNotNull() & b.isNotNull(), {"AND": a & b, "OR": a | b, "XOR": a != b}[op]
    )


@dataclass(frozen=True)
class Method:
    """A comparison function and its operand conversion, inferred from the column types if ``reader`` is None.

    A ``costly`` method takes longer per row than a shuffle does.
    """

    compare: Callable[..., Column]
    reader: Reader | None
    costly: bool = False

    def readers(
        self, type_a: DataType, type_b: DataType, options: Mapping[str, Any]
    ) -> tuple[Reader, Reader]:
        """Return the operand conversions for side A and side B."""
        if self.compare is regex_match and options.get("pattern") is None:
            return operands.as_text, operands.as_pattern
        reader = self.reader or operands.get_common_reader(type_a, type_b)
        return reader, reader


# Method ids used by saved analyses; the first two are legacy names.
METHODS = {
    "DIFERENCIA": Method(reversed_difference, operands.as_number),
    "IGUALDAD": Method(equal, None),
    "math_add": Method(math_add, operands.as_number),
    "math_sub": Method(math_sub, operands.as_number),
    "math_diff_abs": Method(math_diff_abs, operands.as_number),
    "math_diff_pct": Method(math_diff_pct, operands.as_number),
    "math_tolerance": Method(math_tolerance, operands.as_number),
    "math_ratio": Method(math_ratio, operands.as_number),
    "strict_equal": Method(equal, operands.as_text),
    "normalized_equal": Method(normalized_equal, operands.as_text),
    "fuzzy_levenshtein": Method(fuzzy_levenshtein, operands.as_text, costly=True),
    "fuzzy_jaro_winkler": Method(fuzzy_jaro_winkler, operands.as_text, costly=True),
    "contains_check": Method(contains_check, operands.as_text),
    "regex_match": Method(regex_match, operands.as_text, costly=True),
    "date_diff_seconds": Method(date_diff_seconds, operands.as_time),
    "date_diff_days": Method(date_diff_days, operands.as_time),
    "date_equal": Method(date_equal, operands.as_time),
    "date_tolerance": Method(date_tolerance, operands.as_time),
    "array_intersection": Method(array_intersection, operands.as_set, costly=True),
    "array_difference": Method(array_difference, operands.as_set, costly=True),
    "array_jaccard": Method(array_jaccard, operands.as_set, costly=True),
    "null_check": Method(null_check, operands.as_presence),
    "boolean_logic": Method(boolean_logic, operands.as_flag),
}


def _is_valid_tolerance(value: Any) -> bool:
    return (
        isinstance(value, (int, float, Decimal))
        and not isinstance(value, bool)
        and 0 <= value < math.inf
    )


_OPTION_VALIDATORS: dict[str, Callable[[Any], bool]] = {
    "tolerance": _is_valid_tolerance,
    "seconds": _is_valid_tolerance,
    "threshold": lambda value: _is_valid_tolerance(value) and value <= 1,
    "pattern": lambda value: isinstance(value, str),
    "direction": lambda value: value in ("b_in_a", "a_in_b", "either"),
    "mode": lambda value: value in ("any", "both", "a", "b"),
    "op": lambda value: value in ("AND", "OR", "XOR"),
}


def validate_method(method_id: str, options: Mapping[str, Any]) -> None:
    """Raise ``Refused`` for an unknown method, an unsupported option or an invalid option value."""
    if method_id not in METHODS:
        raise Refused(
            "unknown_method",
            f"Unknown method {method_id!r}; choose from {', '.join(METHODS)}.",
        )
    supported = inspect.getfullargspec(METHODS[method_id].compare).kwonlyargs
    for option, value in options.items():
        if option not in supported or not _OPTION_VALIDATORS[option](value):
            raise Refused(
                "bad_option",
                f"{method_id} cannot use {option}={value!r}; its options are {supported}.",
            )
