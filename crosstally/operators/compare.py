"""Core reconciliation logic: join once on the key, then compare all column pairs in a single projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType

from crosstally.errors import Refused
from crosstally.functions.methods import METHODS
from crosstally.functions.operands import TIME_TYPES, Reader, as_text, as_time
from crosstally.functions.text import exact_column, valid_regex_or_null
from crosstally.operators.joins import JoinFunction, pair_join
from crosstally.operators.sizing import (
    estimate_size_bytes,
    is_broadcastable,
    repartition_for_parallelism,
)
from crosstally.plans.analysis import Comparison
from crosstally.plans.pairs import ColumnPair
from crosstally.sources.small import small_frame

JOIN_KEY = "_key"

# Maps each long-format value column to its SQL type and the result type it accepts.
_LONG_VALUE_COLUMNS = {
    "value_number": ("double", NumericType),
    "value_flag": ("boolean", BooleanType),
    "value_list": ("array<string>", ArrayType),
}


class _JoinSide:
    """Builds the projection for one join side, so each operand is converted once per row rather than per match."""

    def __init__(self, df: DataFrame, side: str):
        self._frame = df
        self._letter = side
        self._operands: dict[tuple[str, Reader], str] = {}

    def type_of(self, column: str) -> DataType:
        return self._frame.schema[column].dataType

    def operand(self, column: str, reader: Reader) -> Column:
        return col(
            self._operands.setdefault(
                (column, reader), f"_{self._letter}{len(self._operands)}"
            )
        )

    def narrowed(
        self, key: str, key_reader: Reader | None, keep: Sequence[str]
    ) -> DataFrame:
        return self._frame.select(
            (self._read(key, key_reader) if key_reader else exact_column(key)).alias(
                JOIN_KEY
            ),
            *([exact_column(key).alias(f"key_{self._letter}")] if key_reader else []),
            lit(True).alias(f"_in_{self._letter}"),
            *map(exact_column, keep),
            *[
                self._read(column, reader).alias(name)
                for (column, reader), name in self._operands.items()
            ],
        )

    def _read(self, column: str, reader: Reader) -> Column:
        return reader(exact_column(column), self.type_of(column))


def _identity_reader(value: Column, data_type: DataType) -> Column:
    return value


def _get_join_key_reader(
    type_a: DataType, type_b: DataType, by_value: bool
) -> Reader | None:
    """Choose a conversion for mismatched join key types, since Spark's implicit string-to-number cast can fail."""
    if type_a.simpleString() == type_b.simpleString():
        return None
    if not by_value:
        return as_text
    if isinstance(type_a, NumericType) and isinstance(type_b, NumericType):
        return _identity_reader
    return (
        as_time
        if isinstance(type_a, TIME_TYPES) and isinstance(type_b, TIME_TYPES)
        else as_text
    )


def compare(
    a: DataFrame, b: DataFrame, comparison: Comparison, join: JoinFunction = pair_join
) -> DataFrame:
    """Compare A and B, returning one row for each pair of rows with equal, non-null join keys.

    The output columns are ``comparison.result_columns``. An outer comparison also includes unmatched
    rows and adds a ``match_status`` column: both, a_only or b_only.

    ``join`` is the join implementation. Pass ``lookup_join`` if B has unique keys, or ``plain_join``
    if both sides do, to skip hot key detection on those sides.
    """
    comparison.check(a.columns, b.columns)
    _validate_patterns(a.sparkSession, comparison.pairs)
    left, right, result_exprs = _prepare_join_sides(a, b, comparison)
    if any(METHODS[pair.method].costly for pair in comparison.pairs):
        left, right = _repartition_streamed_side(left, right)
    return join(left, right, JOIN_KEY, comparison.how).select(
        *[
            (
                result_exprs[name].alias(name)
                if name in result_exprs
                else exact_column(name)
            )
            for name in comparison.result_columns
        ]
    )


def prepare_side_a(a: DataFrame, b: DataFrame, comparison: Comparison) -> DataFrame:
    """Return side A as ``compare`` passes it to the join, for joins that preprocess it in advance."""
    return _prepare_join_sides(a, b, comparison)[0]


def _prepare_join_sides(
    a: DataFrame, b: DataFrame, comparison: Comparison
) -> tuple[DataFrame, DataFrame, dict[str, Column]]:
    """Return both sides pruned to the required columns, and the result expressions to evaluate after the join."""
    side_a = _JoinSide(a, "a")
    side_b = _JoinSide(b, "b")
    result_exprs = {
        pair.result_name: _build_result_column(pair, side_a, side_b)
        for pair in comparison.pairs
    }
    key_types = side_a.type_of(comparison.key_a), side_b.type_of(comparison.key_b)
    key_reader = _get_join_key_reader(*key_types, comparison.keys_by_value)
    if key_reader is None:
        result_exprs |= {
            f"key_{side}": when(col(f"_in_{side}"), col(JOIN_KEY)) for side in "ab"
        }
    if comparison.how != "inner":
        result_exprs["match_status"] = (
            when(isnull("_in_b"), "a_only")
            .when(isnull("_in_a"), "b_only")
            .otherwise("both")
        )
    left = side_a.narrowed(comparison.key_a, key_reader, comparison.keep_a)
    return (
        left,
        side_b.narrowed(comparison.key_b, key_reader, comparison.keep_b),
        result_exprs,
    )


def _validate_patterns(spark: SparkSession, pairs: Sequence[ColumnPair]) -> None:
    """Raise ``Refused`` if a pattern does not compile in Spark's regex engine, which differs from Python's."""
    if pattern_rows := [
        [pair.options["pattern"]] for pair in pairs if "pattern" in pair.options
    ]:
        invalid_row = (
            small_frame(spark, pattern_rows, "pattern string")
            .filter(valid_regex_or_null("pattern").isNull())
            .head()
        )
        if invalid_row:
            raise Refused(
                "bad_option",
                f"{invalid_row.pattern!r} is not a valid regular expression.",
            )


def _repartition_streamed_side(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Repartition the streamed side of a broadcast join for parallelism, since its tasks run all the comparisons."""
    if estimate_size_bytes(left) > estimate_size_bytes(right):
        return (
            repartition_for_parallelism(left) if is_broadcastable(right) else left
        ), right
    return left, repartition_for_parallelism(right) if is_broadcastable(left) else right


def _build_result_column(pair: ColumnPair, a: _JoinSide, b: _JoinSide) -> Column:
    method = METHODS[pair.method]
    reader_a, reader_b = method.readers(
        a.type_of(pair.column_a), b.type_of(pair.column_b), pair.options
    )
    return method.compare(
        a.operand(pair.column_a, reader_a),
        b.operand(pair.column_b, reader_b),
        **pair.options,
    )


def to_long_format(
    result: DataFrame, pairs: Sequence[ColumnPair], keep: Sequence[str]
) -> DataFrame:
    """Unpivot a comparison result to one row per input row and column pair.

    Each row holds the pair's metadata and stores the result in the value column matching its type.
    """

    def build_pair_struct(pair: ColumnPair) -> Column:
        data_type = result.schema[pair.result_name].dataType
        return struct(
            lit(pair.index).alias("pair_index"),
            lit(pair.label).alias("pair_label"),
            lit(pair.method).alias("method_id"),
            lit(pair.method_source).alias("method_source"),
            *[
                (
                    exact_column(pair.result_name)
                    if isinstance(data_type, source_type)
                    else lit(None)
                )
                .cast(target_type)
                .alias(name)
                for name, (target_type, source_type) in _LONG_VALUE_COLUMNS.items()
            ],
        )

    return result.select(*keep, inline(array(*map(build_pair_struct, pairs))))
