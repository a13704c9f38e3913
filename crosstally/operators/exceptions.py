"""Find matched rows that fail comparison checks and list the checks they fail."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col
from pyspark.sql.types import BooleanType, DataType

from crosstally.errors import Refused
from crosstally.functions.text import names_where
from crosstally.operators.compare import compare
from crosstally.operators.sizing import filter_without_pushdown
from crosstally.plans.analysis import Comparison
from crosstally.plans.pairs import ColumnPair, named_pair


def _pass_condition(pair: ColumnPair, data_type: DataType) -> Column:
    if isinstance(data_type, BooleanType):
        return col(pair.result_name)
    if pair.method == "array_difference":
        return array_size(pair.result_name) == 0
    raise Refused(
        "bad_option",
        f"{pair.method} measures {pair.label} but does not say whether it passes.",
    )


def find_failing_rows(
    df_a: DataFrame, df_b: DataFrame, checks: Comparison
) -> DataFrame:
    """Return the passthrough columns and ``failed_checks`` for each matched row that fails at least one check.

    A check is a column pair whose method returns a boolean, or is ``array_difference``, which passes when
    empty. Checks are identified by result name. A check passes if both values are missing and fails if only one is.
    """
    null_checks = [
        named_pair(
            f"_no_{pair.result_name}",
            pair.column_a,
            pair.column_b,
            "null_check",
            mode="both",
        )
        for pair in checks.pairs
    ]
    result = compare(df_a, df_b, replace(checks, pairs=[*checks.pairs, *null_checks]))
    failure_conditions = {
        pair.result_name: ~coalesce(
            _pass_condition(pair, result.schema[pair.result_name].dataType),
            null_check.result_name,
        )
        for pair, null_check in zip(checks.pairs, null_checks)
    }
    checked_rows = result.select(
        *checks.keep_a,
        *checks.keep_b,
        names_where(failure_conditions).alias("failed_checks"),
    )
    return filter_without_pushdown(checked_rows, array_size("failed_checks") > 0)
