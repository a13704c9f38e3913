"""Infer a column's value formats from its samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from crosstally.functions.parsing import parse_boolean
from crosstally.functions.text import trim_to_null
from crosstally.plans.refinement import FLAG, FORMATS, LIST, NUMBER, TEXT


def infer_value_format(text: Column) -> Column:
    """Infer the input format of a trimmed, non-blank value. Returns null for null input."""
    return (
        when(parse_boolean(text).isNotNull(), FLAG)
        .when(text.rlike(r"\A[+-]?[0-9][0-9.,]*+ *+[^ ,;]*+\z"), NUMBER)
        .when(text.rlike(r"[,;]|\A\["), LIST)
        .when(text.isNotNull(), TEXT)
    )


def count_value_formats(
    samples: DataFrame, column_key: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count the samples of each inferred format, returning one row per ``column_key`` and one column per format."""
    inferred = samples.withColumn("_text", trim_to_null(value_col)).withColumn(
        "_shape", infer_value_format(col("_text"))
    )
    counts = [count_if(col("_shape") == name).alias(name) for name in FORMATS]
    return inferred.groupBy(*column_key).agg(*counts, *extra_aggs)
