"""Profile join keys before a comparison: audit their cardinality and find candidate key columns."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    lit,
    try_divide,
    when,
)

from crosstally.functions.text import names_where, normalized
from crosstally.operators.joins import union_all
from crosstally.operators.tables import text_cells, text_columns
from crosstally.sources.scratch import materialize
from crosstally.sources.small import small_frame


def audit_join_key(df_a: DataFrame, df_b: DataFrame, key: str) -> DataFrame:
    """Classify key values by join cardinality and count the rows each class would produce.

    The join itself is never executed, so the audit is safe on keys that would cause a row explosion.
    """
    counts = (
        union_all(
            [
                df_a.select(key, lit(1).alias("in_a")),
                df_b.select(key, lit(1).alias("in_b")),
            ]
        )
        .groupBy(key)
        .agg(count("in_a").alias("n_a"), count("in_b").alias("n_b"))
    )
    n_a, n_b = col("n_a"), col("n_b")
    key_class = (
        when(isnull(key), "null_key")
        .when(n_b == 0, "a_only")
        .when(n_a == 0, "b_only")
        .otherwise(
            concat_ws(
                "_to_", *[when(n == 1, "one").otherwise("many") for n in (n_a, n_b)]
            )
        )
    )
    n_joined = when(isnull(key), 0).otherwise(n_a * n_b)
    return counts.groupBy(key_class.alias("key_class")).agg(
        count("*").alias("n_keys"),
        F.sum(n_a).alias("rows_a"),
        F.sum(n_b).alias("rows_b"),
        F.sum(n_joined).alias("joined_rows"),
        F.max(n_joined).alias("max_joined"),
    )


def compute_value_overlap(df_a: DataFrame, df_b: DataFrame) -> DataFrame:
    """Compute distinct counts, shared value counts and Jaccard similarity for each pair of A and B text columns.

    Values are trimmed and lower-cased; blanks are ignored. One shuffle finds the columns that contain
    each value. After that, the cost depends on the two schemas rather than the row count.
    """
    column_set_counts = materialize(_count_values_by_column_set({"a": df_a, "b": df_b}))
    distinct_a, distinct_b = (
        column_set_counts.select(explode(f"in_{side}").alias(f"column_{side}"), "count")
        .groupBy(f"column_{side}")
        .agg(F.sum("count").alias(f"distinct_{side}"))
        for side in "ab"
    )
    intersection_counts = (
        column_set_counts.withColumn("column_a", explode("in_a"))
        .withColumn("column_b", explode("in_b"))
        .groupBy("column_a", "column_b")
        .agg(F.sum("count").alias("n_common"))
    )
    union_size = col("distinct_a") + col("distinct_b") - col("n_common")
    return (
        small_frame(
            df_a.sparkSession,
            product(text_columns(df_a), text_columns(df_b)),
            "column_a string, column_b string",
        )
        .join(distinct_a, "column_a", "left")
        .join(distinct_b, "column_b", "left")
        .join(intersection_counts, ["column_a", "column_b"], "left")
        .fillna(0)
        .withColumn("jaccard", try_divide("n_common", union_size))
    )


def _count_values_by_column_set(sides: dict[str, DataFrame]) -> DataFrame:
    """Return each column set (``in_a``, ``in_b``) with the ``count`` of distinct values found in exactly those columns."""
    cells = union_all(
        text_cells(df).select(
            normalized("value").alias("value"), col("column_name").alias(side)
        )
        for side, df in sides.items()
    )
    flags = {
        side: {name: f"{side}{index}" for index, name in enumerate(text_columns(df))}
        for side, df in sides.items()
    }

    def get_flagged_columns(side: str) -> Column:
        return names_where({name: col(flag) for name, flag in flags[side].items()})

    # One boolean flag per column keeps this a hash aggregate; collecting a set of names would not.
    flag_aggs = {
        flag: bool_or(col(side).eqNullSafe(name))
        for side in sides
        for name, flag in flags[side].items()
    }
    return (
        cells.groupBy("value")
        .agg(
            bool_or(col("value") != "").alias("counts"),
            *[aggregate.alias(flag) for flag, aggregate in flag_aggs.items()],
        )
        .groupBy(*flag_aggs)
        .agg(count_if("counts").alias("count"))
        .select(
            *[get_flagged_columns(side).alias(f"in_{side}") for side in sides], "count"
        )
    )
