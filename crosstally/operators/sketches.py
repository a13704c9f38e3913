"""Cheap approximate statistics that guide a comparison. Each scans its input once and shuffles only sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from crosstally.functions.text import exact_column
from crosstally.operators.joins import union_all
from crosstally.sources.small import small_frame

# 2^14 entries give a standard error of 0.8%.
THETA_LG_NOM_ENTRIES = 14
# Per-task sketches are first merged into this many groups so that no single task receives them all.
NUM_MERGE_GROUPS = 256
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _merge_group_id() -> Column:
    return pmod(spark_partition_id(), lit(NUM_MERGE_GROUPS)).alias("_merge_group")


def estimate_key_overlap(
    a: DataFrame, b: DataFrame, candidate_keys: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Estimate the distinct count in A, in B and in both for each candidate pair of join key columns.

    Values are compared as strings, matching how a comparison treats keys of different types.
    """

    def build_sketches(df: DataFrame, side: str, columns: Sequence[str]) -> DataFrame:
        # Hash the keys first because theta sketches ignore empty strings.
        hashes = [
            when(key.isNotNull(), xxhash64(key.cast("string")))
            for key in map(exact_column, columns)
        ]
        sketches = [
            theta_sketch_agg(key_hash, THETA_LG_NOM_ENTRIES).alias(name)
            for name, key_hash in zip(candidate_keys, hashes)
        ]
        return (
            df.groupBy(_merge_group_id())
            .agg(*sketches)
            .unpivot([], list(candidate_keys), "key_name", side)
        )

    columns_a, columns_b = zip(*candidate_keys.values())
    key_names_df = small_frame(
        a.sparkSession, [[name] for name in candidate_keys], "key_name string"
    )
    merged_df = (
        union_all(
            [
                key_names_df,
                build_sketches(a, "a", columns_a),
                build_sketches(b, "b", columns_b),
            ]
        )
        .groupBy("key_name")
        .agg(
            *[theta_union_agg(side, THETA_LG_NOM_ENTRIES).alias(side) for side in "ab"]
        )
    )
    distinct_a, distinct_b, n_common = map(
        theta_sketch_estimate, ("a", "b", theta_intersection("a", "b"))
    )
    return merged_df.select(
        "key_name",
        distinct_a.alias("distinct_a"),
        distinct_b.alias("distinct_b"),
        least(n_common, distinct_a, distinct_b).alias("n_common"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find each column's values that occur in at least ``share`` of the rows, with approximate counts.

    Values below half that share are never reported, so each column yields at most ``2 / share`` rows.
    The error of each count is less than ``share / 8`` of the total rows.
    """
    max_items_tracked = lit(math.ceil(24 / share))
    sketches = [
        call_function(
            "approx_top_k_accumulate",
            exact_column(name).cast("string"),
            max_items_tracked,
        ).alias(name)
        for name in columns
    ]
    merged_df = (
        df.groupBy(_merge_group_id())
        .agg(count("*").alias("_rows"), *sketches)
        .unpivot(
            ["_rows"], [exact_column(name) for name in columns], "key_name", "sketch"
        )
        .groupBy("key_name")
        .agg(
            F.sum("_rows").alias("rows"),
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("all"),
        )
    )
    top_items = call_function(
        "approx_top_k_estimate", col("all"), lit(math.ceil(2 / share))
    )
    return (
        merged_df.select("key_name", "rows", inline(top_items))
        .filter(isnotnull("item") & (col("count") >= col("rows") * (0.75 * share)))
        .select(
            "key_name",
            col("item").alias("key_value"),
            col("count").alias("approx_rows"),
        )
    )


def estimate_result_quantiles(
    result_df: DataFrame,
    measure_cols: Sequence[str],
    group_cols: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute ``n_values`` and the named approximate quantiles per group and numeric column of a comparison result."""
    values_df = result_df.select(
        *group_cols, *[col(name).cast("double") for name in measure_cols]
    )
    quantiles = percentile_approx(
        "value", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        values_df.unpivot(list(group_cols), list(measure_cols), "measure", "value")
        .filter(isnotnull("value"))
        .groupBy("measure", *group_cols)
        .agg(
            count("*").alias("n_values"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )
