"""Compute row numbers, running totals and latest rows without shuffling an entire large group to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from crosstally.operators.sizing import (
    is_broadcastable,
    row_hash,
    get_shuffle_partitions,
)
from crosstally.sources.scratch import materialize_bucketed, pin_partitions

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort all rows globally and number them from 1. The partitions preserve that order when written.

    The sort is distributed; only one row count per partition is collected, to compute the offsets.
    Tied rows would all go to one task, so ties are broken by row hash and, for exact duplicates, source partition id.
    """
    tie_breakers = {"_content": row_hash(df), "_origin": spark_partition_id()}
    partitioned = pin_partitions(
        df.withColumns(tie_breakers).repartitionByRange(*order_by, *tie_breakers)
    )
    ordered = partitioned.sortWithinPartitions(*order_by, *tie_breakers).drop(
        *tie_breakers
    )
    partition_sizes = dict(partitioned.groupBy(spark_partition_id()).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition, 0)
            for partition in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        spark_partition_id()
    ]
    return ordered.withColumn(
        output_col,
        partition_offset + monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK),
    )


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``totals`` with its cumulative sum per group, including the current row.

    ``order_by`` must have no ties within a group, and the values must not be null. A large input is
    range-partitioned on (group_by, order_by), so a skewed group spans many tasks: each partition computes
    local sums, then adds the group's total from preceding partitions. The rows are shuffled once.
    """

    def build_running_sums(*partition_cols: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {name: F.sum(value).over(window) for name, value in totals.items()}

    if is_broadcastable(df):
        return df.withColumns(build_running_sums(*group_by))

    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Use more buckets than ranges to reduce bucket collisions.
    partitioned = materialize_bucketed(
        partitioned, "_range", 2 * get_shuffle_partitions(df.sparkSession)
    )
    partitioned = partitioned.withColumn("_group", struct(*group_by))
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carry_{name}" for name in totals}
    # Only a range's first group can start in an earlier range, so this leaves at most one row per range.
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(*[F.sum(value).alias(offset_cols[name]) for name, value in totals.items()])
        .withColumns(
            {
                offset_col: F.sum(offset_col).over(preceding_window)
                for offset_col in offset_cols.values()
            }
        )
        .dropna(subset=list(offset_cols.values()))
    )
    return (
        partitioned.withColumns(build_running_sums("_group", "_range"))
        .join(broadcast(offsets), ["_group", "_range"], "left")
        .withColumns(
            {
                name: col(name) + coalesce(offset_col, lit(0))
                for name, offset_col in offset_cols.items()
            }
        )
        .drop("_group", "_range", *offset_cols.values())
    )


def add_group_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1; ``order_by`` must have no ties."""
    return add_running_totals(df, group_by, order_by, {output_col: lit(1)})


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    recency_cols: Sequence[str],
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the latest row for each key by ``recency_cols``, treating null as oldest.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the
    shuffle. ``also`` adds aggregates over all of the key's rows, replacing columns of the same name.
    """
    also = also or {}
    other_cols = [
        name for name in df.columns if name not in (*keys, *recency_cols, *also)
    ]
    latest = F.max(struct(*recency_cols, *other_cols)).alias("_latest")
    extra_aggs = [aggregate.alias(name) for name, aggregate in also.items()]
    return df.groupBy(*keys).agg(latest, *extra_aggs).select(*keys, "_latest.*", *also)


def get_top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``place``.

    Spark optimizes this pattern into a per-group limit before and after the shuffle, so a skewed group
    shuffles only ``n`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
