"""Equi-joins that handle skewed join keys.

Adaptive query execution splits a skewed partition only on some sides of some join types, and never in
a full outer join. This module detects hot keys by sampling and salts them instead: a key's left rows are
split into L buckets and its right rows into R buckets, and each of the L x R cells becomes a separate join
key. A row is replicated to every cell of its bucket, so each pair of rows is joined exactly once.

Sampling affects only how rows are partitioned, never the join result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    grouping_id,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from crosstally.functions.text import exact_column
from crosstally.operators.sizing import (
    is_broadcastable,
    row_hash,
    get_shuffle_partitions,
)
from crosstally.sources.scratch import materialize_and_count

JoinFunction = Callable[[DataFrame, DataFrame, str, str], DataFrame]

SAMPLE_SHARE = 0.01
# A key is hot above HOT_SHARE of one task's rows, and is then split into salt buckets of PART_SHARE each.
HOT_SHARE = 1 / 4
PART_SHARE = 1 / 32
# Minimum salt bucket size in sampled rows, equivalent to about a thousand input rows.
MIN_SAMPLED_PER_PART = 10
# Maximum number of key hashes (8 bytes each) to broadcast for filtering rows without a shuffle.
BROADCAST_HASHES = 4_000_000


def plain_join(left: DataFrame, right: DataFrame, on: str, how: str) -> DataFrame:
    """Join without skew handling, for keys that are unique on both sides."""
    return left.join(right, on, how)


def pair_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``left.join(right, on, how)`` for keys that may be skewed on either side.

    ``how`` is inner, left, right or full.
    """
    keys = [on] if isinstance(on, str) else list(on)
    can_broadcast_left = is_broadcastable(left)
    can_broadcast_right = is_broadcastable(right)
    skip_salting = {
        "inner": can_broadcast_left or can_broadcast_right,
        "left": can_broadcast_right,
        "right": can_broadcast_left,
        "full": can_broadcast_left and can_broadcast_right,
    }
    if skip_salting[how]:
        return left.join(right, keys, how)
    return _salted_join(left, right, keys, how, {"left": left, "right": right})


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``left.join(right, on, how)`` for a right side with at most a few rows per key.

    ``how`` is left, inner, semi or anti. If ``left`` is expensive to compute, pass a cheaper
    DataFrame with the same hot keys as ``keys_like`` to sample it instead.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    keys = [on] if isinstance(on, str) else list(on)
    sample_source = left if keys_like is None else keys_like
    if is_broadcastable(right) or is_broadcastable(sample_source):
        return left.join(right, keys, how)
    return _salted_join(left, right, keys, how, {"left": sample_source})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Compute ``df.distinct()`` for wide rows with a mostly unique ``key``, shuffling only rows with duplicate keys."""
    if is_broadcastable(df):
        return df.distinct()
    key_hash = xxhash64(exact_column(key))
    hash_counts = df.groupBy(key_hash.alias("_key_hash")).count()
    duplicate_hashes, n_duplicate_hashes = materialize_and_count(
        hash_counts.filter(col("count") > 1).select("_key_hash")
    )
    if n_duplicate_hashes > BROADCAST_HASHES:
        return df.distinct()
    unique_rows, possible_duplicates = (
        df.join(broadcast(duplicate_hashes), key_hash == col("_key_hash"), how)
        for how in ("anti", "semi")
    )
    return unique_rows.union(possible_duplicates.distinct())


def find_skewed_keys(
    sides: dict[str, DataFrame], keys: Sequence[str], tasks: int
) -> DataFrame:
    """Find the keys that would overload a task, with their salt bucket counts ``_left_parts`` and ``_right_parts``.

    A key's load is the larger of its input and output row counts. At most ``tasks / HOT_SHARE`` keys
    can be hot by input rows, so the result is capped at that many keys regardless of data size.
    Any remaining key has a lower load than each of these, which puts it under ``HOT_SHARE`` of one
    task's share of the whole join, so it is joined unsalted.
    """
    samples = [
        df.select(*keys, lit(side).alias("_side")).sample(
            SAMPLE_SHARE, seed=index << 32
        )
        for index, (side, df) in enumerate(sides.items())
    ]
    n_left = col("_left")
    n_right = col("_right")
    is_total = col("_is_total")
    counts = (
        union_all(samples)
        .groupingSets([list(keys), []], *keys)
        .agg(
            count_if(col("_side") == "left").alias("_left"),
            count_if(col("_side") == "right").alias("_right"),
            (grouping_id() > 0).alias("_is_total"),
        )
    )
    load = greatest(n_left + n_right, n_left / SAMPLE_SHARE * n_right)
    top_keys = (
        counts.orderBy(is_total.desc(), load.desc())
        .limit(1 + int(tasks / HOT_SHARE))
        .agg(
            (F.max(n_left + n_right) / tasks).alias("_task_rows"),
            collect_list(struct("*")).alias("_keys"),
        )
        .select("_task_rows", inline("_keys"))
    )
    return (
        top_keys.filter(~is_total & (load > col("_task_rows") * HOT_SHARE))
        .select(
            *keys,
            _parts(n_left, n_right).alias("_left_parts"),
            _parts(n_right, n_left).alias("_right_parts"),
        )
        .filter(greatest("_left_parts", "_right_parts") > 1)
    )


def _parts(n_rows: Column, n_other_rows: Column) -> Column:
    """Compute the number of salt buckets for one side of a hot key from both sides' sampled row counts.

    A bucket holds a small fraction of a task's rows, and fewer if a cell's output would exceed a task's row count.
    """
    task_rows = col("_task_rows")
    pairs_per_cell = task_rows * SAMPLE_SHARE
    output_limited_rows = try_divide(
        pairs_per_cell, least(n_other_rows, sqrt(pairs_per_cell))
    )
    rows_per_bucket = greatest(
        least(task_rows * PART_SHARE, output_limited_rows), lit(MIN_SAMPLED_PER_PART)
    )
    return greatest(ceil(n_rows / rows_per_bucket), lit(1))


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    sample_sources: dict[str, DataFrame],
) -> DataFrame:
    tasks = get_shuffle_partitions(left.sparkSession)
    hot_keys, n_hot_keys = materialize_and_count(
        find_skewed_keys(sample_sources, keys, tasks)
    )
    if n_hot_keys == 0:
        return left.join(right, keys, how)
    joined = _salt_rows(left, "left", keys, hot_keys, tasks).join(
        _salt_rows(right, "right", keys, hot_keys, tasks), [*keys, "_cell"], how
    )
    if how in ("left", "right", "full"):
        # A row is replicated only if its key was seen on the other side, so it has a match in some cell.
        is_matched = col("_left_copied").isNotNull() & col("_right_copied").isNotNull()
        joined = joined.filter(is_matched | ~coalesce("_left_copied", "_right_copied"))
    return joined.drop("_cell", "_left_copied", "_right_copied")


def _salt_rows(
    df: DataFrame, side: str, keys: list[str], hot_keys: DataFrame, tasks: int
) -> DataFrame:
    """Replicate each row to every cell of its salt bucket. Null keys never match and are only spread across partitions."""
    n_left_buckets, n_right_buckets = (
        coalesce(f"_{name}_parts", lit(1)) for name in ("left", "right")
    )
    # The salt must be deterministic across task retries. The partition id separates exact duplicates.
    salt = xxhash64(row_hash(df), spark_partition_id())
    if side == "left":
        first_cell = pmod(salt, n_left_buckets) * n_right_buckets
        bucket_cells = sequence(first_cell, first_cell + n_right_buckets - 1)
        n_copies = n_right_buckets
    else:
        bucket_cells = sequence(
            pmod(salt, n_right_buckets),
            n_left_buckets * n_right_buckets - 1,
            n_right_buckets,
        )
        n_copies = n_left_buckets
    has_null_key = reduce(or_, [isnull(key) for key in keys])
    cells = (
        when(has_null_key, array(pmod(salt, lit(int(tasks / PART_SHARE)))))
        .when(isnull("_left_parts"), array(lit(0)))
        .otherwise(bucket_cells)
    )
    return df.join(broadcast(hot_keys), keys, "left").select(
        *map(exact_column, df.columns),
        explode(cells).alias("_cell"),
        (n_copies > 1).alias(f"_{side}_copied"),
    )
