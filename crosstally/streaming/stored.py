"""Join a micro-batch with a large stored table at a cost that scales with the batch size."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, isnotnull, isnull, xxhash64

from crosstally.operators.joins import BROADCAST_HASHES, find_skewed_keys, pair_join
from crosstally.operators.sizing import (
    is_broadcastable,
    row_hash,
    get_shuffle_partitions,
)
from crosstally.sources.scratch import materialize, materialize_bucketed

# Maximum number of ranges used to cover a batch's values.
_MAX_RANGES = 32


class StaticJoinSide:
    """The static side of a stream-static join, prepared once to avoid reshuffling it for each batch.

    Rows are bucketed by join key, and each batch is shuffled to match. Only hot keys, which would
    overload a bucket, go through a salted join. The static side's hot keys are detected once.
    """

    def __init__(self, df: DataFrame, key: str):
        self._key = key
        self._tasks = get_shuffle_partitions(df.sparkSession)
        self._small = df if is_broadcastable(df) else None
        if self._small is None:
            df = df.filter(isnotnull(key))
            self._hot_keys = self._hot_in(df)
            self._hot = materialize(df.filter(self._among(self._hot_keys)))
            non_skewed_df = df.filter(~self._among(self._hot_keys)).repartition(
                self._tasks, key
            )
            self._buckets = materialize_bucketed(non_skewed_df, key, self._tasks)

    def join(self, batch: DataFrame, how: str) -> DataFrame:
        """Join with a batch. ``how`` is ``inner``, or ``right`` to keep all of the batch's rows."""
        if self._small is not None:
            return broadcast(self._small).join(batch, self._key, how)
        batch_hot_keys = self._hot_in(batch)
        is_null_or_hot = isnull(self._key) | self._among(
            [*self._hot_keys, *batch_hot_keys]
        )
        # A shuffle hash join with the batch as the build side avoids sorting the buckets.
        bucket_joined_df = self._buckets.join(
            batch.filter(~is_null_or_hot).hint("shuffle_hash"), self._key, how
        )
        skewed_df = (
            materialize(
                self._hot.unionByName(self._buckets.filter(self._among(batch_hot_keys)))
            )
            if batch_hot_keys
            else self._hot
        )
        return bucket_joined_df.unionByName(
            pair_join(skewed_df, batch.filter(is_null_or_hot), self._key, how)
        )

    def _hot_in(self, df: DataFrame) -> list[str]:
        hot_keys_df = (
            find_skewed_keys({"left": df}, [self._key], self._tasks)
            .select(col(self._key).cast("string"))
            .dropna()
        )
        return [key for (key,) in hot_keys_df.collect()]

    def _among(self, keys: list[str]) -> Column:
        return col(self._key).cast("string").isin(keys)


def cluster_by_column(df: DataFrame, column: str) -> DataFrame:
    """Sort rows by ``column`` so that ``prune_by_batch_ranges`` can skip most of the written files."""
    return (
        df.sortWithinPartitions(column)
        if is_broadcastable(df)
        else df.orderBy(column, row_hash(df))
    )


def prune_by_batch_ranges(
    stored_df: DataFrame, batch: DataFrame, column: str, margin: int = 0
) -> DataFrame:
    """Return a superset of the stored rows whose integer ``column`` is within ``margin`` of a value in the batch.

    A few range predicates are pushed down to the Parquet scan, so a late row only adds the files near its value.
    """
    if is_broadcastable(stored_df):
        return stored_df
    value = col(column)
    low, high = batch.agg(F.min(value), F.max(value)).first()
    width = 1 if low is None else (high - low) / _MAX_RANGES + 1
    ranges = (
        batch.filter(value.isNotNull())
        .groupBy(floor(value / width))
        .agg(F.min(value), F.max(value))
        .collect()
    )
    return stored_df.filter(
        reduce(
            or_,
            [value.between(start - margin, end + margin) for _, start, end in ranges],
            value.isNull(),
        )
    )


def prune_by_batch_keys(stored_df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return a superset of the stored rows whose key appears in the batch.

    If the batch is small enough, a broadcast semi join filters the stored rows without shuffling them.
    """
    if is_broadcastable(stored_df) or batch.count() > BROADCAST_HASHES:
        return stored_df
    key_hashes = broadcast(batch.select(xxhash64(key).alias("_key_hash")).distinct())
    return materialize(
        stored_df.join(key_hashes, xxhash64(key) == col("_key_hash"), "semi")
    )
