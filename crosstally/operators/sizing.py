"""Size estimates for choosing between plans, and helpers for distributing rows and work evenly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, when, xxhash64
from pyspark.sql.types import BooleanType, NumericType, StringType

from crosstally.functions.operands import TIME_TYPES
from crosstally.functions.text import exact_column

# Minimum input size that justifies a separate task.
_MIN_TASK_BYTES = 48 << 10
# With this much input per core, a scan has enough row groups to keep all cores busy.
_CORE_SATURATION_BYTES = 16 << 20

_HASHABLE_TYPES = (NumericType, StringType, BooleanType, *TIME_TYPES)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``, without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the frame is within ``spark.sql.autoBroadcastJoinThreshold``, so one task can hold it."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_hash(df: DataFrame) -> Column:
    """Hash each row's numeric, string, boolean and time columns to distribute rows deterministically."""
    hashable_cols = [
        exact_column(field.name)
        for field in df.schema
        if isinstance(field.dataType, _HASHABLE_TYPES)
    ]
    return xxhash64(lit(0), *hashable_cols)


def repartition_for_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a mid-sized input across cores before expensive work. Tiny and large inputs are unchanged.

    Partitioning by ``partition_cols`` saves a later shuffle on them but risks skew, so it is limited to small inputs.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    n_partitions = min(n_cores, size_bytes // _MIN_TASK_BYTES)
    within_size_limit = (
        is_broadcastable(df)
        if partition_cols
        else size_bytes < n_cores * _CORE_SATURATION_BYTES
    )
    return (
        df.repartition(n_partitions, *partition_cols)
        if n_partitions > 1 and within_size_limit
        else df
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``df.where(condition)``, but block predicate pushdown.

    Use this for conditions on expensive columns: Spark would push a regular filter below their
    projection and compute them twice, whereas it does not push down a generator.
    """
    return df.withColumn("_passes", explode(when(condition, array(lit(True))))).drop(
        "_passes"
    )
