"""Streaming sources backed by Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crosstally.errors import Refused
from crosstally.operators.sizing import (
    estimate_size_bytes,
    row_hash,
    get_shuffle_partitions,
)
from crosstally.sources.files import fingerprint_input_files
from crosstally.sources.warehouse import Warehouse

# Target size range for replay files, where the table size allows. A micro-batch has at most one file per task.
_SMALL_FILE_BYTES = 4 << 20
_LARGE_FILE_BYTES = 128 << 20


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema.

    Micro-batches are limited to ``files_per_batch`` if set, or else to a size based on the shuffle partition count.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option(
        "maxBytesPerTrigger", get_shuffle_partitions(spark) * _LARGE_FILE_BYTES
    ).parquet(path)


def replay_as_stream(
    df: DataFrame,
    arrival_column: str,
    warehouse: Warehouse,
    staging_table: str,
    min_batches: int = 3,
) -> DataFrame:
    """Replay a stored table in bounded micro-batches, with files range-partitioned by ``arrival_column``.

    Use this to backfill a streaming job, or test it on historical data, without one oversized batch. The files
    are stored in ``staging_table`` so that an interrupted backfill can resume. Resuming raises ``Refused`` if
    the input files have changed, because rows would be skipped or duplicated.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    fingerprint = fingerprint_input_files(df)
    if warehouse.exists(staging_table) and not warehouse.has(
        staging_table, fingerprint
    ):
        raise Refused(
            "changed_input",
            f"{staging_table} was cut from other files; backfill into a new warehouse.",
        )
    files_per_batch = max(
        1,
        min(
            math.ceil(size_bytes / min_batches / _SMALL_FILE_BYTES),
            get_shuffle_partitions(spark),
        ),
    )
    n_files = max(
        min_batches * files_per_batch, math.ceil(size_bytes / _LARGE_FILE_BYTES)
    )
    warehouse.publish_once(
        staging_table,
        fingerprint,
        lambda: df.repartitionByRange(n_files, arrival_column, row_hash(df)),
    )
    return read_file_stream(
        spark, warehouse.latest_folder(staging_table), df.schema, files_per_batch
    )
