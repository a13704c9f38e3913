"""What the operators share on the side of Spark: reading documents, telling rows apart, calling into tasks."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosstally.llm.arrays import CHUNK_BYTES, iter_chunks
from crosstally.operators.sizing import estimate_size_bytes
from crosstally.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, np.ndarray | pa.Array | list]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20
_BROADCAST_THRESHOLD_BYTES = 16 << 20


def text_or_empty() -> Column:
    """The ``text`` column, with null as the empty text."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame, *more: Column | str) -> DataFrame:
    """Just ``doc_id``, a non-null ``text`` and ``more``, so that no other column can get in the way."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *more,
    )


def row_key() -> Column:
    """What tells a document from all others, even if its id is null or taken twice. Only repeated rows share it."""
    return F.struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(frame: DataFrame, name: str) -> str:
    """A column name like ``name`` that the frame does not use."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Let Spark drop the shuffle files of finished steps now. It keeps them until their plans are garbage collected."""
    gc.collect()
    spark._jvm.System.gc()


def materialize_and_clean_up(frame: DataFrame) -> DataFrame:
    """``materialize`` for a step with large shuffles, whose disk space the next step can then use."""
    stored = materialize(frame)
    clean_up_shuffle_files(frame.sparkSession)
    return stored


def broadcast_if_small(findings: DataFrame) -> DataFrame:
    """Stored findings to join with whole texts. Up to 16 MB of them are broadcast, which spares moving the texts."""
    stored = materialize(findings)
    return (
        broadcast(stored)
        if estimate_size_bytes(stored) <= _BROADCAST_THRESHOLD_BYTES
        else stored
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Size Arrow batches for long texts, unless the session has chosen. Their copies lie outside the heap."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def map_batches(
    frame: DataFrame, compute: Callable[[Batches], Iterator[Columns]], ddl: str
) -> DataFrame:
    """``mapInArrow`` for a function that yields its columns by name, in any types that convert to ``ddl``."""
    _limit_arrow_batch_size(frame.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def converted(batches: Batches) -> Batches:
        return (_to_record_batch(columns, schema) for columns in compute(batches))

    converted.__name__ = compute.__name__
    return frame.mapInArrow(converted, ddl)


def apply_text_udf(
    compute: Callable[..., Columns], ddl: str, *more: Column, size: int = CHUNK_BYTES
) -> Column:
    """The struct that ``compute`` makes of each row's whole text and ``more``, a chunk of rows at a time."""
    _limit_arrow_batch_size(SparkSession.active())
    struct = StructType.fromDDL(ddl)
    schema = to_arrow_schema(struct)
    names = ["text", *map(str, range(len(more)))]

    def converted(*columns: pa.Array) -> pa.Array:
        parts = iter_chunks([pa.record_batch(list(columns), names)], size)
        return pa.concat_arrays(
            [
                _to_record_batch(compute(*part.columns), schema).to_struct_array()
                for part in parts
            ]
        )

    converted.__name__ = compute.__name__
    return arrow_udf(converted, struct)(text_or_empty(), *more)


def sum_over_tasks(
    frame: DataFrame, compute: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """The sum of the tasks' vectors of ``size`` numbers. Spark adds them up; only the sum comes back."""

    def entries(batches: Batches) -> Iterator[Columns]:
        vector = compute(batches)
        places = np.flatnonzero(vector)
        yield {"place": places, "value": vector[places]}

    entries.__name__ = compute.__name__
    sums = (
        map_batches(frame, entries, "place int, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size).astype(np.float64)
