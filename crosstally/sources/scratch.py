"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

# A Spark local property, so that threads started by a job inherit it.
_SCOPE_PROPERTY = "crosstally.scratch.scope"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; only a local session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="crosstally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _get_application_dir(spark: SparkSession) -> str:
    return posixpath.join(
        _get_checkpoint_dir(spark), f"crosstally-{spark.sparkContext.applicationId}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the application's scratch directory on shared storage."""
    app_dir = _get_application_dir(spark)
    scope = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    return posixpath.join(app_dir, scope or "", uuid.uuid4().hex)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a new directory that is deleted on exit.

    Warehouse writes persist. DataFrames backed by the scratch files cannot be read after the block exits.
    """
    sc = spark.sparkContext
    scope = f"scope-{uuid.uuid4().hex}"
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    scope_dir = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        posixpath.join(_get_application_dir(spark), scope)
    )
    fs = scope_dir.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(scope_dir)
    sc.setLocalProperty(_SCOPE_PROPERTY, scope)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        fs.delete(scope_dir, True)


def write_and_count(
    df: DataFrame,
    path: str,
    condition: Column | None = None,
    partition_by: Sequence[str] = (),
) -> int:
    """Write Parquet files to a new path and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    df.observe(observation, count_expr.alias("rows")).write.parquet(
        path, partitionBy=list(partition_by) or None
    )
    return observation.get["rows"]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` and read it back to truncate its lineage and give Spark accurate size statistics."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the number of rows matching ``condition``."""
    path = new_scratch_path(df.sparkSession)
    row_count = write_and_count(df, path, condition)
    return df.sparkSession.read.schema(df.schema).parquet(path), row_count


def materialize_bucketed(df: DataFrame, column: str, n_buckets: int) -> DataFrame:
    """Materialize ``df`` bucketed by ``column``, so that later joins and windows on it avoid a shuffle.

    Each task writes one file per bucket it has rows for, so ``df`` should already be partitioned by the column.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession)
    table = f"crosstally_{posixpath.basename(path)}"
    df.write.bucketBy(n_buckets, column).saveAsTable(table, format="parquet", path=path)
    bucketed_df = spark.table(table)
    # Bucketing metadata requires a catalog table. It is external, so dropping it leaves its files and plans intact.
    spark.sql(f"DROP TABLE {table}")
    return bucketed_df


def pin_partitions(df: DataFrame) -> DataFrame:
    """Freeze the physical plan so that each row stays in the same partition across reads.

    No data is copied: reads reuse the last shuffle's files, and lost files are recomputed with the same bounds.
    """
    spark = df.sparkSession
    internal_rdd = df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            internal_rdd, df._jdf.schema(), False
        ),
        spark,
    )
