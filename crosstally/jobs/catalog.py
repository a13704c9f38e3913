"""Take a snapshot of a live source's schemas, base tables and columns, and add it to the stored catalog."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from itertools import batched, chain

from pyspark.sql import DataFrame, SparkSession

from crosstally.jobs import JobResult
from crosstally.jobs.overlap import run_concurrently
from crosstally.jobs.pages import PAGE_ROWS, pages_to_dataframe
from crosstally.operators.catalog import BASE_TABLE, is_system_schema, upsert_snapshot
from crosstally.operators.tables import sample_row
from crosstally.sources import Schema
from crosstally.sources.warehouse import Warehouse

CATALOG_TABLE = "catalog_columns"

_SNAPSHOT_SCHEMA = """
    table_schema string, table_name string, table_type string, read_at timestamp_ntz, column_name string,
    ordinal_position int, sample_value string"""


def take_catalog_snapshot(
    spark: SparkSession, schemas: Mapping[str, Schema], read_at: datetime
) -> DataFrame:
    """Return one catalog row per base table column, excluding system schemas. Samples one row per table."""

    def describe_columns(table_ref: tuple[str, str]) -> list[tuple]:
        samples = sample_row(schemas[table_ref[0]].read(table_ref[1]))
        return [
            (*table_ref, BASE_TABLE, read_at, name, position, value)
            for position, (name, value) in enumerate(samples, 1)
        ]

    tables = (
        (name, table)
        for name in schemas
        if not is_system_schema(name)
        for table in schemas[name].tables()
    )
    pages = (
        chain.from_iterable(run_concurrently(spark, describe_columns, page))
        for page in batched(tables, PAGE_ROWS)
    )
    return pages_to_dataframe(spark, pages, _SNAPSHOT_SCHEMA)


def add_catalog_snapshot(
    schemas: Mapping[str, Schema],
    catalog: DataFrame,
    run_time: datetime,
    warehouse: Warehouse,
) -> JobResult:
    """Publish the catalog with a new snapshot of ``schemas``, as listed by ``ParquetFolder`` or ``Database``."""
    snapshot = take_catalog_snapshot(warehouse.spark, schemas, run_time)
    return JobResult(
        CATALOG_TABLE,
        warehouse.publish(CATALOG_TABLE, upsert_snapshot(catalog, snapshot)),
    )
