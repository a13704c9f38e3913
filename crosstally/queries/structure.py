"""Queries that sync the structure log from live tables or from the catalog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crosstally.jobs.structure import LOG_TABLE, sync_catalog, sync_live_tables
from crosstally.operators.joins import union_all
from crosstally.operators.structure import current_headers, merge_log, sync_summary
from crosstally.operators.tables import profile_columns
from crosstally.queries import sql
from crosstally.queries.tables import (
    DATA_SCHEMAS,
    get_data_source,
    read,
    read_stored_or_initial,
)
from crosstally.sources.warehouse import Warehouse

TARGET_COLUMN = "propiedad"
YEAR_END_SYNC = datetime(2026, 1, 1)


def structure_sync_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the year-end sync against the columns of all data tables and return the updated log."""
    warehouse = warehouse or Warehouse.temporary(spark)
    log_df = read_stored_or_initial(warehouse, data_dir, LOG_TABLE)
    sync_live_tables(
        list(DATA_SCHEMAS),
        get_data_source(spark, data_dir),
        log_df,
        TARGET_COLUMN,
        YEAR_END_SYNC,
        warehouse,
    )
    return warehouse.read(LOG_TABLE)


def structure_sync_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge each table's latest catalog snapshot into the structure log and return the updated log."""
    warehouse = warehouse or Warehouse.temporary(spark)
    catalog_df = read(spark, data_dir, "catalog_columns")
    log_df = read_stored_or_initial(warehouse, data_dir, LOG_TABLE)
    sync_catalog(catalog_df, log_df, TARGET_COLUMN, warehouse)
    return warehouse.read(LOG_TABLE)


_HEADERS = f"""(
    SELECT table_name AS tabla, column_name AS columna_origen, min(sample_value) AS sample, read_at
    FROM (SELECT * FROM catalog_columns QUALIFY read_at = max(read_at) OVER (PARTITION BY table_name))
    WHERE {sql.is_identifier("column_name")} GROUP BY ALL)"""
STRUCTURE_SYNC_CATALOG_SQL = f"""
SELECT tabla, columna_origen, columna_origen AS propiedad, h.sample AS valor_ejemplo, read_at AS fecha_ultima_recepcion,
       true AS vigente, nota
FROM {_HEADERS} h LEFT JOIN structure_log USING (tabla, columna_origen)
UNION ALL
SELECT * REPLACE (vigente AND tabla NOT IN (SELECT table_name FROM catalog_columns) AS vigente)
FROM structure_log ANTI JOIN {_HEADERS} USING (tabla, columna_origen)"""


def structure_sync_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes that a catalog sync would make, per table."""
    headers_df = current_headers(read(spark, data_dir, "catalog_columns"))
    return sync_summary(
        merge_log(read(spark, data_dir, "structure_log"), headers_df, TARGET_COLUMN),
        headers_df,
    )


STRUCTURE_SYNC_SUMMARY_SQL = f"""
WITH columns AS (
    SELECT tabla, h.tabla IS NOT NULL AS is_header, l.tabla IS NOT NULL AS is_logged, vigente
    FROM {_HEADERS} h FULL JOIN structure_log l USING (tabla, columna_origen))
SELECT table_name AS source_table, count(*) FILTER (is_header) AS columns_detected,
       count(*) FILTER (NOT is_logged) AS new_columns, count(*) FILTER (is_header AND is_logged) AS updated_columns,
       count(*) FILTER (NOT is_header AND vigente IS NOT FALSE) AS deprecated_columns
FROM (SELECT DISTINCT table_name FROM catalog_columns) LEFT JOIN columns ON tabla = table_name
GROUP BY table_name"""


def structure_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both raw sheets: one row per column, with a sample value and completeness statistics."""
    column_renames = {"column_name": "columna_origen", "sample_value": "valor_ejemplo"}
    return union_all(
        profile_columns(read(spark, data_dir, table)).select(
            lit(table).alias("tabla"), "*"
        )
        for table in ("raw_assets", "raw_rooms")
    ).withColumnsRenamed(column_renames)


STRUCTURE_COLUMN_PROFILE_SQL = f"""
SELECT table_name AS tabla, column_name AS columna_origen, ordinal_position, count(row_no) - count(cell) AS n_null,
       count(*) FILTER ({sql.trim("cell")} = '') AS n_blank, count(DISTINCT cell) AS n_distinct,
       max(length(cell))::INTEGER AS max_length, min(cell) FILTER ({sql.trim("cell")} <> '') AS valor_ejemplo
FROM {sql.DATA_COLUMNS} LEFT JOIN {sql.unpivot_tables("raw_assets", "raw_rooms")} USING (table_name, column_name)
WHERE data_type = 'VARCHAR' AND table_name IN ('raw_assets', 'raw_rooms')
GROUP BY table_name, column_name, ordinal_position"""
