"""Queries for catalog discovery, identifier validation and schema drift detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstally.jobs.catalog import CATALOG_TABLE, add_catalog_snapshot
from crosstally.operators.catalog import (
    detect_schema_drift,
    validate_names,
    get_selectable_tables,
    find_rename_candidates,
)
from crosstally.operators.drafts import find_missing_columns
from crosstally.queries import sql
from crosstally.queries.structure import YEAR_END_SYNC
from crosstally.queries.tables import read, read_stored_or_initial
from crosstally.sources.parquet import ParquetFolder
from crosstally.sources.warehouse import Warehouse

# Live source tables, grouped by database schema.
LIVE_SCHEMAS = {
    "obra": ("model_elements", "site_records", "match_reviews"),
    "cargas": ("raw_assets", "raw_rooms"),
}


def catalog_reading_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Add a year-end snapshot of the live schemas and return the stored catalog."""
    warehouse = warehouse or Warehouse.temporary(spark)
    schemas = {
        name: ParquetFolder(spark, data_dir, dict.fromkeys(tables))
        for name, tables in LIVE_SCHEMAS.items()
    }
    job_result = add_catalog_snapshot(
        schemas,
        read_stored_or_initial(warehouse, data_dir, CATALOG_TABLE),
        YEAR_END_SYNC,
        warehouse,
    )
    return warehouse.read(job_result.table)


def catalog_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schemas, base tables and columns that a user can select."""
    return get_selectable_tables(read(spark, data_dir, "catalog_columns"))


CATALOG_DISCOVERY_SQL = f"""
WITH latest AS (
    SELECT DISTINCT *, {sql.trim("column_name")} AS name FROM catalog_columns
    QUALIFY read_at = max(read_at) OVER (PARTITION BY table_schema, table_name))
SELECT table_schema, table_name, read_at,
       coalesce(list(name ORDER BY ordinal_position, name) FILTER ({sql.is_identifier("name")}), []) AS column_names,
       count(*) FILTER (NOT {sql.is_identifier("name")}) AS n_hidden
FROM latest
WHERE {sql.is_identifier(sql.trim("table_schema"))} AND {sql.is_identifier(sql.trim("table_name"))}
      AND table_schema <> 'information_schema' AND table_schema NOT LIKE 'pg_%'
GROUP BY table_schema, table_name, read_at HAVING bool_or(table_type = 'BASE TABLE')"""


def name_identifier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every catalog name as an identifier to show which ones jobs would skip."""
    return validate_names(read(spark, data_dir, "catalog_columns"))


NAME_IDENTIFIER_CHECK_SQL = f"""
SELECT name_kind, stored_name,
       CASE WHEN {sql.trim("stored_name")} = '' THEN 'blank'
            WHEN regexp_full_match({sql.trim("stored_name")}, '[0-9]+') THEN 'numeric'
            WHEN {sql.is_identifier(sql.trim("stored_name"))} THEN 'valid' ELSE 'invalid' END AS verdict,
       count(DISTINCT [table_schema, table_name]) AS n_tables
FROM (SELECT table_schema, table_name, unnest(['schema', 'table', 'column']) AS name_kind,
             unnest([table_schema, table_name, column_name]) AS stored_name
      FROM catalog_columns)
GROUP BY name_kind, stored_name"""


def structure_drift_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full schema drift history: columns added, deprecated, re-added or moved."""
    return detect_schema_drift(read(spark, data_dir, "catalog_columns"))


_STEPS = """
columns AS (SELECT DISTINCT table_schema, table_name, read_at, column_name, ordinal_position FROM catalog_columns),
readings AS (
    SELECT table_schema, table_name, read_at,
           lag(read_at) OVER (PARTITION BY table_schema, table_name ORDER BY read_at) AS read_before
    FROM columns GROUP BY table_schema, table_name, read_at QUALIFY read_before IS NOT NULL),
before AS (
    SELECT r.* EXCLUDE (read_before), column_name, ordinal_position AS old_position FROM readings r
    JOIN columns c ON r.table_schema = c.table_schema AND r.table_name = c.table_name AND r.read_before = c.read_at),
after AS (
    SELECT * RENAME (ordinal_position AS new_position)
    FROM columns SEMI JOIN readings USING (table_schema, table_name, read_at)),
steps AS (SELECT * FROM before FULL JOIN after USING (table_schema, table_name, read_at, column_name))"""
STRUCTURE_DRIFT_EVENTS_SQL = f"""
WITH {_STEPS}
SELECT table_schema, table_name, read_at, column_name,
       CASE WHEN new_position IS NULL THEN 'deprecated' WHEN old_position IS NOT NULL THEN 'moved'
            WHEN debut < read_at THEN 'revived' ELSE 'added' END AS drift_kind,
       old_position, new_position
FROM steps JOIN (SELECT table_schema, table_name, column_name, min(read_at) AS debut FROM columns GROUP BY ALL)
    USING (table_schema, table_name, column_name)
WHERE old_position IS DISTINCT FROM new_position AND {sql.is_identifier("column_name")}"""


def structure_rename_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dropped columns that were probably renamed, along with their most likely new names."""
    return find_rename_candidates(
        read(spark, data_dir, "catalog_columns"), min_similarity=0.5
    )


STRUCTURE_RENAME_CANDIDATES_SQL = f"""
WITH {_STEPS}
SELECT table_schema, table_name, read_at, o.column_name AS old_name, n.column_name AS new_name,
       {sql.name_similarity("o.column_name", "n.column_name")} AS similarity,
       o.old_position = n.new_position AS same_position
FROM steps o JOIN steps n USING (table_schema, table_name, read_at)
WHERE o.new_position IS NULL AND n.old_position IS NULL AND similarity >= 0.5
QUALIFY row_number() OVER (
    PARTITION BY table_schema, table_name, read_at, old_name ORDER BY similarity DESC, new_name) = 1"""


def structure_broken_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns referenced by drafts that are missing from their table's latest catalog snapshot."""
    return find_missing_columns(
        read(spark, data_dir, "analysis_drafts"),
        read(spark, data_dir, "catalog_columns"),
    )


STRUCTURE_BROKEN_ANALYSES_SQL = f"""
WITH sides AS (
    SELECT draft_id, {sql.trim("schema_name")} AS table_schema, unnest(['A', 'B']) AS side,
           unnest([{sql.trim("tabla_a")}, {sql.trim("tabla_b")}]) AS table_name,
           unnest([{sql.names("keys_a")}, {sql.names("keys_b")}]) AS key_names,
           unnest([{sql.names("columns_a")}, {sql.names("columns_b")}]) AS other_names
    FROM analysis_drafts),
used AS (SELECT *, unnest(list_distinct(key_names || other_names)) AS column_name FROM sides)
SELECT draft_id, side, column_name,
       CASE WHEN last_read IS NULL THEN 'unknown_table' WHEN last_seen IS NULL THEN 'never_seen' ELSE 'dropped' END
           AS problem,
       last_seen, column_name IN key_names AS in_keys
FROM used
LEFT JOIN (SELECT table_schema, table_name, max(read_at) AS last_read FROM catalog_columns GROUP BY ALL)
    USING (table_schema, table_name)
LEFT JOIN (SELECT table_schema, table_name, column_name, max(read_at) AS last_seen FROM catalog_columns GROUP BY ALL)
    USING (table_schema, table_name, column_name)
WHERE last_seen IS NULL OR last_seen < last_read"""
