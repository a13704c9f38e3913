"""Queries that validate submitted job requests and derive their table lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstally.jobs.intake import QUARANTINE_TABLE, QUEUE_TABLE, ingest_requests
from crosstally.operators.joins import union_all
from crosstally.operators.requests import build_lineage, find_stale_tables
from crosstally.queries import sql
from crosstally.queries.tables import read
from crosstally.sources.warehouse import Warehouse


def job_request_intake(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the job requests and return each with its status from the queue and quarantine tables."""
    warehouse = warehouse or Warehouse.temporary(spark)
    ingest_requests(
        read(spark, data_dir, "job_requests"),
        read(spark, data_dir, "refine_config"),
        warehouse,
    )
    stored_requests = union_all(map(warehouse.read, (QUEUE_TABLE, QUARANTINE_TABLE)))
    return stored_requests.select(
        "request_id", "status", "schema_name", "source_tables", "target_table"
    )


def _request_field_sql(*aliases: str) -> str:
    return sql.trim(
        f"coalesce({', '.join(sql.json_text('document', name) for name in aliases)}, '')"
    )


_FIELDS = f"""
fields AS (
    SELECT request_id, submitted_at, job_kind, json_type(document) = 'OBJECT' AS is_object,
           {_request_field_sql("schemaName", "schema_name")} AS schema_name, {_request_field_sql("targetTable")} AS target,
           {_request_field_sql("tableA", "tabla_a")} AS table_a, {_request_field_sql("tableB", "tabla_b")} AS table_b,
           {_request_field_sql("sourceTable")} AS source, {_request_field_sql("joinKeyA", "llave_cruce_a")} AS key_a,
           {_request_field_sql("joinKeyB", "llave_cruce_b")} AS key_b,
           len({sql.split_comma_list(_request_field_sql("columnsA", "columnas_a"))}) AS n_a,
           len({sql.split_comma_list(_request_field_sql("columnsB", "columnas_b"))}) AS n_b,
           len({sql.split_comma_list(_request_field_sql("calculationMethods", "metodos_calculo"))}) AS n_methods
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM job_requests))"""
_JUDGED = f"""
{_FIELDS},
judged AS (
    SELECT *, CASE job_kind WHEN 'compare' THEN [schema_name, table_a, table_b, key_a, key_b, target]
                            WHEN 'refine' THEN [schema_name, source]
                            WHEN 'worktable' THEN [schema_name, source, target] END AS needed,
           CASE WHEN is_object IS NOT TRUE THEN 'malformed' WHEN needed IS NULL THEN 'unknown_kind'
                WHEN len(list_filter(needed, lambda name: NOT {sql.is_identifier("name")})) > 0 THEN 'bad_identifier'
                WHEN job_kind = 'compare' AND (n_a = 0 OR n_a <> n_b OR n_a <> n_methods) THEN 'count_mismatch'
                WHEN job_kind = 'refine' AND tabla IS NULL THEN 'not_configured' ELSE 'accepted' END AS status
    FROM fields LEFT JOIN (SELECT DISTINCT tabla FROM refine_config WHERE guardar) ON tabla = source)"""
JOB_REQUEST_INTAKE_SQL = f"""
WITH {_JUDGED}
SELECT request_id, status, schema_name,
       CASE WHEN job_kind = 'compare' THEN [table_a, table_b] ELSE [source] END AS source_tables,
       CASE WHEN job_kind <> 'refine' THEN target END AS target_table
FROM judged WHERE status = 'accepted'
UNION ALL SELECT request_id, status, NULL, NULL, NULL FROM judged WHERE status <> 'accepted'"""


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tables upstream of each result and work table, for change impact analysis."""
    return build_lineage(read(spark, data_dir, "job_requests"))


_LINEAGE = f"""
{_FIELDS},
edges AS (
    SELECT schema_name, target, input, max(submitted_at) AS submitted_at
    FROM (SELECT *, unnest([table_a, table_b, source]) AS input FROM fields)
    WHERE schema_name <> '' AND target <> '' AND input <> '' GROUP BY ALL),
levels(schema_name, target_table, frontier, seen, hops) AS (
    SELECT DISTINCT schema_name, target, [target], [target], 0 FROM edges
    UNION ALL
    SELECT schema_name, target_table, list(DISTINCT input), seen || list(DISTINCT input), hops + 1
    FROM (SELECT *, unnest(frontier) AS target FROM levels) JOIN edges USING (schema_name, target)
    WHERE NOT input IN seen GROUP BY schema_name, target_table, seen, hops),
paths AS (SELECT schema_name, target_table, unnest(frontier) AS upstream_table, hops FROM levels WHERE hops > 0)"""
TABLE_LINEAGE_SQL = f"""
WITH RECURSIVE {_LINEAGE}
SELECT *, (schema_name, upstream_table) NOT IN (SELECT (schema_name, target) FROM edges) AS is_origin FROM paths"""


def table_rerun_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result and work tables that are stale because an upstream table was rebuilt."""
    return find_stale_tables(
        read(spark, data_dir, "job_requests"), read(spark, data_dir, "refine_config")
    )


TABLE_RERUN_PLAN_SQL = f"""
WITH RECURSIVE {_JUDGED},
edges AS (
    SELECT schema_name, target, submitted_at,
           unnest(CASE WHEN job_kind = 'compare' THEN [table_a, table_b] ELSE [source] END) AS input
    FROM judged WHERE status = 'accepted' AND job_kind <> 'refine'),
built AS (SELECT schema_name, target AS name, max(submitted_at) AS built_at FROM edges GROUP BY ALL),
overtaken AS (
    SELECT e.schema_name, target AS name
    FROM edges e LEFT JOIN built b ON b.schema_name = e.schema_name AND name = input
    GROUP BY ALL HAVING max(built_at) > max(submitted_at)),
stale(schema_name, name) AS (
    FROM overtaken UNION SELECT schema_name, target FROM stale JOIN edges USING (schema_name) WHERE input = name),
walks(schema_name, name, step) AS (
    SELECT *, 1 FROM overtaken
    UNION SELECT schema_name, target, step + 1 FROM walks JOIN edges USING (schema_name)
          WHERE input = name AND target <> name AND step <= (SELECT count(*) FROM stale))
SELECT schema_name, name AS target_table, built_at, min(step) = 1 AS has_newer_input,
       CASE WHEN (schema_name, name) NOT IN (
           WITH RECURSIVE looped(schema_name, name) AS (
               SELECT schema_name, name FROM walks WHERE step > (SELECT count(*) FROM stale)
               UNION SELECT schema_name, target FROM looped JOIN edges USING (schema_name) WHERE input = name)
           SELECT (schema_name, name) FROM looped) THEN max(step) END AS rebuild_step
FROM walks JOIN built USING (schema_name, name) GROUP BY schema_name, name, built_at"""
