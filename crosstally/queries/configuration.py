"""Queries that validate and update the refiner's configuration using the structure log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.jobs.settings import save_settings
from crosstally.jobs.structure import CONFIG_TABLE, LOG_TABLE, configure_new_columns
from crosstally.operators.configuration import (
    SETTING_KEY,
    audit_settings,
    count_enabled_columns,
)
from crosstally.queries import sql
from crosstally.queries.tables import read, read_stored_or_initial
from crosstally.sources.scratch import materialize
from crosstally.sources.warehouse import Warehouse


def _read_config_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, data_dir, "refine_config"), read(
        spark, data_dir, "structure_log"
    )


def refine_gate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enabled columns per table and flag the tables the refiner can run on."""
    return count_enabled_columns(*_read_config_and_log(spark, data_dir))


REFINE_GATE_COUNTS_SQL = """
SELECT tabla, count(*) FILTER (guardar) AS configured_count, configured_count > 0 AS may_run
FROM refine_config FULL JOIN (SELECT DISTINCT tabla FROM structure_log) USING (tabla)
WHERE tabla IS NOT NULL GROUP BY tabla"""


def ingest_config_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Add default settings for unconfigured active columns and return the stored configuration."""
    warehouse = warehouse or Warehouse.temporary(spark)
    config = read_stored_or_initial(warehouse, data_dir, CONFIG_TABLE)
    structure_log = read_stored_or_initial(warehouse, data_dir, LOG_TABLE)
    job_result = configure_new_columns(config, structure_log, warehouse)
    return warehouse.read(job_result.table).drop("config_id")


INGEST_CONFIG_MERGE_SQL = f"""
SELECT * EXCLUDE (config_id), false AS is_new FROM {sql.SETTINGS}
UNION ALL
SELECT tabla, columna_origen, 'atributo', 0, 'texto', NULL, '', '', true, true
FROM structure_log l ANTI JOIN refine_config c ON l.tabla = c.tabla AND l.columna_origen = c.propiedad
WHERE vigente"""


def ingest_config_save(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert settings into an empty configuration in two batches: each column's first submission, then the rest."""
    warehouse = warehouse or Warehouse.temporary(spark)
    submissions, structure_log = _read_config_and_log(spark, data_dir)
    rules = read(spark, data_dir, "cleaning_rules")
    table = "saved_refine_config"
    first_config_ids = materialize(
        submissions.groupBy(*SETTING_KEY)
        .agg(F.min("config_id").alias("config_id"))
        .select("config_id")
    )
    for load_id, how in {"first choices": "semi", "corrections": "anti"}.items():
        batch = submissions.join(first_config_ids, "config_id", how)
        save_settings(
            batch, load_id, submissions.limit(0), structure_log, rules, warehouse, table
        )
    saved_config = warehouse.read(table)
    return saved_config.select(*dict.fromkeys([*SETTING_KEY, *saved_config.columns]))


INGEST_CONFIG_SAVE_SQL = f"""
SELECT tabla, propiedad, * EXCLUDE (tabla, propiedad), count(*) OVER (PARTITION BY tabla, propiedad) AS n_saved
FROM refine_config c
ANTI JOIN structure_log l ON l.tabla = c.tabla AND l.columna_origen = c.propiedad AND NOT vigente
WHERE {sql.is_identifier("tabla")} AND {sql.is_identifier("propiedad")}
      AND formato_entrada IN ('texto', 'numero', 'si_no', 'lista')
      AND (coalesce(regla_limpieza, '') = '' OR regla_limpieza IN (SELECT regla FROM cleaning_rules))
QUALIFY config_id = max(config_id) OVER (PARTITION BY tabla, propiedad)"""


def structure_config_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find settings with an unknown or deprecated column, an unknown rule or format, or a duplicate key position."""
    return audit_settings(
        *_read_config_and_log(spark, data_dir), read(spark, data_dir, "cleaning_rules")
    )


STRUCTURE_CONFIG_AUDIT_SQL = f"""
WITH audited AS (
    SELECT *, count(*) OVER (PARTITION BY tabla, rol, orden_llave) AS claims FROM {sql.SETTINGS} WHERE guardar)
SELECT * FROM (
    SELECT config_id, unnest([
        CASE WHEN l.tabla IS NULL THEN 'unknown_column' END,
        CASE WHEN NOT vigente THEN 'deprecated_column' END,
        CASE WHEN regla_limpieza <> '' AND regla IS NULL THEN 'unknown_rule' END,
        CASE WHEN coalesce(formato_entrada, '') NOT IN ('texto', 'numero', 'si_no', 'lista') THEN 'unknown_format' END,
        CASE WHEN rol = 'llave_humana' AND claims > 1 THEN 'key_order_clash' END]) AS finding, s.tabla, s.propiedad
    FROM audited s LEFT JOIN structure_log l ON l.tabla = s.tabla AND l.columna_origen = s.propiedad
                   LEFT JOIN cleaning_rules ON regla = regla_limpieza)
WHERE finding IS NOT NULL"""
