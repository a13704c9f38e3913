"""Streaming jobs, backfilled from the stored tables in several micro-batches.

Given the warehouse of an interrupted run, each job resumes from its checkpoint.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from crosstally.jobs.structure import LOG_TABLE
from crosstally.plans.pairs import named_pair
from crosstally.plans.refinement import FLAG, LIST, ColumnRule, build_key_rules
from crosstally.queries import sql
from crosstally.queries.refining import WEIGHT
from crosstally.queries.structure import TARGET_COLUMN
from crosstally.queries.tables import (
    ASSET_KEY,
    PRICE_COLUMNS,
    QUANTITY_COLUMNS,
    TIME_COLUMNS,
    TOLERANCE,
    build_code_comparison,
    read_model_and_site,
    build_model_site_analysis,
    read,
)
from crosstally.sources.feeds import replay_as_stream
from crosstally.sources.warehouse import Warehouse
from crosstally.streaming.reconcile import (
    TimeMatch,
    compare_stream_to_static,
    compare_streams,
    count_daily_mismatches,
)
from crosstally.streaming.refine import refine_stream
from crosstally.streaming.structure import sync_catalog_stream


def stream_reconcile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile the price of each incoming site record against the model."""

    def with_verdict(result_df: DataFrame) -> DataFrame:
        verdict = (
            when(col("match_status") == "b_only", "unmatched")
            .when(col("agrees"), "agree")
            .when(~col("agrees"), "differ")
            .otherwise("unknown")
        )
        return result_df.select(
            "record_id", "element_id", "math_sub", verdict.alias("verdict")
        )

    warehouse = warehouse or Warehouse.temporary(spark)
    elements_df, records_df = read_model_and_site(spark, data_dir)
    pairs = named_pair("math_sub", *PRICE_COLUMNS, "math_sub"), named_pair(
        "agrees", *PRICE_COLUMNS, "math_tolerance"
    )
    analysis = build_model_site_analysis(
        "Precios al llegar", build_code_comparison(*pairs, how="right")
    )
    site_stream = replay_as_stream(
        records_df.select(*analysis.comparison.columns_b),
        "record_id",
        warehouse,
        "feed_billed_prices",
    )
    compare_stream_to_static(
        analysis, elements_df, site_stream, warehouse, finish=with_verdict
    ).awaitTermination()
    return warehouse.read(analysis.result_table)


STREAM_RECONCILE_SQL = """
SELECT record_id, element_id, unit_price - billed_price AS math_sub,
       CASE WHEN element_id IS NULL THEN 'unmatched' WHEN math_sub IS NULL THEN 'unknown'
            WHEN abs(math_sub) <= 0.01 THEN 'agree' ELSE 'differ' END AS verdict
FROM site_records LEFT JOIN model_elements USING (element_code)"""


def stream_reconcile_two_sided(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find installations within 24 hours of their element's due time, using a stream-stream join."""
    warehouse = warehouse or Warehouse.temporary(spark)
    elements_df, records_df = read_model_and_site(spark, data_dir)
    pairs = [
        named_pair("date_diff_seconds", *TIME_COLUMNS, "date_diff_seconds"),
        named_pair("math_sub", *QUANTITY_COLUMNS, "math_sub"),
    ]
    analysis = build_model_site_analysis(
        "Montaje en plazo", build_code_comparison(*pairs)
    )
    model_stream = replay_as_stream(
        elements_df.select(*analysis.comparison.columns_a),
        "element_id",
        warehouse,
        "feed_due_dates",
    )
    site_stream = replay_as_stream(
        records_df.select(*analysis.comparison.columns_b),
        "record_id",
        warehouse,
        "feed_installations",
    )
    compare_streams(
        analysis,
        model_stream,
        site_stream,
        TimeMatch(*TIME_COLUMNS, timedelta(hours=24)),
        warehouse,
    ).awaitTermination()
    return warehouse.read(analysis.result_table).drop("key_a", "key_b")


STREAM_RECONCILE_TWO_SIDED_SQL = f"""
SELECT element_id, record_id, {sql.diff_seconds("due_at", "installed_at")} AS date_diff_seconds,
       quantity - measured_qty AS math_sub
FROM {sql.JOIN_ON_CODE}
WHERE installed_at BETWEEN due_at - INTERVAL 24 HOURS AND due_at + INTERVAL 24 HOURS"""


def stream_daily_mismatches(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Keep running counts, per installation day, of records that are unmatched, mispriced or over 48 hours late."""
    warehouse = warehouse or Warehouse.temporary(spark)
    elements_df, records_df = read_model_and_site(spark, data_dir)
    planned_prices_df = elements_df.select("element_code", "unit_price").toDF(
        "key", "price"
    )
    billed_prices_df = records_df.select(
        "element_code", "billed_price", "installed_at", "received_at"
    )
    site_stream = replay_as_stream(
        billed_prices_df, "received_at", warehouse, "feed_daily_records"
    )
    event_stream = site_stream.toDF("key", "price", "happened_at", "received_at")
    table = "daily_mismatches"
    count_daily_mismatches(
        table,
        planned_prices_df,
        event_stream,
        TOLERANCE,
        timedelta(hours=48),
        warehouse,
    ).awaitTermination()
    return warehouse.read(table).withColumnRenamed("day", "install_day")


STREAM_DAILY_MISMATCHES_SQL = """
SELECT installed_at::DATE AS install_day, count(DISTINCT record_id) AS n_records,
       count(*) FILTER (element_id IS NULL) AS n_unmatched,
       count(DISTINCT record_id) FILTER (abs(unit_price - billed_price) > 0.01) AS n_mispriced,
       count(DISTINCT record_id) FILTER (received_at > installed_at + INTERVAL 48 HOURS) AS n_late
FROM site_records LEFT JOIN model_elements USING (element_code)
WHERE installed_at IS NOT NULL GROUP BY install_day"""


def stream_refine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally build a typed inventory from uploads, deduplicating resent rows."""
    warehouse = warehouse or Warehouse.temporary(spark)
    value_rules = [
        WEIGHT,
        ColumnRule("fire_rated", FLAG),
        ColumnRule("tag_text", LIST, alias="tag_list"),
    ]
    rules = [*build_key_rules(*ASSET_KEY), *value_rules]
    assets_df = read(spark, data_dir, "raw_assets")
    table = "refined_arrivals"
    upload_stream = replay_as_stream(assets_df, "row_id", warehouse, "feed_uploads")
    refine_stream(
        table, upload_stream, rules, ["row_id", "revision"], warehouse
    ).awaitTermination()
    return warehouse.read(table).select(
        "row_id", "human_key", "revision", *(rule.refined_name for rule in value_rules)
    )


STREAM_REFINE_SQL = f"""
SELECT DISTINCT row_id, {sql.ASSET_KEY} AS human_key, revision, {sql.parse_amount_in_unit("weight", "kg")} AS weight_kg,
       {sql.flag("fire_rated")} AS fire_rated, {sql.split_cell("tag_text", ",")} AS tag_list
FROM raw_assets WHERE human_key IS NOT NULL"""


def stream_structure_sync(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream all catalog snapshots into the structure log and return the updated log."""
    warehouse = warehouse or Warehouse.temporary(spark)
    catalog_stream = replay_as_stream(
        read(spark, data_dir, "catalog_columns"), "read_at", warehouse, "feed_readings"
    )
    sync_catalog_stream(
        catalog_stream, read(spark, data_dir, "structure_log"), TARGET_COLUMN, warehouse
    ).awaitTermination()
    return warehouse.read(LOG_TABLE)


STREAM_STRUCTURE_SYNC_SQL = f"""
WITH headers AS (
    SELECT table_name AS tabla, column_name AS columna_origen, sample_value, read_at,
           read_at = max(read_at) OVER (PARTITION BY table_name) AS is_present
    FROM catalog_columns
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY read_at DESC, sample_value NULLS LAST) = 1
            AND {sql.is_identifier("column_name")})
SELECT tabla, columna_origen, columna_origen AS propiedad, sample_value AS valor_ejemplo,
       read_at AS fecha_ultima_recepcion, is_present AS vigente, nota
FROM headers LEFT JOIN structure_log USING (tabla, columna_origen)
UNION ALL
SELECT * REPLACE (vigente AND tabla NOT IN (SELECT table_name FROM catalog_columns) AS vigente)
FROM structure_log ANTI JOIN headers USING (tabla, columna_origen)"""
