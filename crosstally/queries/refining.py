"""Queries that clean the uploaded equipment and room sheets and parse them into typed values."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crosstally.jobs.overlap import run_concurrently
from crosstally.jobs.refine import refine_table
from crosstally.operators.joins import union_all
from crosstally.operators.refine import (
    read_lists,
    refine,
    refined_cells,
    refined_values,
    rejected_cells,
    try_rules,
    unit_summary,
)
from crosstally.operators.sheets import without_resent
from crosstally.plans.refinement import (
    FLAG,
    LIST,
    NUMBER,
    REQUIRED_ROLE,
    ColumnRule,
    build_key_rules,
)
from crosstally.queries import sql
from crosstally.queries.tables import ASSET_KEY, ROOM_KEY, get_data_source, read
from crosstally.sources.warehouse import Warehouse

WEIGHT = ColumnRule("weight", NUMBER, unit="kg", alias="weight_kg")
PRICE = ColumnRule("price", NUMBER, unit="EUR", parameter=",")


def _read_deduplicated_sheet(
    spark: SparkSession, data_dir: str, table: str, rules: list[ColumnRule]
) -> DataFrame:
    return without_resent(read(spark, data_dir, table), [rule.column for rule in rules])


def refine_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refine both sheets using the configuration table and return one row per stored cell."""
    warehouse = warehouse or Warehouse.temporary(spark)
    config = read(spark, data_dir, "refine_config")
    cleaning_rules = read(spark, data_dir, "cleaning_rules")

    def refine_and_unpivot(table: str) -> DataFrame:
        result = refine_table(
            table, get_data_source(spark, data_dir), config, cleaning_rules, warehouse
        )
        cells = refined_cells(
            warehouse.read(result.table), result.rules, keep=["row_id"]
        )
        return cells.select(lit(table).alias("tabla"), "*")

    return union_all(
        run_concurrently(spark, refine_and_unpivot, ["raw_assets", "raw_rooms"])
    )


REFINE_JOB_SQL = f"""
WITH kept AS (
    SELECT * FROM refine_config
    QUALIFY row_number() OVER (PARTITION BY tabla, propiedad ORDER BY config_id DESC) = 1 AND guardar),
raw AS (
    SELECT DISTINCT table_name AS tabla, column_name AS propiedad, data_type, cell,
           (min(cell) FILTER (column_name = 'row_id') OVER (PARTITION BY table_name, row_no))::BIGINT AS row_id
    FROM {sql.unpivot_tables("raw_assets", "raw_rooms")} JOIN {sql.DATA_COLUMNS} USING (table_name, column_name)),
texts AS (
    SELECT *, {sql.apply_cleaning_rule("cell")} AS text
    FROM raw JOIN kept USING (tabla, propiedad) LEFT JOIN cleaning_rules ON regla = regla_limpieza
    WHERE data_type = 'VARCHAR'),
parsed AS (
    SELECT *, CASE WHEN formato_entrada = 'numero' THEN {sql.parse_amount("text", "parametro = ','")} END AS amount,
           CASE WHEN formato_entrada = 'si_no' THEN {sql.flag("text")} END AS flag
    FROM texts),
judged AS (
    SELECT *, CASE WHEN text IS NULL THEN CASE WHEN rol = 'requisito' THEN 'required' END
                   WHEN formato_entrada IN ('numero', 'si_no') AND amount IS NULL AND flag IS NULL THEN 'format'
                   WHEN formato_entrada = 'numero' AND unidad_esperada <> ''
                        AND {sql.parse_unit("text")} NOT IN ('', lower(unidad_esperada)) THEN 'unit' END AS reason
    FROM parsed),
keys AS (
    SELECT tabla, row_id, string_agg(text, '|' ORDER BY orden_llave NULLS LAST, propiedad) AS human_key
    FROM texts WHERE rol = 'llave_humana' GROUP BY tabla, row_id HAVING count(text) = count(*))
SELECT tabla, row_id, propiedad, human_key,
       CASE WHEN coalesce(formato_entrada, '') NOT IN ('numero', 'si_no', 'lista') THEN text END AS value_text,
       CASE WHEN reason IS NULL THEN amount END AS value_number, flag AS value_flag,
       CASE WHEN formato_entrada = 'lista'
            THEN {sql.items("string_split(text, coalesce(nullif(parametro, ''), ','))")} END AS value_list,
       reason
FROM judged LEFT JOIN keys USING (tabla, row_id)"""


def refine_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the room sheet into a typed wide table using rules defined in code."""
    value_rules = [
        ColumnRule("room_use"),
        ColumnRule("area", NUMBER, unit="m2", parameter=",", alias="area_m2"),
        ColumnRule("max_load", NUMBER, unit="kg", alias="max_load_kg"),
        ColumnRule("step_free", FLAG),
        ColumnRule("required_kinds", LIST, parameter=";"),
    ]
    rules = [*build_key_rules(*ROOM_KEY), *value_rules]
    refined = refined_values(
        _read_deduplicated_sheet(spark, data_dir, "raw_rooms", rules),
        rules,
        keep=["row_id"],
    )
    return refined.select(
        "row_id", "human_key", *(rule.refined_name for rule in value_rules)
    )


REFINE_WIDE_TABLE_SQL = f"""
SELECT DISTINCT row_id, {sql.human_key(*ROOM_KEY)} AS human_key, {sql.cell("room_use")} AS room_use,
       {sql.parse_amount_in_unit("area", "m2", decimal_comma="true")} AS area_m2, {sql.parse_amount_in_unit("max_load", "kg")} AS max_load_kg,
       {sql.flag("step_free")} AS step_free, {sql.split_cell("required_kinds", ";")} AS required_kinds
FROM raw_rooms"""


def refine_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine and return the inventory cells to fix at the source: missing, unparseable or in the wrong unit."""
    warehouse = warehouse or Warehouse.temporary(spark)
    required_rules = [
        replace(rule, role=REQUIRED_ROLE) for rule in (ColumnRule("asset_name"), WEIGHT)
    ]
    rules = [
        *build_key_rules(*ASSET_KEY),
        *required_rules,
        PRICE,
        ColumnRule("fire_rated", FLAG),
    ]
    refined = refine(
        _read_deduplicated_sheet(spark, data_dir, "raw_assets", rules),
        rules,
        keep=["row_id"],
    )
    table = "quarantine_inventory_cells"
    warehouse.publish(table, rejected_cells(refined, keep=["row_id"]))
    return warehouse.read(table).select(
        "row_id", "propiedad", "human_key", "raw_value", "reason"
    )


REFINE_REJECTS_SQL = f"""
WITH cells AS (
    SELECT row_id, unnest(['asset_name', 'weight', 'price', 'fire_rated']) AS propiedad, {sql.ASSET_KEY} AS human_key,
           unnest([asset_name, weight, price, fire_rated]) AS raw_value
    FROM {sql.DISTINCT_ASSETS})
SELECT * EXCLUDE (text),
       CASE WHEN text IS NULL THEN CASE WHEN propiedad IN ('asset_name', 'weight') THEN 'required' END
            WHEN propiedad = 'asset_name' THEN NULL
            WHEN propiedad = 'fire_rated' THEN CASE WHEN ({sql.flag("text")}) IS NULL THEN 'format' END
            WHEN {sql.parse_amount("text", "propiedad = 'price'")} IS NULL THEN 'format'
            WHEN {sql.parse_unit("text")} NOT IN ('', CASE WHEN propiedad = 'price' THEN 'eur' ELSE 'kg' END) THEN 'unit'
       END AS reason
FROM (SELECT *, {sql.cell("raw_value")} AS text FROM cells)
WHERE reason IS NOT NULL"""


def refine_numbers_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the units found in inventory weights and prices against the expected units."""
    rules = [WEIGHT, PRICE]
    return unit_summary(
        _read_deduplicated_sheet(spark, data_dir, "raw_assets", rules), rules
    )


REFINE_NUMBERS_UNITS_SQL = f"""
WITH cells AS (
    SELECT unnest(['weight', 'price']) AS propiedad, unnest(['kg', 'eur']) AS expected,
           unnest([{sql.cell("weight")}, {sql.cell("price")}]) AS text
    FROM {sql.DISTINCT_ASSETS}),
parsed AS (
    SELECT *, {sql.parse_amount("text", "propiedad = 'price'")} AS amount,
           CASE WHEN amount IS NULL THEN '' ELSE {sql.parse_unit("text")} END AS found_unit
    FROM cells)
SELECT propiedad,
       CASE WHEN text IS NULL THEN 'blank' WHEN amount IS NULL THEN 'format'
            WHEN found_unit IN ('', expected) THEN 'ok' ELSE 'unit' END AS outcome,
       found_unit, count(*) AS n_cells, min(amount) AS min_value, max(amount) AS max_value
FROM parsed GROUP BY ALL"""


def refine_cleaning_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the result of applying each stored cleaning rule to the asset names."""
    asset_names = without_resent(read(spark, data_dir, "raw_assets"), ["asset_name"])
    return try_rules(asset_names, "asset_name", read(spark, data_dir, "cleaning_rules"))


REFINE_CLEANING_RULES_SQL = f"""
SELECT regla, raw_value, {sql.apply_cleaning_rule("raw_value")} AS cleaned, n_rows
FROM (SELECT asset_name AS raw_value, count(DISTINCT row_id) AS n_rows,
             unnest((SELECT list(regla) FROM cleaning_rules)) AS regla
      FROM raw_assets WHERE asset_name IS NOT NULL GROUP BY asset_name)
JOIN cleaning_rules USING (regla)"""


def string_list_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each asset's services from JSON or a comma-separated string into an array."""
    return read_lists(
        without_resent(read(spark, data_dir, "raw_assets"), ["services"]),
        "services",
        keep=["row_id"],
    )


STRING_LIST_PARSE_SQL = f"""
WITH cells AS (SELECT DISTINCT row_id, {sql.cell("services")} AS text FROM raw_assets),
forms AS (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS document,
           CASE WHEN text IS NULL THEN 'empty' WHEN json_type(document) = 'ARRAY' THEN 'json_array'
                WHEN json_type(document, '$.columns') = 'ARRAY' THEN 'json_object' ELSE 'comma' END AS list_form,
           CASE list_form WHEN 'json_array' THEN json_extract_string(document, '$[*]')
                          WHEN 'json_object' THEN json_extract_string(document, '$.columns[*]')
                          ELSE string_split(text, ',') END AS entries
    FROM cells)
SELECT row_id, list_form, {sql.names("list_transform(entries, lambda entry: coalesce(entry, 'null'))")} AS items
FROM forms"""
