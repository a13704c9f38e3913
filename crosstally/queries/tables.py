"""Schemas and readers for the construction dataset: design model, site records, uploaded sheets and metadata."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators.compare import compare
from crosstally.plans.analysis import Analysis, Comparison
from crosstally.plans.pairs import ColumnPair
from crosstally.sources import LayeredSource
from crosstally.sources.parquet import ParquetFolder
from crosstally.sources.warehouse import Warehouse

# Schemas of the tables that analyses can compare.
DATA_SCHEMAS = {
    "model_elements": """
        element_id bigint, element_code string, barcode bigint, project_code string, category string,
        description string, material string, quantity decimal(14,3), unit_price decimal(12,2), weight_kg double,
        due_at timestamp_ntz, tag_list array<string>, fire_rated boolean, serial_rule string, replaced_by string""",
    "site_records": """
        record_id bigint, element_code string, barcode_text string, project_code string, category string,
        description string, material string, measured_qty decimal(14,3), billed_price decimal(12,2),
        weight_kg double, installed_at timestamp_ntz, received_at timestamp_ntz, tag_list array<string>,
        fire_rated boolean, serial_no string, remarks string""",
    "raw_assets": """
        row_id bigint, loaded_at timestamp_ntz, revision int, building string, room string, asset_tag string,
        element_code string, asset_kind string, asset_name string, quantity string, weight string, price string,
        fire_rated string, tag_text string, services string, installed_on string, lot string, remarks string""",
    "raw_rooms": """
        row_id bigint, loaded_at timestamp_ntz, building string, room string, room_use string, area string,
        max_load string, step_free string, required_kinds string, remarks string""",
}
SCHEMAS = {
    **DATA_SCHEMAS,
    "match_reviews": """
        review_id bigint, element_id bigint, record_id bigint, queued_at timestamp_ntz, same_item boolean""",
    "refine_config": """
        config_id bigint, tabla string, propiedad string, rol string, orden_llave int, formato_entrada string,
        regla_limpieza string, unidad_esperada string, parametro string, guardar boolean""",
    "cleaning_rules": "regla string, patron string, reemplazo string, sin_acentos boolean, caja string",
    "catalog_columns": """
        table_schema string, table_name string, table_type string, read_at timestamp_ntz, column_name string,
        ordinal_position int, sample_value string""",
    "structure_log": """
        tabla string, columna_origen string, propiedad string, valor_ejemplo string,
        fecha_ultima_recepcion timestamp_ntz, vigente boolean, nota string""",
    "analysis_drafts": """
        draft_id bigint, analysis_name string, schema_name string, tabla_a string, tabla_b string,
        keys_a array<string>, keys_b array<string>, columns_a array<string>, columns_b array<string>,
        column_mapping array<struct<column_a string, column_b string>>, assignment_mode string, global_method string,
        pair_methods array<struct<pair_label string, method_id string>>, method_configs string""",
    "job_requests": "request_id bigint, submitted_at timestamp_ntz, job_kind string, payload string",
    "saved_analyses": """
        analysis_id bigint, analysis_name string, tabla_a string, tabla_b string, llave_cruce_a string,
        llave_cruce_b string, columnas_a string, columnas_b string, metodos_calculo string, work_table_name string,
        source_side string, group_by_columns string, order_by_rules string""",
}

# Corresponding columns, as (model element, site record) pairs.
QUANTITY_COLUMNS = ("quantity", "measured_qty")
PRICE_COLUMNS = ("unit_price", "billed_price")
WEIGHT_COLUMNS = ("weight_kg", "weight_kg")
TIME_COLUMNS = ("due_at", "installed_at")
MATERIAL_COLUMNS = ("material", "material")
DESCRIPTION_COLUMNS = ("description", "description")
FIRE_RATING_COLUMNS = ("fire_rated", "fire_rated")
TAG_COLUMNS = ("tag_list", "tag_list")

ASSET_KEY = ("building", "room", "asset_tag")
ROOM_KEY = ("building", "room")
# Absolute tolerance for comparing amounts and prices.
TOLERANCE = Decimal("0.01")
# Cutoff that replay queries use to split history into an earlier and a later load.
MID_YEAR = "TIMESTAMP_NTZ '2025-07-01'"


def get_data_source(spark: SparkSession, data_dir: str) -> ParquetFolder:
    """Return a source exposing the tables that analyses can compare."""
    return ParquetFolder(spark, data_dir, DATA_SCHEMAS)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return ParquetFolder(spark, data_dir, SCHEMAS).read(table)


def read_stored_or_initial(
    warehouse: Warehouse, data_dir: str, table: str
) -> DataFrame:
    """Read a table from the warehouse, falling back to the input data before the first run."""
    return LayeredSource(
        warehouse, ParquetFolder(warehouse.spark, data_dir, SCHEMAS)
    ).read(table)


def read_model_and_site(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the model elements and site records, usually sides A and B of a comparison."""
    source = get_data_source(spark, data_dir)
    return source.read("model_elements"), source.read("site_records")


def build_code_comparison(
    *pairs: ColumnPair, how: str = "inner", keep_a: tuple = (), keep_b: tuple = ()
) -> Comparison:
    """Elements against records on ``element_code``, keeping the ids of both."""
    return Comparison(
        "element_code",
        "element_code",
        pairs,
        how,
        ["element_id", *keep_a],
        ["record_id", *keep_b],
    )


def build_model_site_analysis(name: str, comparison: Comparison) -> Analysis:
    """Build an analysis that compares model elements with site records."""
    return Analysis(name, "model_elements", "site_records", comparison)


def compare_by_code(
    spark: SparkSession, data_dir: str, *pairs: ColumnPair, **options
) -> DataFrame:
    """Join elements to records on ``element_code`` and return their IDs and comparison results."""
    return compare(
        *read_model_and_site(spark, data_dir), build_code_comparison(*pairs, **options)
    ).drop("key_a", "key_b")
