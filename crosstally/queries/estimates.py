"""Approximate statistics and ML-based suggestions for configuring comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log1p, when

from crosstally.functions import methods
from crosstally.functions.text import item_set, normalized
from crosstally.learning.column_mapping import propose_mappings
from crosstally.learning.input_format import suggest_formats
from crosstally.learning.match_classifier import score_links, join_linked_records
from crosstally.learning.match_weights import estimate_weights
from crosstally.operators.sketches import (
    find_heavy_hitters,
    estimate_key_overlap,
    estimate_result_quantiles,
)
from crosstally.operators.word_overlap import word_set
from crosstally.plans.pairs import named_pair
from crosstally.queries.tables import (
    PRICE_COLUMNS,
    TIME_COLUMNS,
    compare_by_code,
    read_model_and_site,
    read,
)

# Reviews queued on or after this date, and every fifth setting, are held out for model evaluation.
LEARN_VERDICTS_BEFORE = "TIMESTAMP_NTZ '2025-09-01'"
HOLD_OUT_EVERY = 5


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and overlap of codes, descriptions and barcodes in the model and site records."""
    candidate_keys = {
        "element_code": ("element_code", "element_code"),
        "description": ("description", "description"),
        "barcode": ("barcode", "barcode_text"),
    }
    return estimate_key_overlap(*read_model_and_site(spark, data_dir), candidate_keys)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (values in at least 0.2% of site records) to detect catch-all and placeholder keys."""
    columns = ["element_code", "barcode_text", "project_code", "serial_no"]
    return find_heavy_hitters(
        read(spark, data_dir, "site_records"), columns, share=0.002
    )


def approx_difference_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of price and date differences per category to help choose tolerances."""
    pairs = named_pair("math_sub", *PRICE_COLUMNS, "math_sub"), named_pair(
        "date_diff_seconds", *TIME_COLUMNS, "date_diff_seconds"
    )
    result = compare_by_code(spark, data_dir, *pairs, keep_a=("category",))
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    quantiles = estimate_result_quantiles(
        result, [pair.result_name for pair in pairs], ["category"], probabilities
    )
    return quantiles.withColumnRenamed("measure", "method_id")


def match_weight_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the true match rate of the join on element code and each column's agreement weight."""
    columns_by_field = {
        name: (name, name)
        for name in ("project_code", "category", "material", "fire_rated")
    } | {"price": PRICE_COLUMNS}
    pairs = [
        named_pair(name, *columns, "IGUALDAD")
        for name, columns in columns_by_field.items()
    ]
    return estimate_weights(
        compare_by_code(spark, data_dir, *pairs), list(columns_by_field)
    )


def _build_link_features(element: Column, record: Column) -> dict[str, Column]:
    def log_ratio(planned: Column, actual: Column) -> Column:
        return F.abs(log1p(F.abs(planned)) - log1p(F.abs(actual)))

    return {
        "code": methods.fuzzy_levenshtein(
            element["element_code"], record["element_code"]
        ),
        "words": methods.array_jaccard(element["description"], record["description"]),
        "tags": methods.array_jaccard(element["tag_list"], record["tag_list"]),
        "material": methods.normalized_equal(element["material"], record["material"]),
        "weight": log_ratio(element["weight_kg"], record["weight_kg"]),
        "fire_rated": element["fire_rated"] == record["fire_rated"],
        "same_price": methods.math_tolerance(
            element["unit_price"], record["billed_price"]
        ),
        "price": log_ratio(element["unit_price"], record["billed_price"]),
        "days": log1p(
            F.abs(methods.date_diff_days(element["due_at"], record["installed_at"]))
        ),
    }


def learned_match_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each candidate link's match probability, training on reviews queued before the cutoff date."""
    elements, records = read_model_and_site(spark, data_dir)
    common_columns = [
        "element_code",
        "description",
        "tag_list",
        "material",
        "weight_kg",
        "fire_rated",
    ]
    links = join_linked_records(
        read(spark, data_dir, "match_reviews"),
        elements.select("element_id", *common_columns, "unit_price", "due_at"),
        records.select("record_id", *common_columns, "billed_price", "installed_at"),
        ids=("element_id", "record_id"),
        prepare={
            "element_code": normalized,
            "description": word_set,
            "tag_list": item_set,
        },
    )
    label = when(col("queued_at") < expr(LEARN_VERDICTS_BEFORE), col("same_item"))
    return score_links(
        links,
        _build_link_features(col("a"), col("b")),
        label,
        ["review_id", "element_id", "record_id"],
    )


def learned_input_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an input format for each column in the structure log, training on the configured columns."""
    structure_log = read(spark, data_dir, "structure_log")
    config = read(spark, data_dir, "refine_config")
    catalog = read(spark, data_dir, "catalog_columns")
    return suggest_formats(
        structure_log,
        config,
        catalog,
        learn_from=col("config_id") % HOLD_OUT_EVERY != 0,
    )


def learned_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a join key, column pairs and comparison methods for each draft's two tables."""
    return propose_mappings(
        read(spark, data_dir, "analysis_drafts"),
        read(spark, data_dir, "catalog_columns"),
    )
