"""Queries covering comparison options: join types, pairing modes, output formats and mixed column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from crosstally.operators.compare import compare, to_long_format
from crosstally.operators.sheets import without_resent
from crosstally.plans.analysis import Comparison
from crosstally.plans.pairs import (
    assign_by_label,
    assign_globally,
    assign_in_order,
    named_pair,
    pair_by_map,
    pair_by_position,
)
from crosstally.queries import sql
from crosstally.queries.tables import (
    FIRE_RATING_COLUMNS,
    MATERIAL_COLUMNS,
    PRICE_COLUMNS,
    QUANTITY_COLUMNS,
    TAG_COLUMNS,
    TIME_COLUMNS,
    build_code_comparison,
    compare_by_code,
    read_model_and_site,
    read,
)


def _outer_join_difference(
    spark: SparkSession, data_dir: str, how: str, columns: tuple[str, str]
) -> DataFrame:
    result = compare(
        *read_model_and_site(spark, data_dir),
        build_code_comparison(named_pair("math_sub", *columns, "math_sub"), how=how),
    )
    code = coalesce("key_a", "key_b").alias("element_code")
    return result.select("element_id", "record_id", code, "match_status", "math_sub")


def _outer_join_difference_sql(how: str, difference_expr: str) -> str:
    return f"""
    SELECT element_id, record_id, element_code,
           CASE WHEN record_id IS NULL THEN 'a_only' WHEN element_id IS NULL THEN 'b_only' ELSE 'both' END
               AS match_status,
           {difference_expr} AS math_sub
    FROM model_elements {how} JOIN site_records USING (element_code)"""


def reconcile_left_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price differences with a left join, keeping model elements that have no site record."""
    return _outer_join_difference(spark, data_dir, "left", PRICE_COLUMNS)


RECONCILE_LEFT_COVERAGE_SQL = _outer_join_difference_sql(
    "LEFT", "unit_price - billed_price"
)


def reconcile_right_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price differences with a right join, keeping site records that have no model element."""
    return _outer_join_difference(spark, data_dir, "right", PRICE_COLUMNS)


RECONCILE_RIGHT_COVERAGE_SQL = _outer_join_difference_sql(
    "RIGHT", "unit_price - billed_price"
)


def reconcile_full_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantity differences with a full outer join, keeping all rows from both sides."""
    return _outer_join_difference(spark, data_dir, "full", QUANTITY_COLUMNS)


RECONCILE_FULL_STATUS_SQL = _outer_join_difference_sql(
    "FULL", "quantity - measured_qty"
)


def reconcile_positional_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair two column lists of unequal length by position and compare each pair with the default method."""
    pairs = pair_by_position(
        "quantity, unit_price, weight_kg, barcode",
        "measured_qty, billed_price, weight_kg",
    )
    return compare_by_code(spark, data_dir, *assign_globally(pairs))


RECONCILE_POSITIONAL_PAIRS_SQL = f"""
SELECT element_id, record_id, quantity - measured_qty AS p0_math_sub, unit_price - billed_price AS p1_math_sub,
       CASE WHEN isfinite(a.weight_kg) AND isfinite(b.weight_kg) THEN a.weight_kg - b.weight_kg END AS p2_math_sub
FROM {sql.JOIN_ON_CODE}"""


def reconcile_repeat_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four pairs with two methods: a one-day date tolerance, then 0.5 reused for every numeric pair."""
    pairs = pair_by_position(
        "due_at, quantity, unit_price, weight_kg",
        "installed_at, measured_qty, billed_price, weight_kg",
    )
    methods = [
        ("date_tolerance", {"seconds": 86400}),
        ("math_tolerance", {"tolerance": 0.5}),
    ]
    return compare_by_code(
        spark, data_dir, *assign_in_order(pairs, methods, repeat_last=True)
    )


RECONCILE_REPEAT_LAST_SQL = f"""
SELECT element_id, record_id, abs({sql.diff_seconds("due_at", "installed_at")}) <= 86400 AS p0_date_tolerance,
       abs(quantity - measured_qty) <= 0.5 AS p1_math_tolerance,
       abs(unit_price - billed_price) <= 0.5 AS p2_math_tolerance,
       CASE WHEN isfinite(a.weight_kg) AND isfinite(b.weight_kg) THEN abs(a.weight_kg - b.weight_kg) <= 0.5 END
           AS p3_math_tolerance
FROM {sql.JOIN_ON_CODE}"""


def reconcile_long_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long-format results for a manual mapping with an incomplete entry and methods assigned by label."""
    assignments = [
        ("QUANTITY / MEASURED_QTY", "math_diff_abs"),
        ("DUE_AT / INSTALLED_AT", "date_equal"),
        ("TAG_LIST / TAG_LIST", "array_intersection"),
    ]
    pairs = assign_by_label(
        pair_by_map(
            [
                QUANTITY_COLUMNS,
                ("unit_price", ""),
                TIME_COLUMNS,
                TAG_COLUMNS,
                MATERIAL_COLUMNS,
            ]
        ),
        assignments,
    )
    return to_long_format(
        compare_by_code(spark, data_dir, *pairs),
        pairs,
        keep=["element_id", "record_id"],
    )


RECONCILE_LONG_RESULTS_SQL = f"""
SELECT element_id, record_id, 0 AS pair_index, 'QUANTITY / MEASURED_QTY' AS pair_label, 'math_diff_abs' AS method_id,
       'user' AS method_source, abs(quantity - measured_qty)::DOUBLE AS value_number, NULL::BOOLEAN AS value_flag,
       NULL::VARCHAR[] AS value_list
FROM {sql.JOIN_ON_CODE}
UNION ALL
SELECT element_id, record_id, 2, 'DUE_AT / INSTALLED_AT', 'date_equal', 'user', NULL,
       due_at::DATE = installed_at::DATE, NULL
FROM {sql.JOIN_ON_CODE}
UNION ALL
SELECT element_id, record_id, 3, 'TAG_LIST / TAG_LIST', 'array_intersection', 'user', NULL, NULL,
       list_filter(list_sort(list_distinct(a.tag_list || b.tag_list)),
                   lambda tag: list_contains(a.tag_list, tag) AND list_contains(b.tag_list, tag))
FROM {sql.JOIN_ON_CODE}
UNION ALL
SELECT element_id, record_id, 4, 'MATERIAL / MATERIAL', 'strict_equal', 'fallback_strict_equal', NULL,
       a.material = b.material, NULL
FROM {sql.JOIN_ON_CODE}"""


def reconcile_mixed_key_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the numeric barcode to the scanned barcode string and check that the element codes match."""
    code_pair = named_pair(
        "normalized_equal", "element_code", "element_code", "normalized_equal"
    )
    comparison = Comparison(
        "barcode",
        "barcode_text",
        [code_pair],
        keep_a=["element_id"],
        keep_b=["record_id"],
    )
    return (
        compare(*read_model_and_site(spark, data_dir), comparison)
        .withColumnRenamed("key_a", "barcode")
        .drop("key_b")
    )


RECONCILE_MIXED_KEY_TYPES_SQL = f"""
SELECT element_id, record_id, barcode,
       {sql.normal("a.element_code")} = {sql.normal("b.element_code")} AS normalized_equal
FROM model_elements a JOIN site_records b ON barcode::VARCHAR = barcode_text"""


def reconcile_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a raw sheet with the model, letting the methods parse its strings as numbers, dates and booleans."""
    pairs = [
        named_pair("math_ratio", "quantity", "quantity", "math_ratio"),
        named_pair("date_diff_days", "installed_on", "due_at", "date_diff_days"),
        named_pair("boolean_xor", *FIRE_RATING_COLUMNS, "boolean_logic", op="XOR"),
    ]
    assets = without_resent(
        read(spark, data_dir, "raw_assets"),
        ["element_code", *(pair.column_a for pair in pairs)],
    )
    comparison = Comparison(
        "element_code", "element_code", pairs, keep_a=["row_id"], keep_b=["element_id"]
    )
    return compare(assets, read(spark, data_dir, "model_elements"), comparison).drop(
        "key_a", "key_b"
    )


RECONCILE_TEXT_VALUES_SQL = rf"""
WITH cells AS (
    SELECT row_id, element_code, {sql.trim("quantity")} AS amount, {sql.trim("installed_on")} AS written,
           {sql.flag("fire_rated")} AS fire_rated
    FROM {sql.DISTINCT_ASSETS})
SELECT row_id, element_id,
       CASE WHEN regexp_full_match(amount, '[+-]?\d+([.]\d+)?([eE][+-]?\d+)?') AND isfinite(try_cast(amount AS DOUBLE))
            THEN try_cast(amount AS DOUBLE) / nullif(quantity, 0) END AS math_ratio,
       (CASE WHEN regexp_full_match(written, '\d\d\d\d-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d\d/\d\d/\d\d\d\d')
             THEN try_strptime(written, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%d/%m/%Y'])::DATE
        END - due_at::DATE)::INTEGER AS date_diff_days,
       a.fire_rated <> b.fire_rated AS boolean_xor
FROM cells a JOIN model_elements b USING (element_code)"""
