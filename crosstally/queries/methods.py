"""Queries that apply each family of comparison methods to elements and site records joined on element code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators.compare import compare
from crosstally.plans.analysis import Comparison
from crosstally.plans.pairs import named_pair
from crosstally.queries import sql
from crosstally.queries.tables import (
    DESCRIPTION_COLUMNS,
    FIRE_RATING_COLUMNS,
    MATERIAL_COLUMNS,
    PRICE_COLUMNS,
    QUANTITY_COLUMNS,
    TAG_COLUMNS,
    TIME_COLUMNS,
    WEIGHT_COLUMNS,
    compare_by_code,
    read_model_and_site,
)


def method_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact sum and differences of the planned and measured quantities."""
    methods = ("math_add", "math_sub", "math_diff_abs", "DIFERENCIA")
    return compare_by_code(
        spark,
        data_dir,
        *[named_pair(method.lower(), *QUANTITY_COLUMNS, method) for method in methods],
    )


METHOD_ARITHMETIC_SQL = f"""
SELECT element_id, record_id, quantity + measured_qty AS math_add, quantity - measured_qty AS math_sub,
       abs(quantity - measured_qty) AS math_diff_abs, measured_qty - quantity AS diferencia
FROM {sql.JOIN_ON_CODE}"""


def method_relative_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage difference and ratio of the planned price relative to the billed price."""
    methods = ("math_diff_pct", "math_ratio")
    return compare_by_code(
        spark,
        data_dir,
        *[named_pair(method, *PRICE_COLUMNS, method) for method in methods],
    )


METHOD_RELATIVE_DIFFERENCE_SQL = f"""
SELECT element_id, record_id, 100 * (unit_price - billed_price) / nullif(billed_price, 0)::DOUBLE AS math_diff_pct,
       unit_price / nullif(billed_price, 0)::DOUBLE AS math_ratio
FROM {sql.JOIN_ON_CODE}"""


def method_math_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether quantity, price and weight match within their respective tolerances."""
    return compare_by_code(
        spark,
        data_dir,
        named_pair("qty_within", *QUANTITY_COLUMNS, "math_tolerance"),
        named_pair("price_within", *PRICE_COLUMNS, "math_tolerance", tolerance=0.5),
        named_pair("weight_within", *WEIGHT_COLUMNS, "math_tolerance", tolerance=0.25),
    )


METHOD_MATH_TOLERANCE_SQL = f"""
SELECT element_id, record_id, abs(quantity - measured_qty) <= 0.01 AS qty_within,
       abs(unit_price - billed_price) <= 0.5 AS price_within,
       CASE WHEN isfinite(a.weight_kg) AND isfinite(b.weight_kg) THEN abs(a.weight_kg - b.weight_kg) <= 0.25 END
           AS weight_within
FROM {sql.JOIN_ON_CODE}"""


def method_date_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the due time minus the installation time, in seconds and in calendar days."""
    methods = ("date_diff_seconds", "date_diff_days")
    return compare_by_code(
        spark,
        data_dir,
        *[named_pair(method, *TIME_COLUMNS, method) for method in methods],
    )


METHOD_DATE_DIFFERENCE_SQL = f"""
SELECT element_id, record_id, {sql.diff_seconds("due_at", "installed_at")} AS date_diff_seconds,
       (due_at::DATE - installed_at::DATE)::INTEGER AS date_diff_days
FROM {sql.JOIN_ON_CODE}"""


def method_date_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the due and installation times fall on the same date, within a minute and within an hour."""
    return compare_by_code(
        spark,
        data_dir,
        named_pair("date_equal", *TIME_COLUMNS, "date_equal"),
        named_pair("date_tolerance", *TIME_COLUMNS, "date_tolerance"),
        named_pair(
            "date_tolerance_hour", *TIME_COLUMNS, "date_tolerance", seconds=3600
        ),
    )


METHOD_DATE_AGREEMENT_SQL = f"""
SELECT element_id, record_id, due_at::DATE = installed_at::DATE AS date_equal,
       abs({sql.diff_seconds("due_at", "installed_at")}) <= 60 AS date_tolerance,
       abs({sql.diff_seconds("due_at", "installed_at")}) <= 3600 AS date_tolerance_hour
FROM {sql.JOIN_ON_CODE}"""


def method_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag null materials on either side, on both sides, in the model and in the site record."""
    modes = ("any", "both", "a", "b")
    pairs = [
        named_pair(f"null_{mode}", *MATERIAL_COLUMNS, "null_check", mode=mode)
        for mode in modes
    ]
    return compare_by_code(spark, data_dir, *pairs)


METHOD_NULL_CHECK_SQL = f"""
SELECT element_id, record_id, a.material IS NULL OR b.material IS NULL AS null_any,
       a.material IS NULL AND b.material IS NULL AS null_both,
       a.material IS NULL AS null_a, b.material IS NULL AS null_b
FROM {sql.JOIN_ON_CODE}"""


def method_boolean_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the model and site fire rating flags with AND, OR and XOR."""
    pairs = [
        named_pair(f"logic_{op.lower()}", *FIRE_RATING_COLUMNS, "boolean_logic", op=op)
        for op in ("AND", "OR", "XOR")
    ]
    return compare_by_code(spark, data_dir, *pairs)


METHOD_BOOLEAN_LOGIC_SQL = f"""
SELECT element_id, record_id, n = 2 AS logic_and, n > 0 AS logic_or, n = 1 AS logic_xor
FROM (SELECT element_id, record_id, a.fire_rated::INTEGER + b.fire_rated::INTEGER AS n FROM {sql.JOIN_ON_CODE})"""


def method_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quantities by value, and materials by exact and normalized string equality."""
    return compare_by_code(
        spark,
        data_dir,
        named_pair("igualdad", *QUANTITY_COLUMNS, "IGUALDAD"),
        named_pair("strict_equal", *MATERIAL_COLUMNS, "strict_equal"),
        named_pair("normalized_equal", *MATERIAL_COLUMNS, "normalized_equal"),
    )


METHOD_EQUALITY_SQL = f"""
SELECT element_id, record_id, quantity = measured_qty AS igualdad, a.material = b.material AS strict_equal,
       {sql.normal("a.material")} = {sql.normal("b.material")} AS normalized_equal
FROM {sql.JOIN_ON_CODE}"""


def method_fuzzy_levenshtein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Levenshtein similarity of the two descriptions and flag scores of at least 0.8."""
    return compare_by_code(
        spark,
        data_dir,
        named_pair("fuzzy_levenshtein", *DESCRIPTION_COLUMNS, "fuzzy_levenshtein"),
        named_pair(
            "is_similar", *DESCRIPTION_COLUMNS, "fuzzy_levenshtein", threshold=0.8
        ),
    )


METHOD_FUZZY_LEVENSHTEIN_SQL = f"""
SELECT element_id, record_id, 1 - edits / greatest(longer, 1) AS fuzzy_levenshtein, 5 * edits <= longer AS is_similar
FROM (SELECT element_id, record_id, greatest(length(a.description), length(b.description)) AS longer,
             {sql.code_point_distance("levenshtein", "a.description", "b.description")} AS edits
      FROM {sql.JOIN_ON_CODE})"""


def method_fuzzy_jaro_winkler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaro-Winkler similarity of the two descriptions."""
    return compare_by_code(
        spark,
        data_dir,
        named_pair("fuzzy_jaro_winkler", *DESCRIPTION_COLUMNS, "fuzzy_jaro_winkler"),
    )


METHOD_FUZZY_JARO_WINKLER_SQL = f"""
SELECT element_id, record_id,
       CASE WHEN a.description = b.description THEN 1
            ELSE {sql.code_point_distance("jaro_winkler_similarity", "a.description", "b.description")}
       END AS fuzzy_jaro_winkler
FROM {sql.JOIN_ON_CODE}"""


def method_contains_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether one description is a substring of the other, in each direction."""
    directions = {"b_in_a": "b_in_a", "a_in_b": "a_in_b", "either_way": "either"}
    pairs = [
        named_pair(name, *DESCRIPTION_COLUMNS, "contains_check", direction=direction)
        for name, direction in directions.items()
    ]
    return compare_by_code(spark, data_dir, *pairs)


METHOD_CONTAINS_CHECK_SQL = f"""
SELECT element_id, record_id, contains(a.description, b.description) AS b_in_a,
       contains(b.description, a.description) AS a_in_b, b_in_a OR a_in_b AS either_way
FROM {sql.JOIN_ON_CODE}"""


def method_regex_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the serial number matches the element's regex and whether both descriptions contain a size."""
    elements, records = read_model_and_site(spark, data_dir)
    pairs = [
        named_pair("regex_match", "serial_no", "serial_rule", "regex_match"),
        named_pair(
            "both_match", *DESCRIPTION_COLUMNS, "regex_match", pattern="[0-9]+ mm"
        ),
    ]
    comparison = Comparison(
        "element_code",
        "element_code",
        pairs,
        keep_a=["record_id"],
        keep_b=["element_id"],
    )
    return compare(records, elements, comparison).select(
        "element_id", "record_id", "regex_match", "both_match"
    )


METHOD_REGEX_MATCH_SQL = f"""
SELECT element_id, record_id, try(regexp_matches(serial_no, serial_rule)) AS regex_match,
       regexp_matches(a.description, '[0-9]+ mm')::INTEGER + regexp_matches(b.description, '[0-9]+ mm')::INTEGER = 2
           AS both_match
FROM {sql.JOIN_ON_CODE}"""


def method_array_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intersection, symmetric difference and Jaccard index of the two tag arrays."""
    methods = ("array_intersection", "array_difference", "array_jaccard")
    return compare_by_code(
        spark,
        data_dir,
        *[named_pair(method, *TAG_COLUMNS, method) for method in methods],
    )


METHOD_ARRAY_OVERLAP_SQL = f"""
SELECT element_id, record_id, list_filter(tags, lambda tag: tag IN in_a AND tag IN in_b) AS array_intersection,
       list_filter(tags, lambda tag: NOT (tag IN in_a AND tag IN in_b)) AS array_difference,
       CASE WHEN len(tags) = 0 THEN 1 ELSE len(array_intersection) / len(tags) END AS array_jaccard
FROM (SELECT element_id, record_id, list_distinct(a.tag_list) AS in_a, list_distinct(b.tag_list) AS in_b,
             list_sort(list_distinct(a.tag_list || b.tag_list)) AS tags
      FROM {sql.JOIN_ON_CODE})"""
