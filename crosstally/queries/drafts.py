"""Queries that derive column pairs, methods and target table names from users' analysis drafts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators.drafts import (
    match_columns_by_name,
    build_method_plan,
    find_incompatible_methods,
    build_specifications,
    assign_method_configs,
    derive_target_tables,
)
from crosstally.queries import sql
from crosstally.queries.tables import read

_PAIRS = f"""
aligned AS (
    SELECT draft_id, pair_index::INTEGER AS pair_index, a[pair_index + 1] AS column_a, b[pair_index + 1] AS column_b
    FROM (SELECT *, unnest(range(least(len(a), len(b)))) AS pair_index
          FROM (SELECT draft_id, {sql.names("columns_a")} AS a, {sql.names("columns_b")} AS b FROM analysis_drafts))),
mapped AS (
    SELECT draft_id, pair_index::INTEGER AS pair_index, {sql.trim("entry.column_a")} AS column_a,
           {sql.trim("entry.column_b")} AS column_b
    FROM (SELECT draft_id, unnest(column_mapping) AS entry, unnest(range(len(column_mapping))) AS pair_index
          FROM analysis_drafts)
    WHERE column_a <> '' AND column_b <> ''),
pairs AS (
    SELECT *, 'manual' AS pairing_mode FROM mapped
    UNION ALL SELECT *, 'auto' FROM aligned ANTI JOIN mapped USING (draft_id))"""


def analysis_payload_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a comparison specification for each draft, or report why the draft is invalid."""
    return build_specifications(read(spark, data_dir, "analysis_drafts"))


ANALYSIS_PAYLOAD_BUILD_SQL = f"""
WITH {_PAIRS},
judged AS (
    SELECT draft_id, ({sql.names("keys_a")})[1] AS key_a, ({sql.names("keys_b")})[1] AS key_b,
           CASE WHEN {sql.cell("schema_name")} IS NULL THEN 'no_schema'
                WHEN key_a IS NULL OR key_b IS NULL THEN 'no_key'
                WHEN draft_id NOT IN (SELECT draft_id FROM aligned) THEN 'no_columns'
                WHEN NOT {sql.has_word("analysis_name")} THEN 'bad_name' ELSE 'ok' END AS status
    FROM analysis_drafts),
specified AS (
    SELECT draft_id, key_a AS llave_cruce_a, key_b AS llave_cruce_b, pairing_mode,
           string_agg(column_a, ',' ORDER BY pair_index) AS columnas_a,
           string_agg(column_b, ',' ORDER BY pair_index) AS columnas_b
    FROM judged JOIN pairs USING (draft_id) WHERE status = 'ok' GROUP BY ALL)
SELECT * EXCLUDE (key_a, key_b) FROM judged LEFT JOIN specified USING (draft_id)"""


def pairing_method_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the method for each column pair: global, assigned by label, or the fallback."""
    return build_method_plan(read(spark, data_dir, "analysis_drafts")).drop(
        "pairing_mode"
    )


PAIRING_METHOD_PLAN_SQL = f"""
WITH {_PAIRS},
assignments AS (
    SELECT draft_id, {sql.trim("entry.pair_label")} AS label,
           nullif(last(entry.method_id ORDER BY place), '') AS assigned
    FROM (SELECT draft_id, unnest(pair_methods) AS entry, unnest(range(len(pair_methods))) AS place
          FROM analysis_drafts)
    GROUP BY draft_id, label),
labelled AS (
    SELECT *, upper(column_a || ' / ' || column_b) AS label, coalesce(assignment_mode = 'global', true) AS is_global
    FROM pairs JOIN analysis_drafts USING (draft_id))
SELECT draft_id, pair_index, column_a, column_b, label AS pair_label,
       CASE WHEN is_global THEN coalesce(global_method, 'math_sub') ELSE coalesce(assigned, 'strict_equal') END
           AS method_id,
       CASE WHEN is_global THEN 'global' WHEN assigned IS NULL THEN 'fallback_strict_equal' ELSE 'user' END
           AS method_source
FROM labelled LEFT JOIN assignments USING (draft_id, label)"""


def pairing_method_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find draft column pairs whose method is incompatible with a column's configured input format."""
    return find_incompatible_methods(
        read(spark, data_dir, "analysis_drafts"), read(spark, data_dir, "refine_config")
    )


PAIRING_METHOD_FIT_SQL = f"""
WITH uses AS (
    SELECT draft_id, pair_index, unnest(['A', 'B']) AS side,
           unnest([{sql.trim("tabla_a")}, {sql.trim("tabla_b")}]) AS tabla, unnest([column_a, column_b]) AS propiedad,
           method_id,
           CASE WHEN method_id IN ('DIFERENCIA', 'math_add', 'math_sub', 'math_diff_abs', 'math_diff_pct',
                                   'math_tolerance', 'math_ratio') THEN 'numero'
                WHEN method_id IN ('array_intersection', 'array_difference', 'array_jaccard') THEN 'lista'
                WHEN method_id = 'boolean_logic' THEN 'si_no' END AS needed_format
    FROM ({PAIRING_METHOD_PLAN_SQL}) JOIN analysis_drafts USING (draft_id))
SELECT uses.*, formato_entrada AS configured_format FROM uses JOIN {sql.SETTINGS} USING (tabla, propiedad)
WHERE formato_entrada IN ('texto', 'numero', 'si_no', 'lista') AND formato_entrada <> needed_format"""


def pairing_repeat_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each draft's method configs to its positional pairs, repeating the last config as needed."""
    return assign_method_configs(read(spark, data_dir, "analysis_drafts"))


PAIRING_REPEAT_LAST_SQL = f"""
WITH {_PAIRS},
configured AS (
    SELECT draft_id, list_filter(
        CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') ELSE [document::JSON] END,
        lambda entry: {sql.json_text("entry", "method_id")} <> '') AS methods
    FROM (SELECT draft_id, CASE WHEN json_valid(method_configs) THEN method_configs END AS document
          FROM analysis_drafts))
SELECT draft_id, pair_index, column_a, column_b, {sql.json_text("method", "method_id")} AS method_id,
       try_cast(json_extract(method, '$.options.tolerance')::VARCHAR AS DOUBLE) AS option_tolerance,
       try_cast(json_extract(method, '$.options.seconds')::VARCHAR AS DOUBLE) AS option_seconds,
       {sql.json_text("method", "options.op")} AS option_op
FROM (SELECT *, methods[least(pair_index + 1, len(methods))] AS method
      FROM aligned JOIN configured USING (draft_id) WHERE len(methods) > 0)"""


def pairing_auto_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a column mapping for each draft based on name similarity."""
    return match_columns_by_name(
        read(spark, data_dir, "analysis_drafts"), min_similarity=0.5
    )


PAIRING_AUTO_MAP_SQL = f"""
WITH a AS (SELECT DISTINCT draft_id, unnest({sql.names("columns_a")}) AS column_a FROM analysis_drafts),
b AS (SELECT draft_id, unnest(names) AS column_b, unnest(range(len(names))) AS place
      FROM (SELECT draft_id, {sql.names("columns_b")} AS names FROM analysis_drafts)),
best AS (
    SELECT draft_id, column_a, column_b, {sql.name_similarity("column_a", "column_b")} AS similarity
    FROM a JOIN b USING (draft_id) WHERE similarity >= 0.5
    QUALIFY row_number() OVER (PARTITION BY draft_id, column_a ORDER BY similarity DESC, place) = 1)
SELECT * FROM a LEFT JOIN best USING (draft_id, column_a)"""


def name_target_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each draft's target table names and count the drafts that share them."""
    return derive_target_tables(read(spark, data_dir, "analysis_drafts"))


NAME_TARGET_TABLES_SQL = r"""
WITH capitalized AS (
    SELECT draft_id, schema_name, nullif(array_to_string(list_transform(
        regexp_extract_all(strip_accents(analysis_name), '[A-Z]*[a-z0-9]+|[A-Z]+'),
        lambda word: upper(word[1]) || lower(word[2:])), ''), '') AS name
    FROM analysis_drafts),
named AS (SELECT *, regexp_replace(lower(name[1]), '\d', '_\0') || name[2:] AS camel FROM capitalized)
SELECT draft_id, 'c_results_' || camel AS result_table, 'w_table_' || camel AS work_table,
       nullif(count(camel) OVER (PARTITION BY schema_name, lower(camel)), 0) AS n_sharing
FROM named"""
