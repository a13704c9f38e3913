"""Queries that audit and repair the join keys between site records and model elements."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lower, upper, when

from crosstally.functions.methods import date_diff_seconds
from crosstally.functions.text import trim_to_null, normalized, trimmed
from crosstally.operators.graphs import group_by_shared_label, resolve_replacements
from crosstally.operators.joins import lookup_join
from crosstally.operators.keys import audit_join_key, compute_value_overlap
from crosstally.operators.linking import (
    compare_one_to_one,
    link_by_cascade,
    find_fuzzy_key_matches,
    find_duplicate_rows,
)
from crosstally.operators.word_overlap import find_similar_texts
from crosstally.plans.pairs import named_pair
from crosstally.queries import sql
from crosstally.queries.tables import (
    QUANTITY_COLUMNS,
    build_code_comparison,
    read_model_and_site,
    read,
)


def reconcile_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sound ``element_code`` is as a join key, and how many rows a join on it gives."""
    return audit_join_key(*read_model_and_site(spark, data_dir), "element_code")


RECONCILE_KEY_AUDIT_SQL = """
WITH keys AS (
    SELECT coalesce(a.code, b.code) AS code, coalesce(a.n, 0) AS n_a, coalesce(b.n, 0) AS n_b,
           CASE WHEN a.code = b.code THEN a.n * b.n ELSE 0 END AS joined
    FROM (SELECT element_code AS code, count(*) AS n FROM model_elements GROUP BY ALL) a
    FULL JOIN (SELECT element_code AS code, count(*) AS n FROM site_records GROUP BY ALL) b
        ON a.code IS NOT DISTINCT FROM b.code)
SELECT CASE WHEN code IS NULL THEN 'null_key' WHEN n_b = 0 THEN 'a_only' WHEN n_a = 0 THEN 'b_only'
            WHEN joined = 1 THEN 'one_to_one' WHEN n_a = 1 THEN 'one_to_many' WHEN n_b = 1 THEN 'many_to_one'
            ELSE 'many_to_many' END AS key_class,
       count(*) AS n_keys, sum(n_a)::BIGINT AS rows_a, sum(n_b)::BIGINT AS rows_b, sum(joined)::BIGINT AS joined_rows,
       max(joined) AS max_joined
FROM keys GROUP BY key_class"""


def reconcile_key_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each site record to at most one element, trying exact code, then normalized code, then barcode."""
    elements, records = read_model_and_site(spark, data_dir)
    exact_code = when(trimmed("element_code") != "", col("element_code"))
    normalized_code = lower(trim_to_null("element_code"))
    rules = {
        "exact": (exact_code, exact_code),
        "normalized": (normalized_code, normalized_code),
        "barcode": (trim_to_null("barcode_text"), col("barcode").cast("string")),
    }
    return link_by_cascade(records, elements, "record_id", "element_id", rules)


RECONCILE_KEY_CASCADE_SQL = f"""
WITH candidates AS (
    SELECT record_id, 1 AS rank, 'exact' AS rule, element_id FROM {sql.JOIN_ON_CODE} WHERE {sql.trim("a.element_code")} <> ''
    UNION ALL
    SELECT record_id, 2, 'normalized', element_id
    FROM model_elements a JOIN site_records b
        ON lower({sql.cell("a.element_code")}) = lower({sql.cell("b.element_code")})
    UNION ALL
    SELECT record_id, 3, 'barcode', element_id
    FROM model_elements JOIN site_records ON barcode::VARCHAR = {sql.trim("barcode_text")}),
best AS (SELECT * FROM candidates QUALIFY rank = min(rank) OVER (PARTITION BY record_id))
SELECT record_id, coalesce(min(rule), 'none') AS matched_by, min(element_id) AS element_id,
       count(element_id) AS n_candidates
FROM site_records LEFT JOIN best USING (record_id) GROUP BY record_id"""


def reconcile_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each code, compare the n-th element by due date with the n-th record by installation date."""
    result = compare_one_to_one(
        *read_model_and_site(spark, data_dir),
        build_code_comparison(
            named_pair("math_sub", *QUANTITY_COLUMNS, "math_sub"), how="full"
        ),
        order_a=["due_at", "element_id"],
        order_b=["installed_at", "record_id"],
    )
    return result.withColumnRenamed("key", "element_code")


RECONCILE_ONE_TO_ONE_SQL = """
SELECT element_code, occurrence, element_id, record_id,
       CASE WHEN record_id IS NULL THEN 'a_only' WHEN element_id IS NULL THEN 'b_only' ELSE 'both' END AS match_status,
       quantity - measured_qty AS math_sub
FROM (SELECT *, row_number() OVER (PARTITION BY element_code ORDER BY due_at NULLS LAST, element_id) AS occurrence
      FROM model_elements)
FULL JOIN (
    SELECT *, row_number() OVER (PARTITION BY element_code ORDER BY installed_at NULLS LAST, record_id) AS occurrence
    FROM site_records) USING (element_code, occurrence)
WHERE element_code IS NOT NULL"""


def reconcile_fuzzy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unmatched site code, find the model codes at edit distance 1."""
    elements, records = read_model_and_site(spark, data_dir)
    code = upper(trimmed("element_code")).alias("key")
    candidates = find_fuzzy_key_matches(
        used=records.select(code), known=elements.select(code)
    )
    return candidates.toDF("site_code", "model_code", "n_records", "n_candidates")


RECONCILE_FUZZY_KEYS_SQL = f"""
WITH model AS (SELECT DISTINCT upper({sql.cell("element_code")}) AS code FROM model_elements),
site AS (SELECT upper({sql.cell("element_code")}) AS code, count(*) AS n_records FROM site_records GROUP BY ALL),
orphans AS (SELECT * FROM site ANTI JOIN model USING (code)),
m AS (SELECT code, place, code[:place - 1] || code[place + 1:] AS rest
      FROM (SELECT *, unnest(generate_series(1, length(code))) AS place FROM model)),
o AS (SELECT code, n_records, place, code[:place - 1] || code[place + 1:] AS rest
      FROM (SELECT *, unnest(generate_series(1, length(code))) AS place FROM orphans)),
near AS (
    SELECT o.code AS site_code, m.code AS model_code, n_records FROM o JOIN m USING (place, rest)
    UNION SELECT o.code, m.code, n_records FROM o JOIN m ON o.rest = m.code
    UNION SELECT o.code, m.code, n_records FROM o JOIN m ON o.code = m.rest)
SELECT *, count(*) OVER (PARTITION BY site_code) AS n_candidates FROM near"""


def reconcile_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site records that duplicate an earlier record under a new ID, with their delay after the original."""
    records = read(spark, data_dir, "site_records").filter(isnotnull("installed_at"))
    normalized_keys = map(normalized, ("element_code", "description", "serial_no"))
    exact_keys = map(col, ("installed_at", "measured_qty", "billed_price"))
    return find_duplicate_rows(
        records, [*exact_keys, *normalized_keys], arrival=["received_at", "record_id"]
    ).select(
        "record_id",
        col("original.record_id").alias("original_id"),
        "n_copies",
        date_diff_seconds(col("received_at"), col("original.received_at")).alias(
            "delay_seconds"
        ),
    )


RECONCILE_DOUBLE_ENTRIES_SQL = f"""
SELECT record_id, first(record_id) OVER entry AS original_id, count(*) OVER entry AS n_copies,
       {sql.diff_seconds("received_at", "min(received_at) OVER entry")} AS delay_seconds
FROM site_records WHERE installed_at IS NOT NULL
WINDOW entry AS (
    PARTITION BY {sql.normal("element_code")}, {sql.normal("description")}, {sql.normal("serial_no")},
                 measured_qty, billed_price, installed_at
    ORDER BY received_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY record_id <> original_id"""


def pairing_value_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct-value overlap for every pair of model and site record string columns."""
    return compute_value_overlap(*read_model_and_site(spark, data_dir))


PAIRING_VALUE_OVERLAP_SQL = f"""
WITH texts AS (
    SELECT DISTINCT table_name, column_name, lower({sql.cell("cell")}) AS text
    FROM {sql.DATA_COLUMNS} LEFT JOIN {sql.unpivot_tables("model_elements", "site_records")} USING (table_name, column_name)
    WHERE data_type = 'VARCHAR'),
a AS (SELECT column_name AS column_a, text FROM texts WHERE table_name = 'model_elements'),
b AS (SELECT column_name AS column_b, text FROM texts WHERE table_name = 'site_records'),
pairs AS (SELECT column_a, count(text) AS distinct_a, unnest((SELECT list(DISTINCT column_b) FROM b)) AS column_b
          FROM a GROUP BY column_a)
SELECT column_a, column_b, distinct_a, distinct_b, coalesce(shared, 0) AS n_common,
       n_common / nullif(distinct_a + distinct_b - n_common, 0) AS jaccard
FROM pairs JOIN (SELECT column_b, count(text) AS distinct_b FROM b GROUP BY ALL) USING (column_b)
LEFT JOIN (SELECT column_a, column_b, count(*) AS shared FROM a JOIN b USING (text) GROUP BY ALL)
    USING (column_a, column_b)"""


def replaced_code_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each model code to its final replacement and count the site records that resolve to that code."""
    elements, records = read_model_and_site(spark, data_dir)
    codes = elements.select(col("element_code").alias("code"), "replaced_by")
    resolved = resolve_replacements(
        codes, uses=records.select(col("element_code").alias("code"))
    )
    return resolved.toDF("element_code", "final_code", "hops", "endless", "n_records")


REPLACED_CODE_RESOLUTION_SQL = f"""
WITH RECURSIVE {sql.REPLACEMENT_CTES},
booked AS (
    SELECT final_code, count(record_id) AS n_records
    FROM resolved LEFT JOIN site_records USING (element_code) GROUP BY ALL)
SELECT element_code, final_code, hops, final_code IS NULL AS endless, n_records
FROM codes LEFT JOIN resolved USING (element_code) LEFT JOIN booked USING (final_code)"""


def linked_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of distinct element codes linked by shared barcodes."""
    elements, records = read_model_and_site(spark, data_dir)
    model_barcodes = elements.select(
        col("barcode").cast("string"), "element_code"
    ).toDF("label", "node")
    site_barcodes = records.select("barcode_text", "element_code").toDF("label", "node")
    return group_by_shared_label(model_barcodes, site_barcodes).toDF(
        "element_code", "group_code", "group_size"
    )


LINKED_CODE_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([a.element_code, b.element_code]) AS code, unnest([b.element_code, a.element_code]) AS other
    FROM model_elements a JOIN site_records b ON barcode::VARCHAR = barcode_text AND a.element_code <> b.element_code),
reached(code, start) AS (
    SELECT code, code FROM links GROUP BY code HAVING code < min(other)
    UNION
    SELECT other, start FROM reached JOIN links USING (code) WHERE other > start)
SELECT code AS element_code, min(start) AS group_code, count(*) OVER (PARTITION BY min(start)) AS group_size
FROM reached GROUP BY code"""


def approx_description_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records with unmatched codes to elements by description, requiring word Jaccard similarity >= 0.8."""
    elements, records = read_model_and_site(spark, data_dir)
    model_codes = elements.select("element_code").distinct()
    record_descriptions = records.select("record_id", "element_code", "description")
    unmatched_records = lookup_join(
        record_descriptions, model_codes, "element_code", "anti"
    )
    links = find_similar_texts(
        unmatched_records.select(
            col("record_id").alias("id"), col("description").alias("text")
        ),
        elements.select(
            col("element_id").alias("id"), col("description").alias("text")
        ),
        Fraction(4, 5),
    )
    return links.toDF("record_id", "element_id", "jaccard")


_WORDS = (
    "list_distinct(regexp_extract_all(lower(strip_accents(description)), '[a-z0-9]+'))"
)
APPROX_DESCRIPTION_LINKS_SQL = f"""
WITH orphans AS (
    SELECT record_id, len({_WORDS}) AS n_a, unnest({_WORDS}) AS word
    FROM site_records ANTI JOIN model_elements USING (element_code)),
planned AS (SELECT element_id, len({_WORDS}) AS n_b, unnest({_WORDS}) AS word FROM model_elements)
SELECT record_id, element_id, count(*) / (n_a + n_b - count(*)) AS jaccard
FROM orphans JOIN planned USING (word)
GROUP BY record_id, element_id, n_a, n_b
HAVING 5 * count(*) >= 4 * (n_a + n_b - count(*))"""
