"""Reconciliation reports across the plan, site records and inventory."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, struct, upper

from crosstally.functions.parsing import parse_boolean
from crosstally.functions.text import trim_to_null, trimmed
from crosstally.operators.graphs import resolve_replacement_chains
from crosstally.operators.joins import lookup_join
from crosstally.operators.ordering import get_top_n_per_group
from crosstally.operators.reports import (
    calibrate_margin,
    compute_quantity_balance,
    compute_run_delta,
    build_scorecard,
    compare_three_way,
)
from crosstally.operators.sheets import REVISION_ORDER
from crosstally.plans.pairs import named_pair
from crosstally.queries import sql
from crosstally.queries.tables import (
    MATERIAL_COLUMNS,
    MID_YEAR,
    PRICE_COLUMNS,
    QUANTITY_COLUMNS,
    TIME_COLUMNS,
    TOLERANCE,
    compare_by_code,
    read_model_and_site,
    read,
)


def reconcile_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched rows per project that agree on quantity, price, material and installation date."""
    checks = [
        named_pair("same_quantity", *QUANTITY_COLUMNS, "math_tolerance"),
        named_pair("same_price", *PRICE_COLUMNS, "math_tolerance"),
        named_pair("same_material", *MATERIAL_COLUMNS, "normalized_equal"),
        named_pair("same_day", *TIME_COLUMNS, "date_equal"),
    ]
    return build_scorecard(
        compare_by_code(spark, data_dir, *checks, keep_a=("project_code",)),
        checks,
        ["project_code"],
    )


RECONCILE_SCORECARD_SQL = f"""
SELECT project_code, pair_label, count(*) FILTER (agrees) AS n_agree, count(*) FILTER (NOT agrees) AS n_differ,
       count(*) FILTER (agrees IS NULL) AS n_unknown, avg(agrees::INTEGER) AS agree_rate
FROM (SELECT a.project_code,
             unnest(['QUANTITY / MEASURED_QTY', 'UNIT_PRICE / BILLED_PRICE', 'MATERIAL / MATERIAL',
                     'DUE_AT / INSTALLED_AT']) AS pair_label,
             unnest([abs(quantity - measured_qty) <= 0.01, abs(unit_price - billed_price) <= 0.01,
                     {sql.normal("a.material")} = {sql.normal("b.material")},
                     due_at::DATE = installed_at::DATE]) AS agrees
      FROM {sql.JOIN_ON_CODE})
GROUP BY project_code, pair_label"""


def reconcile_top_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten price discrepancies per category by absolute cost impact over the measured quantity."""
    price_gap = named_pair("price_gap", *PRICE_COLUMNS, "math_sub")
    compared = compare_by_code(
        spark,
        data_dir,
        price_gap,
        keep_a=("category", "element_code"),
        keep_b=("measured_qty",),
    )
    discrepancies = compared.withColumn(
        "impact", F.abs(col("price_gap") * col("measured_qty"))
    ).filter(col("impact") > 0)
    top_discrepancies = get_top_n_per_group(
        discrepancies, ["category"], [desc("impact"), "element_id", "record_id"], 10
    )
    return top_discrepancies.select(
        "category", "place", "element_id", "record_id", "element_code", "impact"
    )


RECONCILE_TOP_DISCREPANCIES_SQL = f"""
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY impact DESC, element_id, record_id))::INTEGER AS place,
       element_id, record_id, element_code, impact
FROM (SELECT a.category, element_id, record_id, a.element_code,
             abs((unit_price - billed_price) * measured_qty::DECIMAL(24, 3))::DECIMAL(28, 5) AS impact
      FROM {sql.JOIN_ON_CODE})
WHERE impact > 0
QUALIFY place <= 10"""


def _compute_balance(elements: DataFrame, records: DataFrame) -> DataFrame:
    planned = elements.withColumnRenamed("quantity", "amount")
    measured = records.withColumnsRenamed(
        {"measured_qty": "amount", "received_at": "booked_at"}
    )
    return compute_quantity_balance(planned, measured, "element_code", TOLERANCE)


def _balance_sql(elements_table: str, records_table: str) -> str:
    return f"""
    SELECT element_code, coalesce(total, 0)::DECIMAL(24, 3) AS planned,
           coalesce(sum(amount), 0)::DECIMAL(24, 3) AS measured, planned - measured AS balance,
           CASE WHEN total IS NULL THEN 'unplanned' WHEN count(amount) = 0 THEN 'not_started'
                WHEN abs(balance) <= 0.01 THEN 'settled' WHEN balance > 0 THEN 'short' ELSE 'over' END AS status,
           min(received_at) FILTER (so_far > coalesce(total, 0) + 0.01) AS overrun_at
    FROM (SELECT element_code, coalesce(sum(quantity), 0) AS total FROM {elements_table} GROUP BY ALL)
    FULL JOIN (SELECT element_code, received_at, coalesce(measured_qty, 0) AS amount,
                      sum(coalesce(measured_qty, 0)) OVER (PARTITION BY element_code ORDER BY received_at) AS so_far
               FROM {records_table}) USING (element_code)
    WHERE element_code IS NOT NULL
    GROUP BY element_code, total"""


def reconcile_quantity_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and measured totals per code, and find when the running total first exceeded the plan."""
    return _compute_balance(*read_model_and_site(spark, data_dir))


RECONCILE_QUANTITY_BALANCE_SQL = _balance_sql("model_elements", "site_records")


def reconcile_current_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity balance without superseded elements, remapping their records to the current code."""
    elements, records = read_model_and_site(spark, data_dir)
    chains = resolve_replacement_chains(
        elements.withColumnRenamed("element_code", "code")
    )
    superseded = chains.select(col("node").alias("element_code"), "end").dropna()
    current_elements = lookup_join(
        elements.select("element_code", "quantity"), superseded, "element_code", "anti"
    )
    mapped_records = lookup_join(
        records.select("element_code", "measured_qty", "received_at"),
        superseded,
        "element_code",
    )
    return _compute_balance(
        current_elements,
        mapped_records.withColumn("element_code", coalesce("end", "element_code")),
    )


RECONCILE_CURRENT_CODES_SQL = f"""
WITH RECURSIVE {sql.REPLACEMENT_CTES},
current_elements AS (FROM model_elements ANTI JOIN (FROM resolved WHERE hops > 0) USING (element_code)),
rebooked AS (
    SELECT * REPLACE (coalesce(final_code, element_code) AS element_code)
    FROM site_records LEFT JOIN resolved USING (element_code))
{_balance_sql("current_elements", "rebooked")}"""


def reconcile_run_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify price discrepancies as opened, resolved, changed or unchanged since mid-year."""
    elements, records = read_model_and_site(spark, data_dir)
    delta = compute_run_delta(
        elements.select(
            "element_id", "element_code", col("unit_price").alias("amount")
        ),
        records.withColumnRenamed("billed_price", "amount"),
        key="element_code",
        recency=["received_at", "record_id"],
        seen_earlier=col("received_at") < expr(MID_YEAR),
        tolerance=TOLERANCE,
    )
    return delta.select("element_id", "old_diff", "new_diff", "transition")


RECONCILE_RUN_DELTA_SQL = f"""
WITH runs AS (
    SELECT element_id,
           first(unit_price - billed_price ORDER BY received_at DESC, record_id DESC)
               FILTER (received_at < {sql.MID_YEAR}) AS old_diff,
           first(unit_price - billed_price ORDER BY received_at DESC, record_id DESC) AS new_diff
    FROM {sql.JOIN_ON_CODE} GROUP BY element_id)
SELECT *, CASE WHEN coalesce(abs(old_diff), 0) <= 0.01 THEN 'opened'
               WHEN coalesce(abs(new_diff), 0) <= 0.01 THEN 'resolved'
               WHEN old_diff = new_diff THEN 'unchanged' ELSE 'changed' END AS transition
FROM runs WHERE abs(old_diff) > 0.01 OR abs(new_diff) > 0.01"""


def reconcile_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fire ratings per code across model, site and inventory, flagging the source that differs from the rest."""

    def read_source(table: str, value: Column, *order_columns: str) -> DataFrame:
        code = upper(trim_to_null("element_code")).alias("element_code")
        return read(spark, data_dir, table).select(
            code, value.alias("value"), struct(*order_columns).alias("recency")
        )

    sources = {
        "model": read_source("model_elements", col("fire_rated"), "element_id"),
        "site": read_source(
            "site_records", col("fire_rated"), "received_at", "record_id"
        ),
        "assets": read_source(
            "raw_assets", parse_boolean(trimmed("fire_rated")), *REVISION_ORDER
        ),
    }
    return compare_three_way(sources, "element_code").withColumnsRenamed(
        {name: f"fire_{name}" for name in sources}
    )


_CODE = f"upper({sql.cell('element_code')})"
RECONCILE_THREE_WAY_SQL = f"""
WITH m AS (SELECT {_CODE} AS code, first(fire_rated ORDER BY element_id DESC) AS fire_model
           FROM model_elements GROUP BY code),
     s AS (SELECT {_CODE} AS code, first(fire_rated ORDER BY received_at DESC, record_id DESC) AS fire_site
           FROM site_records GROUP BY code),
     a AS (SELECT {_CODE} AS code,
                  first({sql.flag("fire_rated")} ORDER BY revision DESC, loaded_at DESC, row_id DESC) AS fire_assets
           FROM raw_assets GROUP BY code)
SELECT code AS element_code,
       list_where(['model', 'site', 'assets'], [m.code IS NOT NULL, s.code IS NOT NULL, a.code IS NOT NULL])
           AS found_in,
       fire_model, fire_site, fire_assets,
       CASE WHEN fire_model <> fire_site AND fire_model <> fire_assets THEN 'model'
            WHEN fire_site <> fire_model AND fire_site <> fire_assets THEN 'site'
            WHEN fire_assets <> fire_model AND fire_assets <> fire_site THEN 'assets' END AS odd_source
FROM m FULL JOIN s USING (code) FULL JOIN a USING (code)
WHERE code IS NOT NULL"""


def tolerance_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each category's price tolerance to the 95th percentile before mid-year and test it on later records."""
    price_diff_pair = named_pair("gap", *PRICE_COLUMNS, "math_diff_abs")
    price_diffs = compare_by_code(
        spark, data_dir, price_diff_pair, keep_a=("category",), keep_b=("received_at",)
    )
    return calibrate_margin(
        price_diffs, "category", col("received_at") < expr(MID_YEAR), Decimal("0.95")
    )


TOLERANCE_CALIBRATION_SQL = f"""
SELECT category, len(past) AS n_past, len(later) AS n_later, past[(95 * len(past) + 99) // 100] AS margin,
       CASE WHEN len(past) > 0 THEN len(list_filter(later, lambda gap: gap > margin)) END AS n_exceeding
FROM (SELECT category, coalesce(list(gap ORDER BY gap) FILTER (is_past), []) AS past,
             coalesce(list(gap) FILTER (NOT is_past), []) AS later
      FROM (SELECT a.category, abs(unit_price - billed_price) AS gap, received_at < {sql.MID_YEAR} AS is_past
            FROM {sql.JOIN_ON_CODE})
      WHERE gap IS NOT NULL GROUP BY category)"""
