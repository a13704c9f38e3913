"""Work tables, column selections and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstally.jobs.preview import preview_table
from crosstally.jobs.saved import build_saved_work_tables
from crosstally.jobs.worktable import build_work_table
from crosstally.operators import tables
from crosstally.plans.worktable import WorkTable
from crosstally.queries import sql
from crosstally.queries.analyses import PLAN_AGAINST_SITE
from crosstally.queries.tables import get_data_source, read
from crosstally.sources.warehouse import Warehouse


def _stored(
    spark: SparkSession,
    data_dir: str,
    side: str,
    spec: WorkTable,
    warehouse: Warehouse | None,
) -> DataFrame:
    warehouse = warehouse or Warehouse.temporary(spark)
    result = build_work_table(
        PLAN_AGAINST_SITE, side, spec, get_data_source(spark, data_dir), warehouse
    )
    return warehouse.read(result.table)


def worktable_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build a sorted work table of site record counts per project and category."""
    spec = WorkTable.from_lists(
        "Partes por obra y categoría",
        group_by="project_code, category",
        order_by="project_code ASC, category DESC",
    )
    return _stored(spark, data_dir, "B", spec, warehouse)


WORKTABLE_JOB_SQL = """
SELECT project_code, category, count(*) AS n_rows,
       row_number() OVER (ORDER BY project_code NULLS LAST, category DESC NULLS FIRST) AS row_no
FROM site_records GROUP BY project_code, category"""


def worktable_sorted_copy(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build a work table of all model elements, sorted by category and descending due time."""
    spec = WorkTable.from_lists(
        "Plan por fecha", order_by="category ASC, due_at DESC, element_id"
    )
    work_table_df = _stored(spark, data_dir, "A", spec, warehouse)
    return work_table_df.select(
        "element_id", "element_code", "category", "due_at", "quantity", "row_no"
    )


WORKTABLE_SORTED_COPY_SQL = """
SELECT element_id, element_code, category, due_at, quantity,
       row_number() OVER (ORDER BY category NULLS LAST, due_at DESC NULLS FIRST, element_id) AS row_no
FROM model_elements"""


def worktable_totals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate installed quantities and billed amounts per category and material, ranked by amount."""
    spec = WorkTable.from_lists(
        "Importes por material",
        group_by="category, material",
        order_by="total_amount DESC",
        n_codes="count(DISTINCT element_code)",
        total_qty="sum(measured_qty)",
        total_amount="sum(measured_qty * billed_price)",
        first_installed="min(installed_at)",
        last_installed="max(installed_at)",
    )
    return _stored(spark, data_dir, "B", spec, warehouse)


WORKTABLE_TOTALS_SQL = """
SELECT *, row_number() OVER (ORDER BY total_amount DESC NULLS FIRST, category NULLS LAST, material NULLS LAST) AS row_no
FROM (SELECT category, material, count(*) AS n_rows, count(DISTINCT element_code) AS n_codes,
             sum(measured_qty)::DECIMAL(24, 3) AS total_qty,
             sum(measured_qty::DECIMAL(24, 3) * billed_price)::DECIMAL(37, 5) AS total_amount,
             min(installed_at) AS first_installed, max(installed_at) AS last_installed
      FROM site_records GROUP BY category, material)"""


def worktable_saved_requests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build every work table requested by a saved analysis and report the status of each request."""
    analyses_df = read(spark, data_dir, "saved_analyses")
    return build_saved_work_tables(
        analyses_df,
        get_data_source(spark, data_dir),
        warehouse or Warehouse.temporary(spark),
    )


WORKTABLE_SAVED_REQUESTS_SQL = f"""
WITH headers AS (SELECT table_name, list(column_name) AS names FROM {sql.DATA_COLUMNS} GROUP BY ALL),
asked AS (
    SELECT analysis_id, work_table_name, {sql.split_comma_list("group_by_columns")} AS grouped,
           {sql.trim("CASE WHEN coalesce(source_side, 'A') = 'A' THEN tabla_a ELSE tabla_b END")} AS source_table,
           list_transform({sql.split_comma_list("order_by_rules")},
                          lambda rule: regexp_split_to_array(rule, '{sql.WHITE_SPACE}')[1]) AS ordered
    FROM saved_analyses WHERE work_table_name IS NOT NULL),
judged AS (
    SELECT asked.*,
           CASE WHEN NOT {sql.has_word("work_table_name")} THEN 'bad_name' WHEN names IS NULL THEN 'unknown_table'
                WHEN NOT list_has_all(names, grouped) THEN 'bad_group'
                WHEN NOT list_has_all(CASE WHEN len(grouped) > 0 THEN grouped ELSE names END, ordered) THEN 'bad_order'
                ELSE 'done' END AS status
    FROM asked LEFT JOIN headers ON table_name = source_table),
source_rows AS (
    SELECT analysis_id,
           coalesce(list(cell ORDER BY column_name) FILTER (column_name IN grouped), [row_no::VARCHAR]) AS identity
    FROM judged JOIN {sql.unpivot_tables("model_elements", "site_records", "raw_assets", "raw_rooms")}
        ON table_name = source_table
    GROUP BY analysis_id, row_no)
SELECT analysis_id, source_table, status, CASE WHEN status = 'done' THEN count(DISTINCT identity) END AS n_rows
FROM judged LEFT JOIN source_rows USING (analysis_id) GROUP BY analysis_id, source_table, status"""


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select inventory columns from raw editor input, which includes padded and blank names."""
    selection = [" weight", "", "row_id", "asset_name ", "revision"]
    return tables.select_columns(read(spark, data_dir, "raw_assets"), selection)


SELECT_COLUMNS_SQL = "SELECT weight, row_id, asset_name, revision FROM raw_assets"


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently received site records."""
    return preview_table(
        get_data_source(spark, data_dir),
        "site_records",
        "received_at DESC, record_id DESC",
    ).rows


TABLE_PREVIEW_SQL = """
SELECT *, 'site_records' AS watched_table,
       (row_number() OVER (ORDER BY received_at DESC, record_id DESC) - 1)::INTEGER AS row_index,
       (count(*) OVER ())::INTEGER AS row_count
FROM (SELECT * FROM site_records ORDER BY received_at DESC, record_id DESC LIMIT 10)"""
