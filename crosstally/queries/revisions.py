"""Queries that track the inventory across sheet revisions and reconcile it with room requirements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from crosstally.jobs.incremental import upsert_master
from crosstally.operators.ordering import get_latest_rows
from crosstally.operators.refine import refined_values
from crosstally.operators.sheets import (
    REVISION_ORDER,
    UPLOAD_ORDER,
    key_conflicts,
    newest_revisions,
    requirement_coverage,
    revision_changes,
    value_history,
)
from crosstally.plans.refinement import LIST, LOWER_CASE, ColumnRule, build_key_rules
from crosstally.queries import sql
from crosstally.queries.tables import ASSET_KEY, MID_YEAR, ROOM_KEY, read
from crosstally.sources.warehouse import Warehouse

_DESCRIBING = ["asset_kind", "asset_name"]
_COMPARED = [*_DESCRIBING, "element_code"]


def _read_refined_assets(
    spark: SparkSession,
    data_dir: str,
    values: list[str],
    key: tuple[str, ...] = ASSET_KEY,
) -> DataFrame:
    rules = [
        *build_key_rules(*key),
        *(ColumnRule(name, cleaning=LOWER_CASE) for name in values),
    ]
    return refined_values(
        read(spark, data_dir, "raw_assets"), rules, keep=REVISION_ORDER
    )


_KEYED_ASSETS = f"""(
    SELECT DISTINCT {sql.ASSET_KEY} AS human_key, revision, loaded_at, row_id, lower({sql.cell("asset_kind")}) AS kind,
           lower({sql.cell("asset_name")}) AS name, lower({sql.cell("element_code")}) AS code,
           {sql.cell("asset_name")} AS written_name
    FROM raw_assets WHERE human_key IS NOT NULL)"""
_EDITIONS = f"""(
    SELECT * FROM {_KEYED_ASSETS}
    QUALIFY row_number() OVER (PARTITION BY human_key, revision ORDER BY loaded_at DESC, row_id DESC) = 1)"""


def refine_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate asset keys within each revision and flag those with conflicting values."""
    return key_conflicts(
        _read_refined_assets(spark, data_dir, _DESCRIBING), _DESCRIBING
    )


REFINE_KEY_CONFLICTS_SQL = f"""
SELECT revision, human_key, count(*) AS n_rows, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       count(DISTINCT [kind, name]) AS n_variants, n_variants > 1 AS is_conflict
FROM {_KEYED_ASSETS} GROUP BY revision, human_key HAVING count(*) > 1"""


def refine_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each asset's kind and name, with the revision range of each version."""
    return value_history(
        _read_refined_assets(spark, data_dir, _DESCRIBING), _DESCRIBING
    )


REFINE_VALUE_HISTORY_SQL = f"""
SELECT human_key, (row_number() OVER history)::INTEGER AS version_no, revision AS from_revision,
       lead(revision) OVER history AS until_revision, kind AS asset_kind, name AS asset_name
FROM (SELECT * FROM {_EDITIONS}
      QUALIFY [kind, name] IS DISTINCT FROM lag([kind, name]) OVER (PARTITION BY human_key ORDER BY revision))
WINDOW history AS (PARTITION BY human_key ORDER BY revision)"""


def reconcile_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets added, removed or changed in the latest revision."""
    return revision_changes(_read_refined_assets(spark, data_dir, _COMPARED), _COMPARED)


RECONCILE_REVISIONS_SQL = f"""
WITH revisions AS (
    SELECT revision, row_number() OVER (ORDER BY revision DESC) AS age FROM raw_assets GROUP BY revision),
editions AS (SELECT * FROM {_EDITIONS} JOIN revisions USING (revision))
SELECT human_key,
       CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       CASE WHEN change_kind <> 'changed' THEN [] ELSE list_where(
           ['asset_kind', 'asset_name', 'element_code'],
           [o.kind IS DISTINCT FROM n.kind, o.name IS DISTINCT FROM n.name, o.code IS DISTINCT FROM n.code])
       END AS changed_columns,
       o.row_id AS old_row_id, n.row_id AS new_row_id
FROM (FROM editions WHERE age = 2) o FULL JOIN (FROM editions WHERE age = 1) n USING (human_key)
WHERE change_kind <> 'changed' OR len(changed_columns) > 0"""


def refine_latest_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the uploads in two half-year batches and return the resulting asset master table."""
    warehouse = warehouse or Warehouse.temporary(spark)
    uploads = read(spark, data_dir, "raw_assets")
    rules = [
        *build_key_rules(*ASSET_KEY),
        ColumnRule("asset_name"),
        ColumnRule("asset_kind", cleaning=LOWER_CASE),
    ]
    is_first_half = col("loaded_at") < expr(MID_YEAR)
    for load_id, load_filter in {
        "first half": is_first_half,
        "second half": ~is_first_half,
    }.items():
        upsert_master(
            "master_assets", uploads.filter(load_filter), load_id, rules, warehouse
        )
    master = warehouse.read("master_assets")
    return master.select(
        "human_key", "row_id", "revision", "asset_name", "asset_kind", "first_loaded_at"
    )


REFINE_LATEST_UPSERT_SQL = f"""
SELECT human_key, row_id, revision, written_name AS asset_name, kind AS asset_kind,
       min(loaded_at) OVER (PARTITION BY human_key) AS first_loaded_at
FROM {_KEYED_ASSETS}
QUALIFY row_number() OVER (PARTITION BY human_key ORDER BY revision DESC, loaded_at DESC, row_id DESC) = 1"""


def reconcile_room_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's missing and extra equipment kinds, based on the latest inventory revision."""
    required_kinds_rule = ColumnRule(
        "required_kinds", LIST, cleaning=LOWER_CASE, parameter=";", alias="required"
    )
    rules = [*build_key_rules(*ROOM_KEY), required_kinds_rule]
    uploads = refined_values(
        read(spark, data_dir, "raw_rooms"), rules, keep=UPLOAD_ORDER
    )
    rooms = get_latest_rows(
        uploads.drop("human_key").dropna(subset=list(ROOM_KEY)), ROOM_KEY, UPLOAD_ORDER
    )
    assets = _read_refined_assets(spark, data_dir, ["asset_kind"], ROOM_KEY)
    latest_assets = assets.filter(
        col("revision").isin(newest_revisions(assets, 1))
    ).withColumnRenamed("asset_kind", "item")
    return requirement_coverage(rooms, latest_assets, ROOM_KEY).toDF(
        *ROOM_KEY, "missing_kinds", "extra_kinds", "coverage"
    )


_ROOM = f"upper({sql.cell('building')}) AS site, upper({sql.cell('room')}) AS place"
RECONCILE_ROOM_REQUIREMENTS_SQL = f"""
WITH rooms AS (
    SELECT {_ROOM}, list_sort(list_distinct(coalesce({sql.split_cell("lower(required_kinds)", ";")}, []))) AS required
    FROM raw_rooms WHERE site IS NOT NULL AND place IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site, place ORDER BY loaded_at DESC, row_id DESC) = 1),
inventory AS (
    SELECT {_ROOM}, list_sort(list_distinct(list(lower({sql.cell("asset_kind")})))) AS kinds
    FROM raw_assets WHERE revision = (SELECT max(revision) FROM raw_assets) GROUP BY site, place)
SELECT site AS building, place AS room, list_filter(required, lambda kind: NOT kind IN present) AS missing_kinds,
       list_filter(present, lambda kind: NOT kind IN required) AS extra_kinds,
       coalesce((len(required) - len(missing_kinds)) / nullif(len(required), 0), 1) AS coverage
FROM (SELECT *, coalesce(kinds, []) AS present FROM rooms LEFT JOIN inventory USING (site, place))"""
