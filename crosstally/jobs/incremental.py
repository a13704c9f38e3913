"""Incrementally upsert batches into warehouse tables.

Each function reads only the target table and the new batch, never an earlier batch, and writes only
the affected rows. Writes are labelled with the load id, which makes them idempotent: a replayed
batch is applied exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from crosstally.errors import Refused
from crosstally.functions.text import exact_column
from crosstally.jobs import JobResult
from crosstally.operators.compare import compare
from crosstally.operators.joins import lookup_join
from crosstally.operators.ordering import get_latest_rows
from crosstally.operators.refine import refined_values, unkeyed_rows
from crosstally.operators.sheets import REVISION_ORDER, keyed_rows
from crosstally.plans.analysis import Analysis
from crosstally.plans.refinement import ColumnRule
from crosstally.sources.scratch import materialize
from crosstally.sources.warehouse import Warehouse


def upsert_latest_comparison(
    analysis: Analysis,
    side_a: DataFrame,
    batch: DataFrame,
    load_id: str,
    order_by: Sequence[str],
    warehouse: Warehouse,
) -> JobResult:
    """Incrementally compare each A row with the latest B row for its join key, given a batch of B rows.

    The output has A's columns, ``n_records``, the ``order_by`` columns of the latest B row and the results.
    The comparison's ``keep_a`` columns must uniquely identify the A rows. The latest B row per key is stored
    in a second table, so A rows inserted or updated later are also compared against earlier batches.
    """
    comparison = analysis.comparison
    table = analysis.result_table
    if not comparison.keep_a:
        raise Refused(
            "no_columns", "Keep the columns that identify the rows of side A."
        )
    columns_a = comparison.columns_a
    key = comparison.key_b
    latest_table = f"{table}_latest_b"
    side_a = side_a.select(*columns_a)

    def build_latest_b_updates(existing: DataFrame | None) -> DataFrame:
        rows = batch.select(
            *dict.fromkeys([*comparison.columns_b, *order_by]),
            lit(1).alias("n_records"),
        )
        rows = rows.filter(isnotnull(key))
        if existing is not None:
            rows = existing.join(rows.select(key).distinct(), key, "semi").unionByName(
                rows
            )
        return get_latest_rows(
            rows, [key], order_by, also={"n_records": F.sum("n_records")}
        )

    def compare_rows(rows_a: DataFrame, rows_b: DataFrame, how: str) -> DataFrame:
        plan = replace(
            comparison, how=how, keep_a=columns_a, keep_b=["n_records", *order_by]
        )
        return (
            compare(rows_a, rows_b, plan, lookup_join)
            .drop("key_a", "key_b", "match_status")
            .fillna(0, "n_records")
        )

    def build_result_updates(existing: DataFrame | None) -> DataFrame:
        if existing is None:
            return compare_rows(side_a, warehouse.read(latest_table), "left")
        changed_a = materialize(side_a.subtract(existing.select(*columns_a)))
        affected = compare_rows(
            side_a, warehouse.read_labelled(latest_table, load_id), "inner"
        )
        affected = affected.join(
            changed_a.select(*comparison.keep_a), list(comparison.keep_a), "anti"
        )
        return compare_rows(
            changed_a, warehouse.read(latest_table), "left"
        ).unionByName(affected)

    warehouse.upsert_once(latest_table, load_id, [key], build_latest_b_updates)
    return JobResult(
        table,
        warehouse.upsert_once(table, load_id, comparison.keep_a, build_result_updates),
    )


def upsert_master(
    table: str,
    batch: DataFrame,
    load_id: str,
    rules: Sequence[ColumnRule],
    warehouse: Warehouse,
) -> JobResult:
    """Refine a batch and upsert it into a master table that holds the latest row per natural key.

    A late-arriving older revision never overwrites a newer one. Rows with an incomplete key are
    deduplicated and appended unmodified to ``quarantine_<table>``.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_rows(
            df,
            ["human_key"],
            REVISION_ORDER,
            also={"first_loaded_at": F.min("first_loaded_at")},
        )

    def build_updates(existing: DataFrame | None) -> DataFrame:
        refined = refined_values(batch, rules, keep=REVISION_ORDER)
        keyed = keyed_rows(
            refined, *REVISION_ORDER, *(rule.refined_name for rule in rules)
        )
        incoming = keyed.withColumn("first_loaded_at", col("loaded_at"))
        if existing is None:
            return deduplicate(incoming)
        incoming = materialize(incoming)
        affected = existing.join(
            incoming.select("human_key").distinct(), "human_key", "semi"
        )
        return deduplicate(affected.unionByName(incoming))

    append_new_rows(
        warehouse,
        f"quarantine_{table}",
        unkeyed_rows(batch, rules).distinct(),
        "row_id",
        load_id,
    )
    return JobResult(
        table, warehouse.upsert_once(table, load_id, ["human_key"], build_updates)
    )


def append_new_rows(
    warehouse: Warehouse, table: str, df: DataFrame, key: str, label: str = ""
) -> int:
    """Append the rows whose ``key`` is not already in the table. ``df`` must be unique on ``key``."""
    if warehouse.exists(table):
        df = df.join(warehouse.read(table), key, "anti").select(
            *map(exact_column, df.columns)
        )
    return warehouse.append(table, df, label)
