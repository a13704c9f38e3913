"""Apply refinement rules to a stream of uploaded rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegralType

from crosstally.operators.refine import refine, unkeyed_rows
from crosstally.operators.sizing import filter_without_pushdown
from crosstally.plans.names import require_columns
from crosstally.plans.refinement import ColumnRule
from crosstally.sources.scratch import materialize
from crosstally.sources.warehouse import Warehouse
from crosstally.streaming.batches import start_foreach_batch
from crosstally.streaming.stored import (
    cluster_by_column,
    prune_by_batch_keys,
    prune_by_batch_ranges,
)


def refine_stream(
    table: str,
    uploads: DataFrame,
    rules: Sequence[ColumnRule],
    keep_columns: Sequence[str],
    warehouse: Warehouse,
    row_id: str = "row_id",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append refined rows to ``table``, and raw rows with an incomplete key to ``quarantine_<table>``.

    Both tables keep ``row_id`` to deduplicate redelivered rows, however late they arrive. Rows are refined
    before the shuffle, so only quarantined rows are shuffled with all their columns, and each task
    deduplicates its rows map-side.
    """
    keep_columns = list(dict.fromkeys([row_id, *keep_columns]))
    require_columns([*keep_columns, *(rule.column for rule in rules)], uploads.columns)

    def append_new_rows(target_table: str, df: DataFrame, label: str) -> None:
        if warehouse.has(target_table, label):
            return
        df = materialize(df.dropDuplicates([row_id]))
        if warehouse.exists(target_table):
            existing_ids = warehouse.read(target_table).select(row_id)
            if isinstance(existing_ids.schema[0].dataType, IntegralType):
                existing_ids = prune_by_batch_ranges(existing_ids, df, row_id)
            existing_ids = prune_by_batch_keys(existing_ids, df, row_id).toDF("_seen")
            df = df.join(existing_ids, col(row_id).eqNullSafe(col("_seen")), "anti")
        warehouse.append(target_table, cluster_by_column(df, row_id), label)

    def process_batch(batch: DataFrame, label: str) -> None:
        append_new_rows(f"quarantine_{table}", unkeyed_rows(batch, rules), label)
        append_new_rows(
            table,
            filter_without_pushdown(
                refine(batch, rules, keep_columns), isnotnull("human_key")
            ),
            label,
        )

    return start_foreach_batch(
        uploads, process_batch, warehouse, table, trigger_interval
    )
