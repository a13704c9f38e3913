"""Keep the structure log in sync with a stream of catalog snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crosstally.jobs.structure import LOG_TABLE
from crosstally.operators.joins import lookup_join
from crosstally.operators.structure import (
    LOG_KEY,
    catalog_rows,
    check_log,
    last_seen,
    merge_log,
    sightings_of,
)
from crosstally.sources.warehouse import Warehouse
from crosstally.streaming.batches import start_foreach_batch

HEADERS_TABLE = "headers_last_seen"


def sync_catalog_stream(
    snapshots: DataFrame,
    initial_log: DataFrame,
    target_column: str,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each batch of catalog rows into the stored log, which is initialized from ``initial_log``.

    Rows may arrive late, duplicated or separately from the rest of their snapshot. Each batch is therefore
    first merged into a table of last-seen times per header, which is independent of arrival order. Log rows
    for the tables in the batch are then synced from it. Rows for other tables are not rewritten.
    """
    check_log(initial_log, target_column)
    if not warehouse.exists(LOG_TABLE):
        warehouse.publish(LOG_TABLE, initial_log)

    def process_batch(batch: DataFrame, label: str) -> None:
        def merge_last_seen(stored_df: DataFrame | None) -> DataFrame:
            if stored_df is None:
                return last_seen(batch)
            affected_df = lookup_join(
                stored_df, batch.select("tabla").distinct(), "tabla", "semi"
            )
            return last_seen(affected_df.unionByName(batch))

        def sync_log(log: DataFrame) -> DataFrame:
            observations = sightings_of(warehouse.read_labelled(HEADERS_TABLE, label))
            return merge_log(log, observations, target_column, other_tables=False).drop(
                "change"
            )

        warehouse.upsert_once(HEADERS_TABLE, label, LOG_KEY, merge_last_seen)
        warehouse.upsert_once(LOG_TABLE, label, LOG_KEY, sync_log)

    return start_foreach_batch(
        catalog_rows(snapshots), process_batch, warehouse, LOG_TABLE, trigger_interval
    )
