"""Run a function on every micro-batch of a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crosstally.sources.scratch import scratch_scope
from crosstally.sources.warehouse import Warehouse


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    warehouse: Warehouse,
    table: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and a label that is stable across replays.

    Intermediate results are cleaned up after each batch.
    """

    def process_with_label(batch: DataFrame, batch_id: int) -> None:
        # Include the query id so that batches from a new checkpoint are not mistaken for replays.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch.sparkSession):
            process_batch(batch, f"{query_id}/{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.option(
        "checkpointLocation", warehouse.path(table, "_stream")
    )
    return writer.foreachBatch(process_with_label).trigger(**trigger).start()
