"""Validate submitted job requests and route them to the queue or the quarantine table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from crosstally.operators.joins import drop_duplicate_rows
from crosstally.operators.requests import is_accepted, validate_requests
from crosstally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

QUEUE_TABLE = "job_queue"
QUARANTINE_TABLE = "quarantine_job_requests"


def ingest_requests(
    requests: DataFrame, config: DataFrame, warehouse: Warehouse
) -> tuple[int, int]:
    """Append accepted requests to the queue and rejected ones, with their status, to the quarantine table.

    Return the number of rows appended to each. Requests already in either table are skipped, so
    reruns are idempotent and an interrupted run can be resumed.
    """
    incoming = drop_duplicate_rows(requests, "request_id")
    for table in filter(warehouse.exists, (QUEUE_TABLE, QUARANTINE_TABLE)):
        incoming = incoming.join(warehouse.read(table), "request_id", "anti")
    validated = validate_requests(incoming, config)
    n_queued = warehouse.append(QUEUE_TABLE, validated.filter(is_accepted()))
    n_rejected = warehouse.append(
        QUARANTINE_TABLE,
        validated.filter(~is_accepted()).select(*incoming.columns, "status"),
    )
    logger.info("Queued %d requests and refused %d.", n_queued, n_rejected)
    return n_queued, n_rejected
