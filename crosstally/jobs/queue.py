"""Process the queue of accepted requests in order and record each outcome."""

from __future__ import annotations

import logging
import re
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException, ArithmeticException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from crosstally.errors import Refused
from crosstally.jobs.intake import QUARANTINE_TABLE, QUEUE_TABLE
from crosstally.jobs.pages import Description, iter_pages
from crosstally.jobs.refine import RefineResult
from crosstally.jobs.submitted import OpenSchema, run_request
from crosstally.operators.joins import union_all
from crosstally.sources.scratch import scratch_scope
from crosstally.sources.small import small_frame
from crosstally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

OUTCOMES_TABLE = "job_outcomes"

_OUTCOME_SCHEMA = "request_id bigint, status string, n_rows bigint, n_within bigint, n_rejects bigint, reason string"
_RESULT_COLUMN_PATTERN = r"p[0-9]+_\w+"


def process_queue(warehouse: Warehouse, open_schema: OpenSchema) -> int:
    """Run the queued requests that have no outcome yet, by ascending ``request_id``, and return how many ran.

    Requests run sequentially, since each may read the output of an earlier one. A non-retryable error,
    such as a missing table, marks the request as failed and does not stop the others. A cluster failure
    aborts the run and leaves the request pending. The retry keeps the tables already written, so even
    a request that reads its own target is applied exactly once.
    """
    if not warehouse.exists(QUEUE_TABLE):
        return 0
    pending = warehouse.read(QUEUE_TABLE).select(
        "request_id", "job_kind", "payload", "schema_name"
    )
    n_processed = 0
    if warehouse.exists(OUTCOMES_TABLE):
        pending = pending.join(warehouse.read(OUTCOMES_TABLE), "request_id", "anti")
    for page in iter_pages(pending, "request_id"):
        for request in page:
            with scratch_scope(warehouse.spark):
                outcome = (
                    request["request_id"],
                    *_execute_request(request, open_schema),
                )
            warehouse.append(
                OUTCOMES_TABLE, small_frame(warehouse.spark, [outcome], _OUTCOME_SCHEMA)
            )
        n_processed += len(page)
    return n_processed


def get_request_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each request that is ``done``, ``failed`` or ``refused`` at intake, with its counts or ``reason``.

    Counts are as of execution time: ``n_rows`` written, ``n_within`` rows whose boolean results are
    all true (null if there are no boolean results) and, for refine jobs, ``n_rejects`` rejected cells.
    """
    parts = [small_frame(warehouse.spark, [], _OUTCOME_SCHEMA)]
    if warehouse.exists(OUTCOMES_TABLE):
        parts.append(warehouse.read(OUTCOMES_TABLE))
    if warehouse.exists(QUARANTINE_TABLE):
        rejected = warehouse.read(QUARANTINE_TABLE).select(
            "request_id", col("status").alias("reason")
        )
        parts.append(rejected.withColumn("status", lit("refused")))
    return union_all(parts)


def _execute_request(request: Description, open_schema: OpenSchema) -> tuple:
    try:
        source, target = open_schema(request["schema_name"])
        idempotent_target = target.attempting(
            f"request {request['request_id']}: {request['payload']}"
        )
        result = run_request(
            request["job_kind"],
            request["payload"],
            lambda _: (source, idempotent_target),
        )
    except (Refused, AnalysisException, ArithmeticException) as error:
        logger.warning("Request %s has failed: %s", request["request_id"], error)
        return (
            "failed",
            None,
            None,
            None,
            f"{getattr(error, 'status', 'not_computable')}: {error}",
        )
    if isinstance(result, RefineResult):
        return "done", result.rows, None, result.rejects, None
    return (
        "done",
        result.rows,
        _count_rows_within_tolerance(target.read(result.table)),
        None,
        None,
    )


def _count_rows_within_tolerance(df: DataFrame) -> int | None:
    checks = [
        col(name)
        for name, dtype in df.dtypes
        if dtype == "boolean" and re.fullmatch(_RESULT_COLUMN_PATTERN, name)
    ]
    return df.filter(reduce(and_, checks)).count() if checks else None
