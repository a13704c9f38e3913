"""Run a single submitted job request, given its kind and JSON payload."""

from __future__ import annotations

import json
from collections.abc import Callable

from crosstally.errors import Refused
from crosstally.jobs import JobResult
from crosstally.jobs.reconcile import run_analysis
from crosstally.jobs.refine import RULES_TABLE, refine_table
from crosstally.jobs.structure import CONFIG_TABLE
from crosstally.jobs.worktable import store_work_table
from crosstally.operators.requests import REQUIRED_FIELDS
from crosstally.plans.analysis import OPTIONS_FIELD, Analysis, get_request_field
from crosstally.plans.names import validate_identifier
from crosstally.plans.worktable import WorkTable
from crosstally.sources import Source
from crosstally.sources.warehouse import Warehouse

# Resolves a schema name to the source to read from and the warehouse to write to.
OpenSchema = Callable[[str], tuple[Source, Warehouse]]


def parse_payload(payload: str | None) -> dict:
    """Parse a payload into request fields. Raises ``Refused`` unless it is a single JSON object."""
    try:
        request = json.loads(payload or "")
    except ValueError as error:
        raise Refused("malformed", f"The payload is not valid JSON: {error}") from error
    if not isinstance(request, dict):
        raise Refused("malformed", "The payload must be a JSON object.")
    return {
        name: value
        for name, value in request.items()
        if isinstance(value, str) or name == OPTIONS_FIELD
    }


def run_request(kind: str, payload: str | None, open_schema: OpenSchema) -> JobResult:
    """Run a compare, refine or worktable request, such as a row from the job queue.

    ``open_schema`` resolves the request's schema to its source and target warehouse.
    """
    request = parse_payload(payload)
    if kind not in REQUIRED_FIELDS:
        raise Refused(
            "unknown_kind",
            f"Unknown kind of job {kind!r}; choose from {list(REQUIRED_FIELDS)}.",
        )
    names = {
        name: validate_identifier(get_request_field(request, name), name)
        for name in REQUIRED_FIELDS[kind]
    }
    source, warehouse = open_schema(names["schemaName"])

    if kind == "compare":
        return run_analysis(Analysis.from_request(request), source, warehouse)
    if kind == "worktable":
        return store_work_table(
            names["sourceTable"], WorkTable.from_request(request), source, warehouse
        )
    return refine_table(
        names["sourceTable"],
        source,
        source.read(CONFIG_TABLE),
        source.read(RULES_TABLE),
        warehouse,
    )
