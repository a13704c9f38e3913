"""Persist a grouped or sorted copy of one side of an analysis."""

from __future__ import annotations

import logging

from crosstally.jobs import JobResult
from crosstally.operators.tables import derive_work_table
from crosstally.plans.analysis import Analysis
from crosstally.plans.worktable import WorkTable
from crosstally.sources import Sink, Source

logger = logging.getLogger(__name__)


def build_work_table(
    analysis: Analysis, side: str, spec: WorkTable, source: Source, sink: Sink
) -> JobResult:
    """Derive the work table from side ``A`` or ``B``, overwriting any existing version."""
    return store_work_table(analysis.table_of(side), spec, source, sink)


def store_work_table(
    source_table: str, spec: WorkTable, source: Source, sink: Sink
) -> JobResult:
    """Derive the work table from ``source_table``, overwriting any existing version."""
    table = spec.table
    n_rows = sink.publish(table, derive_work_table(source.read(source_table), spec))
    logger.info("Work table %s has %d rows.", table, n_rows)
    return JobResult(table, n_rows)
