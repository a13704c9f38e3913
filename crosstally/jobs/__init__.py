"""Jobs read named input tables and write output tables. They are safe to interrupt and rerun."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class JobResult:
    """The result of a completed job: the output table name and the number of rows written."""

    table: str
    rows: int
