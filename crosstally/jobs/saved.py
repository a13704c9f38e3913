"""Run a table of saved analyses, where each row defines a comparison and optionally a work table.

An invalid row is rejected with a status and does not stop the others. Each table is published under
a label built from its row and the run name, so restarting with the same name skips completed tables.
A table is recomputed if its row or the run name changes, or if another writer has overwritten it.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from crosstally.errors import Refused
from crosstally.jobs.overlap import run_concurrently
from crosstally.jobs.pages import pages_to_dataframe, iter_pages
from crosstally.operators.compare import compare
from crosstally.operators.tables import derive_work_table
from crosstally.plans.analysis import Comparison
from crosstally.plans.names import (
    parse_name_list,
    result_table_name,
    tidy,
    work_table_name,
)
from crosstally.plans.worktable import WorkTable
from crosstally.sources import Source
from crosstally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

ANALYSIS_STATUS = "analysis_status"
WORK_TABLE_STATUS = "work_table_status"

SavedRow = Mapping[str, Any]
Outcome = tuple[str, int | None]


def run_saved_analyses(
    analyses: DataFrame, source: Source, warehouse: Warehouse, run: str = ""
) -> DataFrame:
    """Write each analysis's result table, then persist and return its status, method count and row count."""

    def build(row: SavedRow) -> DataFrame:
        a = source.read(row["tabla_a"])
        b = source.read(row["tabla_b"])
        return compare(a, b, Comparison.from_request(row))

    def process_page(rows: list[SavedRow]) -> Iterator[tuple]:
        outcomes = _publish_all(
            rows,
            lambda row: result_table_name(row["analysis_name"]),
            build,
            warehouse,
            run,
        )
        for row, (status, n_rows) in zip(rows, outcomes):
            yield row["analysis_id"], status, (
                None if n_rows is None else len(parse_name_list(row["metodos_calculo"]))
            ), n_rows

    schema = "analysis_id bigint, status string, n_methods int, n_rows bigint"
    status_pages = map(process_page, iter_pages(analyses, "analysis_id"))
    warehouse.publish(
        ANALYSIS_STATUS, pages_to_dataframe(warehouse.spark, status_pages, schema)
    )
    return warehouse.read(ANALYSIS_STATUS)


def build_saved_work_tables(
    analyses: DataFrame, source: Source, warehouse: Warehouse, run: str = ""
) -> DataFrame:
    """Write each requested work table, then persist and return its source table, status and row count."""

    def get_source_table(row: SavedRow) -> str | None:
        name = row["tabla_a"] if row["source_side"] in ("A", None) else row["tabla_b"]
        return name and tidy(name)

    def build(row: SavedRow) -> DataFrame:
        spec = WorkTable.from_lists(
            row["work_table_name"], row["group_by_columns"], row["order_by_rules"]
        )
        return derive_work_table(source.read(get_source_table(row)), spec)

    def process_page(rows: list[SavedRow]) -> list[tuple]:
        outcomes = _publish_all(
            rows,
            lambda row: work_table_name(row["work_table_name"]),
            build,
            warehouse,
            run,
        )
        return [
            (row["analysis_id"], get_source_table(row), *outcome)
            for row, outcome in zip(rows, outcomes)
        ]

    schema = "analysis_id bigint, source_table string, status string, n_rows bigint"
    status_pages = map(
        process_page,
        iter_pages(analyses.filter(isnotnull("work_table_name")), "analysis_id"),
    )
    warehouse.publish(
        WORK_TABLE_STATUS, pages_to_dataframe(warehouse.spark, status_pages, schema)
    )
    return warehouse.read(WORK_TABLE_STATUS)


def _publish_all(
    rows: list[SavedRow],
    get_table_name: Callable[[SavedRow], str],
    build: Callable[[SavedRow], DataFrame],
    warehouse: Warehouse,
    run: str,
) -> list[Outcome]:
    """Publish tables concurrently and return each row's status and row count. Rows sharing a table run in order."""
    outcomes: dict[int, Outcome] = {}

    def record_rejection(index: int, error: Refused) -> None:
        logger.warning("Analysis %s is refused: %s", rows[index]["analysis_id"], error)
        outcomes[index] = (error.status, None)

    indices_by_table: dict[str, list[int]] = defaultdict(list)
    for index, row in enumerate(rows):
        try:
            indices_by_table[get_table_name(row)].append(index)
        except Refused as error:
            record_rejection(index, error)

    def write_table(table: str) -> None:
        def try_publish(index: int, allow_superseded: bool) -> bool:
            label = json.dumps([run, rows[index]], sort_keys=True, default=str)
            n_rows = warehouse.rows_written(table, label) if allow_superseded else None
            try:
                if n_rows is None:
                    n_rows = warehouse.publish_once(
                        table, label, partial(build, rows[index])
                    )
                outcomes[index] = ("done", n_rows)
            except Refused as error:
                record_rejection(index, error)
            return n_rows is not None

        # When several rows target the same table, the last valid row must determine its final contents.
        succeeded = [
            index
            for index in indices_by_table[table]
            if try_publish(index, allow_superseded=True)
        ]
        if succeeded:
            try_publish(succeeded[-1], allow_superseded=False)

    run_concurrently(warehouse.spark, write_table, indices_by_table)
    return [outcomes[index] for index in range(len(rows))]
