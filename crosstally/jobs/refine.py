"""Refine a raw table according to the configuration table and quarantine its rejected cells."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crosstally.errors import Refused
from crosstally.jobs import JobResult
from crosstally.operators.configuration import (
    get_effective_settings,
    nullify_invalid_patterns,
)
from crosstally.operators.refine import refine, rejected_cells
from crosstally.operators.sheets import without_resent
from crosstally.operators.tables import text_columns
from crosstally.plans.names import validate_identifier, require_columns
from crosstally.plans.refinement import ColumnRule
from crosstally.sources import Source
from crosstally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RULES_TABLE = "cleaning_rules"


@dataclass(frozen=True)
class RefineResult(JobResult):
    """Result of a refine job: the refined and quarantine tables, their row counts and the rules applied."""

    quarantine_table: str
    rejects: int
    rules: Sequence[ColumnRule]


def get_configured_rules(
    table: str, columns: Sequence[str], config: DataFrame, cleaning_rules: DataFrame
) -> list[ColumnRule]:
    """Return the rules for the retained columns, in table order. Collects at most one row per column.

    Raises ``Refused`` if no configuration row, current or superseded, retains a column of the table.
    """
    table_config = config.filter(col("tabla") == table)
    retained = get_effective_settings(
        table_config.filter(col("propiedad").isin(*columns))
    ).filter("guardar")
    rows = retained.join(
        nullify_invalid_patterns(cleaning_rules),
        col("regla_limpieza") == col("regla"),
        "left",
    ).collect()
    if not rows and table_config.filter("guardar").isEmpty():
        raise Refused(
            "not_configured", f"No column of {table} is configured to be kept."
        )
    return sorted(
        map(ColumnRule.from_row, rows), key=lambda rule: columns.index(rule.column)
    )


def refine_table(
    table: str,
    source: Source,
    config: DataFrame,
    cleaning_rules: DataFrame,
    warehouse: Warehouse,
    row_id: str = "row_id",
) -> RefineResult:
    """Overwrite ``refined_<table>`` and ``quarantine_<table>``, deduplicating resent rows on ``row_id``.

    The quarantine is derived from the persisted refined table, so the raw text is parsed only once.
    """
    table = validate_identifier(table, "table")
    raw = source.read(table)
    require_columns([row_id], raw.columns)
    rules = get_configured_rules(
        table,
        [name for name in text_columns(raw) if name != row_id],
        config,
        cleaning_rules,
    )

    refined_table = f"refined_{table}"
    quarantine_table = f"quarantine_{table}"
    deduplicated = without_resent(raw, [rule.column for rule in rules], row_id)
    n_rows = warehouse.publish(
        refined_table, refine(deduplicated, rules, keep=[row_id])
    )
    n_rejects = warehouse.publish(
        quarantine_table, rejected_cells(warehouse.read(refined_table), keep=[row_id])
    )
    logger.info(
        "Refined %d rows of %s; %d cells are in %s.",
        n_rows,
        table,
        n_rejects,
        quarantine_table,
    )
    return RefineResult(refined_table, n_rows, quarantine_table, n_rejects, rules)
