"""Preview the first rows of a table between jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from crosstally.functions.text import exact_column
from crosstally.plans.names import NameList, require_columns, tidy
from crosstally.plans.worktable import order_rules
from crosstally.sources import Source

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 10


@dataclass(frozen=True)
class Preview:
    """Preview rows, with a message if there are none. ``rows`` is None if no table name was given."""

    rows: DataFrame | None
    row_count: int
    message: str | None = None


def preview_table(
    source: Source, table: str | None, order_by: NameList = None
) -> Preview:
    """Return the table's first ten rows, with ``watched_table``, ``row_index`` and ``row_count`` added.

    Without ``order_by``, the rows are arbitrary. A missing table name only logs a warning, so that
    a preview step does not fail the surrounding pipeline.
    """
    table = tidy(table)
    if not table:
        message = "No table was named, so there is nothing to preview."
        logger.warning(message)
        return Preview(None, 0, message)

    df = source.read(table)
    rules = order_rules(order_by)
    require_columns([rule.column for rule in rules], df.columns, "bad_order")
    ordered = df.orderBy(*[rule.sort_key() for rule in rules]) if rules else df
    head = ordered.limit(PREVIEW_ROWS).toArrow()
    numbered = df.sparkSession.createDataFrame(
        head.append_column("_index", pa.array(range(len(head)), pa.int32())),
        StructType(list(df.schema)).add("_index", "integer"),
    )
    rows = numbered.select(
        *map(exact_column, df.columns),
        lit(table).alias("watched_table"),
        col("_index").alias("row_index"),
        lit(len(head)).alias("row_count"),
    )
    return Preview(rows, len(head), None if len(head) else f"{table} has no rows.")
