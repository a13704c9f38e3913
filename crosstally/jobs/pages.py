"""Paginate a table of job descriptions of any size, keeping only one page in driver memory at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col

from crosstally.operators.ordering import add_global_row_number
from crosstally.sources.scratch import materialize_and_count, new_scratch_path
from crosstally.sources.small import small_frame

PAGE_ROWS = 1000

Description = dict[str, Any]


def iter_pages(descriptions: DataFrame, order_by: str) -> Iterator[list[Description]]:
    """Yield pages of a table snapshot by ascending ``order_by``. It is stored sorted to minimize each page's scan."""
    numbered, n_rows = materialize_and_count(
        add_global_row_number(descriptions, [asc(order_by)], "_place")
    )
    for start in range(1, n_rows + 1, PAGE_ROWS):
        page = numbered.filter(col("_place").between(start, start + PAGE_ROWS - 1))
        yield [
            row.asDict()
            for row in page.orderBy("_place").drop("_place").take(PAGE_ROWS)
        ]


def pages_to_dataframe(
    spark: SparkSession, pages: Iterable[Iterable[Sequence[Any]]], ddl: str
) -> DataFrame:
    """Combine all pages into one DataFrame, writing each page to shared storage as soon as it is produced."""
    path, n_pages = new_scratch_path(spark), 0
    for n_pages, page in enumerate(pages, 1):
        small_frame(spark, page, ddl).coalesce(1).write.parquet(path, mode="append")
    return (
        spark.read.schema(ddl).parquet(path) if n_pages else small_frame(spark, [], ddl)
    )
