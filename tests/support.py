"""Helpers that build small tables and compare results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from crosstally.errors import Refused
from crosstally.queries.tables import SCHEMAS
from crosstally.sources.files import Folder
from crosstally.sources.warehouse import Warehouse


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if value is None or value != value:
        return (0, value is None)
    return (1, float(f"{value:.9g}") if isinstance(value, float) else value)


def _values_match(got, expected) -> bool:
    if isinstance(got, float) and expected is not None:
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            got != got and expected != expected
        )
    return got == expected


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return sorted(
        zip(*(column.to_pylist() for column in df.toArrow().columns)), key=_sort_key
    )


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order, with a tolerance for doubles."""
    got = collect_sorted_rows(df)
    expected = sorted(expected, key=_sort_key)
    for got_row, expected_row in zip(got, expected):
        assert len(got_row) == len(expected_row) and all(
            map(_values_match, got_row, expected_row)
        ), (got_row, expected_row)
    assert len(got) == len(expected), (len(got), len(expected))


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame's columns and rows match the query result in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(query)
        assert df.columns == relation.columns, (df.columns, relation.columns)
        assert_rows(df, relation.fetchall())


@contextmanager
def refused(status: str) -> Iterator[None]:
    """Assert that the block raises ``Refused`` with the given status."""
    with pytest.raises(Refused) as exc_info:
        yield
    assert exc_info.value.status == status


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


# Disable auto-broadcast joins and partition coalescing so every operator uses its large-input code path.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(table: str, after_write: bool = False) -> Iterator[None]:
    """Inject a crash just before or after the first commit to ``table`` and assert that the block fails."""
    write_text = Folder.write_text

    def write_text_with_crash(folder: Folder, name: str, text: str) -> None:
        if after_write or not name.startswith(f"{table}/"):
            write_text(folder, name, text)
        if name.startswith(f"{table}/"):
            raise SimulatedCrash(table)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException), match=table
    ):
        patch.setattr(Folder, "write_text", write_text_with_crash)
        yield


def count_commits(warehouse: Warehouse, table: str) -> int:
    """Return the number of committed writes to the table."""
    return len(list(Path(warehouse.path(table, "_receipts")).glob("[0-9]*.json")))
