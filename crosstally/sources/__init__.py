"""Table sources and sinks: Parquet directories, the warehouse, databases, uploads and file streams."""

from __future__ import annotations

from contextlib import suppress
from typing import Protocol

from pyspark.sql import DataFrame

from crosstally.errors import Refused


class Source(Protocol):
    """Interface for reading tables by name."""

    def read(self, table: str) -> DataFrame:
        """Read a table, raising ``Refused`` with ``unknown_table`` if it does not exist."""


class Schema(Source, Protocol):
    """A source that can also list its tables."""

    def tables(self) -> list[str]:
        """Return the names of the readable base tables."""


class Sink(Protocol):
    """Interface for writing tables by name."""

    def publish(self, table: str, df: DataFrame) -> int:
        """Atomically overwrite the table with ``df`` and return the row count."""


class LayeredSource:
    """Chain several sources so that jobs can read earlier results alongside the input tables."""

    def __init__(self, *sources: Source):
        self._sources = sources

    def read(self, table: str) -> DataFrame:
        """Read the table from the first source that has it."""
        for source in self._sources[:-1]:
            with suppress(Refused):
                return source.read(table)
        return self._sources[-1].read(table)
