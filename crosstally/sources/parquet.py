"""Input tables stored as ``<root>/<table>.parquet``, each a single file or a directory of files."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crosstally.errors import Refused
from crosstally.functions.names import IDENTIFIER_PATTERN
from crosstally.plans.names import validate_identifier
from crosstally.sources.files import Folder

_SUFFIX = ".parquet"


class ParquetFolder:
    """A read-only source. If ``schemas`` is given, only those tables are exposed; a schema of None is inferred."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str | None] | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._schemas = schemas

    def tables(self) -> list[str]:
        """Return the names of the available tables."""
        table_names = [
            name.removesuffix(_SUFFIX) for name in self._folder.names("", f"*{_SUFFIX}")
        ]
        valid_names = [
            table for table in table_names if re.fullmatch(IDENTIFIER_PATTERN, table)
        ]
        return [
            table
            for table in valid_names
            if self._schemas is None or table in self._schemas
        ]

    def schemas(self) -> dict[str, ParquetFolder]:
        """Return a source for each subdirectory, keyed by name."""
        names = [
            name
            for name in self._folder.names("", "[!_]*")
            if re.fullmatch(IDENTIFIER_PATTERN, name)
        ]
        return {
            name: ParquetFolder(self._spark, self._folder.path(name)) for name in names
        }

    def read(self, table: str) -> DataFrame:
        """Read a table by name."""
        table = validate_identifier(table, "table", "unknown_table")
        is_allowed = self._schemas is None or table in self._schemas
        if not is_allowed or not self._folder.exists(table + _SUFFIX):
            raise Refused(
                "unknown_table",
                f"Unknown table {table!r}; choose from {self.tables()}.",
            )
        schema = self._schemas and self._schemas[table]
        reader = self._spark.read.schema(schema) if schema else self._spark.read
        return reader.parquet(self._folder.path(table + _SUFFIX))
