"""Analysis specification: two tables, their join keys and the column pairs to compare."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from crosstally.errors import Refused
from crosstally.functions.methods import validate_method
from crosstally.plans.names import (
    validate_identifier,
    parse_name_list,
    require_unique_columns,
    require_columns,
    result_table_name,
    tidy,
)
from crosstally.plans.pairs import ColumnPair, assign_in_order, pair_by_position

JOIN_TYPES = ("inner", "left", "right", "full")
# Optional request field that holds one options object, or null, per method.
OPTIONS_FIELD = "methodOptions"

# Maps current request field names to the legacy names used by older clients and stored analyses.
LEGACY_FIELDS = {
    "analysisId": "analysis_id",
    "analysisName": "analysis_name",
    "schemaName": "schema_name",
    "tableA": "tabla_a",
    "tableB": "tabla_b",
    "joinKeyA": "llave_cruce_a",
    "joinKeyB": "llave_cruce_b",
    "columnsA": "columnas_a",
    "columnsB": "columnas_b",
    "calculationMethods": "metodos_calculo",
}


def get_request_field(request: Mapping[str, Any], name: str) -> Any:
    """Return a request field by its current name, falling back to the legacy name if it is missing or null."""
    value = request.get(name)
    return request.get(LEGACY_FIELDS.get(name)) if value is None else value


def _parse_method_options(
    request: Mapping[str, Any], n_methods: int
) -> list[Mapping[str, Any]]:
    """Parse the per-method options from a list or a JSON array string."""
    options = request.get(OPTIONS_FIELD)
    if isinstance(options, str):
        try:
            options = json.loads(tidy(options) or "null")
        except ValueError as error:
            raise Refused(
                "bad_option", f"{OPTIONS_FIELD} is not valid JSON: {error}"
            ) from error
    if options is None:
        return [{}] * n_methods
    if not isinstance(options, list) or not all(
        entry is None or isinstance(entry, Mapping) for entry in options
    ):
        raise Refused("bad_option", f"{OPTIONS_FIELD} must be an array of objects.")
    if len(options) != n_methods:
        raise Refused(
            "bad_option",
            f"There are {n_methods} methods but options for {len(options)}.",
        )
    return [entry or {} for entry in options]


@dataclass(frozen=True)
class Comparison:
    """Specification for comparing two sides, independent of their source tables.

    ``how`` is the join type and determines which unmatched rows are kept: none (``inner``), A's
    (``left``), B's (``right``) or all (``full``). The ``keep_a`` and ``keep_b`` columns are passed through
    to the result, typically to identify rows. Keys of different types are compared as strings, so 7 does
    not match 7.0; with ``keys_by_value``, two numeric or two temporal keys are compared by value.
    """

    key_a: str
    key_b: str
    pairs: Sequence[ColumnPair]
    how: str = "inner"
    keep_a: Sequence[str] = ()
    keep_b: Sequence[str] = ()
    keys_by_value: bool = False

    @classmethod
    def from_request(cls, request: Mapping[str, Any]) -> Comparison:
        """Parse the join keys, aligned column and method lists, and any options from a request or stored analysis."""
        columns_a, columns_b, methods = (
            parse_name_list(get_request_field(request, name))
            for name in ("columnsA", "columnsB", "calculationMethods")
        )
        if not columns_a or len(columns_a) != len(columns_b):
            raise Refused(
                "count_mismatch",
                f"Side A lists {len(columns_a)} columns and side B {len(columns_b)}.",
            )
        method_choices = list(
            zip(methods, _parse_method_options(request, len(methods)))
        )
        return cls(
            key_a=tidy(get_request_field(request, "joinKeyA")),
            key_b=tidy(get_request_field(request, "joinKeyB")),
            pairs=assign_in_order(
                pair_by_position(columns_a, columns_b), method_choices
            ),
        )

    @property
    def columns_a(self) -> list[str]:
        """The required columns of side A."""
        return list(
            dict.fromkeys(
                [*self.keep_a, self.key_a, *(pair.column_a for pair in self.pairs)]
            )
        )

    @property
    def columns_b(self) -> list[str]:
        """The required columns of side B."""
        return list(
            dict.fromkeys(
                [*self.keep_b, self.key_b, *(pair.column_b for pair in self.pairs)]
            )
        )

    @property
    def result_columns(self) -> list[str]:
        """The columns of the result, in order."""
        status_cols = [] if self.how == "inner" else ["match_status"]
        return [
            *self.keep_a,
            *self.keep_b,
            "key_a",
            "key_b",
            *status_cols,
            *(pair.result_name for pair in self.pairs),
        ]

    def check(self, columns_a: Sequence[str], columns_b: Sequence[str]) -> None:
        """Validate the comparison against each side's columns, raising ``Refused`` if it cannot run."""
        if self.how not in JOIN_TYPES:
            raise Refused(
                "bad_option",
                f"Unknown join type {self.how!r}; choose from {JOIN_TYPES}.",
            )
        require_columns(self.columns_a, columns_a)
        require_columns(self.columns_b, columns_b)
        for pair in self.pairs:
            validate_method(pair.method, pair.options)
        require_unique_columns(self.result_columns)


@dataclass(frozen=True)
class Analysis:
    """A named comparison of two tables. The result table is named after it unless ``target_table`` is set."""

    name: str
    table_a: str
    table_b: str
    comparison: Comparison
    target_table: str | None = None

    @classmethod
    def from_request(cls, request: Mapping[str, Any]) -> Analysis:
        """Parse a job request or stored analysis, accepting current or legacy field names."""
        names = (
            tidy(get_request_field(request, name))
            for name in ("analysisName", "tableA", "tableB")
        )
        return cls(
            *names,
            Comparison.from_request(request),
            get_request_field(request, "targetTable"),
        )

    @property
    def result_table(self) -> str:
        """The name of the table that stores the result."""
        return (
            validate_identifier(self.target_table, "table")
            if self.target_table
            else result_table_name(self.name)
        )

    def table_of(self, side: str) -> str:
        """Return the table name for side ``A`` or ``B``."""
        if side not in ("A", "B"):
            raise Refused("bad_option", f"The side must be 'A' or 'B', not {side!r}.")
        return self.table_a if side == "A" else self.table_b
