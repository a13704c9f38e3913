"""Rules for cleaning and casting the columns of a raw sheet and building its natural key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

# Column roles and input formats, as stored in the configuration table.
KEY_ROLE = "llave_humana"
ATTRIBUTE_ROLE = "atributo"
REQUIRED_ROLE = "requisito"
TEXT, NUMBER, FLAG, LIST = FORMATS = ("texto", "numero", "si_no", "lista")


@dataclass(frozen=True)
class CleaningRule:
    """Replace ``pattern`` with the literal ``replacement``, then strip accents, then convert the case."""

    pattern: str | None = None
    replacement: str = ""
    drop_accents: bool = False
    case: str | None = None

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> CleaningRule:
        """Parse a row of the rule table. An all-null row yields a no-op rule."""
        return cls(
            row["patron"], row["reemplazo"] or "", bool(row["sin_acentos"]), row["caja"]
        )


UPPER_CASE = CleaningRule(case="upper")
LOWER_CASE = CleaningRule(case="lower")


@dataclass(frozen=True)
class ColumnRule:
    """Transformation rule for one raw column.

    ``parameter`` is the decimal separator of a number or the delimiter of a list. An unknown format is
    treated as text and an unknown role gets no special handling. ``alias`` renames the refined column.
    """

    column: str
    input_format: str | None = TEXT
    role: str | None = ATTRIBUTE_ROLE
    key_order: int | None = None
    cleaning: CleaningRule = CleaningRule()
    unit: str | None = None
    parameter: str | None = None
    alias: str | None = None

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> ColumnRule:
        """Parse a configuration table row that has been joined with its cleaning rule."""
        return cls(
            column=row["propiedad"],
            input_format=row["formato_entrada"],
            role=row["rol"],
            key_order=row["orden_llave"],
            cleaning=CleaningRule.from_row(row),
            unit=row["unidad_esperada"],
            parameter=row["parametro"],
        )

    @property
    def refined_name(self) -> str:
        """The column's name in the refined table."""
        return self.alias or self.column

    @property
    def decimal_mark(self) -> str:
        """The decimal separator: a comma if ``parameter`` is a comma, otherwise a period."""
        return "," if self.parameter == "," else "."


def build_key_rules(*columns: str) -> list[ColumnRule]:
    """Build rules that form the natural key from the given columns, uppercased and in order."""
    return [
        ColumnRule(column, role=KEY_ROLE, key_order=order, cleaning=UPPER_CASE)
        for order, column in enumerate(columns)
    ]


def get_ordered_key_rules(rules: Iterable[ColumnRule]) -> list[ColumnRule]:
    """Return the natural key rules sorted by ``key_order`` (nulls last), then by column name."""
    key_rules = (rule for rule in rules if rule.role == KEY_ROLE)
    return sorted(
        key_rules,
        key=lambda rule: (rule.key_order is None, rule.key_order or 0, rule.column),
    )
