"""Parsing, validation and naming conventions for the identifiers of a single job."""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from crosstally.errors import Refused
from crosstally.functions.names import (
    IDENTIFIER_PATTERN,
    NAME_TOKEN_PATTERN,
    RESULT_PREFIX,
    WORK_PREFIX,
)
from crosstally.functions.text import COMBINING_ACCENTS, WHITE_SPACE

NameList = str | Sequence[str | None] | None


def tidy(name: str | None) -> str:
    """Strip surrounding whitespace from a name, returning an empty string for None."""
    return (name or "").strip(WHITE_SPACE)


def validate_identifier(
    name: str | None, kind: str, status: str = "bad_identifier"
) -> str:
    """Return the trimmed identifier, or raise ``Refused`` if invalid. ``kind`` is the object type in the message."""
    if not re.fullmatch(IDENTIFIER_PATTERN, tidy(name)):
        raise Refused(
            status,
            f"{name!r} cannot name a {kind}: it must match {IDENTIFIER_PATTERN}.",
        )
    return tidy(name)


def parse_name_list(names: NameList) -> list[str]:
    """Return the trimmed, non-blank names from a sequence or comma-separated string."""
    entries = names.split(",") if isinstance(names, str) else names or ()
    return [name for name in map(tidy, entries) if name]


def parse_selected_names(selection: NameList) -> list[str]:
    """Parse an editor selection like ``parse_name_list``, also accepting a JSON array or ``{"columns": [...]}``."""
    try:
        document = json.loads(tidy(selection)) if isinstance(selection, str) else None
    except ValueError:
        document = None
    entries = document.get("columns") if isinstance(document, Mapping) else document
    return parse_name_list(
        list(map(str, filter(None, entries)))
        if isinstance(entries, list)
        else selection
    )


def require_columns(
    required: Iterable[str], available: Sequence[str], status: str = "unknown_column"
) -> None:
    """Raise ``Refused`` if a required column is not in ``available``. Unlike Spark, this is case-sensitive."""
    if missing := [name for name in required if name not in available]:
        raise Refused(
            status, f"Unknown columns {missing}; choose from {list(available)}."
        )


def require_unique_columns(columns: Iterable[str]) -> None:
    """Raise ``Refused`` on duplicate result column names, ignoring case as Spark does."""
    if duplicates := [
        name
        for name, count in Counter(name.lower() for name in columns).items()
        if count > 1
    ]:
        raise Refused(
            "repeated_column", f"The result would have the columns {duplicates} twice."
        )


def _to_camel_case(display_name: str | None) -> str:
    unaccented = re.sub(
        COMBINING_ACCENTS, "", unicodedata.normalize("NFD", display_name or "")
    )
    pascal_case = "".join(
        word.capitalize() for word in re.findall(NAME_TOKEN_PATTERN, unaccented)
    )
    if not pascal_case:
        raise Refused(
            "bad_name",
            f"{display_name!r} has no letter or digit to name a table after.",
        )
    return "_" * pascal_case[0].isdigit() + pascal_case[0].lower() + pascal_case[1:]


def result_table_name(analysis_name: str | None) -> str:
    """The table of an analysis: ``Plan frente a obra`` goes to ``c_results_planFrenteAObra``."""
    return RESULT_PREFIX + _to_camel_case(analysis_name)


def work_table_name(display_name: str | None) -> str:
    """Return the physical name of a work table: ``Plan por fecha`` becomes ``w_table_planPorFecha``."""
    return WORK_PREFIX + _to_camel_case(display_name)
