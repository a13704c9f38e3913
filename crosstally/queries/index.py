"""Registry for looking up this package's queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from crosstally.queries import (
    analyses,
    catalog,
    comparisons,
    configuration,
    drafts,
    estimates,
    keys,
    methods,
    refining,
    reports,
    requests,
    revisions,
    streams,
    structure,
    worktables,
)

Query = Callable[..., DataFrame]

_MODULES = (
    *(analyses, comparisons, methods, reports, keys, worktables),
    *(refining, revisions, configuration),
    *(structure, catalog, drafts, requests),
    *(streams, estimates),
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def writes_tables(query: Query) -> bool:
    """Return whether the query accepts a ``warehouse`` to write to."""
    return "warehouse" in inspect.signature(query).parameters
