"""Shared fixtures for the corpus operator tests."""

from functools import partial

import pytest

from crosstally.sources.scratch import materialize
from tests.llm.corpus import documents, edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def docs_of(spark):
    """Return a factory that builds a documents DataFrame from rows."""
    return partial(documents, spark)


@pytest.fixture(scope="session")
def odd() -> list[tuple]:
    return edge_case_rows()


@pytest.fixture(scope="session")
def odd_docs(docs_of, odd):
    return materialize(with_clashing_columns(docs_of(odd)))


@pytest.fixture(scope="session")
def no_docs(docs_of):
    return materialize(docs_of([]))
