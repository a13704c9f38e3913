"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from crosstally import Warehouse, build_session
from crosstally.operators import joins
from crosstally.sources.small import small_frame
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import LARGE_INPUT_SETTINGS, settings


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose any dependence on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Europe/Madrid",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=1))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_frame, spark)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-input code path, with a sample fraction high enough to detect hot keys in tiny tables."""
    monkeypatch.setattr(joins, "SAMPLE_SHARE", 0.9)
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def at_both_sizes(request):
    """Run a test on both the small-input and large-input code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
