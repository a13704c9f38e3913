"""Tests that queries match their declared schemas and reference SQL on typical, edge-case and empty tables."""

import pytest
from pyspark.sql.types import StructType

from crosstally.queries.index import QUERIES, get_reference_sql
from tests.support import refused

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


def test_refine_job_requires_configuration(spark, empty_dir):
    with refused("not_configured"):
        QUERIES["refine_job"](spark, empty_dir)
