"""Physical plan tests: column pruning, predicate pushdown, shuffle counts and JVM-only execution."""

import re

import pytest

from crosstally.queries.index import QUERIES
from tests.support import get_physical_plan, settings


def test_comparison_prunes_columns_and_pushes_down_filters(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(QUERIES["method_arithmetic"](spark, tiny_dir))
    scanned_columns = [
        re.findall(r"(\w+):", schema)
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
    ]
    assert sorted(scanned_columns) == [
        ["element_id", "element_code", "quantity"],
        ["record_id", "element_code", "measured_qty"],
    ]
    assert plan.count("PushedFilters: [IsNotNull(element_code)]") == 2


@pytest.mark.parametrize("name", ["reconcile_long_results", "reconcile_full_status"])
def test_each_join_side_is_shuffled_once(spark, tiny_dir, as_if_large, name):
    assert (
        get_physical_plan(QUERIES[name](spark, tiny_dir)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


@pytest.mark.parametrize(
    "name", ["pairing_method_plan", "pairing_auto_map", "analysis_payload_build"]
)
def test_drafts_are_resolved_without_a_shuffle(spark, tiny_dir, name):
    assert "Exchange" not in get_physical_plan(QUERIES[name](spark, tiny_dir))


@pytest.mark.parametrize(
    "name",
    [
        "method_regex_match",
        "refine_cleaning_rules",
        "string_list_parse",
        "reconcile_text_values",
    ],
)
def test_string_operations_avoid_python_udfs(spark, tiny_dir, name):
    assert "Python" not in get_physical_plan(QUERIES[name](spark, tiny_dir))
