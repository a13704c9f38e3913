"""Tests for column pairing, method assignment and validation that runs before any data is read."""

import pytest

from crosstally import Analysis, Comparison, named_pair
from crosstally.plans.names import parse_selected_names
from crosstally.plans.pairs import (
    assign_by_label,
    assign_globally,
    assign_in_order,
    pair_by_map,
    pair_by_position,
)
from crosstally.plans.refinement import KEY_ROLE, ColumnRule, get_ordered_key_rules
from tests.support import refused

REQUEST = {
    "analysisName": "Mi cruce",
    "tableA": " a ",
    "tableB": None,
    "tabla_b": "b",
    "joinKeyA": "id",
    "llave_cruce_b": "ref",
    "columnsA": "x, y,",
    "columnsB": ["u", "v"],
    "calculationMethods": "math_add,DIFERENCIA",
}


@pytest.mark.parametrize(
    "selection",
    [" a, ,b", [" a", None, "b"], '["a", "", null, "b"]', ' {"columns": ["a", "b"]}'],
)
def test_parses_all_selection_formats(selection):
    assert parse_selected_names(selection) == ["a", "b"]


def test_positional_pairing_truncates_to_shorter_list():
    pairs = assign_globally(pair_by_position("a, b, c", "x, y"))
    assert [(pair.label, pair.result_name, pair.method_source) for pair in pairs] == [
        ("A / X", "p0_math_sub", "global"),
        ("B / Y", "p1_math_sub", "global"),
    ]
    with refused("no_columns"):
        pair_by_position("a", " , ")


def test_assigns_methods_by_label_and_preserves_index_gaps():
    mapping = [("a", "x"), ("b", " "), ("A ", "x"), ("c", "x"), ("d", "x")]
    overridden = [("A / X", "math_add"), ("D / X", "math_add")]
    assignments = [
        *overridden,
        (" A / X", "math_ratio"),
        ("c / x", "math_add"),
        ("D / X", ""),
    ]
    pairs = assign_by_label(pair_by_map(mapping), assignments)
    assert [(pair.index, pair.method, pair.method_source) for pair in pairs] == [
        (0, "math_ratio", "user"),
        (2, "math_ratio", "user"),
        (3, "strict_equal", "fallback_strict_equal"),
        (4, "strict_equal", "fallback_strict_equal"),
    ]


def test_last_method_repeats_only_when_repeat_last_is_set():
    pairs = pair_by_position("a, b, c", "x, y, z")
    methods = ["math_add", ("math_tolerance", {"tolerance": 2})]
    assert [
        pair.options for pair in assign_in_order(pairs, methods, repeat_last=True)
    ] == [{}, *[{"tolerance": 2}] * 2]
    with refused("count_mismatch"):
        assign_in_order(pairs, methods)
    with refused("count_mismatch"):
        assign_in_order(pairs, [], repeat_last=True)


def test_request_accepts_mixed_current_and_legacy_field_names():
    analysis = Analysis.from_request(REQUEST)
    assert (analysis.result_table, analysis.table_of("A"), analysis.table_of("B")) == (
        "c_results_miCruce",
        "a",
        "b",
    )
    assert analysis.comparison.columns_b == ["ref", "u", "v"]
    assert analysis.comparison.result_columns == [
        "key_a",
        "key_b",
        "p0_math_add",
        "p1_diferencia",
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"columnsA": "x"},
        {"calculationMethods": "math_add"},
        {"columnsA": "", "columnsB": ""},
    ],
)
def test_rejects_mismatched_column_and_method_counts(change):
    with refused("count_mismatch"):
        Analysis.from_request(REQUEST | change)


@pytest.mark.parametrize(
    "status, comparison",
    [
        ("unknown_column", Comparison("ID", "id", [])),
        (
            "unknown_column",
            Comparison("id", "id", [named_pair("r", "id", "gone", "no_method")]),
        ),
        (
            "unknown_method",
            Comparison("id", "id", [named_pair("r", "id", "id", "no_method")]),
        ),
        ("repeated_column", Comparison("id", "id", [], keep_a=["id"], keep_b=["id"])),
        ("bad_option", Comparison("id", "id", [], how="cross")),
    ],
)
def test_rejects_invalid_comparisons(status, comparison):
    with refused(status):
        comparison.check(["id"], ["id"])


def test_key_columns_without_key_order_sort_last():
    rules = [
        ColumnRule(name, role=KEY_ROLE, key_order=order)
        for name, order in zip("abcd", (None, 2, 2, -1))
    ]
    assert [
        rule.column
        for rule in get_ordered_key_rules([*rules, ColumnRule("e", key_order=0)])
    ] == list("dbca")
