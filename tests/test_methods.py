"""Tests for comparison methods: edge cases, and fuzzy methods against reference implementations."""

import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crosstally import Comparison, compare, named_pair
from crosstally.functions.jaro import jaro_winkler_batch
from crosstally.functions.methods import METHODS, validate_method
from tests import brute_force
from tests.support import assert_rows, refused


@pytest.fixture
def check(frame):
    """Return a helper that checks the given methods against ``(value_a, value_b, *expected_results)`` cases."""

    def assert_method_results(type_a, type_b, methods, cases):
        df_a = frame(
            [(i, case[0]) for i, case in enumerate(cases)], f"n int, v {type_a}"
        )
        df_b = frame(
            [(i, case[1]) for i, case in enumerate(cases)], f"n int, v {type_b}"
        )
        method_configs = [
            (method, {}) if isinstance(method, str) else method for method in methods
        ]
        pairs = [
            named_pair(f"r{i}", "v", "v", method, **options)
            for i, (method, options) in enumerate(method_configs)
        ]
        result_df = compare(df_a, df_b, Comparison("n", "n", pairs)).drop("key_b")
        assert_rows(result_df, [(i, *case[2:]) for i, case in enumerate(cases)])

    return assert_method_results


def test_registry_has_23_methods():
    assert len(METHODS) == 23


def test_integers_never_overflow(check):
    max_long = 2**63 - 1
    methods = ["math_add", "math_sub", "DIFERENCIA", "math_diff_abs"]
    check(
        "bigint",
        "bigint",
        methods,
        [
            (max_long, -max_long, 0, 2 * max_long, -2 * max_long, 2 * max_long),
            (None, 1, None, None, None, None),
        ],
    )


def test_division_by_zero_returns_null(check):
    cases = [
        (3.0, 2.0, 50.0, 1.5),
        (0.0, 0.0, None, None),
        (1.0, -0.0, None, None),
        (1.0, -2.0, -150.0, -0.5),
    ]
    check(
        "double",
        "double",
        ["math_diff_pct", "math_ratio"],
        [*cases, (float("inf"), 1.0, None, None)],
    )


def test_decimal_tolerance_is_inclusive(check):
    methods = [
        "math_tolerance",
        ("math_tolerance", {"tolerance": 1e-7}),
        ("math_tolerance", {"tolerance": 1e20}),
    ]
    cases = [
        (Decimal("1.01"), Decimal(1), True, False, True),
        (Decimal("1.011"), Decimal(1), False, False, True),
    ]
    check("decimal(14,3)", "decimal(12,2)", methods, cases)


def test_value_equality_coerces_strings_to_other_operand_type(check):
    methods = ["IGUALDAD", "strict_equal"]
    check(
        "int",
        "string",
        methods,
        [(1, " 1.0", True, False), (1, "1", True, True), (1, "uno", None, False)],
    )
    check("string", "date", methods, [("14/03/2025", date(2025, 3, 14), True, False)])
    check("boolean", "string", methods, [(True, "Sí", True, False)])


def test_normalized_equality_handles_unicode(check):
    cases = [
        ("\xa0ÁREA\n", "área", True),
        ("ΟΔΟΣ", "οδος", True),
        ("a b", "a  b", False),
        (None, None, None),
    ]
    check(
        "string",
        "string",
        ["normalized_equal"],
        [*cases, ("á", "a" + chr(0x301), False)],
    )


def test_levenshtein_threshold_is_exact(check):
    # 1 - 9 / 10 falls just short of 0.1 in double precision.
    methods = [("fuzzy_levenshtein", {"threshold": 0.1})]
    cases = [
        ("a" * 10, "a", True),
        ("a" * 11, "a", False),
        ("", "", True),
        ("", None, None),
    ]
    check("string", "string", methods, cases)


def test_fuzzy_methods_match_reference_implementations(check):
    rng = random.Random(3)
    jaro = brute_force.jaro_winkler
    texts = [
        "".join(rng.choices("abñ🔧 ", k=length))
        for length in [0, 1, 2, 3, 5, 8, 13, 70, 300] * 4
    ]
    pairs = [
        ("MARTHA", "MARHTA"),
        ("", ""),
        *((rng.choice(texts), rng.choice(texts)) for _ in range(150)),
    ]
    cases = [
        (
            a,
            b,
            1 - brute_force.levenshtein(a, b) / max(len(a), len(b), 1),
            jaro(a, b),
            jaro(a, b) >= 0.8,
        )
        for a, b in pairs
    ]
    methods = [
        "fuzzy_levenshtein",
        "fuzzy_jaro_winkler",
        ("fuzzy_jaro_winkler", {"threshold": 0.8}),
    ]
    check("string", "string", methods, [*cases, (None, "a", None, None, None)])


@given(
    st.lists(
        st.tuples(st.text("abc\0é🔧", max_size=12), st.text("abc\0é🔧", max_size=12)),
        max_size=8,
    )
)
def test_jaro_winkler_batch_matches_reference(pairs):
    pairs = [(a, b) for a, b in pairs if a or b]
    scores = jaro_winkler_batch(
        *(pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1))
    )
    assert scores.to_pylist() == [brute_force.jaro_winkler(a, b) for a, b in pairs]


def test_jaro_winkler_does_not_truncate_long_strings():
    prefix = "ab" * 10_000
    (score,) = jaro_winkler_batch(
        pa.array([prefix + "xy"]), pa.array([prefix + "yx"])
    ).to_pylist()
    assert score == pytest.approx(1 - 0.6 / 3 / 20_002, abs=1e-12)


def test_contains_check_treats_wildcards_as_literals(check):
    methods = [
        ("contains_check", {"direction": direction})
        for direction in ("b_in_a", "a_in_b", "either")
    ]
    cases = [
        ("abc", "b", True, False, True),
        ("", "x", False, True, True),
        ("abc", "a%", False, False, False),
    ]
    check("string", "string", methods, cases)


def test_regex_match_is_perl_style_and_returns_null_for_invalid_patterns(check):
    cases = [
        ("SN-1\n", "1$", True),
        ("SN-1\r", "1$", False),
        ("x", "", True),
        ("x", "(", None),
        ("ab", "a(?=b)", True),
    ]
    check("string", "string", ["regex_match"], cases)
    check(
        "string",
        "string",
        [("regex_match", {"pattern": "a"})],
        [("a", "ba", True), ("b", None, None)],
    )


def test_date_methods_ignore_daylight_saving(check):
    methods = ["date_diff_seconds", "date_diff_days", "date_equal", "date_tolerance"]
    dst_gap_time = datetime(2025, 3, 30, 2, 30)
    cases = [
        (dst_gap_time, datetime(2025, 3, 30, 3, 30), -3600, 0, True, False),
        (dst_gap_time, datetime(2025, 3, 30, 2, 31, 0, 500000), -60, 0, True, True),
        (datetime(2025, 1, 2), datetime(2025, 1, 1, 23, 58, 59), 61, 1, False, False),
    ]
    check("timestamp_ntz", "timestamp_ntz", methods, cases)


def test_array_methods_use_set_semantics_and_parse_strings(check):
    methods = ["array_intersection", "array_difference", "array_jaccard"]
    cases = [
        (["b", "a", "a", None], '["c", "a"]', ["a"], ["b", "c"], 1 / 3),
        (["a"], " a ,, a", ["a"], [], 1.0),
        ([None], "", [], [], 1.0),
        ([], None, None, None, None),
    ]
    check("array<string>", "string", methods, cases)


def test_boolean_logic_returns_null_for_null_or_unparseable_operand(check):
    methods = [("boolean_logic", {"op": op}) for op in ("AND", "OR", "XOR")]
    cases = [
        (True, "no", False, True, True),
        (False, None, None, None, None),
        (True, "?", None, None, None),
    ]
    check("boolean", "string", methods, cases)


def test_every_method_runs_on_every_type(frame):
    schema = "i int, d double, m decimal(5,1), s string, t timestamp_ntz, f boolean, l array<int>"
    row = (1, float("nan"), Decimal(2), "x", datetime(2025, 1, 1), True, [1])
    df = frame([row], schema)
    rotated_columns = df.columns[3:] + df.columns[:3]
    pairs = [
        named_pair(f"{method}_{a}", a, b, method)
        for method in METHODS
        for a, b in zip(df.columns, rotated_columns)
    ]
    assert len(compare(df, df, Comparison("i", "i", pairs)).collect()) == 1


@pytest.mark.parametrize(
    "method, options",
    [
        ("math_sub", {"tolerance": 1}),
        ("math_tolerance", {"tolerance": -1}),
        ("math_tolerance", {"tolerance": float("nan")}),
        ("date_tolerance", {"seconds": "60"}),
        ("fuzzy_levenshtein", {"threshold": 80}),
        ("boolean_logic", {"op": "NAND"}),
    ],
)
def test_rejects_invalid_options(method, options):
    with refused("bad_option"):
        validate_method(method, options)


def test_rejects_invalid_pattern_option(frame):
    df = frame([("a",)], "v string")
    with refused("bad_option"):
        compare(
            df,
            df,
            Comparison(
                "v", "v", [named_pair("r", "v", "v", "regex_match", pattern="(")]
            ),
        )
