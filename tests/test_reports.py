"""Tests for reports, join key audits and sheet revisions, using small hand-computed cases."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from crosstally import named_pair
from crosstally.operators import keys, reports
from tests.support import assert_rows


def test_scorecard_excludes_nulls_from_pass_rate(frame):
    result_df = frame(
        [("p", True), ("p", True), ("p", False), ("p", None), (None, None)],
        "site string, ok boolean",
    )
    scorecard_df = reports.build_scorecard(
        result_df, [named_pair("ok", "a", "b", "strict_equal")], ["site"]
    )
    assert_rows(
        scorecard_df, [("p", "A / B", 2, 1, 1, 2 / 3), (None, "A / B", 0, 0, 1, None)]
    )


def test_quantity_balance_reports_overrun_even_after_reversal(frame, at_both_sizes):
    plan_rows = [
        ("idle", 5),
        ("short", 4),
        ("short", 6),
        ("over", 10),
        ("back", 10),
        ("edge", 10),
        (None, 1),
    ]
    booking_rows = [
        ("short", 1, 3),
        ("over", 1, 8),
        ("over", 2, 4),
        ("back", 1, 15),
        ("back", 2, -5),
        ("edge", 1, 11),
    ]
    bookings_df = frame(
        [*booking_rows, ("stray", 3, 2), (None, 1, 1)],
        "k string, booked_at int, amount int",
    )
    expected = [
        ("idle", 5, 0, 5, "not_started", None),
        ("short", 10, 3, 7, "short", None),
        ("over", 10, 12, -2, "over", 2),
        ("back", 10, 10, 0, "settled", 1),
        ("edge", 10, 11, -1, "settled", None),
        ("stray", 0, 2, -2, "unplanned", 3),
    ]
    assert_rows(
        reports.compute_quantity_balance(
            frame(plan_rows, "k string, amount int"), bookings_df, "k", Decimal(1)
        ),
        expected,
    )


def test_classifies_discrepancies_between_two_runs(frame):
    df_a = frame([(key, 10) for key in "abcdef"], "k string, amount int")
    history = {"a": (10, 7), "b": (7, 10), "c": (7, 7), "d": (7, 6), "e": (10, 9)}
    rows = [
        (key, day, amount)
        for key, amounts in history.items()
        for day, amount in enumerate(amounts)
    ]
    df_b = frame(rows, "k string, day int, amount int")
    delta_df = reports.compute_run_delta(
        df_a, df_b, "k", ["day"], col("day") < 1, Decimal(1)
    )
    expected = [
        ("a", 0, 3, "opened"),
        ("b", 3, 0, "resolved"),
        ("c", 3, 3, "unchanged"),
        ("d", 3, 4, "changed"),
    ]
    assert_rows(delta_df.drop("amount"), expected)


def test_three_way_comparison_flags_outlier_by_majority_vote(frame):
    rows_by_source = {
        "x": [(1, 1, "old"), (1, 2, "a"), (2, 1, "a"), (3, 1, "a")],
        "y": [(1, 1, "b"), (2, 1, "b"), (3, 1, "a")],
        "z": [(1, 1, "a"), (2, 1, "c"), (None, 1, "a")],
    }
    sources = {
        name: frame(rows, "k int, recency int, value string")
        for name, rows in rows_by_source.items()
    }
    expected = [
        (1, [*"xyz"], *"aba", "y"),
        (2, [*"xyz"], *"abc", None),
        (3, [*"xy"], "a", "a", None, None),
    ]
    assert_rows(reports.compare_three_way(sources, "k"), expected)


def test_calibrated_margin_is_discrete_quantile_of_historical_gaps(
    frame, at_both_sizes
):
    past_rows = [("p", gap, True) for gap in (1, 1, 2, 9, None)]
    later_rows = [("p", 2, False), ("p", 3, False), (None, 5, False)]
    gaps_df = frame(past_rows + later_rows, "site string, gap int, past boolean")
    margins_df = reports.calibrate_margin(gaps_df, "site", col("past"), Decimal("0.75"))
    assert_rows(margins_df, [("p", 4, 2, 2, 1), (None, 0, 1, None, None)])


def test_join_key_audit_reports_cardinality_and_output_row_counts(frame):
    df_a, df_b = (
        frame([(key,) for key in side], "k string")
        for side in ([*"abbccd", None], [*"abcccee", None, None])
    )
    expected = [
        ("one_to_one", 1, 1, 1, 1, 1),
        ("many_to_one", 1, 2, 1, 2, 2),
        ("many_to_many", 1, 2, 3, 6, 6),
        ("a_only", 1, 1, 0, 0, 0),
        ("b_only", 1, 0, 2, 0, 0),
        ("null_key", 1, 1, 2, 0, 0),
    ]
    assert_rows(keys.audit_join_key(df_a, df_b, "k"), expected)


def test_column_overlap_uses_normalized_values(frame):
    df_a = frame(
        [(" X", " ", 1), ("y", None, 2), ("x", "", 3)],
        "code string, blank string, n int",
    )
    overlap_df = keys.compute_value_overlap(
        df_a, frame([("x",), ("z",), (None,)], "ref string")
    )
    assert_rows(
        overlap_df, [("code", "ref", 2, 2, 1, 1 / 3), ("blank", "ref", 0, 2, 0, 0.0)]
    )


@pytest.fixture
def editions(frame):
    """Return four assets across three revisions: one reverted, one deleted, one inserted and one unchanged."""
    rows = [
        *[
            ("back", 1, 1, "a"),
            ("back", 2, 2, "a"),
            ("back", 2, 3, None),
            ("back", 3, 4, "a"),
        ],
        *[("left", 1, 5, "a"), ("left", 2, 6, "a"), ("left", 2, 6, "a")],
        *[("came", 3, 7, "a"), ("came", 3, 8, "a")],
        *[("stays", 2, 9, None), ("stays", 3, 10, None), (None, 3, 11, "a")],
    ]
    return frame(
        rows, "human_key string, revision int, row_id int, v string"
    ).withColumn("loaded_at", lit(0))
