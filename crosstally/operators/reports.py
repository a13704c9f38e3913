"""Comparison reports: agreement rates, quantity balances, run-to-run deltas and margin calibration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from crosstally.functions.methods import decimal_literal
from crosstally.functions.text import names_where
from crosstally.operators.joins import lookup_join, union_all
from crosstally.operators.ordering import add_running_totals
from crosstally.plans.pairs import ColumnPair
from crosstally.sources.scratch import materialize


def build_scorecard(
    result_df: DataFrame, checks: Sequence[ColumnPair], group_cols: Sequence[str]
) -> DataFrame:
    """Count the rows that agree, differ or are unknown, per group and boolean check of a comparison."""

    def count_outcomes(pair: ColumnPair) -> Column:
        agrees = col(pair.result_name)
        return struct(
            lit(pair.label).alias("pair_label"),
            count_if(agrees).alias("n_agree"),
            count_if(~agrees).alias("n_differ"),
            count_if(agrees.isNull()).alias("n_unknown"),
        )

    return (
        result_df.groupBy(*group_cols)
        .agg(array(*map(count_outcomes, checks)).alias("_checks"))
        .select(*group_cols, inline("_checks"))
        .withColumn(
            "agree_rate", try_divide("n_agree", col("n_agree") + col("n_differ"))
        )
    )


def compute_quantity_balance(
    plan_df: DataFrame, bookings_df: DataFrame, key: str, tolerance: Decimal
) -> DataFrame:
    """Reconcile each key's planned amount against the sum of its partial bookings.

    ``plan_df`` has the key and an ``amount``; ``bookings_df`` also has ``booked_at``. ``overrun_at`` is
    the first time the cumulative bookings exceed the plan by more than the tolerance. The plan is
    unioned in as each key's opening ledger entry, which avoids joining the two inputs.
    """
    amount = coalesce("amount", lit(0))
    entries_df = union_all(
        [
            plan_df.select(key, amount.alias("planned")),
            bookings_df.select(key, "booked_at", amount.alias("measured")),
        ]
    )
    ledger_df = (
        entries_df.filter(isnotnull(key))
        .groupBy(key, "booked_at")
        .agg(F.sum("planned").alias("planned"), F.sum("measured").alias("measured"))
    )
    planned, measured = (
        coalesce(name, lit(0)).cast(ledger_df.schema[name].dataType)
        for name in ("planned", "measured")
    )
    totals_df = (
        add_running_totals(
            ledger_df,
            [key],
            [asc_nulls_first("booked_at")],
            {"excess": measured - planned},
        )
        .groupBy(key)
        .agg(
            F.sum("planned").alias("planned"),
            F.sum("measured").alias("measured"),
            F.min(
                when(col("excess") > decimal_literal(tolerance), col("booked_at"))
            ).alias("overrun_at"),
        )
    )
    balance = planned - measured
    status = (
        when(isnull("planned"), "unplanned")
        .when(isnull("measured"), "not_started")
        .when(F.abs(balance) <= decimal_literal(tolerance), "settled")
        .when(balance > 0, "short")
        .otherwise("over")
    )
    columns = {
        "planned": planned,
        "measured": measured,
        "balance": balance,
        "status": status,
    }
    return totals_df.select(
        key, *[column.alias(name) for name, column in columns.items()], "overrun_at"
    )


def compute_run_delta(
    a: DataFrame,
    b: DataFrame,
    key: str,
    recency: Sequence[str],
    seen_earlier: Column,
    tolerance: Decimal,
) -> DataFrame:
    """Report how side A's discrepancies changed between an earlier run and a run over all of B.

    Each run subtracts the ``amount`` of the key's latest B row from A's; the earlier run uses only the
    B rows that satisfy ``seen_earlier``. Both runs are computed in one pass over B. Rows with no
    discrepancy in either run are dropped; ``transition`` is opened, resolved, unchanged or changed.
    """
    record = struct(*recency, "amount")
    latest_df = (
        b.filter(isnotnull(key))
        .groupBy(key)
        .agg(
            F.max(when(seen_earlier, record))["amount"].alias("_old"),
            F.max(record)["amount"].alias("_new"),
        )
    )
    old_diff = col("amount") - col("_old")
    new_diff = col("amount") - col("_new")
    was_mismatch = F.abs(old_diff) > decimal_literal(tolerance)
    is_mismatch = F.abs(new_diff) > decimal_literal(tolerance)
    transition = (
        when(
            was_mismatch & is_mismatch,
            when(old_diff == new_diff, "unchanged").otherwise("changed"),
        )
        .when(is_mismatch, "opened")
        .when(was_mismatch, "resolved")
    )
    return (
        lookup_join(a, latest_df, key, "inner")
        .withColumns(
            {"old_diff": old_diff, "new_diff": new_diff, "transition": transition}
        )
        .filter(isnotnull("transition"))
        .drop("_old", "_new")
    )


def compare_three_way(sources: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Compare three sources by key and identify the one whose value differs from the other two.

    Each source has the key, a ``value`` and a ``recency``; only its latest row per key is used.
    The result has one value column named after each source, plus ``found_in`` and ``odd_source``.
    """
    first, second, third = sources
    latest_df = (
        union_all(
            df.select(key, struct("recency", "value").alias(name))
            for name, df in sources.items()
        )
        .filter(isnotnull(key))
        .groupBy(key)
        .agg(*[F.max(name).alias(name) for name in sources])
    )
    values = {name: col(name)["value"] for name in sources}
    rotations = ((first, second, third), (second, third, first), (third, first, second))
    outlier_cases = [
        when((values[x] == values[y]) & (values[name] != values[x]), name)
        for name, x, y in rotations
    ]
    return latest_df.select(
        key,
        names_where({name: isnotnull(name) for name in sources}).alias("found_in"),
        *[values[name].alias(name) for name in sources],
        coalesce(*outlier_cases).alias("odd_source"),
    )


def calibrate_margin(
    gaps_df: DataFrame, group_col: str, is_past: Column, coverage: Decimal
) -> DataFrame:
    """Compute each group's margin: the smallest past ``gap`` that covers the given fraction of past gaps.

    ``n_exceeding`` counts the later gaps above that margin. The exact quantile is computed from a
    cumulative histogram of distinct gaps, so a group's values are never collected in one place.
    """
    histogram_df = materialize(
        gaps_df.filter(isnotnull("gap"))
        .groupBy(struct(group_col).alias("group"), "gap")
        .agg(count_if(is_past).alias("past"), count_if(~is_past).alias("later"))
    )
    group_sizes_df = histogram_df.groupBy("group").agg(
        F.sum("past").alias("n_past"), F.sum("later").alias("n_later")
    )
    running_total_cols = {"past_up_to": col("past"), "later_up_to": col("later")}
    cumulative_df = add_running_totals(
        histogram_df, ["group"], ["gap"], running_total_cols
    )
    meets_coverage = (col("past") > 0) & (
        col("past_up_to") >= col("n_past") * decimal_literal(coverage)
    )
    return (
        lookup_join(
            cumulative_df, group_sizes_df, "group", "inner", keys_like=histogram_df
        )
        .groupBy(col("group")[group_col].alias(group_col), "n_past", "n_later")
        .agg(
            F.min(when(meets_coverage, col("gap"))).alias("margin"),
            F.max(when(meets_coverage, col("n_later") - col("later_up_to"))).alias(
                "n_exceeding"
            ),
        )
    )
