"""Estimate the match weights of each check from unlabelled data, using the Fellegi-Sunter model."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, when

from crosstally.functions.text import exact_column
from crosstally.sources.scratch import materialize_and_count
from crosstally.sources.small import small_frame

# Initial parameter estimates, and the margin used to clip probabilities away from 0 and 1.
START_SHARE, START_M, START_U = 0.5, 0.9, 0.1
PROBABILITY_EPSILON = 1e-6


def estimate_weights(
    result: DataFrame, checks: Sequence[str], iterations: int = 20
) -> DataFrame:
    """Estimate each boolean comparison column's agreement probability among true matches and non-matches.

    These are ``m_prob`` and ``u_prob``; ``match_share`` is the proportion of true matches. Null counts as
    disagreement. Pairs with the same agreement pattern are interchangeable, so they are first aggregated
    into pattern counts. Each expectation-maximization (EM) iteration is one aggregation over those.
    """
    agreements = [
        exact_column(name).eqNullSafe(True).alias(f"_{index}")
        for index, name in enumerate(checks)
    ]
    patterns, n_patterns = materialize_and_count(result.groupBy(*agreements).count())
    share, m, u = (
        START_SHARE,
        np.full(len(checks), START_M),
        np.full(len(checks), START_U),
    )
    for _ in range(iterations if n_patterns else 0):
        share, m, u = _em_step(patterns, share, m, u)
    rows = [
        (name, m_prob, u_prob, share)
        for name, m_prob, u_prob in zip(checks, m, u)
        if n_patterns
    ]
    return small_frame(
        result.sparkSession,
        rows,
        "check_name string, m_prob double, u_prob double, match_share double",
    )


def _em_step(
    patterns: DataFrame, share: float, m: np.ndarray, u: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run one EM iteration. Non-match odds are computed in log space to avoid underflow with many checks."""
    agreements = [col(f"_{index}") for index in range(len(m))]
    terms = zip(agreements, np.log(u / m).tolist(), np.log((1 - u) / (1 - m)).tolist())
    prior = lit(float(np.log((1 - share) / share)))
    log_odds = sum(
        (
            when(agrees, w_agree).otherwise(w_disagree)
            for agrees, w_agree, w_disagree in terms
        ),
        prior,
    )
    weights = [col("count") / (1 + exp(sign * col("_log_odds"))) for sign in (1, -1)]
    sums = [
        F.sum(when(mask, weight).otherwise(0.0))
        for weight in weights
        for mask in (lit(True), *agreements)
    ]
    matches, non_matches = np.reshape(
        patterns.withColumn("_log_odds", log_odds).agg(*sums).first(), (2, -1)
    )
    rates = (
        counts[1:] / max(counts[0], np.finfo(float).tiny)
        for counts in (matches, non_matches)
    )
    return tuple(
        np.clip(estimate, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
        for estimate in (matches[0] / (matches[0] + non_matches[0]), *rates)
    )
