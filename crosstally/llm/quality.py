"""Reject documents that are too short, repetitive, or perplexity outliers for their language.

Gibberish and text in the wrong language have high perplexity. Boilerplate, tables and strings of
symbols have unusually low perplexity, so there is a lower threshold too. Perplexity is computed both per byte
and per word, because predictable padding can mask unusual words in either metric alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from crosstally.llm.arrays import (
    TokenizedTexts,
    span_coverage_mask,
    splitmix64_mix,
    segment_sums,
)
from crosstally.llm.frames import Columns, apply_text_udf, select_texts
from crosstally.llm.kneser_ney import KneserNey, language_key, with_log_probability
from crosstally.operators.joins import lookup_join
from crosstally.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"

# Thresholds apply to the log of the log-perplexity. This bin width keeps each language's histogram small.
_HISTOGRAM_BIN_WIDTH = 0.0005
# Minimum distance from a quartile to its outlier threshold, even if all documents score the same.
_MIN_OUTLIER_MARGIN = 0.02
# Below this word count perplexity is noisy, so the accepted range is widened to compensate.
_STABLE_SCORE_WORDS = 200
_UNITS = ("n_grams", "n_words")
_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def _measure(texts: pa.Array) -> Columns:
    words = TokenizedTexts(texts)
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(
            pc.utf8_length(words.strings).to_numpy(), words.bounds
        ),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS),
        "n_dup_lines": [
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = words.span_hashes().between(
        starts, starts + REPEAT_WINDOW
    ) + splitmix64_mix(words.rows[starts])
    _, inverse, counts = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    repeat_starts = starts[counts[inverse] > 1]
    return segment_sums(
        span_coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)),
        words.bounds,
    )


def _log_cross_entropy(unit: str) -> Column:
    return log(try_divide(-col("log_probability"), unit))


def _compute_quartiles(scores: DataFrame) -> DataFrame:
    """Compute the ``lower`` and ``upper`` quartiles per ``language`` and unit from a histogram of all scores."""
    binned_scores = posexplode(
        array(
            *[
                F.round(_log_cross_entropy(unit) / _HISTOGRAM_BIN_WIDTH)
                * _HISTOGRAM_BIN_WIDTH
                for unit in _UNITS
            ]
        )
    ).alias("unit", "level")
    histogram = (
        scores.select("language", binned_scores)
        .groupBy("language", "unit", "level")
        .count()
    )
    window_spec = Window.partitionBy("language", "unit")
    cumulative_share = F.sum("count").over(window_spec.orderBy("level")) / F.sum(
        "count"
    ).over(window_spec)

    def quantile(unit_index: int, probability: float) -> Column:
        return F.min(
            when(
                (col("unit") == unit_index) & (col("reached") >= probability),
                col("level"),
            )
        )

    quartile_cols = [
        struct(
            quantile(unit_index, 0.25).alias("lower"),
            quantile(unit_index, 0.75).alias("upper"),
        ).alias(f"by_{unit}")
        for unit_index, unit in enumerate(_UNITS)
    ]
    return (
        histogram.withColumn("reached", cumulative_share)
        .groupBy("language")
        .agg(*quartile_cols)
    )


def _perplexity_outlier_reason(
    unit: str, lower_iqr_factor: float, upper_iqr_factor: float
) -> Column:
    q1 = col(f"by_{unit}.lower")
    q3 = col(f"by_{unit}.upper")
    margin_scale = sqrt(
        greatest(try_divide(lit(_STABLE_SCORE_WORDS), "n_words"), lit(1.0))
    )
    lower_margin, upper_margin = (
        margin_scale * greatest(factor * (q3 - q1), lit(_MIN_OUTLIER_MARGIN))
        for factor in (lower_iqr_factor, upper_iqr_factor)
    )
    return when(_log_cross_entropy(unit) < q1 - lower_margin, "low_perplexity").when(
        _log_cross_entropy(unit) > q3 + upper_margin, "high_perplexity"
    )


def evaluate_quality(
    docs: DataFrame,
    model: KneserNey,
    lower_iqr_factor: float = 2.0,
    upper_iqr_factor: float = 2.0,
) -> DataFrame:
    """Return quality metrics, a ``kept`` flag and any rejection ``reason`` for each input row, regardless of ``doc_id``.

    Words are split on ASCII whitespace; null text has no words. The metrics are ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
    ``n_repeat_words`` (words in an 8-gram that repeats within the text) and the per-byte ``perplexity``.
    ``base_failed`` flags documents with fewer than 20 words or more than 30% repeated words.

    The remaining documents, including duplicate rows, determine the thresholds for their ``lang``; null is a separate
    language. The accepted range is ``Q1 - lower_iqr_factor * IQR`` to ``Q3 + upper_iqr_factor * IQR``,
    inclusive. Unlike fixed quantile cutoffs, this rejects nothing when there are no outliers.
    """
    metrics = apply_text_udf(_measure, _METRICS_SCHEMA).alias("measures")
    passthrough = struct("doc_id", "lang", language_key().alias("language"), metrics)
    is_too_short = col("n_words") < MIN_WORDS
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    scores = materialize(
        with_log_probability(select_texts(docs, "lang"), model, passthrough)
        .select("*", "measures.*")
        .drop("measures")
        .withColumn("base_failed", is_too_short | is_repetitive)
    )
    reason = coalesce(
        when(is_too_short, "too_short").when(is_repetitive, "repetitive"),
        *[
            _perplexity_outlier_reason(unit, lower_iqr_factor, upper_iqr_factor)
            for unit in _UNITS
        ],
    )
    return lookup_join(
        scores,
        materialize(_compute_quartiles(scores.filter(~col("base_failed")))),
        "language",
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "lang",
        exp(-col("log_probability") / col("n_grams")).alias("perplexity"),
    )
