"""Set similarity join: find all text pairs whose word sets meet a Jaccard threshold, without a cross join.

Uses prefix filtering with multi-word signatures. When every text's words are sorted by ascending
frequency, the first k words shared by two similar texts fall within a short prefix of both: each
text skips at most its slack, the number of its words that may be missing from the other. Each text
therefore emits every k-word combination within its slack as a signature, and only texts that share
a signature are compared. There are no false negatives.

Single-word signatures are not selective enough for product descriptions, which have a small vocabulary:
each word occurs in a fixed fraction of all texts, so the number of candidates would grow quadratically.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_size,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from crosstally.functions.methods import array_jaccard
from crosstally.functions.text import strip_accents
from crosstally.operators.joins import lookup_join, pair_join, union_all
from crosstally.operators.sizing import (
    repartition_for_parallelism,
    filter_without_pushdown,
)
from crosstally.sources.scratch import materialize, materialize_and_count

# Each extra word in a signature cuts false positives by about this factor, but requires more signatures.
WORD_SELECTIVITY = 32
MAX_WIDTH = 6
# Long texts have more slack, so they use fewer words per signature to stay within this many signatures.
SIGNATURE_BUDGET = 64


def word_set(text: Column | str) -> Column:
    """Tokenize text into distinct ASCII alphanumeric words, after stripping accents and lowercasing."""
    return array_distinct(
        regexp_extract_all(lower(strip_accents(text)), lit("[a-z0-9]+"), 0)
    )


def find_similar_texts(a: DataFrame, b: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``id_a``, ``id_b`` and ``jaccard`` for all pairs that meet the threshold.

    Both inputs need a unique ``id`` and a ``text``. Texts are deduplicated by word set, so duplicates
    are searched only once and expanded back to their individual ids in the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must lie above 0 and at most at 1, not at {threshold}."
        )
    combined_df = union_all(
        df.select(lit(side).alias("side"), "id", "text")
        for side, df in (("a", a), ("b", b))
    )
    texts_df, n_texts = materialize_and_count(
        repartition_for_parallelism(combined_df).select(
            "side", "id", _word_set_key(word_set("text")).alias("bag")
        )
    )
    word_sets_df = materialize(
        _sort_words_by_frequency(texts_df.filter(col("bag") != ""))
    )
    max_width = min(max(round(math.log(n_texts + 1, WORD_SELECTIVITY)), 2), MAX_WIDTH)
    candidates_df = materialize(
        _generate_candidate_pairs(word_sets_df, threshold, max_width)
    )
    matches_df = _verify_candidate_pairs(candidates_df, word_sets_df, threshold)
    for side in "ab":
        matches_df = pair_join(
            materialize(matches_df), _side(texts_df, side, "id", "bag"), f"bag_{side}"
        ).drop(f"bag_{side}")
    return matches_df.select("id_a", "id_b", "jaccard")


def _side(df: DataFrame, side: str, *columns: str) -> DataFrame:
    """Select the given columns from one side's rows, suffixing each name with the side."""
    return df.filter(col("side") == side).select(
        *[col(name).alias(f"{name}_{side}") for name in columns]
    )


def _generate_candidate_pairs(
    word_sets_df: DataFrame, threshold: Fraction, max_width: int
) -> DataFrame:
    """Return the pairs of word sets that share a signature and pass the length filter."""
    signatures_a_df, signatures_b_df = (
        _generate_signatures(
            word_sets_df.filter(col("side") == side), side, threshold, max_width
        )
        for side in "ab"
    )
    smaller_size = least("size_a", "size_b")
    larger_size = greatest("size_a", "size_b")
    # Hint a sort-merge join: Spark's size estimates ignore the explode fan-out and could trigger a broadcast.
    return (
        pair_join(signatures_a_df.hint("merge"), signatures_b_df, "signature")
        .filter(
            smaller_size * threshold.denominator >= larger_size * threshold.numerator
        )
        .select("bag_id_a", "bag_id_b")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates_df: DataFrame, word_sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``bag_a``, ``bag_b`` and ``jaccard`` for the candidates that meet the threshold."""
    pairs_df = candidates_df
    for side in "ab":
        pairs_df = lookup_join(
            pairs_df,
            _side(word_sets_df, side, "bag_id", "words"),
            f"bag_id_{side}",
            "inner",
            candidates_df,
        )
    scored_df = pairs_df.withColumn(
        "jaccard", array_jaccard(col("words_a"), col("words_b"))
    )
    return filter_without_pushdown(
        scored_df, col("jaccard") >= float(threshold)
    ).select(
        _word_set_key(col("words_a")).alias("bag_a"),
        _word_set_key(col("words_b")).alias("bag_b"),
        "jaccard",
    )


def _word_set_key(words: Column) -> Column:
    """Serialize a word set to a canonical string for use as a grouping and join key."""
    return array_join(sort_array(words), " ")


def _sort_words_by_frequency(texts_df: DataFrame) -> DataFrame:
    """Return each side's distinct word sets, with an id and ``words`` sorted by ascending frequency."""
    words = explode(split("bag", " ")).alias("word")
    occurrences_df = texts_df.select(words)
    word_sets_df = texts_df.groupBy("side", "bag").agg(F.min("id").alias("bag_id"))
    frequencies_df = materialize(occurrences_df.groupBy("word").count())
    sorted_words = sort_array(collect_list(struct("count", "word")))["word"]
    return (
        lookup_join(
            word_sets_df.select("side", "bag_id", words),
            frequencies_df,
            "word",
            keys_like=occurrences_df,
        )
        .groupBy("side", "bag_id")
        .agg(sorted_words.alias("words"))
    )


def _floor_fraction(size: Column, share: Fraction) -> Column:
    return floor(size * share.numerator / share.denominator).cast("int")


def _signature_width(
    larger_size: Column, threshold: Fraction, max_width: int
) -> Column:
    """Return the number of words per signature for a pair, given the size of its larger word set."""
    slack = _floor_fraction(larger_size, 1 - threshold)
    width_within_budget = lit(1)
    for width in range(2, max_width + 1):
        slack_limit = next(
            skips
            for skips in count()
            if math.comb(skips + width, width) > SIGNATURE_BUDGET
        )
        width_within_budget = when(slack < slack_limit, width).otherwise(
            width_within_budget
        )
    return least(width_within_budget, larger_size - slack)


def _generate_signatures(
    word_sets_df: DataFrame, side: str, threshold: Fraction, max_width: int
) -> DataFrame:
    """Generate each word set's signatures for both roles: as the larger and as the smaller set of a pair.

    The smaller set has less slack. Each signature encodes which side is larger, which prevents
    matches where both sets use the slack that only the larger one is allowed.
    """
    size = col("size")

    def build_role(larger_side: str, width: Column, slack_ratio: Fraction) -> Column:
        seed = xxhash64(lit(larger_side), width)
        slack = least(_floor_fraction(size, slack_ratio), size - width)
        return struct(
            seed.alias("signature"), width.alias("width"), slack.alias("slack")
        )

    candidate_sizes = sequence(size, _floor_fraction(size, 1 / threshold))
    candidate_widths = array_distinct(
        transform(
            candidate_sizes,
            lambda larger_size: _signature_width(larger_size, threshold, max_width),
        )
    )
    other_side = "b" if side == "a" else "a"
    smaller_slack_ratio = (1 - threshold) / (1 + threshold)
    roles = array_append(
        transform(
            candidate_widths,
            lambda width: build_role(other_side, width, smaller_slack_ratio),
        ),
        build_role(side, _signature_width(size, threshold, max_width), 1 - threshold),
    )
    signatures_df = (
        repartition_for_parallelism(word_sets_df.select("bag_id", "words"))
        .withColumn("size", array_size("words"))
        .select("*", lit(0).alias("skipped"), inline(roles))
    )
    skipped = col("skipped")
    # Each iteration extends the signature by one word: the next one, or a later one within the remaining slack.
    for position in range(max_width):
        needs_word = col("width") > position
        extended_signature = xxhash64("signature", col("words")[skipped + position])
        signatures_df = signatures_df.withColumn(
            "skipped",
            explode(
                sequence(skipped, when(needs_word, col("slack")).otherwise(skipped))
            ),
        ).withColumn(
            "signature",
            when(needs_word, extended_signature).otherwise(col("signature")),
        )
    return signatures_df.select(
        "signature", col("bag_id").alias(f"bag_id_{side}"), size.alias(f"size_{side}")
    )
