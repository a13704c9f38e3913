"""Per-language byte n-gram models with interpolated modified Kneser-Ney smoothing.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling". Byte-level models need no script-specific tokenization and have no out-of-vocabulary words.

Each n-gram is packed into an integer with nine bits per symbol and the last symbol in the lowest bits.
Zeroing the last symbol gives the key of its context. All counting and estimation runs in Spark; tasks
look up the weights in arrays sorted by a hash of language and n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    floor,
    inline,
    least,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from crosstally.llm.arrays import (
    iter_chunks,
    lookup_sorted,
    splitmix64_mix,
    segment_sums,
    texts_to_buffers,
)
from crosstally.llm.frames import (
    Batches,
    Columns,
    map_batches,
    apply_text_udf,
    text_or_empty,
)
from crosstally.operators.joins import lookup_join, union_all
from crosstally.sources.scratch import materialize

# Bytes are encoded as their value plus one. The highest symbol marks the start and end of each text.
BOUNDARY = 257
MAX_ORDER = 5
# Discounts for counts 1, 2 and 3+, used when the counts of counts yield no valid estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Maximum number of weights sent to tasks, at 16 bytes each. Less frequent ones are fetched with joins.
MAX_ARRAY_ENTRIES = 2_000_000

_BITS_PER_SYMBOL = 9
_CONTEXT_MASK = -1 << _BITS_PER_SYMBOL
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class KneserNey:
    """A fitted model, materialized as a table of ``language``, ``gram``, ``weight`` and ``uses``.

    For an n-gram, the weight is its discounted probability given its context. For a context, it is the
    backoff weight: the probability mass reserved for the next lower order.
    """

    table: DataFrame
    order: int


@dataclass(frozen=True)
class WeightLookup:
    """In-memory lookup of a model's most used weights, sorted by hash. ``whole`` is true if none are omitted."""

    hashes: np.ndarray
    weights: np.ndarray
    order: int
    whole: bool

    def probabilities(self, languages: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol, or NaN if it may depend on an omitted weight."""
        probabilities = np.full(len(ngrams), 1 / BOUNDARY)
        weights = np.append(self.weights, np.nan)
        for length in range(1, self.order + 1):
            suffixes = ngrams & _suffix_mask(length)
            discounted, backoff = (
                weights[lookup_sorted(self.hashes, _hash(languages, key))]
                for key in (suffixes, suffixes & _CONTEXT_MASK)
            )
            if self.whole:
                discounted = np.nan_to_num(discounted, nan=0)
                backoff = np.nan_to_num(backoff, nan=1)
            probabilities = np.where(
                ngrams > _suffix_mask(length - 1),
                discounted + backoff * probabilities,
                probabilities,
            )
        return probabilities

    def score(self, texts: pa.Array, languages: pa.Array) -> Columns:
        """Sum the log-probabilities this lookup resolves for each text and list unresolved n-grams in ``pending``."""
        ngrams = _NGramBatch(texts, languages, self.order)
        log_probs = np.log(self.probabilities(ngrams.languages, ngrams.distinct))[
            ngrams.codes
        ]
        unresolved = np.flatnonzero(np.isnan(log_probs))
        log_probs[unresolved] = 0
        pending = ngrams.distinct[ngrams.codes[unresolved]]
        return {
            "n_grams": np.diff(ngrams.bounds),
            "log_probability": segment_sums(log_probs, ngrams.bounds),
            "pending": pa.ListArray.from_arrays(
                unresolved.searchsorted(ngrams.bounds), pending
            ),
        }


class _NGramBatch:
    """One n-gram per byte and end-of-text marker, dictionary-encoded as ``codes`` into distinct (language, n-gram) pairs."""

    def __init__(self, texts: pa.Array, languages: pa.Array, order: int):
        data, offsets = texts_to_buffers(texts)
        symbols = np.insert(data.astype(np.int16) + 1, offsets, BOUNDARY)
        ngrams = symbols.astype(np.int64)
        for _ in range(order - 1):
            ngrams[1:] = ngrams[:-1] << _BITS_PER_SYMBOL | symbols[1:]
        ngrams = ngrams[1:]
        self.bounds = offsets + np.arange(len(offsets))
        lengths = np.diff(self.bounds)
        for position in range(order - 2):
            ngrams[self.bounds[:-1][lengths > position] + position] &= _suffix_mask(
                position + 2
            )

        language_keys, language_codes = np.unique(
            languages.to_numpy(), return_inverse=True
        )
        encoded = pa.array(
            ngrams * len(language_keys) + np.repeat(language_codes, lengths)
        ).dictionary_encode()
        self.distinct, language_codes = np.divmod(
            encoded.dictionary.to_numpy(), len(language_keys)
        )
        self.languages = language_keys[language_codes]
        self.codes = encoded.indices.to_numpy()


def _suffix_mask(length: int) -> int:
    """Return the bit mask for the last ``length`` symbols, which is also an upper bound for n-grams of that length."""
    return (1 << _BITS_PER_SYMBOL * length) - 1


def _hash(languages: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    return splitmix64_mix(ngrams) ^ languages.view(np.uint64)


def language_key() -> Column:
    """Hash ``lang`` to an integer key. Null is treated as a separate language."""
    return xxhash64(col("lang").cast("string"))


def fit_kneser_ney(docs: DataFrame, order: int = 4) -> KneserNey:
    """Count all n-grams in ``text`` per ``lang`` and estimate their weights, without pruning."""
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 2 and {MAX_ORDER}.")
    counts = materialize(_adjusted_counts(_count_ngrams(docs, order), order))
    discounts = materialize(
        counts.groupBy("language", "length").agg(_discounts().alias("discounts"))
    )
    discount = element_at("discounts", least("count", lit(3)).cast("int"))
    # Window partitions stay small because a context has at most one row per symbol.
    context_window = Window.partitionBy("language", "context")
    context_total = F.sum("count").over(context_window)
    ngram_entry = struct(
        "gram", ((col("count") - discount) / context_total).alias("weight"), "uses"
    )
    backoff_entry = struct(
        col("context").alias("gram"),
        (F.sum(discount).over(context_window) / context_total).alias("weight"),
        F.sum("uses").over(context_window).alias("uses"),
    )
    entries = when(
        col("gram") == F.min("gram").over(context_window),
        array(ngram_entry, backoff_entry),
    ).otherwise(array(ngram_entry))
    table = (
        lookup_join(counts, discounts, ["language", "length"], "inner")
        .withColumn("context", col("gram").bitwiseAND(_CONTEXT_MASK))
        .withColumn("entries", entries)
        .select("language", inline("entries"))
    )
    return KneserNey(materialize(table), order)


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    def count_partition_ngrams(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            ngrams = _NGramBatch(chunk["text"], chunk["language"], order)
            yield {
                "language": ngrams.languages,
                "gram": ngrams.distinct,
                "uses": np.bincount(ngrams.codes),
            }

    texts = docs.select(text_or_empty().alias("text"), language_key().alias("language"))
    partial_counts = map_batches(
        texts, count_partition_ngrams, "language bigint, gram bigint, uses bigint"
    )
    return materialize(
        partial_counts.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))
    )


def _adjusted_counts(raw_counts: DataFrame, order: int) -> DataFrame:
    """Return n-grams of every ``length`` with their Kneser-Ney adjusted ``count``.

    This is the continuation count (the number of distinct preceding symbols), except for highest-order
    and start-of-text n-grams, which keep their raw count.
    """
    ngram, levels = col("gram"), []
    for length in range(order, 0, -1):
        level = raw_counts.filter(
            ngram.between(_suffix_mask(length - 1) + 1, _suffix_mask(length))
        ).withColumn("count", col("uses"))
        if levels:
            by_suffix = levels[-1].groupBy(
                "language", ngram.bitwiseAND(_suffix_mask(length)).alias("gram")
            )
            level = level.unionByName(
                by_suffix.agg(F.sum("uses").alias("uses"), F.count("*").alias("count"))
            )
        levels.append(level.withColumn("length", lit(length)))
    return union_all(levels)


def _discounts() -> Column:
    """Build an aggregate expression that estimates the three discounts for one language and n-gram length."""
    counts_of_counts = {count: count_if(col("count") == count) for count in range(1, 5)}
    ratio = try_divide(
        counts_of_counts[1], counts_of_counts[1] + 2 * counts_of_counts[2]
    )
    discounts = []
    for count, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
        estimate = count - (count + 1) * ratio * try_divide(
            counts_of_counts[count + 1], counts_of_counts[count]
        )
        discounts.append(
            when((estimate > 0) & (estimate < count), estimate).otherwise(fallback)
        )
    return array(*discounts)


def build_weight_lookup(
    model: KneserNey, max_entries: int = MAX_ARRAY_ENTRIES
) -> WeightLookup:
    """Collect up to ``max_entries`` of the most used weights, taking only complete log2 buckets of ``uses``."""
    log2_bucket = floor(log2("uses"))
    histogram = sorted(model.table.groupBy(log2_bucket).count().collect(), reverse=True)
    selected_buckets = [
        bucket
        for (bucket, _), cumulative in zip(
            histogram, np.cumsum([n for _, n in histogram])
        )
        if cumulative <= max_entries
    ]
    entries = (
        model.table.filter(log2_bucket.isin(selected_buckets))
        .select("language", "gram", "weight")
        .toArrow()
    )
    languages, ngrams, weights = (column.to_numpy() for column in entries.columns)
    hashes = _hash(languages, ngrams)
    sort_indices = np.argsort(hashes)
    return WeightLookup(
        hashes[sort_indices],
        weights[sort_indices],
        model.order,
        len(selected_buckets) == len(histogram),
    )


def with_log_probability(
    docs: DataFrame,
    model: KneserNey,
    passthrough: Column,
    max_lookup_entries: int = MAX_ARRAY_ENTRIES,
) -> DataFrame:
    """Return each row's ``passthrough`` struct fields and the ``log_probability`` of its text given its ``lang``.

    ``n_grams`` is the number of bytes plus one for the end-of-text marker. Unseen languages get a uniform
    distribution over symbols. ``max_lookup_entries`` only controls whether a weight is looked up in memory
    or joined; it does not affect the result.
    """
    lookup = build_weight_lookup(model, max_lookup_entries)
    schema = "n_grams bigint, log_probability double, pending array<bigint>"
    score_col = apply_text_udf(lookup.score, schema, language_key(), size=_CHUNK_BYTES)
    scores = docs.select(
        passthrough.alias("carried"),
        language_key().alias("language"),
        score_col.alias("found"),
    )
    total = col("found.log_probability")
    if not lookup.whole:
        scores = materialize(scores.withColumn("row", monotonically_increasing_id()))
        pending = scores.select(
            "row", "language", explode("found.pending").alias("gram")
        )
        log_probs = _join_log_probabilities(
            materialize(pending.select("language", "gram").distinct()), model
        )
        pending_sums = (
            lookup_join(pending, log_probs, ["language", "gram"], "inner")
            .groupBy("row")
            .agg(F.sum("log").alias("rest"))
        )
        scores = scores.join(pending_sums, "row", "left")
        total = total + coalesce("rest", lit(0.0))
    return scores.select("carried.*", "found.n_grams", total.alias("log_probability"))


def _join_log_probabilities(ngrams: DataFrame, model: KneserNey) -> DataFrame:
    """Join the model table to compute the log-probability (``log``) of each ``language`` and ``gram``.

    This is the distributed counterpart of ``WeightLookup.probabilities``.
    """
    ngram, keys, probability = col("gram"), [], lit(1 / BOUNDARY)
    for length in range(1, model.order + 1):
        suffix = when(
            ngram > _suffix_mask(length - 1), ngram.bitwiseAND(_suffix_mask(length))
        )
        keys += [suffix, suffix.bitwiseAND(_CONTEXT_MASK)]
        discounted, backoff = (
            F.max(when(col("key") == key, col("weight"))) for key in keys[-2:]
        )
        probability = (
            coalesce(discounted, lit(0.0)) + coalesce(backoff, lit(1.0)) * probability
        )
    lookup_keys = ngrams.withColumn("key", explode(array(*keys))).dropna()
    joined = lookup_join(
        lookup_keys,
        model.table.select("language", ngram.alias("key"), "weight"),
        ["language", "key"],
    )
    return joined.groupBy("language", "gram").agg(log(probability).alias("log"))
