"""Score documents by masked pseudo-likelihood: mask each word in turn and predict it from its left and right context.

The metric follows Salazar et al., "Masked Language Model Scoring". The model trains on every word in
the corpus: Spark counts the vocabulary, each task trains on its own partition, and the resulting
weights are averaged. Hyperparameters fix the network size, while the vocabulary grows with the
corpus: words that share a token split its probability in proportion to their counts, as in Brown et al.,
"Class-Based n-gram Models of Natural Language".
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    floor,
    inline,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from crosstally.llm.arrays import (
    TokenizedTexts,
    iter_chunks,
    lookup_sorted,
    hash_strings,
    lists_by_row,
    splitmix64_mix,
    segment_sums,
    texts_to_buffers,
)
from crosstally.llm.frames import (
    Batches,
    Columns,
    map_batches,
    apply_text_udf,
    sum_over_tasks,
    select_texts,
    text_or_empty,
)
from crosstally.llm.training import Adam
from crosstally.llm.window_network import GROUP_SIZE, WindowNetwork
from crosstally.operators.joins import lookup_join
from crosstally.sources.scratch import materialize

# Maximum number of word counts sent to tasks, at 16 bytes each. Counts of rarer words are fetched with a join.
MAX_ARRAY_ENTRIES = 2_000_000

_BATCH_SIZE = 4096
_LEARNING_RATE = 0.01
# Weight averaging schedule, in sixteenths of the corpus. Averaging is more frequent early on, when tasks diverge most.
_AVERAGING_POINTS = (0, 1, 4, 16)
_NUM_BYTE_PAIRS = 256 * 256
_SPACE = ord(" ")


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary of ``size`` tokens: one per frequent word, plus buckets for rare words hashed by prefix and suffix."""

    frequent: pa.Array
    size: int

    def tokens(self, words: pa.Array) -> np.ndarray:
        """Map each word to its token ID."""
        data, offsets = texts_to_buffers(words)
        first, last = offsets[:-1], offsets[1:] - 1
        # The high bits of the first byte distinguish digits, uppercase, lowercase and other scripts.
        word_shape = (
            data[first].astype(np.int64) >> 5 << 8 | data[np.maximum(last - 1, first)]
        ) << 8 | data[last]
        rare_ids = len(self.frequent) + (
            splitmix64_mix(word_shape) % (self.size - len(self.frequent))
        ).astype(np.int64)
        frequent_ids = (
            pc.index_in(words.cast(self.frequent.type), self.frequent)
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(frequent_ids < 0, rare_ids, frequent_ids).astype(
            np.min_scalar_type(self.size)
        )


@dataclass(frozen=True)
class WordCountLookup:
    """In-memory log-counts of the most frequent words, sorted by hash. ``whole`` is true if no corpus word is omitted."""

    hashes: np.ndarray
    logs: np.ndarray
    whole: bool


@dataclass(frozen=True)
class TokenModel:
    """Class-based language model: P(word | context) = P(token | context) * count(word) / count(token).

    Unseen words get a fractional pseudo-count: their probability under the byte bigram model in ``spelling``.
    """

    vocabulary: Vocabulary
    token_counts: np.ndarray
    spelling: np.ndarray
    network: WindowNetwork

    def examples(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the context tokens and target token for each word."""
        unique_words, codes = words.dictionary
        targets = self.vocabulary.tokens(unique_words)[codes]
        radius = self.network.radius
        positions = np.arange(len(words)) + radius * (words.rows + 1)
        padded = np.full(
            len(words) + radius * len(words.bounds), self.network.outside, targets.dtype
        )
        padded[positions] = targets
        return (
            np.stack(
                [
                    padded[positions + offset]
                    for offset in range(-radius, radius + 1)
                    if offset
                ],
                axis=1,
            ),
            targets,
        )

    def log_counts(
        self, words: pa.Array, lookup: WordCountLookup
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log-count and a mask of lookup misses, which fall back to the byte bigram model."""
        tokens = self.vocabulary.tokens(words)
        is_missing = np.zeros(len(words), bool)
        log_counts = self._log_totals()[tokens]
        rare_indices = np.flatnonzero(tokens >= len(self.vocabulary.frequent))
        positions = lookup_sorted(lookup.hashes, hash_strings(words.take(rare_indices)))
        is_found = positions < len(lookup.hashes)
        log_counts[rare_indices[is_found]], is_missing[rare_indices] = (
            lookup.logs[positions[is_found]],
            ~is_found,
        )
        bigrams, offsets = _byte_pairs(words.filter(is_missing))
        log_counts[is_missing] = segment_sums(self.spelling[bigrams], offsets)
        return log_counts, is_missing

    def score(self, texts: pa.Array, lookup: WordCountLookup) -> Columns:
        """Return each text's word count and the sum of its words' conditional log-probabilities.

        The sum excludes the log-counts of unresolved words, which are listed once per text in ``pending``.
        """
        words = TokenizedTexts(texts)
        contexts, targets = self.examples(words)
        unique_words, codes = words.dictionary
        log_counts, is_missing = self.log_counts(unique_words, lookup)
        is_pending = is_missing & (not lookup.whole)
        scores = (
            np.where(is_pending, 0, log_counts)[codes] - self._log_totals()[targets]
        )
        for batch in _iter_batches(np.argsort(targets, kind="stable")):
            scores[batch] += self.network.log_probabilities(
                contexts.take(batch, axis=0), targets[batch]
            )
        positions = np.flatnonzero(is_pending[codes])
        keys, occurrences = np.unique(
            words.rows[positions] * len(unique_words) + codes[positions],
            return_counts=True,
        )
        rows, pending_codes = np.divmod(keys, len(unique_words))
        return {
            "n_tokens": words.counts,
            "log_likelihood": segment_sums(scores, words.bounds),
            "pending": lists_by_row(
                rows,
                len(texts),
                text=unique_words.take(pending_codes),
                times=occurrences,
                spelling=log_counts[pending_codes],
            ),
        }

    def train(self, batches: Batches) -> np.ndarray:
        """Train for one pass over a partition. Return the weight delta scaled by the word count, with that count appended."""
        network = deepcopy(self.network)
        rng = np.random.default_rng(0)
        n_words = 0
        optimizer = Adam(network.weights, epsilon=0.1)
        for chunk in iter_chunks(batches):
            contexts, targets = self.examples(TokenizedTexts(chunk["text"]))
            n_words += len(targets)
            for batch in _iter_batches(rng.permutation(len(targets))):
                batch = batch[np.argsort(targets[batch], kind="stable")]
                optimizer.step(
                    network.gradients(contexts.take(batch, axis=0), targets[batch]),
                    _LEARNING_RATE,
                )
        return np.append(network.vector() - self.network.vector(), 1) * n_words

    def _log_totals(self) -> np.ndarray:
        return np.log(np.maximum(self.token_counts, 1))


@dataclass(frozen=True)
class MaskedModel:
    """The token model sent to tasks, plus a materialized table of each corpus word (``text``) and its ``count``."""

    tokens: TokenModel
    counts: DataFrame


def _iter_batches(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[start : start + _BATCH_SIZE]
        for start in range(0, len(indices), _BATCH_SIZE)
    )


def _byte_pairs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams of each word padded with a space on both sides, and the per-word offsets."""
    data, offsets = texts_to_buffers(words)
    padded = np.insert(data, offsets, _SPACE).astype(np.int32)
    return padded[:-1] << 8 | padded[1:], offsets + np.arange(len(offsets))


def _count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct word (``text``) with its corpus-wide ``count``."""

    def count_partition_words(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            unique_words, codes = TokenizedTexts(chunk["text"]).dictionary
            yield {"text": unique_words, "count": np.bincount(codes)}

    partial_counts = map_batches(
        texts, count_partition_words, "text string, count bigint"
    )
    return partial_counts.groupBy("text").agg(F.sum("count").alias("count"))


def _compute_token_stats(
    word_counts: DataFrame, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token counts, and byte bigram log-probabilities estimated from the distinct words."""
    vocab_size = vocabulary.size

    def count_tokens_and_bigrams(batches: Batches) -> np.ndarray:
        sums = np.zeros(vocab_size + _NUM_BYTE_PAIRS)
        for batch in batches:
            sums[:vocab_size] += np.bincount(
                vocabulary.tokens(batch["text"]), batch["count"].to_numpy(), vocab_size
            )
            sums[vocab_size:] += np.bincount(
                _byte_pairs(batch["text"])[0], minlength=_NUM_BYTE_PAIRS
            )
        return sums

    token_counts, bigram_counts = np.split(
        sum_over_tasks(
            word_counts, count_tokens_and_bigrams, vocab_size + _NUM_BYTE_PAIRS
        ),
        [vocab_size],
    )
    bigram_counts = bigram_counts.reshape(256, 256) + 0.1
    return (
        token_counts,
        np.log(bigram_counts / bigram_counts.sum(1, keepdims=True)).ravel(),
    )


def fit_masked_model(
    docs: DataFrame,
    n_tokens: int = 4096,
    radius: int = 2,
    embedding_dim: int = 12,
    hidden_size: int = 24,
    epochs: int = 1,
    seed: int = 0,
) -> MaskedModel:
    """Train a masked language model for ``epochs`` passes over all texts, splitting words on ASCII whitespace.

    Counts are kept for every word. Three quarters of the ``n_tokens`` are assigned to the most frequent
    words, with ties broken lexicographically, and all other words share the rest. The context window is
    ``radius`` tokens on each side, each embedded in ``embedding_dim`` dimensions. The weights depend
    slightly on the input partitioning. A corpus with no words yields a uniform model.
    """
    if n_tokens % GROUP_SIZE:
        raise ValueError(f"n_tokens must be a multiple of {GROUP_SIZE}.")
    texts = docs.select(text_or_empty().alias("text"))
    word_counts = materialize(_count_words(texts))
    frequent_words = (
        word_counts.orderBy(desc("count"), "text")
        .limit(n_tokens * 3 // 4)
        .toArrow()["text"]
        .combine_chunks()
    )
    vocabulary = Vocabulary(frequent_words, n_tokens)
    token_counts, bigram_log_probs = _compute_token_stats(word_counts, vocabulary)
    network = WindowNetwork(
        token_counts, radius, embedding_dim, hidden_size, np.random.default_rng(seed)
    )
    model = TokenModel(vocabulary, token_counts, bigram_log_probs, network)

    for epoch in range(epochs):
        shard = pmod(xxhash64("text", lit(seed + epoch)), lit(_AVERAGING_POINTS[-1]))
        for start, end in pairwise(_AVERAGING_POINTS):
            sums = sum_over_tasks(
                texts.filter(shard.isin(*range(start, end))),
                model.train,
                len(network.vector()) + 1,
            )
            network.shift(sums[:-1] / max(sums[-1], 1))
    return MaskedModel(model, word_counts)


def _split_counts(
    word_counts: DataFrame, max_entries: int
) -> tuple[WordCountLookup, DataFrame]:
    """Split word counts into an in-memory lookup and a DataFrame of the remaining rows.

    The lookup holds up to ``max_entries`` of the most frequent words, taking only complete log2 buckets of ``count``.
    """

    def hash_words(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "hash": hash_strings(batch["text"]).view(np.int64),
                "count": batch["count"],
            }

    log2_bucket = floor(log2("count"))
    histogram = sorted(word_counts.groupBy(log2_bucket).count().collect(), reverse=True)
    selected_buckets = [
        bucket
        for (bucket, _), cumulative in zip(
            histogram, np.cumsum([n for _, n in histogram])
        )
        if cumulative <= max_entries
    ]
    entries = map_batches(
        word_counts.filter(log2_bucket.isin(selected_buckets)),
        hash_words,
        "hash bigint, count bigint",
    ).toArrow()
    hashes = entries["hash"].to_numpy().view(np.uint64)
    sort_indices = np.argsort(hashes)
    lookup = WordCountLookup(
        hashes[sort_indices],
        np.log(entries["count"].to_numpy()[sort_indices]),
        len(selected_buckets) == len(histogram),
    )
    return lookup, word_counts.filter(~log2_bucket.isin(selected_buckets))


def score_likelihood(
    docs: DataFrame, model: MaskedModel, max_lookup_entries: int = MAX_ARRAY_ENTRIES
) -> DataFrame:
    """Return ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` for each input row, regardless of ``doc_id``.

    The log-likelihood uses natural logarithms and is summed over all words; perplexity is per word. Texts
    with no words get a log-likelihood of 0 and a null perplexity. ``max_lookup_entries`` only controls whether
    a word count is looked up in memory or joined; it does not affect the result. The texts are not shuffled.
    """
    token_model = model.tokens
    lookup, remaining_counts = _split_counts(model.counts, max_lookup_entries)

    def score_batch(texts: pa.Array) -> Columns:
        return token_model.score(texts, lookup)

    schema = "n_tokens bigint, log_likelihood double, pending array<struct<text: string, times: int, spelling: double>>"
    scores = (
        select_texts(docs)
        .select("doc_id", apply_text_udf(score_batch, schema).alias("scored"))
        .select("doc_id", "scored.*")
    )
    total = col("log_likelihood")
    if not lookup.whole:
        scores = materialize(scores.withColumn("row", monotonically_increasing_id()))
        pending_counts = lookup_join(
            scores.select("row", inline("pending")), remaining_counts, "text"
        )
        pending_sums = pending_counts.groupBy("row").agg(
            F.sum(col("times") * coalesce(log("count"), "spelling")).alias("rest")
        )
        scores = scores.join(pending_sums, "row", "left")
        total = total + coalesce("rest", lit(0.0))
    scores = scores.select("doc_id", "n_tokens", total.alias("log_likelihood"))
    return scores.withColumn(
        "pseudo_perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
    )
