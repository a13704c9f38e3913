"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals.

Token labels come from annotated spans. For documents with only a document-level label, they are inferred:
a word, prefix, suffix or bigram is a toxic feature if it occurs in many distinct contexts in toxic documents
and rarely in clean ones. Tokens in a toxic document that have such a feature are labelled toxic.

Any long text may contain an ambiguous word by chance, so the document score pools the token marginals
using their maximum, their sum, their sum over distinct words and the text length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from crosstally.llm.arrays import (
    SpanHashes,
    TokenizedTexts,
    iter_chunks,
    lookup_sorted,
    lists_by_row,
    find_true_runs,
    splitmix64_mix,
    texts_to_buffers,
)
from crosstally.llm.crf import ChainTagger
from crosstally.llm.frames import Columns, apply_text_udf, select_texts
from crosstally.llm.training import Adam, fit_logistic, sigmoid_in_place
from crosstally.operators.joins import lookup_join
from crosstally.sources.scratch import materialize
from crosstally.sources.small import small_frame

THRESHOLD = 0.3

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TYPOGRAPHIC_MARKS = "«»‘’‚“”„…–—¡¿\u00a0"
# Prefix and suffix lengths used as word features.
_BEGINNINGS, _ENDINGS = (7, 6, 5, 4, 3), (6, 4)
# Minimum toxic-to-clean lift for a toxic feature, and the significance level across features of the same type.
_CUE_LIFT, _CUE_CHANCE = 20, 0.01
# Features with fewer occurrences are excluded from the vocabulary.
_MIN_FEATURE_COUNT = 3
_STEP_BYTES = 48 << 10
_LEARNING_RATE = 0.15
_DROPOUT = 0.1
# Prior for the pooling weights: one high-confidence word is enough to classify a text as toxic.
_POOLING_PRIOR = (-4.0, 4.0, 0.0, 2.0, 0.0)
_LABELED_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_RESULT_SCHEMA = (
    "score double, spans array<struct<start: bigint, end: bigint, score: double>>"
)


def _word_features(words: pa.Array) -> np.ndarray:
    """Hash each word (first row) and its prefixes and suffixes (remaining rows)."""
    data, byte_bounds = texts_to_buffers(words)
    char_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    char_bounds = np.searchsorted(char_offsets, byte_bounds)
    start = char_bounds[:-1]
    end = char_bounds[1:]
    hashes = SpanHashes(splitmix64_mix(data + np.uint64(1)))
    spans = [
        (start, end),
        *((start, np.minimum(start + size, end)) for size in _BEGINNINGS),
        *((np.maximum(end - size, start), end) for size in _ENDINGS),
    ]
    return np.stack(
        [
            hashes.between(char_offsets[a], char_offsets[b]) + feature_type
            for feature_type, (a, b) in enumerate(spans)
        ]
    )


class _Tokens:
    """Lowercased tokens and their feature hashes for a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words = TokenizedTexts(texts, _SEPARATORS)
        distinct_words, self._codes = self.words.dictionary
        self._of_word = _word_features(
            pc.utf8_lower(pc.utf8_trim(distinct_words, _TYPOGRAPHIC_MARKS))
        )
        self.opens = np.diff(self.words.rows, prepend=-1) > 0
        word_hashes = self._of_word[0, self._codes]
        self._of_pair = (
            splitmix64_mix(np.roll(word_hashes, 1) * ~self.opens + 1) + word_hashes
        )

    def hashes(self) -> np.ndarray:
        """Return feature hashes with one row per feature type and one column per token."""
        return np.vstack([self._of_word.take(self._codes, axis=1), self._of_pair])

    def numbered(self, vocabulary: np.ndarray) -> np.ndarray:
        """Map ``hashes`` to indices in ``vocabulary``, looking up each distinct word only once."""
        return np.vstack(
            [
                lookup_sorted(vocabulary, self._of_word).take(self._codes, axis=1),
                lookup_sorted(vocabulary, self._of_pair),
            ]
        )

    def surroundings(self) -> np.ndarray:
        """Hash each token with its two neighbours, so duplicate passages get the same context hashes."""
        return splitmix64_mix(self._of_pair) + np.roll(self._of_pair * ~self.opens, -1)

    def offsets(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given tokens within their texts, in code points."""
        words = self.words
        continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)
        byte_offsets = (
            words.byte_bounds[words.rows[indices]],
            words.starts[indices],
            words.ends[indices],
        )
        text_start, start, end = (
            offset - np.searchsorted(continuation_bytes, offset)
            for offset in byte_offsets
        )
        return start - text_start, end - text_start

    def pooled(self, marginals: np.ndarray) -> np.ndarray:
        """Pool marginals per text: intercept, maximum, and log-scaled sum, distinct-word sum and text length."""
        rows, n_texts = self.words.rows, len(self.words.counts)
        max_marginals = np.zeros(n_texts)
        np.maximum.at(max_marginals, rows, marginals)
        # Ignore the near-zero marginals of ordinary words, whose sum would only duplicate the length feature.
        selected = np.flatnonzero(marginals > 0.01)
        rows, marginals, word_hashes = (
            rows[selected],
            marginals[selected],
            self._of_word[0, self._codes[selected]],
        )
        unique_indices = np.unique(
            word_hashes + splitmix64_mix(rows), return_index=True
        )[1]
        sums = [
            np.bincount(rows[subset], marginals[subset], n_texts)
            for subset in (slice(None), unique_indices)
        ]
        return np.column_stack(
            [
                np.ones(n_texts),
                max_marginals,
                *np.log1p([*sums, self.words.counts / 100]),
            ]
        )


@dataclass(frozen=True)
class ToxicityTagger:
    """Toxicity model made up of a sorted vocabulary of feature hashes, a CRF and pooling weights."""

    features: np.ndarray
    chain: ChainTagger
    pooling: np.ndarray
    threshold: float = THRESHOLD

    def tag(self, texts: pa.Array) -> Columns:
        """Compute the ``score`` and ``spans`` columns described in ``tag_toxicity``."""
        tokens = _Tokens(texts)
        words = tokens.words
        marginals = np.minimum(
            self.chain.marginals(tokens.numbered(self.features), tokens.opens), 1
        )
        scores = sigmoid_in_place(tokens.pooled(marginals) @ self.pooling) * (
            words.counts > 0
        )

        run_starts, run_ends = find_true_runs(marginals >= self.threshold, words.bounds)
        (span_starts, _), (_, span_ends) = tokens.offsets(
            np.stack([run_starts, run_ends - 1])
        )
        span_scores = np.maximum.reduceat(marginals, run_starts)
        spans = lists_by_row(
            words.rows[run_starts],
            len(texts),
            start=span_starts,
            end=span_ends,
            score=span_scores,
        )
        return {"score": scores, "spans": spans}


@dataclass(frozen=True)
class _TrainingBatch:
    """Tokens for one training step, with document-level labels and, where ``annotated``, token-level labels."""

    features: np.ndarray
    opens: np.ndarray
    surroundings: np.ndarray
    in_toxic: np.ndarray
    annotated: np.ndarray
    in_span: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 10_000,
    sample_chars: int = 5_000_000,
    steps: int = 400,
    seed: int = 0,
) -> ToxicityTagger:
    """Train a tagger on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    A label may also have ``toxic_spans``, a list of ``start`` and exclusive ``end`` offsets in code points.
    Each class is limited to ``sample_size`` distinct, untruncated texts and ``sample_chars`` characters
    in total. Null ids and labels are ignored, and conflicting labels resolve to toxic.
    If no token is labelled toxic, for example when a class has no examples, the tagger flags nothing.
    """
    sample = _sample_labeled_docs(docs, labels, sample_size, sample_chars, seed)
    vocabulary = _frequent_features(sample)
    batches = [
        _build_training_batch(chunk, vocabulary)
        for chunk in iter_chunks(sample, _STEP_BYTES)
    ]
    token_labels = _infer_token_labels(batches, len(vocabulary))

    n_toxic = sum(map(np.sum, token_labels))
    n_tokens = sum(map(len, token_labels))
    crf = ChainTagger(len(vocabulary), prior=max(n_toxic / (n_tokens + 1), 1e-9))
    optimiser = Adam(crf.weights, epsilon=0.1)
    rng = np.random.default_rng(seed)
    for step in range(steps if n_toxic else 0):
        batch = batches[step % len(batches)]
        targets = token_labels[step % len(batches)]
        # Feature dropout forces the model to use prefixes and suffixes, so it detects unseen word forms.
        masked_features = np.where(
            rng.random(batch.features.shape) < _DROPOUT, len(vocabulary), batch.features
        )
        optimiser.step(
            crf.gradients(masked_features, batch.opens, targets),
            _LEARNING_RATE * (1 - step / steps),
        )
    return ToxicityTagger(
        vocabulary, crf, _fit_pooling(sample if n_toxic else [], vocabulary, crf)
    )


def _fit_pooling(
    sample: list[pa.RecordBatch], vocabulary: np.ndarray, crf: ChainTagger
) -> np.ndarray:
    pooled = [np.zeros((0, len(_POOLING_PRIOR)))]
    labels = []
    for chunk in iter_chunks(sample, 1 << 19):
        tokens = _Tokens(chunk["text"])
        pooled.append(
            tokens.pooled(crf.marginals(tokens.numbered(vocabulary), tokens.opens))
        )
        labels += chunk["toxic"].to_pylist()
    return fit_logistic(
        np.concatenate(pooled), np.array(labels), np.array(_POOLING_PRIOR)
    )


def _sample_labeled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_chars: int, seed: int
) -> list[pa.RecordBatch]:
    """Sample ``text``, ``toxic`` and ``spans`` in seeded random order. Only sampled texts are shuffled or collected."""
    spans = (col("toxic_spans") if "toxic_spans" in labels.columns else lit(None)).cast(
        _LABELED_SPANS_TYPE
    )
    label_aggs = F.max("toxic").alias("toxic"), F.max("spans").alias("spans")
    doc_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic"), spans.alias("spans")
    )
    doc_labels = (
        doc_labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(*label_aggs)
    )
    texts = select_texts(docs).withColumn("draw", xxhash64("text", lit(seed)))
    lengths = materialize(
        texts.select("doc_id", "draw", length("text").alias("chars")).dropna(
            subset="doc_id"
        )
    )
    candidates = materialize(
        lookup_join(lengths, doc_labels, "doc_id", "inner")
        .groupBy("draw", "chars")
        .agg(*label_aggs)
    )
    selected_rows = []
    for toxic in (False, True):
        remaining_chars = max_chars
        for row in (
            candidates.filter(col("toxic") == toxic).orderBy("draw").take(max_docs)
        ):
            if row.chars <= remaining_chars:
                remaining_chars -= row.chars
                selected_rows.append((row.draw, toxic, row.spans))
    selected_df = broadcast(
        small_frame(
            docs.sparkSession,
            selected_rows,
            f"draw bigint, toxic boolean, spans {_LABELED_SPANS_TYPE}",
        )
    )
    sample = (
        texts.join(selected_df, "draw")
        .select(xxhash64("draw").alias("place"), "text", "toxic", "spans")
        .distinct()
    )
    return sample.toArrow().sort_by("place").to_batches()


def _frequent_features(sample: list[pa.RecordBatch]) -> np.ndarray:
    hashes = np.zeros(0, np.uint64)
    counts = np.zeros(0)
    for chunk in iter_chunks(sample, 1 << 20):
        chunk_hashes, chunk_counts = np.unique(
            _Tokens(chunk["text"]).hashes(), return_counts=True
        )
        # Drop per-chunk singletons: such bigrams would dominate the table and are rarely frequent overall.
        hashes, inverse = np.unique(
            np.append(hashes, chunk_hashes[chunk_counts > 1]), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, chunk_counts[chunk_counts > 1]))
    return hashes[counts >= _MIN_FEATURE_COUNT]


def _build_training_batch(
    chunk: pa.RecordBatch, vocabulary: np.ndarray
) -> _TrainingBatch:
    tokens = _Tokens(chunk["text"])
    rows = tokens.words.rows
    bounds = tokens.words.bounds
    in_toxic, annotated = (
        np.asarray(flags)[rows] for flags in (chunk["toxic"], chunk["spans"].is_valid())
    )
    (starts, ends), in_span = tokens.offsets(np.arange(len(rows))), np.zeros(
        len(rows), bool
    )
    for row, spans in enumerate(chunk["spans"].to_pylist()):
        doc_slice = slice(bounds[row], bounds[row + 1])
        for span in spans or ():
            if span and None not in span.values():
                in_span[doc_slice] |= (starts[doc_slice] < span["end"]) & (
                    ends[doc_slice] > span["start"]
                )
    feature_ids = tokens.numbered(vocabulary).astype(np.int32)
    return _TrainingBatch(
        feature_ids, tokens.opens, tokens.surroundings(), in_toxic, annotated, in_span
    )


def _infer_token_labels(
    batches: list[_TrainingBatch], n_features: int
) -> list[np.ndarray]:
    """Return a boolean mask of the toxic tokens in each batch.

    Tokens are deduplicated by context, so repeated text adds no evidence. Feature types are tested
    starting with the most specific, each on the tokens not yet matched, so a toxic word does not
    cause harmless words with the same prefix to be labelled toxic.
    """
    if not batches:
        return []
    in_toxic = np.concatenate([batch.in_toxic for batch in batches])
    is_first_occurrence, is_matched = np.zeros((2, len(in_toxic)), bool)
    context_hashes = np.concatenate(
        [batch.surroundings + batch.in_toxic for batch in batches]
    )
    is_first_occurrence[np.unique(context_hashes, return_index=True)[1]] = True
    for feature_type in range(len(batches[0].features)):
        feature_ids = np.concatenate(
            [batch.features[feature_type] for batch in batches]
        )
        ids_by_class = (
            feature_ids[is_first_occurrence & ~is_matched & (in_toxic == toxic)]
            for toxic in (False, True)
        )
        is_matched |= _select_toxic_features(
            np.array(
                [np.bincount(ids, minlength=n_features + 1) for ids in ids_by_class]
            )
        )[feature_ids]
    inferred_labels = np.split(
        is_matched & in_toxic, np.cumsum([len(batch.opens) for batch in batches])
    )
    return [
        np.where(batch.annotated, batch.in_span, inferred)
        for batch, inferred in zip(batches, inferred_labels)
    ]


def _select_toxic_features(counts: np.ndarray) -> np.ndarray:
    """Return a mask of toxic features from their clean and toxic counts. The last entry is out-of-vocabulary."""
    if not counts.sum(1).all():
        return np.zeros(counts.shape[1], bool)
    totals = counts.sum(0)
    class_priors = counts.sum(1, keepdims=True) / counts.sum()
    clean_rate, toxic_rate = counts / class_priors
    # Log-likelihood ratio against the null hypothesis of equal rates in both classes.
    log_likelihood_ratio = (
        counts * np.log(np.maximum(counts, 1) / (np.maximum(totals, 1) * class_priors))
    ).sum(0)
    n_comparisons = len(totals) - np.searchsorted(np.sort(totals), totals)
    is_toxic = (toxic_rate >= _CUE_LIFT * clean_rate) & (
        log_likelihood_ratio >= np.log(n_comparisons / _CUE_CHANCE)
    )
    is_toxic[-1] = False
    return is_toxic


def _predict_toxicity(tagger: ToxicityTagger) -> Column:
    return apply_text_udf(tagger.tag, _RESULT_SCHEMA, size=1 << 20)


def tag_toxicity(docs: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Return the ``score`` and ``spans`` for the full text of every input row, regardless of its ``doc_id``.

    Scores range from 0 to 1, where higher means more likely toxic. Texts with no tokens score 0. A span is a
    run of tokens whose marginals meet the tagger's threshold. It has ``start`` and exclusive ``end`` offsets
    in code points, and its maximum marginal as ``score``. No shuffle is required.
    """
    return (
        select_texts(docs)
        .select("doc_id", _predict_toxicity(tagger).alias("tagged"))
        .select("doc_id", "tagged.*")
    )


def drop_toxic(docs: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Return rows scoring below the threshold, unchanged. Rows are scored independently; null and empty texts are kept."""
    return docs.filter(_predict_toxicity(tagger)["score"] < tagger.threshold)
