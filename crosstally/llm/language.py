"""Identify languages with a bidirectional recurrent network that labels every byte."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from crosstally.llm.arrays import concat_ranges, texts_to_buffers
from crosstally.llm.frames import Columns, apply_text_udf, select_texts, text_or_empty
from crosstally.llm.gru import PADDING, ByteTagger
from crosstally.llm.training import Adam
from crosstally.operators.joins import lookup_join
from crosstally.sources.scratch import materialize_and_count

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_EXCERPT_CHARS = 1000
# Sequence length in bytes and batch size in excerpts for each training step.
_TRAINING_BYTES, _TRAINING_TEXTS = 48, 128
_LEARNING_RATE = 0.03
# Inference runs on batches of fixed-length segments, so one long text costs the same as many short ones.
_SEGMENT_BYTES, _SEGMENTS = 128, 512


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained byte-level classifier and its language labels."""

    languages: list[str]
    tagger: ByteTagger

    def pool(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return, per text and language, the mean byte probability and the fraction of bytes scoring above 0.5."""
        data, offsets = texts_to_buffers(texts)
        lengths = np.diff(offsets)
        n_segments = -(-lengths // _SEGMENT_BYTES)
        rows = np.repeat(np.arange(len(texts)), n_segments)
        starts = (
            offsets[rows]
            + concat_ranges(np.zeros_like(lengths), n_segments) * _SEGMENT_BYTES
        )
        prob_sums, votes = np.zeros((2, len(texts), len(self.languages)))
        for batch_start in range(0, len(rows), _SEGMENTS):
            batch = slice(batch_start, batch_start + _SEGMENTS)
            symbols = _pad_segments(
                data, starts[batch], offsets[rows[batch] + 1], _SEGMENT_BYTES
            )
            probabilities = self.tagger.probabilities(symbols)
            probabilities[symbols == PADDING] = 0
            np.add.at(prob_sums, rows[batch], probabilities.sum(0))
            np.add.at(votes, rows[batch], (probabilities > 0.5).sum(0))
        return (
            prob_sums / np.maximum(lengths, 1)[:, None],
            votes / np.maximum(lengths, 1)[:, None],
        )

    def identify(self, texts: pa.Array) -> Columns:
        """Compute the prediction columns of ``identify_languages`` for a batch of texts."""
        probabilities, byte_shares = self.pool(texts)
        rows = np.arange(len(texts))
        best = probabilities.argmax(1)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(
            has_letter, np.array(self.languages, object)[best], UNDETERMINED
        )
        is_determined = predictions != UNDETERMINED
        return {
            "lang_pred": predictions,
            "score": np.minimum(probabilities[rows, best], 1) * is_determined,
            "byte_share": byte_shares[rows, best] * is_determined,
        }


def _pad_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return a matrix with one column of ``width`` bytes per start offset, padded from its end offset onward."""
    positions = starts + np.arange(width)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip").astype(np.intp), PADDING
    )


def fit_languages(
    docs: DataFrame,
    sample_size: int = 10_000,
    hidden_size: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a classifier to predict ``lang`` from ``text``, ignoring rows with a null language or no letters.

    Training uses at most ``sample_size`` rows, balanced across languages, and takes an excerpt of up to
    1000 characters from a random offset in each. If no rows are usable, the model always predicts ``und``.
    """
    sample = _sample_balanced_excerpts(docs, sample_size, seed)
    rng = np.random.default_rng(seed)
    if not sample.num_rows:
        return LanguageIdentifier([UNDETERMINED], ByteTagger(1, hidden_size, rng))

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = texts_to_buffers(sample["excerpt"].combine_chunks())
    tagger = ByteTagger(len(languages), hidden_size, rng)
    optimizer = Adam(tagger.weights)
    for step in range(steps):
        rows = rng.integers(len(labels), size=_TRAINING_TEXTS)
        ends = offsets[rows + 1]
        starts = rng.integers(
            offsets[rows],
            np.maximum(ends - _TRAINING_BYTES, offsets[rows]),
            endpoint=True,
        )
        gradients = tagger.gradients(
            _pad_segments(data, starts, ends, _TRAINING_BYTES), labels[rows]
        )
        optimizer.step(gradients, _LEARNING_RATE * (1 - step / steps))
    return LanguageIdentifier(languages.tolist(), tagger)


def _sample_balanced_excerpts(docs: DataFrame, sample_size: int, seed: int) -> pa.Table:
    """Take a stratified sample of excerpts by text hash, with an equal quota for each language."""
    labeled_docs = docs.select(
        col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    ).dropna(subset="lang")
    language_counts, n_languages = materialize_and_count(
        labeled_docs.groupBy("lang").count()
    )
    text_hash = xxhash64("text", lit(seed))
    approx_rank = F.abs(text_hash.cast("double")) / 2.0**63 * col("count")
    start = (
        pmod(text_hash, greatest(length("text") - _EXCERPT_CHARS + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    return (
        lookup_join(labeled_docs, language_counts, "lang", "inner")
        .filter((approx_rank * n_languages <= sample_size) & col("text").rlike(_LETTER))
        .select(
            approx_rank.alias("place"),
            "lang",
            substring("text", start, _EXCERPT_CHARS).alias("excerpt"),
        )
        .distinct()
        .orderBy("place", "lang")
        .limit(sample_size)
        .toArrow()
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict the language of each full text, returning one row per input row regardless of ``doc_id``.

    ``lang_pred`` is the language with the highest mean byte probability, reported as ``score``; ties are
    broken alphabetically. ``byte_share`` is the fraction of bytes labeled with that language, so it is low
    for mixed-language texts. Texts with no letters get ``und`` and a score of 0. No shuffle is required.
    """
    prediction_col = apply_text_udf(
        identifier.identify, "lang_pred string, score double, byte_share double"
    )
    return (
        select_texts(docs)
        .select("doc_id", prediction_col.alias("found"))
        .select("doc_id", "found.*")
    )
