"""Tests for language identification, toxicity tagging and likelihood scoring on held-out texts and edge cases."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from crosstally.llm import queries
from crosstally.llm.arrays import TokenizedTexts
from crosstally.llm.language import fit_languages, identify_languages
from crosstally.llm.likelihood import fit_masked_model, score_likelihood
from crosstally.llm.toxicity import drop_toxic, fit_toxicity, tag_toxicity
from crosstally.sources.parquet import ParquetFolder
from tests.llm.corpus import SYLLABLES, generate_text, split_words
from tests.support import assert_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up insults.
TOXIC_WORDS = ["grubnik", "zorfa", "zorfen", "zorfig", "zorflé", "zorfut"]


@pytest.fixture(scope="module")
def identifier(docs_of, odd):
    rows = [
        (seed, generate_text(seed, 30, lang), lang)
        for lang in SYLLABLES
        for seed in range(600 if lang == "aa" else 20)
    ]
    return fit_languages(docs_of(rows + odd), sample_size=90, steps=80)


@pytest.fixture(scope="module")
def tagger(spark, docs_of, odd):
    def generate_toxic_text(seed):
        return " ".join(
            f"{generate_text(seed + offset, 20)} {random.Random(seed + offset).choice(TOXIC_WORDS)}"
            for offset in (0, 1000)
        )

    rows = [
        (seed, generate_toxic_text(seed) if seed % 5 == 0 else generate_text(seed, 40))
        for seed in range(100, 500)
    ]
    labels = [
        *((seed, int(seed % 5 == 0)) for seed, _ in rows),
        (100, 0),
        (101, None),
        (None, 1),
        (2, 1),
        (3, 0),
    ]
    return fit_toxicity(
        docs_of(rows + odd), spark.createDataFrame(labels, LABELS_SCHEMA), steps=150
    )


def test_identifies_languages_of_edge_case_rows(odd_docs, identifier):
    result = identify_languages(
        odd_docs.filter(~col("doc_id").eqNullSafe(9)), identifier
    )
    expected = [
        *[(doc_id, "aa") for doc_id in (1, 1, None, 5, 7, 8, 2**62 + 1)],
        *[(doc_id, "und") for doc_id in (2, 3, 4, None, -6)],
        *[(None, "bb"), (5, "cc")],
    ]
    assert_rows(result.select("doc_id", "lang_pred"), expected)
    assert all(
        score == 0 if lang == "und" else 0.8 < score <= 1
        for _, lang, score, _ in collect_sorted_rows(result)
    )


def test_language_prediction_uses_full_text(docs_of, identifier):
    prefix = generate_text(1, 2000, "aa")
    body = generate_text(2, 3000, "bb")
    result = identify_languages(docs_of([(1, f"{prefix} {body}")]), identifier).first()
    assert result.lang_pred == "bb"
    assert result.byte_share == pytest.approx(
        len(body.encode()) / len((prefix + body).encode()), abs=0.03
    )


def test_language_is_undetermined_without_training_data(docs_of, no_docs):
    untrained = fit_languages(no_docs)
    assert_rows(
        identify_languages(docs_of([(1, "kaki")]), untrained), [(1, "und", 0.0, 0.0)]
    )
    assert identify_languages(no_docs, untrained).isEmpty()


def test_held_out_language_accuracy(spark, data_dir):
    predictions = queries.document_languages(spark, data_dir).filter("held_out")
    is_correct = predictions.join(
        queries.read_documents(spark, data_dir), "doc_id"
    ).select(col("lang") == col("lang_pred"))
    assert np.mean(collect_sorted_rows(is_correct)) >= 0.98


def test_toxic_spans_use_code_point_offsets_and_cover_unseen_variants(docs_of, tagger):
    text = (
        f"\U0001f600 é {generate_text(7, 15)} GRUBNIK, {generate_text(8, 15)} zorfolé!"
    )
    result = (
        tag_toxicity(docs_of([(0, "漢字"), (1, text)], partitions=1), tagger)
        .filter("doc_id = 1")
        .first()
    )
    assert [text[span.start : span.end] for span in result.spans] == [
        "GRUBNIK",
        "zorfolé",
    ]
    assert result.score > 0.9


def test_learns_toxic_span_boundaries_from_annotations(spark, docs_of):
    insult, rows, labels = "ka grubnik to", [], []
    for seed in range(200):
        prefix = f"é {generate_text(seed, 10)} so "
        toxic = seed % 2
        rows.append(
            (
                seed,
                (
                    f"{prefix}{insult} indeed {generate_text(-seed, 10)}"
                    if toxic
                    else prefix
                ),
            )
        )
        labels.append(
            (
                seed,
                toxic,
                [(len(prefix), len(prefix + insult)), None] if toxic else None,
            )
        )
    labels = spark.createDataFrame(
        labels, f"{LABELS_SCHEMA}, toxic_spans array<struct<start: int, end: int>>"
    )
    text = f"{generate_text(999, 12)} so {insult} indeed"
    (span,) = (
        tag_toxicity(
            docs_of([(1, text)]), fit_toxicity(docs_of(rows), labels, steps=100)
        )
        .first()
        .spans
    )
    assert text[span.start : span.end] == insult


def test_detects_toxicity_at_end_of_long_text(docs_of, tagger):
    rows = [
        (1, generate_text(1, 20_000)),
        (2, f"{generate_text(2, 20_000)} grubnik ka zorfa to zorfig"),
    ]
    assert_rows(drop_toxic(docs_of(rows), tagger).select("doc_id"), [(1,)])


def test_edge_case_rows_are_not_toxic(odd, odd_docs, tagger):
    result = collect_sorted_rows(tag_toxicity(odd_docs, tagger))
    assert Counter(row[0] for row in result) == Counter(row[0] for row in odd)
    assert all(
        0 <= score < 0.3 and (score == 0 or doc_id not in (2, 3, 4))
        for doc_id, score, _ in result
    )
    assert collect_sorted_rows(drop_toxic(odd_docs, tagger)) == collect_sorted_rows(
        odd_docs
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_flags_no_toxicity_unless_trained_on_both_classes(
    docs_of, no_docs, frame, labels
):
    docs = docs_of([(1, "grubnik ka " * 9)])
    untrained = fit_toxicity(docs if labels else no_docs, frame(labels, LABELS_SCHEMA))
    assert drop_toxic(docs, untrained).count() == 1
    assert tag_toxicity(no_docs, untrained).isEmpty()


def test_held_out_toxicity_recall_and_precision(spark, data_root):
    folder = str(data_root / "sf0.1")
    predictions = queries.document_toxicity(spark, folder).filter("held_out")
    confusion = Counter(
        collect_sorted_rows(
            predictions.join(ParquetFolder(spark, folder).read("labels"), "doc_id")[
                "toxic", "predicted"
            ]
        )
    )
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[0, 1])


def test_words_in_expected_context_have_lower_perplexity(docs_of):
    def generate_word_sequence(seed):
        return [f"w{(seed + step) % 30}" for step in range(200)]

    corpus = docs_of(
        (seed, " ".join(generate_word_sequence(seed)) + f" {seed}")
        for seed in range(3000)
    )
    model = fit_masked_model(corpus, n_tokens=64, epochs=2)
    shuffled = random.Random(1).sample(generate_word_sequence(3), 200)
    eval_rows = [
        (1, " ".join(generate_word_sequence(3))),
        (2, " ".join(shuffled)),
        (3, generate_text(1, 200)),
    ]
    ordered_ppl, shuffled_ppl, unseen_ppl = (
        row[-1]
        for row in collect_sorted_rows(score_likelihood(docs_of(eval_rows), model))
    )
    assert ordered_ppl < 3 and 30 < shuffled_ppl < unseen_ppl


def test_likelihood_is_proportional_to_frequency_for_words_sharing_a_token(docs_of):
    # Synthetic words with the same shape and byte bigrams, so only their counts differ. The last is unseen in training.
    counts = {"abacadaxy": 1, "abadacaxy": 2, "acabadaxy": 9, "adacabaxy": 0}
    corpus = [f"w{number}" for number in range(48)] * 10 + list(
        Counter(counts).elements()
    )
    model = fit_masked_model(docs_of([(1, " ".join(corpus))]), n_tokens=64)
    result = score_likelihood(docs_of(enumerate(counts)), model)
    seen_once, seen_twice, seen_often, unseen = (
        row.log_likelihood for row in result.orderBy("doc_id").collect()
    )
    assert np.exp([seen_twice - seen_once, seen_often - seen_once]) == pytest.approx(
        [2, 9], 1e-5
    )
    assert unseen < seen_once


@pytest.mark.parametrize("array_entries", [0, 200, 10_000])
def test_lookup_and_join_paths_use_all_word_counts(
    docs_of, odd, as_if_large, array_entries
):
    rows = [row for row in odd if row[0] != 7] + [(10, generate_text(6, 2000))]
    model = fit_masked_model(docs_of(rows), n_tokens=64)
    word_counts = Counter(word for row in rows for word in split_words(row[1]))
    token_counts = Counter()
    for token, count in zip(
        model.tokens.vocabulary.tokens(pa.array(list(word_counts))),
        word_counts.values(),
    ):
        token_counts[token] += count

    def compute_log_likelihood(text):
        total = 0.0
        for word, context, token in zip(
            split_words(text),
            *model.tokens.examples(TokenizedTexts(pa.array([text or ""]))),
        ):
            spelling_log_prob = sum(
                model.tokens.spelling[a << 8 | b]
                for a, b in pairwise(f" {word} ".encode())
            )
            total += (
                np.log(word_counts[word]) if word in word_counts else spelling_log_prob
            ) - np.log(max(token_counts[token], 1))
            total += model.tokens.network.log_probabilities(
                context[None], np.array([token])
            )[0]
        return total

    eval_rows = [*rows, (11, "unseen ka unseen novel")]
    result = collect_sorted_rows(
        score_likelihood(docs_of(eval_rows), model, array_entries)
    )
    assert Counter(row[:2] for row in result) == Counter(
        (row[0], len(split_words(row[1]))) for row in eval_rows
    )
    expected = sorted(
        (str(row[0]), compute_log_likelihood(row[1])) for row in eval_rows
    )
    assert sorted((str(row[0]), row[2]) for row in result) == [
        (doc_id, pytest.approx(log_likelihood)) for doc_id, log_likelihood in expected
    ]


def test_scores_likelihood_of_edge_case_rows(odd, odd_docs):
    result = score_likelihood(odd_docs, fit_masked_model(odd_docs))
    assert_rows(
        result.select("doc_id", "n_tokens"),
        [(row[0], len(split_words(row[1]))) for row in odd],
    )
    for _, n_tokens, log_likelihood, perplexity in collect_sorted_rows(result):
        assert (
            (log_likelihood < 0 and perplexity > 1)
            if n_tokens
            else (log_likelihood, perplexity) == (0, None)
        )


def test_model_trained_on_empty_corpus_still_scores(docs_of, no_docs):
    model = fit_masked_model(no_docs, n_tokens=64)
    assert score_likelihood(no_docs, model).isEmpty()
    assert score_likelihood(
        docs_of([(1, "a")]), model
    ).first().pseudo_perplexity == pytest.approx(64 * 256**2, 1e-4)
