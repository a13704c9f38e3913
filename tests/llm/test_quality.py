"""Test quality metrics and Kneser-Ney probabilities against reference implementations in plain Python."""

import random
import re
from collections import Counter, defaultdict
from math import log

import pytest
from pyspark.sql.functions import struct

from crosstally.llm import queries
from crosstally.llm.kneser_ney import (
    fit_kneser_ney,
    build_weight_lookup,
    with_log_probability,
)
from crosstally.llm.quality import evaluate_quality
from crosstally.sources.parquet import ParquetFolder
from tests.llm.corpus import generate_text, split_words
from tests.support import assert_rows, collect_sorted_rows

BOUNDARY_SYMBOL = -1


def extract_ngrams(text, order):
    symbols = (BOUNDARY_SYMBOL, *(text or "").encode(), BOUNDARY_SYMBOL)
    return [symbols[max(end - order, 0) : end] for end in range(2, len(symbols) + 1)]


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        for length in range(order, 1, -1):
            counts.update([ngram[1:] for ngram in counts if len(ngram) == length])
        self.times = Counter((len(ngram), count) for ngram, count in counts.items())
        self.after = defaultdict(dict)
        for ngram, count in counts.items():
            self.after[ngram[:-1]][ngram[-1]] = count

    def discount(self, length, count):
        count = min(count, 3)
        n = [self.times[length, frequency] for frequency in range(5)]
        estimate = (
            n[count]
            and n[1]
            and count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
        )
        return estimate if 0 < estimate < count else count / 2

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 257
        if not (next_counts := self.after[ngram[:-1]]):
            return lower_order_prob
        ngram_count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            self.discount(len(ngram), count) for count in next_counts.values()
        )
        return (
            ngram_count
            - self.discount(len(ngram), ngram_count)
            + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())


def expected_quality_metrics(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeated = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.mark.parametrize("order", [2, 4])
def test_array_and_join_scoring_match_reference_probabilities(docs_of, order):
    corpus = [
        (seed, generate_text(seed, seed, lang or "cc"), lang)
        for lang in ("aa", "bb", None)
        for seed in range(25)
    ]
    eval_rows = [
        *corpus[::7],
        (100, "never seen \U0001f600", "aa"),
        (101, None, "bb"),
        (102, "kaki", "zz"),
    ]
    reference_models = {
        lang: ReferenceKneserNey([row[1] for row in corpus if row[2] == lang], order)
        for lang in ("aa", "bb", "zz", None)
    }
    expected = [
        (
            i,
            sum(
                log(reference_models[lang].probability(g))
                for g in extract_ngrams(text, order)
            ),
        )
        for i, text, lang in eval_rows
    ]
    context = tuple(b" ka")[1 - order :]
    assert sum(
        reference_models["aa"].probability((*context, symbol))
        for symbol in range(BOUNDARY_SYMBOL, 256)
    ) == pytest.approx(1)

    model = fit_kneser_ney(docs_of(corpus), order)
    assert 0 < len(build_weight_lookup(model, 60).hashes) <= 60
    for max_entries in (10**6, 60):
        scored_df = with_log_probability(
            docs_of(eval_rows), model, struct("doc_id"), max_entries
        )
        assert_rows(scored_df.select("doc_id", "log_probability"), expected)


def test_rejects_low_and_high_perplexity_per_language(docs_of, at_both_sizes):
    clean_rows = [
        (seed, generate_text(seed, 250, lang), lang)
        for lang in ("aa", "bb")
        for seed in range(60)
    ]
    # Synthetic texts, deliberately corrupted for this test.
    gibberish = " ".join(
        "".join(random.Random(seed).choices("qwxzjv", k=5)) for seed in range(250)
    )
    syllable_text = " ".join(
        random.Random(1).choices("ka ki ko ta ti to na ni no".split(), k=250)
    )
    bad_rows = [
        (100, gibberish),
        (101, generate_text(1, 250, "bb")),
        (102, syllable_text),
        (103, "kaki toma"),
        (104, generate_text(1, 9) * 9),
    ]
    quality_df = evaluate_quality(
        docs_of(clean_rows + bad_rows), fit_kneser_ney(docs_of(clean_rows))
    )
    reasons = dict(
        collect_sorted_rows(quality_df.filter("not kept").select("doc_id", "reason"))
    )
    expected = [
        "high_perplexity",
        "high_perplexity",
        "low_perplexity",
        "too_short",
        "repetitive",
    ]
    assert [reasons.pop(doc_id) for doc_id, _ in bad_rows] == expected and len(
        reasons
    ) <= 2


def test_edge_case_rows_match_reference_metrics(odd, odd_docs):
    actual = collect_sorted_rows(evaluate_quality(odd_docs, fit_kneser_ney(odd_docs)))
    assert Counter(row[:7] for row in actual) == Counter(
        expected_quality_metrics(*row) for row in odd
    )
    assert all(row[7] is not None and not (row[6] and row[7]) for row in actual)


def test_identical_documents_all_pass_quality_filter(docs_of):
    docs = docs_of((doc_id, generate_text(1, 50)) for doc_id in range(5))
    assert evaluate_quality(docs, fit_kneser_ney(docs)).filter("kept").count() == 5


def test_document_quality_query_matches_reference_and_labels(spark, data_dir):
    actual = collect_sorted_rows(queries.document_quality(spark, data_dir))
    tables = ParquetFolder(spark, data_dir)
    assert [row[:7] for row in actual] == [
        expected_quality_metrics(*row)
        for row in collect_sorted_rows(tables.read("documents"))
    ]
    labels = dict(
        collect_sorted_rows(tables.read("labels").select("doc_id", "quality"))
    )
    confusion = Counter((labels.get(row[0]), row[7]) for row in actual if not row[6])
    assert (
        confusion[1, False] <= 0.03 * confusion[1, True]
        and confusion[0, False] >= 2 * confusion[0, True]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert evaluate_quality(no_docs, fit_kneser_ney(no_docs)).isEmpty()
