"""Tests that both similarity joins return the same matches as a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lpad

from crosstally.operators import word_overlap
from crosstally.operators.linking import build_masked_key_hashes, find_fuzzy_key_matches
from tests import brute_force
from tests.support import assert_rows


def test_matches_keys_at_edit_distance_one(frame, at_both_sizes):
    rng = random.Random(11)

    def apply_random_edit(key):
        pos = rng.randrange(len(key) + 1)
        return key[:pos] + rng.choice(["", "a", "🔧"]) + key[pos + rng.randrange(2) :]

    lengths = [1, 2, 3, 4, 4, 5, 31, 32, 33, 63, 64, 65, 100, 128, 129]
    known_keys = ["".join(rng.choices("ab🔧", k=length)) for length in lengths * 2]
    input_keys = [apply_random_edit(key) for key in known_keys * 6] + [
        apply_random_edit(apply_random_edit(key)) for key in known_keys
    ]
    expected = []
    for key, count in Counter(input_keys).items():
        candidates = {
            known_key for known_key in known_keys if abs(len(key) - len(known_key)) < 2
        }
        matches = [
            known_key
            for known_key in candidates
            if brute_force.levenshtein(key, known_key) == 1
        ]
        expected += [
            (key, known_key, count, len(matches))
            for known_key in matches
            if key and key not in known_keys
        ]
    input_df, known_df = (
        frame([(key,) for key in [*keys, None, ""]], "key string")
        for keys in (input_keys, known_keys)
    )
    assert len(expected) > 80
    assert_rows(find_fuzzy_key_matches(input_df, known_df), expected)


def test_long_serial_numbers_hash_into_small_buckets(spark, frame):
    known_df = spark.range(10_000).select(
        col("id").alias("key_id"), lpad("id", 128, "0").alias("key")
    )
    assert (
        build_masked_key_hashes(known_df, F.length("key"))
        .groupBy("mask")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 10
    )

    serial = "1234".zfill(128)
    typos = [
        serial[:pos] + replacement + serial[pos + 1 :]
        for pos in (0, 63, 64)
        for replacement in ("x", "0x")
    ]
    expected = [(typo, serial, 1, 1) for typo in typos]
    expected += [
        (serial[:-1] + "x", serial[:-1] + digit, 1, 10) for digit in "0123456789"
    ]
    assert_rows(
        find_fuzzy_key_matches(
            frame({row[:1] for row in expected}, "key string"), known_df
        ),
        expected,
    )


@pytest.mark.parametrize(
    "threshold, selectivity",
    [(Fraction(4, 5), 32), (Fraction(4, 5), 2), (Fraction(1, 2), 2), (Fraction(1), 4)],
)
def test_matches_texts_by_jaccard_similarity(
    frame, monkeypatch, threshold, selectivity
):
    # A low selectivity forces this small dataset to use the wide signatures of a very large table.
    monkeypatch.setattr(word_overlap, "WORD_SELECTIVITY", selectivity)
    rng = random.Random(13)
    vocabulary = [f"w{i}" for i in range(150)]
    base_word_lists = [
        rng.sample(vocabulary, size) for size in [*range(1, 31), 44, 50, 60, 120]
    ]

    def generate_variants(num_copies):
        texts = [None, "", "¿?", "Año 2", "2 ANO año"]
        for words in base_word_lists * num_copies:
            edit_limit = len(words) // 5 + 2
            sampled_words = rng.sample(
                words, max(1, len(words) - rng.randrange(edit_limit))
            )
            texts.append(
                " ".join(
                    sampled_words
                    + rng.sample(
                        vocabulary, rng.choice([0, 0, rng.randrange(edit_limit)])
                    )
                )
            )
        return list(enumerate(texts))

    rows_a = generate_variants(4)
    rows_b = generate_variants(5)
    word_sets_a, word_sets_b = (
        [(row_id, brute_force.words(text)) for row_id, text in rows]
        for rows in (rows_a, rows_b)
    )
    similarities = [
        (i, j, Fraction(len(x & y), len(x | y)))
        for i, x in word_sets_a
        for j, y in word_sets_b
        if x & y
    ]
    expected = [
        (i, j, float(similarity))
        for i, j, similarity in similarities
        if similarity >= threshold
    ]
    assert len(expected) > 20
    input_dfs = [frame(rows, "id int, text string") for rows in (rows_a, rows_b)]
    assert_rows(word_overlap.find_similar_texts(*input_dfs, threshold), expected)
