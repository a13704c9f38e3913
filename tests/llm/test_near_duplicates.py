"""Test near-duplicate clustering against a brute-force pairwise comparison in plain Python."""

from collections import Counter
from itertools import combinations
from math import log
from random import Random

import numpy as np
import pytest

from crosstally.llm import near_duplicates, queries, weighted_minhash
from crosstally.llm.arrays import splitmix64_mix
from crosstally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    fit_idf_weights,
    cluster_near_duplicates,
)
from crosstally.llm.weighted_minhash import ConsistentSampler, cluster_similar_sets
from tests.llm.corpus import replace_random_words, generate_text, split_words
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows, settings


def count_shingles(text) -> Counter:
    words = split_words(text.lower())
    return Counter(
        hash(tuple(words[start : start + 5])) for start in range(max(len(words) - 4, 1))
    )


def brute_force_clusters(rows) -> list[tuple]:
    counts = {text: count_shingles(text) for _, text, *_ in rows}
    doc_freq = Counter(shingle for shingles in counts.values() for shingle in shingles)
    idf = {
        key: 1 + log((1 + len(counts)) / (1 + max(n, len(counts) / 100, 10)))
        for key, n in doc_freq.items()
    }
    weights = {
        text: {key: (1 + log(n)) * idf[key] for key, n in tf.items()}
        for text, tf in counts.items()
    }
    totals = {text: sum(tf_idf.values()) for text, tf_idf in weights.items()}
    clusters = {text: {text} for text in counts}
    for a, b in combinations(counts, 2):
        if min(totals[a], totals[b]) >= 0.79 * max(totals[a], totals[b]):
            intersection = sum(
                min(weights[a][key], weights[b][key])
                for key in weights[a].keys() & weights[b].keys()
            )
            if intersection / (totals[a] + totals[b] - intersection) >= 0.8 - 1e-12:
                clusters.update(
                    dict.fromkeys(merged := clusters[a] | clusters[b], merged)
                )
    members = {
        text: [doc_id for doc_id, other, *_ in rows if other in clusters[text]]
        for text in counts
    }
    return [
        (doc_id, min(members[text]), len(members[text]), doc_id != min(members[text]))
        for doc_id, text, *_ in rows
    ]


@pytest.mark.parametrize("size", [3, 700])
def test_signature_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    shingles, (a, b) = splitmix64_mix(np.arange(size)), rng.gamma(2, 3, (2, size))
    sampler = ConsistentSampler(4000)
    match_rate = (
        sampler.signature(shingles, a)
        == sampler.signature(shingles[::-1].copy(), b[::-1])
    ).mean()
    assert match_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03
    )


@pytest.mark.parametrize("size", [1, 40, 3000])
def test_shingle_pruning_does_not_change_signature(monkeypatch, size):
    weighted_set = (
        splitmix64_mix(np.arange(size)),
        np.random.default_rng(0).gamma(2, 3, size),
    )
    sampler = ConsistentSampler(100)
    signature = sampler.signature(*weighted_set).tolist()
    for usual_cost in (0.01, 3, np.inf):
        monkeypatch.setattr(weighted_minhash, "_USUAL_COST", usual_cost)
        assert sampler.signature(*weighted_set).tolist() == signature


def test_threshold_is_inclusive_and_clustering_is_transitive():
    sets = [
        (np.arange(start, end), np.full(end - start, 0.1))
        for start, end in [(0, 9), (2, 11), (50, 59), (1, 10)]
    ]
    assert cluster_similar_sets(sets, 0.8).tolist() == [0, 0, 2, 0]
    assert cluster_similar_sets(sets, 0.81).tolist() == [0, 1, 2, 3]


def test_idf_uses_exact_document_frequency_for_common_shingles(docs_of):
    texts = [
        generate_text(seed, 20) + " all rights reserved by the owner" * (seed % 4 == 0)
        for seed in range(1500)
    ]
    idf_weights = fit_idf_weights(docs_of(enumerate(texts)), SimilarityConfig())
    doc_freq = Counter(shingle for text in texts for shingle in count_shingles(text))
    expected = [
        1 + log(1501 / (1 + n)) for n in [*(n for n in doc_freq.values() if n > 15), 15]
    ]
    assert len(expected) > 2 and sorted(idf_weights.idf) == pytest.approx(
        sorted(expected)
    )


@pytest.mark.parametrize("batch_rows", [50, 1400])
def test_small_batches_do_not_shuffle_rare_shingles(
    spark, docs_of, monkeypatch, batch_rows
):
    map_batches = near_duplicates.map_batches
    shuffled_row_counts = []

    def map_batches_spy(*args):
        df = map_batches(*args)
        shuffled_row_counts.append(df.count())
        return df

    monkeypatch.setattr(near_duplicates, "map_batches", map_batches_spy)
    texts = [
        f"{generate_text(seed, 20)} {seed}"
        + " all rights reserved by the owner" * (seed < 16)
        for seed in range(1500)
    ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        idf_weights = fit_idf_weights(
            docs_of(enumerate(texts), partitions=1), SimilarityConfig()
        )
    assert idf_weights.idf == pytest.approx(
        [1 + log(1501 / (1 + n)) for n in (16, 16, 15)]
    )
    assert shuffled_row_counts == [2]


@pytest.mark.parametrize("pool_shingles", [1, 4000, 10_000])
def test_finds_shingles_just_above_frequency_floor_regardless_of_distribution(
    spark, frame, monkeypatch, pool_shingles
):
    indices_by_word = {
        "even": range(0, 1500, 94),
        "first": range(17),
        "last": range(1482, 1500),
        "rare": range(0, 1500, 100),
    }
    texts = [
        f" {i} ".join(
            [
                generate_text(i, 20),
                *(
                    f"{word} " * 5
                    for word, indices in indices_by_word.items()
                    if i in indices
                ),
            ]
        )
        for i in range(1500)
    ]
    monkeypatch.setattr(near_duplicates, "_POOL_SHINGLES", pool_shingles)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        idf_weights = fit_idf_weights(
            frame(list(zip(texts)), "text string").coalesce(1), SimilarityConfig()
        )
    assert sorted(idf_weights.idf) == pytest.approx(
        [1 + log(1501 / (1 + n)) for n in (18, 17, 16, 15)]
    )


def test_splitting_buckets_into_blocks_preserves_clusters(docs_of, as_if_large):
    hot_text = generate_text(1, 300)
    base_text = generate_text(2, 200)
    shared_passage = generate_text(3, 150)
    edit_chain = [generate_text(4, 200)]
    for seed in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 3))
    outliers = [replace_random_words(base_text, seed, 5) for seed in range(20)]
    texts = [
        *(replace_random_words(hot_text, seed, 1) for seed in range(60)),
        *[hot_text] * 40,
        *(
            replace_random_words(base_text, seed, 1 + seed % 4)
            for seed in range(100, 130)
        ),
        *outliers,
        *(replace_random_words(outlier, 999, 1) for outlier in outliers[:10]),
        *edit_chain,
        *(f"{shared_passage} {generate_text(seed, 40)}" for seed in range(200, 230)),
        *(generate_text(seed, 80) for seed in range(300, 400)),
    ]
    rows = list(enumerate(texts))
    assert_rows(
        cluster_near_duplicates(docs_of(rows), SimilarityConfig(block_texts=3)),
        brute_force_clusters(rows),
    )


def abridged_copies() -> list[str]:
    """Return an original text and copies with different spans removed, so most copies are dissimilar to each other."""
    words = generate_text(1, 600).split()
    gaps = [Random(seed).sample(range(20), 3) for seed in range(150)]
    return [
        " ".join(word for i, word in enumerate(words) if i // 30 not in omitted)
        for omitted in [*gaps, []]
    ]


def filled_templates() -> list[str]:
    """Return templated texts just below the similarity threshold, plus near duplicates of three of them."""
    texts = [
        f"{generate_text(1, 300)} {generate_text(seed, 16)}" for seed in range(2, 152)
    ]
    return [*texts, *(f"{text} again" for text in texts[:3])]


@pytest.mark.parametrize("family", [abridged_copies, filled_templates])
def test_avoids_all_pairs_comparison_for_dissimilar_variants(
    docs_of, monkeypatch, family
):
    crossing_cells = near_duplicates._crossing_cells
    row_counts = []

    def crossing_cells_spy(members, config):
        cells = crossing_cells(members, config)
        row_counts.append((members.count(), cells.count()))
        return cells

    monkeypatch.setattr(near_duplicates, "_crossing_cells", crossing_cells_spy)
    monkeypatch.setattr(near_duplicates, "_FAN_OUT", 3)
    rows = list(enumerate(family()))
    assert_rows(
        cluster_near_duplicates(docs_of(rows), SimilarityConfig(block_texts=4)),
        brute_force_clusters(rows),
    )
    ((n_members, n_shuffled),) = row_counts
    assert n_members > len(rows) and n_shuffled <= 3 * n_members


def test_near_duplicates_query_matches_brute_force(spark, data_dir):
    expected = brute_force_clusters(
        collect_sorted_rows(queries.read_documents(spark, data_dir))
    )
    assert_rows(queries.near_duplicates(spark, data_dir), expected)


def test_clusters_edge_case_rows(odd_docs):
    text_cluster, blank_cluster = (1, 4), (2, 4)
    expected = [
        *[(1, *text_cluster, False)] * 2,
        *[(doc_id, *text_cluster, True) for doc_id in (None, 2**62 + 1)],
        (2, *blank_cluster, False),
        *[(doc_id, *blank_cluster, True) for doc_id in (None, 3, 4)],
        *[(doc_id, doc_id, 1, False) for doc_id in (None, 5, 5, -6, 7, 8, 9)],
    ]
    assert_rows(cluster_near_duplicates(odd_docs), expected)


def test_deduplication_keeps_one_unchanged_row_per_cluster(odd, odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text", "lang", "source"),
        [odd[i] for i in (0, 2, 6, 8, 9, 10, 12, 13, 14)],
    )


def test_deduplication_shuffles_each_join_side_once(docs_of, as_if_large):
    rows = [
        (2, "ka ki"),
        (1, "ka ki"),
        (1, "ka ki"),
        (None, "to"),
        (None, "to"),
        (3, None),
    ]
    deduplicated_df = drop_near_duplicates(docs_of(rows))
    assert get_physical_plan(deduplicated_df).count("Exchange hashpartitioning") == 2
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "ka ki"), (None, "to"), (3, None)],
    )


def test_empty_input_returns_no_clusters(no_docs):
    assert cluster_near_duplicates(no_docs).isEmpty()
