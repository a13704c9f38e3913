"""Test repeated-passage removal against a brute-force lookup of all word windows in earlier documents."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from crosstally.llm import queries
from crosstally.llm.relative_parse import ReferenceIndex
from crosstally.llm.substrings import remove_repeated_passages
from tests.llm.corpus import generate_text, split_words
from tests.support import assert_rows, collect_sorted_rows


def hash_windows(words, width):
    return [
        hash(tuple(words[start : start + width]))
        for start in range(len(words) - width + 1)
    ]


def brute_force_window_matches(rows, width=50) -> list[tuple]:
    min_doc_ids, expected = {}, []
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(
            dict.fromkeys(hash_windows(split_words(text), width), doc_id)
        )
    for doc_id, text, *_ in rows:
        words = split_words(text)
        starts = [
            i
            for i, key in enumerate(hash_windows(words, width))
            if doc_id is not None and min_doc_ids[key] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        expected.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return expected


@given(
    st.lists(st.lists(st.sampled_from("ab"), max_size=25), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_factors_cover_exactly_the_repeated_windows(blocks, width):
    words = blocks.pop()
    reference = ReferenceIndex(width)
    for block in blocks:
        reference.add(block)
    seen_hashes = {key for block in blocks for key in hash_windows(block, width)}
    expected = {
        i + offset
        for i, key in enumerate(hash_windows(words, width))
        if key in seen_hashes
        for offset in range(width)
    }
    assert {
        position
        for start, end in reference.factors(words)
        for position in range(start, end)
    } == expected


def test_finds_repeat_across_factor_boundary():
    reference = ReferenceIndex(4)
    reference.add(list("abcde"))
    reference.add(list("defg"))
    assert list(reference.factors(list("abcdefgh"))) == [(0, 5), (3, 7)]


@pytest.mark.parametrize("blocks_per_anchor", [12, 10_000])
def test_finds_all_repeats_with_skewed_anchors(docs_of, as_if_large, blocks_per_anchor):
    rng = random.Random(1)
    rows = [
        (rng.randrange(90), " ".join(rng.choices("aaaabc", k=rng.randrange(70))))
        for _ in range(120)
    ]
    cleaned_df = remove_repeated_passages(
        docs_of(rows), window=12, blocks_per_anchor=blocks_per_anchor
    )
    assert_rows(cleaned_df.drop("spans"), brute_force_window_matches(rows, 12))


def test_removes_only_repeats_of_at_least_fifty_words(docs_of):
    words = generate_text(1, 200).split()
    rows = [
        (1, " ".join(words)),
        (2, "\n".join(["X", *words[10:60], "Y", *words[100:149], "Z", *words[140:]])),
    ]
    spans = [{"start": 1, "end": 51}, {"start": 102, "end": 162}]
    assert_rows(
        remove_repeated_passages(docs_of(rows)).select("doc_id", "spans"),
        [(1, []), (2, spans)],
    )


def test_edge_case_rows_match_brute_force(odd, odd_docs):
    assert_rows(
        remove_repeated_passages(odd_docs).drop("spans"),
        brute_force_window_matches(odd),
    )


def test_repeated_passages_query_matches_brute_force(spark, data_dir):
    expected = brute_force_window_matches(
        collect_sorted_rows(queries.read_documents(spark, data_dir))
    )
    digests = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert_rows(queries.repeated_passages(spark, data_dir).drop("n_spans"), digests)


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).isEmpty()
