"""Test token counts against the tokenizer and sequence packing against a simple best-fit reference."""

import json
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crosstally.llm import queries
from crosstally.llm.encoding import Encoder, read_tokenizer, tokenizer_file
from crosstally.llm.packing import (
    OpenBins,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from crosstally.llm.token_counts import context_limits, length_histogram
from tests.llm.corpus import generate_text
from tests.support import assert_rows, collect_sorted_rows

COUNTING, PACKING = map(
    tokenizer_file, (queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER)
)
TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u2003\u3000\u0301aZΣ7.,!$'é漢",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


def encode_texts(path: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("path", [COUNTING, PACKING], ids=["bytes", "words"])
def test_per_word_encoding_matches_full_text_encoding(path):
    encoder = Encoder(read_tokenizer(path))
    tokenizer = Tokenizer.from_file(path)

    @example(["\n\n", "0", "a  ", "b"])
    @settings(deadline=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
            | st.text(),
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


def test_prepend_normalizer_falls_back_to_full_text_encoding():
    tokenizer_json = json.dumps(
        json.loads(read_tokenizer(COUNTING))
        | {"normalizer": {"type": "Prepend", "prepend": "#"}}
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("one two three", add_special_tokens=False)
        .ids
    )
    assert (
        Encoder(tokenizer_json).encode(pa.array(["one two three"]))[0].tolist()
        == expected
    )


def test_length_histogram_counts_all_edge_case_rows(odd, odd_docs):
    length_counts = Counter(map(len, encode_texts(COUNTING, [row[1] for row in odd])))
    assert_rows(length_histogram(odd_docs, COUNTING), length_counts.items())


def test_computes_statistics_for_every_context_limit(frame, at_both_sizes):
    lengths = sorted([0, 0, 3, 3, 3, 4, 9, 9, 40, 41, 150])
    expected = []
    for limit in range(151):
        retained_tokens = sum(min(length, limit) for length in lengths)
        n_truncated = sum(length > limit for length in lengths)
        percentiles = [
            p for p in range(1, 101) if lengths[ceil(p * 11 / 100) - 1] == limit
        ]
        expected.append(
            (
                limit,
                lengths.count(limit),
                n_truncated,
                retained_tokens,
                262 - retained_tokens,
                1 - n_truncated / 11,
                percentiles,
                11,
                262,
            )
        )
    assert_rows(
        context_limits(
            frame([(length, 1) for length in lengths], "length bigint, n_docs bigint")
        ),
        expected,
    )


@given(
    st.integers(1, 70).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_open_bins_selects_best_fit_bin(case):
    capacity, lengths = case
    bins = OpenBins(capacity)
    bin_loads = defaultdict(int)
    for length in lengths:
        best_fit_load = max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        bin_id, offset = bins.place(length)
        assert offset == bin_loads[bin_id] == best_fit_load
        bin_loads[bin_id] += length


def check_packing_plan(plan, rows) -> int:
    """Assert that every piece is packed without gaps, and return the number of sequences above the lower bound."""
    expected = []
    for (doc_id, *_), ids in zip(rows, encode_texts(PACKING, [row[1] for row in rows])):
        ids = np.array([*ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    actual = collect_sorted_rows(plan)
    sequence_lengths = defaultdict(int)
    assert Counter(row[:5] for row in actual) == Counter(expected)
    for *_, length, _, sequence_id, offset in sorted(actual, key=lambda row: row[5:]):
        assert offset == sequence_lengths[sequence_id] and offset + length <= 4096
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths) - ceil(sum(sequence_lengths.values()) / 4096)


def test_edge_case_rows_are_packed_without_token_loss(odd, odd_docs):
    assert check_packing_plan(queries.build_packing_plan(odd_docs), odd) <= 1


def test_packed_documents_query_produces_near_optimal_packing(spark, data_dir):
    plan = queries.packed_documents(spark, data_dir)
    assert plan.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert [dtype for _, dtype in plan.dtypes] == ["bigint", "int", *["bigint"] * 5]
    assert (
        check_packing_plan(
            plan, collect_sorted_rows(queries.read_documents(spark, data_dir))
        )
        <= 1
    )


def test_sharded_packing_round_trips_documents(docs_of):
    texts = [generate_text(seed, seed % 17) for seed in range(300)]
    pieces = tokenize_and_split(
        docs_of(enumerate(texts)), PACKING, end_id=1, capacity=64
    )
    sequences = assemble_sequences(pack_pieces(pieces, shards=3, capacity=64)).collect()
    tokens_by_doc = {
        doc_id: sequence.ids[start:end]
        for sequence in sequences
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], None]
        )
    }
    assert tokens_by_doc == {
        doc_id: [*ids, 1] for doc_id, ids in enumerate(encode_texts(PACKING, texts))
    }
    assert len(sequences) <= 1.05 * sum(map(len, tokens_by_doc.values())) / 64 + 3


def test_empty_input_returns_no_context_limits_or_pieces(no_docs):
    assert context_limits(length_histogram(no_docs, COUNTING)).isEmpty()
    assert queries.build_packing_plan(no_docs).isEmpty()
