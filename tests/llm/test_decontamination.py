"""Tests for detecting verbatim and reparameterised benchmark items. All questions are synthetic."""

import pytest

from crosstally.llm import decontamination, queries
from crosstally.llm.decontamination import (
    detect_contamination,
    drop_contaminated,
    find_leaks,
)
from crosstally.sources.parquet import ParquetFolder
from tests.llm.corpus import generate_text
from tests.support import assert_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"
TEMPLATE = (
    "{0} walks {2} {4} to the market and buys {3} apples for {1} on the way. "
    "If {5} then walks back home with {6} and the apples, how many {4} has {7} walked in all?"
)
QUESTION = TEMPLATE.format("Tom", "Ann", "3.5", "12", "miles", "Tom", "Ann", "Tom")
VARIANT = TEMPLATE.format("Éva", "Raj", "1,200", "seven", "km", "Éva", "Raj", "Éva")
BENCHMARK = [
    (1, QUESTION),
    (2, "what is the boiling point of tin"),
    (3, "yes it is"),
    (4, "1 2 3 4 5 6 7 8 9 10 11"),
]


def within(text: str) -> str:
    return f"{generate_text(1, 40)}\n{text} {generate_text(2, 40)}"


@pytest.mark.parametrize("broadcast", [True, False])
def test_detects_leaks_and_ignores_near_misses(
    docs_of, frame, request, monkeypatch, broadcast
):
    if not broadcast:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    other_variant = TEMPLATE.format("Bo", "Cy", "9", "2", "yards", "Bo", "Cy", "Bo")
    inconsistent_variant = TEMPLATE.format(
        "Éva", "Raj", "4", "5", "km", "Bo", "Cy", "Dee"
    )
    cases = {
        within(QUESTION): (1, False),
        within(QUESTION.upper().replace(" ", " | ")): (1, False),
        within(QUESTION.title()): (1, False),
        within(QUESTION.replace("on the way", "on the long way")): (1, False),
        QUESTION[:90]: (1, False),
        within(VARIANT): (1, True),
        f"{VARIANT} {other_variant}": (1, True),
        within("What is the boiling point of tin?"): (2, False),
        within("1 2 3 4 5 6 7 8 9 10 11"): (4, False),
        within(inconsistent_variant): (None, False),
        within(QUESTION[:45]): (None, False),
        within("what is the boiling point of water"): (None, False),
        within("yes it is"): (None, False),
        within("21 22 23 24 25 26 27 28 29 30 31"): (None, False),
    }
    result = detect_contamination(
        docs_of(enumerate(cases)), frame(BENCHMARK, ITEMS_SCHEMA)
    )
    expected = [
        (doc_id, item_id is not None, item_id, reparameterised)
        for doc_id, (item_id, reparameterised) in enumerate(cases.values())
    ]
    assert_rows(
        result.select("doc_id", "contaminated", "item_id", "reparameterised"), expected
    )


def test_leak_reports_slot_substitutions(docs_of, frame):
    (leak,) = find_leaks(
        docs_of([(1, within(VARIANT))]), frame(BENCHMARK, ITEMS_SCHEMA)
    ).collect()
    assert (leak.start, leak.coverage, leak.consistency) == (40, 1, 1)
    assert list(map(tuple, leak.slots)) == [
        ("<name>", "ann", "raj"),
        ("<name>", "if", "if"),
        ("<name>", "tom", "éva"),
        ("<number>", "12", "seven"),
        ("<number>", "3.5", "1,200"),
        ("<unit>", "miles", "km"),
    ]


def test_matches_slot_values_with_different_word_counts(docs_of, frame):
    multiword_variant = TEMPLATE.format(
        "Mary Jo",
        "Li Na Wu",
        "3 1/2",
        "twenty-five",
        "km",
        "Mary Jo",
        "Li Na Wu",
        "Mary Jo",
    )
    inconsistent_variant = TEMPLATE.format(
        "Mary Jo", "Li Na Wu", "4", "4", "km", "Bo Dee", "Cy Fay", "Gus Hay"
    )
    docs = docs_of(
        enumerate(
            map(
                within,
                [
                    multiword_variant,
                    inconsistent_variant,
                    QUESTION,
                    f"Hard Question: {VARIANT}",
                ],
            )
        )
    )
    leaks = {
        leak.row.doc_id: leak
        for leak in find_leaks(docs, frame([(1, QUESTION)], ITEMS_SCHEMA)).collect()
    }
    assert set(leaks) == {0, 2, 3} and all(
        leak.coverage == leak.consistency == 1 for leak in leaks.values()
    )
    assert {("tom", "mary jo"), ("3.5", "3 1 2"), ("12", "twenty five")} <= {
        slot[1:] for slot in leaks[0].slots
    }

    contaminated_docs = detect_contamination(
        docs, frame([(1, multiword_variant)], ITEMS_SCHEMA)
    ).filter("doc_id != 1 AND contaminated")
    assert_rows(
        contaminated_docs.select("doc_id", "reparameterised"),
        [(0, False), (2, True), (3, True)],
    )


def test_single_number_does_not_match_long_number_list(docs_of, frame):
    item = f"which of the numbers {' '.join(map(str, range(12)))} is the largest"
    docs = docs_of([(1, within("which of the numbers 7 is the largest"))])
    assert find_leaks(docs, frame([(1, item)], ITEMS_SCHEMA)).isEmpty()


def test_handles_edge_case_rows_in_documents_and_benchmark(odd, odd_docs, frame):
    shared_excerpt = " ".join(generate_text(1, 120).split()[30:60])
    long_text_suffix = " ".join(odd[12][1].split()[-20:])
    benchmark = frame(
        [
            (9, shared_excerpt),
            (8, shared_excerpt),
            (8, shared_excerpt),
            (None, long_text_suffix),
            (1, None),
            (2, ""),
        ],
        ITEMS_SCHEMA,
    )
    expected_leaks = {0: (2, 8), 1: (2, 8), 5: (2, 8), 11: (2, 8), 12: (1, None)}
    expected = [
        (row[0], index in expected_leaks, *expected_leaks.get(index, (0, None)))
        for index, row in enumerate(odd)
    ]
    assert_rows(
        detect_contamination(odd_docs, benchmark).select(
            "doc_id", "contaminated", "n_items", "item_id"
        ),
        expected,
    )
    clean_docs = drop_contaminated(odd_docs, benchmark)
    assert clean_docs.columns == odd_docs.columns
    assert_rows(
        clean_docs.select("doc_id", "text"),
        [row[:2] for index, row in enumerate(odd) if index not in expected_leaks],
    )


def test_handles_empty_tables(docs_of, no_docs, frame):
    assert detect_contamination(no_docs, frame(BENCHMARK, ITEMS_SCHEMA)).isEmpty()
    assert (
        drop_contaminated(docs_of([(1, QUESTION)]), frame([], ITEMS_SCHEMA)).count()
        == 1
    )


def test_flags_only_documents_containing_a_benchmark_item(spark, data_dir):
    tables = ParquetFolder(spark, data_dir)
    items = [text.lower() for _, text in collect_sorted_rows(tables.read("benchmark"))]
    expected = [
        (row[0], any(item in row[1].lower() for item in items))
        for row in collect_sorted_rows(tables.read("documents"))
    ]
    assert_rows(
        queries.benchmark_contamination(spark, data_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
