"""Trimming, accents, names and the parsing of typed text."""

import sys
import unicodedata
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from crosstally.functions.names import camel_name, identifier_verdict
from crosstally.functions.parsing import (
    parse_list,
    parse_measure,
    parse_number,
    parse_time,
)
from crosstally.functions.text import WHITE_SPACE, split_items, strip_accents, trimmed
from crosstally.plans.names import result_table_name, work_table_name
from tests import brute_force
from tests.support import assert_rows, refused


@pytest.fixture
def check(frame):
    """Expects a column function to map each key to its value."""

    def run(function, cases):
        texts = frame([(text,) for text in cases], "text string")
        assert_rows(texts.select("text", function(col("text"))), cases.items())

    return run


def test_white_space_is_that_of_unicode(check):
    separators = {
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)).startswith("Z")
    }
    assert set(WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")
    zero_width = chr(0x200B)
    check(
        trimmed,
        {
            f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b",
            "à": "à",
            zero_width: zero_width,
            "": "",
            None: None,
        },
    )


def test_accents_are_dropped_after_canonical_decomposition(check):
    texts = ["Año ÜÇ", "a" + chr(0x301), "Øß½ª", "한 が", "🔧", ""]
    check(
        strip_accents,
        {None: None, **{text: brute_force.without_accents(text) for text in texts}},
    )


def test_table_names_are_the_same_for_one_name_and_for_a_column(check):
    names = {
        "PDFFinal año": "pdffinalAno",
        "3D obraNueva": "_3DObraNueva",
        "1ª Cruce 2b": "_1Cruce2b",
        "  HTTPServer__a1B ": "httpserverA1B",
        "Plan frente a obra": "planFrenteAObra",
    }
    check(camel_name, {**names, "¿?": None, None: None})
    for friendly, camel in names.items():
        assert (result_table_name(friendly), work_table_name(friendly)) == (
            f"c_results_{camel}",
            f"w_table_{camel}",
        )
    with refused("bad_name"):
        result_table_name("¿?")


def test_identifier_verdicts(check):
    check(
        identifier_verdict,
        {
            " _a1\n": "valid",
            "\xa0": "blank",
            "007": "numeric",
            "1a": "invalid",
            "año": "invalid",
        },
    )


def test_numbers(check):
    unreadable = dict.fromkeys(
        ["1,5", ".5", "5.", "1e999", "NaN", "Infinity", "1d", "0x1", "1\n", "", None]
    )
    check(parse_number, {"+1.5e2": 150.0, "-007": -7.0, **unreadable})


def test_times(check):
    unreadable = ["2025-02-30", "2025-01-01 24:00:00", "0000-01-01", "13/13/2025"]
    unreadable += ["2025-1-1", "2025-01-01 10:00", "2025"]
    readable = {
        "29/02/2024": datetime(2024, 2, 29),
        "2025-03-30T02:30:00": datetime(2025, 3, 30, 2, 30),
    }
    check(parse_time, {**readable, **dict.fromkeys(unreadable)})


@pytest.mark.parametrize("mark", [".", ","])
def test_measures(check, mark):
    cases = {
        "1,645.10 KG": (1645.1, "kg"),
        "-1,234,567": (-1234567.0, ""),
        "+3m2": (3.0, "m2"),
        "1e5": (1.0, "e5"),
        **dict.fromkeys(
            ["1,23", "1234,567", "1,2345", "1.2.3", "1 2", "5.", "aprox 5"], (None, "")
        ),
    }
    written = str.maketrans(".,", ",.") if mark == "," else {}
    expected = {
        text.translate(written): {"amount": amount, "unit": unit}
        for text, (amount, unit) in cases.items()
    }
    check(lambda text: parse_measure(text, mark), expected)


def test_only_strict_json_is_read_as_json(check):
    # The broken documents are made up for the test.
    broken = [
        '["a",]',
        "[NaN]",
        "[01]",
        "['a']",
        '["a"]]',
        '["a"],1]',
        '["a\tb"]',
        '["\\q"]',
        '[/**/"a"]',
    ]
    broken += ['{"columns": 1}']
    as_commas = {text: [piece.strip() for piece in text.split(",")] for text in broken}
    sound = {
        '["a, b", "\\u00f1", 12, null, false, " "]': [
            "a, b",
            "ñ",
            "12",
            "null",
            "false",
        ],
        '{"columns": []}': [],
    }
    check(parse_list, {**sound, **as_commas, None: None})


@pytest.mark.parametrize("separator", ["|", ".", "\\", "\\E", "]-["])
def test_separators_are_literal(check, separator):
    check(
        lambda text: split_items(text, separator),
        {f"a {separator}{separator} b": ["a", "b"]},
    )
