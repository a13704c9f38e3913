"""Small test corpora built from synthetic words."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crosstally.sources.small import small_frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni no ma".split(),
    "bb": "sch ung ein ber ge keit ä ü zu pf".split(),
    "cc": "да не ко ст ов ра жи ль".split(),
}
# Names that the operators use for their own output or intermediate columns.
CLASHING_COLUMNS = """
    row _row _cuts _text_hash _cell node root key place count rank fingerprint text_hash language score spans found
    start end length offset piece ids sequence_id n_words words owner keeper a.b
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from rows of id, text and optional language and source."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return small_frame(spark, full_rows, DOCUMENTS_SCHEMA).repartition(partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("in the way") for name in CLASHING_COLUMNS})


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, duplicate rows and ids, and unusual characters."""
    shared_text = generate_text(1, 120)
    return [
        (1, shared_text, "aa", "web"),
        (1, shared_text, "aa", "web"),
        (2, None, None, None),
        (3, "", "aa", "web"),
        (4, " \t\r\n\x0b\x0c ", "bb", None),
        (None, shared_text, "aa", "web"),
        (None, generate_text(2, 70, "bb"), "bb", "web"),
        (None, None, None, None),
        (5, generate_text(3, 60), None, "books"),
        (5, generate_text(4, 60, "cc"), "cc", "books"),
        (-6, "12 + 7 = 19 ...", "aa", "web"),
        (
            2**62 + 1,
            f"\ufeff\U0001f600 a\u00a0b \u2028 İß\x00 e\u0301 漢字\n\n{shared_text}\r\n",
            "aa",
            "web",
        ),
        (7, generate_text(5, 400_000), "aa", "books"),
        (8, "ka " * 300, "aa", "web"),
        (9, "z" * 20_000, "aa", "web"),
    ]
