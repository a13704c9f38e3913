"""Test detected secret spans against Python regular expressions. All credentials in this file are fake."""

import hashlib
import random
import re

from crosstally.llm import queries
from crosstally.llm.secret_scan import OwnershipConfig, redact_secrets, scan_secrets
from tests.support import assert_rows, collect_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
HEX_SECRET = hashlib.md5(b"made up").hexdigest()
TEXT_FRAGMENTS = [
    "Token",
    "api_KEY",
    "secret",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "\U0001f600é",
    "AKIA",
    "MADEUP",
    "0a",
    HEX_SECRET,
]


def expected_base_row(doc_id, text, *_) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    ).encode()
    return (
        doc_id,
        *(sum(span[2] == kind for span in spans) for kind in BASE_RULES),
        hashlib.sha256(serialized).hexdigest(),
    )


def assert_base_spans(spark, data_dir):
    actual_df = queries.document_secrets(spark, data_dir)
    expected = [
        expected_base_row(*row)
        for row in collect_sorted_rows(queries.read_documents(spark, data_dir))
    ]
    assert_rows(
        actual_df.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256"),
        expected,
    )
    return expected


def test_document_secrets_query_matches_reference(spark, data_dir):
    assert_base_spans(spark, data_dir)


def test_fuzzed_and_edge_case_texts_match_reference(spark, docs_of, odd_docs, tmp_path):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, *range(300)]), "".join(rng.choices(TEXT_FRAGMENTS, k=40)))
        for _ in range(600)
    ]
    rows += [*rows[:20], (1000, f"é token={HEX_SECRET} " * 20_000)]
    docs_of(rows).unionByName(odd_docs, allowMissingColumns=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = assert_base_spans(spark, str(tmp_path))
    assert all(any(row[column_index] for row in expected) for column_index in (1, 2, 3))


def test_ownership_determines_verdict_and_additional_spans(docs_of, at_both_sizes):
    multi_owner_token = "Zq3MadeUp7Kx9Lm2Np4Rs6Tv8"
    single_owner_token = "Yw5MadeUp1Jh3Gf5Dc7Bn9Mk2"
    rows = [
        *(
            (doc_id, f"{multi_owner_token} token=c0pied4ll", "aa", f"owner{doc_id % 6}")
            for doc_id in range(12)
        ),
        *(
            (doc_id, f"{single_owner_token} token=own3dByOne", "aa", "owner0")
            for doc_id in range(20, 60)
        ),
        *(
            (doc_id, "see db://me:tw0owners@host", "aa", source)
            for doc_id, source in ((70, "owner1"), (71, None))
        ),
        (80, "password = changeme1 db://me:your_password@host", "aa", "owner1"),
        (90, "eyJmadeup11.madeup222.madeup333", "aa", None),
        (
            91,
            f"-----BEGIN MADE UP PRIVATE KEY-----\n{'bm90/YQ/a2V5/' * 4}\n-----END",
            "aa",
            None,
        ),
    ]
    findings = {
        doc_id: [
            tuple(
                secret[field]
                for field in ("kind", "verdict", "n_owners", "n_repositories")
            )
            for secret in secrets
        ]
        for doc_id, secrets in collect_sorted_rows(scan_secrets(docs_of(rows)))
    }
    assert findings[0] == [("assign", "example", 6, 12)]
    assert findings[20] == [("opaque", "live", 1, 40), ("assign", "live", 1, 40)]
    assert findings[70] == [("url", "shared", 2, 2)]
    assert findings[80] == [("assign", "placeholder", 1, 1)]
    assert findings[90] + findings[91] == [
        ("web_token", "live", 1, 1),
        ("private_key", "live", 1, 1),
    ]


def test_counts_distinct_repositories(docs_of):
    docs = docs_of(
        (doc_id, HEX_SECRET, f"repository{doc_id % 2}", "owner") for doc_id in range(9)
    )
    assert (
        scan_secrets(docs, OwnershipConfig(repository="lang"))
        .first()
        .secrets[0]
        .n_repositories
        == 2
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(docs_of):
    cases = {
        f'\ufeff\U0001f600 token="{HEX_SECRET}.x"\ufeff é {HEX_SECRET}': '\ufeff\U0001f600 token="[REDACTED]"\ufeff é [REDACTED]',
        f"{HEX_SECRET} token: short": "[REDACTED] token: short",
        "password=changeme1": "password=[REDACTED]",
    }
    docs = docs_of([(None, text) for text in cases] * 2)
    assert_rows(
        redact_secrets(docs).select("text"), [(text,) for text in cases.values()] * 2
    )
    assert (
        redact_secrets(docs, keep_examples=True)
        .filter("text = 'password=changeme1'")
        .count()
        == 2
    )


def test_rows_without_secrets_are_unchanged(odd_docs, no_docs):
    assert collect_sorted_rows(redact_secrets(odd_docs)) == collect_sorted_rows(
        odd_docs
    )
    assert redact_secrets(no_docs).isEmpty() and scan_secrets(no_docs).isEmpty()
