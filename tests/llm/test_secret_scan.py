"""Tests for secret scanning and redaction with SecretLedger. All passwords, tokens and keys here are fake."""

import hashlib
import re
from dataclasses import replace

import pytest

from tests.llm.support import to_multiset, corpus, make_edge_case_rows
from weirhouse.llm import queries
from weirhouse.llm.corpus import read_table
from weirhouse.llm.secret_scan import BASE_RULES, SecretRule, SecretLedger

FAKE_HEX_SECRET = "0123456789abcdef01234567"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text or "")
        if len(match[2]) >= 6
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ):
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text or "")
            if len(match[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(findings_df):
    return to_multiset(
        (*row[:-1], tuple(map(tuple, row.spans))) for row in findings_df.collect()
    )


@pytest.fixture
def ledger(tmp_path) -> SecretLedger:
    return SecretLedger(str(tmp_path / "ledger"), BASE_RULES)


def test_scan_uses_code_point_offsets_and_drops_short_matches(spark, ledger):
    texts = [
        f"😀 Token = '{FAKE_HEX_SECRET}' {FAKE_AWS_ACCESS_KEY}",
        f"{FAKE_HEX_SECRET[1:]} {FAKE_AWS_ACCESS_KEY[:-1]} secret=12345",
        "token=token = abcdefg",
    ]
    texts += ["ſecret=abcdef", "x " * 500_000 + 'API_KEY":abcdef']
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0]), *make_edge_case_rows()]
    assert reference_spans(texts[0]) == [
        ("assign", 2, 35),
        ("hex", 11, 35),
        ("access", 37, 57),
    ]
    assert collect_spans(ledger.scan(corpus(spark, rows))) == to_multiset(
        (doc_id, tuple(reference_spans(text))) for doc_id, text in rows
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, ledger):
    def run_scan(active_ledger, rows):
        findings = collect_spans(
            active_ledger.scan(
                corpus(spark, rows, "path string, commit int, text string"), key_columns
            )
        )
        return findings, sorted(
            len(entry.rules) for entry in ledger.entries(spark).collect()
        )

    key_columns = ["path", "commit"]
    secret_spans = (("hex", 0, 24),)
    history = [
        ("a", 1, FAKE_HEX_SECRET),
        ("a", 2, "gone"),
        ("a", 3, FAKE_HEX_SECRET),
        ("copy", 3, FAKE_HEX_SECRET),
    ]
    findings, rule_counts = run_scan(ledger, history)
    assert findings == to_multiset(
        [
            ("a", 1, secret_spans),
            ("a", 2, ()),
            ("a", 3, secret_spans),
            ("copy", 3, secret_spans),
        ]
    ) and rule_counts == [3, 3]

    findings, rule_counts = run_scan(
        ledger, [("moved", 4, FAKE_HEX_SECRET), ("b", 4, "new")]
    )
    assert findings == to_multiset(
        [("moved", 4, secret_spans), ("b", 4, ())]
    ) and rule_counts == [3, 3, 3]

    findings, rule_counts = run_scan(
        replace(ledger, rules=(*BASE_RULES[:2], SecretRule("hex", "[0-9]{10}"))),
        history[:2],
    )
    assert findings == to_multiset(
        [("a", 1, (("hex", 0, 10),)), ("a", 2, ())]
    ) and rule_counts == [1, 1, 3, 3, 3]


def test_redact_merges_overlapping_spans_and_preserves_other_data(spark):
    rows = [
        (1, f"é token={FAKE_HEX_SECRET}, {FAKE_AWS_ACCESS_KEY}."),
        (2, "db://ada:made-up@host"),
        (3, "clean"),
        (4, None),
    ]
    docs_df = corpus(
        spark, [(*row, -1) for row in rows], "doc_id long, text string, n_chars long"
    )
    redacted_df = SecretLedger.scratch(spark).redact(
        docs_df, marker="*", length_column="n_chars"
    )
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [(1, "é *, *.", 7), (2, "db*host", 7), (3, "clean", -1), (4, None, -1)]
    assert to_multiset(redacted_df.select("doc_id", "text", "n_chars")) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark, ledger):
    assert ledger.scan(corpus(spark, [])).isEmpty()


def test_secret_findings_query_matches_reference(spark, sample_dir):
    expected = []
    for doc_id, text in (
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    ):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        )
        counts = (serialized_spans.count(rule.kind) for rule in BASE_RULES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.secret_findings(spark, sample_dir)) == to_multiset(
        expected
    )
