"""Tests for secret scanning and redaction. All credentials are fake and grant no access."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tillflow.llm.corpus import read_table
from tillflow.llm.jobs import scan_for_secrets
from tillflow.llm.secret_scan import SecretScanner, build_span_report

FAKE_ACCESS_KEY = "AKIA" + "Q1W2E3R4T5Y6U7I8"
FAKE_HEX_SECRET = "0123456789abcdef" * 2
ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def assert_base_spans(report_df, rows):
    expected = Counter()
    for doc_id, text in rows:
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, min_length)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        )
        spans = ",".join(span for *_, span in matches)
        counts = (spans.count(kind) for kind in REFERENCE_RULES)
        expected[
            doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans
        ] += 1

    def drop_live_spans(spans):
        return ",".join(
            span for span in spans.split(",") if not span.startswith("live")
        )

    assert (
        Counter((*row[:-1], drop_live_spans(row.spans)) for row in report_df.collect())
        == expected
    )


@pytest.mark.usefixtures("any_size")
def test_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"token ApiKey PASSWD ſecret = : \" ' 🙂é abc".split(),
        " ",
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:19],
        FAKE_HEX_SECRET[:23],
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefg",
        FAKE_HEX_SECRET,
        f"é {FAKE_ACCESS_KEY} " * 5_000,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, FAKE_ACCESS_KEY),
        (None, FAKE_HEX_SECRET),
        (None, FAKE_ACCESS_KEY),
    ]
    scanned_df = SecretScanner().scan(
        with_conflicting_columns(documents(spark, rows, source=None))
    )
    assert_base_spans(build_span_report(scanned_df), rows)


def test_job_finds_expected_spans_in_sample_extract(spark, sample_extract):
    input_rows = (
        read_table(spark, sample_extract, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_base_spans(scan_for_secrets(spark, sample_extract), input_rows)


@pytest.mark.usefixtures("any_size")
def test_findings_are_classified_by_corpus_wide_owner_count(spark):
    shared_key_rows = [
        (i, f"use {FAKE_ACCESS_KEY}", "en", f"owner {i % 5}") for i in range(10)
    ]
    single_owner_rows = [
        (i, f"token: {FAKE_HEX_SECRET}", "en", "one owner") for i in range(100, 160)
    ]
    other_rows = [
        (200, "password=changeme"),
        (201, "id Zk3" + "x9Qp2Lm" * 3),
        (202, "w" * 40),
    ]
    scanned_df = SecretScanner().scan(
        documents(spark, shared_key_rows + single_owner_rows + other_rows)
    )

    findings_by_doc = {
        row.doc_id: [
            (finding.kind, finding.owners, finding.repositories, finding.verdict)
            for finding in row.findings
        ]
        for row in scanned_df.collect()
    }
    assert findings_by_doc[0] == [("access", 5, 10, "example")]
    assert findings_by_doc[100] == [("assign", 1, 60, "live"), ("hex", 1, 60, "live")]
    assert findings_by_doc[200] == [("assign", 1, 1, "placeholder")]
    spans = {row.doc_id: row.spans for row in build_span_report(scanned_df).collect()}
    assert [spans[doc_id] for doc_id in (0, 100, 201, 202)] == [
        "access:4:24",
        "assign:0:39,hex:7:39,live:7:39",
        "live:3:27",
        "",
    ]


@pytest.mark.usefixtures("any_size")
def test_redacts_only_live_secrets(spark):
    expected_redactions = {
        f'é🙂 token = "x{FAKE_HEX_SECRET}.y" ü {FAKE_HEX_SECRET}': 'é🙂 token = "<SECRET>" ü <SECRET>',
        f"{FAKE_HEX_SECRET}\nsecret=h4ppyDay, {FAKE_ACCESS_KEY}": f"<SECRET>\nsecret=<SECRET>, {FAKE_ACCESS_KEY}",
        f"ß {FAKE_HEX_SECRET} " * 3_000: "ß <SECRET> " * 3_000,
    }
    benign_rows = [*enumerate([*EDGE_CASE_TEXTS, "password=changeme"], 10)]
    shared_key_rows = [
        (i, FAKE_ACCESS_KEY, "en", f"owner {i}") for i in range(100, 110)
    ]
    live_secret_rows = [
        (doc_id, text) for text in expected_redactions for doc_id in (1, 1, None)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, benign_rows + shared_key_rows + live_secret_rows)
    )

    redacted_rows = [
        (doc_id, expected_redactions[text]) for doc_id, text in live_secret_rows
    ]
    expected_df = with_conflicting_columns(
        documents(spark, benign_rows + shared_key_rows + redacted_rows)
    )
    result_df = SecretScanner().redact(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert Counter(result_df.collect()) == Counter(expected_df.collect())
