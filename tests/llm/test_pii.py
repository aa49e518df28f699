"""Test PII detection against reference regexes. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatbed.llm import jobs
from flatbed.llm.pii import PiiScanner, redact_pii
from flatbed.llm.pii_parsers import DETECTORS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

SCANNER = PiiScanner(DETECTORS)
FRAGMENTS = [
    *"@.+- ()a1_é😀\n",
    "b.c",
    "255",
    "256",
    "0007",
    "1.2.3",
    "+49",
    "4111 1111 ",
    "5555",
]


def digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    weighted = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(text)))]
    return (
        13 <= len(weighted) <= 19 and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def expected_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find(text: str) -> list[tuple]:
    return SCANNER.find_all(pa.array([text]))[0][0]


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_scanner_matches_reference_regexes(text):
    assert [span for span in find(text) if span[0] in PATTERNS] == expected_spans(text)


def test_report_counts_and_hashes_spans(spark, corpus):
    result = collect_by_id(jobs.pii_report(spark, corpus))
    for doc in table_rows(corpus, "documents"):
        row, spans = result.pop(doc["doc_id"]), expected_spans(doc["text"] or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert row["spans"].startswith(serialized)
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            serialized.count(kind) for kind in PATTERNS
        ]
    assert not result


@pytest.mark.parametrize(
    ("kind", "before", "value", "after"),
    [
        ("national_phone", "Tel.: ", "(030) 555-0142", ", thanks"),
        ("national_phone", "<a href=tel:", "5550142987", ">"),
        ("ipv6", "from ", "2001:db8::8a2e:370:7334", "."),
        ("login", "postgres://", "admin:hunter2", "@localhost/db"),
        ("iban", "pay to ", "GB82 WEST 1234 5698 7654 32", " NOW"),
        ("iban", "", "DE89370400440532013000", ""),
        ("account", "My account number is ", "0012-345678", "."),
        ("ssn", "SSN: ", "123-45-6789", ""),
        ("secret", 'accessToken = "', "f00dfeed1234abcd", '"'),
        ("street_address", "She lives at ", "221B Upper Baker Street", ", London"),
    ],
)
def test_detects_pii_by_context_and_format(kind, before, value, after):
    assert find(before + value + after) == [(kind, len(before), len(before + value))]


@pytest.mark.parametrize(
    "text",
    [
        "At 12:30:45 the hotel 5550142987 took account of 3 tokens: everything.",
        "std::vector, dead::beef, https://example.org:8080/a, version 1.2.3 and 256.1.1.1",
        "password = getPassword1() SSN 000-12-3456 GB00 WEST 1234 5698 7654 32",
        "In 2020 we took the road, a 5 Star drive, to 10 Downing Streetcar.",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find(text) == []


@pytest.mark.parametrize(
    "unit", ["1", "1 ", "a@", "1.1 ", ":", "+1(", "://a", "token=", " Road"]
)
def test_scans_adversarial_input_in_linear_time(unit):
    assert find(unit * 100_000) == []


def test_redaction_changes_only_pii_spans(spark):
    expected_by_text = {
        "😀 ann@example.com, 192.0.2.1!": "😀 [EMAIL], [IP]!",
        "4111111111111111@example.com +1 202 555 0142": "[EMAIL] [PHONE]",
    } | {text: text for text in EDGE_CASE_TEXTS}
    docs = with_conflicting_columns(
        documents(spark, expected_by_text), "spans", "_masked"
    )

    result = redact_pii(docs)

    assert result.columns == docs.columns
    assert_same_rows(
        result.select("doc_id", "text"), enumerate(expected_by_text.values())
    )
