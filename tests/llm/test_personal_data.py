"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_other_columns_unchanged,
    create_documents_df,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal
from tillstar.llm import queries
from tillstar.llm.corpus import read_table
from tillstar.llm.personal_data import find_personal_data, scan_text, masked


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    luhn_terms = [
        digit << (position % 2)
        for position, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        13 <= len(luhn_terms) <= 19
        and sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a_@.-+ (é1",
    "@b.c",
    "255.",
    "0256",
    "1.2.3.4",
    "4" + "1" * 15,
    " order ",
    "555 0100",
]


def reference_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_core_pii_types_match_reference_in_any_context(text):
    spans = [
        finding[:3] for finding in scan_text(text) if finding.kind in REFERENCE_RULES
    ]
    assert spans == reference_pii_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("to GB82 WEST 1234 5698 7654 32 EUR", "to [IBAN] EUR"),
        ("to GB83WEST12345698765432", None),
        ("ssn 123-45-6789", "ssn [SSN]"),
        ("ssn 666-45-6789", None),
        ("part 123-45-6789", None),
        ("call (202) 555-0100 now", "call [LOCAL_PHONE] now"),
        ("call +1 (202) 555-0100 now", "call [PHONE] now"),
        ("lot 202 555 0100", None),
        ("from 2001:db8::1 at 12:30:45", "from [IPV6] at 12:30:45"),
        ("😀 a@10.0.0.1 4111 1111 1111 1112", "😀 [EMAIL] 4111 1111 1111 1112"),
    ],
)
def test_masking_depends_on_checksums_and_context(text, expected):
    assert masked(text, scan_text(text)) == (expected or text)


def test_context_adjusts_confidence_score():
    scores = [
        scan_text(f"{word} 10.0.0.1")[0].score for word in ("version", "at", "Server")
    ]
    assert scores == [0.35, 0.6, 0.95]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "@a", "a@", "+1", "+1 (", ":", "AB12 "]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    scan_text(unit * 100_000 + "@")
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (None, "to a@example.com"),
        (None, "to a@example.com"),
    ]
    result = find_personal_data(create_documents_df(spark, rows))
    expected = [
        (doc_id, (text or "").replace("a@example.com", "[EMAIL]"))
        for doc_id, text in rows
    ]
    assert_rows_equal(result.select("doc_id", "masked_text"), expected)
    assert_other_columns_unchanged(result)
    assert find_personal_data(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference(spark, typical):
    expected = []
    for doc in read_table(spark, typical, "documents").collect():
        spans = reference_pii_spans(doc.text or "")
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        expected.append(
            (doc.doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows_equal(
        queries.personal_data_spans(spark, typical).drop("spans", "scores"), expected
    )
