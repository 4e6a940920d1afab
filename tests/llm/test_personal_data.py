"""Tests for PII detection. All addresses and numbers are synthetic or are examples published by their issuers."""

from __future__ import annotations

import re
import time
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modsift.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    personal_spans,
)
from modsift.llm.queries import BASE_PII_TYPES, personal_data_spans
from tests.llm.samples import collect_sorted, make_documents_df


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    """Find spans of the four base PII types using naive regexes, which are slow on long words."""

    def extract_digits(value):
        return [int(char) for char in value if char in "0123456789"]

    def is_luhn_valid(value):
        return (
            sum(
                d * 2 - 9 * (d > 4) if i % 2 else d
                for i, d in enumerate(reversed(extract_digits(value)))
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"a@._+- ()é😀٣\n",
    "@b.c",
    "0",
    "1.",
    "0025.",
    "256",
    "4111",
    "4111 1111 1111 1111",
    "+49",
    "555",
]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in personal_spans(text) if span.kind in BASE_PII_TYPES
    ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        (
            "pay DE89 3704 0044 0532 0130 00 NOW",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        ("pay DE88 3704 0044 0532 0130 00 now", []),
        ("GB82WEST12345698765432.", [("iban", "GB82WEST12345698765432")]),
        ("4111-1111-1111-1111, 4111-1111-1111-1112", [("card", "4111-1111-1111-1111")]),
        ("12345678Z and 12345678A", [("es_dni", "12345678Z")]),
        (
            "sécurité sociale 2 69 05 49 588 157 80",
            [("fr_nir", "2 69 05 49 588 157 80")],
        ),
        ("from 2001:db8::7 at 12:30:45", [("ipv6", "2001:db8::7")]),
        ("call (202) 555-0143", [("local_phone", "(202) 555-0143")]),
        ("call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143")]),
        ("page (202) 555-0143", []),
        ("mine is 123-45-6789", [("us_ssn", "123-45-6789")]),
        ("order 123-45-6789", []),
        ("mine is 666-45-6789", []),
    ],
)
def test_validates_matches_by_checksum_and_context(text, found):
    assert [
        (span.kind, text[span.start : span.end]) for span in personal_spans(text)
    ] == found


def test_context_adjusts_score_without_dropping_base_spans():
    texts = ("version 10.0.0.1", "see 10.0.0.1", "server 10.0.0.1")
    assert [[span.score for span in personal_spans(text)] for text in texts] == [
        [0.5],
        [0.75],
        [1.0],
    ]


@pytest.mark.parametrize("piece", ["a", "1", "1.", "a@", "+1 ", "(", "1 "])
def test_scans_long_repetitive_input_in_linear_time(piece):
    start = time.perf_counter()
    personal_spans("+1" + piece * 200_000 + "@")
    assert time.perf_counter() - start < 5


def test_code_point_offsets_and_masking_on_edge_case_rows(spark):
    long_prefix = "x " * 500_000
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 jo@example.com"),
        (3, long_prefix + "10.0.0.1"),
    ]
    docs = make_documents_df(spark, rows + [(4, "+4111111111111111@a.b!")] * 2)
    assert collect_sorted(find_personal_data(docs), "doc_id", "spans.start") == [
        (None, [2]),
        (1, []),
        (2, []),
        (3, [len(long_prefix)]),
        (4, [0, 1]),
        (4, [0, 1]),
    ]
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    texts = [text for _, text in collect_sorted(masked, "doc_id", "text")]
    assert texts == ["😀 <EMAIL>", "", "", long_prefix + "<IP>", *["<EMAIL>!"] * 2]
    assert find_personal_data(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_regexes(spark, tables):
    texts = dict(
        zip(
            *pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
    rows = personal_data_spans(spark, tables).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id] or "")
        serialized_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        assert row.base_sha256 == sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
        assert all(
            row[f"n_{pii_type}"] == [span[0] for span in spans].count(pii_type)
            for pii_type in BASE_PII_TYPES
        )
