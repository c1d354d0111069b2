"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabtally.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    findings_in,
    mask_personal_data,
)
from cabtally.llm.queries import personal_data_findings
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents,
    with_clashing_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    weighted_digits = (
        digit * (1 + pos % 2)
        for pos, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(x - 9 * (x > 9) for x in weighted_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(int, x.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda x: 14 <= len(extract_digits(x)) <= 19 and is_luhn_valid(x),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 10 <= len(extract_digits(x)) <= 15),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def found_in(text):
    return [(kind, text[start:end]) for kind, start, end, _ in findings_in(text)]


def test_sample_corpus_matches_reference_regexes(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )

    rows = sorted(personal_data_findings(spark, sample_dir).collect())

    for row, spans in zip(rows, map(brute_force, texts), strict=True):
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(serialized_spans)


FRAGMENTS = [
    *"a_@.-+ (é",
    "b.c",
    "1",
    "255",
    "256",
    "007",
    "1.2.",
    "4111 1111 1111 1111",
    "version ",
]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "x@y.z", "+1 202 555 01"]), max_size=20).map(
        "".join
    )
)
def test_base_spans_match_reference_regexes_in_any_context(text):
    assert [x[:3] for x in findings_in(text) if x.kind in BASE_KINDS] == brute_force(
        text
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("pay GB83 WEST 1234 5698 7654 32 now", []),
        ("4111111111111112", []),
        ("my ssn is 123-45-6789", [("ssn", "123-45-6789")]),
        ("part 123-45-6789", []),
        ("routing 011000015", [("routing", "011000015")]),
        ("routing 011000016", []),
        ("Telefon 030 1234 5678", [("local_phone", "030 1234 5678")]),
        ("table 030 1234 5678", []),
        ("from 2001:db8::1 at 2020:10:10", [("ipv6", "2001:db8::1")]),
        ("a@b.c_d@e.f", [("email", "a@b.c"), ("email", "_d@e.f")]),
        (
            "+1 (202) 555-0143 4111111111111111",
            [("local_phone", "+1 (202) 555-0143"), ("card_number", "4111111111111111")],
        ),
    ],
)
def test_matches_are_validated_by_checksum_and_context(text, expected):
    assert found_in(text) == expected


def test_context_adjusts_confidence_score():
    scores = [
        findings_in(f"{word} 10.2.3.4")[0].score for word in ("version", "the", "host")
    ]

    assert scores == [0.5, 0.7, 1.0]


def test_long_repetitive_text_is_scanned_in_linear_time():
    for text in (
        "a" * 400_000 + "@",
        "9" * 400_000 + ".1.1.1",
        "1 " * 200_000,
        "+1" + " " * 400_000,
    ):
        assert findings_in(text) == []


def test_detection_and_masking_handle_edge_case_rows(spark):
    texts = [
        None,
        "",
        "\U0001f600 jo@example.com, 4111111111111111@example.org.",
        "no. 7",
        "no. 7",
    ]
    docs = with_clashing_columns(make_documents(spark, texts))

    scanned_rows = sorted(find_personal_data(docs).collect())
    masked_rows = sorted(mask_personal_data(docs).collect())

    assert [len(row.findings) for row in scanned_rows] == [0, 0, 3, 0, 0]
    assert [x[:3] for x in scanned_rows[2].findings] == [
        ("email", 2, 16),
        ("email", 18, 46),
        ("card", 18, 34),
    ]
    assert [row.text for row in masked_rows] == [
        None,
        "",
        "\U0001f600 [EMAIL], [EMAIL].",
        *texts[3:],
    ]
    assert_clashing_columns_kept(scanned_rows + masked_rows)
    assert mask_personal_data(docs.limit(0)).collect() == []
