"""Tests for secret scanning. All credentials are synthetic and grant no access."""

import hashlib
import random
import re
import string

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabtally.llm.queries import secret_findings
from cabtally.llm.secret_scan import (
    SecretScanner,
    find_common_identifiers,
    find_secrets,
    build_identifier_dictionary,
)
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents,
    generate_prose,
    with_clashing_columns,
)

SCANNER = SecretScanner(build_identifier_dictionary())
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def make_random_key(length, seed, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_novel_secrets(text, scanner=SCANNER):
    return [
        text[x.start : x.end] for x in scanner.findings_in(text) if x.kind == "novel"
    ]


def test_sample_corpus_matches_reference_regexes(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )

    rows = sorted(secret_findings(spark, sample_dir).collect())

    for row, spans in zip(rows, map(brute_force, texts), strict=True):
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.spans == ",".join(serialized_spans)


FRAGMENTS = [
    *" =:'\"é",
    "Token",
    "API_key",
    "ſecret",
    "AKIA",
    "B7" * 8,
    "0a" * 6,
    "abc",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        x[:3] for x in SCANNER.findings_in(text) if x.kind != "novel"
    ] == brute_force(text)


@pytest.mark.parametrize(
    "context",
    [
        "Authorization: Bearer {}",
        'signingKey = "{}"',
        "db://app:{}@example.com",
        "key {0} is key {0}",
    ],
)
@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters + string.digits, "0123456789ABCDEF"]
)
def test_random_keys_in_sensitive_context_are_flagged_as_novel(context, alphabet):
    for seed, length in enumerate([20, 32, 40, 64, 200] * 4):
        key = make_random_key(length, seed, alphabet)
        text = f"{generate_prose(80, seed)}\n{context.format(key)}\n{generate_prose(80, seed + 1)}"

        assert find_novel_secrets(text) == [key] * text.count(key)


@pytest.mark.parametrize(
    "text",
    [
        "key = default_connection_settings",
        "auth: YOUR_ACCESS_TOKEN_HERE",
        "private_key = " + "x" * 40,
        "key = getSessionIdentifierFromRequest",
        "def zorblatt_quuxify_v2(): ...\nkey = zorblatt_quuxify_v3",
        "the key to incomprehensibility",
        f"the picture is at {make_random_key(32, seed=1)}",
    ],
)
def test_predictable_or_benign_strings_are_not_flagged_as_novel(text):
    assert find_novel_secrets(text) == []


def test_identifiers_learned_from_corpus_suppress_false_positives(spark):
    identifier = "zorblattQuuxifyWombat"
    docs = make_documents(
        spark,
        [
            f"{identifier}(); {identifier}()",
            f"x = {identifier}",
            "only_once only_once",
            None,
        ],
    )

    common_identifiers = find_common_identifiers(docs)

    assert common_identifiers == [identifier]
    assert find_novel_secrets(f"key = {identifier}") == [identifier]
    assert (
        find_novel_secrets(
            f"key = {identifier}",
            SecretScanner(build_identifier_dictionary(common_identifiers)),
        )
        == []
    )


def test_handles_edge_case_rows(spark):
    key = make_random_key(24, seed=5)
    texts = [
        None,
        "",
        f"\U0001f600 pwd {key}",
        "f" * 300_000,
        "token=12345",
        "token=12345",
    ]
    docs = with_clashing_columns(make_documents(spark, texts))

    rows = sorted(find_secrets(docs).collect())

    spans = [[x[:3] for x in row.findings] for row in rows]
    assert spans == [[], [], [("novel", 6, 30)], [("hex", 0, 300_000)], [], []]
    assert_clashing_columns_kept(rows)
    assert (
        find_secrets(docs.limit(0), find_common_identifiers(docs.limit(0))).collect()
        == []
    )
