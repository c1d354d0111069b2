"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabtally.llm import suffix_buckets, suffix_sort
from cabtally.llm.passages import remove_repeated_passages
from cabtally.llm.queries import repeated_passages
from cabtally.llm.suffix_blocks import Block, Prefixes, Splitters
from cabtally.llm.suffix_buckets import DifferenceCoverLayout, stable_argsort
from cabtally.llm.suffix_sort import find_repeated_windows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents,
    generate_prose,
    table,
    with_clashing_columns,
)


def brute_force_deduplicate(texts, length):
    """Return the removed spans and the remaining bytes for each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                is_removed[start : start + length] = True
            seen.add(window)
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        kept_bytes = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        results.append(([tuple(span) for span in spans.tolist()], kept_bytes))
    return results


def extract_spans_and_kept_bytes(rows):
    return [(list(map(tuple, row.removed_spans)), bytes(row.kept)) for row in rows]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        (
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for data, (spans, kept_bytes) in zip(
            map(str.encode, texts), brute_force_deduplicate(texts, 100)
        )
    ]

    rows = sorted(repeated_passages(spark, sample_dir).collect())

    assert [tuple(row[1:]) for row in rows] == expected
    assert 0 < sum(row.n_spans > 0 for row in rows) < len(rows)


def test_edge_case_texts_across_multiple_blocks_and_passes(spark):
    passage = generate_prose(60, seed=1)
    multibyte_prefix = "é" * 49 + "x"
    texts = [
        None,
        "",
        passage[:80],
        passage[:80],
        f"{generate_prose(30, seed=2)} {passage}",
        "a" * 100,
        "b" * 101,
        "ab" * 20_000,
        "\0" * 150 + "z" + "\0" * 99,
        f"{multibyte_prefix}é and {multibyte_prefix}è",
        *(
            f"{generate_prose(20, seed)} {passage[seed:]} {generate_prose(9, seed + 99)}"
            for seed in range(10, 60)
        ),
        passage,
        passage,
    ]
    docs = with_clashing_columns(make_documents(spark, list(enumerate(texts))[::-1]))

    rows = sorted(
        remove_repeated_passages(docs, block_bytes=1024).collect(),
        key=lambda x: x.doc_id,
    )

    assert extract_spans_and_kept_bytes(rows) == brute_force_deduplicate(texts, 100)
    assert_clashing_columns_kept(rows)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    docs = make_documents(
        spark, [(None, "abcdef"), (7, "xabcde"), (7, "xabcde"), (9, "xabcde")]
    )

    rows = remove_repeated_passages(docs, length=4).orderBy("doc_id").collect()

    assert [bytes(row.kept) for row in rows] == [b"f", b"xabcde", b"xabcde", b""]


def test_megabyte_texts_with_one_or_thousands_of_spans(spark):
    boilerplate = generate_prose(20, seed=1).encode()[:110].decode(errors="ignore")
    texts = [
        "a" * 1_500_000,
        "".join(f"{boilerplate}{generate_prose(20, seed)}" for seed in range(2, 5000)),
    ]

    rows = (
        remove_repeated_passages(make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )

    assert extract_spans_and_kept_bytes(rows) == [
        ([(1, 1_500_000)], b"a"),
        *brute_force_deduplicate(texts[1:], 100),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("length", [1, 12, 115])
def test_suffix_sort_finds_all_repeats_at_any_recursion_depth(spark, length):
    rng = random.Random(length)
    patterns = [bytes(rng.choices(b"\0a\xff", k=length // 2 + 1)) for _ in range(4)]
    chunks = [b"".join(rng.choices(patterns, k=rng.randint(2, 9))) for _ in range(40)]
    seen, expected = set(), set()
    for chunk_id, chunk in enumerate(chunks):
        for start in range(len(chunk) - length + 1):
            if chunk[start : start + length] in seen:
                expected.add((chunk_id, start))
            seen.add(chunk[start : start + length])

    spans = find_repeated_windows(
        table(spark, enumerate(chunks), "place long, piece binary"), length, 500
    )

    assert {
        (x.place, pos) for x in spans.collect() for pos in range(x.start, x.end)
    } == expected


def test_common_suffix_does_not_cause_bucket_skew(spark, monkeypatch):
    original_solve = suffix_sort._solve

    def solve_with_skew_check(layout, record_type, ranks, requests):
        data = b"".join(requests["records"].to_pylist())
        _, counts = np.unique(
            np.frombuffer(data, f"V{record_type.itemsize}"), return_counts=True
        )
        if counts.max() > 3 * 1024:
            raise MemoryError(f"{counts.max()} copies of one prefix met in a bucket")
        return original_solve(layout, record_type, ranks, requests)

    monkeypatch.setattr(suffix_sort, "_solve", solve_with_skew_check)
    chunks = spark.range(0, 9000, 1, 2).selectExpr(
        "id AS place", "binary(id || ' all rights reserved by their owners') AS piece"
    )

    spans = find_repeated_windows(chunks, 36, block_bytes=2048)

    assert spans.select("place").distinct().count() == 8999


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 2**64 - 1), st.integers(0, 1)),
        min_size=1,
    )
)
def test_radix_sort_is_lexicographic_and_stable(rows):
    columns = list(np.array(rows, np.uint64).T)

    assert stable_argsort(columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


def test_radix_sort_refines_only_unresolved_prefix_ties(monkeypatch):
    rows = (
        np.random.default_rng(0)
        .integers(2**32, size=(1000, 10), dtype=np.uint32)
        .repeat(3, 0)
    )
    rows[0, -1] ^= 1
    original_digits = suffix_buckets._digits
    refined_row_counts = []

    def spy_on_digits(columns, available_bits):
        refined_row_counts.append(len(columns[0]))
        return original_digits(columns, available_bits)

    monkeypatch.setattr(suffix_buckets, "_digits", spy_on_digits)

    assert stable_argsort(list(rows.T)).tolist() == np.lexsort(rows.T[::-1]).tolist()
    assert refined_row_counts == [3]


@pytest.mark.parametrize("span", [1, 5, 9, 20])
@pytest.mark.parametrize("drawn", [0, 40])
def test_multi_pass_prefix_routing_matches_single_pass(span, drawn):
    rng = random.Random(span)
    text = b"".join(rng.choices([b"\0" * 9, b"\xff" * 9, b"abcdefghi", b"b"], k=300))
    windows = [text[start : start + span] for start in range(len(text) - span + 1)]
    boundaries = sorted(set(rng.sample(windows, drawn)))
    splitters = Splitters(np.array(boundaries, f"S{span}"), span)
    block = Block(
        pa.record_batch({"text": [text], "ends": [np.int32(len(text)).tobytes()]})
    )
    buckets = range(splitters.buckets)

    single_pass = block.routes(Prefixes(0, span), splitters, buckets)
    multi_pass = [
        block.routes(Prefixes(0, span), splitters, range(x, x + 1)) for x in buckets
    ]

    assert [x.tolist() for x in single_pass] == [
        np.concatenate(x).tolist() for x in zip(*multi_pass)
    ]
    assert sorted([*single_pass.starts, *single_pass.copies]) == list(
        range(len(windows))
    )
    routed_windows = [windows[start] for start in single_pass.starts]
    assert [bisect_left(boundaries, x) for x in routed_windows] == np.repeat(
        buckets, single_pass.counts
    ).tolist()
    assert all(routed_windows.count(boundary) == 1 for boundary in boundaries)
    assert single_pass.originals.tolist() == [
        windows.index(windows[start]) for start in single_pass.copies
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), min_size=14, max_size=80), st.integers(5, 13))
def test_merge_orders_suffixes_by_prefix(symbols, depth):
    layout = DifferenceCoverLayout(depth)
    sampled_prefixes = [
        tuple(symbols[pos : pos + 3 * layout.sampled_depth])
        for pos in range(len(symbols))
    ]
    ranks = [
        sorted(set(sampled_prefixes)).index(prefix) if pos % 3 else 0
        for pos, prefix in enumerate(sampled_prefixes)
    ]
    prefixes = [symbols[pos : pos + depth] for pos in range(len(symbols) - depth + 1)]
    arrays = np.array(symbols, np.uint8), np.array(ranks, np.uint32)

    records = layout.records(np.arange(len(prefixes)), 1, *arrays)
    order = layout.order(records)

    assert order.tolist() == sorted(range(len(prefixes)), key=prefixes.__getitem__)
    expected_ties = [
        prefixes[prev] == prefixes[curr] for prev, curr in zip(order, order[1:])
    ]
    assert layout.equals_previous(records, order).tolist() == expected_ties
