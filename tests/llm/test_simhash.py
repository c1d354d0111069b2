"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from cabtally.llm.queries import simhash_groups
from cabtally.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents,
    generate_prose,
    table,
    with_clashing_columns,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(x.encode(), seed=42).intdigest() for x in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def brute_force_hamming_pairs(fingerprints, radius):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius).tolist()


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    fingerprints = list(map(plain_fingerprint, texts))
    labels = reference_connected_components(
        range(len(texts)), brute_force_hamming_pairs(fingerprints, 3)
    )

    rows = sorted(map(tuple, simhash_groups(spark, sample_dir).collect()))

    assert rows == [(i, f"{x:016x}", labels[i]) for i, x in enumerate(fingerprints)]


@pytest.mark.parametrize("radius, tile_rows", [(3, 4096), (3, 4), (1, 30), (0, 30)])
def test_tiling_preserves_components_with_fewer_edges(spark, radius, tile_rows):
    rng = random.Random(radius)
    values = {0, 1, 2**63, 2**64 - 1, 2**64 - 8}
    for _ in range(120):
        value = rng.getrandbits(64)
        for _ in range(5):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            values.add(value)
    values = sorted(
        values | {value ^ (1 << a) ^ (1 << b) for a in range(24) for b in range(24)}
    )
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    expected = brute_force_hamming_pairs(values, radius)

    fingerprints = table(spark, zip(signed_values), "fingerprint long")
    edges = build_fingerprint_edges(fingerprints, radius, tile_rows).collect()

    actual = [
        (signed_values.index(src), signed_values.index(dst)) for src, dst in edges
    ]
    nodes = range(len(values))
    assert reference_connected_components(
        nodes, actual
    ) == reference_connected_components(nodes, expected)
    assert len(actual) < len(expected) / 2


def test_edge_case_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \t\r\n",
        "One",
        "ONE\x0btwo",
        "É é a b",
        "a b c d",
        "ab " * 100_000,
    ]

    rows = sorted(near_duplicate_groups(make_documents(spark, texts)).collect())

    assert [row.fingerprint % 2**64 for row in rows] == list(
        map(plain_fingerprint, texts)
    )
    assert [row.component_id for row in rows] == [0, 0, 0, 3, 4, 5, 6, 7]


def test_deduplication_keeps_one_row_per_group(spark):
    text, repeated_text, unique_text = (generate_prose(3000, seed) for seed in range(3))
    pairs = [
        (5, text),
        (3, f"{text} end"),
        (None, text),
        (8, repeated_text),
        (8, repeated_text),
        (None, unique_text),
    ]
    docs = with_clashing_columns(make_documents(spark, [*pairs, (1, None), (2, "")]))

    deduplicated_df = drop_near_duplicates(docs)
    rows = deduplicated_df.orderBy("doc_id").collect()

    assert deduplicated_df.columns == docs.columns
    assert [row[:2] for row in rows] == [
        (None, unique_text),
        (1, None),
        (3, f"{text} end"),
        (8, repeated_text),
    ]
    assert_clashing_columns_kept(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
