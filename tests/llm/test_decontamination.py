"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabtally.llm.batches import packed_bytes
from cabtally.llm.decontamination import (
    SHARD_BYTES,
    drop_contaminated,
    find_contamination,
)
from cabtally.llm.queries import benchmark_overlap
from cabtally.llm.wu_manber import ShiftTables, WuManber
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents,
    generate_prose,
    table,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def words_of(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_matches(texts, items):
    """Yield the word count, matched word positions and matching item IDs for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for words in map(words_of, texts):
        matched_positions, item_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    item_ids |= ngram_index[words[start : start + length]]
        yield len(words), matched_positions, sorted(map(str, item_ids - {None}))


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    items = zip(*pq.read_table(f"{sample_dir}/benchmark.parquet").to_pydict().values())
    expected = [
        (
            num_words,
            len(positions),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(positions),
        )
        for num_words, positions, ids in brute_force_matches(texts, items)
    ]

    rows = sorted(benchmark_overlap(spark, sample_dir).collect())

    assert [tuple(row[1:]) for row in rows] == expected
    assert any(row.contaminated for row in rows)


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 250])
def test_edge_cases_with_single_and_multiple_shards(spark, shard_bytes):
    long_item = generate_prose(25, seed=1)
    items = [
        (10, long_item),
        (9, long_item.upper()),
        (9, long_item),
        (2, "Q"),
        (None, "x y"),
        (3, None),
        (4, "?!"),
    ]
    items.append((5, "la " * 30))
    texts = [
        None,
        "",
        "q",
        "aq qa É-q_7",
        "x",
        "y x\ny",
        " ".join(long_item.split()[3:12]),
        "; ".join(long_item.split()[3:13]),
        f"{generate_prose(30_000, seed=2)} {long_item}",
        "la " * 500,
    ]
    docs = with_clashing_columns(make_documents(spark, [*enumerate(texts), (2, "q")]))

    rows = find_contamination(
        docs, table(spark, items, ITEM_SCHEMA), shard_bytes=shard_bytes
    ).collect()

    expected = list(brute_force_matches(texts, items))
    assert len(rows) == len(texts) + 1
    for row in rows:
        matched_positions = [
            pos for start, end in row.hit_spans for pos in range(start, end)
        ]
        assert (row.n_words, set(matched_positions), row.item_ids) == expected[
            row.doc_id
        ]
        assert matched_positions == sorted(set(matched_positions))
    assert_clashing_columns_kept(rows)


def test_only_contaminated_rows_are_dropped(spark):
    docs = with_clashing_columns(make_documents(spark, ["a leak here", "clean", None]))
    items = table(spark, [(1, "A leak!")], ITEM_SCHEMA)

    clean_docs = drop_contaminated(docs, items)

    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [1, 2]
    assert drop_contaminated(docs, items.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), items).count() == 0


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=70), max_size=8),
    st.text("ab", max_size=90),
)
def test_wu_manber_finds_all_occurrences(patterns, filler):
    text = (filler.join(patterns) + filler) * 4
    ends = np.cumsum([len(pattern) for pattern in patterns], dtype=int)
    starts = ends - np.array([len(pattern) for pattern in patterns], int)

    matches = WuManber("".join(patterns).encode(), starts, ends).occurrences(
        text.encode()
    )

    assert sorted(matches) == [
        (offset, pattern_id)
        for offset in range(len(text))
        for pattern_id, pattern in enumerate(patterns)
        if text.startswith(pattern, offset)
    ]


def test_shift_table_skips_nearly_all_positions_in_clean_text():
    pattern_bytes = generate_prose(400, seed=1).encode()
    text = generate_prose(20_000, seed=2).encode()
    starts = np.arange(0, len(pattern_bytes) - 40, 40)

    tables = ShiftTables(
        packed_bytes(pattern_bytes), starts, np.arange(len(starts)), window=40
    )

    assert len(tables.stops(packed_bytes(text))) < len(text) / 1000
