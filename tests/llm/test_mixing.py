"""Tests for source mixing against hand-computed targets and a sort-by-hash reference."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from cabtally.llm.mixing import (
    budget_thresholds,
    assign_cyclic_weights,
    mix_sources,
    repeat_rows,
    source_targets,
    word_count,
)
from cabtally.llm.queries import source_mix, mix_with_defaults
from tests.llm.corpus import assert_clashing_columns_kept, table, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = table(
        spark, zip(["b", None, "B", "￮", "\U0001f600", "b", ""]), "source string"
    )

    weights = dict(assign_cyclic_weights(sources, [3, 1, 2]).collect())

    assert weights == {"": 3, "B": 1, "b": 2, "￮": 3, "\U0001f600": 1, None: 2}


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    rows = [
        ("a", 10, 3.0),
        ("b", 900, 1.0),
        ("c", 290, 2.0),
        ("d", 0, 3.0),
        ("e", 50, None),
    ]
    sources = table(spark, rows, "source string, source_size long, weight double")

    def compute_targets(budget_ratio):
        return [
            row.target
            for row in sorted(source_targets(sources, budget_ratio, 2).collect())
        ]

    assert compute_targets(1.5) == pytest.approx([20, 1275, 580, 0, 0])
    assert compute_targets(5) == [20, 1800, 580, 0, 0]


def test_thresholds_match_full_sort_and_are_monotonic(spark):
    rng = random.Random(0)
    clustered_hashes = [2**59 + rng.getrandbits(14) for _ in range(300)]
    hashes = sorted({*clustered_hashes, *(rng.getrandbits(60) for _ in range(300))})
    sizes = [rng.randint(1, 50) for _ in hashes]
    targets = [
        (None, sum(sizes), fraction * sum(sizes))
        for fraction in (0, 0.1001, 0.5003, 0.9007, 1)
    ]

    thresholds = budget_thresholds(
        table(
            spark,
            [(None, *x) for x in zip(hashes, sizes)],
            "source string, draw long, size long",
        ),
        table(spark, targets, "source string, source_size long, target double"),
    )

    rows = sorted(thresholds.collect(), key=lambda row: row.target)
    assert len(rows) == len(targets)
    for row in rows:
        partial_epoch_size = sum(
            size
            for hash_value, size in zip(hashes, sizes)
            if hash_value < row.threshold
        )
        min_error = min(
            abs(sum(sizes[:count]) - row.target) for count in range(len(sizes) + 1)
        )
        assert (
            abs(row.epochs * sum(sizes) + partial_epoch_size - row.target) == min_error
        )
    assert rows == sorted(rows, key=lambda row: (row.epochs, row.threshold))


def test_each_sample_source_is_within_half_a_document_of_target(spark, sample_dir):
    rows_by_source = defaultdict(list)
    for row in source_mix(spark, sample_dir).collect():
        rows_by_source[row.source].append(row)

    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(x.taken for x in rows) - rows[0].target)
            <= max(x.size for x in rows) / 2
        )
        assert all(row.taken <= 2 * row.size for row in rows)
    first_rows = [rows[0] for rows in rows_by_source.values()]
    assert sum(x.target for x in first_rows) == pytest.approx(
        1.5 * sum(x.source_size for x in first_rows)
    )


def test_mix_is_independent_of_partitioning(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "string(least(id % 6, 3)) AS source"
    )
    weights = table(spark, [("0", 1), ("1", 5), ("3", 2)], "source string, weight int")

    def collect_mix(df):
        return sorted(mix_sources(df, weights, col("doc_id") % 7, 0.8, 1.5).collect())

    assert collect_mix(docs) == collect_mix(docs.repartition(5))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x\ty\x0bz z", None),
        (None, "w " * 90_000, "b"),
    ]
    docs = with_clashing_columns(table(spark, [*rows, rows[2]], DOCUMENT_SCHEMA))

    mixed = mix_with_defaults(docs.withColumn("Target", lit("old")), word_count("text"))
    sampled_rows = repeat_rows(mixed).collect()

    assert sorted(
        (x.source_size, x.target, x.copy) for x in sampled_rows if x.doc_id == 3
    ) == [(6, 12, copy) for copy in (1, 1, 2, 2)]
    assert {row.doc_id for row in sampled_rows} == {3, None}
    assert_clashing_columns_kept(sampled_rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_with_defaults(
            table(spark, [], DOCUMENT_SCHEMA), word_count("text")
        ).collect()
        == []
    )
