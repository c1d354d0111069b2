"""Tests comparing generic operators with brute-force results on small tables with nulls and ties."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, floor

from cabtally.operators import dedup, ordering
from cabtally.operators.clipping import sigma_clip
from cabtally.operators.correlation import compute_correlations
from cabtally.operators.joins import filter_by_keys
from cabtally.operators.quantiles import exact_quantiles
from cabtally.operators.running import find_next_marked_position, add_running_totals
from cabtally.operators.slicing import with_even_slices
from cabtally.operators.versions import build_version_history
from tests.comparison import collect_sorted_tuples
from tests.records import timestamp_at, table

_rng = random.Random(0)
ROWS = [
    (
        i,
        _rng.choice([None, 1, 1, 1, 2, 100 + i]),
        _rng.randint(-40, 40),
        _rng.randint(0, 3),
    )
    for i in range(300)
]


@pytest.fixture
def rows(spark):
    return table(spark, ROWS, "id long, k long, x long, n long")


def group_rows_by_key():
    groups = defaultdict(list)
    for row in ROWS:
        groups[row[1]].append(row)
    return groups


def test_deduplicate_keeps_one_input_row_per_key(rows):
    deduplicated = collect_sorted_tuples(dedup.deduplicate(rows, ["k"]))

    assert set(deduplicated) <= set(ROWS)
    assert Counter(row[1] for row in deduplicated) == dict.fromkeys(
        group_rows_by_key(), 1
    )


def test_flag_first_per_key_matches_deduplicate(rows):
    expected = sorted(
        max(group, key=lambda row: (row[2], -row[0]))
        for group in group_rows_by_key().values()
    )
    order_by = [desc("x"), "id"]
    flagged_df = dedup.flag_first_per_key(
        rows.union(rows).repartition(5), ["k"], order_by, "best"
    )

    assert collect_sorted_tuples(dedup.deduplicate(rows, ["k"], order_by)) == expected
    assert collect_sorted_tuples(flagged_df.where("best").drop("best")) == expected
    assert flagged_df.count() == 2 * len(ROWS)


def test_null_keys_appear_in_duplicate_keys_but_not_duplicate_rows(rows):
    duplicate_keys_df = dedup.find_duplicate_keys(rows, ["k"])
    duplicate_rows_df = dedup.find_duplicate_rows(rows, ["k"])
    expected_keys = sorted(row[1] for row in ROWS if row[1] in (1, 2))

    assert dict(collect_sorted_tuples(duplicate_keys_df)) == {
        k: len(group_rows_by_key()[k]) for k in (None, 1, 2)
    }
    assert duplicate_rows_df.columns == ["k", "id", "x", "n"]
    assert [row.k for row in duplicate_rows_df.collect()] == expected_keys
    first_duplicates_df = dedup.find_first_duplicate_rows(
        rows, duplicate_keys_df, ["k"], 170
    )
    assert [row.k for row in first_duplicates_df.collect()] == expected_keys[:170]


@pytest.mark.parametrize("broadcast_keys", [1000, 10, 2])
def test_filter_by_keys_below_and_above_broadcast_threshold(rows, broadcast_keys):
    keys_df = rows.where("x > 10").groupBy("k").count()
    expected_keys = {row[1] for row in ROWS if row[2] > 10}

    actual_df = filter_by_keys(rows, keys_df, ["k"], broadcast_keys)
    assert collect_sorted_tuples(actual_df) == [
        row for row in ROWS if row[1] in expected_keys
    ]


def test_sorting_and_previews(rows):
    ascending = [row.k for row in ordering.sort_rows(rows, ["k"]).collect()]
    descending = [row.k for row in ordering.sort_rows(rows, [desc("k")]).collect()]

    assert ascending[0] is None and ascending == descending[::-1]
    assert ordering.preview(ordering.select_columns(rows, ["n", "id"]), 7).count() == 7


@pytest.mark.parametrize("width", [None, 1, 7, 1000])
def test_running_totals_are_independent_of_slice_width(rows, width):
    groups = group_rows_by_key()
    expected = [
        (
            row_id,
            sum(r[3] for r in groups[k] if r[2] <= x),
            sum(r[3] for r in groups[k]),
        )
        for row_id, k, x, _ in ROWS
    ]

    actual_df = add_running_totals(
        rows, ["k"], ["x"], ["n"], width and floor(col("x") / width)
    )
    assert collect_sorted_tuples(actual_df, "id", "n_so_far", "n_overall") == expected


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_next_marked_position_is_found_across_empty_slices(rows, width):
    groups = group_rows_by_key()
    expected = [
        (
            row_id,
            min((r[2] for r in groups[k] if r[0] < 20 and r[2] >= x), default=None),
        )
        for row_id, k, x, _ in ROWS
    ]

    marked_df = rows.withColumn("mark", col("id") < 20)
    actual_df = find_next_marked_position(
        marked_df, ["k"], "x", "mark", floor(col("x") / width), "next"
    )
    assert collect_sorted_tuples(actual_df, "id", "next") == expected


def test_even_slices_preserve_order_and_split_skewed_values(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 7, id % 50 - 20) AS x", "id"
    )
    slice_ids = [
        row[2]
        for row in collect_sorted_tuples(
            with_even_slices(skewed_df, ["x", "id"], "slice", 100)
        )
    ]

    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < 3000


@pytest.mark.parametrize("few_values", [False, True])
def test_exact_quantiles_match_nearest_rank(rows, few_values):
    probabilities = {"low": Fraction(1, 4), "high": Fraction(9, 10), "top": Fraction(1)}

    def compute_expected(group):
        values = sorted(row[2] for row in group)
        return len(values), *(
            values[math.ceil(p * len(values)) - 1] for p in probabilities.values()
        )

    actual = collect_sorted_tuples(
        exact_quantiles(rows, ["k"], "x", probabilities, few_values)
    )
    assert {row[0]: row[1:] for row in actual} == {
        k: compute_expected(g) for k, g in group_rows_by_key().items()
    }


@pytest.mark.parametrize("slices", [1, 7, 150])
def test_version_history_is_independent_of_slice_count(spark, slices):
    states = [None, math.nan, 1.0, 1.0]
    change_log = [
        (k, timestamp_at(seconds=x // 10), row_id, states[n])
        for row_id, k, x, n in ROWS
    ]
    expected = []
    for key in group_rows_by_key():
        records = sorted(row[1:] for row in change_log if row[0] == key)
        versions = [
            curr
            for prev, curr in zip([None, *records], records)
            if not prev or prev[2] is not curr[2]
        ]
        end_times = [version[0] for version in versions[1:]] + [None]
        expected += [
            (x[1], i + 1, x[0], end)
            for i, (x, end) in enumerate(zip(versions, end_times))
        ]

    redelivered_df = table(
        spark,
        change_log + change_log[::5],
        "k long, time timestamp_ntz, id long, value double",
    )
    actual_df = build_version_history(
        redelivered_df, ["k"], "time", "id", ["value"], slices
    )
    assert collect_sorted_tuples(
        actual_df, "id", "version_no", "valid_from", "valid_to"
    ) == sorted(expected)


def test_correlations_use_only_pairwise_finite_values(spark):
    data = [
        (
            float(x),
            float(x * x + n),
            [None, math.nan, math.inf, x + n][min(row_id % 9, 3)],
            0.1,
        )
        for row_id, _, x, n in ROWS
    ]
    reference_pdf = pd.DataFrame(data, columns=list("abcd"), dtype=float).replace(
        math.inf, math.nan
    )

    actual_df = compute_correlations(
        table(spark, data, "a double, b double, c double, d double"), "abcd"
    )
    assert actual_df.count() == 6
    for a, b, count, pearson, spearman in actual_df.collect():
        pair_pdf = reference_pdf[[a, b]].dropna()
        assert count == len(pair_pdf)
        if b == "d":
            assert pearson is None and spearman is None
        else:
            assert pearson == pytest.approx(pair_pdf.corr().iloc[0, 1])
            assert spearman == pytest.approx(pair_pdf.rank().corr().iloc[0, 1])


def test_sigma_clip_iterates_until_no_outliers_remain(spark):
    groups = {
        None: np.random.default_rng(0).lognormal(0, 1, 400).round(1),
        1: np.array([1e9] + [1e6 + i % 3 for i in range(40)]),
        2: np.full(30, 0.1),
    }
    expected = []
    for key, values in groups.items():
        inliers = values
        while (
            np.ptp(inliers)
            and (is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std()).any()
        ):
            inliers = inliers[~is_outlier]
        expected.append(
            (
                key,
                len(values),
                len(inliers),
                inliers.mean(),
                inliers.min(),
                inliers.max(),
            )
        )
    # Boundary case: 0.7 is exactly three standard deviations from the mean, so it is not clipped.
    groups[3] = np.array([0.1] * 9 + [0.7])
    expected.append((3, 10, 10, 0.16, 0.1, 0.7))

    data = [(key, float(value)) for key, values in groups.items() for value in values]
    actual = collect_sorted_tuples(
        sigma_clip(table(spark, data, "k long, v double"), "k", "v")
    )
    assert [row[0] for row in actual] == list(groups)
    assert [row[1:] for row in actual] == [
        pytest.approx(row[1:], rel=1e-12) for row in expected
    ]
