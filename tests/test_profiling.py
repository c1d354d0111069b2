"""Test profiling, sketches and sampling against exact results."""

import math

import numpy as np
import pandas as pd
import pytest

from cabtally import columns as c
from cabtally.analytics.sketches import frequent_routes
from cabtally.operators import profiling
from cabtally.operators.bloom import build_filter, probe_filter
from cabtally.operators.sampling import stratified_sample
from cabtally.queries import audits, profiles
from cabtally.queries.inputs import load, load_silver_trips
from tests.comparison import assert_same_rows, run_sql, collect_sorted_tuples
from tests.records import table

SCHEMA = "`a.b` double, empty long, text string, day date"


@pytest.fixture
def odd(spark):
    return table(
        spark, [(1.0, None, "", None), (math.nan, None, "é", None), (None,) * 4], SCHEMA
    )


def test_shape_schema_and_nulls(odd):
    assert collect_sorted_tuples(profiling.get_table_shape(odd)) == [(3, 4)]
    assert collect_sorted_tuples(profiling.describe_schema(odd))[1] == (
        2,
        "empty",
        "bigint",
        True,
    )
    assert collect_sorted_tuples(profiling.count_nulls(odd)) == [(1, 3, 1, 3)]
    assert collect_sorted_tuples(profiling.count_nulls(odd.limit(0))) == [(0, 0, 0, 0)]
    assert collect_sorted_tuples(profiling.find_columns_with_nulls(odd.limit(2))) == [
        ("day", 2),
        ("empty", 2),
    ]


def test_statistics_treat_nan_as_a_value_and_skip_dates(odd):
    numeric_stats, empty_stats, text_stats = collect_sorted_tuples(
        profiling.compute_column_statistics(odd)
    )

    nan = pytest.approx(math.nan, nan_ok=True)
    assert numeric_stats == ("a.b", 2, nan, nan, 1.0, nan, None, None)
    assert empty_stats == ("empty", 0, *[None] * 6)
    assert text_stats == ("text", 2, None, None, None, None, "", "é")
    assert (
        collect_sorted_tuples(
            profiling.compute_column_statistics(odd.limit(0)), "value_count"
        )
        == [(0,)] * 3
    )
    assert ("max", "é") in collect_sorted_tuples(
        profiling.describe_columns(odd.select("text"))
    )


def test_summaries_and_previews_match_full_results(spark, awkward_dir):
    summary_counts = (
        profiles.describe_columns(spark, awkward_dir).where("summary = 'count'").first()
    )
    column_stats = collect_sorted_tuples(
        profiles.profile_column_statistics(spark, awkward_dir)
    )
    assert all(summary_counts[name] == str(count) for name, count, *_ in column_stats)

    preview_df = profiles.silver_preview(spark, awkward_dir)
    trips_df = load_silver_trips(spark, awkward_dir).select(preview_df.columns)
    assert preview_df.intersectAll(trips_df).count() == 10

    first_duplicates_df = audits.first_duplicate_rows(spark, awkward_dir).select(
        *c.TRIP_KEY
    )
    all_duplicates_df = audits.audit_duplicate_rows(spark, awkward_dir).select(
        *c.TRIP_KEY
    )
    assert first_duplicates_df.collect() == all_duplicates_df.take(100)


def test_quartile_rank_error_is_bounded_beyond_sketch_capacity(spark):
    count = 500_000
    df = spark.range(count).selectExpr(
        "double(id * 7919 % 500000) AS x", "double('nan') AS y"
    )
    x_summary, y_summary = collect_sorted_tuples(
        profiling.compute_five_number_summary(df)
    )

    assert x_summary[1:3] == (count, 0) and x_summary[6] == count - 1
    assert x_summary[3:6] == pytest.approx(
        [count / 4, count / 2, 3 * count / 4], abs=0.001 * count
    )
    assert y_summary == ("y", 0, *[None] * 5)


def test_approx_five_number_summary_is_within_tolerance(spark, sample_dir):
    trips_pdf = pd.read_parquet(f"{sample_dir}/trips.parquet")
    actual = collect_sorted_tuples(
        profiles.approx_five_number_summary(spark, sample_dir)
    )

    assert len(actual) == 10
    for name, count, min_value, *quartiles, max_value in actual:
        values = np.sort(trips_pdf[name].dropna())
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            tolerance = count // 1000 + 1
            assert (
                value
                in values[
                    int(quantile * count)
                    - tolerance : int(quantile * count)
                    + tolerance
                ]
            )


def test_approx_distinct_counts_are_within_tolerance(spark, sample_dir):
    composite_keys = {"route": c.ROUTE, "trip_key": c.TRIP_KEY}
    actual = collect_sorted_tuples(profiles.approx_distinct_counts(spark, sample_dir))
    column_exprs = [", ".join(composite_keys.get(name, [name])) for name, *_ in actual]
    counts_sql = ", ".join(
        f"[count(({expr})), count(DISTINCT ({expr}))]" for expr in column_exprs
    )
    exact_counts = run_sql(f"SELECT [{counts_sql}] FROM trips", sample_dir)[0][
        0
    ].as_py()

    assert len(actual) == 21
    for (_, count, estimate), (exact_count, distinct_count) in zip(
        actual, exact_counts
    ):
        assert count == exact_count and estimate == pytest.approx(
            distinct_count, rel=0.05, abs=2
        )


def test_route_sketches_roll_up_to_longer_periods(spark, sample_dir):
    trips_pdf = load_silver_trips(spark, sample_dir).select(c.DATE, *c.ROUTE).toPandas()
    trip_dates = pd.to_datetime(trips_pdf[c.DATE])
    expected = {("all", None): trips_pdf}
    for grain, freq in (("day", "D"), ("week", "W"), ("month", "M")):
        period_starts = trip_dates.dt.to_period(freq).dt.start_time.dt.date
        expected |= {
            (grain, start): period_pdf
            for start, period_pdf in trips_pdf.groupby(period_starts)
        }

    actual = collect_sorted_tuples(profiles.approx_routes_by_period(spark, sample_dir))
    assert len(actual) == len(expected)
    for grain, start, count, route_count in actual:
        period_pdf = expected[grain, start]
        assert count == len(period_pdf)
        assert route_count == pytest.approx(
            len(period_pdf.drop_duplicates(list(c.ROUTE))), rel=0.05, abs=2
        )


def test_frequent_routes_finds_heavy_hitters_beyond_sketch_capacity(spark):
    zone_expr = "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 2100 = 1 THEN -2 WHEN id % 3 = 0 THEN -3 END"
    routes_df = (
        spark.range(600_000)
        .selectExpr(f"coalesce({zone_expr}, id)", "7L")
        .toDF(*c.ROUTE)
    )

    assert collect_sorted_tuples(frequent_routes(routes_df)) == [
        (-3, 7, pytest.approx(199_800, abs=300), 600_000),
        (-1, 7, pytest.approx(600, abs=300), 600_000),
    ]


def test_approx_heavy_routes_are_within_tolerance(spark, sample_dir):
    exact_counts = (
        pd.read_parquet(f"{sample_dir}/trips.parquet").groupby(list(c.ROUTE)).size()
    )
    actual = collect_sorted_tuples(profiles.approx_heavy_routes(spark, sample_dir))

    assert {row[:2] for row in actual} >= set(
        exact_counts[exact_counts >= 0.001 * exact_counts.sum()].index
    )
    for origin, destination, estimate, total in actual:
        assert (
            total == exact_counts.sum()
            and exact_counts[origin, destination] >= 0.0005 * total
        )
        assert abs(estimate - exact_counts[origin, destination]) <= 0.0005 * total


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, sample_dir):
    existing_keys = set(collect_sorted_tuples(load(spark, sample_dir), *c.TRIP_KEY))
    feed_rows = collect_sorted_tuples(
        load(spark, sample_dir, "trip_feed"), c.RECORD_ID, *c.TRIP_KEY
    )
    key_exists = {row[0]: row[1:] in existing_keys for row in feed_rows}

    actual = collect_sorted_tuples(profiles.approx_known_key_screen(spark, sample_dir))
    assert [record_id for record_id, _ in actual] == sorted(key_exists)
    assert all(
        might_contain for record_id, might_contain in actual if key_exists[record_id]
    )
    assert (
        np.mean(
            [
                might_contain
                for record_id, might_contain in actual
                if not key_exists[record_id]
            ]
        )
        < 0.02
    )


def test_bloom_filter_distinguishes_null_positions_and_handles_empty_input(spark):
    keys_df = table(spark, [(None, 1), (1, None), (None, None)], "a long, b long")

    def build_and_probe(existing_df):
        return collect_sorted_tuples(
            probe_filter(keys_df, build_filter(existing_df, "ab"), "ab", "maybe"),
            "maybe",
        )

    assert build_and_probe(keys_df.where("b = 1")) == [(False,), (False,), (True,)]
    assert build_and_probe(keys_df.limit(0)) == [(False,)] * 3


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark):
    stratum_sizes = {None: 100, 1: 1, 2: 101, 3: 25_000}
    df = table(
        spark,
        [(k, i) for k, n in stratum_sizes.items() for i in range(n)],
        "k long, i long",
    )
    sample_df = stratified_sample(df, "k", ["k", "i"], one_in=100)

    sample_counts = collect_sorted_tuples(
        sample_df.groupBy("k", "sample_weight").count()
    )
    assert sample_counts == [
        (None, 100.0, 1),
        (1, 1.0, 1),
        (2, 50.5, 2),
        (3, 100.0, 250),
    ]
    assert_same_rows(
        sample_df, stratified_sample(df.repartition(7), "k", ["k", "i"], one_in=100)
    )


def test_trip_sample_matches_population_distribution(spark, sample_dir):
    trips_pdf = load_silver_trips(spark, sample_dir).toPandas()
    sample_pdf = profiles.stratified_trip_sample(spark, sample_dir).toPandas()

    assert len(sample_pdf.drop(columns="sample_weight").merge(trips_pdf)) == len(
        sample_pdf
    )
    assert sample_pdf.sample_weight.sum() == pytest.approx(len(trips_pdf))
    for name in (c.PICKUP, c.FARE):
        weighted_counts = sample_pdf.groupby(name).sample_weight.sum()
        max_rank_error = (
            trips_pdf.groupby(name)
            .size()
            .sub(weighted_counts, fill_value=0)
            .cumsum()
            .abs()
            .max()
        )
        assert max_rank_error / len(trips_pdf) <= 25 / math.sqrt(len(trips_pdf))


def test_dedup_keeps_one_record_per_trip_key(spark, awkward_dir, reports):
    raw_df = load(spark, awkward_dir)
    deduped_df = audits.dedup_trips(spark, awkward_dir)

    assert deduped_df.exceptAll(raw_df).isEmpty()
    assert_same_rows(
        deduped_df.select(*c.TRIP_KEY), raw_df.select(*c.TRIP_KEY).distinct()
    )
    assert (
        f"removed={raw_df.count() - deduped_df.count()}, remaining={deduped_df.count()}"
        in reports.text
    )
