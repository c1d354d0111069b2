import math
from datetime import datetime

import pytest

from cabtally import columns as c
from cabtally.analytics import gold, reports
from cabtally.analytics.cleaning import clean_trips
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.records import (
    timestamp_at,
    generate_edge_case_trips,
    to_dataframe,
    table,
    make_trip,
)


def silver(spark, rows):
    return clean_trips(to_dataframe(spark, rows))


@pytest.mark.parametrize("name", sorted(set(gold.GOLD_TABLES) - {"popular_routes"}))
def test_gold_from_base_totals_matches_gold_from_silver(spark, name):
    trips_df = silver(spark, generate_edge_case_trips(300, seed=4, specials=(None,)))
    build = gold.GOLD_TABLES[name]

    assert_same_rows(build(gold.base_totals(trips_df)), build(trips_df))


def test_aggregates_include_refunds_and_ignore_null_tips(spark):
    rows = [
        make_trip(timestamp_at(hours=1), vendor=2, fare=-4.0, tip=None, total=-5.0),
        make_trip(timestamp_at(days=5), fare=10.0, tip=3.0, total=13.0),
    ]
    trips_df = silver(spark, rows)

    summary = gold.overall_summary(trips_df).first()
    assert summary == (
        2,
        8.0,
        3.0,
        2.0,
        10.0,
        3.0,
        timestamp_at(hours=1),
        timestamp_at(days=5),
    )
    avg_tips = collect_sorted_tuples(
        gold.weekend_comparison(trips_df), c.WEEKEND, "avg_tip"
    )
    assert avg_tips == [(False, None), (True, 3.0)]
    assert gold.daily_metrics(trips_df).first()[0] == datetime(2024, 1, 1)


def test_nan_tip_propagates_to_average(spark):
    trips_df = silver(
        spark, [make_trip(), make_trip(timestamp_at(hours=1), tip=math.nan)]
    )

    assert math.isnan(gold.vendor_metrics(trips_df).first().avg_tip)


def test_popular_routes_break_ties_by_lowest_zone_ids(spark):
    routes = [(3, 1), (2, 9), (2, 1), (9, 9), (9, 9)]
    rows = [
        make_trip(timestamp_at(hours=i), origin=a, destination=b)
        for i, (a, b) in enumerate(routes)
    ]

    top_routes = gold.popular_routes(silver(spark, rows), k=3).collect()
    assert [row[:3] for row in top_routes] == [(9, 9, 2), (2, 1, 1), (2, 9, 1)]


def test_key_insights_break_ties_by_sort_order(spark):
    trips_df = silver(
        spark, [make_trip(timestamp_at(hours=-7)), make_trip(timestamp_at(hours=5))]
    )
    insights_df = reports.key_insights(
        gold.hourly_metrics(trips_df), gold.time_of_day_metrics(trips_df)
    )

    assert collect_sorted_tuples(insights_df) == [
        ("busiest_hour", "5:00", 1.0),
        ("highest_fare_hour", "5:00", 10.0),
        ("top_revenue_period", "Afternoon", 12.0),
    ]


def test_summary_and_reports_handle_empty_input(spark):
    trips_df = silver(spark, [])
    comparison_df = reports.weekend_vs_weekday(gold.weekend_comparison(trips_df))

    assert collect_sorted_tuples(gold.overall_summary(trips_df)) == [(0, *[None] * 7)]
    assert (
        collect_sorted_tuples(comparison_df, "weekday", "weekend") == [(None, None)] * 3
    )
    insights_df = reports.key_insights(
        gold.hourly_metrics(trips_df), gold.time_of_day_metrics(trips_df)
    )
    assert insights_df.isEmpty()


def test_vendor_labels(spark):
    schema = "vendorid long, total_trips long, total_revenue double"
    vendors_df = table(spark, [(None, 1, 5e5), (2, 1_234_567, -1e6)], schema)

    assert collect_sorted_tuples(reports.vendor_revenue(vendors_df)) == [
        (None, 0.5, "1 trips"),
        ("2", -1.0, "1,234,567 trips"),
    ]
