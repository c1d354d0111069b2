"""Time boundary tests for fleet and provider analytics, with hand-computed expected values."""

from datetime import date

import pytest

from cabtally import columns as c
from cabtally.analytics import fleet, providers
from cabtally.analytics.cleaning import clean_trips
from tests.comparison import collect_sorted_tuples
from tests.records import timestamp_at, to_dataframe, table, make_trip


def make_silver_df(spark, rows):
    return clean_trips(to_dataframe(spark, rows))


def test_peak_concurrency_uses_half_open_intervals_and_splits_at_midnight(spark):
    rows = [
        make_trip(timestamp_at(), seconds=600),
        make_trip(timestamp_at(minutes=10), seconds=600),
        make_trip(timestamp_at(hours=11), seconds=3600),
        make_trip(timestamp_at(days=2, hours=11), seconds=3601),
    ]

    assert collect_sorted_tuples(
        fleet.peak_concurrent_trips(make_silver_df(spark, rows))
    ) == [
        (date(2024, 1, 1), 1, timestamp_at()),
        (date(2024, 1, 3), 1, timestamp_at(days=2, hours=11)),
        (date(2024, 1, 4), 1, timestamp_at(days=2, hours=12)),
    ]


def test_busiest_window_is_end_exclusive_and_breaks_ties_by_earliest_start(spark):
    times = [
        timestamp_at(),
        timestamp_at(minutes=60),
        timestamp_at(minutes=100),
        timestamp_at(minutes=159, seconds=59.9),
        timestamp_at(minutes=160),
    ]
    rows = [make_trip(time) for time in times] + [
        make_trip(times[2], vendor=2, total=-2.0)
    ]

    assert collect_sorted_tuples(fleet.busiest_window(make_silver_df(spark, rows))) == [
        (10, times[1], 3, 22.0)
    ]


def test_simultaneous_dropoffs_match_same_next_pickup(spark):
    simultaneous_dropoffs = [
        make_trip(
            timestamp_at(seconds=i), dropoff=timestamp_at(hours=1), destination=zone
        )
        for zone in (21, 22, 23)
        for i in range(400)
    ]
    pickups = [
        make_trip(timestamp_at(hours=1), origin=21),
        make_trip(timestamp_at(days=30, hours=1, seconds=0.5), origin=22),
    ]

    waits_df = fleet.next_pickup_wait(
        make_silver_df(spark, simultaneous_dropoffs + pickups)
    )
    assert collect_sorted_tuples(
        waits_df.groupBy(c.DESTINATION, "wait_seconds").count()
    ) == [
        (20, None, 2),
        (21, 0.0, 400),
        (22, 30 * 86_400 + 0.5, 400),
        (23, None, 400),
    ]


def test_reporting_gaps_exceed_six_hours_and_exclude_boundary_trips(spark):
    start = timestamp_at(hours=6)
    end = timestamp_at(hours=12, microseconds=1)
    vendor_trips = [make_trip(time) for time in (timestamp_at(), start, end)]
    other_vendor_trips = [
        make_trip(time, vendor=2)
        for time in (
            start,
            timestamp_at(hours=9),
            timestamp_at(hours=9),
            timestamp_at(hours=12),
            end,
        )
    ]

    gaps_df = providers.reporting_gaps(
        to_dataframe(
            spark,
            [
                *vendor_trips,
                *other_vendor_trips,
                make_trip(timestamp_at(hours=8), vendor=None),
            ],
        )
    )
    assert collect_sorted_tuples(gaps_df.drop("gap_hours")) == [(1, start, end, 3)]


def test_low_volume_days_are_relative_to_other_vendors(spark):
    daily_counts = {1: [100, 100, 10, 100, 0], 2: [100, 100, 10, 20, 100]}
    rows = [
        make_trip(timestamp_at(days=day), vendor=vendor)
        for vendor, counts in daily_counts.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]

    actual = collect_sorted_tuples(
        providers.low_volume_days(to_dataframe(spark, rows)),
        c.VENDOR,
        c.DATE,
        "row_count",
    )
    assert actual == [(1, date(2024, 1, 5), 0), (2, date(2024, 1, 4), 20)]


def test_low_volume_days_flags_only_large_drops_at_high_volume(spark):
    daily_counts = [(1, day, 500_000) for day in range(4)]
    daily_counts += [(2, 0, 500_000), (2, 1, 495_000), (2, 2, 250_000), (2, 3, 500_000)]
    rows = [
        (vendor, timestamp_at(days=day), count) for vendor, day, count in daily_counts
    ]
    counts_df = table(
        spark, rows, f"{c.VENDOR} long, {c.PICKUP} timestamp_ntz, rows int"
    )

    actual_df = providers.low_volume_days(
        counts_df.selectExpr("*", "explode(sequence(1, rows))")
    )
    assert collect_sorted_tuples(actual_df, c.VENDOR, "row_count", "expected_rows") == [
        (2, 250_000, pytest.approx(1_495_000 / 3))
    ]
