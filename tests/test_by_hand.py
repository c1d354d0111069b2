"""End-to-end query tests on small synthetic datasets with hand-computed expected results."""

import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabtally import columns as c
from cabtally import schemas
from cabtally.queries.catalog import discover_queries
from tests.comparison import collect_sorted_tuples
from tests.records import to_arrow_table, timestamp_at, make_feed_record, make_trip

NAN, INF = math.nan, math.inf
JAN_1 = date(2024, 1, 1)

LOOKUPS = {
    "zones": {
        c.ZONE: [10, 20, 30, 40],
        "borough": ["North", "north", None, "Unknown"],
        "zone_name": ["Field", "Same", "Same", None],
        "service_zone": ["Airport", "Core", None, "Outer"],
    },
    "trip_codes": {
        "code_field": [c.VENDOR, c.RATE_CODE, c.PAYMENT, c.PAYMENT],
        "code_value": [1, 1, 1, 7],
        "code_label": ["One", "Metered", "Card ", "Voucher"],
    },
    "clock_changes": {
        "change_at": [datetime(2023, 11, 5, 2), datetime(2024, 3, 10, 2)],
        "shift_minutes": [-60, 60],
    },
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given trips and feed."""

    def run_query(name, trips=(), feed=()):
        tables = {
            "trips": to_arrow_table(list(trips)),
            "trip_feed": to_arrow_table(list(feed), schemas.FEED),
        }
        for table_name, arrow_table in (
            tables | {k: pa.table(v) for k, v in LOOKUPS.items()}
        ).items():
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def make_distinct_trips(*trip_overrides):
    """Build one trip per set of overrides, one second apart so that their keys are unique."""
    return [
        make_trip(timestamp_at(seconds=i), **overrides)
        for i, overrides in enumerate(trip_overrides)
    ]


def routes(*pairs):
    return make_distinct_trips(
        *(
            {"origin": origin, "destination": destination}
            for origin, destination in pairs
        )
    )


AMOUNT_SIGN_TRIPS = make_distinct_trips(
    {},
    {"tip": 0.0},
    {"tip": None},
    {"tip": NAN},
    {"fare": -1.0, "tip": None},
    {"vendor": 2, "total": -1.0},
    {"vendor": None, "total": -1.0},
)


def test_nan_is_positive_and_zero_or_null_is_not(run):
    assert collect_sorted_tuples(run("positive_money_count", AMOUNT_SIGN_TRIPS)) == [
        (2,)
    ]
    assert collect_sorted_tuples(run("audit_money_signs", AMOUNT_SIGN_TRIPS)) == [
        (None, 1, 0, 1),
        (1, 5, 2, 1),
        (2, 1, 0, 1),
    ]


def test_audits_exclude_refund_vendor_and_null_vendor(run):
    assert collect_sorted_tuples(
        run("audit_negative_money_rows", AMOUNT_SIGN_TRIPS), c.VENDOR, c.FARE
    ) == [(1, -1.0)]
    rows = [make_trip(vendor=2), make_trip(vendor=None), make_trip(origin=None)] * 2 + [
        make_trip()
    ]
    duplicate_keys = run("audit_duplicate_keys_other_vendors", rows)
    assert collect_sorted_tuples(duplicate_keys, c.VENDOR, c.ORIGIN, "count") == [
        (1, None, 2)
    ]


def test_classifies_duplicate_keys(run):
    rows = [make_trip(vendor=1, tip=NAN)] * 2
    rows += [make_trip(vendor=2, total=total) for total in (12.0, -12.0, -12.0)]
    rows += [
        make_trip(vendor=3, total=INF),
        make_trip(vendor=3, total=-INF, passenger_count=None),
    ]

    result = run("duplicate_conflicts", rows).drop(*c.TRIP_KEY)
    assert collect_sorted_tuples(result) == [
        (2, 1, "", "identical"),
        (2, 2, "passenger_count,total_amount", "conflict"),
        (3, 2, "total_amount", "reversal"),
    ]


def test_total_mismatches_are_reported_in_whole_cents(run):
    rows = make_distinct_trips(
        {"total": 1.005, "fare": 1.0, "tip": NAN}, {"total": 11.0}, {"total": NAN}, {}
    )
    rows.append(make_trip(payment_type=None))

    assert collect_sorted_tuples(run("total_mismatch_audit", rows)) == [
        (1, None, 1, 0, 0, 0),
        (1, 1, 3, 2, -99, 100),
    ]


def test_code_lookup_is_scoped_by_field(run):
    rows = [
        make_trip(None, vendor=7, payment_type=7),
        make_trip(origin=99, destination=99, ratecodeid=None),
    ]

    assert collect_sorted_tuples(run("unknown_code_audit", rows)) == [
        (c.DESTINATION, 99, 1, timestamp_at(), timestamp_at()),
        (c.ORIGIN, 99, 1, timestamp_at(), timestamp_at()),
        (c.VENDOR, 7, 1, None, None),
    ]


def test_scorecard_counts_each_issue_independently(run):
    rows = [
        make_trip(),
        make_trip(),
        make_trip(seconds=0, miles=0.0, tip=-1.0),
        make_trip(timestamp_at(hours=1), miles=NAN),
    ]

    assert collect_sorted_tuples(
        run("quality_scorecard", [*rows, make_trip(None)])
    ) == [
        (1, None, 1, 0, 1, 0, 0, 0, 0, 0.0),
        (1, "2024-01", 4, 1, 1, 1, 1, 1, 1, 0.25),
    ]


def test_refund_matches_smallest_covering_charge(run):
    rows = [
        make_trip(total=total) for total in (12.0, 20.0, INF, -12.0, -12.0, -5.0, -25.0)
    ]
    rows += [make_trip(vendor=None), make_trip(vendor=None, total=-1.0)]

    assert collect_sorted_tuples(run("refund_matching", rows).drop(*c.TRIP_KEY)) == [
        (1.0, None, "unmatched"),
        (5.0, 12.0, "partial"),
        (12.0, 12.0, "full"),
        (25.0, None, "unmatched"),
    ]


def test_net_revenue_deduplicates_refunds(run):
    rows = [
        make_trip(vendor=None, total=total) for total in (12.0, -5.0, -5.0, -1.0, -INF)
    ]
    rows += [make_trip(vendor=2, total=total) for total in (-3.0, -4.0)]

    assert collect_sorted_tuples(run("net_revenue_by_day", rows)) == [
        (JAN_1, 2, 900, 1, 600, 300)
    ]


def test_rebuild_diff_reports_added_removed_and_changed_rows(run):
    existing_rows = [
        make_trip(vendor=1),
        make_trip(vendor=2),
        make_trip(vendor=3, tip=NAN),
    ]
    late_rows = [
        make_trip(vendor=1, total=13.0, tip=3.0),
        make_trip(vendor=2, total=NAN),
        existing_rows[2],
        make_trip(vendor=None),
    ]

    result = run(
        "silver_rebuild_diff",
        existing_rows,
        [make_feed_record(1, timestamp_at(), row) for row in late_rows],
    )
    assert collect_sorted_tuples(result.drop(*c.TRIP_KEY)) == [
        ("added", None, None, 12.0),
        ("changed", "tip_amount,total_amount", 12.0, 13.0),
        ("removed", None, 12.0, None),
    ]


def test_feed_delays_exclude_corrections_to_existing_trips(run):
    existing_trip = make_trip(origin=None)
    new_trip = make_trip()
    feed = [
        make_feed_record(1, timestamp_at(days=30), existing_trip),
        make_feed_record(2, timestamp_at(minutes=11), new_trip),
    ]
    feed.append(make_feed_record(3, timestamp_at(days=2), new_trip))

    assert collect_sorted_tuples(run("vendor_feed_delays", [existing_trip], feed)) == [
        (1, 1, 60.0, 60.0, 60.0, 60.0)
    ]


def test_volume_vs_fare_chart_data(run):
    rows = [
        make_trip(timestamp_at(hours=6), fare=30.0),
        make_trip(timestamp_at(hours=5)),
        make_trip(timestamp_at(days=1, hours=5), fare=20.0),
    ]

    hourly = run("report_hourly_volume_vs_fare", rows).collect()
    assert list(map(tuple, hourly)) == [(17, 2, 15.0), (18, 1, 30.0)]
    periods = collect_sorted_tuples(run("report_period_volume_vs_fare", rows))
    assert periods == [("Afternoon", 0.002, 15.0), ("Evening", 0.001, 30.0)]


@pytest.mark.parametrize(
    "name, firsts",
    [
        ("gold_daily_metrics", [datetime(2024, 1, day) for day in (1, 2, 3)]),
        ("gold_hourly_metrics", [2, 7, 12]),
        ("report_hourly_volume_vs_fare", [2, 7, 12]),
        ("gold_popular_routes", [2, 1, 3]),
        ("gold_vendor_metrics", [2, 1, 3]),
    ],
)
def test_output_order_is_independent_of_storage_order(run, monkeypatch, name, firsts):
    def scan_descending(spark, table_name):
        df = spark.read.table(table_name)
        return df.coalesce(1).sortWithinPartitions(df.columns[0], ascending=False)

    monkeypatch.setattr("cabtally.sources.warehouse.scan_table", scan_descending)
    indexed_groups = enumerate([2, 1, 1, 0])
    rows = [
        make_trip(timestamp_at(hours=19 * n, seconds=i), vendor=n + 1, origin=n + 1)
        for i, n in indexed_groups
    ]

    assert [row[0] for row in run(name, rows).collect()] == firsts


def test_cube_distinguishes_null_vendor_from_subtotal(run):
    rows = [
        make_trip(vendor=None),
        make_trip(timestamp_at(hours=5), vendor=2, tip=None, origin=20, destination=10),
    ]

    cube = run("metrics_cube", rows).filter("rollup_level IN (3, 6)")
    assert collect_sorted_tuples(
        cube, "rollup_level", c.VENDOR, c.DAY_PART, "avg_tip", "route_count"
    ) == [
        (3, None, None, 2.0, 1),
        (3, 2, None, None, 1),
        (6, None, "Afternoon", 2.0, 2),
    ]


def test_trend_windows_use_calendar_days_not_rows(run):
    rows = [
        make_trip(timestamp_at(days=day, seconds=i))
        for i, day in enumerate([24, 24, 30, 31])
    ]

    result = run("daily_trend", rows)
    assert collect_sorted_tuples(
        result, c.DATE, "trips_7d", "month_to_date_revenue", "week_ratio"
    ) == [
        (date(2024, 1, 25), 2, 24.0, None),
        (date(2024, 1, 31), 3, 36.0, None),
        (date(2024, 2, 1), 2, 12.0, 0.5),
    ]


def test_tied_vendors_share_rank_and_ratio_is_null_after_missing_month(run):
    day_vendor_pairs = [(0, 1), (0, None), (31, None), (32, None), (62, 1)]

    result = run(
        "vendor_monthly_share",
        [
            make_trip(timestamp_at(days=day), vendor=vendor)
            for day, vendor in day_vendor_pairs
        ],
    )
    assert collect_sorted_tuples(result.drop("total_trips", "total_revenue")) == [
        ("2024-01", None, 0.5, 1, None),
        ("2024-01", 1, 0.5, 1, None),
        ("2024-02", None, 1.0, 1, 2.0),
        ("2024-03", 1, 1.0, 1, None),
    ]


def test_demand_grid_is_dense_and_speed_is_ratio_of_sums(run):
    cells = collect_sorted_tuples(
        run(
            "weekday_hour_demand",
            [make_trip(), make_trip(timestamp_at(days=7), seconds=3000, miles=1.0)],
        )
    )

    assert len(cells) == 168
    assert [cell for cell in cells if cell[2:] != (0, 0, None, None)] == [
        (2, 12, 2, 2, 10.0, 3.0)
    ]


def test_revenue_breakdown_reports_residual_as_unexplained(run):
    result = run(
        "monthly_revenue_breakdown", [make_trip(total=20.0, extra=NAN)]
    ).filter("cents != 0")

    assert collect_sorted_tuples(result.drop(c.MONTH)) == [
        (c.FARE, 1000, 0.5),
        (c.TIP, 200, 0.1),
        ("unexplained", 800, 0.4),
    ]


def test_drift_is_max_cdf_difference_between_consecutive_months(run):
    tips = [
        (0, 1.0),
        (1, 2.0),
        (2, NAN),
        (31, 2.0),
        (32, 2.0),
        (33, 3.0),
        (34, 3.0),
        (95, 9.0),
    ]

    result = run(
        "monthly_distribution_drift",
        [make_trip(timestamp_at(days=day), tip=tip) for day, tip in tips],
    )
    assert collect_sorted_tuples(result.filter("measure_name LIKE '%amount'")) == [
        (c.FARE, "2024-02", 4, 3, 0.0),
        (c.TIP, "2024-02", 4, 2, 0.5),
    ]


def test_tipping_distance_buckets_include_lower_bound(run):
    rows = make_distinct_trips({"tip": 0.0}, {"tip": 5.0}, {"tip": NAN}, {"fare": 0.0})
    rows.append(make_trip(timestamp_at(hours=1), miles=10.0, payment_type=None))

    assert collect_sorted_tuples(run("tipping_by_payment", rows)) == [
        (None, "long", None, 1, 1, 0.2, 0.2),
        (1, "medium", "Card ", 2, 1, 0.25, 0.0),
    ]


def test_fare_at_iqr_threshold_is_not_an_outlier(run):
    fares = [6.99, 7.0, *[10.0] * 4, *[11.0] * 4, 14.0, 14.01]
    low_volume_trips = [{"origin": 20, "fare": fare} for fare in (1.0, 1.0, 1.0, 500.0)]

    result = run(
        "fare_outliers_by_route",
        make_distinct_trips(*({"fare": fare} for fare in fares), *low_volume_trips),
    )
    assert collect_sorted_tuples(result.drop(*c.TRIP_KEY)) == [
        (6.99, 10.0, 11.0, "low"),
        (14.01, 10.0, 11.0, "high"),
    ]


def test_zone_metrics_include_zones_from_lookup_and_trips(run):
    assert collect_sorted_tuples(
        run("zone_metrics", routes((10, 10), (10, 99))).filter("locationid != 40")
    ) == [
        (10, "North", "Field", 2, 1, 24.0, 10.0, 2),
        (20, "north", "Same", 0, 0, 0.0, None, 0),
        (30, None, "Same", 0, 0, 0.0, None, 0),
        (99, None, None, 0, 1, 0.0, None, 0),
    ]


def test_unmatched_and_null_boroughs_are_grouped_with_unknown(run):
    assert collect_sorted_tuples(
        run("borough_flows", routes((10, 20), (10, 30), (10, 40), (10, 99)))
    ) == [
        ("North", "Unknown", 3, 36.0, 10.0, 0.75),
        ("North", "north", 1, 12.0, 10.0, 0.25),
    ]


def test_dropoffs_are_bucketed_by_dropoff_time(run):
    rows = [
        make_trip(timestamp_at(hours=11, minutes=50), destination=10),
        make_trip(timestamp_at(hours=10)),
    ]

    assert collect_sorted_tuples(
        run("airport_hourly_traffic", rows).drop(c.ZONE, "zone_name")
    ) == [
        (0, 0, 1, 1),
        (22, 1, 0, -1),
        (23, 1, 0, -1),
    ]
    assert collect_sorted_tuples(
        run("zone_hourly_net_flow", rows).filter("locationid = 10").drop(c.ZONE)
    ) == [
        (timestamp_at(hours=10), 1, 0, -1, -1),
        (timestamp_at(hours=11), 1, 0, -1, -2),
        (timestamp_at(hours=12), 0, 1, 1, 1),
    ]


def test_top_destination_shares_use_all_trips_from_origin(run):
    result = run(
        "top_destinations_per_zone", routes((1, 9), (1, 9), (1, 3), (1, 1), (1, 2))
    )

    assert collect_sorted_tuples(
        result, "destination_rank", c.DESTINATION, "origin_share"
    ) == [
        (1, 9, 0.4),
        (2, 1, 0.2),
        (3, 2, 0.2),
    ]


def test_route_cumulative_totals_follow_rank_order(run):
    assert collect_sorted_tuples(
        run("route_concentration", routes((2, 1), (2, 1), (1, 2), (3, 3), (1, 4)))
    ) == [
        (1, 2, 1, 2, 0.6, 36.0, 2),
        (1, 4, 1, 3, 0.8, 48.0, 0),
        (2, 1, 2, 1, 0.4, 24.0, 1),
        (3, 3, 1, 4, 1.0, 60.0, 1),
    ]


def test_duration_percentiles_are_not_interpolated(run):
    rows = [
        make_trip(timestamp_at(hours=5), seconds=60 * minutes)
        for minutes in (10, 20, 30, 50)
    ]

    assert collect_sorted_tuples(run("route_duration_percentiles", rows)) == [
        (10, 20, "Evening", 4, 20.0, 50.0, 2.5)
    ]


def test_trip_counts_in_four_sliding_windows_across_midnight(run):
    before_midnight = make_trip(timestamp_at(hours=11, minutes=59), origin=30)
    after_midnight = make_trip(timestamp_at(hours=12, minutes=30), origin=99)
    records = [
        after_midnight,
        before_midnight,
        before_midnight | {c.TOTAL: 1.0},
        make_trip(origin=None),
    ]

    feed = [
        make_feed_record(i, timestamp_at(days=i), row) for i, row in enumerate(records)
    ]
    result = collect_sorted_tuples(
        run("stream_borough_sliding_demand", feed=feed).drop("window_end")
    )
    counts = enumerate([1, 1, 1, 2, 1, 1, 1])
    assert result == [
        ("Unknown", timestamp_at(hours=11, minutes=15 * step), count)
        for step, count in counts
    ]


def test_corrects_trip_duration_across_dst_transitions(run):
    spring_pickup = datetime(2024, 3, 10, 1, 50)
    fall_pickup = datetime(2023, 11, 5, 1, 50)
    rows = [
        make_trip(spring_pickup, seconds=70 * 60),
        make_trip(spring_pickup, seconds=69 * 60),
        make_trip(spring_pickup, seconds=71 * 60, miles=30.0),
        make_trip(fall_pickup, seconds=-45 * 60),
        make_trip(fall_pickup, seconds=0),
        make_trip(fall_pickup, seconds=20 * 60),
        make_trip(fall_pickup.replace(hour=0), seconds=70 * 60),
    ]

    result = run("clock_change_repair", rows)
    assert result.columns == [
        *schemas.TRIPS.names,
        *c.DERIVED_COLUMNS,
        "correction_minutes",
    ]
    assert collect_sorted_tuples(
        result, c.DROPOFF, c.MINUTES, "correction_minutes"
    ) == [
        (rows[3][c.DROPOFF], 15.0, 60),
        (rows[6][c.DROPOFF], 130.0, 60),
        (rows[5][c.DROPOFF], 20.0, 0),
        (rows[1][c.DROPOFF], 69.0, 0),
        (rows[0][c.DROPOFF], 10.0, -60),
    ]


def test_surge_spans_midnight_and_baseline_includes_zero_counts(run):
    counts = {
        (0, 10): 9,
        (0, 11): 12,
        (0, 12): 10,
        (7, 11): 8,
        (7, 12): 1,
        (14, 3): 1,
        (99, 0): 20,
    }
    rows = [
        make_trip(timestamp_at(days=d, hours=h, seconds=i))
        for (d, h), n in counts.items()
        for i in range(n)
    ]

    assert collect_sorted_tuples(
        run("zone_demand_surges", rows).filter("total_trips > 8").drop(c.ORIGIN)
    ) == [
        (timestamp_at(hours=10), 9, 0.0, None, None),
        (timestamp_at(hours=11), 12, 4.0, timestamp_at(hours=11), 2),
        (timestamp_at(hours=12), 10, 1.0, timestamp_at(hours=11), 2),
        (timestamp_at(days=99), 20, None, None, None),
    ]


def test_warehouse_report_end_to_end(run, reports):
    result = collect_sorted_tuples(
        run("warehouse_report", [make_trip(timestamp_at(hours=-3), vendor=None)])
    )

    assert result == [
        ("hourly_volume_vs_fare", "9", "avg_fare", 10.0),
        ("hourly_volume_vs_fare", "9", "total_trips", 1.0),
        ("key_insights", "9:00", "busiest_hour", 1.0),
        ("key_insights", "9:00", "highest_fare_hour", 10.0),
        ("key_insights", "Morning", "top_revenue_period", 12.0),
        ("period_volume_vs_fare", "Morning", "avg_fare", 10.0),
        ("period_volume_vs_fare", "Morning", "trips_thousands", 0.001),
        ("vendor_revenue", "null", "revenue_millions", 0.000012),
        ("vendor_revenue", "null", "total_trips", 1.0),
        ("weekend_vs_weekday", "Weekday", "avg_distance", 2.0),
        ("weekend_vs_weekday", "Weekday", "avg_fare", 10.0),
        ("weekend_vs_weekday", "Weekday", "avg_tip", 2.0),
        ("weekend_vs_weekday", "Weekend", "avg_distance", None),
        ("weekend_vs_weekday", "Weekend", "avg_fare", None),
        ("weekend_vs_weekday", "Weekend", "avg_tip", None),
    ]
    assert "Morning brings in the most: $12.00." in reports.text


def test_gold_is_published_in_the_default_format(spark, run):
    result = run("gold_catalog_publish", [make_trip()])

    assert result.count() == 14
    assert collect_sorted_tuples(
        result.filter("table_name IN ('summary', 'popular_routes')")
    ) == [
        (run_number, table_name, file_format, 1, column_count, 1, revenue)
        for run_number, file_format in ((1, "parquet"), (2, "orc"))
        for table_name, column_count, revenue in (
            ("popular_routes", 5, None),
            ("summary", 8, 12.0),
        )
    ]
    assert spark.conf.get("spark.sql.sources.default") == "parquet"


def test_compaction_merges_hourly_files_into_one_per_day(run):
    feed = [
        make_feed_record(1, timestamp_at(hours=hour), make_trip(remark="é"))
        for hour in (0, 0, 1, 2)
    ]
    feed.append(make_feed_record(2, timestamp_at(days=1), make_trip()))

    assert collect_sorted_tuples(
        run("bronze_compaction", feed=feed).drop("bytes_after")
    ) == [
        (JAN_1, 4, 8, 3, 1),
        (date(2024, 1, 2), 1, 0, 1, 1),
    ]


def test_delivery_rollback_reports_daily_changes(run):
    bad_delivery_time = datetime(2024, 4, 5, 23)
    next_delivery_time = datetime(2024, 4, 6)
    records = [make_trip(total=50.0), make_trip(timestamp_at(days=1)), make_trip(None)]
    feed = [
        make_feed_record(record_id, bad_delivery_time, row)
        for record_id, row in enumerate(records)
    ]
    feed += [feed[0], make_feed_record(9, next_delivery_time, make_trip(total=20.0))]

    assert collect_sorted_tuples(run("delivery_rollback", [make_trip()], feed)) == [
        (None, 1, 0, 0, 0, 0.0, 0, 0.0),
        (JAN_1, 1, 2, 1, 1, 50.0, 1, 20.0),
        (date(2024, 1, 2), 1, 0, 0, 1, 12.0, 0, 0.0),
    ]
