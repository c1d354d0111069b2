"""Tests for merges, reloads and backfills of warehouse tables."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from cabtally import columns as c
from cabtally import schemas
from cabtally.analytics.cleaning import clean_trips
from cabtally.analytics.gold import GOLD_TABLES, daily_metrics
from cabtally.plans import merges
from cabtally.plans.backfill import ARCHIVE_QUARANTINE, backfill_archive
from cabtally.plans.bronze import (
    BRONZE,
    add_delivery,
    read_bronze_records,
    build_dated_bronze,
)
from cabtally.plans.gold import DAILY, refresh_daily_metrics, refresh_gold
from cabtally.plans.rollback import roll_back_delivery
from cabtally.plans.silver import SILVER, build_monthly_silver, reload_month
from cabtally.sources.archive import convert_archive, find_malformed_records
from tests.comparison import (
    assert_same_rows,
    get_data_file_mtimes,
    collect_sorted_tuples,
)
from tests.metrics import measure
from tests.records import (
    make_legacy_trip,
    timestamp_at,
    to_dataframe,
    generate_valid_trips,
    make_feed_record,
    table,
    make_trip,
)

HISTORICAL_TRIPS = [
    make_trip(timestamp_at(days=0)),
    make_trip(timestamp_at(days=1)),
    make_trip(timestamp_at(days=2)),
    make_trip(timestamp_at(days=3), total=99.0, miles=0.0),
]
LATE_TRIPS = [
    make_trip(timestamp_at(days=1), total=15.0),
    make_trip(timestamp_at(days=2), total=math.nan),
    make_trip(timestamp_at(days=3)),
    make_trip(timestamp_at(days=4)),
    make_trip(None),
]


@pytest.fixture
def codes(spark):
    rows = [
        ("payment_type", 7, " CARD "),
        ("payment_type", 1, "Card"),
        ("payment_type", 3, "Été"),
    ]
    rows.append(("vendorid", 0, "Card"))
    return table(spark, rows, "code_field string, code_value long, code_label string")


def test_merge_inserts_updates_deletes_and_skips_superseded_records(spark, warehouse):
    merges.build_mergeable_silver(warehouse, to_dataframe(spark, HISTORICAL_TRIPS))
    partition_mtimes = get_data_file_mtimes(
        f"{warehouse.path(SILVER)}/pickup_date=2024-01-01"
    )

    merges.merge_into_silver(warehouse, to_dataframe(spark, LATE_TRIPS))
    assert collect_sorted_tuples(warehouse.read(SILVER), c.PICKUP, c.TOTAL) == [
        (timestamp_at(days=0), 12.0),
        (timestamp_at(days=1), 15.0),
        (timestamp_at(days=4), 12.0),
    ]
    assert partition_mtimes and partition_mtimes == get_data_file_mtimes(
        f"{warehouse.path(SILVER)}/pickup_date=2024-01-01"
    )

    mtimes_after_merge = get_data_file_mtimes(warehouse.location)
    merges.merge_into_silver(
        warehouse, to_dataframe(spark, LATE_TRIPS + HISTORICAL_TRIPS)
    )
    assert mtimes_after_merge == get_data_file_mtimes(warehouse.location)


@pytest.mark.parametrize(
    "build, merge, name",
    [
        (merges.build_mergeable_silver, merges.merge_into_silver, SILVER),
        (merges.build_latest_records, merges.upsert_corrections, merges.LATEST),
    ],
)
def test_merge_shuffles_batch_instead_of_whole_partition(
    spark, warehouse, build, merge, name
):
    build(warehouse, generate_valid_trips(spark, 20_000))
    late_records = [
        make_feed_record(
            n, timestamp_at(), make_trip(timestamp_at(milliseconds=n), total=15.0)
        )
        for n in range(-4, 6)
    ]

    metrics = measure(
        spark, lambda: merge(warehouse, to_dataframe(spark, late_records, schemas.FEED))
    )

    assert metrics.rows_shuffled < 100
    assert collect_sorted_tuples(warehouse.read(name).groupBy(c.TOTAL).count()) == [
        (12.0, 19_995),
        (15.0, 10),
    ]


def test_rollback_removes_delivery_from_all_layers(spark, warehouse):
    faulty_batch = [*LATE_TRIPS, make_trip(timestamp_at(days=3), total=100.0)]
    next_batch = [make_trip(timestamp_at(days=1), total=13.0)]
    final_batch = [
        make_trip(timestamp_at(days=2), total=14.0),
        make_trip(timestamp_at(days=3)),
    ]
    warehouse.replace(BRONZE, to_dataframe(spark, HISTORICAL_TRIPS))
    add_delivery(warehouse, to_dataframe(spark, faulty_batch), "faulty")
    add_delivery(warehouse, to_dataframe(spark, next_batch))
    merges.build_mergeable_silver(warehouse, read_bronze_records(warehouse))
    refresh_gold(warehouse, warehouse.read(SILVER), [])

    assert roll_back_delivery(warehouse, "faulty") == len(faulty_batch)
    remaining_df = to_dataframe(spark, HISTORICAL_TRIPS + next_batch)
    assert_same_rows(read_bronze_records(warehouse), remaining_df)
    assert_same_rows(warehouse.read(SILVER), clean_trips(remaining_df))
    for name, build in GOLD_TABLES.items():
        assert_same_rows(warehouse.read(name), build(warehouse.read(SILVER)))

    mtimes = get_data_file_mtimes(warehouse.location)
    assert roll_back_delivery(
        warehouse, "faulty"
    ) == 0 and mtimes == get_data_file_mtimes(warehouse.location)
    merges.merge_into_silver(warehouse, to_dataframe(spark, final_batch))
    assert_same_rows(
        warehouse.read(SILVER),
        clean_trips(to_dataframe(spark, HISTORICAL_TRIPS + next_batch + final_batch)),
    )


def test_month_reload_and_daily_refresh_avoid_full_scan(spark, warehouse):
    trips_per_day = 20_000
    february_df = to_dataframe(spark, [make_trip(timestamp_at(days=40))])
    build_dated_bronze(
        warehouse,
        generate_valid_trips(spark, 20 * trips_per_day, days=20).union(february_df),
    )
    build_monthly_silver(warehouse, february_df)
    days = [date(2024, 1, 5), date(2024, 1, 6)]

    def refresh():
        refresh_daily_metrics(
            warehouse, clean_trips(read_bronze_records(warehouse, days)), days
        )

    assert (
        measure(
            spark, lambda: reload_month(warehouse, february_df, "2024-02")
        ).rows_read
        < 10
    )
    # Parquet skips data at page level, so the first and last pages read also include other days.
    assert measure(spark, refresh).rows_read <= 4 * trips_per_day
    assert (
        collect_sorted_tuples(warehouse.read(DAILY), "total_trips")
        == [(trips_per_day,)] * 2
    )


def test_merge_retry_after_failed_overwrite_loses_no_data(
    spark, warehouse, monkeypatch
):
    history = [*HISTORICAL_TRIPS, make_trip(timestamp_at(days=1, hours=1))]
    merges.build_mergeable_silver(warehouse, to_dataframe(spark, history))

    def truncate_partition_and_fail(name, rows, column):
        warehouse.overwrite_partition(name, rows.limit(0), column, date(2024, 1, 2))
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "overwrite_partitions", truncate_partition_and_fail)
        merges.merge_into_silver(warehouse, to_dataframe(spark, LATE_TRIPS))

    merges.merge_into_silver(warehouse, to_dataframe(spark, LATE_TRIPS))
    assert_same_rows(
        warehouse.read(SILVER), clean_trips(to_dataframe(spark, history + LATE_TRIPS))
    )


def test_merge_requires_mergeable_silver_table(spark, warehouse):
    warehouse.replace(SILVER, clean_trips(to_dataframe(spark, HISTORICAL_TRIPS)))

    with pytest.raises(ValueError, match="build_mergeable_silver"):
        merges.merge_into_silver(warehouse, to_dataframe(spark, LATE_TRIPS))


def test_daily_refresh_removes_days_without_trips(spark, warehouse):
    warehouse.replace(
        DAILY, daily_metrics(clean_trips(to_dataframe(spark, HISTORICAL_TRIPS)))
    )
    days = [date(2024, 1, day) for day in (2, 3, 4, 5)]

    for _ in range(2):
        refresh_daily_metrics(
            warehouse,
            clean_trips(to_dataframe(spark, HISTORICAL_TRIPS + LATE_TRIPS)),
            [*days, None],
        )
        assert collect_sorted_tuples(
            warehouse.read(DAILY), c.DATE, "total_revenue", "refreshed"
        ) == [
            (datetime(2024, 1, 1), 12.0, False),
            (datetime(2024, 1, 2), 15.0, True),
            (datetime(2024, 1, 5), 12.0, True),
        ]


def test_incremental_gold_refresh_matches_full_rebuild(spark, warehouse):
    before_df, after_df = (
        clean_trips(to_dataframe(spark, rows))
        for rows in (HISTORICAL_TRIPS, HISTORICAL_TRIPS + LATE_TRIPS)
    )
    days = [date(2024, 1, day) for day in (2, 3, 4, 5)]

    refresh_gold(warehouse, before_df, [])
    refresh_gold(warehouse, after_df.filter(col(c.DATE).isin(days)), days)
    for name, build in GOLD_TABLES.items():
        assert_same_rows(warehouse.read(name), build(after_df))


def test_reload_month_can_empty_partition_without_rewriting_others(spark, warehouse):
    history = [make_trip(), make_trip(timestamp_at(days=40))]
    build_dated_bronze(warehouse, to_dataframe(spark, history))
    build_monthly_silver(warehouse, to_dataframe(spark, history))
    january_mtimes = get_data_file_mtimes(
        f"{warehouse.path(SILVER)}/pickup_month=2024-01"
    )

    late_trips = [
        make_trip(timestamp_at(days=40), total=99.0, miles=0.0),
        make_trip(timestamp_at(days=1)),
    ]
    reload_month(warehouse, to_dataframe(spark, late_trips), "2024-02")
    assert collect_sorted_tuples(warehouse.read(SILVER), c.MONTH) == [("2024-01",)]
    assert january_mtimes and january_mtimes == get_data_file_mtimes(
        f"{warehouse.path(SILVER)}/pickup_month=2024-01"
    )


def test_upsert_keeps_latest_record_regardless_of_arrival_order(spark, warehouse):
    merges.build_latest_records(
        warehouse,
        to_dataframe(
            spark, [make_trip(), make_trip(None), make_trip(timestamp_at(days=9))]
        ),
    )
    voided_trip = make_trip(total=None, remark="void")
    newer_records = [
        make_feed_record(2, timestamp_at(days=1), voided_trip),
        make_feed_record(3, timestamp_at(), make_trip(None)),
    ]
    older_records = [
        make_feed_record(1, timestamp_at(days=1), make_trip(total=50.0)),
        make_feed_record(9, timestamp_at(), make_trip(total=60.0)),
    ]

    for feed in (newer_records, older_records + newer_records):
        merges.upsert_corrections(warehouse, to_dataframe(spark, feed, schemas.FEED))
        assert collect_sorted_tuples(
            warehouse.read(merges.LATEST), c.PICKUP, c.RECORD_ID, c.TOTAL, "remark"
        ) == [
            (None, 3, 12.0, None),
            (timestamp_at(), 2, None, "void"),
            (timestamp_at(days=9), None, 12.0, None),
        ]


def test_archive_parses_only_valid_timestamps_in_exact_format(spark, codes):
    # Synthetic timestamps, deliberately malformed for this test.
    malformed_timestamps = [
        "2023-09-31 08:00:00",
        "2023-02-29 08:00:00",
        "2023-07-01 24:00:00",
        "2023-07-01 08:00:60",
        "0000-01-01 00:00:00",
        "2023-07-01 08",
        "2023-7-01 08:00:00",
        "2023-07-01T08:00:00",
        "2023-07-01 08:00:00\n",
        "\t2023-07-01 08:00:00",
        "2023-07-01 08:00:00,0,0",
    ]
    rows = [
        make_legacy_trip(text)
        for text in (*malformed_timestamps, None, "  ", " 2024-03-10 02:30:00  ")
    ]
    archive_df = to_dataframe(spark, rows, schemas.ARCHIVE)

    assert collect_sorted_tuples(
        find_malformed_records(archive_df), c.PICKUP
    ) == sorted((x,) for x in malformed_timestamps)
    converted = collect_sorted_tuples(convert_archive(archive_df, codes), c.PICKUP)
    assert converted == [(None,), (None,), (datetime(2024, 3, 10, 2, 30),)]


def test_archived_numbers_and_labels_convert_or_become_null(spark, codes):
    values = [
        (2.0, "card "),
        (2.5, "éTé"),
        (math.nan, "ÉTé"),
        (2.0**63, ""),
        (-(2.0**63), None),
    ]
    rows = [
        make_legacy_trip(vendorid=i, passenger_count=count, payment_type=label)
        for i, (count, label) in enumerate(values)
    ]
    converted_df = convert_archive(to_dataframe(spark, rows, schemas.ARCHIVE), codes)

    assert converted_df.dtypes == to_dataframe(spark, []).dtypes
    assert collect_sorted_tuples(
        converted_df, c.VENDOR, c.PASSENGERS, c.PAYMENT, c.TIP
    ) == [
        (0, 2, 1, 0.07),
        (1, None, None, 0.07),
        (2, None, 3, 0.07),
        (3, None, None, 0.07),
        (4, -(2**63), None, 0.07),
    ]


def test_backfill_is_idempotent(spark, warehouse, codes):
    warehouse.replace(BRONZE, to_dataframe(spark, HISTORICAL_TRIPS))
    archive_df = to_dataframe(
        spark,
        [make_legacy_trip(), make_legacy_trip(), make_legacy_trip("n/a")],
        schemas.ARCHIVE,
    )

    for _ in range(2):
        assert backfill_archive(warehouse, archive_df, codes).count() == 2
        assert warehouse.read(BRONZE).count() == len(HISTORICAL_TRIPS) + 2
        assert collect_sorted_tuples(warehouse.read(ARCHIVE_QUARANTINE), "reason") == [
            ("unreadable pickup time",)
        ]

    with pytest.raises(ValueError, match="extra is absent.*fee is int"):
        backfill_archive(
            warehouse, archive_df.drop("extra").withColumn("fee", lit(1)), codes
        )
