import math
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from cabtally import CleaningRules
from cabtally import columns as c
from cabtally.analytics import cleaning, quality
from tests.comparison import assert_same_rows, get_executed_plan, collect_sorted_tuples
from tests.records import (
    timestamp_at,
    generate_edge_case_trips,
    to_dataframe,
    make_trip,
)

# Each case holds one record's overrides and its expected rejection stage (None if accepted).
CASES = {
    "ordinary": ({}, None),
    "zero money from a null provider": (
        dict(vendor=None, fare=0.0, tip=0.0, total=0.0),
        None,
    ),
    "lone refund": (dict(vendor=2, fare=-9.0, total=-10.0), None),
    "null tip from the refunding provider": (dict(vendor=2, tip=None), None),
    "NaN tip": (dict(tip=math.nan), None),
    "exactly a day": (dict(seconds=86_400), None),
    "exactly 100 miles at 100 mph": (dict(seconds=3600, miles=100.0), None),
    "speed rounded down to 100": (dict(seconds=1800, miles=50.002), None),
    "null origin": (dict(origin=None), "missing"),
    "NaN fare": (dict(fare=math.nan), "missing"),
    "null total and no distance": (dict(total=None, miles=0.0), "missing"),
    "negative fare": (dict(fare=-9.0), "invalid"),
    "negative tip": (dict(tip=-1.0), "invalid"),
    "negative total": (dict(total=-11.0), "invalid"),
    "negative money from a null provider": (dict(vendor=None, fare=-5.0), "invalid"),
    "null tip": (dict(tip=None), "invalid"),
    "no distance, even for a refund": (dict(vendor=2, miles=0.0), "invalid"),
    "dropoff at pickup": (dict(seconds=0), "invalid"),
    "dropoff before pickup": (dict(seconds=-240), "invalid"),
    "within one clock second": (dict(seconds=0.8), "outlier"),
    "a second over a day": (dict(seconds=86_401), "outlier"),
    "too far": (dict(seconds=10_800, miles=100.01), "outlier"),
    "too fast": (dict(seconds=360, miles=10.01), "outlier"),
}


@pytest.fixture
def cases(spark):
    rows = [
        make_trip(timestamp_at(minutes=index), **overrides, store_and_fwd_flag=name)
        for index, (name, (overrides, _)) in enumerate(CASES.items())
    ]
    return to_dataframe(spark, rows)


def test_records_are_tagged_with_first_failed_stage(cases):
    stage_by_case = dict(
        collect_sorted_tuples(
            cleaning.tag_raw_records(cases), "store_and_fwd_flag", "stage"
        )
    )
    accepted_cases = {
        name
        for (name,) in collect_sorted_tuples(
            cleaning.clean_trips(cases), "store_and_fwd_flag"
        )
    }

    assert stage_by_case == {name: stage for name, (_, stage) in CASES.items()}
    assert accepted_cases == {
        name for name, (_, stage) in CASES.items() if stage is None
    }


def test_funnel_accounts_for_every_row(spark, cases):
    assert collect_sorted_tuples(quality.cleaning_funnel(cases.union(cases))) == [
        (1, "duplicate", 46, 23, 23),
        (2, "missing", 23, 3, 20),
        (3, "invalid", 20, 8, 12),
        (4, "outlier", 12, 4, 8),
    ]
    assert {
        row[2:]
        for row in collect_sorted_tuples(
            quality.cleaning_funnel(to_dataframe(spark, []))
        )
    } == {(0, 0, 0)}


def test_quality_report_includes_outlier_examples(cases):
    valid_df = cleaning.filter_valid_records(cases)
    report = quality.quality_report(valid_df).first()

    assert report[:7] == (12, 4, 8, 1, 1, 1, 1)
    outliers = collect_sorted_tuples(
        cleaning.filter_outlier_rows(valid_df), *quality.OUTLIER_COLUMNS
    )
    assert report.examples and set(map(tuple, report.examples)) <= set(outliers)


def test_speed_is_computed_from_rounded_minutes(spark):
    trips = cleaning.clean_trips(
        to_dataframe(spark, [make_trip(seconds=10, miles=0.1)])
    )

    assert collect_sorted_tuples(trips, c.MINUTES, c.SPEED) == [(0.17, 35.29)]


def test_deduplication_prefers_charge_over_reversal_and_precedes_validation(spark):
    rows = [
        make_trip(timestamp_at(hours=1), vendor=2, total=-12.0),
        make_trip(timestamp_at(hours=1), vendor=2, total=12.0),
        make_trip(timestamp_at(hours=2), total=12.0),
        make_trip(timestamp_at(hours=2), total=math.nan),
        make_trip(timestamp_at(hours=3), passenger_count=1),
        make_trip(timestamp_at(hours=3), passenger_count=None),
    ]

    assert collect_sorted_tuples(
        cleaning.clean_trips(to_dataframe(spark, rows)), c.HOUR, c.TOTAL, c.PASSENGERS
    ) == [
        (13, 12.0, 1),
        (15, 12.0, None),
    ]


def test_cleaning_rules_are_configurable(spark):
    rows = [
        make_trip(vendor=1, total=-1.0),
        make_trip(vendor=2, total=-1.0),
        make_trip(vendor=3, miles=2.5),
    ]
    rules = CleaningRules(refund_vendor=1, max_miles=2)

    assert collect_sorted_tuples(
        cleaning.clean_trips(to_dataframe(spark, rows), rules), c.VENDOR
    ) == [(1,)]


def test_supports_mixed_case_names_alternate_types_and_extra_columns(spark):
    raw_df = to_dataframe(
        spark, [make_trip(datetime(2024, 3, 10, 1, 55), seconds=4200)] * 2
    ).select(
        col(c.VENDOR).cast("int").alias("VendorID"),
        *(col(name).cast("timestamp") for name in (c.PICKUP, c.DROPOFF)),
        col(c.ORIGIN).alias("PULocationID"),
        col(c.DESTINATION).alias("DOLocationID"),
        *cleaning.DEDUP_PRIORITY_COLUMNS,
        expr("map('cab', 7) AS `odd.name`"),
    )
    (row,) = cleaning.clean_trips(raw_df).collect()

    assert list(row.asDict()) == [*raw_df.columns, *c.DERIVED_COLUMNS]
    assert row["odd.name"] == {"cab": 7}
    # Timezone-aware timestamps are instants, so the duration excludes the hour skipped by DST.
    assert row[c.MINUTES] == 10


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(seed=st.integers(0, 10**6), partitions=st.integers(2, 9))
def test_tagging_preserves_rows_and_matches_cleaning_regardless_of_order(
    spark, seed, partitions
):
    raw_df = to_dataframe(
        spark,
        generate_edge_case_trips(300, seed, (None, math.nan, math.inf, -math.inf)),
    )
    tagged_df = cleaning.tag_raw_records(raw_df.repartition(partitions))
    silver_df = cleaning.clean_trips(raw_df)

    assert_same_rows(cleaning.select_accepted(tagged_df), silver_df)
    assert_same_rows(tagged_df.select(raw_df.columns), raw_df)
    assert max(Counter(collect_sorted_tuples(silver_df, *c.TRIP_KEY)).values()) == 1


@pytest.mark.parametrize("wanted", [(), (c.RATE_CODE,), (c.PAYMENT,)])
def test_column_pruning_preserves_values(spark, wanted):
    raw_df = to_dataframe(spark, generate_edge_case_trips(600, seed=3))
    pruned_df = cleaning.clean_trips(cleaning.prune_columns(raw_df, *wanted))

    assert set(wanted) <= set(pruned_df.columns) and "extra" not in pruned_df.columns
    assert_same_rows(pruned_df, cleaning.clean_trips(raw_df).select(pruned_df.columns))


def test_cleaning_prunes_and_partially_deduplicates_before_single_shuffle(
    spark, sample_dir
):
    raw_df = spark.read.parquet(f"{sample_dir}/trips.parquet")
    post_shuffle, pre_shuffle = get_executed_plan(
        cleaning.clean_trips(cleaning.prune_columns(raw_df))
    ).split("Exchange")

    assert "Final" in post_shuffle and "Partial" in pre_shuffle
    assert "PushedFilters: [IsNotNull(" in pre_shuffle
    assert c.PASSENGERS not in pre_shuffle
