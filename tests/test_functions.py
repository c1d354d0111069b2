import math
from datetime import date, datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from cabtally.functions import clock, numbers, trip_columns
from tests.comparison import collect_sorted_tuples
from tests.records import table


def evaluate(spark, column_fn, values, data_type="double"):
    df = table(spark, list(enumerate(values)), f"i int, x {data_type}")
    return [
        value for _, value in collect_sorted_tuples(df.select("i", column_fn(col("x"))))
    ]


def test_round_hundredths_matches_spark_round_at_and_near_midpoints(spark):
    midpoints_df = spark.range(200_000).selectExpr("(id + 0.5D) / 100 AS x")
    neighbours_expr = "array(x, x * (1 - 2e-16), x * (1 + 3e-16), x + 0.005D)"
    neighbours_df = midpoints_df.selectExpr(f"explode({neighbours_expr}) AS x")
    speeds_df = spark.range(400_000).selectExpr(
        "(id % 1000) / 100 / ((id div 1000 + 1) / 100 / 60) x"
    )
    x = col("x")

    assert (
        neighbours_df.union(speeds_df)
        .filter(numbers.round_hundredths(x) != F.round(x, 2))
        .isEmpty()
    )


def test_round_hundredths_preserves_special_values(spark):
    rounded = evaluate(
        spark, numbers.round_hundredths, [0.0, 1e20, math.inf, None, math.nan]
    )

    assert rounded[:4] == [0.0, 1e20, math.inf, None]
    assert math.copysign(1, rounded[0]) == 1 and math.isnan(rounded[4])


def test_duration_equals_rounded_minutes_for_every_second_of_two_days(spark):
    start = lit("2024-03-09 12:00:00").cast("timestamp_ntz")
    minutes = trip_columns.trip_duration_minutes(
        start, start + expr("INTERVAL 1 SECOND * id")
    )

    assert (
        spark.range(-86_400, 172_800)
        .filter(minutes != expr("round(id / 60, 2)"))
        .isEmpty()
    )


def test_whole_seconds_floors_before_and_after_epoch(spark):
    times = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(1970, 1, 1, 0, 0, 1, 900_000),
    ]

    assert evaluate(spark, clock.whole_seconds, times, "timestamp_ntz") == [-1, 1]


def test_clock_functions_ignore_session_timezone_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 1)

    def apply_clock_functions(x):
        round_tripped = clock.from_micros(clock.to_micros(x))
        return struct(
            round_tripped,
            clock.hour_start(x),
            clock.week_start(x),
            clock.month_label(x),
        )

    (actual,) = evaluate(spark, apply_clock_functions, [dst_gap_time], "timestamp_ntz")
    assert tuple(actual) == (
        dst_gap_time,
        datetime(2024, 3, 10, 2),
        date(2024, 3, 4),
        "2024-03",
    )


def test_cents_rounds_half_away_from_zero_and_maps_non_finite_to_null(spark):
    dollars = [0.125, -0.125, 19.99, -0.004, 1.005, -1.115, math.nan, -math.inf, None]

    assert evaluate(spark, numbers.cents, dollars) == [
        13,
        -13,
        1999,
        0,
        101,
        -112,
        *[None] * 3,
    ]


def test_magnitude_bands_preserve_sort_order(spark):
    values = [-1e300, -2.0, -1.0, -5e-324, 0.0, 5e-324, 0.5, 1.0, 1.001, 1e300]
    bands = evaluate(spark, numbers.magnitude_band, values)

    assert bands == sorted(bands) and len(set(bands)) == len(values) - 1


def test_silver_and_gold_time_of_day_differ_only_at_hours_17_and_21(spark):
    silver_labels = evaluate(spark, trip_columns.silver_time_of_day, range(24), "int")
    gold_labels = evaluate(spark, trip_columns.gold_time_of_day, range(24), "int")

    assert "".join(label[0] for label in silver_labels) == "NNNNNNMMMMMMAAAAAEEEENNN"
    assert "".join(label[0] for label in gold_labels) == "NNNNNNMMMMMMAAAAAAEEEENN"


def test_week_starts_on_sunday_and_is_weekend_is_never_null(spark):
    days = [datetime(2024, 1, day) for day in range(7, 14)] + [None]

    day_numbers = evaluate(
        spark, trip_columns.pickup_day_of_week, days, "timestamp_ntz"
    )
    weekend_flags = evaluate(spark, trip_columns.is_weekend, days, "timestamp_ntz")
    assert day_numbers == [1, 2, 3, 4, 5, 6, 7, None]
    assert weekend_flags == [True, False, False, False, False, False, True, False]
