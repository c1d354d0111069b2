"""Exact distribution statistics for the fares, tips, distances and durations of silver trips."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from cabtally import columns as c
from cabtally.functions.clock import month_label, month_start
from cabtally.functions.numbers import cents, is_finite, is_positive, magnitude_band
from cabtally.operators.correlation import compute_correlations
from cabtally.operators.joins import join_on
from cabtally.operators.quantiles import MEDIAN, exact_quantiles
from cabtally.operators.running import add_running_totals
from cabtally.sources.scratch import materialize


def has_usable_tip() -> Column:
    """Check that the fare is positive and the tip is finite and non-negative."""
    return is_positive(c.FARE) & is_finite(c.TIP) & (col(c.TIP) >= 0)


def fare_outliers_by_route(
    silver: DataFrame, min_trips: int = 5, iqr_factor: int = 3
) -> DataFrame:
    """Return paid trips whose fare is more than ``iqr_factor`` IQRs outside its route's quartiles.

    Cleaning does not cap amounts, so mistyped fares show up here. Amounts are compared in cents.
    """
    paid_trips = silver.filter(is_positive(c.FARE)).select(*c.TRIP_KEY, c.FARE)
    quartiles = {"q1_fare": Fraction(1, 4), "q3_fare": Fraction(3, 4)}
    q1 = cents("q1_fare")
    q3 = cents("q3_fare")
    fare = cents(c.FARE)
    bounds = materialize(
        exact_quantiles(paid_trips, c.ROUTE, c.FARE, quartiles)
        .filter(col("value_count") >= min_trips)
        .withColumns(
            {"low": q1 - iqr_factor * (q3 - q1), "high": q3 + iqr_factor * (q3 - q1)}
        ),
        "fences",
    )
    side = when(fare > col("high"), "high").when(fare < col("low"), "low")
    return (
        join_on(paid_trips, bounds, c.ROUTE)
        .select(*paid_trips.columns, *quartiles, side.alias("side"))
        .filter("side IS NOT NULL")
    )


def route_duration_percentiles(silver: DataFrame) -> DataFrame:
    """Compute the median and 90th percentile duration in minutes by route and time of day."""
    quantiles = {"median_minutes": MEDIAN, "p90_minutes": Fraction(9, 10)}
    # Silver durations are whole seconds up to a day, so a group has at most 86,400 distinct values.
    return (
        exact_quantiles(
            silver, [*c.ROUTE, c.DAY_PART], c.MINUTES, quantiles, few_values=True
        )
        .withColumnRenamed("value_count", "trip_count")
        .withColumn("delay_ratio", expr("p90_minutes / median_minutes"))
    )


def tipping_by_payment(silver: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute tip frequency and tip rates by payment type and distance band."""
    miles = col(c.DISTANCE)
    band = when(miles < 2, "short").when(miles < 10, "medium").otherwise("long")
    trips = silver.filter(has_usable_tip()).withColumns(
        {"distance_band": band, "ratio": col(c.TIP) / col(c.FARE)}
    )
    group_keys = [c.PAYMENT, "distance_band"]
    totals = trips.groupBy(group_keys).agg(
        count("*").alias("total_trips"),
        count_if(col(c.TIP) > 0).alias("tipped_trips"),
        (F.sum(c.TIP) / F.sum(c.FARE)).alias("tip_rate"),
    )
    medians = exact_quantiles(trips, group_keys, "ratio", {"median_tip_rate": MEDIAN})
    labels = codes.filter(col("code_field") == c.PAYMENT).selectExpr(
        f"code_value AS {c.PAYMENT}", "code_label AS payment_label"
    )
    return (
        join_on(totals, medians, group_keys)
        .join(labels, c.PAYMENT, "left")
        .select(
            *group_keys,
            "payment_label",
            *totals.columns[len(group_keys) :],
            "median_tip_rate",
        )
    )


def monthly_drift(silver: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive months, per measure."""
    measures = [c.FARE, c.TIP, c.DISTANCE, c.MINUTES]
    counts = (
        silver.unpivot(
            month_start(c.DATE).alias("month"), measures, "measure_name", "value"
        )
        .filter(is_finite("value"))
        .groupBy("measure_name", "month", "value")
        .count()
    )
    # Emit each value twice: once for its own month and once as the next month's baseline.
    stacked_counts = counts.selectExpr(
        "measure_name",
        "value",
        "stack(2, month, count, 0L, add_months(month, 1), 0L, count) AS (month, new, old)",
    )
    keys = ["measure_name", "month"]
    return (
        add_running_totals(
            stacked_counts, keys, ["value"], ["new", "old"], magnitude_band("value")
        )
        .filter("new_overall > 0 AND old_overall > 0")
        .groupBy("measure_name", month_label("month").alias(c.MONTH))
        .agg(
            F.max("new_overall").alias("value_count"),
            F.max("old_overall").alias("previous_count"),
            expr(
                "max(abs(new_so_far / new_overall - old_so_far / old_overall)) AS drift"
            ),
        )
    )


def measure_correlations(silver: DataFrame) -> DataFrame:
    """Compute linear and rank correlations between speed, fare, tip, distance and duration."""
    return compute_correlations(silver, [c.SPEED, c.FARE, c.TIP, c.DISTANCE, c.MINUTES])
