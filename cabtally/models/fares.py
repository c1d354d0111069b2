"""Tariff and fare range estimation from silver trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, expr, try_divide

from cabtally import columns as c
from cabtally.functions.clock import month_label, month_start
from cabtally.functions.numbers import is_positive
from cabtally.operators.clipping import sigma_clip

STANDARD_RATE = 1

# Slower trips are excluded on the assumption that the meter was left running.
MIN_METERED_MPH = 2


def fit_monthly_fare_models(silver: DataFrame, min_trips: int = 30) -> DataFrame:
    """Estimate each month's standard-rate base fare, price per mile and price per minute.

    All months are fitted in one pass, using the closed-form least squares solution from means and
    covariances. Months in which distance and duration are constant or collinear are excluded.
    """
    metered = silver.filter(
        (col(c.RATE_CODE) == STANDARD_RATE)
        & is_positive(c.FARE)
        & (col(c.SPEED) >= MIN_METERED_MPH)
    ).select(month_start(c.DATE), c.DISTANCE, c.MINUTES, c.FARE)
    moments = (
        metered.toDF("month", "d", "t", "f")
        .groupBy("month")
        .agg(
            count("*").alias("total_trips"),
            expr("min(d) < max(d) AND min(t) < max(t) AS both_vary"),
            *(avg(x).alias(x) for x in "dtf"),
            *(
                covar_pop(*pair).alias(pair)
                for pair in ("dd", "tt", "ff", "dt", "df", "tf")
            ),
        )
        .withColumn("determinant", expr("dd * tt - dt * dt"))
    )
    is_solvable = expr("both_vary AND determinant > 1e-12 * dd * tt")
    slopes = moments.filter(is_solvable & (col("total_trips") >= min_trips)).selectExpr(
        "*",
        "(df * tt - tf * dt) / determinant AS per_mile",
        "(tf * dd - df * dt) / determinant AS per_minute",
    )
    return slopes.select(
        month_label("month").alias(c.MONTH),
        "total_trips",
        expr("f - per_mile * d - per_minute * t AS base_fare"),
        "per_mile",
        "per_minute",
        expr("sqrt(greatest(ff - per_mile * df - per_minute * tf, 0)) AS rmse"),
    )


def compute_fare_limits(silver: DataFrame) -> DataFrame:
    """Compute the plausible fare-per-mile range for each rate code using three-sigma clipping."""
    unit_fares = silver.select(
        c.RATE_CODE, try_divide(c.FARE, c.DISTANCE).alias("per_mile")
    )
    limits = sigma_clip(
        unit_fares.filter(is_positive("per_mile")), c.RATE_CODE, "per_mile"
    )
    return limits.toDF(
        c.RATE_CODE,
        "total_trips",
        "kept_trips",
        "mean_per_mile",
        "min_per_mile",
        "max_per_mile",
    )
