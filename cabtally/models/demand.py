"""One-week forecast of hourly pickups per zone."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_add,
    datediff,
    expr,
    lit,
    zeroifnull,
)

from cabtally import columns as c
from cabtally.functions.trip_columns import is_weekend
from cabtally.reporting import log_metrics
from cabtally.sources.scratch import materialize

# Weights decay exponentially with age, so outlier dates far in the past have negligible effect.
_HALF_LIFE_DAYS = 28

# Prior strength: the trip count at which a zone's hourly profile and the city's have equal weight.
_PRIOR_TRIPS = 10.0


def forecast_demand(silver: DataFrame, start: date) -> DataFrame:
    """Return ``forecast_trips`` and ``actual_trips`` per known zone for 168 hours from ``start``.

    Only trips before ``start`` are used for training. The forecast is the product of recent citywide
    demand for that hour of the week, the zone's share, and the zone's hour-of-day seasonal factor.
    """
    age = datediff(lit(start), c.DATE)
    hourly_counts = materialize(
        silver.filter(age > -7).groupBy(c.ORIGIN, age.alias("age"), c.HOUR).count(),
        "hours",
    ).selectExpr(
        "*",
        "pmod(-age, 7) AS day",
        f"IF(age > 0, greatest(pow(0.5, age / {_HALF_LIFE_DAYS}), 1e-12), 0) AS weight",
    )
    history = hourly_counts.filter("age > 0")
    zones = history.select(c.ORIGIN).distinct()
    grid = zones.selectExpr("*", "explode(sequence(0, 167)) AS slot").selectExpr(
        c.ORIGIN, "int(slot div 24) AS day", f"slot % 24 AS {c.HOUR}", "true AS wanted"
    )
    weekly_profile = (
        hourly_counts.unionByName(grid, allowMissingColumns=True)
        .groupBy(c.ORIGIN, "day", c.HOUR)
        .agg(
            expr("zeroifnull(sum(count * weight)) AS seen"),
            expr("sum(IF(age <= 0, count, 0)) AS actual_trips"),
            expr("sum(IF(age >= 1 AND age <= 7, count, 0)) AS last_week"),
            bool_or("wanted").alias("wanted"),
        )
        .filter("wanted")
        .withColumn("date", date_add(lit(start), "day"))
        .withColumn("zone_seen", F.sum("seen").over(Window.partitionBy(c.ORIGIN)))
    )
    # Treat days with no trips citywide as data outages rather than zero demand.
    exposure = (
        history.select("day", "age", "weight").distinct().groupBy("day").sum("weight")
    )
    forecast = materialize(
        weekly_profile.join(exposure.toDF("day", "exposure"), "day", "left").select(
            c.ORIGIN,
            expr(
                f"CAST(date AS TIMESTAMP_NTZ) + make_dt_interval(0, {c.HOUR}) AS hour_start"
            ),
            "actual_trips",
            _expected_trips().alias("forecast_trips"),
            "last_week",
        ),
        "forecast",
    )
    errors = forecast.selectExpr(
        "sqrt(avg(pow(forecast_trips - actual_trips, 2))) AS model",
        "sqrt(avg(pow(last_week - actual_trips, 2))) AS baseline",
    )
    log_metrics(
        "Root mean squared error of hourly zone pickups", errors.first().asDict()
    )
    return forecast.drop("last_week")


def _expected_trips() -> Column:
    """Build the forecast expression. Requires the full grid of zones and hours of the week."""

    def sum_trips_by(*partition_cols: Column | str) -> Column:
        return F.sum("seen").over(Window.partitionBy(*partition_cols))

    hour_of_day = (is_weekend(col("date")), c.HOUR)
    city_rate = zeroifnull(sum_trips_by("day", c.HOUR) / col("exposure"))
    zone_share = col("zone_seen") / F.sum("zone_seen").over(
        Window.partitionBy("day", c.HOUR)
    )
    seasonal_factor = (sum_trips_by(c.ORIGIN, *hour_of_day) + _PRIOR_TRIPS) / (
        zone_share * sum_trips_by(*hour_of_day) + _PRIOR_TRIPS
    )
    return city_rate * zone_share * seasonal_factor
