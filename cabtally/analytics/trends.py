"""Daily, monthly and hour-of-week trends in silver trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    dayofweek,
    expr,
    rank,
    try_divide,
    zeroifnull,
)

from cabtally import columns as c
from cabtally.functions.clock import month_label, month_start
from cabtally.functions.numbers import cents


def _trips_and_revenue() -> tuple[Column, Column]:
    return count("*").alias("total_trips"), F.sum(c.TOTAL).alias("total_revenue")


def daily_trend(silver: DataFrame) -> DataFrame:
    """Compute daily trips and revenue with 7-day and month-to-date totals and a week-on-week ratio.

    Periods use calendar days: days without trips add nothing and do not extend them. Each day's
    totals are exploded onto the next seven days to avoid an unpartitioned window.
    """
    daily = silver.groupBy(c.DATE).agg(*_trips_and_revenue())
    exploded = daily.selectExpr("*", "explode(sequence(0, 7)) AS age")
    month_to_date_window = Window.partitionBy(month_start(c.DATE)).orderBy(c.DATE)
    return (
        exploded.groupBy(date_add(c.DATE, "age").alias(c.DATE))
        .agg(
            expr("sum(total_trips) FILTER (WHERE age = 0) AS total_trips"),
            expr("sum(total_revenue) FILTER (WHERE age = 0) AS total_revenue"),
            expr("sum(total_trips) FILTER (WHERE age < 7) AS trips_7d"),
            expr("sum(total_revenue) FILTER (WHERE age < 7) AS revenue_7d"),
            expr("sum(total_trips) FILTER (WHERE age = 7) AS week_before"),
        )
        .filter("total_trips IS NOT NULL")
        .withColumn(
            "month_to_date_revenue", F.sum("total_revenue").over(month_to_date_window)
        )
        .withColumn("week_ratio", expr("total_trips / week_before"))
        .drop("week_before")
    )


def vendor_monthly_share(silver: DataFrame) -> DataFrame:
    """Compute each provider's monthly trip share, rank and month-on-month trip ratio."""
    monthly = silver.groupBy(month_start(c.DATE).alias("month"), c.VENDOR).agg(
        *_trips_and_revenue()
    )
    trips = col("total_trips")
    month_window = Window.partitionBy("month")
    previous_month_window = (
        Window.partitionBy(c.VENDOR)
        .orderBy(expr("year(month) * 12 + month(month)"))
        .rangeBetween(-1, -1)
    )
    return monthly.select(
        month_label("month").alias(c.MONTH),
        c.VENDOR,
        "total_trips",
        "total_revenue",
        (trips / F.sum(trips).over(month_window)).alias("trip_share"),
        rank().over(month_window.orderBy(trips.desc())).alias("vendor_rank"),
        (trips / F.sum(trips).over(previous_month_window)).alias("month_ratio"),
    )


def weekday_hour_demand(silver: DataFrame) -> DataFrame:
    """Compute trips, active days, average fare and traffic speed for all 168 hours of the week.

    Speed is total miles divided by total time, so short trips are not overweighted.
    """
    hourly = silver.groupBy(c.DATE, c.HOUR).agg(
        count("*").alias("trips"),
        F.sum(c.FARE).alias("fares"),
        F.sum(c.DISTANCE).alias("miles"),
        F.sum(c.MINUTES).alias("minutes"),
    )
    grid = silver.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        f"int(id div 24 + 1) AS {c.WEEKDAY}", f"int(id % 24) AS {c.HOUR}", "0L AS trips"
    )
    return (
        hourly.withColumn(c.WEEKDAY, dayofweek(c.DATE))
        .unionByName(grid, allowMissingColumns=True)
        .groupBy(c.WEEKDAY, c.HOUR)
        .agg(
            F.sum("trips").alias("total_trips"),
            count(c.DATE).alias("active_days"),
            expr("try_divide(sum(fares), sum(trips)) AS avg_fare"),
            expr("60 * sum(miles) / sum(minutes) AS traffic_mph"),
        )
    )


def revenue_breakdown(silver: DataFrame) -> DataFrame:
    """Break down monthly revenue in cents by ``component``, with the residual as ``unexplained``."""
    monthly = silver.groupBy(month_start(c.DATE).alias("month")).agg(
        *(
            zeroifnull(F.sum(cents(name))).alias(name)
            for name in (*c.TOTAL_COMPONENTS, c.TOTAL)
        )
    )
    residual = (col(c.TOTAL) - sum(map(col, c.TOTAL_COMPONENTS))).alias("unexplained")
    return monthly.unpivot(
        ["month", c.TOTAL], [*c.TOTAL_COMPONENTS, residual], "component", "cents"
    ).select(
        month_label("month").alias(c.MONTH),
        "component",
        "cents",
        try_divide("cents", c.TOTAL).alias("revenue_share"),
    )
