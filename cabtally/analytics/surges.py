"""Detect hours in which a zone's pickup count far exceeds its baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    lit,
    make_dt_interval,
    to_date,
    when,
)

from cabtally import columns as c
from cabtally.functions.clock import hour_start
from cabtally.sources.scratch import materialize


def demand_surges(
    silver: DataFrame, weeks: int = 4, factor: int = 3, min_trips: int = 10
) -> DataFrame:
    """Return hourly pickups per zone with the baseline and the start and length of any surge.

    The baseline, ``usual_trips``, is the mean (including zeros) for the same hour and weekday up to
    ``weeks`` before and after, over days with at least one trip citywide. A surge is a run of
    consecutive hours that each have at least ``min_trips`` and ``factor`` times the baseline. Trips
    are aggregated first, so all later steps work on one row per zone and hour.
    """
    zone_hour_key = [c.ORIGIN, "hour_start"]
    grouped = silver.groupBy(c.ORIGIN, hour_start(c.PICKUP).alias("hour_start"))
    hourly = materialize(grouped.agg(count("*").alias("total_trips")), "hours")
    hourly = hourly.withColumn("day", to_date("hour_start"))
    day_offset = explode(
        lit([7 * week for week in range(-weeks, weeks + 1) if week])
    ).alias("apart")

    baseline_days = (
        hourly.select("day")
        .distinct()
        .select("day", day_offset)
        .groupBy(date_add("day", "apart").alias("day"))
        .agg(count("*").alias("days"))
    )
    baseline_trips = (
        hourly.select("*", day_offset)
        .groupBy(c.ORIGIN, expr("hour_start + make_dt_interval(apart) AS hour_start"))
        .agg(F.sum("total_trips").alias("trips"))
    )
    surge_condition = (
        f"total_trips >= {min_trips} AND total_trips * days >= {factor} * trips"
    )
    flagged = (
        hourly.join(baseline_days, "day", "left")
        .join(baseline_trips, zone_hour_key, "left")
        .fillna({"trips": 0})
        .withColumn("surges", expr(surge_condition))
    )

    # Gaps and islands: the hour minus the running count of surge hours is constant within a surge.
    running_count = count_if("surges").over(
        Window.partitionBy(c.ORIGIN).orderBy("hour_start")
    )
    island_key = col("hour_start") - make_dt_interval(hours=running_count.cast("int"))
    surge_window = Window.partitionBy(c.ORIGIN, "surges", "anchor")
    return flagged.withColumn("anchor", island_key).select(
        *zone_hour_key,
        "total_trips",
        expr("trips / days AS usual_trips"),
        when(col("surges"), F.min("hour_start").over(surge_window)).alias(
            "surge_start"
        ),
        when(col("surges"), count("*").over(surge_window)).alias("surge_hours"),
    )
