"""Provider reliability metrics: reporting gaps, low-volume days and feed latency."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit, to_date, try_divide, when

from cabtally import columns as c
from cabtally.functions.clock import (
    MICROS_PER_HOUR,
    from_micros,
    month_start,
    seconds_between,
    time_bucket,
    to_micros,
)
from cabtally.operators.days import collect_distinct_days, build_day_filter
from cabtally.operators.joins import join_on
from cabtally.operators.quantiles import MEDIAN, exact_quantiles
from cabtally.operators.running import add_running_totals
from cabtally.sources.scratch import materialize


def reporting_gaps(raw: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find gaps longer than ``min_hours`` (must be at least 1) between a provider's pickups.

    ``other_rows`` counts other providers' records during the gap, which distinguishes an outage
    from low demand. The provider has no records in its own gap, so this is the difference in the
    global running record count between the gap's two boundaries.
    """
    pickup_micros = to_micros(c.PICKUP)
    pickups = raw.dropna(subset=[c.VENDOR, c.PICKUP]).select(
        c.VENDOR, pickup_micros.alias("at")
    )
    hour = time_bucket(col("at"), MICROS_PER_HOUR).alias("hour")

    # A gap cannot fit within one clock hour, so only each hour's first and last pickups matter.
    previous_pickup = lag(F.max("at")).over(
        Window.partitionBy(c.VENDOR).orderBy("hour")
    )
    gaps = materialize(
        pickups.select("*", hour)
        .groupBy(c.VENDOR, "hour")
        .agg(previous_pickup.alias("start"), F.min("at").alias("end"))
        .filter(col("end") - col("start") > min_hours * MICROS_PER_HOUR)
        .drop("hour"),
        "gaps",
    )
    boundaries = gaps.selectExpr("*", "stack(2, start, -1, end - 1, 1) AS (at, sign)")

    # Count per timestamp only in hours with a gap boundary; aggregate other hours to one row each.
    boundary_hours = boundaries.select(hour, lit(True).alias("is_read")).distinct()
    time_key = when(col("is_read"), col("at")).otherwise(col("hour") * MICROS_PER_HOUR)
    timeline = (
        join_on(pickups.select("at", hour), boundary_hours, ["hour"], "left")
        .groupBy(time_key.alias("at"))
        .agg(count("*").alias("n"))
        .unionByName(boundaries, allowMissingColumns=True)
    )
    return (
        add_running_totals(timeline, [], ["at"], ["n"], hour)
        .filter("sign IS NOT NULL")
        .groupBy(
            c.VENDOR,
            from_micros(col("start")).alias("gap_start"),
            from_micros(col("end")).alias("gap_end"),
            ((col("end") - col("start")) / MICROS_PER_HOUR).alias("gap_hours"),
        )
        .agg(expr("sum(sign * n_so_far) AS other_rows"))
    )


def low_volume_days(
    raw: DataFrame, min_share: float = 0.7, z_threshold: float = 3
) -> DataFrame:
    """Find days on which a provider sent less than ``min_share`` of its expected record count.

    This detects partial outages, which leave no gap. The expected count is the other providers'
    count that day times the provider's ratio to them on the month's other days. An outage therefore
    does not lower its own baseline, and a holiday that affects all providers equally is not flagged.
    To exclude small counts, ``shortfall`` must also exceed ``z_threshold`` standard deviations.
    """
    reported = (
        raw.dropna(subset=[c.VENDOR, c.PICKUP])
        .groupBy(c.VENDOR, to_date(c.PICKUP).alias(c.DATE))
        .agg(count("*").alias("row_count"))
    )
    month = month_start(c.DATE)
    active_months = reported.select(c.VENDOR, month.alias("month")).distinct()
    date_spine = active_months.selectExpr(
        c.VENDOR, "explode(sequence(month, last_day(month)))", "0"
    )
    daily = (
        reported.union(date_spine)
        .groupBy(c.VENDOR, c.DATE)
        .agg(F.sum("row_count").alias("row_count"))
    )

    def sum_rows_in_month(*group_by: str) -> Column:
        return F.sum("row_count").over(Window.partitionBy(month, *group_by))

    row_count = col("row_count")
    other_rows = sum_rows_in_month(c.DATE) - row_count
    ratio = try_divide(
        sum_rows_in_month(c.VENDOR) - row_count,
        sum_rows_in_month() - sum_rows_in_month(c.VENDOR) - other_rows,
    )
    shortfall = (
        "try_divide(expected_rows - row_count, sqrt(expected_rows * (1 + ratio)))"
    )
    return (
        daily.withColumns({"ratio": ratio, "expected_rows": ratio * other_rows})
        .withColumn("shortfall", expr(shortfall))
        .filter(
            (row_count < min_share * col("expected_rows"))
            & (col("shortfall") > z_threshold)
        )
        .drop("ratio")
    )


def feed_delays(feed: DataFrame, existing: DataFrame) -> DataFrame:
    """Compute per-provider quantiles of the seconds from dropoff to a trip's first received record.

    Trips already in ``existing`` are excluded, since their feed records are only corrections. The
    results indicate how long an hourly window must stay open for late data.
    """
    arrivals = (
        feed.dropna(subset=c.DROPOFF)
        .groupBy(*c.SHUFFLE_KEY)
        .agg(seconds_between(c.DROPOFF, F.min(c.RECEIVED)).alias("delay"))
    )
    arrivals = materialize(arrivals, "receipts")
    recent = existing.filter(
        build_day_filter(c.DROPOFF, collect_distinct_days(arrivals, c.DROPOFF))
    )
    new_trips = join_on(
        arrivals, recent.select(*c.SHUFFLE_KEY).distinct(), c.SHUFFLE_KEY, "left_anti"
    )
    quantiles = {
        "median_seconds": MEDIAN,
        "p90_seconds": Fraction(9, 10),
        "p99_seconds": Fraction(99, 100),
        "max_seconds": Fraction(1),
    }
    delays = exact_quantiles(new_trips, [c.VENDOR], "delay", quantiles)
    return delays.withColumnRenamed("value_count", "trip_count")
