"""Time-series analytics on silver trips, at full timestamp precision.

Window functions are partitioned by time slice, and slices hold similar numbers of rows. This avoids
skew: neither a busy airport nor a busy minute ends up in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    to_date,
)

from cabtally import columns as c
from cabtally.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    from_micros,
    time_bucket,
    to_micros,
)
from cabtally.functions.numbers import fingerprint
from cabtally.operators.dedup import deduplicate
from cabtally.operators.joins import join_lookup
from cabtally.operators.running import find_next_marked_position, add_running_totals
from cabtally.operators.slicing import with_even_slices
from cabtally.sources.scratch import materialize


def peak_concurrent_trips(silver: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips and the time it was first reached.

    A trip is active from pickup (inclusive) to dropoff (exclusive). Trips are split at midnight,
    so each day's running count starts from zero and is independent of other days.
    """
    spans = silver.select(
        to_micros(c.PICKUP).alias("start"), to_micros(c.DROPOFF).alias("end")
    )
    first_day, last_day = (
        time_bucket(col(x), MICROS_PER_DAY) for x in ("start", "end")
    )
    deltas = (
        spans.select("*", explode(sequence(first_day, last_day)).alias("day"))
        .selectExpr(
            "day",
            f"stack(2, greatest(start, day * {MICROS_PER_DAY}), 1, end, -1) AS (at, trips)",
        )
        .filter(f"at < (day + 1) * {MICROS_PER_DAY}")
        .groupBy("at", "day")
        .agg(F.sum("trips").alias("trips"))
    )
    sliced = with_even_slices(materialize(deltas, "changes"), ["at"], "slice")
    concurrency_levels = (
        add_running_totals(sliced, ["day"], ["at"], ["trips"], col("slice"))
        .filter("trips_so_far > 0")
        .groupBy("day", col("trips_so_far").alias("peak_trips"))
        .agg(from_micros(F.min("at")).alias("peak_at"))
    )
    peaks = deduplicate(concurrency_levels, ["day"], [desc("peak_trips")])
    return peaks.select(
        to_date("peak_at").alias("service_date"), "peak_trips", "peak_at"
    )


def busiest_window(silver: DataFrame, minutes: int = 60) -> DataFrame:
    """Return the window of length ``minutes`` with the most pickups in each zone.

    Windows start at a pickup, and ties go to the earliest. As the start advances, a pickup enters
    the window one window length before its timestamp and leaves just after it. One running sum
    therefore counts every window, whereas a sliding frame would recompute each. Revenue is summed
    only for the selected windows, since a huge amount would cause precision loss in a running sum
    of doubles.
    """
    window_micros = minutes * MICROS_PER_MINUTE
    pickup_totals = silver.groupBy(to_micros(c.PICKUP).alias("at"), c.ORIGIN).agg(
        count("*").alias("trips"), F.sum(c.TOTAL).alias("revenue")
    )
    pickup_totals = materialize(pickup_totals, "instants")
    deltas = pickup_totals.selectExpr(
        c.ORIGIN, f"stack(2, at - {window_micros}, trips, at, -trips) AS (at, change)"
    )
    sliced = with_even_slices(deltas, [c.ORIGIN, "at"], "slice")
    earliest_per_count = (
        add_running_totals(
            sliced, [c.ORIGIN], ["at", "change"], ["change"], col("slice")
        )
        .filter("change < 0")
        .groupBy(c.ORIGIN, expr("change_so_far - change AS total_trips"))
        .agg(F.min("at").alias("start"))
    )
    peak_windows = deduplicate(earliest_per_count, [c.ORIGIN], [desc("total_trips")])
    return (
        join_lookup(pickup_totals, materialize(peak_windows, "windows"), [c.ORIGIN])
        .filter(f"at >= start AND at < start + {window_micros}")
        .groupBy(
            c.ORIGIN, from_micros(col("start")).alias("window_start"), "total_trips"
        )
        .agg(F.sum("revenue").alias("total_revenue"))
    )


def next_pickup_wait(silver: DataFrame) -> DataFrame:
    """Return the next pickup in each trip's destination zone and the wait in seconds.

    The wait is a lower bound for any cab that stayed in the zone. Both columns are null if no
    pickup follows.
    """
    trip_hash = fingerprint(*c.TRIP_KEY)
    pickups = silver.select(c.ORIGIN, to_micros(c.PICKUP), lit(True), trip_hash)
    dropoffs = silver.select(
        c.DESTINATION, to_micros(c.DROPOFF), lit(False), trip_hash, *c.TRIP_KEY
    )
    event_cols = ("zone", "at", "starts", "trip")
    events = pickups.toDF(*event_cols).unionByName(
        dropoffs.toDF(*event_cols, *c.TRIP_KEY), allowMissingColumns=True
    )
    # Events with the same timestamp can be split across slices if pickups sort after dropoffs.
    sort_keys = [col(name).cast("long") for name in event_cols]
    sliced = with_even_slices(events, sort_keys, "slice")
    return (
        find_next_marked_position(
            sliced, ["zone"], "at", "starts", col("slice"), "next"
        )
        .filter("NOT starts")
        .select(
            *c.TRIP_KEY,
            from_micros(col("next")).alias("next_pickup"),
            expr(f"(next - at) / {MICROS_PER_SECOND} AS wait_seconds"),
        )
    )
