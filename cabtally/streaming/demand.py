"""Streaming demand aggregates. Each trip is counted once, even with duplicate or late records."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    make_dt_interval,
    to_date,
)

from cabtally import columns as c
from cabtally.analytics.cleaning import filter_plausible_records
from cabtally.analytics.zones import with_borough
from cabtally.functions.clock import week_start
from cabtally.operators.days import collect_distinct_days, build_day_filter
from cabtally.operators.ordering import top_k_per_group
from cabtally.plans.upserts import DAY, append_new_keys, upsert_daily_summaries
from cabtally.rules import DEFAULT_RULES, TOP_ROUTES, CleaningRules
from cabtally.sources.warehouse import Warehouse
from cabtally.streaming.flows import Flow

WEEKLY_ROUTES = "weekly_popular_routes"
BOROUGH_DEMAND = "borough_demand"
BOROUGH_PICKUPS = "borough_demand_seen"
DAILY_SPELLS = "zone_daily_spells"

GAP_MINUTES = 15


def rank_weekly_routes(
    records: DataFrame,
    warehouse: Warehouse,
    k: int = TOP_ROUTES,
    rules: CleaningRules = DEFAULT_RULES,
) -> list[Flow]:
    """Maintain the top ``k`` routes per week, ranked by number of plausible trips."""
    week = week_start(c.PICKUP).alias("week_start")
    trips = filter_plausible_records(records, rules).select(*c.TRIP_KEY, week)

    def rank_routes(df: DataFrame) -> DataFrame:
        route_counts = df.groupBy("week_start", *c.ROUTE).agg(
            count("*").alias("trip_count")
        )
        order_by = [desc("trip_count"), *c.ROUTE]
        top_routes = top_k_per_group(
            route_counts, ["week_start"], order_by, k, "route_rank"
        )
        return top_routes.select("week_start", "route_rank", *c.ROUTE, "trip_count")

    def write_batch(batch: DataFrame) -> None:
        upsert_daily_summaries(
            warehouse, WEEKLY_ROUTES, batch, c.SHUFFLE_KEY, "week_start", rank_routes
        )

    return [Flow(WEEKLY_ROUTES, trips, write_batch)]


def follow_borough_demand(
    feed: DataFrame, warehouse: Warehouse, zones: DataFrame
) -> list[Flow]:
    """Maintain pickup counts per borough in 60-minute windows that slide every 15 minutes.

    Windows are partitioned by start date and can include pickups from the next day.
    """
    window = F.window(c.PICKUP, "60 minutes", "15 minutes")

    def write_batch(batch: DataFrame) -> None:
        append_new_keys(warehouse, BOROUGH_PICKUPS, batch, c.SHUFFLE_KEY, DAY)
        days = collect_distinct_days(batch.select(window), "window.start")
        next_days = [day + timedelta(days=1) for day in days if day < date.max]
        pickups = warehouse.read(BOROUGH_PICKUPS).filter(
            build_day_filter(DAY, days + next_days)
        )
        counts = (
            with_borough(pickups, zones, c.ORIGIN, "borough")
            .groupBy("borough", window)
            .count()
            .select(
                "borough",
                "window.start",
                "window.end",
                "count",
                to_date("window.start"),
            )
            .toDF("borough", "window_start", "window_end", "total_trips", DAY)
        )
        warehouse.overwrite_partitions(
            BOROUGH_DEMAND, counts.filter(build_day_filter(DAY, days)), DAY
        )

    return [Flow(BOROUGH_DEMAND, _select_pickups(feed), write_batch)]


def detect_busy_spells(
    feed: DataFrame, warehouse: Warehouse, gap_minutes: int = GAP_MINUTES
) -> list[Flow]:
    """Sessionize each zone's pickups into spells: runs of pickups at most ``gap_minutes`` apart.

    A session window would send all of a busy zone's pickups to one task, and emits no early results
    without a watermark. Instead, pickups are pre-aggregated into tumbling windows as long as the
    gap, which cannot contain a session boundary. The windows are then merged into spells, so a late
    record can merge two existing spells.

    Stored spells are split at midnight, so a batch rewrites only its own date partitions even if a
    zone is continuously active. :func:`merge_daily_spells` merges them across days.
    """

    def build_spells(df: DataFrame) -> DataFrame:
        windows = df.groupBy(
            c.ORIGIN, DAY, F.window(c.PICKUP, f"{gap_minutes} minutes")
        ).agg(
            F.min(c.PICKUP).alias("first_pickup"),
            F.max(c.PICKUP).alias("last_pickup"),
            count("*").alias("total_trips"),
        )
        return _sessionize(windows, [c.ORIGIN, DAY], gap_minutes)

    def write_batch(batch: DataFrame) -> None:
        upsert_daily_summaries(
            warehouse, DAILY_SPELLS, batch, c.SHUFFLE_KEY, DAY, build_spells
        )

    return [Flow(DAILY_SPELLS, _select_pickups(feed), write_batch)]


def merge_daily_spells(
    daily_spells: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Merge stored spells across midnight. At most two per zone and day are merge candidates."""
    spells = daily_spells.drop(DAY)
    gap = _minute_interval(gap_minutes)
    near_midnight = to_date(col("first_pickup") - gap) != to_date(
        col("last_pickup") + gap
    )
    merged = _sessionize(spells.filter(near_midnight), [c.ORIGIN], gap_minutes)
    return spells.filter(~near_midnight).unionByName(merged)


def _select_pickups(feed: DataFrame) -> DataFrame:
    valid_pickups = feed.dropna(subset=[c.PICKUP, c.ORIGIN])
    return valid_pickups.select(*c.TRIP_KEY, to_date(c.PICKUP).alias(DAY))


def _minute_interval(minutes: int) -> Column:
    return make_dt_interval(mins=lit(minutes))


def _sessionize(
    intervals: DataFrame, group_by: list[str], gap_minutes: int
) -> DataFrame:
    window_spec = Window.partitionBy(group_by).orderBy("first_pickup")
    gap = col("first_pickup") - lag("last_pickup").over(window_spec)
    return (
        intervals.withColumn("breaks", gap > _minute_interval(gap_minutes))
        .withColumn("spell", count_if("breaks").over(window_spec))
        .groupBy(*group_by, "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("total_trips").alias("total_trips"),
        )
        .drop("spell")
    )
