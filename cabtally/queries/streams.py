"""Queries that replay stored records through a streaming job and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cabtally import columns as c
from cabtally import schemas
from cabtally.plans.gold import DAILY
from cabtally.plans.silver import SILVER
from cabtally.plans.upserts import DAY
from cabtally.queries.inputs import load
from cabtally.sources.warehouse import Warehouse
from cabtally.streaming import demand, layers, monitors
from cabtally.streaming.replay import Job, replay


def _after_feed(spark: SparkSession, data_dir: str, job: Job, table: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    replay(load(spark, data_dir, "trip_feed"), schemas.FEED, job, warehouse)
    return warehouse.read(table).drop(DAY)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into bronze exactly once, across redeliveries and restarts."""
    return _after_feed(spark, data_dir, layers.land_feed, layers.FEED_BRONZE)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming records and their corrections into silver."""
    return _after_feed(spark, data_dir, layers.maintain_silver, SILVER)


def stream_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily gold table, retracting trips that are later corrected."""
    return _after_feed(spark, data_dir, layers.maintain_daily_gold, DAILY).drop(
        "refreshed"
    )


def stream_popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each week's top 20 routes by trip count as raw trip files arrive."""
    warehouse = Warehouse.scratch(spark)
    replay(
        load(spark, data_dir),
        schemas.TRIPS,
        demand.rank_weekly_routes,
        warehouse,
        c.DROPOFF,
    )
    return warehouse.read(demand.WEEKLY_ROUTES)


def stream_hourly_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly metrics with two hours of allowed lateness, separating out later records."""
    return _after_feed(
        spark, data_dir, monitors.publish_hourly_receipts, monitors.HOURLY_RECEIPTS
    )


def stream_borough_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track demand per borough over a one-hour window that slides every 15 minutes."""
    job = partial(demand.follow_borough_demand, zones=load(spark, data_dir, "zones"))
    return _after_feed(spark, data_dir, job, demand.BOROUGH_DEMAND)


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each zone's pickups into periods of continuous activity."""
    daily_sessions = _after_feed(
        spark, data_dir, demand.detect_busy_spells, demand.DAILY_SPELLS
    )
    return demand.merge_daily_spells(daily_sessions)


def stream_refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals to their original charges as both arrive on the stream."""
    matches = _after_feed(spark, data_dir, monitors.match_reversals, monitors.REVERSALS)
    return matches.drop("refund_date")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor hourly counts of redelivered records and data quality failures per vendor."""
    return _after_feed(spark, data_dir, monitors.monitor_quality, monitors.FEED_QUALITY)
