"""Analyses of clean trips: trends, distributions, zones, routes and the fleet."""

from pyspark.sql import DataFrame, SparkSession

from cabtally import columns as c
from cabtally.analytics import (
    chains,
    distributions,
    fleet,
    gold,
    network,
    surges,
    trends,
    zones,
)
from cabtally.queries.inputs import load, load_silver_trips, materialize_trips


def metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube the gold metrics by vendor, weekend flag and time of day, including subtotals."""
    return gold.metrics_cube(load_silver_trips(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics with 7-day totals, month-to-date revenue and a week-over-week ratio."""
    return trends.daily_trend(load_silver_trips(spark, data_dir))


def vendor_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's monthly trip share, rank and month-over-month growth."""
    return trends.vendor_monthly_share(load_silver_trips(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand, fares and traffic speed for every combination of day of week and hour."""
    return trends.weekday_hour_demand(load_silver_trips(spark, data_dir))


def monthly_revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue into fares, tips, tolls, taxes and surcharges."""
    return trends.revenue_breakdown(
        load_silver_trips(spark, data_dir, *c.TOTAL_COMPONENTS)
    )


def fare_outliers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fares that are outliers for their route."""
    return distributions.fare_outliers_by_route(
        materialize_trips(spark, data_dir, c.FARE)
    )


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the fare, tip, distance and duration distributions."""
    return distributions.monthly_drift(load_silver_trips(spark, data_dir))


def tipping_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tip frequency and size by payment type and trip length."""
    trips = load_silver_trips(spark, data_dir, c.PAYMENT)
    return distributions.tipping_by_payment(trips, load(spark, data_dir, "trip_codes"))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and rank correlations between distance, duration, speed, fare and tip."""
    return distributions.measure_correlations(load_silver_trips(spark, data_dir))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and upper-tail duration percentiles by route and time of day."""
    return distributions.route_duration_percentiles(load_silver_trips(spark, data_dir))


def zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups, dropoffs and revenue for every zone, with its name and borough."""
    return zones.zone_metrics(
        load_silver_trips(spark, data_dir), load(spark, data_dir, "zones")
    )


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an origin-destination table of trips and revenue between boroughs."""
    return zones.borough_flows(
        load_silver_trips(spark, data_dir), load(spark, data_dir, "zones")
    )


def airport_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pickups and dropoffs at each airport by hour of day."""
    return zones.airport_traffic(
        load_silver_trips(spark, data_dir), load(spark, data_dir, "zones")
    )


def top_destinations_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three destinations per pickup zone for weekdays and for weekends."""
    return zones.top_destinations(load_silver_trips(spark, data_dir))


def route_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all routes to show trip concentration and each route's directional imbalance."""
    return zones.route_concentration(load_silver_trips(spark, data_dir))


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly net flow per zone to identify cab surpluses and shortages."""
    return zones.hourly_net_flow(load_silver_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per day as a measure of required fleet size."""
    return fleet.peak_concurrent_trips(load_silver_trips(spark, data_dir))


def zone_busiest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute sliding window for each zone."""
    return fleet.busiest_window(load_silver_trips(spark, data_dir))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each trip's dropoff to the next pickup in the same zone."""
    return fleet.next_pickup_wait(materialize_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by visit frequency in a random walk over passenger flows."""
    return network.flow_rank(load_silver_trips(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between all zones over routes with enough trips."""
    return network.fastest_paths(load_silver_trips(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service areas: zone communities with an unusually high share of internal trips."""
    return network.service_areas(
        load_silver_trips(spark, data_dir), load(spark, data_dir, "zones")
    )


def zone_demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's hourly pickups with its baseline to detect event-driven surges."""
    return surges.demand_surges(load_silver_trips(spark, data_dir))


def cab_trip_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain trips that one cab could have driven to estimate idle time and trips per chain."""
    return chains.trip_chains(load_silver_trips(spark, data_dir))
