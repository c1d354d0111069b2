"""Data profiling queries: exact statistics, sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from cabtally import columns as c
from cabtally.analytics import sketches
from cabtally.analytics.cleaning import deduplicate_trips
from cabtally.functions.numbers import fingerprint
from cabtally.operators import profiling
from cabtally.operators.bloom import build_filter, probe_filter
from cabtally.operators.ordering import select_columns, top_k
from cabtally.operators.sampling import stratified_sample
from cabtally.plans.silver import PREVIEW_COLUMNS
from cabtally.queries.inputs import load, load_silver_trips, materialize_trips
from cabtally.sources.warehouse import Warehouse


def profile_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min and max for each numeric or string column of raw trips."""
    return profiling.compute_column_statistics(load(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min and max as five wide-format rows of strings for display."""
    return profiling.describe_columns(load(spark, data_dir))


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of ten clean trips with their main derived columns."""
    sample = top_k(load_silver_trips(spark, data_dir), [fingerprint(*c.TRIP_KEY)], 10)
    return select_columns(sample, PREVIEW_COLUMNS)


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the shape of the raw trips and the null count of each column."""
    return profiling.count_nulls(load(spark, data_dir), with_shape=True)


def profile_nulls_after_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that still contain nulls after trips are deduplicated."""
    return profiling.find_columns_with_nulls(deduplicate_trips(load(spark, data_dir)))


def approx_five_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, approximate quartiles and max for each distance and amount column."""
    return profiling.compute_five_number_summary(load(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column, and of routes and trip keys."""
    composite_keys = {"route": c.ROUTE, "trip_key": c.TRIP_KEY}
    return profiling.estimate_distinct_counts(load(spark, data_dir), composite_keys)


def approx_routes_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct routes per day, week, month and overall from stored daily sketches."""
    trips = load_silver_trips(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace("route_sketches", sketches.daily_route_sketches(trips))
    return sketches.routes_by_period(warehouse.read("route_sketches"))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes (at least 0.1% of raw rows) using bounded memory."""
    return sketches.frequent_routes(load(spark, data_dir))


def approx_known_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag feed records as definitely new or possibly ingested, using a stored Bloom filter."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace("known_keys", build_filter(load(spark, data_dir), c.TRIP_KEY))
    feed = load(spark, data_dir, "trip_feed")
    flagged_feed = probe_filter(
        feed, warehouse.read("known_keys"), c.TRIP_KEY, "maybe_known"
    )
    return flagged_feed.select(c.RECORD_ID, "maybe_known").distinct()


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample of clean trips covering every pickup zone."""
    trips = materialize_trips(spark, data_dir, c.DISTANCE, c.FARE, c.TOTAL)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        "trip_sample", stratified_sample(trips, c.ORIGIN, c.TRIP_KEY, one_in=100)
    )
    return warehouse.read("trip_sample")
