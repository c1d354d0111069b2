"""Helpers for loading query inputs."""

from pyspark.sql import DataFrame, SparkSession

from cabtally.analytics.cleaning import clean_trips, prune_columns
from cabtally.columns import TRIP_KEY
from cabtally.sources.scratch import materialize
from cabtally.sources.tables import scan_parquet


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str = "trips") -> DataFrame:
    """Load an input table, defaulting to the raw trip records."""
    return scan_parquet(spark, table_path(data_dir, table))


def load_silver_trips(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load clean trips: key, distance, fare, tip, total, derived columns and ``extra_columns``."""
    return clean_trips(prune_columns(load(spark, data_dir), *extra_columns))


def materialize_trips(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the key and ``columns`` of clean trips for analyses that scan them twice."""
    trips = load_silver_trips(spark, data_dir, *columns)
    return materialize(trips.select(*TRIP_KEY, *columns), "trips")
