"""Model training and scoring on clean trips."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabtally import columns as c
from cabtally.models import anomalies, demand, duration, fares, segments, tips
from cabtally.queries.inputs import load_silver_trips


def fare_model_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly base fares and per-mile and per-minute rates to detect tariff changes."""
    return fares.fit_monthly_fare_models(
        load_silver_trips(spark, data_dir, c.RATE_CODE)
    )


def fare_limits_by_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive fare-per-mile outlier thresholds for each rate code from the data."""
    return fares.compute_fare_limits(load_silver_trips(spark, data_dir, c.RATE_CODE))


def duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations in minutes for held-out trips."""
    return duration.predict_durations(load_silver_trips(spark, data_dir))


def tip_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted tip probability and actual outcome for held-out card trips."""
    return tips.predict_tipping(
        load_silver_trips(spark, data_dir, c.RATE_CODE, c.PAYMENT)
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 3, 25)
) -> DataFrame:
    """Return forecast and actual hourly pickups per zone for the week beginning on ``start``."""
    return demand.forecast_demand(load_silver_trips(spark, data_dir), start)


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each paid trip to one of six segments by distance, duration and fare."""
    return segments.segment_trips(load_silver_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean trip's anomaly score within its peer group and the feature driving it."""
    return anomalies.score_anomalies(
        load_silver_trips(spark, data_dir, c.RATE_CODE, c.PAYMENT)
    )
