"""Individual gold tables and their chart data, each built from a materialized silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from cabtally import columns as c
from cabtally.analytics import reports
from cabtally.plans.gold import build_gold, build_gold_table, build_gold_report
from cabtally.plans.silver import SILVER
from cabtally.queries.inputs import load_silver_trips
from cabtally.sources.warehouse import Warehouse


def _materialize_gold_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(SILVER, load_silver_trips(spark, data_dir))
    for table in tables:
        build_gold_table(warehouse, table)
    return [warehouse.read(table) for table in tables]


def gold_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and averages per pickup date, sorted by date."""
    (daily_metrics,) = _materialize_gold_tables(spark, data_dir, "daily_metrics")
    return daily_metrics.orderBy(c.DATE)


def gold_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and average fare by hour of day to identify peak hours."""
    (hourly_metrics,) = _materialize_gold_tables(spark, data_dir, "hourly_metrics")
    return hourly_metrics.orderBy(c.HOUR)


def gold_popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 routes by descending trip count, with average fare and distance."""
    (routes,) = _materialize_gold_tables(spark, data_dir, "popular_routes")
    return routes.orderBy(desc("trip_count"), *c.ROUTE)


def gold_weekend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday trip metrics."""
    return _materialize_gold_tables(spark, data_dir, "weekend_comparison")[0]


def gold_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and averages for morning, afternoon, evening and night."""
    return _materialize_gold_tables(spark, data_dir, "time_of_day")[0]


def gold_vendor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and averages per vendor, sorted by descending trip count."""
    (vendor_metrics,) = _materialize_gold_tables(spark, data_dir, "vendor_metrics")
    return vendor_metrics.orderBy(desc("total_trips"), c.VENDOR)


def gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with overall totals, averages and the date range covered."""
    return _materialize_gold_tables(spark, data_dir, "summary")[0]


def report_hourly_volume_vs_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for trip volume and average fare by hour."""
    return reports.hourly_volume_vs_fare(
        *_materialize_gold_tables(spark, data_dir, "hourly_metrics")
    )


def report_period_volume_vs_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for trip volume (in thousands) and average fare by time of day."""
    return reports.period_volume_vs_fare(
        *_materialize_gold_tables(spark, data_dir, "time_of_day")
    )


def report_weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data comparing weekday and weekend averages."""
    return reports.weekend_vs_weekday(
        *_materialize_gold_tables(spark, data_dir, "weekend_comparison")
    )


def report_vendor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for revenue by vendor, labelled with trip counts."""
    return reports.vendor_revenue(
        *_materialize_gold_tables(spark, data_dir, "vendor_metrics")
    )


def report_key_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest hour, the highest-fare hour and the highest-revenue time of day."""
    return reports.key_insights(
        *_materialize_gold_tables(spark, data_dir, "hourly_metrics", "time_of_day")
    )


def warehouse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, then derive all chart data and insights using only the stored gold tables."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(SILVER, load_silver_trips(spark, data_dir))
    build_gold(warehouse)
    return build_gold_report(warehouse)
