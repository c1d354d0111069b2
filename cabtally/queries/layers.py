"""Queries that build the bronze, silver and gold layers and read the results back from storage."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cabtally.analytics.cleaning import clean_trips, prune_columns
from cabtally.analytics.clock_changes import correct_clock_changes
from cabtally.analytics.gold import GOLD_TABLES
from cabtally.operators.profiling import count_non_nulls, describe_schema
from cabtally.plans import refresh
from cabtally.plans.bronze import BRONZE, build_bronze
from cabtally.plans.gold import (
    DAILY,
    ROUTES,
    build_gold,
    build_gold_table,
    build_gold_overview,
)
from cabtally.plans.reconciliation import reconcile_layers
from cabtally.plans.silver import (
    QUARANTINE,
    SILVER,
    build_silver,
    build_silver_with_quarantine,
)
from cabtally.queries.inputs import load, load_silver_trips, table_path
from cabtally.sources.scratch import materialize
from cabtally.sources.sessions import clone_session
from cabtally.sources.tables import get_table_format
from cabtally.sources.warehouse import Warehouse


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and audit the raw trips, then ingest them unchanged into bronze."""
    warehouse = Warehouse.scratch(spark)
    build_bronze(warehouse, table_path(data_dir, "trips"))
    return warehouse.read(BRONZE)


def bronze_replace_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite bronze with three different schemas, profiling its columns after each load."""
    warehouse = Warehouse.scratch(spark)
    profiles = []
    for load_no, source_table in enumerate(("trip_feed", "trip_archive", "trips"), 1):
        warehouse.replace(BRONZE, load(spark, data_dir, source_table))
        bronze = warehouse.read(BRONZE)
        schema_df = describe_schema(bronze)
        # Materialize the counts now because the next load overwrites the files.
        profile = schema_df.join(
            materialize(count_non_nulls(bronze), "fill"), "column_name"
        )
        columns = [*schema_df.columns, "row_count", "non_null_count"]
        profiles.append(profile.select(lit(load_no).alias("load_no"), *columns))
    return reduce(DataFrame.union, profiles)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from stored bronze: one valid, enriched row per trip, excluding outliers."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(BRONZE, load(spark, data_dir))
    build_silver(warehouse)
    return warehouse.read(SILVER)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and return each quarantined raw row with the stage that rejected it."""
    warehouse = Warehouse.scratch(spark)
    build_silver_with_quarantine(warehouse, load(spark, data_dir))
    return warehouse.read(QUARANTINE)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all seven gold tables and return each row's trip count, revenue and average fare."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(SILVER, load_silver_trips(spark, data_dir))
    build_gold(warehouse)
    return build_gold_overview(warehouse)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all nine tables from the raw files and return each table's shape and trip count."""
    target = Warehouse.scratch(spark)
    refresh.full_refresh(
        spark, table_path(data_dir, "trips"), target.namespace, target.location
    )
    return refresh.build_inventory(target).drop("attempt", "total_revenue")


def full_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh partway through gold, resume it, and list which attempt wrote each table."""
    target = Warehouse.scratch(spark)
    refresh_args = (
        spark,
        table_path(data_dir, "trips"),
        target.namespace,
        target.location,
    )
    refresh.full_refresh(*refresh_args, stop_after=ROUTES)
    refresh.full_refresh(*refresh_args, resume=True)
    return refresh.build_inventory(target).select(
        "table_name", "attempt", "row_count", "total_revenue"
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers and reconcile their daily row counts and amounts."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(BRONZE, prune_columns(load(spark, data_dir)))
    warehouse.replace(SILVER, clean_trips(warehouse.read(BRONZE)))
    build_gold_table(warehouse, DAILY)
    return reconcile_layers(warehouse)


def gold_catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold with Parquet, then ORC, as the session default format and list the tables."""
    # Change the default format in a cloned session to leave the caller's config untouched.
    session = clone_session(spark)
    scratch = Warehouse.scratch(session)
    scratch.replace(SILVER, load_silver_trips(session, data_dir))
    warehouse = Warehouse(
        session, scratch.namespace, scratch.location, table_format=None
    )

    def summarize_table(table: str, run_no: int) -> DataFrame:
        storage_format = get_table_format(session, warehouse.catalog_name(table))
        return refresh.describe_table(warehouse, table, run_no).select(
            col("attempt").alias("run_no"),
            "table_name",
            lit(storage_format).alias("storage_format"),
            "row_count",
            "column_count",
            "total_trips",
            "total_revenue",
        )

    run_summaries = []
    for run_no, default_format in enumerate(("parquet", "orc"), 1):
        session.conf.set("spark.sql.sources.default", default_format)
        build_gold(warehouse)
        # Collect these seven rows now because the next run overwrites the tables.
        summary = reduce(
            DataFrame.union, (summarize_table(table, run_no) for table in GOLD_TABLES)
        )
        run_summaries.append(spark.createDataFrame(summary.toArrow()))
    return reduce(DataFrame.union, run_summaries)


def clock_change_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver using elapsed time to correct durations of trips spanning a DST transition."""
    warehouse = Warehouse.scratch(spark)
    clock_changes = load(spark, data_dir, "clock_changes")
    warehouse.replace(
        SILVER, correct_clock_changes(load(spark, data_dir), clock_changes)
    )
    return warehouse.read(SILVER)
