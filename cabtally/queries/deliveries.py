"""Backfills and incremental loads that avoid a full rebuild."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hour,
    lit,
    octet_length,
    spark_partition_id,
    to_date,
    zeroifnull,
)

from cabtally import columns as c
from cabtally.analytics.cleaning import clean_trips, prune_columns
from cabtally.analytics.gold import daily_metrics
from cabtally.analytics.quality import rebuild_diff
from cabtally.operators.days import collect_distinct_days
from cabtally.operators.dedup import deduplicate
from cabtally.operators.joins import join_on
from cabtally.operators.ordering import select_columns
from cabtally.plans import merges
from cabtally.plans.backfill import backfill_archive
from cabtally.plans.bronze import (
    BRONZE,
    DELIVERY,
    read_bronze_records,
    build_dated_bronze,
    build_labelled_bronze,
)
from cabtally.plans.compaction import compact, get_file_stats
from cabtally.plans.concurrency import run_concurrently
from cabtally.plans.gold import (
    DAILY,
    build_gold_overview,
    refresh_daily_metrics,
    refresh_gold,
)
from cabtally.plans.rollback import roll_back_delivery
from cabtally.plans.silver import SILVER, build_monthly_silver, reload_month
from cabtally.queries.inputs import load
from cabtally.sources.scratch import materialize
from cabtally.sources.warehouse import Warehouse
from cabtally.streaming.layers import FEED_BRONZE


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill archived trips into bronze using the current schema and return the added rows."""
    warehouse = Warehouse.scratch(spark)
    build_labelled_bronze(warehouse, load(spark, data_dir))
    archive = load(spark, data_dir, "trip_archive")
    codes = load(spark, data_dir, "trip_codes")
    return backfill_archive(warehouse, archive, codes)


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, second_batch_from: str = "2024-04-08 00:00:00"
) -> DataFrame:
    """Build and return silver, merging in the feed as two batches split by arrival time."""
    raw = load(spark, data_dir)
    feed = load(spark, data_dir, "trip_feed")
    warehouse = Warehouse.scratch(spark)
    merges.build_mergeable_silver(warehouse, raw)
    is_first_batch = col(c.RECEIVED) < lit(second_batch_from).cast("timestamp_ntz")
    for batch in (feed.filter(is_first_batch), feed.filter(~is_first_batch)):
        merges.merge_into_silver(warehouse, batch)
    return warehouse.read(SILVER)


def silver_month_reload(
    spark: SparkSession, data_dir: str, month: str = "2024-03"
) -> DataFrame:
    """Partition silver by month, reload one with its late records, and summarize each month."""
    raw = load(spark, data_dir)
    feed = load(spark, data_dir, "trip_feed")
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: build_dated_bronze(warehouse, raw),
        lambda: build_monthly_silver(warehouse, raw),
    )
    reload_month(warehouse, feed, month)
    trips_by_month = warehouse.read(SILVER).groupBy(c.MONTH)
    return trips_by_month.agg(
        count("*").alias("total_trips"),
        F.sum(c.TOTAL).alias("total_revenue"),
        F.min(c.PICKUP).alias("first_pickup"),
        F.max(c.PICKUP).alias("last_pickup"),
    )


def silver_rebuild_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean trips that a rebuild including the feed would add, remove or change."""
    return rebuild_diff(load(spark, data_dir), load(spark, data_dir, "trip_feed"))


def gold_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily metrics table, then refresh only the days affected by the feed."""
    raw = prune_columns(load(spark, data_dir))
    feed = select_columns(load(spark, data_dir, "trip_feed"), raw.columns)
    warehouse = Warehouse.scratch(spark)
    *_, days = run_concurrently(
        spark,
        lambda: build_dated_bronze(warehouse, raw),
        lambda: warehouse.replace(DAILY, daily_metrics(clean_trips(raw))),
        lambda: collect_distinct_days(feed, c.PICKUP),
    )
    refresh_daily_metrics(
        warehouse, clean_trips(read_bronze_records(warehouse, days).union(feed)), days
    )
    return warehouse.read(DAILY)


def gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, merge the feed, and refresh all gold tables for the affected days."""
    warehouse = Warehouse.scratch(spark)
    merges.build_mergeable_silver(warehouse, prune_columns(load(spark, data_dir)))
    refresh_gold(warehouse, warehouse.read(SILVER), days=[])
    days = merges.merge_into_silver(warehouse, load(spark, data_dir, "trip_feed"))
    refresh_gold(warehouse, warehouse.read(SILVER), days)
    return build_gold_overview(warehouse)


def trip_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections and return the latest record per trip, including feed-only columns."""
    warehouse = Warehouse.scratch(spark)
    merges.build_latest_records(warehouse, load(spark, data_dir))
    merges.upsert_corrections(warehouse, load(spark, data_dir, "trip_feed"))
    return warehouse.read(merges.LATEST).drop(c.DATE)


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed version of a trip's distance and amounts with its validity period."""
    warehouse = Warehouse.scratch(spark)
    merges.build_trip_history(warehouse, load(spark, data_dir, "trip_feed"))
    return warehouse.read(merges.HISTORY)


def delivery_rollback(
    spark: SparkSession, data_dir: str, faulty: str = "2024-04-05"
) -> DataFrame:
    """Load the feed as daily deliveries, roll one back, and compare each day before and after."""
    warehouse = Warehouse.scratch(spark)
    feed = deduplicate(load(spark, data_dir, "trip_feed"), [c.RECORD_ID])
    deliveries = feed.withColumn(DELIVERY, to_date(c.RECEIVED).cast("string"))
    build_labelled_bronze(warehouse, load(spark, data_dir))
    warehouse.overwrite_partitions(BRONZE, deliveries, DELIVERY)
    merges.build_mergeable_silver(warehouse, read_bronze_records(warehouse))
    refresh_gold(warehouse, warehouse.read(SILVER), days=[])

    def count_by_day(table: str, alias: str) -> DataFrame:
        return (
            warehouse.read(table).groupBy(to_date(c.PICKUP)).count().toDF(c.DATE, alias)
        )

    def read_daily_gold(suffix: str) -> DataFrame:
        daily_totals = warehouse.read(DAILY).select(
            to_date(c.DATE), "total_trips", "total_revenue"
        )
        return daily_totals.toDF(c.DATE, f"trips_{suffix}", f"revenue_{suffix}")

    join_on_date = partial(join_on, key=[c.DATE], how="left")
    before = materialize(
        join_on_date(count_by_day(BRONZE, "rows_before"), read_daily_gold("before")),
        "before",
    )
    roll_back_delivery(warehouse, faulty)
    after = [
        count_by_day(BRONZE, "bronze_rows"),
        count_by_day(SILVER, "silver_rows"),
        read_daily_gold("after"),
    ]
    metric_columns = [
        "bronze_rows",
        "silver_rows",
        *before.columns[2:],
        "trips_after",
        "revenue_after",
    ]
    return reduce(join_on_date, after, before).selectExpr(
        c.DATE,
        "rows_before - zeroifnull(bronze_rows) AS withdrawn_rows",
        *(f"zeroifnull({name}) AS {name}" for name in metric_columns),
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as hourly files, compact them, and return daily row and file statistics."""
    warehouse = Warehouse.scratch(spark)
    feed = load(spark, data_dir, "trip_feed").withColumn(
        c.RECEIVED_DATE, to_date(c.RECEIVED)
    )
    # Each shuffle partition holds a single hour of the day, so hours never share a file.
    partitions_per_hour = math.ceil(
        int(spark.conf.get("spark.sql.shuffle.partitions")) / 24
    )
    partition_id = (
        hour(c.RECEIVED) * partitions_per_hour
        + spark_partition_id() % partitions_per_hour
    )
    hourly_feed = (
        feed.withColumn("_task", partition_id)
        .repartitionById(24 * partitions_per_hour, "_task")
        .drop("_task")
    )
    warehouse.replace(FEED_BRONZE, hourly_feed, c.RECEIVED_DATE, gather=False)

    stats_before = materialize(
        get_file_stats(warehouse, FEED_BRONZE).drop("bytes"), "before"
    )
    compact(warehouse, FEED_BRONZE)
    stats_after = get_file_stats(warehouse, FEED_BRONZE)
    remark_bytes = zeroifnull(F.sum(octet_length("remark"))).alias("remark_bytes")
    return (
        warehouse.read(FEED_BRONZE)
        .groupBy(c.RECEIVED_DATE)
        .agg(count("*").alias("row_count"), remark_bytes)
        .join(stats_before.toDF(c.RECEIVED_DATE, "files_before"), c.RECEIVED_DATE)
        .join(
            stats_after.toDF(c.RECEIVED_DATE, "files_after", "bytes_after"),
            c.RECEIVED_DATE,
        )
    )
