"""Use per-task shuffle read counts to check that no task receives all rows for a hot key."""

import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    to_date,
    when,
)

from cabtally import columns as c
from cabtally.analytics.fleet import busiest_window, peak_concurrent_trips
from cabtally.functions.clock import MICROS_PER_MINUTE, from_micros
from cabtally.operators.joins import join_lookup
from cabtally.queries.catalog import discover_queries
from cabtally.queries.inputs import load
from tests.metrics import measure

ROW_COUNT = 30_000

# Scale down the thresholds so Spark plans this small dataset as it would a large one.
SPARK_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture(scope="module")
def skewed_dir(spark, sample_dir, tmp_path_factory):
    """Write data where a third of the rows share a trip key and another third a route and date."""
    data_dir = tmp_path_factory.mktemp("skewed")
    bucket = col(c.RECORD_ID) % 3
    noon = lit("2024-01-01 12:00:00").cast("timestamp_ntz")
    hot_key = {
        c.VENDOR: lit(2),
        c.PICKUP: noon,
        c.DROPOFF: noon + expr("INTERVAL 1 HOUR"),
    }
    date_offset = when(bucket == 1, to_date(noon) - to_date(c.PICKUP))
    feed_df = (
        load(spark, sample_dir)
        .limit(ROW_COUNT)
        .withColumns({c.RECORD_ID: monotonically_increasing_id(), c.RECEIVED: noon})
        .withColumns(
            {
                name: when(bucket == 0, value).otherwise(col(name))
                for name, value in hot_key.items()
            }
        )
        .withColumns(
            {name: when(bucket <= 1, 117).otherwise(col(name)) for name in c.ROUTE}
        )
        .withColumns(
            {
                name: coalesce(col(name) + date_offset, name)
                for name in (c.PICKUP, c.DROPOFF)
            }
        )
        .repartition(16)
    )
    feed_df.write.parquet(f"{data_dir}/trip_feed.parquet")
    feed_df.drop(c.RECORD_ID, c.RECEIVED).write.parquet(f"{data_dir}/trips.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def scaled_down(spark):
    session = spark.newSession()
    for name, value in SPARK_CONF.items():
        session.conf.set(name, value)
    return session


def test_metrics_detect_skew_in_naive_window(scaled_down, skewed_dir):
    counts_df = load(scaled_down, skewed_dir).selectExpr(
        f"count(*) OVER (PARTITION BY {c.PICKUP})"
    )

    assert measure(scaled_down, counts_df.toArrow).heaviest_task >= ROW_COUNT / 3


def test_join_avoids_skew_when_lookup_is_too_large_to_broadcast(
    scaled_down, monkeypatch
):
    monkeypatch.setattr("cabtally.operators.joins.HEAVY_KEYS", 5)
    skewed_df = scaled_down.range(0, ROW_COUNT, 1, 16).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS k"
    )
    lookup_df = scaled_down.range(ROW_COUNT - 9).selectExpr(
        "nullif(id, 0) AS k", "id + 1 AS v"
    )
    joined_df = join_lookup(skewed_df, lookup_df, ["k"], broadcast_keys=10)

    assert measure(scaled_down, joined_df.toArrow).heaviest_task < ROW_COUNT / 6
    matches_expected = f"v <=> IF(k >= {ROW_COUNT - 9}, NULL, zeroifnull(k) + 1)"
    assert (
        joined_df.columns == ["k", "v"]
        and joined_df.filter(matches_expected).count() == ROW_COUNT
    )


@pytest.mark.parametrize(
    "question, answer",
    [(busiest_window, "total_trips"), (peak_concurrent_trips, "peak_trips")],
)
def test_timestamps_within_one_second_are_distributed_across_tasks(
    scaled_down, question, answer
):
    trips_df = scaled_down.range(0, ROW_COUNT, 1, 16).select(
        lit(117).alias(c.ORIGIN),
        from_micros(col("id")).alias(c.PICKUP),
        from_micros(col("id") + MICROS_PER_MINUTE).alias(c.DROPOFF),
        lit(1.0).alias(c.TOTAL),
    )
    rows = []

    metrics = measure(scaled_down, lambda: rows.extend(question(trips_df).collect()))

    assert [row[answer] for row in rows] == [ROW_COUNT]
    assert metrics.heaviest_task < ROW_COUNT / 4


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_funnel",
        "silver_quarantine",
        "audit_duplicate_rows",
        "duplicate_conflicts",
        "trip_version_history",
        "fare_outliers_by_route",
        "stratified_trip_sample",
        "zone_busiest_window",
        "next_pickup_wait",
        "peak_concurrent_trips",
        "stream_popular_routes",
        "measure_correlations",
        "trip_anomaly_scores",
        "near_duplicate_groups",
        "approx_known_key_screen",
        "stream_refund_matching",
    ],
)
def test_each_task_reads_less_than_half_of_hot_key_rows(scaled_down, skewed_dir, name):
    metrics = measure(
        scaled_down, lambda: discover_queries()[name](scaled_down, skewed_dir).toArrow()
    )

    assert metrics.heaviest_task < ROW_COUNT / 6
