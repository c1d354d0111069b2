"""Monitor the feed for late records, invalid records and reversals."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    make_dt_interval,
    to_date,
)

from cabtally import columns as c
from cabtally.analytics.cleaning import (
    STAGE,
    filter_plausible_records,
    with_rejection_stage,
)
from cabtally.analytics.refunds import (
    REVERSAL_HOURS,
    filter_reversal_candidates,
    pair_reversals,
)
from cabtally.functions.clock import hour_start
from cabtally.functions.numbers import cents
from cabtally.operators.days import build_day_filter
from cabtally.plans.upserts import DAY, append_new_keys, upsert_daily_summaries
from cabtally.rules import DEFAULT_RULES, STAGES, CleaningRules
from cabtally.sources.warehouse import Warehouse
from cabtally.streaming.flows import Flow

HOURLY_RECEIPTS = "hourly_receipts"
LATE_RECORDS = "late_records"
FEED_QUALITY = "feed_quality"
MOVEMENTS = "money_movements"
REVERSALS = "reversals"


def publish_hourly_receipts(
    feed: DataFrame,
    warehouse: Warehouse,
    grace_hours: int = 2,
    rules: CleaningRules = DEFAULT_RULES,
) -> list[Flow]:
    """Maintain record counts and totals in cents per pickup hour, split into on-time and late.

    A record is late if it is received more than ``grace_hours`` after its pickup hour ends. Late
    records are also written unchanged to a separate table. Lateness depends only on the record's
    own timestamps, so replays are deterministic.
    """
    hour = hour_start(c.PICKUP).alias("hour_start")
    is_late = col(c.RECEIVED) > hour + make_dt_interval(hours=lit(1 + grace_hours))
    records = filter_plausible_records(feed, rules).drop(*c.DERIVED_COLUMNS)
    amounts = records.select(
        c.RECORD_ID,
        hour,
        is_late.alias("late"),
        cents(c.TOTAL).alias("cents"),
        to_date(c.PICKUP).alias(DAY),
    )
    late_records = records.filter(is_late).withColumn(
        c.RECEIVED_DATE, to_date(c.RECEIVED)
    )

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start", DAY).agg(
            expr("count_if(NOT late) AS on_time_records"),
            expr("zeroifnull(sum(IF(late, 0, cents))) AS on_time_cents"),
            expr("count_if(late) AS late_records"),
            expr("zeroifnull(sum(IF(late, cents, 0))) AS late_cents"),
        )

    def write_receipts(batch: DataFrame) -> None:
        upsert_daily_summaries(
            warehouse, HOURLY_RECEIPTS, batch, [c.RECORD_ID], DAY, aggregate_hourly
        )

    def write_late_records(batch: DataFrame) -> None:
        append_new_keys(warehouse, LATE_RECORDS, batch, [c.RECORD_ID], c.RECEIVED_DATE)

    return [
        Flow(HOURLY_RECEIPTS, amounts, write_receipts),
        Flow(LATE_RECORDS, late_records, write_late_records),
    ]


def monitor_quality(
    feed: DataFrame, warehouse: Warehouse, rules: CleaningRules = DEFAULT_RULES
) -> list[Flow]:
    """Maintain counts of delivered rows and validation results per received hour and vendor.

    Each record is validated independently, skipping the deduplication stage. Copies are counted per
    batch ID, so redeliveries are included but retried batches are not double-counted.
    """
    group_by = ["hour_start", c.VENDOR, DAY]
    validation_results = with_rejection_stage(feed, rules).select(
        c.RECORD_ID,
        hour_start(c.RECEIVED).alias("hour_start"),
        c.VENDOR,
        coalesce(STAGE, lit("passed")).alias("verdict"),
        to_date(c.RECEIVED).alias(DAY),
    )

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        records = df.groupBy(c.RECORD_ID, *group_by, "verdict").agg(
            F.sum("count").alias("copies")
        )
        verdict = col("verdict")
        return records.groupBy(group_by).agg(
            F.sum("copies").alias("delivered_rows"),
            count("*").alias("record_count"),
            *(
                count_if(verdict == x).alias(f"{x}_records")
                for x in (*STAGES[1:], "passed")
            ),
        )

    def write_batch(batch: DataFrame) -> None:
        counts = batch.groupBy(batch.columns).count()
        upsert_daily_summaries(
            warehouse,
            FEED_QUALITY,
            counts,
            [c.RECORD_ID, "batch"],
            DAY,
            aggregate_hourly,
        )

    return [Flow(FEED_QUALITY, validation_results, write_batch, batch_column="batch")]


def match_reversals(
    feed: DataFrame, warehouse: Warehouse, within_hours: int = REVERSAL_HOURS
) -> list[Flow]:
    """Pair each reversal with its charges as soon as both have arrived, in either order.

    A stream-stream join would either drop records behind the watermark or keep every charge in
    state. Instead, candidates are stored in a table partitioned by received date, and each batch is
    joined with only the nearby date partitions.
    """
    candidates = filter_reversal_candidates(feed).withColumn(
        c.RECEIVED_DATE, to_date(c.RECEIVED)
    )
    within_days = math.ceil(within_hours / 24)

    def write_batch(batch: DataFrame) -> None:
        days = append_new_keys(
            warehouse, MOVEMENTS, batch, [c.RECORD_ID], c.RECEIVED_DATE
        )
        scan_days = {
            day + timedelta(days=n)
            for day in days
            for n in range(-within_days, within_days + 1)
        }
        history = warehouse.read(MOVEMENTS).filter(
            build_day_filter(c.RECEIVED_DATE, list(scan_days))
        )
        deduplicated_batch = batch.distinct()
        pairs = pair_reversals(history, deduplicated_batch, within_hours).union(
            pair_reversals(deduplicated_batch, history, within_hours)
        )
        pairs.persist()
        try:
            key_columns = ["charge_record_id", "refund_record_id"]
            append_new_keys(warehouse, REVERSALS, pairs, key_columns, "refund_date")
        finally:
            pairs.unpersist()

    return [Flow(REVERSALS, candidates, write_batch)]
