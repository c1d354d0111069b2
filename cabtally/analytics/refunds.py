"""Match refunds to charges and compute revenue net of refunds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    isnotnull,
    sequence,
    to_date,
    when,
    zeroifnull,
)

from cabtally import columns as c
from cabtally.functions.checks import all_of
from cabtally.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    time_bucket,
    to_micros,
)
from cabtally.functions.numbers import cents, is_positive, magnitude_band
from cabtally.operators.joins import join_on, filter_by_keys
from cabtally.operators.running import find_next_marked_position

# Maximum time between the arrival of a charge and its reversal.
REVERSAL_HOURS = 72


def match_refunds(raw: DataFrame) -> DataFrame:
    """Match each distinct refund to the smallest charge for the same trip that covers it.

    ``match_kind`` is ``full``, ``partial`` or ``unmatched``. A key containing a null identifies no
    trip and never matches. Amounts are scanned in sorted order to avoid a pairwise join.
    """
    total = col(c.TOTAL)
    refunded_keys = raw.filter(is_positive(-total)).groupBy(*c.SHUFFLE_KEY).count()
    is_charge = (total > 0) & all_of(map(isnotnull, c.TRIP_KEY))
    amounts = (
        filter_by_keys(
            raw.filter(is_positive(F.abs(total))), refunded_keys, c.SHUFFLE_KEY
        )
        .groupBy(*c.SHUFFLE_KEY, F.abs(total).alias("amount"))
        .agg(bool_or(is_charge).alias("charged"), bool_or(total < 0).alias("refunded"))
    )
    with_charges = find_next_marked_position(
        amounts,
        c.SHUFFLE_KEY,
        "amount",
        "charged",
        magnitude_band("amount"),
        "charge_amount",
    )
    return with_charges.filter("refunded").selectExpr(
        *c.TRIP_KEY,
        "amount AS refund_amount",
        "charge_amount",
        "CASE WHEN charge_amount = amount THEN 'full' WHEN charge_amount > amount THEN 'partial' "
        "ELSE 'unmatched' END AS match_kind",
    )


def net_revenue_by_day(silver: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute daily revenue in cents, gross and net of the refunds dropped by deduplication.

    Cleaning keeps a charge and discards its reversal, so silver overstates revenue. Duplicate
    refunds are counted once.
    """
    total = col(c.TOTAL)
    refunds = (
        raw.filter(is_positive(-total))
        .select(*c.SHUFFLE_KEY, c.TOTAL)
        .distinct()
        .groupBy(*c.SHUFFLE_KEY)
        .agg(F.sum(cents(-total)).alias("refund"))
    )
    refund = when(total > 0, col("refund"))
    return (
        join_on(silver, refunds, c.SHUFFLE_KEY, "left")
        .groupBy(c.DATE)
        .agg(
            count("*").alias("total_trips"),
            zeroifnull(F.sum(cents(total))).alias("gross_cents"),
            count(refund).alias("refunded_trips"),
            zeroifnull(F.sum(refund)).alias("refund_cents"),
        )
        .withColumn("net_cents", expr("gross_cents - refund_cents"))
    )


def filter_reversal_candidates(feed: DataFrame) -> DataFrame:
    """Keep feed records eligible for reversal matching: a complete key and a non-zero total."""
    candidates = feed.dropna(subset=c.TRIP_KEY).filter(is_positive(F.abs(c.TOTAL)))
    return candidates.select(c.RECORD_ID, c.RECEIVED, *c.TRIP_KEY, c.TOTAL)


def pair_reversals(
    charges: DataFrame, refunds: DataFrame, within_hours: int = REVERSAL_HOURS
) -> DataFrame:
    """Join each charge to every exact reversal for the same trip received ``within_hours`` of it.

    Both inputs come from :func:`filter_reversal_candidates`. The join key includes the arrival
    time, in buckets ``within_hours`` wide, so records far apart in time are never compared.
    """
    max_lag_micros = within_hours * MICROS_PER_HOUR
    received_micros = to_micros(c.RECEIVED)
    bucket = time_bucket(received_micros, max_lag_micros)
    total = col(c.TOTAL)
    bucketed_charges = charges.filter(total > 0).select(
        *c.TRIP_KEY,
        total.alias("charge_amount"),
        bucket.alias("slot"),
        col(c.RECORD_ID).alias("charge_record_id"),
        received_micros.alias("charged_at"),
    )
    bucketed_refunds = refunds.filter(total < 0).select(
        *c.TRIP_KEY,
        (-total).alias("charge_amount"),
        explode(sequence(bucket - 1, bucket + 1)).alias("slot"),
        col(c.RECORD_ID).alias("refund_record_id"),
        received_micros.alias("refunded_at"),
        to_date(c.RECEIVED).alias("refund_date"),
    )
    lag_micros = col("refunded_at") - col("charged_at")
    return (
        bucketed_charges.join(
            bucketed_refunds, [*c.SHUFFLE_KEY, "charge_amount", "slot"]
        )
        .filter(F.abs(lag_micros) <= max_lag_micros)
        .select(
            "charge_record_id",
            "refund_record_id",
            c.VENDOR,
            "charge_amount",
            (lag_micros / MICROS_PER_SECOND).alias("lag_seconds"),
            "refund_date",
        )
    )
