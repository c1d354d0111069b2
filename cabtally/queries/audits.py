"""Data quality audits of the raw records and the results of each cleaning stage."""

from pyspark.sql import DataFrame, SparkSession

from cabtally import columns as c
from cabtally.analytics import (
    audits,
    cleaning,
    near_duplicates,
    providers,
    quality,
    refunds,
)
from cabtally.operators import dedup
from cabtally.queries.inputs import load, materialize_trips
from cabtally.reporting import log_metrics, log_rows, show
from cabtally.sources.scratch import materialize


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate trip key with its record count."""
    return dedup.find_duplicate_keys(load(spark, data_dir), c.TRIP_KEY)


def audit_duplicate_keys_other_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trip keys, excluding the vendor that records refunds as trips."""
    keys = materialize(
        audits.duplicate_keys_excluding_refund_vendor(load(spark, data_dir)), "keys"
    )
    log_metrics(
        "Repeated keys of providers that book no refunds", {"keys": keys.count()}
    )
    return keys


def audit_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with a duplicate, fully populated trip key, sorted by key."""
    duplicates = dedup.find_duplicate_rows(load(spark, data_dir), c.TRIP_KEY)
    show("First records of repeated keys", duplicates, 100)
    return duplicates


def first_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 records with a duplicate trip key, avoiding a full sort."""
    raw = load(spark, data_dir)
    return dedup.find_first_duplicate_rows(
        raw, dedup.find_duplicate_keys(raw, c.TRIP_KEY), c.TRIP_KEY, 100
    )


def positive_money_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records whose fare, tip and total are all positive."""
    return audits.positive_money_count(load(spark, data_dir))


def audit_money_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-positive and negative records per vendor to trace negative amounts."""
    sign_counts = materialize(
        audits.amount_sign_counts_by_vendor(load(spark, data_dir)), "signs"
    )
    totals = sign_counts.selectExpr(
        "zeroifnull(sum(all_positive_rows)) AS rows"
    ).first()
    log_metrics("Records with positive fare, tip and total", totals.asDict())
    return sign_counts


def audit_negative_money_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a negative amount from vendors that do not record refunds."""
    negative_rows = audits.find_negative_amount_rows(load(spark, data_dir))
    log_metrics("Unexplained negative amounts", {"rows": negative_rows.count()})
    return negative_rows


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by trip key, keeping one arbitrary record, with no other cleaning."""
    raw = load(spark, data_dir)
    trips = materialize(dedup.deduplicate(raw, c.SHUFFLE_KEY), "trips")
    # Both counts are read from Parquet footer metadata.
    deduped_count = trips.count()
    log_metrics(
        "Deduplication",
        {"removed": raw.count() - deduped_count, "remaining": deduped_count},
    )
    return trips


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate key as exact duplicates, a reversal or conflicting records."""
    return audits.duplicate_conflicts(load(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clean trips that are likely duplicates with slightly different timestamps."""
    return near_duplicates.near_duplicate_groups(
        materialize_trips(spark, data_dir, c.DISTANCE)
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, dropped and output rows of each cleaning stage."""
    return quality.cleaning_funnel(load(spark, data_dir))


def drop_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first two cleaning stages: deduplicate, then drop rows missing required values."""
    return cleaning.drop_missing_required(
        cleaning.deduplicate_trips(load(spark, data_dir))
    )


def keep_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, enriched trips from the first three cleaning stages, including outliers."""
    return cleaning.filter_valid_records(
        cleaning.deduplicate_trips(load(spark, data_dir))
    )


def _load_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_valid_records(
        cleaning.deduplicate_trips(cleaning.prune_columns(load(spark, data_dir)))
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers among otherwise valid trips, overall and per threshold."""
    metrics = quality.quality_report(_load_valid_trips(spark, data_dir))
    log_rows("Sample of outliers", metrics.first().examples)
    return metrics.drop("examples")


def outlier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return otherwise valid trips that are outliers in duration, speed or distance."""
    outliers = cleaning.filter_outlier_rows(_load_valid_trips(spark, data_dir))
    return outliers.select(*c.TRIP_KEY, *quality.OUTLIER_COLUMNS)


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality failures and pass rate per vendor and month."""
    return quality.quality_scorecard(load(spark, data_dir))


def total_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendors and payment types whose totals differ from the sum of their components."""
    return audits.total_mismatches(load(spark, data_dir))


def unknown_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone IDs and codes in trips that are missing from the lookup tables."""
    tables = (load(spark, data_dir, name) for name in ("trips", "zones", "trip_codes"))
    return audits.unknown_codes(*tables)


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor reporting gaps over six hours, with other vendors' volume during each."""
    return providers.reporting_gaps(load(spark, data_dir))


def vendor_thin_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect partial outages: days when a vendor's share of records is far below normal."""
    return providers.low_volume_days(load(spark, data_dir))


def vendor_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each vendor's latency from dropoff to first feed arrival for new trips."""
    return providers.feed_delays(
        load(spark, data_dir, "trip_feed"), load(spark, data_dir)
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each negative record to its original charge to check whether it is a reversal."""
    return refunds.match_refunds(load(spark, data_dir))


def net_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue net of the refunds that deduplication drops."""
    raw = cleaning.prune_columns(load(spark, data_dir))
    return refunds.net_revenue_by_day(cleaning.clean_trips(raw), raw)
