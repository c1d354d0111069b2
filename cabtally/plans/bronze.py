"""The bronze layer: raw records, stored exactly as delivered."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, to_date, zeroifnull

from cabtally import columns as c
from cabtally.analytics.audits import find_negative_amount_rows
from cabtally.functions.checks import (
    all_amounts_positive,
    any_amount_negative,
    is_non_refund_vendor,
)
from cabtally.functions.clock import month_start
from cabtally.functions.names import quoted
from cabtally.functions.numbers import fingerprint
from cabtally.operators.days import build_day_filter
from cabtally.operators.dedup import find_duplicate_keys, find_first_duplicate_rows
from cabtally.operators.ordering import preview
from cabtally.operators.profiling import build_profile_aggregate
from cabtally.plans.concurrency import run_concurrently
from cabtally.reporting import log_metrics, log_rows, show
from cabtally.rules import DEFAULT_RULES, CleaningRules
from cabtally.sources.scratch import materialize
from cabtally.sources.tables import scan_parquet
from cabtally.sources.warehouse import Warehouse

BRONZE = "bronze"

# Records have no ID and exact duplicates are valid, so a delivery label is the only way to identify
# the rows of a later delivery and let a rerun overwrite them instead of appending them again.
DELIVERY = "delivery"
FIRST_DELIVERY = "initial"


def build_bronze(
    warehouse: Warehouse, source_path: str, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Audit the Parquet files at ``source_path``, then overwrite bronze with the unchanged data."""
    raw = scan_parquet(warehouse.spark, source_path)
    row_count = audit_records(raw, rules)
    warehouse.replace(BRONZE, raw)
    log_metrics("Bronze written", {"rows": row_count})


def build_labelled_bronze(warehouse: Warehouse, raw: DataFrame) -> None:
    """Overwrite bronze with a table partitioned by delivery, with ``raw`` as the first delivery."""
    labelled_df = raw.withColumn(DELIVERY, lit(FIRST_DELIVERY))
    warehouse.replace(BRONZE, labelled_df, DELIVERY, gather=False)


def build_dated_bronze(warehouse: Warehouse, raw: DataFrame) -> None:
    """Overwrite bronze with a table optimized for date filters in :func:`read_bronze_records`.

    The table is partitioned by pickup month, and each file is sorted by an added ``pickup_date``
    column so that Parquet statistics can be used to skip other days. Data skipping does not work
    on timestamps without a time zone.
    """
    dated_df = raw.withColumns(
        {c.DATE: to_date(c.PICKUP), c.MONTH: month_start(c.PICKUP)}
    )
    warehouse.replace(
        BRONZE, dated_df.sortWithinPartitions(c.MONTH, c.DATE), c.MONTH, gather=False
    )


def read_bronze_records(
    warehouse: Warehouse, days: Sequence[date | None] | None = None
) -> DataFrame:
    """Read bronze without its partition and sort columns, optionally filtered by pickup day."""
    bronze_df = warehouse.read(BRONZE)
    partition_col = warehouse.partition_column(BRONZE)
    if days is not None and partition_col == c.MONTH:
        months = {day and day.replace(day=1) for day in days}
        bronze_df = bronze_df.filter(
            build_day_filter(c.MONTH, months) & build_day_filter(c.DATE, days)
        )
    elif days is not None:
        bronze_df = bronze_df.filter(build_day_filter(c.PICKUP, days))
    return bronze_df.drop(
        *{c.MONTH: (c.DATE, c.MONTH), DELIVERY: (DELIVERY,)}.get(partition_col, ())
    )


def add_delivery(
    warehouse: Warehouse, records: DataFrame, label: str | None = None
) -> str:
    """Write a later delivery to bronze so that rebuilds include it, and return its label.

    Reusing a label overwrites its partition; the default label is a hash of ``records``. Columns
    not in the bronze schema are ignored. If bronze is not yet partitioned by delivery, it is
    rewritten once.
    """
    if label == FIRST_DELIVERY:
        raise ValueError(
            f"the label {label!r} belongs to the rows that bronze started with"
        )
    if warehouse.partition_column(BRONZE) != DELIVERY:
        build_labelled_bronze(warehouse, read_bronze_records(warehouse))
    if label is None:
        row_hash = fingerprint(*map(quoted, records.columns)).cast("decimal(38, 0)")
        label = (
            f"records-{int(records.agg(F.sum(row_hash)).first()[0] or 0) % 2**64:016x}"
        )
    warehouse.overwrite_partition(BRONZE, records, DELIVERY, label)
    return label


def audit_records(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> int:
    """Log shape, statistics, nulls, duplicate keys and suspect amounts, and return the row count.

    Scans the data three times: for the metrics, the duplicate keys, and their first records.
    """
    audits = (
        partial(audit, raw, rules) for audit in (_audit_values, _audit_duplicates)
    )
    return run_concurrently(raw.sparkSession, *audits)[0]


def _audit_values(raw: DataFrame, rules: CleaningRules) -> int:
    row_count, profiles, positive_count, negative_count = raw.agg(
        count("*"),
        build_profile_aggregate(raw),
        count_if(all_amounts_positive()),
        count_if(is_non_refund_vendor(rules) & any_amount_negative()),
    ).first()
    log_metrics("Shape", {"rows": row_count, "columns": len(raw.columns)})
    log_rows("Null counts and column statistics", profiles)
    show("Sample records", preview(raw))
    log_metrics(
        "Amounts",
        {
            "all_positive_rows": positive_count,
            "unexplained_negative_rows": negative_count,
        },
    )
    if negative_count:
        show(
            "Sample of unexplained negative amounts",
            find_negative_amount_rows(raw, rules),
        )
    return row_count


def _audit_duplicates(raw: DataFrame, rules: CleaningRules) -> None:
    duplicate_keys_df = materialize(find_duplicate_keys(raw, c.TRIP_KEY), "keys")
    totals_df = duplicate_keys_df.agg(
        count("*").alias("keys"),
        zeroifnull(F.sum("count")).alias("records"),
        count_if(is_non_refund_vendor(rules)).alias("keys_not_explained_by_refunds"),
    )
    log_metrics("Repeated trip keys", totals_df.first().asDict())
    show("Sample of repeated trip keys", duplicate_keys_df, 20)
    show(
        "First records of repeated keys",
        find_first_duplicate_rows(raw, duplicate_keys_df, c.TRIP_KEY, 100),
        100,
    )
