"""Rebuild the silver layer: in full, with a quarantine table, or one month at a time."""

import re
from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from cabtally import columns as c
from cabtally.analytics import cleaning
from cabtally.analytics.quality import outlier_examples
from cabtally.functions.clock import month_label
from cabtally.functions.names import quoted
from cabtally.operators.days import build_day_filter
from cabtally.operators.ordering import select_columns
from cabtally.plans.bronze import read_bronze_records
from cabtally.plans.concurrency import run_concurrently
from cabtally.reporting import log_metrics, log_rows, show
from cabtally.rules import DEFAULT_RULES, STAGES, CleaningRules
from cabtally.sources.sessions import clone_session
from cabtally.sources.warehouse import Warehouse

SILVER = "silver"
QUARANTINE = "silver_quarantine"

# Columns shown when previewing enriched trips.
PREVIEW_COLUMNS = (
    c.VENDOR,
    c.DATE,
    c.DISTANCE,
    c.MINUTES,
    c.SPEED,
    c.DAY_PART,
    c.WEEKEND,
    c.TOTAL,
)


def build_silver(
    warehouse: Warehouse, rules: CleaningRules = DEFAULT_RULES
) -> dict[str, int]:
    """Overwrite silver with cleaned bronze trips, and return the number of rows removed per stage.

    All report metrics are observed during the write, so bronze is shuffled only once.
    """
    # Clone the session: observe() makes it unserializable, which breaks some MLlib models.
    bronze_df = read_bronze_records(
        warehouse.in_session(clone_session(warehouse.spark))
    )
    observation = Observation()
    flagged_df = cleaning.with_rejection_stage(
        cleaning.deduplicate_trips(bronze_df), rules
    )
    clean_df = cleaning.select_accepted(
        flagged_df.observe(observation, *_cleaning_metrics(bronze_df))
    )
    _, outlier_rows = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(SILVER, clean_df),
        lambda: outlier_examples(bronze_df, rules).collect(),
    )

    remaining_count = bronze_df.count()
    log_metrics(
        "Bronze loaded", {"rows": remaining_count, "columns": len(bronze_df.columns)}
    )
    if not remaining_count:
        return dict.fromkeys(STAGES, 0)
    metrics = observation.get
    log_metrics(
        "Nulls after deduplication",
        {
            name: count
            for name, count in zip(bronze_df.columns, metrics["nulls"])
            if count
        },
    )
    removed_by_stage = {STAGES[0]: remaining_count - metrics["keys"]} | {
        stage: metrics[stage] for stage in STAGES[1:]
    }
    for stage, removed_count in removed_by_stage.items():
        remaining_count -= removed_count
        log_metrics(
            f"Stage {stage}", {"removed": removed_count, "remaining": remaining_count}
        )
    show(
        "Sample of clean trips", select_columns(warehouse.read(SILVER), PREVIEW_COLUMNS)
    )
    log_rows("Sample of outliers", outlier_rows)
    return removed_by_stage


def _cleaning_metrics(bronze_df: DataFrame) -> list[Column]:
    stage = col(cleaning.STAGE)
    null_counts_sql = ", ".join(
        f"count_if({quoted(name)} IS NULL)" for name in bronze_df.columns
    )
    return [
        F.count("*").alias("keys"),
        expr(f"array({null_counts_sql}) AS nulls"),
        *(count_if(stage == name).alias(name) for name in STAGES[1:]),
    ]


def build_silver_with_quarantine(
    warehouse: Warehouse, raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Overwrite silver, and quarantine each rejected raw row with its rejection stage."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(SILVER, cleaning.clean_trips(raw, rules)),
        lambda: warehouse.replace(QUARANTINE, cleaning.rejected_records(raw, rules)),
    )


def build_monthly_silver(
    warehouse: Warehouse, raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Overwrite silver with a table partitioned by pickup month."""
    clean_df = cleaning.clean_trips(raw, rules).withColumn(c.MONTH, month_label(c.DATE))
    warehouse.replace(SILVER, clean_df, partition_by=c.MONTH, gather=False)


def reload_month(
    warehouse: Warehouse,
    late_df: DataFrame,
    month: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> None:
    """Rebuild one monthly silver partition (``yyyy-MM``) from bronze and late-arriving records.

    The pickup time is part of the trip key, so each month can be cleaned independently. If bronze
    was built with ``build_dated_bronze``, only that month's partition is read.
    """
    if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"expected a month as yyyy-MM, got {month!r}")
    if warehouse.partition_column(SILVER) != c.MONTH:
        raise ValueError(
            "silver is not stored by month; run build_monthly_silver first"
        )
    year, month_number = map(int, month.split("-"))
    days = [
        date(year, month_number, day + 1)
        for day in range(monthrange(year, month_number)[1])
    ]
    bronze_df = read_bronze_records(warehouse, days)
    combined_df = bronze_df.union(
        select_columns(late_df, bronze_df.columns).filter(
            build_day_filter(c.PICKUP, days)
        )
    )
    warehouse.overwrite_partition(
        SILVER, cleaning.clean_trips(combined_df, rules), c.MONTH, month
    )
