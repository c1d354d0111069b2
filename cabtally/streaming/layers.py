"""Incrementally update the bronze, silver and daily gold tables from the feed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from cabtally import columns as c
from cabtally import schemas
from cabtally.operators.days import collect_distinct_days
from cabtally.plans.bronze import BRONZE, add_delivery
from cabtally.plans.gold import refresh_daily_metrics
from cabtally.plans.merges import build_mergeable_silver, merge_into_silver
from cabtally.plans.silver import SILVER
from cabtally.plans.upserts import append_new_keys
from cabtally.rules import DEFAULT_RULES, CleaningRules
from cabtally.sources.warehouse import Warehouse
from cabtally.streaming.flows import Flow

FEED_BRONZE = "feed_bronze"


def land_feed(feed: DataFrame, warehouse: Warehouse) -> list[Flow]:
    """Append each raw record exactly once to a table partitioned by received date."""
    records = feed.withColumn(c.RECEIVED_DATE, to_date(c.RECEIVED))

    def write_batch(batch: DataFrame) -> None:
        append_new_keys(warehouse, FEED_BRONZE, batch, [c.RECORD_ID], c.RECEIVED_DATE)

    return [Flow(FEED_BRONZE, records, write_batch)]


def maintain_silver(
    feed: DataFrame, warehouse: Warehouse, rules: CleaningRules = DEFAULT_RULES
) -> list[Flow]:
    """Merge each batch into silver. The result matches a full rebuild from all records so far."""
    records = feed.select(schemas.TRIPS.names)
    return [
        Flow(
            SILVER, records, lambda batch: _upsert_silver_batch(warehouse, batch, rules)
        )
    ]


def maintain_daily_gold(
    feed: DataFrame, warehouse: Warehouse, rules: CleaningRules = DEFAULT_RULES
) -> list[Flow]:
    """Update silver like :func:`maintain_silver`, then recompute metrics for the affected days.

    Recomputing a day, rather than incrementing its totals, retracts trips that were later corrected.
    """

    def write_batch(batch: DataFrame) -> None:
        affected_days = _upsert_silver_batch(warehouse, batch, rules)
        refresh_daily_metrics(warehouse, warehouse.read(SILVER), affected_days)

    return [Flow("silver_and_daily", feed.select(schemas.TRIPS.names), write_batch)]


def _upsert_silver_batch(
    warehouse: Warehouse, batch: DataFrame, rules: CleaningRules
) -> list[date | None]:
    """Upsert a batch into silver, creating the table if needed, and return the batch's pickup days.

    If a bronze table exists, the batch is written there first so that silver rebuilds include it.
    """
    if warehouse.exists(BRONZE):
        add_delivery(warehouse, batch)
    if warehouse.exists(SILVER):
        return merge_into_silver(warehouse, batch, rules)
    build_mergeable_silver(warehouse, batch, rules)
    return collect_distinct_days(batch, c.PICKUP)
