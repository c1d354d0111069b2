"""Idempotent table writes for retried jobs and streaming queries."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cabtally.operators.days import build_day_filter
from cabtally.operators.dedup import deduplicate
from cabtally.operators.joins import MAX_BROADCAST_KEYS, join_on
from cabtally.sources.warehouse import Warehouse

# Partition column for tables that have no date column of their own.
DAY = "day"


def rewrite_table(
    warehouse: Warehouse,
    table: str,
    initial_df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite a small table by applying ``merge`` to it, or create it from ``initial_df``."""
    warehouse.replace(
        table, merge(warehouse.read(table)) if warehouse.exists(table) else initial_df
    )


def append_new_keys(
    warehouse: Warehouse,
    table: str,
    incoming_df: DataFrame,
    key: Sequence[str],
    day_col: str,
) -> list[date | None]:
    """Append one row per new key to a table partitioned by ``day_col``, using null-safe matching.

    Rows with the same key must have the same day, so only the key columns of the affected
    partitions are read. Returns the affected days. ``incoming_df`` is evaluated more than once.
    """
    warehouse.finish_revision(table)
    counts_by_day = dict(incoming_df.groupBy(day_col).count().collect())
    deduplicated_df = deduplicate(incoming_df, key)
    if not warehouse.exists(table):
        warehouse.replace(table, deduplicated_df, day_col)
    elif counts_by_day:
        existing_keys_df = (
            warehouse.read(table)
            .filter(build_day_filter(day_col, counts_by_day))
            .select(*key)
        )
        if sum(counts_by_day.values()) <= MAX_BROADCAST_KEYS:
            # Broadcast a small batch to avoid shuffling the existing keys.
            existing_keys_df = broadcast(
                join_on(
                    existing_keys_df,
                    broadcast(incoming_df.select(*key)),
                    key,
                    "left_semi",
                )
            )
        warehouse.append(
            table, join_on(deduplicated_df, existing_keys_df, key, "left_anti"), day_col
        )
    return list(counts_by_day)


def upsert_daily_summaries(
    warehouse: Warehouse,
    table: str,
    incoming_df: DataFrame,
    key: Sequence[str],
    day_col: str,
    summarize: Callable[[DataFrame], DataFrame],
) -> list[date | None]:
    """Maintain ``table`` as ``summarize`` applied to all rows seen so far, deduplicated by ``key``.

    The deduplicated rows are stored in a second table partitioned by ``day_col``. Only the days in
    ``incoming_df`` are recomputed, and those days are returned. ``summarize`` must aggregate each
    day independently and produce at least one row per day.
    """
    seen_table = f"{table}_seen"
    days = append_new_keys(warehouse, seen_table, incoming_df, key, day_col)
    affected_df = warehouse.read(seen_table).filter(build_day_filter(day_col, days))
    warehouse.overwrite_partitions(table, summarize(affected_df), day_col)
    return days
