"""Apply keyed changes to a table partitioned by day, at a cost that scales with the batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, row_number

from cabtally.operators.days import build_day_filter
from cabtally.operators.joins import broadcast_if_small, join_on
from cabtally.operators.ordering import Ordering
from cabtally.sources.warehouse import Warehouse

# A row's source: the target table, a side table, or the incoming batch. Ties break in that order.
ORIGIN = "_origin"
IN_TABLE, ASIDE, INCOMING = range(3)

# True when the target table has a row with the same key that must be deleted.
DISPLACES = "_displaces"


def find_upserts(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    ordering: Ordering,
) -> DataFrame:
    """Return the incoming rows that rank strictly ahead of every existing row with the same key.

    ``incoming_df`` must be materialized and have one row per key. ``existing_df`` must have the
    same columns plus ``ORIGIN``.
    """
    incoming_keys_df = broadcast_if_small(incoming_df.select(*key), incoming_df.count())
    matched_df = join_on(existing_df, incoming_keys_df, key, "left_semi")
    candidates_df = matched_df.unionByName(
        incoming_df.withColumn(ORIGIN, lit(INCOMING))
    )
    key_window = Window.partitionBy(*key)
    window_exprs = {
        "_place": row_number().over(key_window.orderBy(*ordering, ORIGIN)),
        DISPLACES: F.min(ORIGIN).over(key_window) == IN_TABLE,
    }
    upserts_df = candidates_df.withColumns(window_exprs).filter(
        f"_place = 1 AND {ORIGIN} = {INCOMING}"
    )
    return upserts_df.drop("_place", ORIGIN)


def apply_changes(
    warehouse: Warehouse,
    table: str,
    changes_df: DataFrame,
    key: Sequence[str],
    insert_condition: Column,
) -> int:
    """Delete superseded rows from ``table`` and insert the changes that meet ``insert_condition``.

    ``changes_df`` is the materialized output of :func:`find_upserts`. Returns the number of changes
    that failed the condition. Insert-only partitions keep their existing files, and nothing is
    written if there are no changes.
    """
    day_col = warehouse.partition_column(table)
    daily_counts_df = changes_df.groupBy(day_col).agg(
        count_if(DISPLACES).alias("displaced"),
        count_if(insert_condition).alias("entering"),
        count_if(~insert_condition).alias("refused"),
    )
    daily_counts = daily_counts_df.collect()
    inserts_df = changes_df.filter(insert_condition)

    if rewrite_partitions := [row for row in daily_counts if row.displaced]:
        rewrite_filter = build_day_filter(
            day_col, [row[day_col] for row in rewrite_partitions]
        )
        delete_keys_df = changes_df.filter(DISPLACES).select(*key)
        delete_keys_df = broadcast_if_small(
            delete_keys_df, sum(row.displaced for row in rewrite_partitions)
        )
        retained_df = join_on(
            warehouse.read(table).filter(rewrite_filter),
            delete_keys_df,
            key,
            "left_anti",
        )
        delete_only_days = [
            row[day_col] for row in rewrite_partitions if not row.entering
        ]
        warehouse.revise(
            table, retained_df, inserts_df.filter(rewrite_filter), delete_only_days
        )
    if insert_only_days := [
        row[day_col] for row in daily_counts if row.entering and not row.displaced
    ]:
        warehouse.append(
            table,
            inserts_df.filter(build_day_filter(day_col, insert_only_days)),
            day_col,
        )
    return sum(row.refused for row in daily_counts)
