"""Duplicate detection and deduplication by key. Null keys compare as equal unless noted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    isnull,
    row_number,
    spark_partition_id,
    when,
)

from cabtally.functions.checks import all_of
from cabtally.functions.names import columns_except
from cabtally.operators.joins import filter_by_keys
from cabtally.operators.ordering import (
    Ordering,
    select_columns,
    sort_rows,
    top_k,
    top_k_per_group,
)
from cabtally.sources.scratch import materialize


def deduplicate(
    df: DataFrame, key: Sequence[str], order_by: Ordering | None = None
) -> DataFrame:
    """Keep one full row per key: the first by ``order_by``, or an arbitrary one if omitted.

    Requires one shuffle, to which each task writes at most one row per key.
    """
    return top_k_per_group(df, key, order_by or key[:1], 1, "_place").drop("_place")


def flag_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Ordering, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for the row per key that :func:`deduplicate` keeps.

    No row can be dropped before the shuffle, so rows are first ranked by key and input partition.
    Only each partition's first row is then ranked across the key, so no task gets an entire hot key.
    """
    salted_window = Window.partitionBy(*key, "_heat").orderBy(*order_by)
    is_first = row_number().over(salted_window) == 1
    return (
        df.withColumn("_heat", spark_partition_id())
        .withColumn("_heat", when(~is_first, col("_heat")))
        .withColumn(flag_col, is_first & isnull("_heat"))
        .drop("_heat")
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``count``."""
    return df.groupBy(*key).count().filter("count > 1")


def find_duplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate, fully non-null key, sorted by key with key columns first."""
    non_null_df = df.filter(all_of(map(isnotnull, key)))
    duplicates = filter_by_keys(non_null_df, find_duplicate_keys(non_null_df, key), key)
    duplicates = select_columns(duplicates, [*key, *columns_except(df, key)])
    # A sort reads its input twice, first to sample range bounds, so materialize this small result.
    return sort_rows(materialize(duplicates, "duplicates"), key)


def find_first_duplicate_rows(
    df: DataFrame, duplicate_keys_df: DataFrame, key: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of :func:`find_duplicate_rows`.

    ``duplicate_keys_df`` is the output of :func:`find_duplicate_keys`. Only its first ``limit``
    keys are needed, which is few enough to broadcast.
    """
    first_keys = top_k(
        duplicate_keys_df.filter(all_of(map(isnotnull, key))), key, limit
    )
    return top_k(df.join(broadcast(first_keys), list(key), "left_semi"), key, limit)
