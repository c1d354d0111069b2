"""Projection, previews, sorting and top-k."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

from cabtally.functions.names import quoted

Ordering = Sequence[Column | str]


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.select(*map(quoted, columns))


def preview(df: DataFrame, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` arbitrary rows, reading only as much input as needed."""
    return df.limit(limit)


def sort_rows(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Sort all rows, breaking ties by input partition so that a hot key can span tasks."""
    return (
        df.withColumn("_tie", spark_partition_id())
        .orderBy(*order_by, "_tie")
        .drop("_tie")
    )


def top_k(df: DataFrame, order_by: Ordering, k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, using a heap per task instead of a full sort."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Ordering, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark recognises this pattern and limits each task to ``k`` rows per group before the shuffle,
    so a large group does not end up in one task.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)
