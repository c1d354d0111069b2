"""Date filters that support partition pruning and predicate pushdown."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, to_date


def collect_distinct_days(df: DataFrame, time_col: str) -> list[date | None]:
    """Collect a column's distinct dates. The date range bounds the result, not the row count."""
    return [day for (day,) in df.select(to_date(time_col)).distinct().collect()]


def build_day_filter(time_col: str, days: Collection[date | None]) -> Column:
    """Build a predicate for rows whose date is in ``days``; None matches null timestamps.

    The IN list prunes partitions. A range predicate is added because only that is pushed down to
    the file scan.
    """
    literals = [f"DATE '{day}'" for day in sorted(set(days) - {None})]
    predicates = [f"{time_col} IS NULL"] if None in days else []
    if literals:
        in_range = f"{time_col} >= {literals[0]} AND {time_col} < {literals[-1]} + 1"
        predicates.append(f"{in_range} AND date({time_col}) IN ({', '.join(literals)})")
    return expr(" OR ".join(predicates) or "false")
