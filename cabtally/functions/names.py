"""Helpers for column names that come from input data rather than from this package."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns of ``df`` in schema order, excluding ``names`` (case-insensitive)."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]
