"""Helpers for logging job reports to the ``cabtally`` logger at INFO level."""

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row

log = logging.getLogger("cabtally")


def log_metrics(title: str, metrics: Mapping[str, Any]) -> None:
    """Log metrics as ``name=value`` pairs on one line."""
    formatted = ", ".join(f"{name}={value}" for name, value in metrics.items())
    log.info("%s: %s", title, formatted or "none")


def log_rows(title: str, rows: Sequence[Row]) -> None:
    """Log a few rows as an aligned table."""
    if not rows:
        log.info("%s: none", title)
        return
    lines = [list(rows[0].asDict()), *([str(value) for value in row] for row in rows)]
    widths = [max(map(len, cells)) for cells in zip(*lines)]
    table = "\n".join("  ".join(map(str.rjust, line, widths)) for line in lines)
    log.info("%s:\n%s", title, table)


def show(title: str, df: DataFrame, num_rows: int = 10) -> None:
    """Log the first ``num_rows`` rows of ``df``."""
    log_rows(title, df.take(num_rows))
