"""Arithmetic on doubles that may be null, NaN or infinite."""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    from_json,
    isnull,
    lit,
    log2,
    rint,
    signum,
    when,
    xxhash64,
)


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    value = col(value) if isinstance(value, str) else value
    return when(is_finite(value), value)


def is_positive(value: Column | str) -> Column:
    """Check that the value is finite and positive. A plain ``> 0`` would also accept NaN."""
    value = col(value) if isinstance(value, str) else value
    return (value > 0) & (value < math.inf)


def cents(dollars: Column | str) -> Column:
    """Convert dollars to integer cents, rounding half away from zero; null if not finite."""
    abs_cents = floor(_round_to_hundredths(F.abs(dollars)))
    return when(is_finite(dollars), signum(dollars).cast("long") * abs_cents)


def round_hundredths(value: Column) -> Column:
    """Round a non-negative value like ``round(value, 2)``, but several times faster.

    To round a double half-up, Spark converts it to a string and parses that as a decimal. The
    decimal is at or above a midpoint such as 1.005 exactly when the input is at or above the double
    nearest to that midpoint, so a single comparison gives the same result.
    """
    return _round_to_hundredths(value) / 100


def _round_to_hundredths(value: Column) -> Column:
    lower = rint(value * 100 - 0.5)
    return lower + (value >= (lower + 0.5) / 100).cast("double")


def magnitude_band(value: Column | str, per_doubling: int = 32) -> Column:
    """Map a finite ``value`` to a monotonically non-decreasing band index.

    Bands have equal width on a log scale, so the value range need not be known in advance.
    """
    min_exponent = -1075
    band = floor((log2(F.abs(value)) - min_exponent) * per_doubling)
    return coalesce(signum(value).cast("long") * band, lit(0))


def fingerprint(*values: Column | str, seed: int = 0) -> Column:
    """Compute a null-aware 64-bit hash that distinguishes ``(null, 1)`` from ``(1, null)``."""
    return xxhash64(lit(seed), *values, *map(isnull, values))


def array_literal(values: Iterable[float | list[float]], element_type: str) -> Column:
    """Build an array literal of finite numbers, avoiding the per-element JVM calls of ``lit``."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
