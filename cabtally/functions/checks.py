"""Cleaning rules as named predicates, shared by filters, audits and streaming jobs."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from cabtally.columns import (
    DISTANCE,
    DROPOFF,
    MINUTES,
    AMOUNT_COLUMNS,
    PICKUP,
    SPEED,
    VENDOR,
)
from cabtally.functions.names import quoted
from cabtally.functions.reuse import reusable
from cabtally.rules import DEFAULT_RULES, CleaningRules


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def is_complete(df: DataFrame, required_columns: Sequence[str]) -> Column:
    """Check that no required column is null or NaN. Column types are read from ``df``."""
    float_columns = {
        name.lower() for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    conditions = [f"{quoted(name)} IS NOT NULL" for name in required_columns]
    conditions += [
        f"NOT isnan({quoted(name)})"
        for name in required_columns
        if name.lower() in float_columns
    ]
    return expr(" AND ".join(conditions) or "true")


def all_amounts_positive() -> Column:
    """Check that fare, tip and total are all strictly positive."""
    return all_of(col(name) > 0 for name in AMOUNT_COLUMNS)


def any_amount_negative() -> Column:
    """Check whether fare, tip or total is negative, regardless of the other two values."""
    return any_of(col(name) < 0 for name in AMOUNT_COLUMNS)


def is_non_refund_vendor(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Check that the vendor is non-null and is not the one that records refunds."""
    return col(VENDOR) != rules.refund_vendor


@reusable
def is_valid(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Check for positive distance and duration, and non-negative amounts (refund vendor exempt).

    A null tip makes the amount check evaluate to null, which counts as a failure.
    """
    amounts_valid = (col(VENDOR) == rules.refund_vendor) | all_of(
        col(name) >= 0 for name in AMOUNT_COLUMNS
    )
    return (col(DROPOFF) > col(PICKUP)) & (col(DISTANCE) > 0) & amounts_valid


def outlier_conditions(rules: CleaningRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the four outlier conditions for an enriched trip, keyed by name."""
    minutes = col(MINUTES)
    return {
        "zero_time": minutes <= 0,
        "too_long": minutes > rules.max_minutes,
        "too_fast": col(SPEED) > rules.max_mph,
        "too_far": col(DISTANCE) > rules.max_miles,
    }


@reusable
def is_outlier(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Check whether an enriched trip meets any outlier condition."""
    return any_of(outlier_conditions(rules).values())


def first_failed_stage(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return the first stage an enriched row fails (missing, invalid or outlier); null if none."""
    return (
        when(~is_complete(df, rules.required), "missing")
        .when(~is_valid(rules).eqNullSafe(True), "invalid")
        .when(is_outlier(rules), "outlier")
    )
