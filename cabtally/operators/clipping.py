"""Iterative sigma clipping per group."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx

from cabtally.operators.joins import join_on
from cabtally.sources.scratch import materialize

# Prevents floating-point error from clipping a value that lies exactly on a bound.
_TOLERANCE_FACTOR = 1 + 1e-12


def sigma_clip(
    df: DataFrame, group_col: str, value_col: str, num_sigmas: float = 3
) -> DataFrame:
    """Drop values over ``num_sigmas`` standard deviations from the group mean until convergence.

    Returns one row per group: the input count (``total``) and the count (``kept``), ``mean``,
    ``least`` and ``greatest`` of the retained values. These always form an interval, so each
    iteration is one aggregation over the materialized distinct values, and only two bounds per
    unconverged group carry over to the next.
    """
    counts = materialize(
        df.groupBy(group_col, col(value_col).alias("x")).count(), "values"
    )
    # Compute moments around the approximate median to avoid catastrophic cancellation in the variance.
    unconverged = counts.groupBy(group_col).agg(
        percentile_approx("x", 0.5, 100).alias("centre"),
        F.sum("count").alias("total"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
    )
    moments = [
        expr("sum(count) AS kept"),
        expr("min(x) AS least"),
        expr("max(x) AS greatest"),
        expr("sum(count * (x - centre)) / sum(count) AS shift"),
        expr("sum(count * (x - centre) * (x - centre)) / sum(count) AS square"),
    ]
    threshold = (
        f"{num_sigmas * _TOLERANCE_FACTOR}D * sqrt(greatest(square - shift * shift, 0))"
    )
    has_outliers = expr("low > least OR high < greatest")
    converged = []
    while not converged or not unconverged.isEmpty():
        state = materialize(
            join_on(
                counts,
                unconverged.select(group_col, "centre", "total", "low", "high"),
                [group_col],
            )
            .filter("x >= low AND x <= high")
            .groupBy(group_col, "centre", "total")
            .agg(*moments)
            .selectExpr(
                "*",
                "centre + shift AS mean",
                f"IF(least < greatest AND {threshold} > 0, {threshold}, NULL) AS reach",
                "greatest(least, mean - reach) AS low",
                "least(greatest, mean + reach) AS high",
            ),
            "limits",
        )
        converged.append(state.filter(~has_outliers))
        unconverged = state.filter(has_outliers)
    group_stats = reduce(DataFrame.union, converged)
    return group_stats.select(group_col, "total", "kept", "mean", "least", "greatest")
