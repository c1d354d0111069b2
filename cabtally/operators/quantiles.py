"""Exact quantiles per group, without holding a group's values in memory."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cabtally.functions.numbers import magnitude_band
from cabtally.operators.running import add_running_totals

MEDIAN = Fraction(1, 2)


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    few_values: bool = False,
) -> DataFrame:
    """Return one row per group with ``value_count`` (n) and a column for each of ``quantiles``.

    Uses the nearest-rank method: quantile p is the value at position ceil(pn) in ascending order,
    without interpolation. Values must be finite. Equal values are counted before the shuffle, and
    distinct values are ranked in slices. Set ``few_values`` to skip slicing when each group's
    distinct values fit in one task.
    """
    counts = df.groupBy(*group_by, value_col).agg(count("*").alias("n"))
    slice_by = None if few_values else magnitude_band(value_col)
    ranked = add_running_totals(counts, group_by, [value_col], ["n"], slice_by)

    def build_quantile_agg(p: Fraction) -> Column:
        rank_reached = col("n_so_far") * p.denominator >= col("n_overall") * p.numerator
        return F.min(when(rank_reached, col(value_col)))

    return ranked.groupBy(*group_by).agg(
        F.sum("n").alias("value_count"),
        *(build_quantile_agg(p).alias(name) for name, p in quantiles.items()),
    )
