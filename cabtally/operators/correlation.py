"""Pairwise linear and rank correlations."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, min_by, posexplode

from cabtally.functions.numbers import finite_or_null, magnitude_band
from cabtally.operators.joins import join_lookup
from cabtally.operators.running import add_running_totals
from cabtally.sources.scratch import materialize


def compute_correlations(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of ``measures``.

    Each pair uses the rows where both values are finite, and ties get their average rank. Both
    coefficients are null if either column is constant. Only distinct values are ranked; the ranks
    are joined back to the rows and summed in one aggregation. Measures with two decimal places have
    low cardinality, so this usually avoids shuffling the rows.
    """
    values_df = materialize(
        df.select(*(finite_or_null(name).alias(name) for name in measures)), "measures"
    )
    ranks = materialize(_compute_centred_ranks(values_df, measures), "ranks")
    # Centre values on their median to avoid catastrophic cancellation in the sums.
    median = min_by(
        "value", F.abs(array(*(f"rank_with_{x}" for x in measures))[ranks.measure])
    )
    medians = dict(ranks.groupBy("measure").agg(median).take(len(measures)))
    for index, name in enumerate(measures):
        lookup_df = ranks.filter(ranks.measure == index).select(
            ranks.value.alias(name),
            (ranks.value - medians.get(index, 0)).alias(f"{name}_offset"),
            *(
                col(f"rank_with_{other}").alias(f"{name}_with_{other}")
                for other in measures
            ),
        )
        values_df = join_lookup(values_df, lookup_df, [name])

    pairs_sql = ", ".join(
        _pair_correlation_sql(a, b) for a, b in combinations(measures, 2)
    )
    return values_df.selectExpr(f"array({pairs_sql}) AS pairs").select(inline("pairs"))


def _compute_centred_ranks(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each distinct value's average rank, centred on 0, over pairwise-complete rows."""
    counts = (
        df.select(posexplode(array(*measures)).alias("measure", "value"), *measures)
        .filter("value IS NOT NULL")
        .groupBy("measure", "value")
        .agg(*(F.count(name).alias(name) for name in measures))
    )
    ranked = add_running_totals(
        counts, ["measure"], ["value"], measures, magnitude_band("value")
    )
    centred = (
        f"{x}_so_far - ({x} + {x}_overall) / 2 AS rank_with_{x}" for x in measures
    )
    return ranked.selectExpr("measure", "value", *centred)


def _pair_correlation_sql(a: str, b: str) -> str:
    """Build the SQL aggregate for one pair. A column is constant iff all centred ranks are 0."""
    x, y = f"{a}_offset", f"{b}_offset"
    u, v = f"{a}_with_{b}", f"{b}_with_{a}"
    count = f"count({x} + {y})"

    def sum_sql(term: str) -> str:
        return f"sum(IF({x} + {y} IS NULL, 0, {term}))"

    def comoment_sql(p: str, q: str) -> str:
        return f"({sum_sql(f'{p} * {q}')} - {sum_sql(p)} * {sum_sql(q)} / {count})"

    rank_norm = f"sqrt({sum_sql(f'{u} * {u}')} * {sum_sql(f'{v} * {v}')})"
    pearson = f"try_divide({comoment_sql(x, y)}, sqrt({comoment_sql(x, x)}) * sqrt({comoment_sql(y, y)}))"
    return (
        f"struct('{a}' AS column_a, '{b}' AS column_b, {count} AS pair_count, "
        f"IF({rank_norm} > 0, {pearson}, NULL) AS pearson, "
        f"try_divide({sum_sql(f'{u} * {v}')}, {rank_norm}) AS spearman)"
    )
