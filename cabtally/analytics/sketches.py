"""Approximate route statistics from fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    xxhash64,
)

from cabtally import columns as c
from cabtally.functions.clock import month_start, week_start
from cabtally.operators.profiling import SKETCH_PRECISION


def daily_route_sketches(silver: DataFrame) -> DataFrame:
    """Compute the ``trips`` count and a HyperLogLog ``sketch`` of routes per pickup date."""
    return silver.groupBy(c.DATE).agg(
        count("*").alias("trips"),
        hll_sketch_agg(xxhash64(*c.ROUTE), SKETCH_PRECISION).alias("sketch"),
    )


def routes_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into trip counts and approximate distinct route counts.

    Results are per day, week, month and overall.
    """
    period_starts = {
        "day": col(c.DATE),
        "week": week_start(c.DATE),
        "month": month_start(c.DATE),
        "all": lit(None).cast("date"),
    }
    period_cols = [start.alias(kind) for kind, start in period_starts.items()]
    return (
        sketches.unpivot(
            ["trips", "sketch"], period_cols, "period_kind", "period_start"
        )
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("trips").alias("total_trips"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_routes"),
        )
    )


def frequent_routes(raw: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every route with at least ``min_share`` of the rows, and none below half that share.

    A frequent-items sketch with m counters overestimates a count by at most 3.5 n / m. At the size
    used here the error is under a quarter of ``min_share``, so a threshold of three quarters of
    ``min_share`` satisfies both guarantees regardless of route cardinality.
    """
    num_counters = math.ceil(15 / min_share)
    max_routes = math.ceil(2 / min_share)
    route = concat_ws(" ", *c.ROUTE)
    summary = raw.dropna(subset=c.ROUTE).agg(
        count("*").alias("total_rows"),
        call_function("approx_top_k", route, lit(max_routes), lit(num_counters)).alias(
            "top"
        ),
    )
    return (
        summary.select(inline("top"), "total_rows")
        .filter(col("count") >= col("total_rows") * (0.75 * min_share))
        .selectExpr(
            f"bigint(split_part(item, ' ', 1)) AS {c.ORIGIN}",
            f"bigint(split_part(item, ' ', 2)) AS {c.DESTINATION}",
            "count AS approx_rows",
            "total_rows",
        )
    )
