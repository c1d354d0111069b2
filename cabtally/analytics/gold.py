"""The seven gold tables, computed from silver trips.

Values are not rounded. Refunds count as trips and reduce sums and means. Pre-aggregated input can
replace silver: :func:`popular_routes` accepts :func:`daily_route_totals`, and the other six accept
:func:`base_totals`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, desc, expr, grouping_id

from cabtally import columns as c
from cabtally.functions.trip_columns import (
    gold_time_of_day,
    is_weekend,
    pickup_day_start,
)
from cabtally.operators.ordering import top_k
from cabtally.rules import TOP_ROUTES

# SQL expressions for a single trip's contribution to each additive measure.
_SUM_EXPRS = {
    "trips": "1L",
    "revenue": c.TOTAL,
    "fares": c.FARE,
    "known_fares": f"int({c.FARE} IS NOT NULL)",
    "miles": c.DISTANCE,
    "minutes": c.MINUTES,
    "tips": c.TIP,
    "known_tips": f"int({c.TIP} IS NOT NULL)",
}

# Published measures derived from those sums. Distance and duration are never null in a valid trip.
_MEASURE_EXPRS = {
    "total_trips": "zeroifnull(sum(trips))",
    "trip_count": "sum(trips)",
    "total_revenue": "sum(revenue)",
    "avg_fare": "try_divide(sum(fares), sum(known_fares))",
    "avg_distance": "sum(miles) / sum(trips)",
    "avg_duration": "sum(minutes) / sum(trips)",
    "avg_duration_min": "sum(minutes) / sum(trips)",
    "avg_tip": "try_divide(sum(tips), sum(known_tips))",
    "earliest_trip": "min(earliest)",
    "latest_trip": "max(latest)",
}

_COMMON_MEASURES = ("total_trips", "total_revenue", "avg_fare")


def _to_base_totals(df: DataFrame) -> DataFrame:
    """Convert silver trips to single-trip totals, or return pre-aggregated input unchanged."""
    if "known_tips" in df.columns:
        return df
    exprs = _SUM_EXPRS | {"earliest": c.PICKUP, "latest": c.PICKUP}
    keys = (c.DATE, c.HOUR, c.VENDOR, *c.ROUTE)
    return df.selectExpr(*keys, *(f"{sql} AS {name}" for name, sql in exprs.items()))


def _aggregate_totals(silver: DataFrame, *keys: Column | str) -> DataFrame:
    exprs = [f"sum({x}) AS {x}" for x in _SUM_EXPRS] + [
        "min(earliest) earliest",
        "max(latest) latest",
    ]
    return _to_base_totals(silver).groupBy(*keys).agg(*map(expr, exprs))


def _weekend_column() -> Column:
    return is_weekend(col(c.DATE)).alias(c.WEEKEND)


def _day_part_column() -> Column:
    return gold_time_of_day(col(c.HOUR)).alias(c.DAY_PART)


def _measure_columns(*names: str) -> list[Column]:
    return [expr(f"{_MEASURE_EXPRS[name]} AS {name}") for name in names]


def base_totals(silver: DataFrame) -> DataFrame:
    """Aggregate totals by day, hour and vendor. Output size does not grow with trips per day."""
    return _aggregate_totals(silver, c.DATE, c.HOUR, c.VENDOR)


def daily_route_totals(silver: DataFrame) -> DataFrame:
    """Aggregate totals by day and route."""
    return _aggregate_totals(silver, c.DATE, *c.ROUTE)


def daily_metrics(silver: DataFrame) -> DataFrame:
    """Compute trip count, revenue and means for each pickup day with trips, sorted by date."""
    by_day = _to_base_totals(silver).groupBy(
        pickup_day_start(col(c.DATE)).alias(c.DATE)
    )
    return by_day.agg(
        *_measure_columns(*_COMMON_MEASURES, "avg_distance", "avg_duration_min")
    ).orderBy(c.DATE)


def hourly_metrics(silver: DataFrame) -> DataFrame:
    """Compute trip count, revenue and mean fare by hour of day across all dates, sorted by hour."""
    return (
        _to_base_totals(silver)
        .groupBy(c.HOUR)
        .agg(*_measure_columns(*_COMMON_MEASURES))
        .orderBy(c.HOUR)
    )


def popular_routes(silver: DataFrame, k: int = TOP_ROUTES) -> DataFrame:
    """Return the top ``k`` directed routes by trip count, breaking ties by ascending zone ids."""
    by_route = _to_base_totals(silver).groupBy(*c.ROUTE)
    metrics = by_route.agg(*_measure_columns("trip_count", "avg_fare", "avg_distance"))
    return top_k(metrics, [desc("trip_count"), *c.ROUTE], k)


def weekend_comparison(silver: DataFrame) -> DataFrame:
    """Compare metrics for weekend and weekday trips."""
    by_weekend = _to_base_totals(silver).groupBy(_weekend_column())
    return by_weekend.agg(
        *_measure_columns(*_COMMON_MEASURES, "avg_distance", "avg_tip")
    )


def time_of_day_metrics(silver: DataFrame) -> DataFrame:
    """Compute metrics by time of day. The buckets differ from silver's column of the same name."""
    by_day_part = _to_base_totals(silver).groupBy(_day_part_column())
    return by_day_part.agg(*_measure_columns(*_COMMON_MEASURES, "avg_distance"))


def vendor_metrics(silver: DataFrame) -> DataFrame:
    """Compute metrics by vendor, including the null vendor, sorted by descending trip count."""
    by_vendor = _to_base_totals(silver).groupBy(c.VENDOR)
    metrics = by_vendor.agg(
        *_measure_columns(*_COMMON_MEASURES, "avg_distance", "avg_tip")
    )
    return metrics.orderBy(desc("total_trips"), c.VENDOR)


def overall_summary(silver: DataFrame) -> DataFrame:
    """Return a single row of totals and means, with the first and last pickup times."""
    means = ("avg_distance", "avg_duration", "avg_tip")
    return _to_base_totals(silver).agg(
        *_measure_columns(*_COMMON_MEASURES, *means, "earliest_trip", "latest_trip")
    )


# Gold table builders keyed by table name, in build order.
GOLD_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "daily_metrics": daily_metrics,
    "hourly_metrics": hourly_metrics,
    "popular_routes": popular_routes,
    "weekend_comparison": weekend_comparison,
    "time_of_day": time_of_day_metrics,
    "vendor_metrics": vendor_metrics,
    "summary": overall_summary,
}


def metrics_cube(silver: DataFrame) -> DataFrame:
    """Build a cube of gold measures and distinct routes over vendor, weekend and time of day.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), which
    distinguishes a subtotal from the null vendor. Trips are pre-aggregated by route so that the
    cube has few rows to expand.
    """
    dimensions = (c.VENDOR, c.WEEKEND, c.DAY_PART)
    measures = (*_COMMON_MEASURES, "avg_distance", "avg_tip")
    return (
        _aggregate_totals(
            silver, c.VENDOR, _weekend_column(), _day_part_column(), *c.ROUTE
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            *_measure_columns(*measures),
            count_distinct(*c.ROUTE).alias("route_count"),
        )
        .select("rollup_level", *dimensions, *measures, "route_count")
    )
