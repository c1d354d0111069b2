"""The gold layer: seven small aggregate tables for dashboards."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cabtally import columns as c
from cabtally.analytics.gold import (
    GOLD_TABLES,
    base_totals,
    daily_metrics,
    daily_route_totals,
)
from cabtally.analytics.reports import build_full_report
from cabtally.operators.days import build_day_filter
from cabtally.plans.concurrency import run_concurrently
from cabtally.plans.silver import SILVER
from cabtally.plans.upserts import rewrite_table
from cabtally.reporting import log, log_metrics
from cabtally.sources.scratch import materialize
from cabtally.sources.warehouse import Warehouse

DAILY = "daily_metrics"
ROUTES = "popular_routes"

# Per-day pre-aggregates maintained by incremental refreshes. Other gold updates drop them.
HOUR_TOTALS = "gold_hour_totals"
ROUTE_TOTALS = "gold_route_totals"

# SQL expression that labels each gold table's rows in the combined overview.
_GROUP_LABELS = {
    "daily_metrics": f"date({c.DATE})",
    "hourly_metrics": c.HOUR,
    "popular_routes": f"concat_ws('-', {c.ORIGIN}, {c.DESTINATION})",
    "weekend_comparison": c.WEEKEND,
    "time_of_day": c.DAY_PART,
    "vendor_metrics": f"coalesce(string({c.VENDOR}), 'null')",
    "summary": "'all'",
}

_INSIGHT_TEMPLATES = {
    "busiest_hour": "Most trips start in the hour from {}: {:,.0f}.",
    "highest_fare_hour": "Fares are highest in the hour from {}: ${:,.2f} on average.",
    "top_revenue_period": "{} brings in the most: ${:,.2f}.",
}


def build_gold(warehouse: Warehouse) -> None:
    """Drop and rebuild all gold tables from the silver table, which is scanned only twice."""
    build_table = make_gold_builder(warehouse)
    run_concurrently(
        warehouse.spark, *(partial(build_table, table) for table in GOLD_TABLES)
    )


def build_gold_table(
    warehouse: Warehouse, table: str, source: DataFrame | None = None
) -> None:
    """Rebuild a single gold table from ``source``, which defaults to the silver table.

    Any existing version of the table is dropped only after the new one has been written.
    """
    gold_df = GOLD_TABLES[table](warehouse.read(SILVER) if source is None else source)
    warehouse.replace(table, gold_df)


def make_gold_builder(warehouse: Warehouse) -> Callable[[str], None]:
    """Pre-aggregate silver once, and return a function that rebuilds a gold table by name."""
    silver_df = warehouse.read(SILVER)
    log_metrics("Silver loaded", {"rows": silver_df.count()})
    log_metrics("Silver schema", dict(silver_df.dtypes))
    warehouse.drop(HOUR_TOTALS, ROUTE_TOTALS)
    totals_df = materialize(base_totals(silver_df), "totals")
    return lambda table: build_gold_table(
        warehouse, table, silver_df if table == ROUTES else totals_df
    )


def refresh_gold(
    warehouse: Warehouse, silver_df: DataFrame, days: Sequence[date | None]
) -> None:
    """Incrementally refresh all gold tables after the trips on ``days`` have changed.

    Only the first call scans all of ``silver_df``, to store per-day totals. Later calls replace the
    totals for ``days`` and derive the gold tables from the totals.
    """
    day_filter = build_day_filter(c.DATE, days)

    def refresh_totals(
        table: str, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        refreshed_df = aggregate(silver_df.filter(day_filter))
        rewrite_table(
            warehouse,
            table,
            aggregate(silver_df),
            lambda existing_df: existing_df.filter(~day_filter).union(refreshed_df),
        )
        return warehouse.read(table)

    hour_totals_df, route_totals_df = run_concurrently(
        warehouse.spark,
        partial(refresh_totals, HOUR_TOTALS, base_totals),
        partial(refresh_totals, ROUTE_TOTALS, daily_route_totals),
    )
    sources = dict.fromkeys(GOLD_TABLES, hour_totals_df) | {ROUTES: route_totals_df}
    run_concurrently(
        warehouse.spark,
        *(partial(build_gold_table, warehouse, *entry) for entry in sources.items()),
    )


def refresh_daily_metrics(
    warehouse: Warehouse, silver_df: DataFrame, days: Sequence[date | None]
) -> None:
    """Recompute the daily metrics for ``days``, deleting any day with no trips in ``silver_df``.

    Adds a ``refreshed`` column that is true for the days in the latest refresh.
    """
    day_filter = build_day_filter(c.DATE, days)
    refreshed_df = daily_metrics(silver_df.filter(day_filter)).withColumn(
        "refreshed", lit(True)
    )

    def merge(existing_df: DataFrame) -> DataFrame:
        return (
            existing_df.filter(~day_filter)
            .withColumn("refreshed", lit(False))
            .unionByName(refreshed_df)
        )

    warehouse.drop(HOUR_TOTALS, ROUTE_TOTALS)
    rewrite_table(warehouse, DAILY, refreshed_df, merge)


def build_gold_report(warehouse: Warehouse) -> DataFrame:
    """Return the data for all charts and insights from four gold tables, and log the insights."""
    tables = ("hourly_metrics", "time_of_day", "weekend_comparison", "vendor_metrics")
    report_df = build_full_report(*map(warehouse.read, tables))
    for _, label, insight, value in report_df.filter(
        "section = 'key_insights'"
    ).collect():
        log.info(_INSIGHT_TEMPLATES[insight].format(label, value))
    return report_df


def build_gold_overview(warehouse: Warehouse) -> DataFrame:
    """Return the trip count, revenue and average fare for every row of the seven gold tables."""

    def select_metrics(table: str) -> DataFrame:
        return warehouse.read(table).selectExpr(
            f"'{table}' AS table_name",
            f"string({_GROUP_LABELS[table]}) AS group_label",
            "trip_count AS total_trips" if table == ROUTES else "total_trips",
            "double(NULL) AS total_revenue" if table == ROUTES else "total_revenue",
            "avg_fare",
        )

    return reduce(DataFrame.union, map(select_metrics, GOLD_TABLES))
