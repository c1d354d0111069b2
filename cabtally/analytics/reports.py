"""Chart-ready datasets and key insights built from the small gold tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, desc, inline, lit, struct, when

from cabtally import columns as c
from cabtally.operators.ordering import top_k

_REVENUE_MILLIONS_EXPR = "total_revenue / 1000000 AS revenue_millions"


def hourly_volume_vs_fare(hourly: DataFrame) -> DataFrame:
    """Return trip count and average fare per hour, sorted by hour regardless of storage order."""
    return hourly.select(c.HOUR, "total_trips", "avg_fare").orderBy(c.HOUR)


def period_volume_vs_fare(periods: DataFrame) -> DataFrame:
    """Return trip count in thousands and average fare per day part."""
    return periods.selectExpr(
        c.DAY_PART, "total_trips / 1000 AS trips_thousands", "avg_fare"
    )


def weekend_vs_weekday(weekend: DataFrame) -> DataFrame:
    """Compare weekday and weekend average fare, distance and tip, with one row per metric.

    The ``weekday`` or ``weekend`` column is null if that group has no trips.
    """
    rows = [
        struct(
            lit(metric).alias("metric"),
            F.max(when(~col(c.WEEKEND), col(metric))).alias("weekday"),
            F.max(when(col(c.WEEKEND), col(metric))).alias("weekend"),
        )
        for metric in ("avg_fare", "avg_distance", "avg_tip")
    ]
    return weekend.agg(array(rows).alias("rows")).select(inline("rows"))


def vendor_revenue(vendors: DataFrame) -> DataFrame:
    """Return revenue in millions per provider, with a label such as ``1,234 trips``."""
    return vendors.selectExpr(
        f"string({c.VENDOR}) AS vendor",
        _REVENUE_MILLIONS_EXPR,
        "format_number(total_trips, 0) || ' trips' AS trips_label",
    )


def busiest_hour(hourly: DataFrame) -> DataFrame:
    """Return the hour with the most trips, breaking ties by earliest hour."""
    return _top_group_by_measure(hourly, c.HOUR, "total_trips")


def highest_fare_hour(hourly: DataFrame) -> DataFrame:
    """Return the hour with the highest average fare, breaking ties by earliest hour."""
    return _top_group_by_measure(hourly, c.HOUR, "avg_fare")


def top_revenue_period(periods: DataFrame) -> DataFrame:
    """Return the day part with the highest revenue, breaking ties alphabetically."""
    return _top_group_by_measure(periods, c.DAY_PART, "total_revenue")


def key_insights(hourly: DataFrame, periods: DataFrame) -> DataFrame:
    """Combine the three insights above as rows of ``insight``, ``winner`` and ``insight_value``."""

    def format_insight(name: str, top_df: DataFrame, suffix: str = "") -> DataFrame:
        group_col, measure_col = top_df.columns
        return top_df.select(
            lit(name).alias("insight"),
            concat(col(group_col).cast("string"), lit(suffix)).alias("winner"),
            col(measure_col).cast("double").alias("insight_value"),
        )

    return (
        format_insight("busiest_hour", busiest_hour(hourly), ":00")
        .union(format_insight("highest_fare_hour", highest_fare_hour(hourly), ":00"))
        .union(format_insight("top_revenue_period", top_revenue_period(periods)))
    )


def build_full_report(
    hourly: DataFrame, periods: DataFrame, weekend: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Combine all charts and insights as rows of ``section``, ``label``, ``measure``, ``figure``."""

    def unpivot_chart(chart: DataFrame) -> DataFrame:
        label_col, *measure_cols = chart.columns
        rows = chart.selectExpr(
            f"coalesce(string({label_col}), 'null') AS label",
            *(f"double({name}) AS {name}" for name in measure_cols),
        )
        return rows.unpivot("label", measure_cols, "measure", "figure")

    by_day_type = weekend_vs_weekday(weekend).toDF("measure", "Weekday", "Weekend")
    sections = {
        "hourly_volume_vs_fare": unpivot_chart(hourly_volume_vs_fare(hourly)),
        "period_volume_vs_fare": unpivot_chart(period_volume_vs_fare(periods)),
        "weekend_vs_weekday": by_day_type.unpivot("measure", None, "label", "figure"),
        "vendor_revenue": unpivot_chart(
            vendors.selectExpr(c.VENDOR, _REVENUE_MILLIONS_EXPR, "total_trips")
        ),
        "key_insights": key_insights(hourly, periods).toDF(
            "measure", "label", "figure"
        ),
    }
    section_dfs = (
        df.select(lit(section).alias("section"), "label", "measure", "figure")
        for section, df in sections.items()
    )
    return reduce(DataFrame.union, section_dfs)


def _top_group_by_measure(df: DataFrame, group_col: str, measure_col: str) -> DataFrame:
    return top_k(df.select(group_col, measure_col), [desc(measure_col), group_col], 1)
