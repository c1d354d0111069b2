"""Reconcile the bronze, silver and gold layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, to_date, zeroifnull

from cabtally import columns as c
from cabtally.functions.numbers import cents
from cabtally.plans.bronze import BRONZE
from cabtally.plans.gold import DAILY
from cabtally.plans.silver import SILVER
from cabtally.sources.scratch import materialize
from cabtally.sources.warehouse import Warehouse


class ReconciliationError(RuntimeError):
    """Raised when gold and silver trip counts differ, or silver has more rows than bronze."""


def reconcile_layers(warehouse: Warehouse) -> DataFrame:
    """Return counts and amounts per pickup day across bronze, silver and daily gold.

    Raises :class:`ReconciliationError` if the counts are inconsistent. Amounts are summed as
    integer cents, so the totals do not depend on summation order.
    """

    def aggregate_by_day(table: str) -> DataFrame:
        grouped = warehouse.read(table).groupBy(to_date(c.PICKUP).alias(c.DATE))
        return grouped.agg(
            count("*").alias(f"{table}_rows"),
            F.sum(cents(c.TOTAL)).alias(f"{table}_cents"),
        )

    gold_df = (
        warehouse.read(DAILY)
        .select(to_date(c.DATE), "total_trips")
        .toDF(c.DATE, "gold_trips")
    )
    combined_df = aggregate_by_day(BRONZE)
    for layer_df in (aggregate_by_day(SILVER), gold_df):
        combined_df = combined_df.unionByName(layer_df, allowMissingColumns=True)
    sum_exprs = (
        zeroifnull(F.sum(name)).alias(name) for name in combined_df.columns[1:]
    )
    daily_totals_df = materialize(combined_df.groupBy(c.DATE).agg(*sum_exprs), "ledger")
    if mismatches := daily_totals_df.filter("gold_trips != silver_rows").take(5):
        details = (
            f"{row[c.DATE]} (gold {row.gold_trips}, silver {row.silver_rows})"
            for row in mismatches
        )
        raise ReconciliationError(
            f"gold and silver disagree, for example on {', '.join(details)}"
        )
    if mismatches := daily_totals_df.filter("silver_rows > bronze_rows").take(5):
        details = (
            f"{row[c.DATE]} (silver {row.silver_rows}, bronze {row.bronze_rows})"
            for row in mismatches
        )
        raise ReconciliationError(
            f"bronze lacks trips of silver, for example on {', '.join(details)}"
        )
    return daily_totals_df.selectExpr(
        c.DATE,
        "bronze_rows",
        "silver_rows",
        "bronze_rows - silver_rows AS rejected_rows",
        "gold_trips",
        "bronze_cents",
        "silver_cents",
        "bronze_cents - silver_cents AS rejected_cents",
    )
