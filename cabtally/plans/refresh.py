"""Resumable full refresh of all nine tables from the raw files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from cabtally import columns as c
from cabtally.analytics.gold import GOLD_TABLES
from cabtally.plans.bronze import BRONZE, build_bronze
from cabtally.plans.gold import ROUTES, make_gold_builder
from cabtally.plans.silver import SILVER, build_silver
from cabtally.rules import DEFAULT_RULES, CleaningRules
from cabtally.sources.warehouse import MissingTableError, Warehouse

BUILD_ORDER = (BRONZE, SILVER, *GOLD_TABLES)

_JOURNAL = "refresh"


def full_refresh(
    spark: SparkSession,
    source_path: str,
    namespace: str,
    location: str | None = None,
    *,
    rules: CleaningRules = DEFAULT_RULES,
    table_format: str = "parquet",
    resume: bool = False,
    stop_after: str = BUILD_ORDER[-1],
) -> Warehouse:
    """Rebuild bronze from the files at ``source_path``, silver from bronze, and gold from silver.

    Each completed table is recorded in a persistent journal. With ``resume``, tables completed by
    an earlier attempt with the same source and rules are skipped. ``stop_after`` names the last
    table to build in this attempt.
    """
    warehouse = Warehouse(spark, namespace, location, table_format)
    inputs = [source_path, repr(rules)]
    journal = warehouse.note(_JOURNAL) if resume else {}
    if journal.get("inputs") != inputs:
        journal = {"inputs": inputs, "attempt": 0, "built": {}}

    # Tables after the first incomplete one may depend on it, so rebuild them too.
    is_complete = [
        table in journal["built"] and warehouse.exists(table) for table in BUILD_ORDER
    ]
    start_index = [*is_complete, False].index(False)
    pending_tables = BUILD_ORDER[start_index : BUILD_ORDER.index(stop_after) + 1]
    journal["attempt"] += 1
    journal["built"] = {
        table: journal["built"][table] for table in BUILD_ORDER[:start_index]
    }
    warehouse.set_note(_JOURNAL, journal)

    def mark_complete(table: str) -> None:
        journal["built"][table] = journal["attempt"]
        warehouse.set_note(_JOURNAL, journal)

    if BRONZE in pending_tables:
        build_bronze(warehouse, source_path, rules)
        mark_complete(BRONZE)
    if SILVER in pending_tables:
        build_silver(warehouse, rules)
        mark_complete(SILVER)
    if gold_tables := [table for table in pending_tables if table in GOLD_TABLES]:
        build_table = make_gold_builder(warehouse)
        for table in gold_tables:
            build_table(table)
            mark_complete(table)
    return warehouse


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Read each table from the latest refresh and return its shape, trips, revenue and attempt."""
    attempts_by_table = warehouse.note(_JOURNAL).get("built")
    if not attempts_by_table:
        raise MissingTableError(
            f"no refresh has completed a table in {warehouse.namespace}"
        )
    return reduce(
        DataFrame.union,
        (describe_table(warehouse, *entry) for entry in attempts_by_table.items()),
    )


def describe_table(warehouse: Warehouse, table: str, attempt: int) -> DataFrame:
    """Return the :func:`build_inventory` row for a single table."""
    df = warehouse.read(table)
    trips_expr, revenue_expr = {
        BRONZE: ("count(*)", "NULL"),
        SILVER: ("count(*)", f"sum({c.TOTAL})"),
        ROUTES: ("sum(trip_count)", "NULL"),
    }.get(table, ("sum(total_trips)", "sum(total_revenue)"))
    return df.agg(
        lit("gold" if table in GOLD_TABLES else table).alias("layer"),
        lit(table).alias("table_name"),
        lit(attempt).alias("attempt"),
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        expr(f"zeroifnull({trips_expr}) AS total_trips"),
        expr(f"double({revenue_expr}) AS total_revenue"),
    )
