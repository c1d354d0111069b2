"""Roll back a bad delivery across the bronze, silver and gold layers."""

from pyspark.sql.functions import col, isnull, lit, to_date

from cabtally import columns as c
from cabtally.analytics import cleaning
from cabtally.functions.clock import month_start
from cabtally.operators.days import collect_distinct_days, build_day_filter
from cabtally.operators.joins import filter_by_keys
from cabtally.plans.bronze import BRONZE, DELIVERY
from cabtally.plans.changes import DISPLACES, apply_changes
from cabtally.plans.gold import refresh_gold
from cabtally.plans.merges import TOMBSTONES
from cabtally.plans.silver import SILVER
from cabtally.rules import DEFAULT_RULES, CleaningRules
from cabtally.sources.scratch import materialize, release
from cabtally.sources.warehouse import Warehouse


def roll_back_delivery(
    warehouse: Warehouse, label: str, rules: CleaningRules = DEFAULT_RULES
) -> int:
    """Revert a delivery's effect on all tables, and return its row count.

    Only the trips in the delivery are recomputed, from their remaining records in bronze. Bronze
    is updated last, so an interrupted rollback is safe to retry. An unknown or already rolled back
    label is a no-op.
    """
    if list(map(warehouse.partition_column, (BRONZE, SILVER))) != [DELIVERY, c.DATE]:
        raise ValueError(
            "bronze must be stored by delivery and silver by day, as after a merge"
        )
    bronze_df = warehouse.read(BRONZE)
    delivery_df = bronze_df.filter(col(DELIVERY) == label)
    if not (row_count := delivery_df.count()):
        return 0

    affected_keys_df = (
        delivery_df.dropna(subset=c.PICKUP).groupBy(*c.SHUFFLE_KEY).count()
    )
    days = collect_distinct_days(affected_keys_df, c.PICKUP)
    remaining_df = bronze_df.filter(
        (col(DELIVERY) != label) & build_day_filter(c.PICKUP, days)
    ).drop(DELIVERY)
    replacements_df = cleaning.deduplicate_trips(
        filter_by_keys(remaining_df, affected_keys_df, c.SHUFFLE_KEY)
    )
    deletes_df = affected_keys_df.drop("count").withColumn(DISPLACES, lit(True))
    changes_df = materialize(
        cleaning.with_rejection_stage(replacements_df, rules)
        .withColumn(DISPLACES, lit(False))
        .unionByName(deletes_df, allowMissingColumns=True)
        .withColumns({c.DATE: to_date(c.PICKUP), c.MONTH: month_start(c.PICKUP)}),
        "changes",
    )
    is_clean = isnull(cleaning.STAGE)
    for table, insert_condition in ((SILVER, is_clean), (TOMBSTONES, ~is_clean)):
        warehouse.finish_revision(table)
        apply_changes(
            warehouse,
            table,
            changes_df,
            c.SHUFFLE_KEY,
            insert_condition & ~col(DISPLACES),
        )
    release(changes_df)

    refresh_gold(warehouse, warehouse.read(SILVER), days)
    warehouse.overwrite_partition(BRONZE, bronze_df.limit(0), DELIVERY, label)
    return row_count
