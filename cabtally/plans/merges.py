"""Incrementally merge later deliveries into the trip tables.

Only records matching a delivery's trip keys are shuffled. New trips are appended, and a pickup date
partition is rewritten only if one of its existing trips is updated or deleted.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, isnotnull, isnull, lit, to_date

from cabtally import columns as c
from cabtally.analytics import cleaning
from cabtally.functions.clock import month_start
from cabtally.operators.days import collect_distinct_days, build_day_filter
from cabtally.operators.dedup import deduplicate
from cabtally.operators.ordering import select_columns
from cabtally.operators.versions import build_version_history
from cabtally.plans.changes import ASIDE, IN_TABLE, ORIGIN, apply_changes, find_upserts
from cabtally.plans.silver import SILVER
from cabtally.rules import DEFAULT_RULES, CleaningRules
from cabtally.sources.scratch import materialize, release
from cabtally.sources.warehouse import Warehouse

# Records that survived deduplication but failed a later stage. They are not in silver, but must
# still suppress lower-ranked records for the same trip. The table is append-only; superseded
# tombstones are simply outranked.
TOMBSTONES = "silver_blockers"

LATEST = "latest_records"
HISTORY = "trip_history"


def build_mergeable_silver(
    warehouse: Warehouse, raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Overwrite silver with a table that :func:`merge_into_silver` can update incrementally."""
    if warehouse.partition_column(SILVER) == c.DATE:
        warehouse.drop(SILVER)
    warehouse.drop(TOMBSTONES)
    rejected_df = cleaning.select_rejected(
        cleaning.with_rejection_stage(raw.filter(isnotnull(c.PICKUP)), rules)
    )
    # Write silver last, so that a silver table partitioned by day implies complete tombstones.
    _append_tombstones(
        warehouse, cleaning.deduplicate_trips(rejected_df.drop(cleaning.STAGE))
    )
    warehouse.replace(SILVER, cleaning.clean_trips(raw, rules), partition_by=c.DATE)


def merge_into_silver(
    warehouse: Warehouse, records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> list[date | None]:
    """Insert, update and delete trips so that silver matches a rebuild from all records so far.

    The merge is order-independent and idempotent: replaying a delivery changes no files. Columns
    not in the silver schema are ignored. Returns the pickup days of ``records``. If silver may be
    rebuilt from bronze, also write the records to bronze with ``add_delivery``.
    """
    if warehouse.partition_column(SILVER) != c.DATE:
        raise ValueError(
            "silver is not stored by day; run build_mergeable_silver first"
        )
    warehouse.finish_revision(SILVER)
    silver_df = warehouse.read(SILVER)
    raw_schema = silver_df.drop(*c.DERIVED_COLUMNS).schema
    incoming_df = cleaning.deduplicate_trips(
        records.filter(isnotnull(c.PICKUP)).to(raw_schema)
    )
    incoming_df = materialize(incoming_df, "incoming")
    days = collect_distinct_days(incoming_df, c.PICKUP)

    def select_with_origin(df: DataFrame, origin: int) -> DataFrame:
        return select_columns(df, raw_schema.names).withColumn(ORIGIN, lit(origin))

    month_filter = build_day_filter(c.MONTH, {day.replace(day=1) for day in days})
    tombstones_df = warehouse.read(TOMBSTONES).filter(
        month_filter & build_day_filter(c.PICKUP, days)
    )
    existing_df = select_with_origin(
        silver_df.filter(build_day_filter(c.DATE, days)), IN_TABLE
    ).union(select_with_origin(tombstones_df, ASIDE))
    upserts_df = find_upserts(
        existing_df, incoming_df, c.SHUFFLE_KEY, cleaning.dedup_ordering(incoming_df)
    )
    changes_df = materialize(
        cleaning.with_rejection_stage(upserts_df, rules), "changes"
    )

    # Write tombstones last; otherwise a retry would treat the changes as already applied.
    if apply_changes(
        warehouse, SILVER, changes_df, c.SHUFFLE_KEY, isnull(cleaning.STAGE)
    ):
        _append_tombstones(
            warehouse,
            select_columns(cleaning.select_rejected(changes_df), raw_schema.names),
        )
    release(incoming_df, changes_df)
    return days


def _append_tombstones(warehouse: Warehouse, records: DataFrame) -> None:
    warehouse.append(
        TOMBSTONES, records.withColumn(c.MONTH, month_start(c.PICKUP)), c.MONTH
    )


def build_latest_records(warehouse: Warehouse, raw: DataFrame) -> None:
    """Initialize the latest-records table with each trip's top-ranked raw record, valid or not."""
    deduplicated_df = cleaning.deduplicate_trips(raw).withColumn(
        c.DATE, to_date(c.PICKUP)
    )
    warehouse.replace(LATEST, deduplicated_df, partition_by=c.DATE)


def upsert_corrections(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert the most recently received record for each trip, replacing the entire existing row.

    New columns in ``feed`` are added to the table schema without rewriting unaffected partitions.
    """
    warehouse.finish_revision(LATEST)
    warehouse.add_columns(LATEST, feed.schema)
    target_df = warehouse.read(LATEST)
    newest_first = [desc(c.RECEIVED), desc(c.RECORD_ID)]
    aligned_df = feed.withColumn(c.DATE, to_date(c.PICKUP)).to(target_df.schema)
    incoming_df = materialize(
        deduplicate(aligned_df, c.SHUFFLE_KEY, newest_first), "incoming"
    )

    existing_df = target_df.filter(
        build_day_filter(c.DATE, collect_distinct_days(incoming_df, c.DATE))
    )
    existing_df = existing_df.withColumn(ORIGIN, lit(IN_TABLE))
    changes_df = materialize(
        find_upserts(existing_df, incoming_df, c.SHUFFLE_KEY, newest_first), "changes"
    )
    apply_changes(warehouse, LATEST, changes_df, c.SHUFFLE_KEY, lit(True))
    release(incoming_df, changes_df)


def build_trip_history(warehouse: Warehouse, feed: DataFrame) -> None:
    """Rebuild the SCD Type 2 history of each trip's distance and amounts."""
    tracked_cols = (c.DISTANCE, *c.AMOUNT_COLUMNS)
    records = feed.dropna(subset=[c.PICKUP, c.DROPOFF, *c.ROUTE]).select(
        *c.TRIP_KEY, c.RECEIVED, c.RECORD_ID, *tracked_cols
    )
    versions_df = build_version_history(
        records, c.SHUFFLE_KEY, c.RECEIVED, c.RECORD_ID, tracked_cols
    )
    output_cols = (
        *c.TRIP_KEY,
        "version_no",
        c.RECORD_ID,
        *tracked_cols,
        "valid_from",
        "valid_to",
    )
    warehouse.replace(HISTORY, versions_df.select(*output_cols))
