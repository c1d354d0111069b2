"""Backfill bronze with archived records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabtally.plans.bronze import BRONZE, DELIVERY, add_delivery
from cabtally.sources.archive import convert_archive, find_malformed_records
from cabtally.sources.warehouse import Warehouse

ARCHIVE_QUARANTINE = "archive_quarantine"


def backfill_archive(
    warehouse: Warehouse,
    archive_df: DataFrame,
    codes_df: DataFrame,
    label: str = "archive",
) -> DataFrame:
    """Convert ``archive_df`` and load it into bronze, quarantining malformed records.

    Returns the loaded rows, read back from bronze. Reruns with the same delivery ``label`` are
    idempotent. If bronze is not yet partitioned by delivery, it is rewritten once.
    """
    converted_df = convert_archive(archive_df, codes_df)
    malformed_df = find_malformed_records(archive_df)
    add_delivery(warehouse, converted_df, label)
    warehouse.overwrite_partition(ARCHIVE_QUARANTINE, malformed_df, DELIVERY, label)
    return warehouse.read(BRONZE).filter(col(DELIVERY) == label).drop(DELIVERY)
