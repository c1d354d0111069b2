"""Compact the small files that continuous ingestion leaves in a partitioned table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract

from cabtally.operators.days import build_day_filter
from cabtally.sources.warehouse import Warehouse

# A partition needs compaction when it has more than 1 + total bytes / SMALL_FILE_BYTES files.
SMALL_FILE_BYTES = 64 << 20

# Target twice that size for new files, to allow for variation in the actual output size.
_TARGET_FACTOR = 2


def get_file_stats(warehouse: Warehouse, table: str) -> DataFrame:
    """Return the data file count (``files``) and total size (``bytes``) of each daily partition."""
    day_col = warehouse.partition_column(table)
    files_df = warehouse.spark.read.load(
        warehouse.path(table), "binaryFile", recursiveFileLookup=True
    )
    partition_value = (
        regexp_extract("path", "=([^/]*)/[^/]*$", 1).try_cast("date").alias(day_col)
    )
    return files_df.groupBy(partition_value).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(
    warehouse: Warehouse, table: str, small_file_bytes: int = SMALL_FILE_BYTES
) -> int:
    """Rewrite the daily partitions that have too many files, and return how many were rewritten.

    The data is unchanged, and files in other partitions are not touched. An interrupted compaction
    is completed by the table's next writer.
    """
    warehouse.finish_revision(table)
    day_col = warehouse.partition_column(table)
    compacted_days = set()
    is_fragmented = col("files") > 1 + col("bytes") / small_file_bytes
    # Tiny files are mostly overhead, so a partition can shrink enough to need a second pass.
    while (
        fragmented_partitions := get_file_stats(warehouse, table)
        .filter(is_fragmented)
        .collect()
    ):
        target_file_counts = {
            row[day_col]: math.ceil(row.bytes / (_TARGET_FACTOR * small_file_bytes))
            for row in fragmented_partitions
        }
        fragmented_df = warehouse.read(table).filter(
            build_day_filter(day_col, target_file_counts)
        )
        warehouse.revise(
            table, fragmented_df.limit(0), fragmented_df, files=target_file_counts
        )
        compacted_days |= set(target_file_counts)
    return len(compacted_days)
