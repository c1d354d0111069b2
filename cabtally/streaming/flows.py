"""Define and run streaming jobs.

Jobs avoid streaming state, which would either grow without bound or drop late records. They persist
state in their tables instead, and each micro-batch reads and writes only the affected days.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cabtally.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame, ``rows``, and the ``sink`` that writes each micro-batch.

    Spark retries the last batch after a failure, so the sink must be idempotent. If
    ``batch_column`` is set, the batch ID is added under that name so the sink can detect retries.
    """

    name: str
    rows: DataFrame
    sink: Callable[[DataFrame], object]
    batch_column: str | None = None


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, including in subdirectories."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(path)


def start(
    flow: Flow, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a flow, or resume it from its checkpoint in the warehouse.

    ``interval`` sets a processing-time trigger. By default, the query processes all available data
    and stops.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if flow.batch_column:
            batch = batch.withColumn(flow.batch_column, lit(batch_id))
        flow.sink(batch)

    return (
        flow.rows.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{warehouse.location}/_streams/{flow.name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )


def run_until_caught_up(flows: Sequence[Flow], warehouse: Warehouse) -> None:
    """Run flows concurrently until all available data is processed, then stop them."""
    queries = []
    try:
        queries.extend(start(flow, warehouse) for flow in flows)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
