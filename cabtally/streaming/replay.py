"""Replay stored records through a streaming job for backfills or testing."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, rand, zeroifnull
from pyspark.sql.types import StructType

from cabtally import columns as c
from cabtally.functions.clock import MICROS_PER_HOUR, to_micros
from cabtally.sources import files
from cabtally.sources.scratch import scratch_folder
from cabtally.sources.warehouse import Warehouse
from cabtally.streaming.flows import Flow, run_until_caught_up, read_parquet_stream

Job = Callable[[DataFrame, Warehouse], Sequence[Flow]]

# Width of the random jitter range applied to each record's simulated arrival time.
_DELAY_MICROS = 6 * MICROS_PER_HOUR


def replay(
    records: DataFrame,
    schema: StructType,
    job: Job,
    warehouse: Warehouse,
    time_col: str = c.RECEIVED,
    num_deliveries: int = 3,
) -> None:
    """Split ``records`` into several file deliveries and stream them through ``job``.

    The job stops after each delivery and restarts from its checkpoint for the next. Rows arrive
    roughly in ``time_col`` order, with a few hours of random jitter, so the job also sees
    out-of-order rows and duplicates across batches.
    """
    spark = warehouse.spark
    scratch_dir = scratch_folder(spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    input_dir = f"{scratch_dir}/arrived"
    quantiles = [(i + 1) / num_deliveries for i in range(num_deliveries)]
    cutoffs = (
        records.agg(percentile_approx(to_micros(time_col), quantiles, 100)).first()[0]
        or []
    )
    jittered = records.withColumn(
        "_at", to_micros(time_col) + (rand(seed=0) - 0.5) * _DELAY_MICROS
    )
    cutoff_flags = (
        zeroifnull((col("_at") > cutoff).cast("int")) for cutoff in cutoffs[:-1]
    )
    deliveries = jittered.withColumn("delivery", sum(cutoff_flags, lit(0))).drop("_at")
    deliveries.write.parquet(staging_dir, partitionBy="delivery")
    files.make_folder(spark, input_dir)

    flows = job(read_parquet_stream(spark, input_dir, schema), warehouse)
    delivery_dirs = files.list_subfolders(spark, staging_dir)
    if not delivery_dirs:
        # An empty Parquet file still triggers a batch, which creates the job's tables.
        records.write.parquet(f"{staging_dir}/empty")
        delivery_dirs = [f"{staging_dir}/empty"]
    for i, delivery_dir in enumerate(delivery_dirs):
        files.move(spark, delivery_dir, f"{input_dir}/{i}")
        run_until_caught_up(flows, warehouse)
