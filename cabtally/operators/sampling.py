"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    expr,
    floor,
    least,
    lit,
    row_number,
    shiftrightunsigned,
)

from cabtally.functions.numbers import fingerprint
from cabtally.operators.joins import join_on
from cabtally.operators.running import add_running_totals
from cabtally.sources.scratch import materialize

# Number of buckets covering the range of hashes that are likely to be sampled.
_HASH_BUCKETS = 4096


def stratified_sample(
    df: DataFrame, stratum_col: str, id_cols: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / ``one_in``) of each stratum's n rows, and add ``sample_weight``.

    Selects the rows with the lowest hashes of ``id_cols``, which must form a unique key, so row
    order has no effect. To avoid sorting a whole stratum, rows are first counted per hash bucket,
    and only the selected buckets are ranked, each independently.
    """
    # Buckets cover three times the sampling fraction. A final overflow bucket holds all higher
    # hashes, and is only ever needed for strata of up to a few hundred rows.
    bucket_width = 2.0**63 * min(1.0, 3 / one_in) / _HASH_BUCKETS
    row_hash = shiftrightunsigned(fingerprint(*id_cols, seed=seed), 1)
    bucketed = df.withColumns(
        {
            "_ticket": row_hash,
            "_lot": least(floor(row_hash / bucket_width), lit(_HASH_BUCKETS)),
        }
    )
    bucket_key = [stratum_col, "_lot"]
    bucket_counts = bucketed.groupBy(bucket_key).agg(count("*").alias("n"))
    selected_buckets = materialize(
        add_running_totals(bucket_counts, [stratum_col], ["_lot"], ["n"], slice_by=None)
        .withColumn("size", expr(f"(n_overall + {one_in - 1}) div {one_in}"))
        .selectExpr(
            *bucket_key,
            "size + n - n_so_far AS _places",
            "n_overall / size AS sample_weight",
        )
        .filter("_places > 0"),
        "lots",
    )
    rank = row_number().over(
        Window.partitionBy(bucket_key).orderBy("_ticket", *id_cols)
    )
    return (
        join_on(bucketed, selected_buckets, bucket_key)
        .withColumn("_place", rank)
        .filter("_place <= _places")
        .drop("_ticket", "_lot", "_place", "_places")
    )
