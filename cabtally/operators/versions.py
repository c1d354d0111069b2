"""Build an SCD Type 2 version history with validity intervals from a change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from cabtally.functions.clock import to_micros
from cabtally.functions.numbers import fingerprint
from cabtally.operators.joins import join_on
from cabtally.operators.slicing import with_even_slices
from cabtally.sources.scratch import materialize


def build_version_history(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    record_id_col: str,
    tracked_cols: Sequence[str],
    num_slices: int | None = None,
) -> DataFrame:
    """Return the records that change any of ``tracked_cols``, numbered by ``version_no``.

    Each version is valid from its own timestamp (``valid_from``) until that of the next version
    (``valid_to``). Records within a key are ordered by ``time_col``, then by the integer
    ``record_id_col``. Comparisons are null-safe and NaN equals NaN, so a redelivered record never
    creates a new version.

    To handle skew, the log is split into even slices so that a key with a very long history spans
    several tasks. Versions are numbered per slice, then corrected for the few keys at slice
    boundaries.
    """
    hashed_df = df.withColumns(
        {"_hash": fingerprint(*key), "_values": struct(*tracked_cols)}
    )
    position_cols = ["_hash", to_micros(time_col), record_id_col, spark_partition_id()]
    slice_window = Window.partitionBy("_hash", "_slice", *key).orderBy(
        time_col, record_id_col
    )
    slice_versions_df = materialize(
        with_even_slices(hashed_df, position_cols, "_slice", num_slices)
        .withColumn("_previous", lag("_values").over(slice_window))
        .filter("NOT (_values <=> _previous)")
        .withColumns(
            {
                "version_no": row_number().over(slice_window),
                "valid_to": lead(time_col).over(slice_window),
            }
        )
        .withColumnRenamed(time_col, "valid_from")
        .drop("_values", "_previous"),
        "versions",
    )
    return (
        join_on(
            slice_versions_df,
            broadcast(
                _compute_boundary_corrections(slice_versions_df, key, tracked_cols)
            ),
            ["_slice", *key],
            "left",
        )
        .filter("version_no > 1 OR _continues IS NOT TRUE")
        .withColumns(
            {
                "version_no": expr("int(version_no + zeroifnull(_shift))"),
                "valid_to": coalesce("valid_to", "_next_start"),
            }
        )
        .drop("_hash", "_slice", "_continues", "_shift", "_next_start")
    )


def _compute_boundary_corrections(
    slice_versions_df: DataFrame, key: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Compute corrections for the first and last key of each slice (at most two rows per slice).

    ``_continues`` is true when a slice's first version duplicates the previous slice's last one.
    """
    boundary_hashes_df = slice_versions_df.groupBy("_slice").agg(
        array(F.min("_hash"), F.max("_hash")).alias("hashes")
    )
    boundary_stats_df = (
        slice_versions_df.join(
            broadcast(boundary_hashes_df.selectExpr("explode(hashes) AS _hash")),
            "_hash",
            "left_semi",
        )
        .groupBy("_slice", *key)
        .agg(
            count("*").alias("versions"),
            min_by(struct(*tracked_cols), "version_no").alias("first_values"),
            max_by(struct(*tracked_cols), "version_no").alias("last_values"),
            F.min("valid_from").alias("first_start"),
            F.min("valid_to").alias("second_start"),
        )
    )
    key_window = Window.partitionBy(*key).orderBy("_slice")
    later_slices_window = key_window.orderBy(desc("_slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = equal_null("first_values", lag("last_values").over(key_window))
    cumulative_versions = F.sum(expr("versions - int(_continues)")).over(key_window)
    return boundary_stats_df.withColumn("_continues", is_continuation).select(
        "_slice",
        *key,
        "_continues",
        (cumulative_versions - col("versions")).alias("_shift"),
        F.min(expr("IF(_continues, second_start, first_start)"))
        .over(later_slices_window)
        .alias("_next_start"),
    )
