"""Range-based slicing of ordered rows into slices of similar size, even on skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    col,
    get,
    lit,
    size,
    transform,
    when,
)

from cabtally.functions.numbers import array_literal

# Slice sizes vary with sampling, so use several slices per task to balance the load.
_SLICES_PER_TASK = 16

# Boundaries are embedded in the query plan as a literal, so cap the count and let slices grow.
_MAX_SLICES = 50_000


def with_even_slices(
    df: DataFrame,
    position_cols: Sequence[Column | str],
    output_col: str,
    num_slices: int | None = None,
) -> DataFrame:
    """Add a slice ID that is non-decreasing in ``position_cols``, which must be non-null integers.

    Boundaries are sampled from random rows, so they only affect how work is distributed, never the
    result. Sampling scans ``df`` twice. Unlike ``repartitionByRange``, this does not shuffle the
    rows, and a given position gets the same slice ID in every branch of a query.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced_df = df.withColumn("_position", array(*position_cols).cast("array<bigint>"))
    boundaries = sample_slice_boundaries(
        sliced_df, col("_position"), num_slices or _SLICES_PER_TASK * num_partitions
    )
    boundary_array = array_literal(boundaries, "array<bigint>")

    # Binary search for the number of boundaries at or before the row, one projection per step.
    slice_id = col(output_col)
    sliced_df = sliced_df.withColumn(output_col, lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        reached_boundary = get(boundary_array, slice_id + (2**bit - 1)) <= col(
            "_position"
        )
        sliced_df = sliced_df.withColumn(
            output_col, when(reached_boundary, slice_id + 2**bit).otherwise(slice_id)
        )
    return sliced_df.drop("_position")


def sample_slice_boundaries(
    df: DataFrame, position: Column, num_slices: int, samples_per_slice: int = 1
) -> list[list[int]]:
    """Sample ``position`` values (arrays of longs) that split ``df`` into about ``num_slices``.

    A higher ``samples_per_slice`` gives more uniform slice sizes.
    """
    sample_size = samples_per_slice * min(num_slices, _MAX_SLICES)
    sample_df = df.sample(
        min(1.0, (sample_size - 1) / max(df.count(), 1)), seed=0
    ).select(position)
    return sorted(boundary for (boundary,) in sample_df.distinct().collect())[
        samples_per_slice - 1 :: samples_per_slice
    ]


def with_slice_ids(
    df: DataFrame, positions: Column, boundaries: list[list[int]], output_col: str
) -> DataFrame:
    """Add an array with the slice ID of each element of ``positions``.

    ``boundaries`` comes from :func:`sample_slice_boundaries`. A row whose positions all fall in
    the same slice needs only one binary search.
    """
    boundary_array = array_literal(boundaries, "array<bigint>")
    strides = array_literal(
        [2**bit for bit in reversed(range(len(boundaries).bit_length()))], "int"
    )

    def find_slice_id(position: Column) -> Column:
        def advance(slice_id: Column, stride: Column) -> Column:
            reached_boundary = get(boundary_array, slice_id + stride - 1) <= position
            return when(reached_boundary, slice_id + stride).otherwise(slice_id)

        return aggregate(strides, lit(0), advance)

    sliced_df = df.withColumn("_positions", positions)
    sliced_df = sliced_df.withColumn(
        output_col, transform(array(array_min("_positions")), find_slice_id)[0]
    )
    spans_slices = get(boundary_array, col(output_col)) <= array_max("_positions")
    repeated_ids = array_repeat(output_col, size("_positions"))
    slice_ids = when(spans_slices, transform("_positions", find_slice_id)).otherwise(
        repeated_ids
    )
    return sliced_df.withColumn(output_col, slice_ids).drop("_positions")
