"""Detect near-duplicate silver trips: likely the same ride with slightly different timestamps.

To avoid pairwise comparison, each trip is mapped to a point (pickup, dropoff) on a grid whose cell
size equals the tolerance. All trips in a cell match each other, and any other match must be in one
of the eight adjacent cells. Groups are the connected components of cells linked by a match.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    shiftright,
    struct,
    xxhash64,
)

from cabtally import columns as c
from cabtally.functions.clock import MICROS_PER_SECOND, time_bucket, to_micros
from cabtally.operators.graphs import connected_components
from cabtally.operators.joins import join_on
from cabtally.sources.scratch import materialize

# Columns that must match exactly for two trips to be near-duplicates.
_BLOCKING_KEYS = (c.VENDOR, c.ORIGIN, c.DESTINATION, c.DISTANCE)

# Offsets to four of the eight neighbouring cells; the other four follow by symmetry.
_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (1, 1), (1, -1))


def near_duplicate_groups(silver: DataFrame, seconds: int = 30) -> DataFrame:
    """Return each trip that has near-duplicates, with its group's size and first trip's times.

    Trips with the same vendor, route and distance match if both their pickups and their dropoffs
    are at most ``seconds`` apart. Grouping is transitive, so a group can span any length of time.
    """
    tolerance = seconds * MICROS_PER_SECOND
    points = silver.select(
        *c.TRIP_KEY,
        c.DISTANCE,
        to_micros(c.PICKUP).alias("x"),
        to_micros(c.DROPOFF).alias("y"),
    ).withColumns(
        {"i": time_bucket(col("x"), tolerance), "j": time_bucket(col("y"), tolerance)}
    )
    cell = struct("i", "j", struct(*_BLOCKING_KEYS).alias("ride"))
    candidates = materialize(_drop_isolated_points(points), "candidates").withColumn(
        "node", cell
    )
    components = connected_components(_adjacent_cell_edges(candidates, tolerance))
    members = join_on(candidates, components, ["node"], "left").select(
        *c.TRIP_KEY, coalesce("component", "node").alias("component")
    )
    groups = members.groupBy("component").agg(
        F.min(struct(c.PICKUP, c.DROPOFF)).alias("first"),
        count("*").alias("group_size"),
    )
    return join_on(members, groups.filter("group_size > 1"), ["component"]).select(
        *c.TRIP_KEY,
        col(f"first.{c.PICKUP}").alias("group_pickup"),
        col(f"first.{c.DROPOFF}").alias("group_dropoff"),
        "group_size",
    )


def _drop_isolated_points(points: DataFrame) -> DataFrame:
    """Filter out the many trips that have no other trip in the same or an adjacent grid column.

    Grid columns are offset by a hash of the blocking keys so that they share one index space. A
    hash collision only keeps an extra candidate. For each strip of 32 columns, a bitmask records
    which are occupied, starting with the column just before the strip.
    """
    indexed = points.withColumn(
        "column", shiftright(xxhash64(*_BLOCKING_KEYS), 2) + col("i")
    )
    neighbour_mask = "mask & ((mask << 1) | (mask >> 1))"
    candidate_keys = (
        indexed.selectExpr(
            "column", "explode(sequence(column >> 5, (column + 1) >> 5)) AS strip"
        )
        .groupBy("strip")
        .agg(
            expr("bit_or(1L << int(column + 1 - strip * 32)) AS mask"),
            count("*").alias("trips"),
        )
        .withColumn(
            "mask", expr(f"IF(trips > bit_count(mask), mask, {neighbour_mask})")
        )
        .filter("mask != 0")
        .selectExpr("*", "explode(sequence(0, 32)) AS bit")
        .filter("bit_get(mask, bit) = 1")
        .selectExpr("strip * 32 + bit - 1 AS column")
    )
    return join_on(indexed, materialize(candidate_keys), ["column"], "left_semi").drop(
        "column"
    )


def _adjacent_cell_edges(points: DataFrame, tolerance: int) -> DataFrame:
    """Return (``source``, ``target``) edges between adjacent cells that contain matching trips.

    Orient the axes from the source cell towards the target and shift the target's points back by
    ``tolerance`` microseconds. An edge exists if and only if some target point is less than or
    equal to some source point on both axes. A single sweep along the first axis, with a running
    minimum of the second, checks this.
    """
    # For a cell's points with the same pickup, only the minimum and maximum dropoff matter.
    y_bounds = points.groupBy("x", "node").agg(
        F.min("y").alias("low"), F.max("y").alias("high")
    )
    stack_rows = []
    for di, dj in _NEIGHBOUR_OFFSETS:
        u = f"{di} * x"
        y_range = f"({dj} * low, {dj} * high)"
        source = f"i, j, {di}, {dj}, {u}, greatest{y_range}, NULL"
        target = f"i - ({di}), j - ({dj}), {di}, {dj}, {u} - {tolerance}, NULL, least{y_range} - {tolerance}"
        stack_rows += [source, target]
    sweep_window = Window.partitionBy("i", "j", "di", "dj", "ride").orderBy("u")
    return (
        y_bounds.select("*", "node.*")
        .selectExpr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})", "ride")
        .toDF("i", "j", "di", "dj", "u", "near", "far", "ride")
        .withColumn("far", F.min("far").over(sweep_window))
        .filter("far <= near")
        .selectExpr(
            "struct(i, j, ride) AS source",
            "struct(i + di AS i, j + dj AS j, ride) AS target",
        )
    )
