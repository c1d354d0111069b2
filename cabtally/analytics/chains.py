"""Infer chains of trips that a single cab could have driven, since records have no cab id.

A cab's next trip starts soon after its previous one ends, so most handovers fall within one time
slice. Each task links the trips of one vendor and slice into segments. Only the queue summaries and
the segments that cross a slice boundary are then processed across slices.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from cabtally import columns as c
from cabtally.analytics.cab_queues import (
    EVENT_TYPES,
    build_chain_segments,
    summarize_queues,
)
from cabtally.functions.clock import MICROS_PER_MINUTE, seconds_between, to_micros
from cabtally.operators.graphs import rank_linked_lists
from cabtally.operators.joins import join_on
from cabtally.operators.running import running_clamp, add_running_totals
from cabtally.operators.slicing import sample_slice_boundaries, with_slice_ids
from cabtally.sources.scratch import materialize, release

TRIPS_PER_SLICE = 500_000

# A slice must fit in task memory, so oversample to reduce the variance in slice size.
_SAMPLES_PER_SLICE = 16

# Keys identifying a queue of waiting cabs and a group of trips that are chained together.
_QUEUE_KEYS = ["zone", c.VENDOR]
_GROUP_KEYS = ["slice", c.VENDOR]


def trip_chains(
    silver: DataFrame, wait_minutes: int = 30, slice_trips: int = TRIPS_PER_SLICE
) -> DataFrame:
    """Return each trip's chain, its position in the chain and the cab's idle time before it.

    Each dropoff adds a cab to its vendor's queue in the destination zone. A pickup in that zone
    takes the cab that has waited longest, up to ``wait_minutes``, and continues its chain, or
    starts a new chain if no cab is available. Ties are broken by ascending pickup, dropoff, origin
    and destination. ``chain_id`` is the key of the chain's first trip. ``slice_trips`` is the
    approximate number of trips a task holds at a time and does not affect the result.
    """
    with_ids = silver.select(*c.TRIP_KEY, monotonically_increasing_id().alias("trip"))
    trips = materialize(with_ids, "trips")
    segments = materialize(
        _build_segments(trips, wait_minutes * MICROS_PER_MINUTE, slice_trips), "legs"
    )
    release(trips)

    standalone_chains = segments.where("place > 0 AND leg IS NULL").select(
        *c.TRIP_KEY,
        _first_trip_key().alias("chain_id"),
        col("place").alias("trip_no"),
        col("leg_trips").alias("chain_trips"),
        col(f"first_{c.PICKUP}").alias("chain_start"),
        "idle_seconds",
    )
    linked_chains = segments.join(_link_segments(segments), "leg").select(
        *c.TRIP_KEY,
        "chain_id",
        (col("trips_before") + col("place")).alias("trip_no"),
        "chain_trips",
        "chain_start",
        coalesce("idle_seconds", "idle_before").alias("idle_seconds"),
    )
    return standalone_chains.unionByName(linked_chains)


def _first_trip_key() -> Column:
    return concat_ws("|", *(f"first_{name}" for name in c.SHUFFLE_KEY))


def _explode_trips_by_slice(
    trips: DataFrame, wait_micros: int, slice_trips: int
) -> DataFrame:
    """Emit a row for each ``slice`` in which a trip has events, with their bitmask as ``kinds``."""
    with_micros = trips.withColumns(
        {"start": to_micros(c.PICKUP), "end": to_micros(c.DROPOFF)}
    )
    times = ("end", "start", col("end") + wait_micros)
    sort_keys = (
        array(ts, lit(kind), "start", "end", *c.ROUTE) for kind, ts in enumerate(times)
    )
    positions = array(*sort_keys)
    parallelism = trips.sparkSession.sparkContext.defaultParallelism
    num_slices = max(math.ceil(trips.count() / slice_trips), 2 * parallelism)
    events = with_micros.select(explode(positions).alias("position"))
    boundaries = sample_slice_boundaries(
        events, col("position"), num_slices, _SAMPLES_PER_SLICE
    )

    sliced = with_slice_ids(with_micros, positions, boundaries, "slices")
    exploded = sliced.withColumn("slice", explode(array_distinct("slices")))
    event_mask = sum(
        expr(f"IF(slices[{n}] = slice, {1 << n}, 0)") for n in range(len(EVENT_TYPES))
    )
    return exploded.withColumn("kinds", event_mask).drop("slices")


def _count_queue_events(sliced_trips: DataFrame) -> DataFrame:
    """Count each queue's events per slice and cumulatively; ``step`` indexes the queue's slices."""
    events = sliced_trips.selectExpr(
        *_GROUP_KEYS,
        "kinds",
        f"posexplode(array({c.DESTINATION}, {c.ORIGIN}, {c.DESTINATION})) AS (kind, zone)",
    )
    counts = (
        events.where("getbit(kinds, kind) = 1")
        .groupBy("slice", *_QUEUE_KEYS)
        .agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for kind, name in enumerate(EVENT_TYPES)
            )
        )
    )
    step = row_number().over(Window.partitionBy(_QUEUE_KEYS).orderBy("slice")) - 1
    totals = add_running_totals(
        counts, _QUEUE_KEYS, ["slice"], EVENT_TYPES, slice_by=None
    )
    return totals.withColumn("step", step).drop(
        *(f"{name}_overall" for name in EVENT_TYPES)
    )


def _build_segments(trips: DataFrame, wait_micros: int, slice_trips: int) -> DataFrame:
    """Apply :func:`build_chain_segments` to every slice and vendor.

    Cabs leave a queue in FIFO order, whether taken or timed out, so its state is just the number
    of dequeued cabs. A pickup increments that number, bounded below by the timeout count plus one
    and above by the number of freed cabs. Subtracting the cumulative pickup count turns this into
    a running clamp, so no single task has to scan all the events of a busy zone.
    """
    sliced_trips = _explode_trips_by_slice(trips, wait_micros, slice_trips)
    counts = materialize(_count_queue_events(sliced_trips), "queues")
    long_cols = ("trip", "leg", "place", "leg_trips", "takes", "frees")
    schema = trips.select(
        *c.TRIP_KEY,
        *(col(name).alias(f"first_{name}") for name in c.TRIP_KEY),
        *(lit(None).cast("long").alias(name) for name in long_cols),
        lit(None).cast("double").alias("idle_seconds"),
    ).schema

    def summarize_group(group_trips: pa.Table, queues: pa.Table) -> pa.Table:
        return summarize_queues(group_trips, queues, wait_micros)

    def chain_group(group_trips: pa.Table, queues: pa.Table) -> pa.Table:
        return pa.table(
            build_chain_segments(group_trips, queues, wait_micros),
            to_arrow_schema(schema),
        )

    pruned_groups = sliced_trips.drop("trip", c.PICKUP, c.DROPOFF).groupBy(_GROUP_KEYS)
    summaries = pruned_groups.cogroup(counts.groupBy(_GROUP_KEYS)).applyInArrow(
        summarize_group, f"{counts.schema.toDDL()}, low long, high long"
    )
    queues = materialize(running_clamp(summaries, _QUEUE_KEYS), "queues")
    release(counts)
    return (
        sliced_trips.groupBy(_GROUP_KEYS)
        .cogroup(queues.groupBy(_GROUP_KEYS))
        .applyInArrow(chain_group, schema)
    )


def _link_segments(segments: DataFrame) -> DataFrame:
    """Return the chain, preceding trip count and preceding idle seconds for each ``leg`` id."""
    first_trips = segments.where("leg IS NOT NULL AND place = 1").withColumnRenamed(
        "leg", "node"
    )
    last_trips = segments.where("leg IS NOT NULL AND place = leg_trips")
    pickups = first_trips.where("takes IS NOT NULL").selectExpr(
        "node", c.PICKUP, c.VENDOR, f"{c.ORIGIN} AS zone", "takes AS cab"
    )
    freed_cabs = segments.where("frees IS NOT NULL").selectExpr(
        "trip", c.DROPOFF, c.VENDOR, f"{c.DESTINATION} AS zone", "frees AS cab"
    )
    idle_seconds = seconds_between(c.DROPOFF, c.PICKUP).alias("idle_before")
    links = (
        join_on(pickups, freed_cabs, ["cab", *_QUEUE_KEYS])
        .join(
            last_trips.selectExpr("trip", "leg AS previous", "leg_trips AS length"),
            "trip",
        )
        .select("node", "previous", "length", idle_seconds)
    )
    ranks = rank_linked_lists(materialize(links, "handovers"), "length")

    # A chain holds one cab's trips, so partition size is bounded by time span, not data volume.
    chain_window = Window.partitionBy(coalesce("head", "node"))
    return first_trips.join(ranks, "node", "left").select(
        col("node").alias("leg"),
        F.max(when(isnull("head"), _first_trip_key()))
        .over(chain_window)
        .alias("chain_id"),
        zeroifnull("distance").alias("trips_before"),
        F.sum("leg_trips").over(chain_window).alias("chain_trips"),
        F.min(c.PICKUP).over(chain_window).alias("chain_start"),
        "idle_before",
    )
