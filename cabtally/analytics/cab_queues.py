"""FIFO queues of waiting cabs for a single vendor and time slice.

``trips`` has one row per trip with events in the slice. ``queues`` has one row per zone, with its
event counts within the slice and its cumulative counts through the end of the slice. Cabs are
numbered from 1 within each zone, in the order in which they became available.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabtally import columns as c
from cabtally.functions.clock import MICROS_PER_SECOND

# A trip's events (dropoff, pickup, wait timeout), in tie-break order for equal timestamps.
EVENT_TYPES = ("freed", "asked", "gave_up")


class _PickupEvents:
    """Pickup events sorted by queue and time, with their queue's cumulative event counts."""

    def __init__(self, trips: pa.Table, queues: pa.Table, wait_micros: int):
        start, end, event_mask = (
            trips[name].to_numpy() for name in ("start", "end", "kinds")
        )
        kind, row = np.nonzero(
            [event_mask & 1 << bit for bit in range(len(EVENT_TYPES))]
        )
        zone = pc.if_else(
            kind == 1, trips[c.ORIGIN].take(row), trips[c.DESTINATION].take(row)
        )
        queue = pc.index_in(zone, queues["zone"]).to_numpy()
        event_time = (
            np.where(kind == 1, start[row], end[row]) + (kind == 2) * wait_micros
        )
        order = np.lexsort((event_time, queue))
        kind, row, queue = kind[order], row[order], queue[order]

        is_pickup = kind == 1
        self.rows = row[is_pickup]
        self.queue = queue[is_pickup]
        offsets = [
            queues[f"{x}_so_far"].to_numpy() - queues[x].to_numpy().cumsum()
            for x in EVENT_TYPES
        ]
        cumulative = [
            np.cumsum(kind == n) + offset[queue] for n, offset in enumerate(offsets)
        ]
        self.freed, self.asked, self.gave_up = (
            counts[is_pickup] for counts in cumulative
        )
        self.cab_rows = row[kind == 0]
        self.cabs = cumulative[0][kind == 0]
        self.opens = np.diff(self.queue, prepend=-1) != 0

    def clamped(self, initial: np.ndarray) -> np.ndarray:
        """Return the queue state after each pickup, given each queue's ``initial`` state.

        The state is the cumulative number of dequeued cabs minus the cumulative number of pickups.
        """
        high = self.freed - self.asked
        low = np.minimum(self.gave_up + 1 - self.asked, high)
        low[self.opens] = high[self.opens] = initial[self.queue].clip(low, high)[
            self.opens
        ]
        # Prefix scan: two clamps compose into one, so each pass doubles the lookback distance.
        stride = 1
        while (low != high).any():
            bounds = low[stride:], high[stride:]
            low[stride:], high[stride:] = low[:-stride].clip(*bounds), high[
                :-stride
            ].clip(*bounds)
            stride *= 2
        return low


def summarize_queues(trips: pa.Table, queues: pa.Table, wait_micros: int) -> pa.Table:
    """Compose each queue's pickups into one clamp and append its ``low`` and ``high`` bounds."""
    pickups = _PickupEvents(trips, queues, wait_micros)
    is_last_pickup = np.roll(pickups.opens, -1)
    for name, sentinel in (("low", -(2**62)), ("high", 2**62)):
        values = np.full(len(queues), sentinel)
        values[pickups.queue[is_last_pickup]] = pickups.clamped(values)[is_last_pickup]
        queues = queues.append_column(name, pa.array(values))
    return queues


def build_chain_segments(
    trips: pa.Table, queues: pa.Table, wait_micros: int
) -> dict[str, pa.Array]:
    """Link the trips picked up in this slice into chain segments.

    The ``before`` column of ``queues`` holds each queue's state at the start of the slice. Each
    trip gets its position in the segment (``place``), the segment size (``leg_trips``) and the key
    of the segment's first trip. The segment id (``leg``) is set only if the segment may be part of
    a longer chain. Where a handover can link two segments, ``takes`` and ``frees`` hold the cab
    number, and ``trip`` identifies the trip that freed the cab.
    """
    trips = trips.sort_by(
        [(name, "ascending") for name in ("start", "end", *c.ROUTE, "trip")]
    )
    start, end, event_mask, trip_id = (
        trips[x].to_numpy() for x in ("start", "end", "kinds", "trip")
    )
    has_pickup = event_mask & 2 != 0
    has_all_events = event_mask == 7

    pickups = _PickupEvents(trips, queues, wait_micros)
    initial = queues["before"].to_numpy()
    prev_state = np.where(
        pickups.opens, initial[pickups.queue], np.roll(pickups.clamped(initial), 1)
    )
    cab = np.maximum(prev_state + pickups.asked, pickups.gave_up + 1)
    is_matched = cab <= pickups.freed
    taken_cab, freed_cab = np.zeros((2, len(trips)), np.int64)
    taken_cab[pickups.rows[is_matched]], freed_cab[pickups.cab_rows] = (
        cab[is_matched],
        pickups.cabs,
    )

    # Link each trip to the one that freed its cab, if that trip started and ended in this slice.
    freed_counts = queues["freed"].to_numpy()
    later_cabs = queues["freed_so_far"].to_numpy()[pickups.queue] - cab
    freed_in_slice = is_matched & (later_cabs < freed_counts[pickups.queue])
    sources = pickups.cab_rows[
        (freed_counts.cumsum()[pickups.queue] - 1 - later_cabs)[freed_in_slice]
    ]
    previous = np.arange(len(trips))
    previous[pickups.rows[freed_in_slice][has_pickup[sources]]] = sources[
        has_pickup[sources]
    ]
    has_previous = previous != np.arange(len(trips))
    taken_cab[has_previous] = 0

    head, distance = previous, has_previous.astype(np.int64)
    for _ in range(len(trips).bit_length()):
        head, distance = head[head], distance + distance[head]
    segment_size = np.bincount(head)[head]
    may_cross_slice = (taken_cab > 0) | (
        ~has_all_events & (distance + 1 == segment_size)
    )
    is_open = np.bincount(head, may_cross_slice)[head] > 0
    return {
        **{name: trips[name] for name in c.TRIP_KEY},
        **{f"first_{name}": trips[name].take(head) for name in c.TRIP_KEY},
        "trip": pa.array(trip_id, mask=has_all_events),
        "leg": pa.array(trip_id[head], mask=~(has_pickup & is_open)),
        "place": pa.array(distance + 1, mask=~has_pickup),
        "leg_trips": pa.array(segment_size),
        "takes": pa.array(taken_cab, mask=taken_cab == 0),
        "frees": pa.array(freed_cab, mask=has_all_events | (freed_cab == 0)),
        "idle_seconds": pa.array(
            (start - end[previous]) / MICROS_PER_SECOND, mask=~has_previous
        ),
    }
