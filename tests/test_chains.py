"""Test trip chains against a reference FIFO queue simulation that processes pickups in order."""

import random
from collections import Counter, defaultdict, deque
from datetime import timedelta

import pytest

from cabtally import columns as c
from cabtally.analytics.chains import trip_chains
from tests.comparison import collect_sorted_tuples
from tests.metrics import measure
from tests.records import timestamp_at, table

SCHEMA = ", ".join(
    f"{x} {'timestamp_ntz' if 'time' in x else 'long'}" for x in c.SHUFFLE_KEY
)


def build_reference_chains(trips):
    """Map each trip to its chain's first trip, its position in the chain and its idle seconds."""
    dropoff_queues = defaultdict(deque)
    chain_info = {}
    for prior_trip in sorted(trips, key=lambda x: (x[1], x[:4])):
        dropoff_queues[prior_trip[3:]].append(prior_trip)
    for trip in sorted(trips, key=lambda x: x[:4]):
        pickup, _, origin, _, vendor = trip
        queue = dropoff_queues[origin, vendor]
        while queue and queue[0][1] < pickup - timedelta(minutes=30):
            queue.popleft()
        chain_info[trip] = (trip, 1, None)
        if queue and queue[0][1] <= pickup:
            prior_trip = queue.popleft()
            chain_info[trip] = (
                chain_info[prior_trip][0],
                chain_info[prior_trip][1] + 1,
                (pickup - prior_trip[1]).total_seconds(),
            )
    return chain_info


def test_chains_with_ties_expiries_and_long_queues(spark):
    rng = random.Random(0)

    def generate_trip():
        pickup = timestamp_at(
            minutes=5 * rng.randrange(400), microseconds=rng.choice([0, 0, 0, 1])
        )
        dropoff = pickup + timedelta(minutes=rng.choice([5, 10, 15, 40]))
        return (
            pickup,
            dropoff,
            *rng.choices([1, 1, 1, 2, 3], k=2),
            rng.choice([2, 2, None]),
        )

    trips = list({generate_trip() for _ in range(2000)})
    expected = build_reference_chains(trips)
    lengths = Counter(head for head, _, _ in expected.values())

    rows = trip_chains(table(spark, trips, SCHEMA)).collect()

    assert len(rows) == len(trips) and max(lengths.values()) > 16
    head_id_pairs = set()
    for row in rows:
        head, position, idle_seconds = expected[
            tuple(row[name] for name in c.SHUFFLE_KEY)
        ]
        assert row[6:] == (position, lengths[head], head[0], idle_seconds)
        head_id_pairs.add((head, row.chain_id))
    assert (
        len(head_id_pairs)
        == len({chain_id for _, chain_id in head_id_pairs})
        == len(lengths)
    )


@pytest.mark.parametrize("slice_trips", [3, 200])
def test_chains_are_independent_of_slice_size(spark, slice_trips):
    rng = random.Random(1)

    def generate_trip():
        pickup = timestamp_at(minutes=10 * rng.randrange(40))
        dropoff = pickup + timedelta(
            minutes=rng.choice([10, 20, 200]), seconds=rng.randrange(2)
        )
        return (
            pickup,
            dropoff,
            *rng.choices([1, 1, 2, 3], k=2),
            rng.choice([2, 2, None]),
        )

    trips = list({generate_trip() for _ in range(700)})
    expected = build_reference_chains(trips)
    lengths = Counter(head for head, _, _ in expected.values())

    rows = trip_chains(table(spark, trips, SCHEMA), slice_trips=slice_trips).collect()

    assert len(rows) == len(trips)
    for row in rows:
        head, position, idle_seconds = expected[
            tuple(row[name] for name in c.SHUFFLE_KEY)
        ]
        chain_id = "|".join(str(part) for part in head if part is not None)
        assert row[5:] == (chain_id, position, lengths[head], head[0], idle_seconds)


def test_long_chains_have_bounded_shuffle_volume(spark):
    num_trips, num_cabs = 40_000, 4
    pickup_expr = (
        f"TIMESTAMP_NTZ '2024-01-01' + INTERVAL 10 MINUTES * (id div {num_cabs})"
    )
    trips = spark.range(num_trips).selectExpr(
        f"{pickup_expr} AS {c.PICKUP}",
        f"{pickup_expr} + INTERVAL 9 MINUTES AS {c.DROPOFF}",
        *(f"id % {num_cabs} AS {zone}" for zone in c.ROUTE),
        f"1L AS {c.VENDOR}",
    )
    rows = []

    metrics = measure(spark, lambda: rows.extend(trip_chains(trips).collect()))

    assert Counter(row.trip_no for row in rows) == dict.fromkeys(
        range(1, num_trips // num_cabs + 1), num_cabs
    )
    assert {row.chain_trips for row in rows} == {num_trips // num_cabs}
    assert metrics.rows_shuffled < 3 * num_trips


def test_empty_input_returns_no_chains(spark):
    assert collect_sorted_tuples(trip_chains(table(spark, [], SCHEMA))) == []
