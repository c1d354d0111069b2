"""Test streaming jobs one input file at a time, with restarts and failures between batches."""

import itertools
import math
from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cabtally import columns as c
from cabtally import schemas
from cabtally.plans.gold import DAILY
from cabtally.streaming import demand, layers, monitors
from cabtally.streaming.flows import run_until_caught_up, read_parquet_stream
from cabtally.streaming.replay import replay
from tests.comparison import (
    assert_same_rows,
    get_data_file_mtimes,
    collect_sorted_tuples,
)
from tests.records import (
    to_arrow_table,
    timestamp_at,
    to_dataframe,
    make_feed_record,
    table,
    make_trip,
)


@pytest.fixture
def feed(spark, tmp_path):
    (tmp_path / "arrivals").mkdir()
    return read_parquet_stream(spark, str(tmp_path / "arrivals"), schemas.FEED)


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a helper that writes any records to a new file and runs the flows until caught up."""
    file_ids = itertools.count()

    def write_and_process(flows, *records):
        if records:
            path = tmp_path / "arrivals" / f"{next(file_ids)}.parquet"
            pq.write_table(to_arrow_table(list(records), schemas.FEED), path)
        run_until_caught_up(flows, warehouse)

    return write_and_process


def inject_failure_before_commit(flows):
    """Return copies of the flows that fail after the sink writes but before the batch commits."""

    def make_failing_sink(sink):
        def write_then_fail(batch):
            sink(batch)
            raise OSError("power cut")

        return write_then_fail

    return [replace(flow, sink=make_failing_sink(flow.sink)) for flow in flows]


CHARGE = make_feed_record(
    1, timestamp_at(hours=1), make_trip(vendor=2, remark="two\nlines")
)
REVERSAL = make_feed_record(
    2, timestamp_at(hours=3, microseconds=1), make_trip(vendor=2, total=-12.0)
)


@pytest.mark.parametrize(
    "job, result, columns, expected",
    [
        (layers.land_feed, layers.FEED_BRONZE, [c.RECORD_ID], [(1,), (2,)]),
        (
            monitors.monitor_quality,
            monitors.FEED_QUALITY,
            ["delivered_rows"],
            [(1,), (2,)],
        ),
        (
            monitors.match_reversals,
            monitors.REVERSALS,
            ["lag_seconds"],
            [(7200.000001,)],
        ),
        (demand.rank_weekly_routes, demand.WEEKLY_ROUTES, ["trip_count"], [(1,)]),
    ],
)
def test_batch_retry_is_idempotent(
    warehouse, feed, deliver, job, result, columns, expected
):
    flows = job(feed, warehouse)
    deliver(flows, CHARGE)
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(inject_failure_before_commit(flows), CHARGE, REVERSAL)

    deliver(flows)
    assert collect_sorted_tuples(warehouse.read(result), *columns) == expected


def test_invalid_correction_retracts_daily_row_and_suppresses_later_duplicate(
    warehouse, feed, deliver
):
    flows = layers.maintain_daily_gold(feed, warehouse)
    deliver(
        flows,
        make_feed_record(1, timestamp_at(), make_trip()),
        make_feed_record(2, timestamp_at(), make_trip(timestamp_at(days=1))),
    )
    assert warehouse.read(DAILY).count() == 2

    deliver(flows, make_feed_record(3, timestamp_at(), make_trip(total=math.nan)))
    deliver(flows, make_feed_record(4, timestamp_at(), make_trip(total=50.0)))
    assert collect_sorted_tuples(warehouse.read(DAILY), c.DATE, "total_trips") == [
        (timestamp_at(hours=12), 1)
    ]


@pytest.mark.parametrize("start", [0, 700])
def test_late_record_merges_sessions_including_across_midnight(
    warehouse, feed, deliver, start
):
    flows = demand.detect_busy_spells(feed, warehouse)
    pickup_times = [
        timestamp_at(minutes=start),
        timestamp_at(minutes=start + 30),
        timestamp_at(minutes=start + 45, microseconds=1),
    ]
    deliver(
        flows,
        *(
            make_feed_record(i, timestamp_at(), make_trip(time))
            for i, time in enumerate(pickup_times)
        ),
    )
    assert demand.merge_daily_spells(warehouse.read(demand.DAILY_SPELLS)).count() == 3

    deliver(
        flows,
        make_feed_record(
            9, timestamp_at(days=90), make_trip(timestamp_at(minutes=start + 15))
        ),
    )
    assert collect_sorted_tuples(
        demand.merge_daily_spells(warehouse.read(demand.DAILY_SPELLS))
    ) == [
        (10, pickup_times[0], pickup_times[1], 3),
        (10, pickup_times[2], pickup_times[2], 1),
    ]


def test_route_entering_top_k_includes_trips_from_earlier_batches(
    warehouse, feed, deliver
):
    def make_records(origin, *minutes):
        return [
            make_feed_record(
                0,
                timestamp_at(),
                make_trip(timestamp_at(minutes=minute), origin=origin),
            )
            for minute in minutes
        ]

    flows = demand.rank_weekly_routes(feed, warehouse, k=1)
    deliver(flows, *make_records(1, 1, 2), *make_records(2, 1, 2))
    deliver(flows, *make_records(2, 2, 3))

    assert collect_sorted_tuples(
        warehouse.read(demand.WEEKLY_ROUTES), c.ORIGIN, "trip_count"
    ) == [(2, 3)]


def test_late_records_are_quarantined_unchanged(spark, warehouse, feed, deliver):
    on_time_record = make_feed_record(
        3, timestamp_at(hours=3), make_trip(timestamp_at(minutes=59))
    )
    deliver(
        monitors.publish_hourly_receipts(feed, warehouse),
        CHARGE,
        REVERSAL,
        on_time_record,
    )

    hourly_df = warehouse.read(monitors.HOURLY_RECEIPTS)
    assert collect_sorted_tuples(hourly_df) == [
        (timestamp_at(), timestamp_at().date(), 2, 2400, 1, -1200)
    ]
    late_df = warehouse.read(monitors.LATE_RECORDS).drop(c.RECEIVED_DATE)
    assert_same_rows(late_df, to_dataframe(spark, [REVERSAL], schemas.FEED))


@pytest.mark.parametrize(
    "job, result, count, per_record",
    [
        (demand.rank_weekly_routes, demand.WEEKLY_ROUTES, "trip_count", 1),
        (demand.follow_borough_demand, demand.BOROUGH_DEMAND, "total_trips", 4),
        (demand.detect_busy_spells, demand.DAILY_SPELLS, "total_trips", 1),
        (
            monitors.publish_hourly_receipts,
            monitors.HOURLY_RECEIPTS,
            "on_time_records",
            1,
        ),
        (monitors.monitor_quality, monitors.FEED_QUALITY, "record_count", 1),
    ],
)
def test_record_90_days_late_is_counted_without_rewriting_other_partitions(
    spark, warehouse, feed, deliver, job, result, count, per_record
):
    def make_record(record_id, **offset):
        return make_feed_record(
            record_id, timestamp_at(**offset), make_trip(timestamp_at(**offset))
        )

    if job is demand.follow_borough_demand:
        job = partial(job, zones=table(spark, [], "locationid long, borough string"))
    flows = job(feed, warehouse)
    deliver(flows, make_record(1), make_record(2, days=90), make_record(3, days=9000))
    unaffected_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(warehouse.location).items()
        if "2024-01-01" not in path
    }

    deliver(flows, make_record(1), make_record(4, seconds=1))
    assert (
        sum(n for (n,) in collect_sorted_tuples(warehouse.read(result), count))
        == 4 * per_record
    )
    assert (
        unaffected_mtimes
        and unaffected_mtimes.items()
        <= get_data_file_mtimes(warehouse.location).items()
    )


def test_empty_replay_creates_empty_tables_and_preserves_session_state(
    spark, warehouse
):
    original_conf = spark.conf.getAll
    replay(
        to_dataframe(spark, [], schemas.FEED),
        schemas.FEED,
        monitors.monitor_quality,
        warehouse,
    )

    assert warehouse.read(monitors.FEED_QUALITY).isEmpty()
    assert spark.conf.getAll == original_conf and not spark.streams.active
