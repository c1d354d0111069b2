"""Factories for synthetic trip records used in tests."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabtally import columns as c
from cabtally import schemas

MONDAY_NOON = datetime(2024, 1, 1, 12)

_COLUMN_ALIASES = {
    "vendor": c.VENDOR,
    "dropoff": c.DROPOFF,
    "origin": c.ORIGIN,
    "destination": c.DESTINATION,
    "miles": c.DISTANCE,
    "fare": c.FARE,
    "tip": c.TIP,
    "total": c.TOTAL,
}


def timestamp_at(**offset: float) -> datetime:
    """Return a timestamp offset from noon on Monday, 2024-01-01."""
    return MONDAY_NOON + timedelta(**offset)


def make_trip(
    pickup: datetime | None = MONDAY_NOON, seconds: float = 600, **overrides
) -> dict:
    """Build a trip record whose default values pass the cleaning rules."""
    return {
        c.VENDOR: 1,
        c.PICKUP: pickup,
        c.DROPOFF: (pickup or MONDAY_NOON) + timedelta(seconds=seconds),
        c.PASSENGERS: 1,
        c.DISTANCE: 2.0,
        c.RATE_CODE: 1,
        "store_and_fwd_flag": "N",
        c.ORIGIN: 10,
        c.DESTINATION: 20,
        c.PAYMENT: 1,
        c.FARE: 10.0,
        c.TIP: 2.0,
        c.TOTAL: 12.0,
    } | {_COLUMN_ALIASES.get(name, name): value for name, value in overrides.items()}


def make_feed_record(record_id: int, received_at: datetime, record: dict) -> dict:
    """Return the record with the feed's record ID and received timestamp added."""
    return record | {c.RECORD_ID: record_id, c.RECEIVED: received_at}


def make_legacy_trip(pickup: str | None = "2023-07-01 08:00:00", **overrides) -> dict:
    """Build a trip record in the legacy schema."""
    string_fields = {
        c.PICKUP: pickup,
        c.DROPOFF: "2023-07-01 08:10:00",
        c.PAYMENT: "Card",
    }
    amounts = {
        c.FARE: Decimal("10.10"),
        c.TIP: Decimal("0.07"),
        c.TOTAL: Decimal("10.17"),
    }
    return make_trip() | string_fields | amounts | overrides


def to_arrow_table(rows: list[dict], schema: StructType = schemas.TRIPS) -> pa.Table:
    """Convert rows to an Arrow table, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def to_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.TRIPS
) -> DataFrame:
    """Convert rows to a DataFrame with the given schema."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def generate_valid_trips(spark: SparkSession, count: int, days: int = 1) -> DataFrame:
    """Generate distinct valid trips, distributed evenly over the first ``days`` days of 2024."""
    replicated_df = to_dataframe(spark, [make_trip()]).selectExpr(
        "*", f"explode(sequence(1, {count})) AS n"
    )
    offset = expr(f"make_dt_interval(n % {days}, 0, 0, n / 1000)")
    return replicated_df.withColumns(
        {x: col(x) + offset for x in (c.PICKUP, c.DROPOFF)}
    ).drop("n")


def table(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    return to_dataframe(spark, [dict(zip(schema.names, row)) for row in rows], schema)


# Timestamps just before date and time boundaries: the DST gap and overlap in the test session's
# time zone, month end, year end and the Unix epoch.
_BOUNDARY_TIMESTAMPS = (
    datetime(2024, 3, 10, 1, 59),
    datetime(2023, 11, 5, 0, 59),
    datetime(2024, 2, 29, 23, 59),
    datetime(2023, 12, 31, 23, 0),
    datetime(1969, 12, 31, 23, 59),
)


def generate_edge_case_trips(
    count: int, seed: int, specials: tuple = (None, math.nan)
) -> list[dict]:
    """Generate low-cardinality trips with frequent duplicate keys, ties and boundary values."""
    rng = random.Random(seed)

    def pick(*values, rare=(None,)):
        return rng.choice(rare if rng.random() < 0.04 else values)

    def generate_attributes() -> dict:
        return {
            "miles": pick(
                2.0,
                2.0,
                2.0,
                2.0,
                0.1,
                10.0,
                100.0,
                rare=(0.0, -1.0, 100.01, *specials),
            ),
            "fare": pick(
                10.0, 10.0, 10.5, 12.0, 18.0, 18.01, 0.0, -10.0, rare=specials
            ),
            "tip": pick(0.0, 0.0, 2.0, 2.1, rare=(-2.0, *specials)),
            "total": pick(12.0, 12.0, -12.0, -5.0, 20.125, -20.125, 0.0, rare=specials),
            c.PASSENGERS: pick(1, 2),
            c.RATE_CODE: pick(1, 1, 99),
            c.PAYMENT: pick(1, 2, 9),
            "store_and_fwd_flag": pick("N", "n", " Y", "", "Ñ"),
            "extra": pick(0.0, 0.5, rare=specials),
        }

    rows = []
    while len(rows) < count:
        offset = rng.choice(
            (0, 0.5, 29.5, 30, 30.000001, 60, 90, 900, 960, 1800.25, 3600, 3660)
        )
        pickup = pick(rng.choice(_BOUNDARY_TIMESTAMPS) + timedelta(seconds=offset))
        seconds = pick(
            570, 600, 600, 630, 630.5, 3600, 86400, rare=(0, -60, 0.4, 10, 86401)
        )
        key = {
            "vendor": pick(1, 2, 2, 2),
            "origin": pick(10, 10, 999),
            "destination": pick(10, 20),
        }
        rows.append(make_trip(pickup, seconds, **key, **generate_attributes()))
        while rng.random() < 0.3:
            overrides = dict(
                rng.sample(sorted(generate_attributes().items()), rng.randrange(3))
            )
            rows.append(
                rows[-1] | {_COLUMN_ALIASES.get(k, k): v for k, v in overrides.items()}
            )
    return rows


def generate_partial_outage_trips() -> list[dict]:
    """Generate three days of trips in a separate month; one vendor's volume drops 90% on day 3."""
    trip_counts = {
        (1, 0): 40,
        (1, 1): 40,
        (1, 2): 4,
        (2, 0): 40,
        (2, 1): 40,
        (2, 2): 40,
    }
    return [
        make_trip(timestamp_at(days=day - 730), vendor=v)
        for (v, day), n in trip_counts.items()
        for _ in range(n)
    ]


def generate_edge_case_feed(
    count: int, seed: int, specials: tuple = (None, math.nan)
) -> list[dict]:
    """Generate edge-case feed records with tied received timestamps and duplicate deliveries."""
    rng = random.Random(seed)
    start_time = datetime(2024, 3, 10, 4)
    hour_offsets = (0, 0, 1e-6, 1, 72, 72.0001, 144, 700)
    records = [
        make_feed_record(
            record_id, start_time + timedelta(hours=rng.choice(hour_offsets)), record
        )
        | {"remark": rng.choice((None, "", "two\nlines", "déjà vu"))}
        for record_id, record in enumerate(
            generate_edge_case_trips(count, seed, specials)
        )
    ]
    records += rng.choices(records, k=count // 10)
    rng.shuffle(records)
    return records
