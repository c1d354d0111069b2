"""Input schemas. Batch jobs infer the schema from files; streams require an explicit one."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cabtally import columns as c

_AMOUNT_COLUMNS = (
    c.FARE,
    "extra",
    "transit_tax",
    c.TIP,
    "tolls_amount",
    "improvement_surcharge",
    c.TOTAL,
)

# Columns common to all schema versions, with their current types.
_SHARED_TYPES: dict[str, DataType] = {
    c.VENDOR: LongType(),
    c.PICKUP: TimestampNTZType(),
    c.DROPOFF: TimestampNTZType(),
    c.PASSENGERS: LongType(),
    c.DISTANCE: DoubleType(),
    c.RATE_CODE: LongType(),
    "store_and_fwd_flag": StringType(),
    c.ORIGIN: LongType(),
    c.DESTINATION: LongType(),
    c.PAYMENT: LongType(),
    **dict.fromkeys(_AMOUNT_COLUMNS, DoubleType()),
}
_CURRENT_TYPES = _SHARED_TYPES | {
    "congestion_surcharge": DoubleType(),
    "airport_fee": DoubleType(),
}


def _build_schema(column_types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


TRIPS = _build_schema(_CURRENT_TYPES)

FEED = _build_schema(
    {c.RECORD_ID: LongType(), c.RECEIVED: TimestampNTZType()}
    | _CURRENT_TYPES
    | {"district_fee": DoubleType(), "remark": StringType()}
)

ARCHIVE = _build_schema(
    _SHARED_TYPES
    | dict.fromkeys((c.PICKUP, c.DROPOFF, c.PAYMENT), StringType())
    | dict.fromkeys((c.PASSENGERS, c.RATE_CODE), DoubleType())
    | dict.fromkeys(_AMOUNT_COLUMNS, DecimalType(10, 2))
)


def require_schema(df: DataFrame, expected: StructType, dataset_name: str) -> None:
    """Validate the column names and types of ``df``, raising ``ValueError`` with all mismatches."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in df.schema
    }
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')}, expected {expected_types.get(name, 'absent')}"
        for name in expected_types | actual_types
        if actual_types.get(name) != expected_types.get(name)
    ]
    if mismatches:
        raise ValueError(
            f"unexpected layout of {dataset_name}: {'; '.join(mismatches)}"
        )
