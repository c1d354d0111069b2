"""Convert legacy archive records, which store timestamps and payment types as strings."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, translate, trim, when

from cabtally import columns as c
from cabtally import schemas

_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def convert_archive(archive: DataFrame, codes: DataFrame) -> DataFrame:
    """Convert parseable records to the current schema. Unmappable values become null."""
    schemas.require_schema(archive, schemas.ARCHIVE, "the archive")
    payment_codes = (
        codes.filter(col("code_field") == c.PAYMENT)
        .groupBy(_normalize_text("code_label").alias("_label"))
        .agg(F.min("code_value").alias("_code"))
    )
    column_exprs = {name: col(name) for name in schemas.ARCHIVE.names} | {
        c.PICKUP: _parse_timestamp(c.PICKUP),
        c.DROPOFF: _parse_timestamp(c.DROPOFF),
        c.PASSENGERS: _integer_or_null(c.PASSENGERS),
        c.RATE_CODE: _integer_or_null(c.RATE_CODE),
        c.PAYMENT: col("_code"),
    }
    output_columns = [
        column_exprs.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in schemas.TRIPS
    ]
    return (
        archive.filter(_rejection_reason().isNull())
        .join(payment_codes, _normalize_text(c.PAYMENT) == col("_label"), "left")
        .select(output_columns)
    )


def find_malformed_records(archive: DataFrame) -> DataFrame:
    """Return the records that :func:`convert_archive` rejects, unchanged, with a ``reason``."""
    return archive.withColumn("reason", _rejection_reason()).filter(
        "reason IS NOT NULL"
    )


def _rejection_reason() -> Column:
    """Return a reason if a timestamp fails to parse. Null or blank timestamps are allowed."""
    invalid_pickup, invalid_dropoff = (
        (trim(name) != "") & _parse_timestamp(name).isNull()
        for name in (c.PICKUP, c.DROPOFF)
    )
    return when(invalid_pickup, "unreadable pickup time").when(
        invalid_dropoff, "unreadable dropoff time"
    )


def _parse_timestamp(column: str) -> Column:
    # The cast rejects invalid dates, but on its own accepts truncated timestamps and year 0.
    text = trim(column)
    well_formed = text.rlike(_TIME_PATTERN) & ~text.startswith("0000")
    return when(well_formed, text.try_cast("timestamp_ntz"))


def _integer_or_null(column: str) -> Column:
    value = col(column)
    return when(
        (value == rint(value)) & (value >= -(2.0**63)) & (value < 2.0**63), value
    )


def _normalize_text(column: str) -> Column:
    """Trim spaces and lowercase ASCII letters; ``lower`` would also change non-ASCII letters."""
    return translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)
