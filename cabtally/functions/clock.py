"""Wall-clock timestamp arithmetic that is independent of the session time zone.

Trip timestamps are local and timezone-naive. ``date_trunc``, ``timestampdiff`` and numeric casts
first convert them to the session time zone, which shifts times in a daylight-saving gap by an hour.
These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    hour,
    lit,
    make_dt_interval,
    pmod,
    substring_index,
    to_date,
    trunc,
    unix_timestamp,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_SECONDS_FROM_YEAR_ONE_TO_EPOCH = 62_135_596_800


def to_micros(time: Column | str) -> Column:
    """Convert a timestamp to wall-clock microseconds since the Unix epoch."""
    time = col(time) if isinstance(time, str) else time
    elapsed = time.cast("timestamp_ntz") - expr(_EPOCH)
    return call_function("div", elapsed, expr(_MICROSECOND))


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def time_bucket(micros: Column, width: int) -> Column:
    """Return the index of the ``width``-microsecond time bucket; exact even before 1970."""
    return call_function("div", micros - pmod(micros, lit(width)), lit(width))


def whole_seconds(time: Column) -> Column:
    """Return seconds since the Unix epoch, rounded down to a whole second."""
    # unix_timestamp rounds fractional seconds up before 1970, so count from year 1 in that case.
    seconds = unix_timestamp(time)
    pre_epoch_seconds = (time - expr(_YEAR_ONE)).cast(
        "long"
    ) - _SECONDS_FROM_YEAR_ONE_TO_EPOCH
    return when(seconds > 0, seconds).otherwise(pre_epoch_seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in signed, fractional seconds."""
    return (to_micros(end) - to_micros(start)) / MICROS_PER_SECOND


def day_start(time: Column | str) -> Column:
    """Truncate a timestamp to midnight, as ``timestamp_ntz``."""
    return to_date(time).cast("timestamp_ntz")


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour, as ``timestamp_ntz``."""
    return day_start(time) + make_dt_interval(hours=hour(time))


def week_start(time: Column | str) -> Column:
    """Return the date of the Monday on or before ``time``."""
    return trunc(to_date(time), "week")


def month_start(time: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(time), "month")


def month_label(time: Column | str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return substring_index(to_date(time).cast("string"), "-", 2)
