"""Columns derived from a trip's timestamps and distance during cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, dayofweek, lit, rint, to_date, when

from cabtally.functions.clock import day_start, whole_seconds
from cabtally.functions.numbers import round_hundredths
from cabtally.rules import GOLD_DAY_PARTS, SILVER_DAY_PARTS, WEEKEND_DAYS, DayParts


def trip_duration_minutes(pickup: Column, dropoff: Column) -> Column:
    """Return the duration in minutes to two decimals, using timestamps truncated to seconds."""
    # Whole seconds are multiples of a third of 0.01 minutes, so rounding ties cannot occur.
    return rint((whole_seconds(dropoff) - whole_seconds(pickup)) * (100 / 60)) / 100


def average_speed_mph(miles: Column, minutes: Column) -> Column:
    """Return mph to two decimals from the rounded ``minutes``; 0 unless ``minutes`` is positive."""
    return when(minutes > 0, round_hundredths(miles / (minutes / 60))).otherwise(0.0)


def pickup_hour(pickup: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.hour(pickup)


def pickup_day_of_week(pickup: Column) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return dayofweek(pickup)


def pickup_date(pickup: Column) -> Column:
    """Return the pickup day as a date, as stored in the silver layer."""
    return to_date(pickup)


def pickup_day_start(pickup: Column) -> Column:
    """Return the pickup day as a midnight timestamp, as stored in the gold layer."""
    return day_start(pickup)


def is_weekend(pickup: Column) -> Column:
    """Return true for Saturday and Sunday, otherwise false; never null."""
    return coalesce(pickup_day_of_week(pickup).isin(*WEEKEND_DAYS), lit(False))


def time_of_day(hour: Column, day_parts: DayParts) -> Column:
    """Map an hour to Morning, Afternoon, Evening or Night. A null hour maps to Night."""
    return (
        when(hour >= day_parts.night, "Night")
        .when(hour >= day_parts.evening, "Evening")
        .when(hour >= day_parts.afternoon, "Afternoon")
        .when(hour >= day_parts.morning, "Morning")
        .otherwise("Night")
    )


def silver_time_of_day(hour: Column) -> Column:
    """Return the silver layer's day part, where evening runs from 17:00 to 21:00."""
    return time_of_day(hour, SILVER_DAY_PARTS)


def gold_time_of_day(hour: Column) -> Column:
    """Return the gold layer's day part, where evening runs from 18:00 to 22:00."""
    return time_of_day(hour, GOLD_DAY_PARTS)
