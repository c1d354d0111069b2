"""Train/test split and categorical features shared by the trip-level models."""

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofmonth

from cabtally import columns as c
from cabtally.functions.numbers import magnitude_band

# Pickups on or after this day of each month are held out for testing.
FIRST_TEST_DAY = 25


def is_held_out() -> Column:
    """Return whether the trip belongs to the test set."""
    return dayofmonth(c.PICKUP) >= FIRST_TEST_DAY


def traffic_hour() -> Column:
    """Return the hour of day, encoded as 0 to 23 on weekdays and 24 to 47 on weekends."""
    return col(c.HOUR) + 24 * col(c.WEEKEND).cast("int")


def distance_band() -> Column:
    """Bin the distance on a log scale, in steps of about 20%."""
    return magnitude_band(c.DISTANCE, per_doubling=4)
