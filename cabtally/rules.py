"""Business rules and constants for cleaning and reporting."""

from dataclasses import dataclass
from typing import NamedTuple

from cabtally.columns import DESTINATION, DISTANCE, DROPOFF, FARE, ORIGIN, PICKUP, TOTAL


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules and outlier thresholds that a clean trip must satisfy."""

    required: tuple[str, ...] = (
        PICKUP,
        DROPOFF,
        ORIGIN,
        DESTINATION,
        FARE,
        TOTAL,
        DISTANCE,
    )
    # This vendor records refunds as trips with negative amounts, so it is exempt from sign checks.
    refund_vendor: int = 2
    max_minutes: float = 1440
    max_mph: float = 100
    max_miles: float = 100


DEFAULT_RULES = CleaningRules()

# Cleaning stages in execution order.
STAGES = ("duplicate", "missing", "invalid", "outlier")


class DayParts(NamedTuple):
    """Start hour of each time-of-day bucket."""

    morning: int
    afternoon: int
    evening: int
    night: int


# Silver and gold intentionally use different boundaries; they differ at hours 17 and 21.
SILVER_DAY_PARTS = DayParts(6, 12, 17, 21)
GOLD_DAY_PARTS = DayParts(6, 12, 18, 22)

# Sunday and Saturday in Spark's dayofweek numbering.
WEEKEND_DAYS = (1, 7)

# Number of routes in each popular-routes ranking.
TOP_ROUTES = 20
