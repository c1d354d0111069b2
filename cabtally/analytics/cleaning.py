"""Clean raw records into silver trips in four stages: duplicate, missing, invalid, outlier.

The order matters. Deduplication runs before validation, so a trip is dropped if its top-ranked
record is invalid, even if a lower-ranked duplicate would have passed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, isnotnull, isnull, when

from cabtally import columns as c
from cabtally.functions import checks, trip_columns
from cabtally.functions.names import columns_except, quoted
from cabtally.functions.reuse import reusable
from cabtally.operators.dedup import deduplicate, flag_first_per_key
from cabtally.operators.joins import filter_by_keys
from cabtally.operators.ordering import Ordering
from cabtally.rules import DEFAULT_RULES, CleaningRules

# Duplicates are ranked by these columns in descending order, so a charge outranks its reversal.
DEDUP_PRIORITY_COLUMNS = (c.TOTAL, c.FARE, c.TIP, c.DISTANCE)

# Column holding the stage that rejected a row; null for a clean trip.
STAGE = "stage"


def dedup_ordering(raw: DataFrame) -> Ordering:
    """Return the deduplication sort order. All other columns break ties deterministically."""
    dtypes = dict(raw.dtypes)

    def to_sort_key(name: str) -> Column | str:
        is_orderable = "map<" not in dtypes[name] and "variant" not in dtypes[name]
        return quoted(name) if is_orderable else col(quoted(name)).cast("string")

    return [
        *map(desc, DEDUP_PRIORITY_COLUMNS),
        *map(to_sort_key, columns_except(raw, c.TRIP_KEY + DEDUP_PRIORITY_COLUMNS)),
    ]


def prune_columns(raw: DataFrame, *keep_cols: str) -> DataFrame:
    """Drop columns that cannot affect the deduplicated key, priority columns or ``keep_cols``.

    Every column is used by :func:`dedup_ordering`, so Spark cannot prune any automatically. A
    tie-breaker only matters when all earlier columns are equal, so those after the last of
    ``keep_cols`` do not need to be read or shuffled.
    """
    tie_breakers = columns_except(raw, c.TRIP_KEY + DEDUP_PRIORITY_COLUMNS)
    unused = columns_except(raw, keep_cols)
    cutoff = max(
        (i + 1 for i, name in enumerate(tie_breakers) if name not in unused), default=0
    )
    return raw.drop(*tie_breakers[cutoff:])


def deduplicate_trips(raw: DataFrame) -> DataFrame:
    """Keep the top-ranked record for each trip key (the duplicate stage)."""
    return deduplicate(raw, c.SHUFFLE_KEY, dedup_ordering(raw))


def drop_missing_required(
    df: DataFrame, required: Sequence[str] = DEFAULT_RULES.required
) -> DataFrame:
    """Drop rows with null or NaN in a required column (the missing stage)."""
    return df.filter(checks.is_complete(df, required))


def filter_valid_trips(
    df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep rows with positive distance and duration and valid amount signs (the invalid stage)."""
    return df.filter(checks.is_valid(rules))


def add_derived_columns(df: DataFrame) -> DataFrame:
    """Add duration, speed and the calendar columns derived from the pickup time."""
    duration, other_cols = _derived_columns()
    return df.withColumn(c.MINUTES, duration).withColumns(other_cols)


@reusable
def _derived_columns() -> tuple[Column, dict[str, Column]]:
    """Build the derived columns, returning duration separately because speed depends on it."""
    pickup = col(c.PICKUP)
    hour = trip_columns.pickup_hour(pickup)
    return trip_columns.trip_duration_minutes(pickup, col(c.DROPOFF)), {
        c.SPEED: trip_columns.average_speed_mph(col(c.DISTANCE), col(c.MINUTES)),
        c.HOUR: hour,
        c.WEEKDAY: trip_columns.pickup_day_of_week(pickup),
        c.DATE: trip_columns.pickup_date(pickup),
        c.DAY_PART: trip_columns.silver_time_of_day(hour),
        c.WEEKEND: trip_columns.is_weekend(pickup),
    }


def drop_outliers(
    enriched: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop trips with an implausible duration, speed or distance (the outlier stage)."""
    return enriched.filter(~checks.is_outlier(rules))


def filter_outlier_rows(
    enriched: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the trips that :func:`drop_outliers` removes."""
    return enriched.filter(checks.is_outlier(rules))


def filter_valid_records(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Apply the missing and invalid stages, then add the derived columns."""
    return add_derived_columns(
        filter_valid_trips(drop_missing_required(records, rules.required), rules)
    )


def filter_plausible_records(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Apply every cleaning stage except deduplication. Also supports streaming DataFrames."""
    return drop_outliers(filter_valid_records(records, rules), rules)


def clean_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Build silver trips with a single shuffle: one valid, plausible, enriched row per trip."""
    return filter_plausible_records(deduplicate_trips(raw), rules)


def with_rejection_stage(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Enrich each record and tag it with the first ``stage`` it fails, ignoring deduplication."""
    return add_derived_columns(records).withColumn(
        STAGE, checks.first_failed_stage(records, rules)
    )


def tag_raw_records(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Enrich each raw row and tag it with its rejection ``stage``, including deduplication."""
    flagged = flag_first_per_key(raw, c.SHUFFLE_KEY, dedup_ordering(raw), "_best")
    stage = when(col("_best"), col(STAGE)).otherwise("duplicate")
    return with_rejection_stage(flagged, rules).withColumn(STAGE, stage).drop("_best")


def select_accepted(tagged: DataFrame) -> DataFrame:
    """Return the tagged rows that passed every stage, as silver trips."""
    return tagged.filter(isnull(STAGE)).drop(STAGE)


def select_rejected(tagged: DataFrame) -> DataFrame:
    """Return the tagged rows that were rejected, with their input columns and ``stage``."""
    return tagged.filter(isnotnull(STAGE)).drop(*c.DERIVED_COLUMNS)


def rejected_records(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return every raw row that :func:`clean_trips` drops, with its rejection ``stage``.

    Most trips have a single valid record, so only keys with duplicates or failed checks are ranked.
    """
    keys_with_rejects = (
        with_rejection_stage(raw, rules)
        .groupBy(*c.SHUFFLE_KEY)
        .agg(count("*").alias("count"), count(STAGE).alias("faults"))
        .filter("count > 1 OR faults > 0")
    )
    return select_rejected(
        tag_raw_records(filter_by_keys(raw, keys_with_rejects, c.SHUFFLE_KEY), rules)
    )
