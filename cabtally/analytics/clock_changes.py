"""Clean trips using elapsed time, correcting for clock changes such as DST transitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    datediff,
    lit,
    make_dt_interval,
    struct,
    when,
)

from cabtally import columns as c
from cabtally.analytics.cleaning import deduplicate_trips, filter_plausible_records
from cabtally.operators.days import collect_distinct_days, build_day_filter
from cabtally.rules import DEFAULT_RULES, CleaningRules

CORRECTION_COLUMN = "correction_minutes"


def correct_clock_changes(
    raw: DataFrame, changes: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build silver trips with validity, duration and speed based on actual elapsed time.

    ``changes`` holds the time (``change_at``) and size (``shift_minutes``) of each clock change.
    Pickup and dropoff stay as recorded; ``correction_minutes`` is the amount added to the duration.
    """
    corrected = _with_correction(deduplicate_trips(raw), changes)
    shift = make_dt_interval(mins=col(CORRECTION_COLUMN).cast("int"))
    trips = filter_plausible_records(
        corrected.withColumn(c.DROPOFF, col(c.DROPOFF) + shift), rules
    )
    restored = trips.withColumn(c.DROPOFF, col(c.DROPOFF) - shift)
    return restored.selectExpr(f"* EXCEPT ({CORRECTION_COLUMN})", CORRECTION_COLUMN)


def _with_correction(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the correction column: the negated sum of the clock shifts that each trip crosses.

    A trip crosses a shift if it spans the whole skipped or repeated interval, or if its dropoff
    precedes its pickup within a repeated interval. Only trips that start or end on the day of a
    change, or whose dates are more than one day apart, are checked against the list of changes.
    """
    reset_to = "change_at + make_dt_interval(0, 0, int(shift_minutes))"
    spans = changes.distinct().selectExpr(
        f"least(change_at, {reset_to}) AS start",
        f"greatest(change_at, {reset_to}) AS end",
        "shift_minutes",
    )
    days = collect_distinct_days(
        spans.selectExpr("explode(sequence(date(start), date(end))) AS day"), "day"
    )
    pickup = col(c.PICKUP)
    dropoff = col(c.DROPOFF)

    def subtract_shift(acc: Column, span: Column) -> Column:
        covers_span = (pickup < span["start"]) & (dropoff >= span["end"])
        is_reversed = (
            (span["start"] <= dropoff) & (dropoff < pickup) & (pickup < span["end"])
        )
        crosses_shift = covers_span | (is_reversed & (span["shift_minutes"] < 0))
        return when(crosses_shift, acc - span["shift_minutes"]).otherwise(acc)

    zero = lit(0).cast("long")
    span_array = spans.agg(collect_list(struct(*spans.columns))).scalar()
    is_candidate = (
        build_day_filter(c.PICKUP, days)
        | build_day_filter(c.DROPOFF, days)
        | (datediff(dropoff, pickup) > 1)
    )
    correction = when(
        is_candidate, aggregate(CORRECTION_COLUMN, zero, subtract_shift)
    ).otherwise(zero)
    return records.withColumn(CORRECTION_COLUMN, span_array).withColumn(
        CORRECTION_COLUMN, correction
    )
