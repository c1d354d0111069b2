"""Trip duration prediction from features available at pickup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
)

from cabtally import columns as c
from cabtally.models.features import distance_band, is_held_out, traffic_hour
from cabtally.operators.regression import fit_effects
from cabtally.reporting import log_metrics
from cabtally.sources.scratch import materialize

_FACTORS = (c.ORIGIN, c.DESTINATION, "traffic_hour", "distance_band")

# Fallback pace for an empty training set.
_DEFAULT_MINUTES_PER_MILE = 5.0

# Clip each trip's pace to within a factor of e**2 of the geometric mean, so that meters left
# running do not skew the fit.
_LIMIT = 2.0

# Regularization strength: each effect is shrunk towards zero by this many pseudo-observations.
_PRIOR_TRIPS = 2.0


def predict_durations(silver: DataFrame) -> DataFrame:
    """Fit on the training set and return ``predicted_minutes`` for each held-out trip.

    Minutes per mile are modelled as the geometric mean pace times one factor each for the origin,
    destination, hour and distance band, fitted by ridge regression on log pace.
    """
    trips = materialize(
        silver.select(
            *c.TRIP_KEY,
            c.DISTANCE,
            col(c.MINUTES).alias("actual_minutes"),
            traffic_hour().alias("traffic_hour"),
            distance_band().alias("distance_band"),
        ),
        "trips",
    )
    training = trips.filter(~is_held_out())
    test = trips.filter(is_held_out())
    pace = col("actual_minutes") / col(c.DISTANCE)
    mean_log_pace, median_pace = training.agg(
        coalesce(avg(log(pace)), log(lit(_DEFAULT_MINUTES_PER_MILE))),
        percentile_approx(pace, 0.5, 1000),
    ).first()
    log_ratio = greatest(least(log(pace) - mean_log_pace, lit(_LIMIT)), lit(-_LIMIT))
    effects = fit_effects(training, _FACTORS, log_ratio, _PRIOR_TRIPS)
    predicted = test.withColumn(
        "predicted_minutes", col(c.DISTANCE) * exp(effects + mean_log_pace)
    )

    errors = predicted.select(
        F.abs(col("predicted_minutes") - col("actual_minutes")).alias("model"),
        F.abs(col(c.DISTANCE) * median_pace - col("actual_minutes")).alias("baseline"),
    )
    medians = errors.agg(
        *(percentile_approx(x, 0.5, 1000).alias(x) for x in errors.columns)
    )
    log_metrics(
        "Median absolute error in minutes on held-out trips", medians.first().asDict()
    )
    return predicted.select(*c.TRIP_KEY, "actual_minutes", "predicted_minutes")
