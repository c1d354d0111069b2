"""Tip probability model for card payments. Cash tips are not recorded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, greatest, least, lit

from cabtally import columns as c
from cabtally.analytics.distributions import has_usable_tip
from cabtally.functions.numbers import magnitude_band
from cabtally.models.features import is_held_out
from cabtally.operators.regression import fit_effects
from cabtally.reporting import log_metrics
from cabtally.sources.scratch import materialize

CARD_PAYMENT_TYPE = 1

_CATEGORICAL_FEATURES = (c.VENDOR, c.ORIGIN, c.RATE_CODE, c.HOUR, c.WEEKEND)
_BINNED_FEATURES = (c.FARE, c.SPEED)

# Regularization strength: each effect is shrunk towards zero by this many pseudo-observations.
_PRIOR_TRIPS = 20.0

# Predicted probabilities are clipped to [margin, 1 - margin].
_PROBABILITY_MARGIN = 0.02


def predict_tipping(silver: DataFrame) -> DataFrame:
    """Fit on the training set and return ``tip_probability`` for each held-out card trip.

    Uses a linear probability model: the base tip rate plus least squares effects for vendor, origin,
    rate code, time, fare and speed. The tip and total amounts are not used as features.
    """
    bands = {
        f"{name}_band": magnitude_band(name, per_doubling=2)
        for name in _BINNED_FEATURES
    }
    trips = materialize(
        silver.filter((col(c.PAYMENT) == CARD_PAYMENT_TYPE) & has_usable_tip())
        .withColumns(bands | {"tipped": col(c.TIP) > 0})
        .select(*dict.fromkeys(c.TRIP_KEY + _CATEGORICAL_FEATURES), *bands, "tipped"),
        "trips",
    )
    training = trips.filter(~is_held_out())
    test = trips.filter(is_held_out())
    tipped = col("tipped").cast("double")
    base_rate = training.agg(coalesce(avg(tipped), lit(0.5))).first()[0]
    effects = fit_effects(
        training, [*_CATEGORICAL_FEATURES, *bands], tipped - base_rate, _PRIOR_TRIPS
    )

    probability = greatest(
        least(effects + base_rate, lit(1 - _PROBABILITY_MARGIN)),
        lit(_PROBABILITY_MARGIN),
    )
    predicted = test.withColumn("tip_probability", probability)
    errors = predicted.agg(
        avg((col("tip_probability") - tipped) ** 2).alias("model"),
        avg((tipped - base_rate) ** 2).alias("baseline"),
    )
    log_metrics(
        "Mean squared error of the tip probability on held-out trips",
        errors.first().asDict(),
    )
    return predicted.select(*c.TRIP_KEY, "tipped", "tip_probability")
