"""Anomaly scoring for silver trips using robust z-scores within peer groups."""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asinh,
    coalesce,
    col,
    element_at,
    lit,
    log,
    rint,
    sqrt,
    zeroifnull,
)

from cabtally import columns as c
from cabtally.functions.numbers import fingerprint, finite_or_null
from cabtally.models.features import distance_band, traffic_hour
from cabtally.operators.joins import join_lookup
from cabtally.operators.quantiles import MEDIAN, exact_quantiles
from cabtally.sources.scratch import materialize

# Peer groups smaller than this fall back to the citywide baseline.
MIN_PEERS = 8

# Signals are quantized in steps of about 2%, which bounds the number of distinct values to rank.
_QUANTIZATION_SCALE = 50

# Floor the spread at 10%, so tiny differences from a flat fare are not flagged as outliers.
_MIN_SPREAD = 5


class Signal(NamedTuple):
    """A trip feature on a log-like scale, with the columns that define its peer group."""

    value: Column
    peers: tuple[Column | str, ...]


def _build_signals() -> dict[str, Signal]:
    # asinh behaves like a logarithm but is also defined for zero and negative amounts.
    fare, tip = col(c.FARE), col(c.TIP)
    surcharges = col(c.TOTAL) - fare - zeroifnull(finite_or_null(tip))
    return {
        "distance": Signal(asinh(c.DISTANCE), c.ROUTE),
        "duration": Signal(log(c.MINUTES), (distance_band(), traffic_hour())),
        "fare": Signal(asinh(fare), (distance_band(), c.RATE_CODE)),
        "tip": Signal(asinh(tip / (F.abs(fare) + 1)), (c.PAYMENT,)),
        "surcharges": Signal(asinh(surcharges / 20), c.ROUTE),
    }


def score_anomalies(silver: DataFrame) -> DataFrame:
    """Return each trip's ``anomaly_score``, ``main_reason`` and one z-score per signal.

    A z-score such as ``fare_z`` is the signed distance from the peer group median, in robust
    standard deviations, so outliers do not distort the baseline. It is 0 for missing values. The
    anomaly score is the L2 norm of the z-scores: typical trips score 1 to 3, and scores above
    about 6 are worth reviewing.
    """
    signals = _build_signals()
    trips = materialize(
        silver.select(
            *c.TRIP_KEY,
            *(_quantize(x.value).alias(name) for name, x in signals.items()),
            *(
                fingerprint(*x.peers).alias(f"{name}_peers")
                for name, x in signals.items()
            ),
        ),
        "signals",
    )
    baselines = materialize(_compute_peer_baselines(trips, list(signals)), "norms")
    citywide = {
        row.signal: row for row in baselines.filter("peers IS NULL").take(len(signals))
    }

    for index, name in enumerate(signals):
        peer_baselines = baselines.filter(f"signal = {index}").selectExpr(
            f"peers AS {name}_peers", "median", "spread"
        )
        fallback = citywide.get(index, {"median": 0, "spread": 1})
        median, spread = (coalesce(x, lit(fallback[x])) for x in ("median", "spread"))
        trips = (
            join_lookup(trips, peer_baselines, [f"{name}_peers"])
            .withColumn(f"{name}_z", zeroifnull((col(name) - median) / spread))
            .drop("median", "spread")
        )

    z_scores = [col(f"{name}_z") for name in signals]
    abs_z_scores = array(*map(F.abs, z_scores))
    max_position = array_position(abs_z_scores, array_max(abs_z_scores)).cast("int")
    return trips.select(
        *c.TRIP_KEY,
        sqrt(sum(z * z for z in z_scores)).alias("anomaly_score"),
        element_at(lit(list(signals)), max_position).alias("main_reason"),
        *z_scores,
    )


def _quantize(value: Column) -> Column:
    return rint(value * _QUANTIZATION_SCALE).try_cast("int")


def _compute_peer_baselines(trips: DataFrame, signal_names: list[str]) -> DataFrame:
    """Compute each signal's median and spread per peer group and citywide (null ``peers``).

    Peer groups with fewer than ``MIN_PEERS`` values are excluded.
    """
    structs = ", ".join(
        f"struct({name} AS value, {name}_peers AS peers)" for name in signal_names
    )
    values = (
        trips.selectExpr(f"posexplode(array({structs})) AS (signal, reading)")
        .selectExpr(
            "signal", "reading.value", "explode(array(reading.peers, NULL)) AS peers"
        )
        .filter("value IS NOT NULL")
    )
    quartiles = {"q1": Fraction(1, 4), "median": MEDIAN, "q3": Fraction(3, 4)}
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    return (
        exact_quantiles(
            values, ["peers", "signal"], "value", quartiles, few_values=True
        )
        .filter(f"value_count >= {MIN_PEERS} OR peers IS NULL")
        .selectExpr(
            "signal",
            "peers",
            "median",
            f"greatest((q3 - q1) / 1.349D, {_MIN_SPREAD}) AS spread",
        )
    )
