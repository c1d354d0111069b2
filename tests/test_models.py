"""Tests validating models against held-out trips and NumPy reference solutions."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from cabtally import columns as c
from cabtally.analytics.cleaning import clean_trips
from cabtally.models.anomalies import score_anomalies
from cabtally.models.demand import forecast_demand
from cabtally.models.duration import predict_durations
from cabtally.models.fares import fit_monthly_fare_models
from cabtally.models.segments import segment_trips
from cabtally.models.tips import predict_tipping
from cabtally.operators.regression import fit_effects
from cabtally.queries import models
from cabtally.queries.inputs import load_silver_trips
from cabtally.sources.sessions import clone_session
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.records import timestamp_at, to_dataframe, table, make_trip

KEY = list(c.TRIP_KEY)


@pytest.fixture(scope="module")
def trips(spark, sample_dir):
    return load_silver_trips(spark, sample_dir, c.PAYMENT).toPandas()


def make_silver_df(spark, rows):
    return clean_trips(to_dataframe(spark, rows))


def test_fit_effects_matches_ridge_solution_after_using_observation(spark):
    # Using an Observation makes a Spark 4.1 session unserialisable, which breaks some models.
    # This is irreversible, so use a cloned session to keep other tests isolated.
    spark = clone_session(spark)
    spark.range(1).observe(Observation(), count("*")).collect()
    rows = [(i % 3 or None, i % 4, (i % 3) * 2.0 + (i % 5)) for i in range(50)]
    design_matrix = np.array(
        [[1, *np.eye(3)[a or 0], *np.eye(4)[b]] for a, b, _ in rows]
    )
    targets = [y for *_, y in rows]
    effects = np.linalg.solve(
        design_matrix.T @ design_matrix + np.diag([0] + [3] * 7),
        design_matrix.T @ targets,
    )

    prediction = fit_effects(
        table(spark, rows, "a long, b long, y double"), "ab", col("y"), 3
    )
    test_df = table(spark, [(None, 0), (2, 3), (77, 77)], "a long, b long")
    actual = collect_sorted_tuples(test_df.select("*", prediction))
    expected = [effects[[0, 1, 4]].sum(), effects[[0, 3, 7]].sum(), effects[0]]
    assert [row[2] for row in actual] == pytest.approx(expected)


def test_duration_model_outperforms_median_pace_baseline(
    spark, sample_dir, trips, reports
):
    is_held_out = trips[c.PICKUP].dt.day >= 25
    median_pace = (trips[c.MINUTES] / trips[c.DISTANCE])[~is_held_out].median()
    predictions = (
        models.duration_prediction(spark, sample_dir).toPandas().merge(trips, on=KEY)
    )

    assert len(predictions) == is_held_out.sum() and predictions.actual_minutes.equals(
        predictions[c.MINUTES]
    )
    assert (predictions.predicted_minutes > 0).all()
    median_abs_error = (
        (predictions.predicted_minutes - predictions.actual_minutes).abs().median()
    )
    assert (
        median_abs_error
        <= 0.6
        * (predictions[c.DISTANCE] * median_pace - predictions.actual_minutes)
        .abs()
        .median()
    )
    assert "baseline=" in reports.text


def test_tip_model_outperforms_base_rate(spark, sample_dir, trips, reports):
    card_trips = trips[
        (trips[c.PAYMENT] == 1) & (trips[c.FARE] > 0) & (trips[c.TIP] >= 0)
    ]
    is_held_out = card_trips[c.PICKUP].dt.day >= 25
    base_rate = (card_trips[c.TIP][~is_held_out] > 0).mean()
    predictions = models.tip_likelihood(spark, sample_dir).toPandas()

    assert (
        len(predictions) == is_held_out.sum()
        and predictions.tip_probability.between(0, 1).all()
    )
    brier_score = ((predictions.tip_probability - predictions.tipped) ** 2).mean()
    assert brier_score <= 0.94 * ((base_rate - predictions.tipped) ** 2).mean()
    assert "baseline=" in reports.text


@pytest.mark.parametrize(
    "predict, other_outcome",
    [
        (predict_durations, dict(seconds=9000, fare=70.0, tip=0.0, total=70.0)),
        (predict_tipping, dict(tip=0.0, total=10.0)),
    ],
)
def test_held_out_outcomes_do_not_leak_into_predictions(spark, predict, other_outcome):
    training_trips = [
        make_trip(timestamp_at(hours=i), 300 + 60 * (i % 5), origin=i % 3, tip=i % 2)
        for i in range(40)
    ]

    def predict_held_out(training_rows, **outcome):
        held_out_trip = make_trip(
            datetime(2024, 1, 25, 9), vendor=None, origin=77, **outcome
        )
        (row,) = predict(
            make_silver_df(spark, [*training_rows, held_out_trip])
        ).collect()
        return row[-1]

    assert predict_held_out(training_trips, **other_outcome) == pytest.approx(
        predict_held_out(training_trips)
    )
    assert predict_held_out([]) > 0


def test_forecast_outperforms_previous_week_baseline(spark, sample_dir, trips):
    hourly_counts = trips.groupby([c.ORIGIN, trips[c.PICKUP].dt.floor("h")]).size()
    forecasts = models.zone_demand_forecast(spark, sample_dir).toPandas()

    def get_lagged_counts(lag_days):
        zone_hours = zip(
            forecasts[c.ORIGIN], forecasts.hour_start - timedelta(days=lag_days)
        )
        return hourly_counts.reindex(zone_hours, fill_value=0).to_numpy()

    def compute_rmse(predicted):
        return np.sqrt(np.mean((predicted - get_lagged_counts(0)) ** 2))

    assert (
        len(forecasts)
        == 168 * trips[trips[c.PICKUP] < "2024-03-25"][c.ORIGIN].nunique()
    )
    assert (forecasts.actual_trips == get_lagged_counts(0)).all() and (
        forecasts.forecast_trips >= 0
    ).all()
    assert compute_rmse(forecasts.forecast_trips) <= 0.85 * compute_rmse(
        get_lagged_counts(7)
    )
    assert forecasts.forecast_trips.sum() == pytest.approx(
        get_lagged_counts(0).sum(), rel=0.1
    )


def test_forecast_ignores_future_trips_and_outlier_dates(spark):
    past_trips = [
        make_trip(timestamp_at(days=-day), vendor=vendor)
        for day in range(1, 22)
        for vendor in (1, 2)
    ]
    outlier_trip = make_trip(datetime(2001, 1, 1, 3))
    future_trips = [
        make_trip(timestamp_at(minutes=i), origin=10 + i % 2) for i in range(50)
    ]

    def forecast(rows):
        return forecast_demand(make_silver_df(spark, rows), date(2024, 1, 1)).drop(
            "actual_trips"
        )

    forecast_df = forecast([*past_trips, outlier_trip, *future_trips])
    assert_same_rows(forecast_df, forecast([*past_trips, outlier_trip]))
    nonzero_forecasts = collect_sorted_tuples(
        forecast_df.where("forecast_trips > 1e-6"), "hour_start", "forecast_trips"
    )
    assert nonzero_forecasts == [
        (timestamp_at(days=day), pytest.approx(2)) for day in range(7)
    ]


def test_fare_model_matches_least_squares(spark, sample_dir, trips):
    metered_trips = trips[
        (trips[c.RATE_CODE] == 1) & (trips[c.FARE] > 0) & (trips[c.SPEED] >= 2)
    ]
    expected = []
    for month, rows in metered_trips.groupby(
        metered_trips[c.PICKUP].dt.strftime("%Y-%m")
    ):
        design_matrix = np.c_[np.ones(len(rows)), rows[c.DISTANCE], rows[c.MINUTES]]
        coefficients, rss, *_ = np.linalg.lstsq(design_matrix, rows[c.FARE], rcond=None)
        if len(rows) >= 30:
            expected.append(
                (month, len(rows), *coefficients, np.sqrt(rss[0] / len(rows)))
            )

    actual = collect_sorted_tuples(models.fare_model_by_month(spark, sample_dir))
    assert [row[0] for row in actual] == [row[0] for row in expected]
    assert [row[1:] for row in actual] == [
        pytest.approx(row[1:], rel=1e-8) for row in expected
    ]


def test_fare_model_skips_months_with_collinear_features(spark):
    same_speed = [
        make_trip(timestamp_at(hours=i), 60 * i, miles=0.3 * i, fare=i)
        for i in range(1, 40)
    ]
    same_distance = [
        make_trip(timestamp_at(days=40, hours=i), 60 * i, miles=0.1, fare=i)
        for i in range(1, 40)
    ]

    assert fit_monthly_fare_models(
        make_silver_df(spark, same_speed + same_distance)
    ).isEmpty()


def test_segments_are_compact_converged_and_ordered_by_distance(
    spark, sample_dir, trips, reports
):
    segmented_trips = (
        models.trip_segments(spark, sample_dir).toPandas().merge(trips, on=KEY)
    )
    log_features = np.log(segmented_trips[[c.DISTANCE, c.MINUTES, c.FARE]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(segmented_trips.segment_no).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(2)
    assigned_sq_distances = sq_distances[
        np.arange(len(segmented_trips)), segmented_trips.segment_no - 1
    ]

    assert len(segmented_trips) == (trips[c.FARE] > 0).sum()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5, 6]
        and centroids[c.DISTANCE].is_monotonic_increasing
    )
    assert assigned_sq_distances.sum() <= 0.12 * (scaled_features**2).to_numpy().sum()
    assert np.mean(assigned_sq_distances <= sq_distances.min(1)) >= 0.98
    assert f"Segment 6: trips={(segmented_trips.segment_no == 6).sum()}" in reports.text


@pytest.mark.parametrize("distinct", [0, 1, 4, 6])
def test_distinct_points_get_separate_segments_up_to_segment_count(spark, distinct):
    fares = [10.0, 10.01, 10.02, 500.0, 10.03, 10.04][:distinct]
    rows = [
        make_trip(timestamp_at(hours=i), fare=fare) for i, fare in enumerate(fares * 3)
    ]

    segments_df = segment_trips(make_silver_df(spark, rows))
    segment_numbers = [
        number
        for _, number in collect_sorted_tuples(segments_df, c.PICKUP, "segment_no")
    ]
    assert sorted(set(segment_numbers)) == list(range(1, distinct + 1))
    assert segment_numbers == segment_numbers[:distinct] * 3


def test_injected_anomalies_get_highest_scores_and_correct_reasons(spark):
    normal_trips = [
        make_trip(timestamp_at(minutes=i / 4), 570 + i % 60, miles=2.0 + i % 3 / 10)
        for i in range(120)
    ]
    overrides_by_reason = {
        "distance": dict(miles=14.0),
        "duration": dict(seconds=80_000),
        "fare": dict(fare=1000.0, tip=200.0, total=1200.0),
        "tip": dict(tip=90.0, total=100.0),
        "surcharges": dict(total=300.0),
    }
    anomalous_trips = [
        make_trip(timestamp_at(seconds=i + 1), **overrides)
        for i, overrides in enumerate(overrides_by_reason.values())
    ]

    scores_df = score_anomalies(make_silver_df(spark, normal_trips + anomalous_trips))
    flagged = collect_sorted_tuples(
        scores_df.where("anomaly_score > 6"), c.PICKUP, "main_reason"
    )
    assert flagged == [
        (timestamp_at(seconds=i + 1), reason)
        for i, reason in enumerate(overrides_by_reason)
    ]


def test_sample_anomaly_rate_is_low_and_outliers_are_flagged(spark, sample_dir, trips):
    scored_trips = (
        models.trip_anomaly_scores(spark, sample_dir).toPandas().merge(trips, on=KEY)
    )
    is_outlier = (
        (scored_trips[c.FARE] > 500)
        | (scored_trips[c.FARE] < 0)
        | (scored_trips[c.MINUTES] > 600)
    )

    assert (
        len(scored_trips) == len(trips)
        and np.isfinite(scored_trips.anomaly_score).all()
    )
    assert (scored_trips.anomaly_score > 6).mean() < 0.05
    assert (scored_trips.anomaly_score[is_outlier] > 6).mean() > 0.95
