"""Check the ML models for accuracy on held-out trips and for target leakage."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparing import get_expected_result, parametrize_folders, rows
from tests.made_up import CLEAN_ZONES, NOON, record, write_upstream
from tripmart.learning import queries, tips, zone_kinds
from tripmart.learning.forecast import forecast_demand
from tripmart.models.layers import Layers
from tripmart.operators.convergence import NotConvergedError
from tripmart.session import session_settings

TEST_PERIOD_START = datetime(2023, 10, 1)


def make_hourly_timestamps(count: int, start: datetime = NOON) -> list[datetime]:
    return [start + timedelta(hours=i) for i in range(count)]


@parametrize_folders("sf0.001", "sf0.01")
def test_duration_model_halves_mae_of_median_baseline(spark, folder):
    fact = get_expected_result("fct_trips", folder).set_index("trip_id")
    is_test = fact.pickup_date >= queries.TRAINING_CUT_OFF
    predictions = (
        queries.trip_duration_model(spark, folder).toPandas().set_index("trip_id")
    )
    assert (
        predictions.actual_minutes.to_dict()
        == fact.trip_duration_minutes[is_test].to_dict()
    )
    assert predictions.predicted_minutes.between(1, 299).all()
    baseline_mae = abs(
        predictions.actual_minutes - fact.trip_duration_minutes[~is_test].median()
    ).mean()
    assert (
        abs(predictions.actual_minutes - predictions.predicted_minutes).mean()
        <= 0.5 * baseline_mae
    )


def test_duration_model_fits_invalid_distances_separately(spark, tmp_path):
    records = [
        record(pickup, minutes, trip_distance=miles)
        for pickup in [*make_hourly_timestamps(48), TEST_PERIOD_START]
        for miles, minutes in ((3, 10), (6, 20), (5000, 40))
    ]
    upstream = write_upstream(tmp_path, trip_records=records, zone_lookup=CLEAN_ZONES)
    predictions = dict(
        rows(
            queries.trip_duration_model(spark, upstream),
            "actual_minutes",
            "predicted_minutes",
        )
    )
    assert predictions == pytest.approx({10: 10, 20: 20, 40: 40}, rel=0.05)


@parametrize_folders("sf0.001", "sf0.01")
def test_tip_model_is_calibrated_and_meets_auc_threshold(spark, folder):
    card_trips = (
        get_expected_result("fct_trips", folder)
        .query("payment_type_id == '1'")
        .dropna(subset="tip_amount")
    )
    test_trips = card_trips[
        card_trips.pickup_date >= queries.TRAINING_CUT_OFF
    ].set_index("trip_id")
    predictions = queries.card_tip_model(spark, folder).toPandas().set_index("trip_id")
    assert predictions.tipped.to_dict() == (test_trips.tip_amount > 0).to_dict()
    assert predictions.tip_probability.between(0, 1).all()
    assert abs(predictions.tip_probability.mean() - predictions.tipped.mean()) <= 0.08
    positive_count = predictions.tipped.sum()
    negative_count = (~predictions.tipped).sum()
    roc_auc = (
        predictions.tip_probability.rank()[predictions.tipped].mean()
        - (positive_count + 1) / 2
    ) / negative_count
    assert roc_auc >= 0.65


@pytest.mark.parametrize("model", [queries.trip_duration_model, queries.card_tip_model])
def test_target_does_not_leak_into_predictions(spark, tmp_path, model):
    train_records = [
        record(pickup, 5 + i % 9, tip_amount=i % 3)
        for i, pickup in enumerate(make_hourly_timestamps(60))
    ]
    unseen_values = {
        "vendor_id": None,
        "rate_code": None,
        "pickup_location_id": "new",
        "trip_distance": 90_000,
    }
    test_records = [
        record(TEST_PERIOD_START, 1, tip_amount=0, **unseen_values),
        record(TEST_PERIOD_START, 200, tip_amount=9, total_amount=99, **unseen_values),
    ]
    first, second = (
        row[-1]
        for row in model(
            spark, write_upstream(tmp_path, trip_records=train_records + test_records)
        ).collect()
    )
    assert first == second and 0 < first < 30


@pytest.mark.parametrize("model", [queries.trip_duration_model, queries.card_tip_model])
@pytest.mark.parametrize("examples", [0, 1])
def test_models_handle_empty_or_single_row_training_set(
    spark, tmp_path, model, examples
):
    records = [
        record(pickup)
        for pickup in [*make_hourly_timestamps(examples), TEST_PERIOD_START]
    ]
    (prediction,) = model(
        spark, write_upstream(tmp_path, trip_records=records)
    ).collect()
    assert 0 < prediction[-1] < 30


@pytest.mark.parametrize(
    "model",
    [
        queries.trip_duration_model,
        queries.card_tip_model,
        queries.zone_profile_clusters,
    ],
)
def test_models_run_in_session_with_observed_metrics(spark, awkward, model):
    spark.range(1).observe(Observation(), F.count("id")).collect()
    assert model(spark, awkward).collect()


@parametrize_folders("sf0.01")
@pytest.mark.parametrize(
    "module, model",
    [(tips, queries.card_tip_model), (zone_kinds, queries.zone_profile_clusters)],
)
def test_solver_raises_at_max_iterations(spark, folder, monkeypatch, module, model):
    monkeypatch.setattr(module, "_MAX_ITERATIONS", 2)
    with pytest.raises(NotConvergedError):
        model(spark, folder)


@parametrize_folders("awkward", "sf0.01")
def test_tariff_matches_least_squares_fit(spark, folder):
    fill_values = {"pickup_borough": "none"}
    standard_rate_trips = (
        get_expected_result("fct_trips", folder)
        .query("rate_code_id == '1' and trip_distance <= 100")
        .fillna(fill_values)
    )
    fits = (
        queries.fare_tariff_fit(spark, folder)
        .toPandas()
        .fillna(fill_values)
        .set_index("pickup_borough")
    )
    trips_by_borough = {
        borough: trips
        for borough, trips in standard_rate_trips.groupby("pickup_borough")
        if len(trips) >= 30
    }
    assert set(fits.index) == set(trips_by_borough)
    for borough, trips in trips_by_borough.items():
        design_matrix = np.column_stack(
            [np.ones(len(trips)), trips.trip_distance, trips.trip_duration_minutes]
        )
        coefficients, (squared_error,), *_ = np.linalg.lstsq(
            design_matrix, trips.fare_amount
        )
        expected = [len(trips), *coefficients, np.sqrt(squared_error / len(trips))]
        np.testing.assert_allclose(fits.loc[borough], expected, rtol=1e-9)


@pytest.mark.parametrize(
    "minutes, fit",
    [
        (lambda i: 1 + i % 7, pytest.approx((3, 2.5, 0.5, 0))),
        (lambda i: 10, (None,) * 4),
        (lambda i: 4 + 3 * i, (None,) * 4),
    ],
    ids=["exact tariff", "equal durations", "durations follow distances"],
)
def test_tariff_fit_is_null_without_unique_solution(spark, tmp_path, minutes, fit):
    records = [
        record(
            pickup,
            minutes(i),
            trip_distance=0.1 * i,
            fare_amount=3 + i / 4 + minutes(i) / 2,
        )
        for i, pickup in enumerate(make_hourly_timestamps(30), start=1)
    ]
    (row,) = queries.fare_tariff_fit(
        spark, write_upstream(tmp_path, trip_records=records)
    ).collect()
    assert row[2:] == fit


@parametrize_folders("sf0.001", "sf0.1")
def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    fact = get_expected_result("fct_trips", folder)
    cutoff = date(2023, 12, 4)
    counts = fact.groupby(["pickup_location_id", "pickup_date"]).size().to_dict()
    expected = [
        (
            zone,
            day,
            counts.get((zone, day), 0),
            counts.get((zone, cutoff + timedelta(days_ahead % 7 - 7)), 0),
        )
        for zone in sorted(set(fact.pickup_location_id[fact.pickup_date < cutoff]))
        for days_ahead, day in enumerate(pd.date_range(cutoff, periods=28).date)
    ]
    forecast_rows = rows(queries.zone_demand_forecast(spark, folder))
    assert [row[:4] for row in forecast_rows] == expected
    actual, naive, forecast = np.array([row[2:] for row in forecast_rows]).T
    assert (forecast >= 0).all()
    assert np.mean((forecast - actual) ** 2) <= 0.9 * np.mean((naive - actual) ** 2)


@parametrize_folders("sf0.001")
def test_forecast_ignores_trips_on_or_after_cutoff(spark, folder):
    fact_df = Layers(spark, folder).fact()
    cutoff = date(2023, 8, 14)
    columns = ("pickup_location_id", "forecast_date", "forecast_trips")
    expected_df = forecast_demand(
        fact_df.where(col("pickup_date") < cutoff.isoformat()), cutoff
    )
    assert rows(forecast_demand(fact_df, cutoff), *columns) == rows(
        expected_df, *columns
    )


def test_forecast_uses_full_history_with_decaying_weights(spark, tmp_path):
    mondays = {
        "recent": datetime(2023, 11, 20),
        "older": datetime(2023, 10, 16),
        "ancient": datetime(2022, 10, 3),
    }
    records = [
        record(pickup, pickup_location_id=zone) for zone, pickup in mondays.items()
    ]
    forecast_df = queries.zone_demand_forecast(
        spark, write_upstream(tmp_path, trip_records=records)
    )
    monday_forecast = dict(
        rows(
            forecast_df.where("forecast_date = '2023-12-04'"),
            "pickup_location_id",
            "forecast_trips",
        )
    )
    assert (
        monday_forecast["recent"] == pytest.approx(2 * monday_forecast["older"])
        and 0 < monday_forecast["ancient"] < 0.001
    )


@parametrize_folders("sf0.01")
def test_zone_clusters_are_kmeans_fixed_point_with_low_inertia(spark, folder):
    fact = get_expected_result("fct_trips", folder)
    counts = pd.crosstab(fact.pickup_location_id, fact.pickup_hour)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    actual = (
        queries.zone_profile_clusters(spark, folder)
        .toPandas()
        .set_index("pickup_location_id")
        .sort_index()
    )
    assert actual.trips.to_dict() == counts.sum(axis=1).to_dict()
    assert [
        min(zones) == cluster_id
        for cluster_id, zones in actual.groupby("cluster_id").groups.items()
    ] == [True] * 4
    centroids = profiles.groupby(actual.cluster_id).mean().to_numpy()
    squared_distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        actual.squared_distance, squared_distances.min(axis=1), atol=1e-9
    )
    assert (
        actual.squared_distance.sum()
        <= 0.7 * ((profiles - profiles.mean()) ** 2).sum().sum()
    )


@parametrize_folders("sf0.001")
def test_zone_clusters_do_not_depend_on_partitioning(spark, folder):
    baseline = rows(
        queries.zone_profile_clusters(spark, folder), "pickup_location_id", "cluster_id"
    )
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert (
            rows(
                queries.zone_profile_clusters(spark, folder),
                "pickup_location_id",
                "cluster_id",
            )
            == baseline
        )


@pytest.mark.parametrize(
    "hours, clusters",
    [((1, 1, 5, 5, 5), "aaccc"), ((1, 2, 3, 4, 4), "abcdd"), ((1,), "a")],
)
def test_cluster_count_is_capped_by_distinct_profiles(spark, tmp_path, hours, clusters):
    records = [
        record(datetime(2023, 3, day, hour), pickup_location_id=zone)
        for zone, hour in zip("abcde", hours)
        for day in range(1, 21)
    ]
    clusters_df = queries.zone_profile_clusters(
        spark, write_upstream(tmp_path, trip_records=records)
    )
    assert rows(clusters_df) == [
        (zone, 20, cluster, 0.0) for zone, cluster in zip("abcde", clusters)
    ]


def test_injected_anomalies_are_flagged_with_correct_main_signal(spark, tmp_path):
    rng = random.Random(1)
    records = []
    for pickup in make_hourly_timestamps(400):
        miles = rng.uniform(2, 4)
        fare = 3 + 3 * miles * rng.uniform(0.9, 1.1)
        tip = rng.choice([None, 0, 0.15 * fare, 0.2 * fare, 0.25 * fare])
        minutes = 5 * miles * rng.uniform(0.8, 1.2)
        records.append(
            record(
                pickup, minutes, trip_distance=miles, fare_amount=fare, tip_amount=tip
            )
        )
    defaults = {"minutes": 15, "trip_distance": 3, "fare_amount": 12}
    anomalies = {
        "fare": {"fare_amount": 150},
        "tip": {"tip_amount": 60},
        "speed": {"minutes": 290},
    }
    anomalies["distance"] = {"trip_distance": 0.2, "minutes": 1}
    records += [
        record(datetime(2023, 1, day), **defaults | overrides)
        for day, overrides in enumerate(anomalies.values(), start=1)
    ]
    scores_df = queries.trip_anomaly_scores(
        spark, write_upstream(tmp_path, trip_records=records, zone_lookup=CLEAN_ZONES)
    )
    assert [
        signal
        for _, signal in rows(
            scores_df.where("is_anomaly"), "pickup_date", "main_signal"
        )
    ] == list(anomalies)


@parametrize_folders("sf0.01")
def test_every_trip_is_scored_and_meter_faults_are_flagged(spark, folder):
    fact = get_expected_result("fct_trips", folder)
    scored_trips = fact.merge(
        queries.trip_anomaly_scores(spark, folder).toPandas(),
        on="trip_id",
        validate="one_to_one",
    )
    assert (
        len(scored_trips) == len(fact) and np.isfinite(scored_trips.anomaly_score).all()
    )
    assert scored_trips.is_anomaly[scored_trips.trip_distance > 500].all()
    assert scored_trips.is_anomaly.mean() < 0.03


def test_route_baseline_weight_increases_with_trip_count(spark, tmp_path):
    normal_trips = [record(pickup) for pickup in make_hourly_timestamps(400)]
    trip_counts = range(1, 13)
    long_trips = [
        record(
            datetime(2023, 1, count, hour),
            100,
            trip_distance=20,
            dropoff_location_id=f"far {count}",
        )
        for count in trip_counts
        for hour in range(count)
    ]
    scores_df = queries.trip_anomaly_scores(
        spark, write_upstream(tmp_path, trip_records=normal_trips + long_trips)
    )
    deviations = list(
        dict(
            rows(
                scores_df.where("month(pickup_date) = 1"),
                "pickup_date",
                "distance_deviation",
            )
        ).values()
    )
    assert deviations == pytest.approx(
        [deviations[0] * 2 / (count + 1) for count in trip_counts], abs=0.05
    )
