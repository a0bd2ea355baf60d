"""Entry points that run each model on a data folder containing a built warehouse or upstream tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmart.functions.times import date_literal
from tripmart.learning.anomalies import SCORED_COLUMNS, compute_anomaly_scores
from tripmart.learning.durations import DurationModel
from tripmart.learning.forecast import forecast_demand
from tripmart.learning.tariff import fit_tariff
from tripmart.learning.tips import TipModel, get_card_trips
from tripmart.learning.zone_kinds import cluster_zones
from tripmart.models.layers import Layers

TRAINING_CUT_OFF = date(2023, 10, 1)


def _train_test_split(trips: DataFrame, cut_off: date) -> tuple[DataFrame, DataFrame]:
    is_train = col("pickup_date") < date_literal(cut_off)
    return trips.filter(is_train), trips.filter(~is_train)


def trip_duration_model(
    spark: SparkSession, folder: str, cut_off: date = TRAINING_CUT_OFF
) -> DataFrame:
    """Train on trips before `cut_off` and predict durations for the remaining trips."""
    train_df, test_df = _train_test_split(Layers(spark, folder).fact(), cut_off)
    scored = DurationModel.fit(train_df).predict(test_df)
    return scored.selectExpr(
        "trip_id", "trip_duration_minutes AS actual_minutes", "predicted_minutes"
    )


def card_tip_model(
    spark: SparkSession, folder: str, cut_off: date = TRAINING_CUT_OFF
) -> DataFrame:
    """Train on card trips before `cut_off` and predict tip probabilities for the remaining card trips."""
    train_df, test_df = _train_test_split(
        get_card_trips(Layers(spark, folder).fact()), cut_off
    )
    return (
        TipModel.fit(train_df)
        .predict(test_df)
        .select("trip_id", "tipped", "tip_probability")
    )


def fare_tariff_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the standard tariff's base fare, per-mile rate and per-minute rate for each borough."""
    return fit_tariff(Layers(spark, folder).fact())


def zone_demand_forecast(
    spark: SparkSession, folder: str, cut_off: date = date(2023, 12, 4)
) -> DataFrame:
    """Forecast daily pickups per zone for four weeks from `cut_off`, with actuals and a naive baseline."""
    return forecast_demand(Layers(spark, folder).fact(), cut_off)


def zone_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group zones into four clusters by hourly pickup profile."""
    return cluster_zones(Layers(spark, folder).fact())


def trip_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute anomaly scores by comparing each trip's distance, speed, fare and tip with similar trips."""
    return compute_anomaly_scores(Layers(spark, folder).fact_columns(*SCORED_COLUMNS))
