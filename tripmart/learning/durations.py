"""Trip duration prediction from distance and the features known at pickup."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
)

from tripmart.learning.features import (
    MAX_PLAUSIBLE_MILES,
    log_bucket,
    categorical_feature,
    build_one_hot_encoder,
)
from tripmart.models.staging import CURRENT_RULES
from tripmart.reports.travel import is_workday
from tripmart.sources.scratch import materialize

# Fallbacks: the value imputed for invalid distances, and the prediction when there is no training data.
TYPICAL_MILES = 3.0
TYPICAL_MINUTES = 12.0


@dataclass(frozen=True)
class DurationModel:
    """Ridge regression on log duration, so that traffic effects are multiplicative."""

    regression: PipelineModel | None

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit on fact rows, first aggregating rows with identical features into one weighted row."""
        features = _build_features()
        training_data = trips.withColumns(features).groupBy(*features)
        training_data = training_data.agg(
            count("*").alias("weight"), avg(log("trip_duration_minutes")).alias("label")
        )
        training_data = materialize(training_data, "duration-cells")
        if training_data.isEmpty():
            return cls(None)
        regression = LinearRegression(
            weightCol="weight", regParam=1e-3, solver="normal"
        )
        return cls(
            Pipeline(
                stages=[build_one_hot_encoder(features, numeric=["length"]), regression]
            ).fit(training_data)
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_minutes`, clamped to the valid duration range."""
        if self.regression is None:
            return trips.withColumn("predicted_minutes", lit(TYPICAL_MINUTES))
        scored = self.regression.transform(trips.withColumns(_build_features()))
        minutes = least(
            greatest(exp("prediction"), lit(1)), lit(CURRENT_RULES.max_minutes)
        )
        return scored.select(*trips.columns, minutes.alias("predicted_minutes"))


def _build_features() -> dict[str, Column]:
    """Build the feature columns. Invalid distances get their own bucket so they don't bias the valid ones."""
    distance = col("trip_distance")
    valid_miles = when((distance > 0) & (distance <= MAX_PLAUSIBLE_MILES), distance)
    return {
        "length": log_bucket(
            coalesce(valid_miles, lit(TYPICAL_MILES)), per_doubling=16
        ),
        "length_class": categorical_feature(log_bucket(valid_miles)),
        "traffic": categorical_feature(is_workday(), "pickup_hour"),
        "boroughs": categorical_feature("pickup_borough", "dropoff_borough"),
        "tariff": categorical_feature("rate_code_name"),
    }
