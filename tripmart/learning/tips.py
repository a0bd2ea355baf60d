"""Tip probability prediction for trips paid by card."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripmart.learning.features import (
    log_bucket,
    categorical_feature,
    build_feature_hasher,
)
from tripmart.models.codes import CARD
from tripmart.operators.convergence import require_convergence
from tripmart.sources.scratch import materialize, create_scratch_dir

_NUM_HASH_FEATURES = 2**14
_MAX_ITERATIONS = 10_000

# L2 regularisation strength as a pseudo-count of trips. Shrinks low-volume zones towards their borough's estimate.
_PRIOR_PRECISION = 10


def get_card_trips(fact: DataFrame) -> DataFrame:
    """Return card trips with a non-null tip amount, adding the boolean label `tipped`."""
    tip = col("tip_amount")
    return fact.filter((col("payment_type_id") == CARD) & tip.isNotNull()).withColumn(
        "tipped", tip > 0
    )


@dataclass(frozen=True)
class TipModel:
    """Logistic regression on vendor, location, hour, tariff and distance. Omits tip and total to avoid leakage."""

    regression: LogisticRegressionModel | None

    @classmethod
    def fit(cls, trips: DataFrame) -> TipModel:
        """Fit on `get_card_trips` output. It is scanned once; the solver iterates over weighted distinct rows."""
        features = _build_features()
        training_data = (
            trips.withColumns(features)
            .groupBy(*features, col("tipped").cast("double").alias("label"))
            .count()
        )
        training_data = materialize(training_data, "tip-cells")
        (num_examples,) = training_data.agg(F.sum("count")).first()
        if not num_examples:
            return cls(None)
        regression = LogisticRegression(
            weightCol="count", standardization=False, maxIter=_MAX_ITERATIONS, tol=1e-4
        )
        regression.setRegParam(_PRIOR_PRECISION / num_examples)
        model = regression.fit(
            build_feature_hasher(features, _NUM_HASH_FEATURES).transform(training_data)
        )
        require_convergence(
            "The tip model", model.summary.totalIterations, _MAX_ITERATIONS
        )
        # Save and reload the model to drop its training summary. The summary references the session,
        # which can't be serialised to executors once it has observed any metric.
        path = f"{create_scratch_dir(trips.sparkSession, 'tips')}/model"
        model.save(path)
        return cls(LogisticRegressionModel.load(path))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `tip_probability`, defaulting to 0.5 if there was no training data."""
        if self.regression is None:
            return trips.withColumn("tip_probability", lit(0.5))
        features = _build_features()
        scored = self.regression.transform(
            build_feature_hasher(features, _NUM_HASH_FEATURES).transform(
                trips.withColumns(features)
            )
        )
        return scored.select(
            *trips.columns,
            vector_to_array(col("probability"))[1].alias("tip_probability"),
        )


def _build_features() -> dict[str, Column]:
    return {
        "vendor": categorical_feature("vendor_id"),
        "zone": categorical_feature("pickup_location_id"),
        "origin": categorical_feature("pickup_borough"),
        "hour": categorical_feature("pickup_hour"),
        "tariff": categorical_feature("rate_code_name"),
        "length": categorical_feature(log_bucket("trip_distance")),
    }
