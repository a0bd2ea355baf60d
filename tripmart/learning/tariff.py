"""Estimation of the standard tariff from observed fares."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, when

from tripmart.functions.exact import to_hundredths
from tripmart.learning.features import MAX_PLAUSIBLE_MILES
from tripmart.models.codes import STANDARD_RATE

# A determinant below this fraction of its upper bound is rounding error and is treated as zero.
_SINGULARITY_TOLERANCE = 1e-14


def fit_tariff(fact: DataFrame, min_trips: int = 30) -> DataFrame:
    """Regress fare on distance and duration per borough by least squares. Estimates are null if not unique.

    A single aggregation computes the sums and cross-products of distance `d`, minutes `m` and fare `f` as exact
    integers. The normal equations are then solved in closed form, for all boroughs at once.
    """
    variables = {
        "d": to_hundredths("trip_distance"),
        "m": col("trip_duration_minutes"),
        "f": to_hundredths("fare_amount"),
    }
    decimal_cols = {
        name: value.cast("decimal(13,0)") for name, value in variables.items()
    }
    pairs = list(combinations_with_replacement(variables, 2))
    sums = (
        fact.filter(
            (col("rate_code_id") == STANDARD_RATE)
            & (col("trip_distance") <= MAX_PLAUSIBLE_MILES)
        )
        .groupBy("pickup_borough")
        .agg(
            count("*").alias("trips"),
            *[F.sum(value).alias(name) for name, value in decimal_cols.items()],
            *[F.sum(decimal_cols[x] * decimal_cols[y]).alias(x + y) for x, y in pairs],
        )
        .filter(col("trips") >= min_trips)
    )
    trip_count, d, m, f, dd, dm, df, mm, mf, ff = map(
        col, ("trips", "d", "m", "f", "dd", "dm", "df", "mm", "mf", "ff")
    )
    determinant = when(
        dd * mm - dm * dm > _SINGULARITY_TOLERANCE * dd * mm, dd * mm - dm * dm
    )
    per_mile = col("per_mile")
    cents_per_minute = col("cents_per_minute")
    mse = ff - per_mile * df - cents_per_minute * mf
    return (
        sums.withColumns({x + y: _covariance(x, y) for x, y in pairs})
        .withColumn("per_mile", (df * mm - mf * dm) / determinant)
        .withColumn("cents_per_minute", (mf * dd - df * dm) / determinant)
        .select(
            "pickup_borough",
            trip_count,
            ((f - per_mile * d - cents_per_minute * m) / trip_count / 100).alias(
                "base_fare"
            ),
            per_mile,
            (cents_per_minute / 100).alias("per_minute"),
            (
                sqrt(when(mse < _SINGULARITY_TOLERANCE * ff, 0).otherwise(mse)) / 100
            ).alias("rmse"),
        )
    )


def _covariance(x: str, y: str) -> Column:
    """Compute the population covariance, subtracting before the cast to double to avoid catastrophic cancellation."""
    trip_count = col("trips")
    return (
        (trip_count * col(x + y) - col(x) * col(y)).cast("double")
        / trip_count
        / trip_count
    )
