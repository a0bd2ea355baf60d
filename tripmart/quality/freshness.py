"""Source freshness checks for trip data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from tripmart.functions.columns import first_matching_label
from tripmart.functions.times import HOUR, SECOND, elapsed, wall_clock
from tripmart.quality.checks import PASS

WARN = "warn"
ERROR = "error"

WARN_AFTER = 24 * HOUR
ERROR_AFTER = 48 * HOUR


def freshness_status(age: Column) -> Column:
    """Return the freshness status for an age in microseconds. Upper bounds are inclusive; a null age is an error."""
    return first_matching_label(
        {PASS: age <= WARN_AFTER, WARN: age <= ERROR_AFTER}, otherwise=ERROR
    )


def check_freshness(raw_trips: DataFrame, checked_at: Sequence[datetime]) -> DataFrame:
    """Return the age and freshness status of the latest pickup at each `checked_at` timestamp.

    The system clock is never read, so results are deterministic.
    """
    return (
        raw_trips.agg(F.max("pickup_datetime").alias("latest_pickup"))
        .select(
            explode(array(*map(wall_clock, checked_at))).alias("checked_at"),
            "latest_pickup",
        )
        .withColumn("age_seconds", elapsed("latest_pickup", "checked_at", SECOND))
        .withColumn("status", freshness_status(col("age_seconds") * SECOND))
    )
