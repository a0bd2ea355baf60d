"""Fact table audits for issues that static rules miss: unknown zones, fare outliers, volume anomalies and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    date_add,
    explode,
    get,
    isnotnull,
    lit,
    sequence,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from tripmart.functions.columns import first_matching_label
from tripmart.functions.exact import exact_sum, to_hundredths
from tripmart.functions.times import month_start
from tripmart.models.star import trip_ends
from tripmart.operators.joins import join_null_safe, find_orphans
from tripmart.operators.quantiles import percentile, value_counts
from tripmart.operators.ranking import running
from tripmart.sources.schemas import ROUTE
from tripmart.sources.scratch import materialize

FARE_GROUP_KEYS = (*ROUTE, "rate_code_id")
DRIFT_METRICS = ("trip_distance", "trip_duration_minutes", "total_amount")
BASELINE_WEEKS = 7


def find_unlisted_zones(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Return location IDs missing from the zone dimension, with trip count, revenue and date range per zone role."""
    location_stats = (
        trip_ends(fact)
        .groupBy("zone_role", "location_id")
        .agg(
            count("*").alias("trips"),
            exact_sum("total_amount").alias("revenue"),
            F.min("pickup_date").alias("first_date"),
            F.max("pickup_date").alias("last_date"),
        )
    )
    return find_orphans(location_stats, "location_id", zones, "zone_id")


def find_fare_outliers(
    fact: DataFrame, min_trips: int = 5, iqr_multiplier: int = 3
) -> DataFrame:
    """Return trips whose fare exceeds Q3 + `iqr_multiplier` * IQR for their route and rate code."""
    fares = fact.select("trip_id", *FARE_GROUP_KEYS, "fare_amount")
    q1 = to_hundredths("q1_fare")
    q3 = to_hundredths("q3_fare")
    upper_bound = q3 + iqr_multiplier * (q3 - q1)
    groups_with_outliers = (
        value_counts(fares, FARE_GROUP_KEYS, "fare_amount")
        .groupBy(*FARE_GROUP_KEYS)
        .agg(
            percentile("fare_amount", 25).alias("q1_fare"),
            percentile("fare_amount", 75).alias("q3_fare"),
            F.sum("frequency").alias("group_trips"),
            F.max("fare_amount").alias("highest_fare"),
        )
        .filter(
            (col("group_trips") >= min_trips)
            & (to_hundredths("highest_fare") > upper_bound)
        )
        .drop("highest_fare")
    )
    fares_with_quartiles = join_null_safe(
        fares, materialize(groups_with_outliers, "quartiles"), FARE_GROUP_KEYS
    )
    return fares_with_quartiles.filter(to_hundredths("fare_amount") > upper_bound)


def detect_volume_anomalies(fact: DataFrame) -> DataFrame:
    """Compare each day's trip count with the median for the same weekday over the previous seven weeks.

    Each daily count is exploded to the seven later dates that use it as a baseline. This avoids
    generating a full date spine, which outlier dates could stretch across years.
    """
    daily_counts = materialize(fact.groupBy("pickup_date").count(), "daily-trips")
    week_offset = col("weeks")
    trips = col("trips")
    median = col("usual_trips")
    # Days with zero trips are absent from the array, so sort descending to keep the median at a fixed index.
    baseline_counts = sort_array(
        collect_list(when(week_offset > 0, col("count"))), asc=False
    )
    status = first_matching_label(
        {
            "no_baseline": median == 0,
            "missing": trips == 0,
            "low": 2 * trips < median,
            "high": 2 * trips > 3 * median,
        },
        otherwise="normal",
    )
    return (
        daily_counts.withColumn("weeks", explode(sequence(lit(0), lit(BASELINE_WEEKS))))
        .withColumn("pickup_date", date_add("pickup_date", week_offset * 7))
        .filter(col("pickup_date") <= daily_counts.agg(F.max("pickup_date")).scalar())
        .groupBy("pickup_date")
        .agg(
            F.sum(when(week_offset == 0, col("count")).otherwise(0)).alias("trips"),
            zeroifnull(get(baseline_counts, BASELINE_WEEKS // 2)).alias("usual_trips"),
        )
        .filter((trips > 0) | (median > 0))
        .withColumn("status", status)
    )


def compute_metric_drift(fact: DataFrame) -> DataFrame:
    """Compute month-over-month distribution drift for each metric.

    `largest_gap` is the exact Kolmogorov-Smirnov distance. Trips are pre-aggregated by value, so the
    windows that compute the empirical CDFs scan distinct values rather than individual trips.
    """
    month = month_start("pickup_year", "pickup_month").alias("month")
    counts = (
        fact.select(month, *[to_hundredths(name).alias(name) for name in DRIFT_METRICS])
        .unpivot("month", list(DRIFT_METRICS), "metric", "value")
        .groupBy("metric", "month", "value")
        .count()
    )
    group_keys = ["metric", "month_start"]
    aligned_counts = counts.withColumn("age", explode(lit([0, 1]))).withColumns(
        {
            "month_start": add_months("month", "age"),
            "now": col("count") * (1 - col("age")),
            "before": col("count") * col("age"),
        }
    )
    cumulative_window = running(group_keys, "value").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current_cdf, previous_cdf = (
        try_divide(F.sum(name).over(cumulative_window), F.sum(name).over(full_window))
        for name in ("now", "before")
    )
    current_mean, previous_mean = (
        try_divide(F.sum(col("value") * col(name)), F.sum(name))
        for name in ("now", "before")
    )
    return (
        aligned_counts.withColumn("gap", F.abs(current_cdf - previous_cdf))
        .groupBy(*group_keys)
        .agg(
            F.sum("now").alias("trips"),
            F.sum("before").alias("trips_before"),
            F.max("gap").alias("largest_gap"),
            try_divide(current_mean, previous_mean).alias("mean_ratio"),
        )
        .filter(isnotnull("largest_gap"))
    )
