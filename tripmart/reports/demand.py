"""Trip demand reports by calendar day and by hour of the week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
    try_element_at,
    when,
    year,
    zeroifnull,
)

from tripmart.functions.exact import int_div
from tripmart.operators.quantiles import median, value_counts
from tripmart.operators.ranking import running
from tripmart.reports.measures import sum_revenue_cents, trips
from tripmart.sources.scratch import materialize

DAYS_PER_WEEK = 7
HOURS_PER_WEEK = 24 * DAYS_PER_WEEK

# A lag of 52 weeks rather than a calendar year compares the same day of the week.
YEAR_OVER_YEAR_LAG_DAYS = 52 * DAYS_PER_WEEK


def compute_daily_trends(fact: DataFrame) -> DataFrame:
    """Build a gap-filled daily series with a seven-day moving average, year-to-date revenue and prior-year trips.

    Each day's totals are exploded to the later dates that depend on them, which avoids an unpartitioned window.
    """
    daily_totals = materialize(
        fact.groupBy("pickup_date").agg(trips(), sum_revenue_cents()), "daily-totals"
    )
    lag_days = col("age")

    def sum_where(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)))

    lagged_totals = (
        daily_totals.withColumn(
            "age", explode(lit([*range(DAYS_PER_WEEK), YEAR_OVER_YEAR_LAG_DAYS]))
        )
        .groupBy(date_add("pickup_date", lag_days).alias("pickup_date"))
        .agg(
            sum_where("trips", lag_days == 0).alias("trips"),
            sum_where("cents", lag_days == 0).alias("cents"),
            sum_where("trips", lag_days < DAYS_PER_WEEK).alias("week"),
            sum_where("trips", lag_days == YEAR_OVER_YEAR_LAG_DAYS).alias(
                "year_before"
            ),
        )
    )
    day_index = col("position")
    return (
        _build_date_spine(daily_totals)
        .join(lagged_totals, "pickup_date", "left")
        .fillna(0)
        .select(
            "pickup_date",
            "trips",
            (col("cents") / 100).alias("revenue"),
            when(day_index >= DAYS_PER_WEEK - 1, col("week") / DAYS_PER_WEEK).alias(
                "trips_7d_avg"
            ),
            (
                F.sum("cents").over(running([year("pickup_date")], "pickup_date")) / 100
            ).alias("revenue_ytd"),
            when(day_index >= YEAR_OVER_YEAR_LAG_DAYS, col("year_before")).alias(
                "trips_year_before"
            ),
        )
    )


def _build_date_spine(daily_totals: DataFrame) -> DataFrame:
    """Return every date from the first to the last pickup date, with its zero-based `position`."""
    bounds = daily_totals.agg(
        F.min("pickup_date").alias("first"), F.max("pickup_date").alias("last")
    )
    offsets = bounds.select(
        "first", explode(sequence(lit(0), datediff("last", "first"))).alias("position")
    )
    return offsets.select(
        date_add("first", "position").alias("pickup_date"), "position"
    )


def compute_hourly_profile(fact: DataFrame) -> DataFrame:
    """Compute trip count and median speed per borough for all 168 hours of the week, flagging the peak hour."""
    hour_of_week = (col("pickup_day_of_week") - 1) * 24 + col("pickup_hour")
    group_keys = ["pickup_borough", "hour"]
    hourly_stats = (
        value_counts(fact.withColumn("hour", hour_of_week), group_keys, "avg_speed_mph")
        .groupBy(*group_keys)
        .agg(F.sum("frequency").alias("trips"), median("avg_speed_mph").alias("speed"))
    )
    borough_profiles = hourly_stats.groupBy("pickup_borough").agg(
        map_from_entries(collect_list(struct("hour", struct("trips", "speed")))).alias(
            "hours"
        ),
        F.sum("trips").alias("borough_trips"),
        max_by("hour", struct("trips", -col("hour"))).alias("peak"),
    )
    hour = col("hour")
    hour_entry = try_element_at("hours", hour)
    return borough_profiles.withColumn(
        "hour", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    ).select(
        "pickup_borough",
        (int_div(hour, 24) + 1).cast("int").alias("pickup_day_of_week"),
        (hour % 24).alias("pickup_hour"),
        zeroifnull(hour_entry["trips"]).alias("trips"),
        (zeroifnull(hour_entry["trips"]) / col("borough_trips")).alias("borough_share"),
        hour_entry["speed"].alias("median_speed_mph"),
        (hour == col("peak")).alias("is_peak"),
    )
