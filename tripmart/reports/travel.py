"""Travel time reports for routes and airport trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from tripmart.operators.joins import look_up
from tripmart.operators.quantiles import (
    median,
    percentile,
    value_counts,
    with_positions,
)
from tripmart.reports.measures import PICKUP_MONTH, sum_revenue_cents
from tripmart.sources.schemas import ROUTE

DURATION_COLUMN = "trip_duration_minutes"
FARE_COLUMN = "fare_amount"
MONDAY, FRIDAY = 2, 6
RUSH_HOURS = (7, 8, 9, 16, 17, 18)


def is_workday() -> Column:
    """Return a predicate that is true for pickups from Monday to Friday."""
    return col("pickup_day_of_week").between(MONDAY, FRIDAY)


def compute_route_percentiles(fact: DataFrame) -> DataFrame:
    """Compute exact duration and fare percentiles per route, and the ratio of rush-hour to off-peak mean duration."""
    is_rush_hour = is_workday() & col("pickup_hour").isin(*RUSH_HOURS)
    unpivoted = fact.withColumn("is_rush", is_rush_hour).unpivot(
        [*ROUTE, "is_rush"], [DURATION_COLUMN, FARE_COLUMN], "measure", "value"
    )
    percents = (50, 90, 99)

    def weighted_mean(weight: Column) -> Column:
        return try_divide(F.sum(weight * col("value")), F.sum(weight))

    def get_stat(measure: str, statistic: str) -> Column:
        return F.max(when(col("measure") == measure, col(statistic)))

    return (
        value_counts(
            unpivoted, [*ROUTE, "measure"], "value", count_if("is_rush").alias("rush")
        )
        .groupBy(*ROUTE, "measure")
        .agg(
            F.sum("frequency").alias("trips"),
            *[
                percentile("value", percent).alias(f"p{percent}")
                for percent in percents
            ],
            (
                weighted_mean(col("rush"))
                / weighted_mean(col("frequency") - col("rush"))
            ).alias("rush_ratio"),
        )
        .groupBy(*ROUTE)
        .agg(
            get_stat(DURATION_COLUMN, "trips").alias("trips"),
            *[
                get_stat(DURATION_COLUMN, f"p{percent}")
                .cast("bigint")
                .alias(f"p{percent}_minutes")
                for percent in percents
            ],
            get_stat(FARE_COLUMN, "p50").alias("p50_fare"),
            get_stat(DURATION_COLUMN, "rush_ratio").alias("rush_slowdown"),
        )
    )


def compute_airport_traffic(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize monthly trips from and to each airport. A trip between airports counts in both directions.

    Non-airport zones are mapped to null before aggregation, so one small summary provides both
    directions and the monthly totals.
    """
    directions = ["from", "to"]
    airports = zones.filter("is_airport").select(
        "zone_id", col("zone_id").alias("airport")
    )
    for column, direction in zip(ROUTE, directions):
        fact = look_up(fact, column, airports, "zone_id", {"airport": direction})
    summary = (
        fact.groupBy(*PICKUP_MONTH, *directions, DURATION_COLUMN)
        .agg(count("*").alias("frequency"), sum_revenue_cents())
        .withColumn(
            "month_trips", F.sum("frequency").over(Window.partitionBy(*PICKUP_MONTH))
        )
    )
    unpivoted = summary.unpivot(
        summary.drop(*directions).columns, directions, "direction", "zone_id"
    )
    group_keys = ["zone_id", "direction", *PICKUP_MONTH]
    return (
        with_positions(
            unpivoted.join(zones.select("zone_id", "zone_name"), "zone_id"),
            group_keys,
            DURATION_COLUMN,
        )
        .groupBy(*group_keys, "zone_name")
        .agg(
            F.sum("frequency").alias("trips"),
            (F.sum("cents") / 100).alias("revenue"),
            median(DURATION_COLUMN).alias("median_minutes"),
            (F.sum("frequency") / F.max("month_trips")).alias("month_share"),
        )
    )
