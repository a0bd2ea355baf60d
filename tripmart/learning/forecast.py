"""Daily pickup forecasts per zone.

Each forecast is the zone's exponentially weighted mean for that weekday, scaled by the citywide trend
in the latest week. Zone counts are small and noisy, so their level needs many weeks of history;
citywide counts are large enough to estimate the trend from one week. Days without trips and outlier
days, such as storms or festivals, are excluded from both estimates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    dayofweek,
    explode,
    greatest,
    lit,
    median,
    percentile,
    sequence,
)

from tripmart.functions.times import date_literal
from tripmart.models.star import in_date_range
from tripmart.sources.scratch import materialize

ZONE_COLUMN = "pickup_location_id"

# A day is normal if the ratio of citywide trips to that weekday's centred rolling median is within these bounds.
_NORMAL_DAY_RATIO_BOUNDS = (0.6, 1.5)
_BASELINE_WINDOW_WEEKS = 5

# Weights are scaled to integers between 1 and this value, so their sums don't depend on row order.
_WEIGHT_SCALE = 10**12


def forecast_demand(
    fact: DataFrame, cut_off: date, horizon_days: int = 28, half_life_days: float = 35
) -> DataFrame:
    """Forecast `horizon_days` days from `cut_off`, with actuals and a naive baseline from the week before it."""
    daily_counts = (
        fact.groupBy(ZONE_COLUMN, "pickup_date")
        .count()
        .withColumn("weekday", dayofweek("pickup_date"))
    )
    daily_counts = materialize(daily_counts, "daily-pickups")
    forecast_start = date_literal(cut_off)
    is_last_week = in_date_range(cut_off - timedelta(weeks=1), cut_off)
    history = daily_counts.filter(col("pickup_date") < forecast_start)
    decay = F.pow(0.5, datediff(forecast_start, "pickup_date") / half_life_days)
    weight = greatest(decay * _WEIGHT_SCALE, lit(1)).cast("decimal(13,0)")
    horizon = (
        history.select(ZONE_COLUMN)
        .distinct()
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon_days - 1))))
        .withColumn("forecast_date", date_add(forecast_start, "ahead"))
        .withColumn("weekday", dayofweek("forecast_date"))
    )
    actuals = daily_counts.selectExpr(
        ZONE_COLUMN, "pickup_date AS forecast_date", "count AS actual_trips"
    )
    seasonal_naive = daily_counts.filter(is_last_week).selectExpr(
        ZONE_COLUMN, "weekday", "count AS naive_trips"
    )
    return (
        horizon.join(actuals, [ZONE_COLUMN, "forecast_date"], "left")
        .join(seasonal_naive, [ZONE_COLUMN, "weekday"], "left")
        .join(
            _compute_weekday_levels(history, weight, is_last_week),
            [ZONE_COLUMN, "weekday"],
            "left",
        )
        .fillna(0)
        .select(
            ZONE_COLUMN,
            "forecast_date",
            "actual_trips",
            "naive_trips",
            "forecast_trips",
        )
    )


def _compute_weekday_levels(
    history: DataFrame, weight: Column, is_last_week: Column
) -> DataFrame:
    weekday_window = Window.partitionBy("weekday")
    rolling_window = weekday_window.orderBy("pickup_date").rowsBetween(
        -_BASELINE_WINDOW_WEEKS, _BASELINE_WINDOW_WEEKS
    )
    city_trips = col("city")
    normal_days = (
        history.groupBy("pickup_date", "weekday")
        .agg(F.sum("count").alias("city"))
        .withColumn(
            "is_ordinary",
            (city_trips / percentile(city_trips, 0.5).over(rolling_window)).between(
                *_NORMAL_DAY_RATIO_BOUNDS
            ),
        )
        .filter("is_ordinary")
        .withColumn("weights", F.sum(weight).over(weekday_window).cast("double"))
        .withColumn(
            "trend",
            city_trips
            * col("weights")
            / F.sum(weight * city_trips).over(weekday_window),
        )
    )
    trend = (
        normal_days.filter(is_last_week)
        .agg(coalesce(median("trend"), lit(1.0)))
        .scalar()
    )
    return (
        history.join(normal_days, ["pickup_date", "weekday"])
        .groupBy(ZONE_COLUMN, "weekday")
        .agg((F.sum(weight * col("count")) / F.max("weights")).alias("level"))
        .select(ZONE_COLUMN, "weekday", (col("level") * trend).alias("forecast_trips"))
    )
