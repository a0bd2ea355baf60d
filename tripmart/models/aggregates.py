"""Aggregate marts that dashboards query instead of the fact table.

Trips are first aggregated into integer totals, and the published measures are derived from those and
rounded once. Totals can be re-aggregated without precision loss, so results never depend on row order.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, min_by, struct
from pyspark.sql.types import DecimalType

from tripmart.functions.exact import (
    WIDE_INTEGER_TYPE,
    to_hundredths,
    int_div,
    rounded_ratio,
)
from tripmart.models.codes import CARD, CASH, PAYMENT_TYPES
from tripmart.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    TEXT,
    ZONE_COLUMNS,
    Columns,
)
from tripmart.sources.tables import TableSpec

DAILY_METRICS = TableSpec(
    "marts/agg_daily_trip_metrics",
    {
        "pickup_date": DATE,
        "pickup_year": INT,
        "pickup_month": INT,
        "total_trips": BIGINT,
        "total_passengers": BIGINT,
        "total_miles": DOUBLE,
        "avg_trip_distance_miles": DOUBLE,
        "avg_trip_duration_minutes": DOUBLE,
        "avg_speed_mph": DOUBLE,
        "total_revenue": DOUBLE,
        "avg_fare_per_trip": DOUBLE,
        "total_tips": DOUBLE,
        "avg_tip_pct": DOUBLE,
        "credit_card_trips": BIGINT,
        "cash_trips": BIGINT,
    },
    key=("pickup_date",),
    partition_by=("pickup_year",),
    cluster_by=("pickup_date",),
)

ZONE_PERFORMANCE = TableSpec(
    "marts/agg_zone_performance",
    {
        **ZONE_COLUMNS,
        "total_trips": BIGINT,
        "total_revenue": DOUBLE,
        "avg_revenue_per_trip": DOUBLE,
        "revenue_per_mile": DOUBLE,
        "avg_trip_distance_miles": DOUBLE,
        "avg_trip_duration_minutes": DOUBLE,
        "avg_speed_mph": DOUBLE,
        "avg_tip_pct": DOUBLE,
        "top_dropoff_borough": TEXT,
    },
    key=("zone_id",),
)

# Additive totals for the measures shared by both marts. Distances and tip rates are in hundredths.
TOTALS: Columns = {
    "trips": BIGINT,
    "cents": BIGINT,
    "distance": BIGINT,
    "minutes": BIGINT,
    "speed_whole": BIGINT,
    "speed_fraction": DecimalType(28, 0),
    "tip_rates": BIGINT,
    "rated_trips": BIGINT,
}

DAILY_TOTALS: Columns = TOTALS | dict.fromkeys(
    ("total_passengers", "tip_cents", "credit_card_trips", "cash_trips"), BIGINT
)

PICKUP_DAY: Columns = {"pickup_date": DATE, "pickup_year": INT, "pickup_month": INT}

# A speed like 10/3 has no finite decimal representation, so its fraction is rounded up to 12 places.
# This ensures that a mean exactly on a rounding midpoint still rounds half up.
_SPEED_SCALE = 10**12


def daily_metrics(fact: DataFrame) -> DataFrame:
    """Compute volume, distance, speed, revenue, tips and payment mix for each pickup date with trips.

    `avg_fare_per_trip` reflects the full amount a passenger paid, so it is the mean of `total_amount`.
    """
    return _compute_daily_measures(aggregate_daily_totals(fact))


def aggregate_daily_totals(fact: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate trips into `DAILY_TOTALS`, grouped by pickup date and any `extra_keys`."""
    payment_type = col("payment_type_name")
    return fact.groupBy(*PICKUP_DAY, *extra_keys).agg(
        *_trip_total_exprs(),
        F.sum("passenger_count").alias("total_passengers"),
        F.sum(to_hundredths("tip_amount")).alias("tip_cents"),
        count_if(payment_type == PAYMENT_TYPES[CARD]).alias("credit_card_trips"),
        count_if(payment_type == PAYMENT_TYPES[CASH]).alias("cash_trips"),
    )


def daily_metrics_from_totals(totals: DataFrame) -> DataFrame:
    """Build the daily mart from `aggregate_daily_totals` output, which must be complete for each date."""
    return _compute_daily_measures(
        totals.groupBy(*PICKUP_DAY).agg(
            *[F.sum(name).alias(name) for name in DAILY_TOTALS]
        )
    )


def _compute_daily_measures(totals: DataFrame) -> DataFrame:
    metrics = totals.withColumns(
        {**_measure_exprs(), "total_tips": col("tip_cents") / 100}
    )
    return metrics.withColumnRenamed(
        "avg_revenue_per_trip", "avg_fare_per_trip"
    ).selectExpr(*DAILY_METRICS.columns)


def zone_performance(fact: DataFrame) -> DataFrame:
    """Compute revenue, efficiency, tips and the most frequent dropoff borough for each pickup zone."""
    return zone_performance_from_totals(aggregate_zone_totals(fact))


def aggregate_zone_totals(fact: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate trips into `TOTALS`, grouped by pickup zone, dropoff borough and any `extra_keys`."""
    renames = dict(
        zip(("pickup_location_id", "pickup_zone_name", "pickup_borough"), ZONE_COLUMNS)
    )
    return (
        fact.withColumnsRenamed(renames)
        .groupBy(*extra_keys, *ZONE_COLUMNS, "dropoff_borough")
        .agg(*_trip_total_exprs())
    )


def zone_performance_from_totals(totals: DataFrame) -> DataFrame:
    """Build the zone mart from `aggregate_zone_totals` output.

    When selecting the top dropoff borough, null counts as a regular value and ties resolve to the lowest value.
    """
    sum_exprs = [F.sum(name).alias(name) for name in TOTALS]
    top_borough = min_by("dropoff_borough", struct(-col("trips"), "dropoff_borough"))
    return (
        totals.groupBy(*ZONE_COLUMNS, "dropoff_borough")
        .agg(*sum_exprs)
        .groupBy(*ZONE_COLUMNS)
        .agg(*sum_exprs, top_borough.alias("top_dropoff_borough"))
        .withColumns(_measure_exprs())
        .selectExpr(*ZONE_PERFORMANCE.columns)
    )


@cache
def _trip_total_exprs() -> tuple[Column, ...]:
    distance = to_hundredths("trip_distance")
    minutes = col("trip_duration_minutes")
    dividend, divisor = distance * 60, minutes * 100
    terms = {
        "trips": lit(1),
        "cents": to_hundredths("total_amount"),
        "distance": distance,
        "minutes": minutes,
        "speed_whole": int_div(dividend, divisor),
        "speed_fraction": int_div(
            dividend % divisor * _SPEED_SCALE + divisor - 1, divisor
        ).cast("decimal(18,0)"),
        "tip_rates": to_hundredths("tip_pct"),
        "rated_trips": isnotnull("tip_pct").cast("int"),
    }
    return tuple(F.sum(terms[name]).alias(name) for name in TOTALS)


@cache
def _measure_exprs() -> dict[str, Column]:
    totals = {name: col(name).cast(WIDE_INTEGER_TYPE) for name in TOTALS}
    scaled_speed_sum = totals["speed_whole"] * _SPEED_SCALE + totals["speed_fraction"]
    return {
        "total_trips": col("trips"),
        "total_revenue": col("cents") / 100,
        "total_miles": col("distance") / 100,
        "avg_revenue_per_trip": rounded_ratio(
            totals["cents"], totals["trips"] * 100, 2
        ),
        "revenue_per_mile": rounded_ratio(totals["cents"], totals["distance"], 2),
        "avg_trip_distance_miles": rounded_ratio(
            totals["distance"], totals["trips"] * 100, 2
        ),
        "avg_trip_duration_minutes": rounded_ratio(
            totals["minutes"], totals["trips"], 1
        ),
        "avg_speed_mph": rounded_ratio(
            scaled_speed_sum, totals["trips"] * _SPEED_SCALE, 1
        ),
        "avg_tip_pct": rounded_ratio(
            totals["tip_rates"], totals["rated_trips"] * 100, 2
        ),
    }
