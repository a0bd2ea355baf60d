"""Approximate reports based on sketches and samples, whose size doesn't grow with the number of trips in a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    trunc,
    xxhash64,
)

from tripmart.models.star import FACT
from tripmart.operators.sampling import stratified_sample_by_hash
from tripmart.reports.measures import PICKUP_MONTH, trips
from tripmart.sources.schemas import BIGINT, BINARY, DATE, DOUBLE, ROUTE
from tripmart.sources.tables import TableSpec

MONTH_AND_BOROUGH = (*PICKUP_MONTH, "pickup_borough")

# This many counters keep the error in a destination's count below 0.01% of the pickup zone's trips.
MAX_DESTINATIONS_TRACKED = 50_000

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# 2 ** 14 registers estimate the distinct route count with a standard error of 0.8%.
ROUTE_SKETCH_BITS = 14

ROUTE_SKETCHES = TableSpec(
    "marts/daily_route_sketches",
    {"pickup_date": DATE, "trips": BIGINT, "routes": BINARY},
    key=("pickup_date",),
)

TRIP_SAMPLE = TableSpec(
    "samples/fct_trips", FACT.columns | {"sample_weight": DOUBLE}, key=FACT.key
)


def estimate_top_destinations(fact: DataFrame, top_n: int = 3) -> DataFrame:
    """Estimate the most frequent destinations of each pickup zone using a frequent-items sketch."""
    sketch = call_function(
        "approx_top_k",
        col("dropoff_location_id"),
        lit(top_n),
        lit(MAX_DESTINATIONS_TRACKED),
    )
    return (
        fact.groupBy("pickup_location_id")
        .agg(sketch.alias("favourites"), trips())
        .select(
            "pickup_location_id",
            "trips",
            posexplode("favourites").alias("position", "favourite"),
        )
        .selectExpr(
            "pickup_location_id",
            "position + 1 AS place",
            "favourite.item AS dropoff_location_id",
            "favourite.count AS estimated_trips",
            "trips AS zone_trips",
        )
    )


def estimate_price_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of `total_amount` per month and borough."""
    percents = (50, 90, 99)
    estimates = percentile_approx(
        "total_amount", [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return fact.groupBy(*MONTH_AND_BOROUGH).agg(
        trips(),
        *[
            estimates[index].alias(f"p{percent}_total")
            for index, percent in enumerate(percents)
        ],
    )


def build_daily_route_sketches(fact: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of distinct routes per day."""
    route_sketch = hll_sketch_agg(xxhash64(*ROUTE), ROUTE_SKETCH_BITS)
    return fact.groupBy("pickup_date").agg(trips(), route_sketch.alias("routes"))


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct route count per day, month and year by merging the daily sketches."""
    day = col("pickup_date")
    periods = {"day": day, "month": trunc(day, "month"), "year": trunc(day, "year")}
    return (
        sketches.withColumns(periods)
        .unpivot(["trips", "routes"], list(periods), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("estimated_routes"),
        )
    )


def sample_trips(fact: DataFrame, one_in: int = 100) -> DataFrame:
    """Return a deterministic, weighted stratified sample of the fact table that covers every month and borough."""
    return stratified_sample_by_hash(fact, MONTH_AND_BOROUGH, "trip_id", one_in)
