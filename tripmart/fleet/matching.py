"""Dropoff-to-pickup wait times and ride pooling opportunities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    hour,
    least,
    lit,
    try_divide,
    when,
)

from tripmart.functions.exact import to_hundredths, int_div
from tripmart.functions.times import HOUR, MINUTE, SECOND, from_micros, to_micros
from tripmart.models.star import trip_ends
from tripmart.operators.timeline import with_nearby_sums, with_next_event
from tripmart.sources.schemas import ROUTE


def compute_pickup_waits(
    fact_df: DataFrame, max_wait_micros: int = 2 * HOUR
) -> DataFrame:
    """Count served dropoffs and compute their mean wait, per dropoff zone and hour of day.

    A dropoff is served if a pickup follows in the same zone within `max_wait_micros`.
    One pickup may match many dropoffs, and a pickup with the same timestamp as the dropoff counts.
    """
    is_pickup = (col("zone_role") == "pickup").alias("is_pickup")
    event_counts_df = (
        trip_ends(fact_df)
        .groupBy("location_id", to_micros("end_time").alias("moment"), is_pickup)
        .count()
    )
    dropoff_count = col("count")
    wait_seconds = (col("next_event") - col("moment")) / SECOND
    served_count = F.sum(when(wait_seconds.isNotNull(), dropoff_count).otherwise(0))
    return (
        with_next_event(
            event_counts_df,
            ["location_id"],
            "moment",
            col("is_pickup"),
            max_wait_micros,
        )
        .filter(~col("is_pickup"))
        .groupBy("location_id", hour(from_micros("moment")).alias("dropoff_hour"))
        .agg(
            F.sum(dropoff_count).alias("dropoffs"),
            served_count.alias("served"),
            try_divide(F.sum(wait_seconds * dropoff_count), served_count).alias(
                "mean_wait_seconds"
            ),
        )
    )


def count_poolable_pairs(
    fact_df: DataFrame, seats: int = 4, max_gap_micros: int = 5 * MINUTE
) -> DataFrame:
    """Count the trip pairs per route that depart within `max_gap_micros` of each other and fit in one cab.

    Pairs are counted without being materialized: a trip's partners are the other trips in its time
    window whose passengers fit in the free seats. This counts each pair twice, so the total is halved.
    """
    party_size = col("party")
    trip_count = col("trips")
    departures_df = fact_df.groupBy(
        *ROUTE,
        to_micros("pickup_datetime").alias("moment"),
        least("passenger_count", lit(seats)).alias("party"),
    ).agg(
        count("*").alias("trips"),
        F.sum(to_hundredths("trip_distance")).alias("distance"),
    )
    trips_by_capacity = {
        f"fitting_{free_seats}": when(party_size <= free_seats, trip_count)
        for free_seats in range(1, seats)
    }
    candidate_count = get(
        array(lit(0), *trips_by_capacity), (seats - party_size).cast("int")
    )
    partner_count = candidate_count - (2 * party_size <= seats).cast("int")
    return (
        with_nearby_sums(
            departures_df, ROUTE, "moment", trips_by_capacity, max_gap_micros
        )
        .groupBy(*ROUTE)
        .agg(
            F.sum(trip_count).alias("trips"),
            int_div(F.sum(trip_count * partner_count), 2).alias("pairs"),
            F.sum(when(partner_count > 0, trip_count)).alias("poolable_trips"),
            (F.sum(when(partner_count > 0, col("distance"))) / 100).alias(
                "poolable_miles"
            ),
        )
        .filter(col("pairs") > 0)
    )
