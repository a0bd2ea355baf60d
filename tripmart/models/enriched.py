"""Trip enrichment: IDs, labels and derived measures shared by all marts."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    dayofweek,
    hour,
    lit,
    month,
    try_divide,
    when,
    year,
)

from tripmart.functions.columns import decode, surrogate_key
from tripmart.functions.exact import to_hundredths, rounded_ratio
from tripmart.functions.times import day_of
from tripmart.models.codes import CARD, PAYMENT_TYPES, RATE_CODES
from tripmart.operators.joins import look_up
from tripmart.operators.parallelism import is_shuffled
from tripmart.sources.schemas import ROUTE, TIMESTAMP_NTZ, TRIP_FIELDS, TRIP_KEY

TRIP_ENDS = ("pickup", "dropoff")

# Maps zone attributes to their output column names for pickup and dropoff.
ZONE_LABELS = {
    end: {"zone_name": f"{end}_zone_name", "borough": f"{end}_borough"}
    for end in TRIP_ENDS
}

ENRICHED_COLUMNS = (
    "trip_id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "pickup_zone_name",
    "pickup_borough",
    "dropoff_location_id",
    "dropoff_zone_name",
    "dropoff_borough",
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "avg_speed_mph",
    "payment_type_id",
    "payment_type_name",
    "rate_code_id",
    "rate_code_name",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "imp_surcharge",
    "total_amount",
    "tip_pct",
    "pickup_date",
    "pickup_year",
    "pickup_month",
    "pickup_hour",
    "pickup_day_of_week",
)


def trip_id() -> Column:
    """Hash the trip key into a surrogate key. Timestamps are hashed as strings with a '+00' offset."""
    return surrogate_key(
        *[
            (
                concat(col(name).cast("string"), lit("+00"))
                if TRIP_FIELDS[name] == TIMESTAMP_NTZ
                else name
            )
            for name in TRIP_KEY
        ]
    )


def tip_pct() -> Column:
    """Return the tip as a percentage of a positive fare. Only card tips are recorded, so other trips get null."""
    rate = rounded_ratio(
        to_hundredths("tip_amount") * 100, to_hundredths("fare_amount"), 2
    )
    return when(col("payment_type_id") == CARD, rate)


def with_zone_labels(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add or replace the pickup and dropoff zone names and boroughs. Unmatched zones get nulls."""
    for end, aliases in ZONE_LABELS.items():
        trips = look_up(
            trips.drop(*aliases.values()),
            f"{end}_location_id",
            zones,
            "zone_id",
            aliases,
        )
    return trips


def get_broadcast_zone_labeller(
    zones: DataFrame,
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a `with_zone_labels` transform if Spark broadcasts `zones`, or None if it would shuffle the trips."""
    probe_df = zones.sparkSession.range(1).select(
        *[col("id").cast("string").alias(name) for name in ROUTE]
    )
    return (
        None
        if is_shuffled(with_zone_labels(probe_df, zones))
        else lambda trips: with_zone_labels(trips, zones)
    )


def with_derived_columns(
    staged_trips: DataFrame, keep: Collection[str] = ()
) -> DataFrame:
    """Add row-level derived columns: trip ID, code labels, speed, tip rate and date parts.

    Columns in `keep` must already exist and are not recomputed.
    """
    return staged_trips.withColumns(
        {name: expr for name, expr in _derived_columns().items() if name not in keep}
    )


@cache
def _derived_columns() -> dict[str, Column]:
    return {
        "trip_id": trip_id(),
        "payment_type_name": decode("payment_type_id", PAYMENT_TYPES),
        "rate_code_name": decode("rate_code_id", RATE_CODES),
        "avg_speed_mph": try_divide(col("trip_distance") * 60, "trip_duration_minutes"),
        "tip_pct": tip_pct(),
        "pickup_date": day_of("pickup_datetime"),
        "pickup_year": year("pickup_datetime"),
        "pickup_month": month("pickup_datetime"),
        "pickup_hour": hour("pickup_datetime"),
        "pickup_day_of_week": dayofweek("pickup_datetime"),
    }


def enrich_trips(staged_trips: DataFrame, staged_zones: DataFrame) -> DataFrame:
    """Return one row per staged trip with zone labels and derived columns. Day of week 1 is Sunday."""
    return with_derived_columns(
        with_zone_labels(staged_trips, staged_zones)
    ).selectExpr(*ENRICHED_COLUMNS)
