"""Star schema: the trip fact table and the zone dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tripmart.functions.columns import ColumnOrName, as_column, null_as_false
from tripmart.functions.times import date_literal
from tripmart.models.codes import AIRPORT_ZONES
from tripmart.models.enriched import (
    TRIP_ENDS,
    enrich_trips,
    with_derived_columns,
    with_zone_labels,
)
from tripmart.models.staging import duration_minutes, stage_ranked_trips, stage_trips
from tripmart.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    ROUTE,
    TEXT,
    TIMESTAMP_NTZ,
    ZONE_COLUMNS,
)
from tripmart.sources.tables import TableSpec


def _with_generated_columns(trips: DataFrame) -> DataFrame:
    """Recompute the row-level derived columns, except the two that the rows are already sorted by."""
    trips_with_duration = trips.withColumn("trip_duration_minutes", duration_minutes())
    return with_derived_columns(
        trips_with_duration, keep=("pickup_date", "payment_type_name")
    )


FACT = TableSpec(
    "marts/fct_trips",
    {
        "trip_id": TEXT,
        "pickup_location_id": TEXT,
        "dropoff_location_id": TEXT,
        "payment_type_id": TEXT,
        "rate_code_id": TEXT,
        "vendor_id": TEXT,
        "pickup_date": DATE,
        "pickup_datetime": TIMESTAMP_NTZ,
        "dropoff_datetime": TIMESTAMP_NTZ,
        "pickup_zone_name": TEXT,
        "pickup_borough": TEXT,
        "dropoff_zone_name": TEXT,
        "dropoff_borough": TEXT,
        "payment_type_name": TEXT,
        "rate_code_name": TEXT,
        "pickup_year": INT,
        "pickup_month": INT,
        "pickup_hour": INT,
        "pickup_day_of_week": INT,
        "passenger_count": BIGINT,
        "trip_distance": DOUBLE,
        "trip_duration_minutes": BIGINT,
        "avg_speed_mph": DOUBLE,
        "fare_amount": DOUBLE,
        "extra": DOUBLE,
        "mta_tax": DOUBLE,
        "tip_amount": DOUBLE,
        "tip_pct": DOUBLE,
        "tolls_amount": DOUBLE,
        "imp_surcharge": DOUBLE,
        "total_amount": DOUBLE,
    },
    key=("trip_id",),
    partition_by=("pickup_date",),
    cluster_by=("pickup_borough", "payment_type_name"),
    generate=_with_generated_columns,
    # Sorting by route first gives adjacent rows the same zone labels, which improves compression.
    generated_from=(*ROUTE, "pickup_datetime", "dropoff_datetime", "vendor_id"),
)

ZONE_DIMENSION = TableSpec(
    "marts/dim_zones", ZONE_COLUMNS | {"is_airport": BOOLEAN}, key=("zone_id",)
)


def trip_fact(enriched_trips: DataFrame) -> DataFrame:
    """Select the fact table columns in schema order: keys, dates, labels, then measures."""
    return enriched_trips.selectExpr(*FACT.columns)


def build_fact_rows(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Stage and enrich raw records into fact rows. `zones` must have one row per zone ID."""
    return trip_fact(enrich_trips(stage_trips(raw_trips), zones))


def build_ranked_fact_rows(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Like `build_fact_rows`, but stage with `stage_ranked_trips` and include `rank` and `valid_rows`."""
    trips = with_derived_columns(with_zone_labels(stage_ranked_trips(records), zones))
    return trips.selectExpr(*FACT.columns, "rank", "valid_rows")


def zone_dimension(staged_zones: DataFrame) -> DataFrame:
    """Build the current-state zone dimension with a non-null `is_airport` flag."""
    return staged_zones.select(
        *ZONE_COLUMNS,
        null_as_false(col("zone_name").isin(*AIRPORT_ZONES)).alias("is_airport"),
    )


def trip_ends(fact: DataFrame) -> DataFrame:
    """Explode each trip into one row per `zone_role` ('pickup', 'dropoff') with its `location_id` and `end_time`."""
    end_structs = [
        struct(
            lit(end).alias("zone_role"),
            col(f"{end}_location_id").alias("location_id"),
            col(f"{end}_datetime").alias("end_time"),
        )
        for end in TRIP_ENDS
    ]
    return fact.select("*", inline(array(*end_structs)))


def in_date_range(
    start: date, end: date, date_col: ColumnOrName = "pickup_date"
) -> Column:
    """Return a predicate for dates from `start` (inclusive) to `end` (exclusive)."""
    return (as_column(date_col) >= date_literal(start)) & (
        as_column(date_col) < date_literal(end)
    )
