"""Generate a data dictionary for the built models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, get, lit, posexplode

from tripmart.functions.columns import decode
from tripmart.operators.joins import union_all
from tripmart.plans.building import Frames
from tripmart.plans.catalog import MODELS, Model

# A column name has the same meaning in every model.
COLUMN_DESCRIPTIONS = {
    "trip_id": "MD5 hash of vendor, both times and both location ids",
    "vendor_id": "Code of the meter provider",
    "pickup_datetime": "Wall-clock time at which the meter started",
    "dropoff_datetime": "Wall-clock time at which the meter stopped",
    "pickup_date": "Calendar day of the pickup",
    "pickup_year": "Year of the pickup",
    "pickup_month": "Month of the pickup, 1 to 12",
    "pickup_hour": "Hour of the pickup, 0 to 23",
    "pickup_day_of_week": "Weekday of the pickup, from 1 for Sunday",
    "pickup_location_id": "Id of the zone where the trip began, listed or not",
    "pickup_zone_name": "Name of the pickup zone; null if unlisted",
    "pickup_borough": "Borough of the pickup zone; null if unlisted",
    "dropoff_location_id": "Id of the zone where the trip ended, listed or not",
    "dropoff_zone_name": "Name of the dropoff zone; null if unlisted",
    "dropoff_borough": "Borough of the dropoff zone; null if unlisted",
    "passenger_count": "Passengers, as entered in the cab",
    "trip_distance": "Miles on the meter",
    "trip_duration_minutes": "Whole minutes from pickup to dropoff",
    "avg_speed_mph": "Miles per hour of a trip; in the aggregates, the mean over the trips",
    "rate_code_id": "Tariff code",
    "rate_code_name": "Label of the tariff; null for an unknown code",
    "payment_type_id": "Payment code",
    "payment_type_name": "Label of the payment; null for an unknown code",
    "store_and_fwd_flag": "'Y' if the cab held the record back before sending it",
    "fare_amount": "Dollars for time and distance",
    "extra": "Dollars of extras",
    "mta_tax": "Dollars of transit tax",
    "tip_amount": "Dollars of tip; cash tips aren't recorded",
    "tip_pct": "Tip in percent of the fare, for card trips only",
    "tolls_amount": "Dollars of tolls",
    "imp_surcharge": "Dollars of improvement surcharge",
    "total_amount": "Dollars that the passenger was charged in all",
    "data_file_year": "Year of the monthly file that held the winning record",
    "data_file_month": "Month of that file",
    "zone_id": "Id of the zone, as exact text",
    "zone_name": "Name of the zone",
    "borough": "Borough that the zone lies in",
    "is_airport": "Whether the zone is an airport",
    "total_trips": "Number of trips",
    "total_passengers": "Sum of passenger_count",
    "total_miles": "Sum of trip_distance",
    "total_revenue": "Sum of total_amount",
    "total_tips": "Sum of tip_amount",
    "avg_trip_distance_miles": "Mean of trip_distance",
    "avg_trip_duration_minutes": "Mean of trip_duration_minutes",
    "avg_fare_per_trip": "Mean of total_amount, not of fare_amount",
    "avg_revenue_per_trip": "Mean of total_amount",
    "avg_tip_pct": "Mean of tip_pct over the trips that have one",
    "revenue_per_mile": "Sum of total_amount over sum of trip_distance",
    "credit_card_trips": "Number of trips paid by card",
    "cash_trips": "Number of trips paid in cash",
    "top_dropoff_borough": "Borough in which most of the zone's trips end",
}


def build_data_dictionary(frames: Frames) -> DataFrame:
    """Return one row per model column with its type, description, checks, model inputs, and row and null counts."""
    column_metadata = union_all(
        _describe_columns(model, frames[model.name]) for model in MODELS
    )
    return column_metadata.withColumn(
        "meaning", decode("column_name", COLUMN_DESCRIPTIONS)
    )


def _describe_columns(model: Model, df: DataFrame) -> DataFrame:
    position = col("position")

    def get_at_position(values: list[str]) -> Column:
        return get(lit(values), position)

    check_names = [
        ",".join(check.name for check in model.checks if name in check.columns())
        for name in df.columns
    ]
    return (
        df.agg(
            count("*").alias("row_count"),
            array(*map(count, df.columns)).alias("filled"),
        )
        .select("row_count", posexplode("filled").alias("position", "filled"))
        .select(
            lit(model.name).alias("model_name"),
            lit(",".join(model.needs)).alias("made_from"),
            (position + 1).alias("column_no"),
            get_at_position(df.columns).alias("column_name"),
            get_at_position([dtype for _, dtype in df.dtypes]).alias("data_type"),
            get_at_position(check_names).alias("checks"),
            "row_count",
            (col("row_count") - col("filled")).alias("null_count"),
        )
    )
