"""Staging: validate and deduplicate raw records into one row per trip and per zone."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tripmart.functions.columns import all_of, first_matching_label, null_as_false
from tripmart.functions.times import MINUTE, elapsed
from tripmart.operators.dedup import keep_first, total_order
from tripmart.operators.sieves import should_use_bloom_filter, may_be_duplicate
from tripmart.sources.schemas import (
    BIGINT,
    DECIMAL,
    DOUBLE,
    FILE_MONTH,
    RAW_TRIP_COLUMNS,
    ROUTE,
    TEXT,
    TIMESTAMP_NTZ,
    TRIP_KEY,
    TRIP_KEY_BY_TIME,
    ZONE_COLUMNS,
    Columns,
)

STAGED_TRIP_COLUMNS: Columns = {
    "vendor_id": TEXT,
    "pickup_location_id": TEXT,
    "dropoff_location_id": TEXT,
    "pickup_datetime": TIMESTAMP_NTZ,
    "dropoff_datetime": TIMESTAMP_NTZ,
    "passenger_count": BIGINT,
    "trip_distance": DOUBLE,
    "rate_code_id": TEXT,
    "store_and_fwd_flag": TEXT,
    "payment_type_id": TEXT,
    "fare_amount": DOUBLE,
    "extra": DOUBLE,
    "mta_tax": DOUBLE,
    "tip_amount": DOUBLE,
    "tolls_amount": DOUBLE,
    "imp_surcharge": DOUBLE,
    "total_amount": DOUBLE,
    "trip_duration_minutes": BIGINT,
    **FILE_MONTH,
}

STAGED_NAMES = {"rate_code": "rate_code_id", "payment_type": "payment_type_id"}

# Deduplication keeps each trip's lowest-fare record; the other raw columns break ties in schema order.
DEDUP_ORDER = total_order(list(RAW_TRIP_COLUMNS), TRIP_KEY, ["fare_amount"])
STAGED_DEDUP_ORDER = [STAGED_NAMES.get(name, name) for name in DEDUP_ORDER]


def duration_minutes() -> Column:
    """Return the whole minutes elapsed from pickup to dropoff."""
    return elapsed("pickup_datetime", "dropoff_datetime", MINUTE)


@dataclass(frozen=True)
class TripValidationRules:
    """Validation rules for raw trip records. A check that evaluates to null counts as failed."""

    max_minutes: int = 299
    require_passengers: bool = True

    def tests(self) -> dict[str, Column]:
        """Return the validation checks, keyed by the rejection reason reported on failure."""
        checks = {
            "distance": col("trip_distance") > 0,
            "fare": col("fare_amount") > 0,
            "total": col("total_amount") > 0,
            "passengers": col("passenger_count") > 0,
            "duration": duration_minutes().between(1, self.max_minutes),
            "location": all_of(col(name).isNotNull() for name in ROUTE),
        }
        if not self.require_passengers:
            del checks["passengers"]
        return checks

    @cache
    def accepts(self) -> Column:
        """Return a filter for valid records that supports Parquet predicate pushdown."""
        return all_of(self.tests().values())

    def rejects(self) -> Column:
        """Return a predicate that is true for invalid records and never null."""
        return ~null_as_false(self.accepts())

    def first_failure(self) -> Column:
        """Return the name of the first failed check, or null for a valid record."""
        return first_matching_label(
            {name: ~null_as_false(check) for name, check in self.tests().items()}
        )


CURRENT_RULES = TripValidationRules()


def stage_trips(
    raw_trips: DataFrame, rules: TripValidationRules = CURRENT_RULES
) -> DataFrame:
    """Drop invalid records, deduplicate by trip key, and conform to the staged schema.

    Validation runs first: a reversal has the lowest fare of its trip, so deduplication would otherwise keep it.
    """
    valid_df = raw_trips.filter(rules.accepts()).selectExpr(*RAW_TRIP_COLUMNS)
    return conform_trips(
        keep_first(valid_df, TRIP_KEY_BY_TIME, DEDUP_ORDER)
    ).selectExpr(*STAGED_TRIP_COLUMNS)


def stage_stored_trips(raw_trips: DataFrame) -> DataFrame:
    """Like `stage_trips`, but shuffle only potential duplicates. Intended for input that is cheap to rescan."""
    if not should_use_bloom_filter(raw_trips):
        return stage_trips(raw_trips)
    valid_df = raw_trips.filter(CURRENT_RULES.accepts())
    maybe_duplicate = may_be_duplicate(valid_df, TRIP_KEY)
    unique_df = conform_trips(
        valid_df.filter(~maybe_duplicate).selectExpr(*RAW_TRIP_COLUMNS)
    ).selectExpr(*STAGED_TRIP_COLUMNS)
    return unique_df.union(stage_trips(raw_trips.filter(maybe_duplicate)))


def stage_ranked_trips(records: DataFrame) -> DataFrame:
    """Like `stage_trips` for records from multiple sources, breaking fare ties by the lowest `rank`.

    The output includes that `rank` and each trip's `valid_rows` count. The input is scanned multiple
    times, and only potential duplicates are shuffled.
    """
    fare_col, *tiebreakers = DEDUP_ORDER
    valid_df = records.filter(CURRENT_RULES.accepts())
    maybe_duplicate = (
        may_be_duplicate(valid_df, TRIP_KEY)
        if should_use_bloom_filter(valid_df)
        else lit(True)
    )
    unique_df = valid_df.filter(~maybe_duplicate).select(
        *TRIP_KEY, fare_col, "rank", *tiebreakers, lit(1).alias("valid_rows")
    )
    grouped = valid_df.filter(maybe_duplicate).groupBy(*TRIP_KEY_BY_TIME)
    deduped_df = grouped.agg(
        F.min(struct(fare_col, "rank", *tiebreakers)).alias("winner"),
        count("*").alias("valid_rows"),
    )
    return conform_trips(
        deduped_df.select(*TRIP_KEY, "winner.*", "valid_rows").union(unique_df)
    )


def conform_trips(raw_trips: DataFrame) -> DataFrame:
    """Rename and cast raw columns to the staged schema and add the trip duration. Other columns pass through."""
    return raw_trips.withColumnsRenamed(STAGED_NAMES).withColumns(_cast_exprs())


@cache
def _cast_exprs() -> dict[str, Column]:
    return {
        **{
            name: col(name).cast("double")
            for name, dtype in RAW_TRIP_COLUMNS.items()
            if dtype == DECIMAL
        },
        "passenger_count": col("passenger_count").cast("bigint"),
        "trip_duration_minutes": duration_minutes(),
    }


def stage_zones(raw_zones: DataFrame) -> DataFrame:
    """Deduplicate by zone ID to prevent join fan-out, keeping the row whose name sorts first."""
    return keep_first(
        raw_zones.select(*ZONE_COLUMNS), ["zone_id"], ["zone_name", "borough"]
    )
