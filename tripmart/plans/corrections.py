"""Apply back-office amendments and voids to the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    month,
    struct,
    trunc,
    year,
)

from tripmart.functions.columns import first_matching_label, null_as_false
from tripmart.functions.exact import cents_to_dollars
from tripmart.functions.times import day_of
from tripmart.models.enriched import tip_pct, trip_id
from tripmart.models.star import FACT
from tripmart.operators.dedup import keep_last
from tripmart.operators.joins import join_null_safe
from tripmart.operators.sieves import may_match
from tripmart.plans.refreshing import mark_stale
from tripmart.sources.schemas import (
    CORRECTION_COLUMNS,
    DATE,
    TEXT,
    TRIP_KEY_BY_TIME,
    to_struct_type,
)
from tripmart.sources.scratch import materialize
from tripmart.sources.tables import TableSpec, Warehouse

AMEND = "amend"
VOID = "void"

# Quarantine reasons. A correction with no matching trip stays pending until the trip arrives.
UNKNOWN_TYPE = "unknown_type"
NO_TRIP = "no_trip"

# Maps each amendable fact column to its source column in the correction.
AMENDMENT_COLUMN_MAP = {
    "fare_amount": "fare_cents",
    "tip_amount": "tip_cents",
    "total_amount": "total_cents",
}

# Field order matters: compared as structs, a later correction sorts after an earlier one.
_CORRECTION_FIELDS = (
    "issued_at",
    "correction_id",
    "correction_type",
    *AMENDMENT_COLUMN_MAP.values(),
)

# The original row and latest correction of each corrected trip. A null fare marks a soft-deleted trip.
CORRECTED_TRIPS = TableSpec(
    "state/corrected_trips",
    FACT.columns
    | {
        "correction": to_struct_type(
            {name: CORRECTION_COLUMNS[name] for name in _CORRECTION_FIELDS}
        )
    },
    key=FACT.key,
    partition_by=("pickup_year", "pickup_month"),
)

UNAPPLIED_CORRECTIONS = TableSpec(
    "quarantine/corrections",
    CORRECTION_COLUMNS | {"reason": TEXT, "issued_month": DATE},
    key=("correction_id",),
    partition_by=("issued_month",),
)


def apply_corrections(warehouse: Warehouse, corrections: DataFrame) -> None:
    """Amend or delete trips in the fact table, and quarantine corrections with an unknown type or no matching trip.

    Only a trip's latest correction takes effect, even across calls: each is applied to the original
    trip row, which is saved before the fact table is modified. The operation is therefore idempotent
    and independent of arrival order and batching.
    """
    fact = warehouse.table(FACT).required()
    resolved_trips = materialize(
        _resolve_latest_corrections(warehouse, corrections), "corrected-trips"
    )
    warehouse.table(CORRECTED_TRIPS).upsert(resolved_trips)
    _quarantine_corrections(warehouse, corrections, resolved_trips)
    mark_stale(warehouse, resolved_trips)
    fact.replace_keys(resolved_trips, build_corrected_rows(resolved_trips))


def read_corrected_fact(warehouse: Warehouse) -> DataFrame:
    """Read the fact table with the `correction_id` of the amendment applied to each trip, if any."""
    applied = warehouse.table(CORRECTED_TRIPS).read_or_empty()
    return warehouse.table(FACT).read_labelled(
        applied.select("trip_id", "pickup_date", "correction.correction_id")
    )


def build_corrected_rows(trips: DataFrame) -> DataFrame:
    """Build fact rows by applying each original trip's nullable `correction`. Voided trips are dropped."""
    amounts = {
        name: coalesce(cents_to_dollars(f"correction.{cents_col}"), name)
        for name, cents_col in AMENDMENT_COLUMN_MAP.items()
    }
    non_voided = trips.filter(~null_as_false(col("correction.correction_type") == VOID))
    return non_voided.withColumns(amounts).withColumn("tip_pct", tip_pct())


def with_latest_corrections(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Add each trip's latest `correction`, applied or pending, and the original `filed_fare` it was applied to."""
    applied = (
        warehouse.table(CORRECTED_TRIPS)
        .read_partitions_of(trips)
        .select("trip_id", "correction", "fare_amount")
    )
    pending = _read_pending_corrections(warehouse).select(
        "trip_id", struct(*_CORRECTION_FIELDS), lit(None)
    )
    agg_exprs = F.max("correction").alias("correction"), F.max("fare_amount").alias(
        "filed_fare"
    )
    return trips.join(
        applied.union(pending).groupBy("trip_id").agg(*agg_exprs), "trip_id", "left"
    )


def store_original_trips(warehouse: Warehouse, trips: DataFrame) -> None:
    """Upsert original trip rows as the baseline for later corrections, and clear their pending corrections.

    `trips` must be materialized and include each row's `correction`.
    """
    if trips.isEmpty():
        return
    warehouse.table(CORRECTED_TRIPS).upsert(trips)
    matched = materialize(
        _read_pending_corrections(warehouse).join(trips, "trip_id", "left_semi"),
        "used-corrections",
    )
    if not matched.isEmpty():
        warehouse.table(UNAPPLIED_CORRECTIONS).replace_keys(matched, matched.limit(0))


def mark_missing_trips_deleted(
    warehouse: Warehouse, scope: Column, trips: DataFrame
) -> None:
    """Soft-delete corrected trips in `scope` that are missing from `trips`, so that no amendment reinserts them."""
    state_table = warehouse.table(CORRECTED_TRIPS)
    missing = (
        state_table.read_or_empty()
        .filter(scope & isnotnull("fare_amount"))
        .join(trips, "trip_id", "left_anti")
    )
    if not missing.isEmpty():
        state_table.upsert(
            materialize(
                missing.withColumn("fare_amount", lit(None).cast("double")), "withdrawn"
            )
        )


def _read_pending_corrections(warehouse: Warehouse) -> DataFrame:
    unapplied = warehouse.table(UNAPPLIED_CORRECTIONS).read_or_empty()
    return unapplied.filter(col("reason") == NO_TRIP).withColumn("trip_id", trip_id())


def _resolve_latest_corrections(
    warehouse: Warehouse, corrections: DataFrame
) -> DataFrame:
    """Return the original row of each referenced trip, with its latest correction across all batches."""
    valid = corrections.filter(col("correction_type").isin(AMEND, VOID))
    valid = valid.select(*TRIP_KEY_BY_TIME, struct(*_CORRECTION_FIELDS).alias("newest"))
    latest = materialize(keep_last(valid, TRIP_KEY_BY_TIME, ["newest"]), "corrections")
    day = day_of("pickup_datetime")
    partitions = latest.withColumns(
        {"pickup_date": day, "pickup_year": year(day), "pickup_month": month(day)}
    )
    current, originals = (
        warehouse.table(spec).read_partitions_of(partitions)
        for spec in (FACT, CORRECTED_TRIPS)
    )
    current = current.filter(may_match(current, latest, TRIP_KEY_BY_TIME))
    originals = originals.filter(isnotnull("fare_amount"))
    matched = join_null_safe(
        current.unionByName(originals, allowMissingColumns=True),
        latest,
        TRIP_KEY_BY_TIME,
    )
    # A previously corrected trip appears twice. Keep the row with a correction, which has the original amounts.
    deduplicated = keep_last(matched, FACT.key, ["correction"])
    return deduplicated.withColumn("correction", greatest("correction", "newest")).drop(
        "newest"
    )


def _quarantine_corrections(
    warehouse: Warehouse, corrections: DataFrame, resolved_trips: DataFrame
) -> None:
    is_known_type = null_as_false(col("correction_type").isin(AMEND, VOID))
    reason = first_matching_label(
        {UNKNOWN_TYPE: ~is_known_type, NO_TRIP: isnull("trip_id")}
    )
    incoming = corrections.withColumn(
        "issued_month", trunc(day_of("issued_at"), "month")
    )
    joined = join_null_safe(
        incoming,
        resolved_trips.select(*TRIP_KEY_BY_TIME, "trip_id"),
        TRIP_KEY_BY_TIME,
        "left",
    )
    unapplied = joined.withColumn("reason", reason).filter(isnotnull("reason"))
    warehouse.table(UNAPPLIED_CORRECTIONS).replace_keys(incoming, unapplied)
