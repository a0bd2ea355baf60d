"""Incrementally update fact table partitions from raw records, preserving corrections."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, date_add, isnotnull, isnull, lit, when

from tripmart.functions.columns import first_matching_label
from tripmart.functions.times import date_literal
from tripmart.models.star import (
    FACT,
    build_fact_rows,
    in_date_range,
    build_ranked_fact_rows,
)
from tripmart.operators.joins import union_all
from tripmart.operators.sieves import may_match
from tripmart.plans.corrections import (
    build_corrected_rows,
    store_original_trips,
    with_latest_corrections,
    mark_missing_trips_deleted,
)
from tripmart.plans.refreshing import mark_stale
from tripmart.sources.schemas import RAW_TRIP_COLUMNS
from tripmart.sources.scratch import materialize
from tripmart.sources.tables import Warehouse

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def backfill(
    warehouse: Warehouse,
    raw_trips: DataFrame,
    zones: DataFrame,
    start: date,
    end: date,
    merged: Sequence[DataFrame] = (),
) -> None:
    """Rebuild the fact partitions from `start` (inclusive) to `end` (exclusive) and reapply corrections.

    `merged` lists the batches merged since the build, in merge order; they keep their original precedence.
    All records of a trip share a pickup time, so only records in the date range need to be staged.
    """
    fact = warehouse.table(FACT).required()
    offsets = warehouse.spark.range((end - start).days)
    mark_stale(
        warehouse,
        offsets.select(
            date_add(date_literal(start), col("id").cast("int")).alias("pickup_date")
        ),
    )

    def filter_and_rank(precedence: int, df: DataFrame) -> DataFrame:
        # Use partition pruning for the raw layer, and data skipping on pickup time statistics for upstream tables.
        date_col = "pickup_day" if "pickup_day" in df.columns else "pickup_datetime"
        return df.filter(in_date_range(start, end, date_col)).select(
            *RAW_TRIP_COLUMNS, lit(precedence).alias("rank")
        )

    records = union_all(
        filter_and_rank(*source) for source in enumerate([raw_trips, *merged])
    )
    original_trips = materialize(
        build_ranked_fact_rows(records, zones).select(*FACT.columns), "backfill"
    )
    trips = with_latest_corrections(warehouse, original_trips)
    fact.replace_where(in_date_range(start, end), build_corrected_rows(trips))
    store_original_trips(
        warehouse, materialize(trips.filter(isnotnull("correction")), "corrected-trips")
    )
    mark_missing_trips_deleted(warehouse, in_date_range(start, end), original_trips)


def merge_trips(
    warehouse: Warehouse, raw_batch: DataFrame, zones: DataFrame
) -> DataFrame:
    """Upsert raw records into the fact table and return the inserted and updated rows with their `merge_action`.

    New trips are inserted. An existing trip is updated only if the incoming fare is strictly lower than its
    uncorrected fare. In both cases the latest correction is applied, even if it arrived before the trip.
    Only the batch's date partitions are read, and only those with changes are rewritten.
    """
    fact = warehouse.table(FACT).required()
    batch = materialize(build_fact_rows(raw_batch, zones), "batch")
    existing = fact.read_partitions_of(batch).select(
        "trip_id", col("fare_amount").alias("stored_fare")
    )
    existing = existing.filter(may_match(existing, batch, FACT.key))
    original_fare = when(isnull("correction"), col("stored_fare")).otherwise(
        col("filed_fare")
    )
    action = first_matching_label(
        {INSERTED: original_fare.isNull(), UPDATED: col("fare_amount") < original_fare}
    )
    joined = with_latest_corrections(warehouse, batch).join(existing, "trip_id", "left")
    changes = joined.withColumn("merge_action", action).filter(
        isnotnull("merge_action")
    )
    changes = materialize(changes.drop("stored_fare", "filed_fare"), "changes")
    changed_count, corrected_count = changes.agg(
        count("*"), count("correction")
    ).first()
    if changed_count:
        mark_stale(warehouse, changes)
    if corrected_count:
        # Write the original fares last so that retrying an interrupted merge detects the same changes.
        fact.replace_keys(changes, build_corrected_rows(changes))
        store_original_trips(warehouse, changes.filter(isnotnull("correction")))
    elif changed_count:
        fact.upsert(changes)
    return changes.drop("correction")
