"""Streaming jobs that incrementally update the trip and daily metrics tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, struct, when

from tripmart.functions.times import day_of, hour_number
from tripmart.models.aggregates import (
    DAILY_METRICS,
    DAILY_TOTALS,
    PICKUP_DAY,
    daily_metrics_from_totals,
    aggregate_daily_totals,
)
from tripmart.models.enriched import with_derived_columns, with_zone_labels
from tripmart.models.staging import (
    CURRENT_RULES,
    STAGED_TRIP_COLUMNS,
    STAGED_DEDUP_ORDER,
    conform_trips,
)
from tripmart.models.star import FACT
from tripmart.operators.dedup import keep_first
from tripmart.operators.joins import join_null_safe
from tripmart.sources.messages import parse_messages
from tripmart.sources.raw import REJECTED_MESSAGES
from tripmart.sources.schemas import (
    BIGINT,
    DATE,
    MESSAGE_COLUMNS,
    TIMESTAMP_NTZ,
    TRIP_FIELDS,
    TRIP_KEY_BY_TIME,
)
from tripmart.sources.scratch import cached, materialize
from tripmart.sources.tables import TableSpec
from tripmart.streaming.runner import StreamJob

LOADED_MESSAGES = TableSpec(
    "live/messages",
    {
        "message_id": BIGINT,
        "received_at": TIMESTAMP_NTZ,
        **TRIP_FIELDS,
        "received_date": DATE,
    },
    key=("message_id",),
    partition_by=("received_date",),
)

_ENRICHED_COLUMNS = (
    "trip_id",
    "pickup_datetime",
    "pickup_zone_name",
    "pickup_borough",
    "dropoff_zone_name",
    "dropoff_borough",
    "payment_type_name",
    "rate_code_name",
    "trip_duration_minutes",
    "avg_speed_mph",
    "tip_pct",
    "total_amount",
)

ENRICHED_DELIVERIES = TableSpec(
    "live/labelled_deliveries",
    {"feed_id": BIGINT, "received_at": TIMESTAMP_NTZ, "received_date": DATE}
    | {name: FACT.columns[name] for name in _ENRICHED_COLUMNS},
    key=("feed_id",),
    partition_by=("received_date",),
)

LIVE_TRIPS = TableSpec(
    "live/stg_trips",
    STAGED_TRIP_COLUMNS | {"hour": BIGINT, "pickup_date": DATE},
    key=TRIP_KEY_BY_TIME,
    partition_by=("pickup_date",),
    slice_by="hour",
)

HOURLY_TOTALS = TableSpec(
    "state/hourly_totals",
    {"hour": BIGINT, **PICKUP_DAY, **DAILY_TOTALS},
    key=("hour",),
    partition_by=("pickup_year",),
)

LIVE_DAILY_METRICS = replace(DAILY_METRICS, location="live/agg_daily_trip_metrics")


class MessageIngestion(StreamJob):
    """Parses JSON trip messages into the raw columns, deduplicates them, and quarantines malformed ones."""

    name = "messages"
    input_columns = MESSAGE_COLUMNS

    def transform(self, deliveries: DataFrame) -> DataFrame:
        rejected_payload = when(isnotnull("reason"), col("payload"))
        parsed = parse_messages(deliveries)
        return parsed.withColumns(
            {"payload": rejected_payload, "received_date": day_of("received_at")}
        )

    def store(self, batch: DataFrame) -> None:
        for spec, condition in (
            (LOADED_MESSAGES, isnull("reason")),
            (REJECTED_MESSAGES, isnotnull("reason")),
        ):
            self.warehouse.table(spec).insert_missing(
                batch.filter(condition).selectExpr(*spec.columns).distinct()
            )

    def result(self) -> DataFrame:
        loaded = (
            self.warehouse.table(LOADED_MESSAGES)
            .read_or_empty()
            .withColumn("status", lit("loaded"))
        )
        rejected = (
            self.warehouse.table(REJECTED_MESSAGES)
            .read_or_empty()
            .withColumn("status", lit("quarantined"))
        )
        messages = loaded.unionByName(rejected, allowMissingColumns=True)
        return messages.selectExpr("message_id", "received_at", "status", *TRIP_FIELDS)


@dataclass(frozen=True)
class DeliveryEnrichment(StreamJob):
    """Enriches valid deliveries with trip id, zones, code labels, speed and tip rate. `zones` must be unique by id."""

    name = "labels"
    zones: DataFrame

    def transform(self, deliveries: DataFrame) -> DataFrame:
        valid_trips = conform_trips(deliveries.filter(CURRENT_RULES.accepts()))
        enriched = with_derived_columns(with_zone_labels(valid_trips, self.zones))
        return enriched.withColumn("received_date", day_of("received_at")).selectExpr(
            *ENRICHED_DELIVERIES.columns
        )

    def store(self, batch: DataFrame) -> None:
        self.warehouse.table(ENRICHED_DELIVERIES).insert_missing(batch.distinct())

    def result(self) -> DataFrame:
        return (
            self.warehouse.table(ENRICHED_DELIVERIES)
            .read_or_empty()
            .drop("received_date")
        )


class TripStaging(StreamJob):
    """Deduplicates trips with the same rules as batch staging, keeping the valid record with the lowest fare."""

    name = "trips"

    def transform(self, deliveries: DataFrame) -> DataFrame:
        trips = conform_trips(deliveries.filter(CURRENT_RULES.accepts()))
        bucketed = trips.withColumns(
            {
                "hour": hour_number("pickup_datetime"),
                "pickup_date": day_of("pickup_datetime"),
            }
        )
        return bucketed.selectExpr(*LIVE_TRIPS.columns)

    def store(self, batch: DataFrame) -> None:
        """Merge the batch with stored trips from the same hours, rewriting only date partitions with updated rows."""
        target = self.warehouse.table(LIVE_TRIPS)
        sort_key = struct(*STAGED_DEDUP_ORDER)
        deduped = keep_first(batch, LIVE_TRIPS.key, STAGED_DEDUP_ORDER)
        if not target.is_complete():
            target.replace(deduped)
            return
        stored = target.read_slices_of(batch).select(
            *LIVE_TRIPS.key, sort_key.alias("stored")
        )
        joined = join_null_safe(deduped, stored, LIVE_TRIPS.key, "left").withColumn(
            "displaces", isnotnull("stored")
        )
        changes = materialize(
            joined.filter(~col("displaces") | (sort_key < col("stored"))).drop(
                "stored"
            ),
            "trips",
        )
        days = changes.groupBy("pickup_date").agg(bool_or("displaces")).collect()
        for is_upsert, write in ((True, target.upsert), (False, target.append)):
            if date_literals := ",".join(
                f"DATE '{day}'" for day, has_updates in days if has_updates == is_upsert
            ):
                write(changes.filter(f"pickup_date IN ({date_literals})"))

    def result(self) -> DataFrame:
        return (
            self.warehouse.table(LIVE_TRIPS)
            .read_or_empty()
            .selectExpr(*STAGED_TRIP_COLUMNS)
        )


class DailyMetrics(TripStaging):
    """Stages trips, recomputes the affected hourly totals, and rolls the stored totals up into daily metrics.

    Recomputing corrects the totals when a lower-fare duplicate replaces a stored trip. This job also writes
    the `TripStaging` table, so run only one of the two per warehouse.
    """

    name = "daily-metrics"

    def store(self, batch: DataFrame) -> None:
        super().store(batch)
        trips = self.warehouse.table(LIVE_TRIPS).read_slices_of(batch)
        totals = self.warehouse.table(HOURLY_TOTALS)
        hourly_updates = materialize(
            aggregate_daily_totals(with_derived_columns(trips), "hour"), "hours"
        )
        totals.upsert(hourly_updates)
        affected_totals = totals.read_partitions_of(hourly_updates).join(
            hourly_updates, "pickup_date", "left_semi"
        )
        with cached(daily_metrics_from_totals(affected_totals)) as daily_metrics:
            self.warehouse.table(LIVE_DAILY_METRICS).upsert(daily_metrics)

    def result(self) -> DataFrame:
        return (
            self.warehouse.table(LIVE_DAILY_METRICS)
            .read_or_empty()
            .orderBy("pickup_date")
        )
