"""Streaming jobs that track live pickup demand by zone."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import replace
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from tripmart.functions.exact import floor_to
from tripmart.functions.times import (
    DAY,
    MINUTE,
    day_of,
    elapsed,
    from_micros,
    hour_number,
    to_micros,
)
from tripmart.models.staging import CURRENT_RULES
from tripmart.operators.timeline import merge_spans
from tripmart.sources.schemas import (
    BIGINT,
    DATE,
    TEXT,
    TIMESTAMP_NTZ,
    TRIP_FIELDS,
    TRIP_KEY_BY_TIME,
)
from tripmart.sources.scratch import cached
from tripmart.sources.tables import TableSpec
from tripmart.streaming.runner import StreamJob

ZONE_COLUMN = "pickup_location_id"

# Records received before their pickup time, or more than this long after it, don't reflect live demand.
MAX_DELAY = DAY

SESSION_GAP = 10 * MINUTE

_TIME_BUCKET_COLUMNS = {"hour": BIGINT, "pickup_date": DATE}

_PICKUPS = TableSpec(
    "state/demand_pickups",
    {name: TRIP_FIELDS[name] for name in TRIP_KEY_BY_TIME} | _TIME_BUCKET_COLUMNS,
    key=TRIP_KEY_BY_TIME,
    partition_by=("pickup_date",),
    slice_by="hour",
)


class _PickupAggregation(StreamJob):
    """Stores the keys of on-time trips to deduplicate redeliveries, and re-aggregates each hour a batch affects."""

    pickups: ClassVar[TableSpec]
    summary: ClassVar[TableSpec]

    @abstractmethod
    def summarise(self, pickups_df: DataFrame) -> DataFrame:
        """Aggregate full hours of deduplicated trips into `summary` rows, which replace all rows for those hours."""

    def transform(self, feed_df: DataFrame) -> DataFrame:
        is_on_time = elapsed("pickup_datetime", "received_at").between(0, MAX_DELAY)
        on_time_df = feed_df.filter(CURRENT_RULES.accepts() & is_on_time)
        pickups_df = on_time_df.withColumns(
            {
                "hour": hour_number("pickup_datetime"),
                "pickup_date": day_of("pickup_datetime"),
            }
        )
        return pickups_df.select(*self.pickups.columns)

    def store(self, batch_df: DataFrame) -> None:
        pickups_table = self.warehouse.table(self.pickups)
        pickups_table.insert_missing(batch_df.distinct())
        with cached(
            self.summarise(pickups_table.read_slices_of(batch_df))
        ) as summary_df:
            self.warehouse.table(self.summary).upsert(summary_df)


class DemandWindows(_PickupAggregation):
    """Counts pickups per zone in one-hour windows that slide every fifteen minutes."""

    name = "demand"
    pickups = _PICKUPS
    summary = TableSpec(
        "live/zone_demand",
        {
            ZONE_COLUMN: TEXT,
            "window_start": TIMESTAMP_NTZ,
            "window_end": TIMESTAMP_NTZ,
            "trips": BIGINT,
            **_TIME_BUCKET_COLUMNS,
        },
        key=("hour",),
        partition_by=("pickup_date",),
    )

    def summarise(self, pickups_df: DataFrame) -> DataFrame:
        return (
            pickups_df.groupBy(
                ZONE_COLUMN,
                *_TIME_BUCKET_COLUMNS,
                window("pickup_datetime", "60 minutes", "15 minutes"),
            )
            .agg(count("*").alias("trips"))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )

    def result(self) -> DataFrame:
        """Return pickup counts per zone and window, summing the partial counts of windows that span two hours."""
        partial_counts_df = self.warehouse.table(self.summary).read_or_empty()
        return partial_counts_df.groupBy(ZONE_COLUMN, "window_start", "window_end").agg(
            F.sum("trips").alias("trips")
        )


class PickupSessions(_PickupAggregation):
    """Sessionises pickups per zone with a maximum gap of ten minutes. A late trip may merge two sessions."""

    name = "spells"
    pickups = replace(_PICKUPS, location="state/spell_pickups")
    summary = TableSpec(
        "live/busy_spells",
        {
            ZONE_COLUMN: TEXT,
            "first": BIGINT,
            "last": BIGINT,
            "events": BIGINT,
            **_TIME_BUCKET_COLUMNS,
        },
        key=("hour",),
        partition_by=("pickup_date",),
    )

    def summarise(self, pickups_df: DataFrame) -> DataFrame:
        # A gap-sized bucket can't contain a session break, so pre-aggregate to sort at most six rows per zone and hour.
        pickup_micros = to_micros("pickup_datetime")
        buckets_df = pickups_df.groupBy(
            *_TIME_BUCKET_COLUMNS,
            ZONE_COLUMN,
            floor_to(pickup_micros, SESSION_GAP).alias("slot"),
        ).agg(
            F.min(pickup_micros).alias("first"),
            F.max(pickup_micros).alias("last"),
            count("*").alias("events"),
        )
        return merge_spans(
            buckets_df, [*_TIME_BUCKET_COLUMNS, ZONE_COLUMN], SESSION_GAP
        )

    def result(self) -> DataFrame:
        """Return all sessions, including open ones, merged across hour boundaries."""
        sessions_df = merge_spans(
            self.warehouse.table(self.summary).read_or_empty(),
            [ZONE_COLUMN],
            SESSION_GAP,
        )
        return sessions_df.select(
            ZONE_COLUMN,
            from_micros("first").alias("first_pickup"),
            from_micros("last").alias("last_pickup"),
            col("events").alias("trips"),
        )
