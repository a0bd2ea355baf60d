"""Queries that replay archived upstream data through each streaming job, using a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.layers import Layers
from tripmart.sources.tables import Warehouse
from tripmart.sources.upstream import Upstream
from tripmart.streaming.demand import PickupSessions, DemandWindows
from tripmart.streaming.ingest import (
    DailyMetrics,
    DeliveryEnrichment,
    MessageIngestion,
    TripStaging,
)
from tripmart.streaming.monitors import (
    QualityMonitor,
    ReversalMonitor,
    InactivityMonitor,
)
from tripmart.streaming.runner import replay


def stream_ingest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated JSON messages, each either loaded with its trip fields or quarantined."""
    return replay(
        MessageIngestion(Warehouse.temporary(spark)), Upstream(spark, folder).messages()
    )


def stream_stage_trips_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's staged trips, keeping the valid record with the lowest fare for each trip."""
    return replay(
        TripStaging(Warehouse.temporary(spark)), Upstream(spark, folder).feed()
    )


def stream_enrich_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid deliveries enriched with trip id, labels, speed and tip rate."""
    job = DeliveryEnrichment(Warehouse.temporary(spark), Layers(spark, folder).zones())
    return replay(job, Upstream(spark, folder).feed())


def stream_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily dashboard metrics, with past days updated for late records and lower-fare duplicates."""
    return replay(
        DailyMetrics(Warehouse.temporary(spark)), Upstream(spark, folder).feed()
    )


def stream_zone_demand_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count pickups per zone in one-hour windows sliding every 15 minutes, excluding records over a day late."""
    return replay(
        DemandWindows(Warehouse.temporary(spark)), Upstream(spark, folder).feed()
    )


def stream_pickup_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize pickups by zone, with a maximum gap of ten minutes between pickups."""
    return replay(
        PickupSessions(Warehouse.temporary(spark)), Upstream(spark, folder).feed()
    )


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid, late, future-dated and unknown-zone deliveries per vendor and arrival hour."""
    job = QualityMonitor(Warehouse.temporary(spark), Layers(spark, folder).zones())
    return replay(job, Upstream(spark, folder).feed())


def stream_feed_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Return gaps in vendor activity that exceed the 24- or 48-hour freshness threshold."""
    return replay(
        InactivityMonitor(Warehouse.temporary(spark)), Upstream(spark, folder).feed()
    )


def stream_reversal_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reversal with the charges it cancels, or with null charge columns if unmatched."""
    return replay(
        ReversalMonitor(Warehouse.temporary(spark)), Upstream(spark, folder).feed()
    )
