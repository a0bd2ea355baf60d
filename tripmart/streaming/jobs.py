"""Registry of streaming jobs, keyed by name."""

from __future__ import annotations

from tripmart.models.star import ZONE_DIMENSION
from tripmart.sources.scratch import materialize
from tripmart.sources.tables import Warehouse
from tripmart.streaming import demand, ingest, monitors
from tripmart.streaming.runner import StreamJob

STREAM_JOBS = {
    job.name: job
    for job in (
        ingest.MessageIngestion,
        ingest.DeliveryEnrichment,
        ingest.TripStaging,
        ingest.DailyMetrics,
        demand.DemandWindows,
        demand.PickupSessions,
        monitors.QualityMonitor,
        monitors.InactivityMonitor,
        monitors.ReversalMonitor,
    )
}

# These tables accumulate files with every micro-batch and need periodic compaction.
APPENDED_TABLES = (
    ingest.LOADED_MESSAGES,
    ingest.REJECTED_MESSAGES,
    ingest.ENRICHED_DELIVERIES,
    ingest.LIVE_TRIPS,
    demand.DemandWindows.pickups,
    demand.PickupSessions.pickups,
    monitors.DELIVERY_QUALITY_FLAGS,
    monitors.PAYMENTS,
    monitors.REVERSAL_PAIRS,
)


def create_job(name: str, warehouse: Warehouse) -> StreamJob:
    """Create the named job. Jobs that look up zones use the warehouse's zone dimension."""
    job_class = STREAM_JOBS[name]
    if job_class not in (ingest.DeliveryEnrichment, monitors.QualityMonitor):
        return job_class(warehouse)
    # Snapshot the dimension, because a zone update can replace its files while the job is running.
    return job_class(warehouse, materialize(warehouse.read(ZONE_DIMENSION), "zones"))
