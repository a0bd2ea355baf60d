"""Run all incremental mart updates as a single job."""

from __future__ import annotations

from datetime import date

from tripmart.models.star import ZONE_DIMENSION
from tripmart.plans.corrections import apply_corrections
from tripmart.plans.incremental import backfill, merge_trips
from tripmart.plans.refreshing import refresh_daily_metrics, refresh_zone_performance
from tripmart.plans.zone_changes import relabel_fact, revise_zones
from tripmart.sources.tables import Warehouse
from tripmart.sources.upstream import Upstream


def update_marts(
    upstream: Upstream, warehouse: Warehouse, start: date, end: date
) -> None:
    """Apply corrections, the feed and zone revisions, backfill from `start` up to `end`, and refresh the aggregates.

    Each step is idempotent and preserves the other steps' changes, so an interrupted update is safe to rerun.
    """
    apply_corrections(warehouse, upstream.corrections())
    merge_trips(warehouse, upstream.feed(), warehouse.read(ZONE_DIMENSION))
    revise_zones(warehouse, upstream.zone_revisions())
    relabel_fact(warehouse)
    backfill(
        warehouse,
        upstream.trips(),
        warehouse.read(ZONE_DIMENSION),
        start,
        end,
        merged=[upstream.feed()],
    )
    refresh_zone_performance(warehouse)
    refresh_daily_metrics(warehouse)
