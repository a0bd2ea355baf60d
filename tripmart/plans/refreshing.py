"""Incrementally refresh the aggregates from the fact table's changed date partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from tripmart.models.aggregates import (
    DAILY_METRICS,
    TOTALS,
    ZONE_PERFORMANCE,
    daily_metrics,
    zone_performance_from_totals,
    aggregate_zone_totals,
)
from tripmart.models.star import FACT
from tripmart.sources.schemas import DATE, INT, TEXT, ZONE_COLUMNS
from tripmart.sources.scratch import materialize
from tripmart.sources.tables import TableSpec, Warehouse

# Daily partial aggregates that let the all-time zone mart be refreshed from only the changed days.
ZONE_DAYS = TableSpec(
    "state/zone_days",
    {
        "pickup_date": DATE,
        "pickup_year": INT,
        **ZONE_COLUMNS,
        "dropoff_borough": TEXT,
        **TOTALS,
    },
    key=("pickup_date",),
    partition_by=("pickup_year",),
)

# Days with trip changes since the last refresh of the daily metrics and the zone totals, respectively.
STALE_DAYS = TableSpec("state/stale_days", {"pickup_date": DATE})
STALE_ZONE_DAYS = TableSpec("state/stale_zone_days", STALE_DAYS.columns)


def mark_stale(warehouse: Warehouse, trips: DataFrame) -> None:
    """Mark the trips' pickup dates as stale.

    Call this before modifying the fact table, so an interrupted job cannot leave a changed day untracked.
    """
    stale_days = trips.select("pickup_date").distinct()
    warehouse.table(STALE_DAYS).append(stale_days)
    if warehouse.table(ZONE_DAYS).is_complete():
        warehouse.table(STALE_ZONE_DAYS).append(stale_days)


def refresh_daily_metrics(warehouse: Warehouse) -> DataFrame:
    """Recompute the daily metrics for stale days and return those days. Days with no remaining trips are deleted."""
    return _refresh_stale_days(warehouse, DAILY_METRICS, STALE_DAYS, daily_metrics)


def refresh_zone_performance(warehouse: Warehouse) -> None:
    """Refresh the daily zone totals and overwrite the zone mart.

    The first call after a build scans the full fact table; later calls read only the stale days.
    """
    totals_table = warehouse.table(ZONE_DAYS)
    if totals_table.read_or_empty().isEmpty():
        totals_table.replace(_aggregate_zone_days(warehouse.read(FACT)))
    else:
        _refresh_stale_days(warehouse, ZONE_DAYS, STALE_ZONE_DAYS, _aggregate_zone_days)
    warehouse.table(ZONE_PERFORMANCE).replace(
        zone_performance_from_totals(totals_table.read())
    )


def _aggregate_zone_days(fact: DataFrame) -> DataFrame:
    return aggregate_zone_totals(fact, "pickup_date", "pickup_year")


def _refresh_stale_days(
    warehouse: Warehouse,
    target_spec: TableSpec,
    stale_spec: TableSpec,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    days = materialize(warehouse.table(stale_spec).read_or_empty().distinct(), "days")
    agg_df = materialize(
        aggregate(warehouse.table(FACT).required().read_partitions_of(days)), "summary"
    )
    warehouse.table(target_spec).required().replace_keys(
        days.withColumn("pickup_year", year("pickup_date")), agg_df
    )
    warehouse.table(stale_spec).truncate()
    return days
