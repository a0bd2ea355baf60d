"""Table access for reports and audits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.staging import stage_zones
from tripmart.models.star import FACT, ZONE_DIMENSION, build_fact_rows, zone_dimension
from tripmart.models.zone_history import ZONE_HISTORY, zone_history
from tripmart.sources.raw import RAW_TRIPS, RAW_ZONES
from tripmart.sources.scratch import materialize
from tripmart.sources.tables import TableSpec, Warehouse
from tripmart.sources.upstream import Upstream


class Layers:
    """Provides the raw and star schema tables for a directory.

    If the directory is a warehouse, its stored tables are read. If it holds upstream data, the tables
    are derived lazily, and Spark prunes whatever a query doesn't use.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._warehouse = Warehouse(spark, base_path)
        self._upstream = Upstream(spark, base_path)

    def raw_trips(self) -> DataFrame:
        """Return the raw trips, one row per source record."""
        return self._stored_or(RAW_TRIPS, self._upstream.trips)

    def raw_zones(self) -> DataFrame:
        """Return the zone lookup table as delivered."""
        return self._stored_or(RAW_ZONES, self._upstream.zones)

    def fact(self) -> DataFrame:
        """Return the fact table, one row per trip."""
        return self._stored_or(
            FACT,
            lambda: build_fact_rows(self.raw_trips(), stage_zones(self.raw_zones())),
        )

    def stored_fact(self) -> DataFrame:
        """Return the date-partitioned, clustered fact table, writing it to a temporary warehouse if needed."""
        return self._stored_or(
            FACT,
            lambda: Warehouse.temporary(self._warehouse.spark).publish(
                FACT, self.fact()
            ),
        )

    def fact_columns(self, *columns: str) -> DataFrame:
        """Select fact columns for repeated reads, materializing them once if the table is not stored."""
        return self._stored_or(
            FACT, lambda: materialize(self.fact().select(*columns), "fact")
        ).select(*columns)

    def zones(self) -> DataFrame:
        """Return the zone dimension, one row per zone."""
        return self._stored_or(
            ZONE_DIMENSION, lambda: zone_dimension(stage_zones(self.raw_zones()))
        )

    def zone_history(self) -> DataFrame:
        """Return the zone history, one row per zone version."""
        return self._stored_or(
            ZONE_HISTORY,
            lambda: zone_history(
                stage_zones(self.raw_zones()), self._upstream.zone_revisions()
            ),
        )

    def _stored_or(
        self, spec: TableSpec, fallback: Callable[[], DataFrame]
    ) -> DataFrame:
        table = self._warehouse.table(spec)
        return table.read() if table.exists() else fallback()
