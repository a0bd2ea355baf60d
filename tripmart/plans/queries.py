"""End-to-end load, build and maintenance jobs that run against a folder of upstream tables.

Each function uses its own temporary warehouse and returns the data it wrote, so a job can be
tested on real data without modifying a real warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from tripmart.functions.exact import MONEY_TOTAL_TYPE, cents_to_dollars
from tripmart.models.aggregates import DAILY_METRICS, ZONE_PERFORMANCE
from tripmart.models.staging import stage_zones
from tripmart.models.star import FACT, ZONE_DIMENSION
from tripmart.models.zone_history import ZONE_HISTORY, zone_history
from tripmart.plans import (
    building,
    channels,
    corrections,
    incremental,
    loading,
    refreshing,
    zone_changes,
)
from tripmart.plans.catalog import (
    MODELS,
    ZONE_RELATIONSHIPS,
    resolve_model_dependencies,
)
from tripmart.plans.documenting import build_data_dictionary
from tripmart.plans.gating import build_with_quality_gates
from tripmart.plans.updating import update_marts
from tripmart.sources.raw import RAW_FILE_TRIPS, RAW_TRIPS, RAW_ZONES
from tripmart.sources.tables import Table, Warehouse
from tripmart.sources.upstream import Upstream


def _build_temp_warehouse(
    spark: SparkSession, folder: str, *names: str
) -> tuple[Warehouse, building.Frames]:
    """Build the named models (all by default) and their dependencies in a temporary warehouse.

    Jobs that build all models also read the views afterwards, so full builds stage the trips once and reuse them.
    """
    warehouse = Warehouse.temporary(spark)
    sources = building.read_upstream_sources(Upstream(spark, folder))
    models = resolve_model_dependencies(*names) if names else MODELS
    return warehouse, building.build_models(
        warehouse, sources, models, share_views=not names
    )


def _build_and_read_model(spark: SparkSession, folder: str, name: str) -> DataFrame:
    _, frames = _build_temp_warehouse(spark, folder, name)
    return frames[name]


def _with_merge_action(table: Table, changes: DataFrame) -> DataFrame:
    labelled_df = table.read_labelled(
        changes.select(*table.spec.key, *table.spec.partition_by, "merge_action")
    )
    return labelled_df.fillna({"merge_action": incremental.UNCHANGED})


def ingest_trips_year(
    spark: SparkSession, folder: str, year: int = loading.DEFAULT_YEAR
) -> DataFrame:
    """Ingest one year of raw trip records, partitioned by pickup day, and return the stored table."""
    warehouse = Warehouse.temporary(spark)
    loading.load_trips(Upstream(spark, folder), warehouse, year)
    return warehouse.read(RAW_TRIPS).drop("pickup_day")


def ingest_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the zone lookup without its geometry and return the stored table."""
    warehouse = Warehouse.temporary(spark)
    loading.load_zones(Upstream(spark, folder), warehouse)
    return warehouse.read(RAW_ZONES)


def load_raw_layer(
    spark: SparkSession, folder: str, earlier_year: int = 2022
) -> DataFrame:
    """Load the raw layer for an earlier year, overwrite it with the default year, and return its row counts."""
    upstream = Upstream(spark, folder)
    warehouse = Warehouse.temporary(spark)
    loading.load_raw(upstream, warehouse, earlier_year)
    loading.load_raw(upstream, warehouse)
    return loading.count_raw_rows(warehouse)


def ingest_years_accumulate(
    spark: SparkSession, folder: str, years: Sequence[int] = (2022, 2023, 2022)
) -> DataFrame:
    """Load each year in order, overwriting only that year, and return row counts and amounts by year and day."""
    upstream = Upstream(spark, folder)
    warehouse = Warehouse.temporary(spark)
    for year in years:
        loading.load_trips(upstream, warehouse, year, keep_other_years=True)
    return (
        warehouse.read(RAW_TRIPS)
        .groupBy("data_file_year", "pickup_day")
        .agg(
            count("*").alias("row_count"),
            F.sum("total_amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
        )
    )


def ingest_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load CSV trip files, quarantine malformed lines, and return the loaded rows."""
    warehouse = Warehouse.temporary(spark)
    loading.load_trip_files(Upstream(spark, folder).file_lines(), warehouse)
    return warehouse.read(RAW_FILE_TRIPS).drop("pickup_day")


def stg_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging view of valid trips, deduplicated by trip key."""
    return _build_and_read_model(spark, folder, "stg_trips")


def stg_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging view of zones, deduplicated by ID."""
    return _build_and_read_model(spark, folder, "stg_zones")


def trips_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Return the view of staged trips enriched with ID, labels, speed, tip rate and date parts."""
    return _build_and_read_model(spark, folder, "trips_enriched")


def fct_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the trip fact table, partitioned by day and clustered by borough and payment."""
    return _build_and_read_model(spark, folder, "fct_trips")


def dim_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the zone dimension, including its airport flag."""
    return _build_and_read_model(spark, folder, "dim_zones")


def agg_daily_trip_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the daily metrics table for the dashboard, ordered by date."""
    return _build_and_read_model(spark, folder, "agg_daily_trip_metrics").orderBy(
        "pickup_date"
    )


def agg_zone_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the pickup zone performance table, ordered by revenue descending."""
    return _build_and_read_model(spark, folder, "agg_zone_performance").orderBy(
        desc("total_revenue"), "zone_id"
    )


def run_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build all seven models and report the size of each."""
    _, frames = _build_temp_warehouse(spark, folder)
    return building.describe_models(frames)


def check_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build all models and report the failure count for each declared check."""
    return building.check_models(*_build_temp_warehouse(spark, folder))


def check_failure_details(spark: SparkSession, folder: str) -> DataFrame:
    """Build and check all models, and store the failing rows or values."""
    warehouse, frames = _build_temp_warehouse(spark, folder)
    return building.store_failures(
        warehouse, frames, building.check_models(warehouse, frames)
    )


def check_non_negative_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table and return trips with a negative total, fare or tip."""
    _, frames = _build_temp_warehouse(spark, folder, "fct_trips")
    failures = building.get_check_failures(
        frames, "fct_trips", "non_negative", "amounts"
    )
    return failures.select("trip_id", "total_amount", "fare_amount", "tip_amount")


def build_with_check_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Build with quality gates, skipping every model downstream of a failed check."""
    sources = building.read_upstream_sources(Upstream(spark, folder))
    return build_with_quality_gates(Warehouse.temporary(spark), sources).drop(
        "orphan_rows"
    )


def build_with_declared_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Build with referential integrity checks on zone IDs, so orphan rows block downstream models."""
    sources = building.read_upstream_sources(Upstream(spark, folder))
    return build_with_quality_gates(
        Warehouse.temporary(spark), sources, ZONE_RELATIONSHIPS
    )


def build_from_all_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest records, files, feed and messages, build marts from the deduplicated trips, and return the fact table."""
    return channels.land_and_build(Upstream(spark, folder), Warehouse.temporary(spark))[
        "fct_trips"
    ]


def load_and_build_year(
    spark: SparkSession, folder: str, year: int = loading.DEFAULT_YEAR
) -> DataFrame:
    """Ingest one year, build and check every model, and return the daily metrics table."""
    warehouse = Warehouse.temporary(spark)
    building.load_and_build(Upstream(spark, folder), warehouse, year)
    return warehouse.read(DAILY_METRICS).orderBy("pickup_date")


def model_column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build all models and return a data dictionary with each column's type, description, checks and nulls."""
    _, frames = _build_temp_warehouse(spark, folder)
    return build_data_dictionary(frames)


def fct_merge_late_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into the fact table and return the table with each trip's `merge_action`."""
    warehouse, frames = _build_temp_warehouse(spark, folder, "fct_trips")
    changes = incremental.merge_trips(
        warehouse, Upstream(spark, folder).feed(), frames["stg_zones"]
    )
    return _with_merge_action(warehouse.table(FACT), changes)


def daily_metrics_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed, recompute only the changed days, and return the daily metrics with a `refreshed` flag."""
    warehouse, frames = _build_temp_warehouse(spark, folder, "agg_daily_trip_metrics")
    incremental.merge_trips(
        warehouse, Upstream(spark, folder).feed(), frames["stg_zones"]
    )
    refreshed_days = refreshing.refresh_daily_metrics(warehouse).withColumn(
        "refreshed", lit(True)
    )
    daily_metrics = warehouse.read(DAILY_METRICS).join(
        refreshed_days, "pickup_date", "left"
    )
    return daily_metrics.fillna({"refreshed": False}).orderBy("pickup_date")


def zone_performance_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed and refresh the all-time zone performance table, reading only the changed days."""
    warehouse, frames = _build_temp_warehouse(spark, folder, "fct_trips")
    refreshing.refresh_zone_performance(warehouse)
    incremental.merge_trips(
        warehouse, Upstream(spark, folder).feed(), frames["stg_zones"]
    )
    refreshing.refresh_zone_performance(warehouse)
    return warehouse.read(ZONE_PERFORMANCE).orderBy(desc("total_revenue"), "zone_id")


def fct_apply_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Apply amendments and voids to the fact table and return the amounts of the remaining trips."""
    warehouse, _ = _build_temp_warehouse(spark, folder, "fct_trips")
    corrections.apply_corrections(warehouse, Upstream(spark, folder).corrections())
    return corrections.read_corrected_fact(warehouse).select(
        "trip_id",
        "pickup_date",
        *corrections.AMENDMENT_COLUMN_MAP,
        "tip_pct",
        "correction_id",
    )


def update_all_marts(
    spark: SparkSession,
    folder: str,
    start: date = date(2023, 12, 1),
    end: date = date(2023, 12, 18),
) -> DataFrame:
    """Apply corrections, late-arriving trips, zone revisions and a backfill to the marts, and return the fact table."""
    warehouse, _ = _build_temp_warehouse(
        spark, folder, *[model.name for model in MODELS if model.table]
    )
    update_marts(Upstream(spark, folder), warehouse, start, end)
    return corrections.read_corrected_fact(warehouse)


def corrections_cents_to_dollars(spark: SparkSession, folder: str) -> DataFrame:
    """Return each correction's amounts in dollars, plus its total rounded to whole dollars."""
    return (
        Upstream(spark, folder)
        .corrections()
        .select(
            "correction_id",
            *[
                cents_to_dollars(f"{amount}_cents").alias(f"{amount}_dollars")
                for amount in ("fare", "tip", "total")
            ],
            cents_to_dollars("total_cents", digits=0).alias("total_whole_dollars"),
        )
    )


def dim_zones_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest revisions into the zone dimension and return it with each zone's `merge_action`."""
    warehouse, _ = _build_temp_warehouse(spark, folder, "dim_zones")
    changes = zone_changes.revise_zones(
        warehouse, Upstream(spark, folder).zone_revisions()
    )
    return _with_merge_action(warehouse.table(ZONE_DIMENSION), changes)


def fct_relabel_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Apply zone revisions, update the zone labels in the fact table, and return the changed trips."""
    warehouse, _ = _build_temp_warehouse(spark, folder, "dim_zones", "fct_trips")
    zone_changes.revise_zones(warehouse, Upstream(spark, folder).zone_revisions())
    return zone_changes.relabel_fact(warehouse)


def dim_zones_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the SCD Type 2 zone history, with a validity period for each zone version."""
    upstream = Upstream(spark, folder)
    history = zone_history(stage_zones(upstream.zones()), upstream.zone_revisions())
    return Warehouse.temporary(spark).publish(ZONE_HISTORY, history)
