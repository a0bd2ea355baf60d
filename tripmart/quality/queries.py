"""Data quality audits and monitors that take a data folder: a built warehouse or a folder of upstream tables.

The fare total and trip file audits require upstream tables, as the raw layer doesn't retain everything they read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.layers import Layers
from tripmart.models.staging import TripValidationRules, stage_trips
from tripmart.quality import fact_audits, raw_audits, staging_audits
from tripmart.quality.freshness import check_freshness
from tripmart.quality.near_duplicates import find_near_duplicates
from tripmart.sources.tables import Warehouse
from tripmart.sources.upstream import Upstream

FIRST_NOONS_OF_2024 = tuple(datetime(2024, 1, day, 12) for day in (1, 2, 3))


def source_freshness(
    spark: SparkSession,
    folder: str,
    checked_at: Sequence[datetime] = FIRST_NOONS_OF_2024,
) -> DataFrame:
    """Check whether the latest pickup is more than 24 or 48 hours old at each `checked_at` timestamp."""
    return check_freshness(Layers(spark, folder).raw_trips(), checked_at)


def check_raw_trip_keys_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find trip keys that occur more than once, as exact duplicates or conflicting versions."""
    return raw_audits.find_duplicate_trip_keys(Layers(spark, folder).raw_trips())


def check_accepted_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find vendor, rate, payment and borough values that are not in their accepted lists."""
    layers = Layers(spark, folder)
    trip_failures = raw_audits.find_unaccepted_values(
        layers.raw_trips(), raw_audits.TRIP_CODE_CHECKS
    )
    return trip_failures.unionByName(
        raw_audits.find_unaccepted_values(
            layers.raw_zones(), raw_audits.ZONE_CODE_CHECKS
        )
    )


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the null count, cardinality and range of every trip column per file year."""
    return raw_audits.profile_columns(Layers(spark, folder).raw_trips())


def fare_total_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count records whose total differs from the sum of their charges, by vendor and file month."""
    return raw_audits.reconcile_total_amounts(
        Upstream(spark, folder).trips_with_airport_fee()
    )


def trip_file_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each trip file's missing and extra header columns and its loaded and failed line counts."""
    return raw_audits.audit_trip_files(Upstream(spark, folder).file_lines())


def quarantine_rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Write every raw record that staging drops to the quarantine table, with the reason, and return the table."""
    rejected = staging_audits.find_rejected_trips(Layers(spark, folder).raw_trips())
    return Warehouse.temporary(spark).publish(staging_audits.REJECTED_TRIPS, rejected)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each monthly file's row count and total amount into invalid, duplicate and kept."""
    return staging_audits.reconcile_files(Layers(spark, folder).raw_trips())


def vendor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count kept records, and rejected records by reason, per vendor and file month."""
    return staging_audits.score_vendors(Layers(spark, folder).raw_trips())


def misfiled_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how late or early trips are filed, which determines the lookback window for a refresh."""
    return staging_audits.compute_filing_delays(
        stage_trips(Layers(spark, folder).raw_trips())
    )


def reversal_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match reversals to the charges they cancel and flag charges that still count as revenue."""
    return staging_audits.match_reversals(Layers(spark, folder).raw_trips())


def daily_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue before and after subtracting reversed charges."""
    return staging_audits.compute_net_revenue(Layers(spark, folder).raw_trips())


def fact_build_diff(
    spark: SparkSession,
    folder: str,
    max_minutes: int = 59,
    require_passengers: bool = False,
) -> DataFrame:
    """Return the fact rows that a change to the validation rules would add, remove or modify."""
    layers = Layers(spark, folder)
    candidate_rules = TripValidationRules(max_minutes, require_passengers)
    return staging_audits.compute_rule_change_impact(
        layers.raw_trips(), layers.zones(), candidate_rules
    )


def check_zone_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact table location ids missing from the zone dimension, with their trip counts and revenue."""
    layers = Layers(spark, folder)
    return fact_audits.find_unlisted_zones(layers.fact(), layers.zones())


def fare_outliers_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Find trips whose fare is a high outlier for their route and rate code."""
    fares = Layers(spark, folder).fact_columns(
        "trip_id", *fact_audits.FARE_GROUP_KEYS, "fare_amount"
    )
    return fact_audits.find_fare_outliers(fares)


def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find days with no trips or an unusually low or high trip count."""
    return fact_audits.detect_volume_anomalies(Layers(spark, folder).fact())


def monthly_metric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure month-over-month drift in distance, duration and price."""
    return fact_audits.compute_metric_drift(Layers(spark, folder).fact())


def near_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate trips resent with timestamps up to ten seconds apart due to clock drift."""
    return find_near_duplicates(Layers(spark, folder).fact())
