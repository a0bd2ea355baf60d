"""Fleet query entry points. Each reads from a built warehouse or a directory of upstream tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.fleet import load, matching, network, sizing
from tripmart.models.layers import Layers


def zone_hourly_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return arrivals minus departures per zone and hour, with a daily running total."""
    return load.compute_hourly_net_flow(Layers(spark, folder).fact())


def peak_concurrent_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's peak concurrent trips, the time of the peak, and the hours driven."""
    return load.compute_daily_peak_concurrency(Layers(spark, folder).fact())


def next_pickup_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean wait between a dropoff and the next pickup in the same zone."""
    return matching.compute_pickup_waits(Layers(spark, folder).fact())


def poolable_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Count the trips per route that could have shared a cab with another departing within five minutes."""
    return matching.count_poolable_pairs(Layers(spark, folder).fact())


def minimum_fleet_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum fleet size per day, assuming cabs wait up to an hour in their dropoff zone."""
    return sizing.compute_min_fleet_size(Layers(spark, folder).fact())


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score zones by PageRank: the long-run location distribution of a cab that keeps taking fares."""
    return network.compute_zone_pagerank(Layers(spark, folder).fact())


def zone_fastest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fastest path between each pair of zones over frequently travelled routes."""
    return network.find_fastest_paths(Layers(spark, folder).fact())


def zone_flow_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Group zones into service areas that reflect trip flows better than borough boundaries do."""
    return network.detect_service_areas(Layers(spark, folder).fact())
