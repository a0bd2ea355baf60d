"""Report queries that take a data folder: a built warehouse or a folder of upstream tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.aggregates import zone_performance
from tripmart.models.layers import Layers
from tripmart.reports import demand, estimates, payments, revenue, travel
from tripmart.sources.tables import Warehouse


def star_join_borough_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trips and revenue by origin and destination borough and airport flag."""
    layers = Layers(spark, folder)
    return revenue.compute_borough_flows(layers.fact(), layers.zones())


def fact_slice_report(
    spark: SparkSession,
    folder: str,
    start: date = date(2023, 7, 1),
    end: date = date(2023, 10, 1),
    borough: str = "Queens",
    payment: str = "Credit card",
) -> DataFrame:
    """Summarize one borough's zones for a payment type, reading only the partitions from `start` up to `end`."""
    return revenue.summarize_zone_slice(
        Layers(spark, folder).stored_fact(), start, end, borough, payment
    )


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trips and revenue by year, borough, payment type and rate code, with all subtotals."""
    return revenue.cube(Layers(spark, folder).fact())


def zone_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten zones by revenue, by tip rate and by average speed."""
    return revenue.build_leaderboards(zone_performance(Layers(spark, folder).fact()))


def zone_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's monthly revenue and rank, with month-over-month and year-over-year comparisons."""
    return revenue.compute_monthly_growth(Layers(spark, folder).fact())


def top_routes_per_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five routes by revenue per pickup borough and year."""
    return revenue.find_top_routes(Layers(spark, folder).fact())


def revenue_by_borough_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly revenue by each zone's borough as of pickup time and its current borough."""
    layers = Layers(spark, folder)
    return revenue.compute_borough_revenue_as_of(layers.fact(), layers.zone_history())


def payment_mix_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the payment mix per month and borough, with one column per payment type."""
    return payments.compute_payment_mix(Layers(spark, folder).fact())


def tip_rate_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of card tip rates per borough, in bins of five percentage points."""
    return payments.compute_tip_histogram(Layers(spark, folder).fact())


def daily_calendar_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled daily series with a seven-day moving average, year-to-date revenue and prior-year trips."""
    return demand.compute_daily_trends(Layers(spark, folder).fact())


def hourly_demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each borough's trip count and median speed by day of week and hour."""
    return demand.compute_hourly_profile(Layers(spark, folder).fact())


def route_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Build the origin-destination matrix with travel time percentiles and the rush-hour slowdown."""
    return travel.compute_route_percentiles(Layers(spark, folder).fact())


def airport_trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize monthly traffic to and from each airport."""
    layers = Layers(spark, folder)
    return travel.compute_airport_traffic(layers.fact(), layers.zones())


def approx_top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the three most frequent destinations of each pickup zone."""
    return estimates.estimate_top_destinations(Layers(spark, folder).fact())


def approx_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of `total_amount` per month and borough."""
    return estimates.estimate_price_quantiles(Layers(spark, folder).fact())


def approx_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily route sketches and use them to estimate the distinct route count per day, month and year."""
    sketches = estimates.build_daily_route_sketches(Layers(spark, folder).fact())
    return estimates.estimate_distinct_routes(
        Warehouse.temporary(spark).publish(estimates.ROUTE_SKETCHES, sketches)
    )


def stratified_trip_sample(
    spark: SparkSession, folder: str, one_in: int = 100
) -> DataFrame:
    """Write a deterministic sample of the fact table and return its trips with their strata and weights."""
    sample = estimates.sample_trips(Layers(spark, folder).fact(), one_in)
    stored = Warehouse.temporary(spark).publish(estimates.TRIP_SAMPLE, sample)
    return stored.select(
        "trip_id", *estimates.MONTH_AND_BOROUGH, "total_amount", "sample_weight"
    )
