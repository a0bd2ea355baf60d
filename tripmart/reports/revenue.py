"""Revenue reports. Trips are pre-aggregated before joining or ranking, except in the point-in-time report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    desc,
    first,
    grouping_id,
    isnotnull,
    rank,
    try_divide,
)

from tripmart.functions.columns import null_as_false
from tripmart.functions.exact import to_hundredths, cents_to_money_total
from tripmart.functions.times import month_number, month_start
from tripmart.models.star import in_date_range
from tripmart.operators.joins import look_up
from tripmart.operators.ranking import share_of_total, top_k
from tripmart.reports.measures import (
    PICKUP_MONTH,
    sum_revenue_cents,
    sum_revenue,
    trips,
)
from tripmart.sources.schemas import ROUTE

CUBE_DIMENSIONS = (
    "pickup_year",
    "pickup_borough",
    "payment_type_name",
    "rate_code_name",
)

# Maps each leaderboard to the zone metric that it ranks by.
LEADERBOARD_METRICS = {
    "revenue": "total_revenue",
    "tips": "avg_tip_pct",
    "speed": "avg_speed_mph",
}


def compute_borough_flows(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum trips and revenue by origin and destination borough and airport flag, joining zones to per-route totals."""
    routes = fact.groupBy(*ROUTE).agg(
        trips(), F.sum("passenger_count").alias("passengers"), sum_revenue_cents()
    )
    for column, prefix in zip(ROUTE, ("from", "to")):
        aliases = {"borough": f"{prefix}_borough", "is_airport": f"{prefix}_airport"}
        routes = look_up(routes, column, zones, "zone_id", aliases)
    origin_keys = ["from_borough", "from_airport"]
    return (
        routes.groupBy(*origin_keys, "to_borough", "to_airport")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("passengers").alias("passengers"),
            (F.sum("cents") / 100).alias("revenue"),
        )
        .withColumn("origin_share", share_of_total("trips", origin_keys))
    )


def summarize_zone_slice(
    fact: DataFrame, start: date, end: date, borough: str, payment_type: str
) -> DataFrame:
    """Summarize one borough's pickup zones for a payment type and date range.

    On the stored fact table, the date range prunes partitions; borough and payment filters skip files and row groups.
    """
    return (
        fact.filter(in_date_range(start, end))
        .filter(
            (col("pickup_borough") == borough)
            & (col("payment_type_name") == payment_type)
        )
        .groupBy("pickup_location_id", "pickup_zone_name")
        .agg(
            trips(),
            count_distinct("pickup_date").alias("active_days"),
            sum_revenue(),
            (avg(to_hundredths("tip_pct")) / 100).alias("avg_tip_pct"),
        )
    )


def cube(fact: DataFrame) -> DataFrame:
    """Compute all subtotals over `CUBE_DIMENSIONS`. `rolled_up` is a bitmask of the rolled-up dimensions.

    The cube expands each input row sixteen times, so trips are first aggregated to the finest grain needed.
    """
    base_totals = fact.groupBy(*CUBE_DIMENSIONS, "pickup_location_id").agg(
        trips(),
        sum_revenue_cents(),
        F.sum(to_hundredths("trip_distance")).alias("distance"),
    )
    measures = {
        "trips": F.sum("trips"),
        "revenue": F.sum("cents") / 100,
        "miles": F.sum("distance") / 100,
        "revenue_per_mile": try_divide(F.sum("cents"), F.sum("distance")),
        "pickup_zones": count_distinct("pickup_location_id"),
    }
    return (
        base_totals.cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *[expr.alias(name) for name, expr in measures.items()],
        )
        .select("rolled_up", *CUBE_DIMENSIONS, *measures)
    )


def build_leaderboards(
    zone_performance: DataFrame, top_n: int = 10, min_trips: int = 20
) -> DataFrame:
    """Return the top zones for each of `LEADERBOARD_METRICS`, breaking ties by higher trip count, then lower id."""
    zone_cols = ["zone_id", "zone_name", "borough", "total_trips"]
    scores = (
        zone_performance.filter(col("total_trips") >= min_trips)
        .unpivot(
            zone_cols,
            [col(metric).alias(name) for name, metric in LEADERBOARD_METRICS.items()],
            "board",
            "score",
        )
        .filter(isnotnull("score"))
    )
    ranked = top_k(
        scores, ["board"], [desc("score"), desc("total_trips"), "zone_id"], top_n
    )
    return ranked.select("board", "place", *zone_cols, "score")


def compute_monthly_growth(fact: DataFrame) -> DataFrame:
    """Compute each pickup zone's monthly revenue and rank, with month-over-month and year-over-year comparisons."""
    zone_window = Window.partitionBy("zone_id").orderBy(month_number(*PICKUP_MONTH))

    def lag_by_months(column: str, months: int) -> Column:
        return first(column).over(zone_window.rangeBetween(-months, -months))

    return (
        fact.groupBy(col("pickup_location_id").alias("zone_id"), *PICKUP_MONTH)
        .agg(sum_revenue_cents())
        .withColumn(
            "revenue_rank",
            rank().over(Window.partitionBy(*PICKUP_MONTH).orderBy(desc("cents"))),
        )
        .select(
            "zone_id",
            month_start(*PICKUP_MONTH).alias("month_start"),
            cents_to_money_total("cents").alias("revenue"),
            "revenue_rank",
            try_divide("cents", lag_by_months("cents", 1)).alias("vs_last_month"),
            try_divide("cents", lag_by_months("cents", 12)).alias("vs_last_year"),
            (lag_by_months("revenue_rank", 1) - col("revenue_rank")).alias("rank_gain"),
        )
    )


def find_top_routes(fact: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top routes by revenue per pickup borough and year, with their share of that group's revenue."""
    group_keys = ["pickup_year", "pickup_borough"]
    route_cols = [*ROUTE, "pickup_zone_name", "dropoff_zone_name"]
    routes = (
        fact.groupBy(*group_keys, *route_cols)
        .agg(trips(), sum_revenue_cents())
        .withColumn("revenue_share", share_of_total("cents", group_keys))
    )
    return top_k(
        routes, group_keys, [desc("cents"), desc("trips"), *ROUTE], top_n
    ).select(
        *group_keys,
        "place",
        *route_cols,
        "trips",
        cents_to_money_total("cents").alias("revenue"),
        "revenue_share",
    )


def compute_borough_revenue_as_of(
    fact: DataFrame, zone_history: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue by the pickup zone's point-in-time borough and its current borough."""
    versions = zone_history.selectExpr(
        "zone_id", "valid_from", "valid_to", "borough AS borough_then"
    )
    pickup = col("pickup_datetime")
    is_out_of_range = null_as_false(pickup < col("valid_from")) | null_as_false(
        pickup >= col("valid_to")
    )
    joined = fact.join(
        versions,
        (col("pickup_location_id") == col("zone_id")) & ~is_out_of_range,
        "left",
    )
    return (
        look_up(
            joined,
            "pickup_location_id",
            zone_history.filter("is_current"),
            "zone_id",
            {"borough": "borough_now"},
        )
        .groupBy(*PICKUP_MONTH, "borough_then", "borough_now")
        .agg(trips(), sum_revenue())
    )
