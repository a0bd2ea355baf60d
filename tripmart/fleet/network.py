"""Zone network analysis. Trips are aggregated to one edge per route before any graph algorithm runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tripmart.graphs.communities import detect_communities
from tripmart.graphs.edges import ENDPOINT_COLUMNS
from tripmart.graphs.paths import shortest_paths
from tripmart.graphs.walks import stationary_distribution
from tripmart.operators.quantiles import percentile, value_counts
from tripmart.sources.schemas import ROUTE
from tripmart.sources.scratch import materialize


def compute_zone_pagerank(fact_df: DataFrame) -> DataFrame:
    """Compute each zone's trip-weighted PageRank, along with its departure and arrival counts."""
    routes_df = materialize(_build_weighted_edges(_as_edges(fact_df)), "routes")
    scores_df = stationary_distribution(routes_df)
    for endpoint, count_col in zip(ENDPOINT_COLUMNS, ("departures", "arrivals")):
        scores_df = scores_df.join(
            routes_df.groupBy(col(endpoint).alias("node")).agg(
                F.sum("weight").alias(count_col)
            ),
            "node",
            "left",
        )
    return scores_df.fillna(0).withColumnRenamed("node", "location_id")


def find_fastest_paths(fact_df: DataFrame, min_trips: int = 3) -> DataFrame:
    """Find the fastest paths between zones, using the median duration of routes with at least `min_trips` trips."""
    legs_df = (
        value_counts(
            _get_inter_zone_edges(fact_df), ENDPOINT_COLUMNS, "trip_duration_minutes"
        )
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(
            percentile("trip_duration_minutes", 50).alias("cost"),
            F.sum("frequency").alias("trips"),
        )
        .filter(col("trips") >= min_trips)
    )
    legs_df = materialize(legs_df.drop("trips"), "legs")
    return (
        shortest_paths(legs_df)
        .toDF("from_id", "to_id", "minutes", "legs")
        .join(
            legs_df.toDF("from_id", "to_id", "direct_minutes"),
            ["from_id", "to_id"],
            "left",
        )
    )


def detect_service_areas(fact_df: DataFrame) -> DataFrame:
    """Cluster zones into communities with dense internal traffic, each identified by its lowest zone ID."""
    return detect_communities(
        _build_weighted_edges(_get_inter_zone_edges(fact_df))
    ).toDF("location_id", "community_id", "trip_ends")


def _as_edges(fact_df: DataFrame) -> DataFrame:
    return fact_df.withColumnsRenamed(dict(zip(ROUTE, ENDPOINT_COLUMNS)))


def _get_inter_zone_edges(fact_df: DataFrame) -> DataFrame:
    return _as_edges(fact_df).filter(col("source") != col("target"))


def _build_weighted_edges(trips_df: DataFrame) -> DataFrame:
    return trips_df.groupBy(*ENDPOINT_COLUMNS).agg(count("*").alias("weight"))
