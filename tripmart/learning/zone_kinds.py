"""Kinds of zones, told apart by the hours at which their trips start."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from tripmart.operators.convergence import require_convergence
from tripmart.sources.scratch import materialize

ZONE_COLUMN = "pickup_location_id"
HOURS_PER_DAY = 24

# The starting centres depend on how rows are dealt out, so this must not vary with the cluster's size.
_NUM_PARTITIONS = 4
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 1_000


def cluster_zones(fact: DataFrame, kinds: int = 4, min_trips: int = 20) -> DataFrame:
    """Cluster the zones' hourly profiles by k-means. A cluster is named after its lowest zone id."""
    profiles = materialize(
        compute_hourly_profiles(fact).filter(col("trips") >= min_trips), "profiles"
    )
    members = _assign_clusters(profiles, kinds).select(
        ZONE_COLUMN, "trips", "kind", posexplode("profile").alias("hour", "share")
    )
    centres = members.groupBy("kind", "hour").agg(
        avg("share").alias("centre"), F.min(ZONE_COLUMN).alias("cluster_id")
    )
    return (
        members.join(centres, ["kind", "hour"])
        .groupBy(ZONE_COLUMN, "trips", "cluster_id")
        .agg(F.sum((col("share") - col("centre")) ** 2).alias("squared_distance"))
    )


def compute_hourly_profiles(fact: DataFrame) -> DataFrame:
    """Each pickup zone's `trips` and its `profile`: the share of them in each hour of the day."""
    all_hours = sequence(lit(0), lit(HOURS_PER_DAY - 1))
    shares = transform(
        all_hours, lambda hour: zeroifnull(try_element_at("hours", hour)) / col("trips")
    )
    return (
        fact.groupBy(ZONE_COLUMN, "pickup_hour")
        .count()
        .groupBy(ZONE_COLUMN)
        .agg(
            F.sum("count").alias("trips"),
            map_from_entries(collect_list(struct("pickup_hour", "count"))).alias(
                "hours"
            ),
        )
        .select(ZONE_COLUMN, "trips", shares.alias("profile"))
    )


def _assign_clusters(profiles: DataFrame, kinds: int) -> DataFrame:
    """Add `kind` from the best of several runs, each continued until no zone changes its cluster."""
    if profiles.isEmpty():
        return profiles.withColumn("kind", lit(0))
    profiles = profiles.withColumn("features", array_to_vector(col("profile")))
    dealt = profiles.repartition(_NUM_PARTITIONS, ZONE_COLUMN).sortWithinPartitions(
        ZONE_COLUMN
    )
    # Only the row solver copes with fewer distinct profiles than clusters.
    k_means = KMeans(
        predictionCol="kind", k=kinds, tol=0.0, maxIter=_MAX_ITERATIONS, solver="row"
    )
    runs = [k_means.setSeed(seed).fit(dealt) for seed in _SEEDS]
    require_convergence(
        "K-means", max(run.summary.numIter for run in runs), _MAX_ITERATIONS
    )
    return min(runs, key=lambda run: run.summary.trainingCost).transform(profiles)
