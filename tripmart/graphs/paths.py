"""All-pairs shortest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripmart.functions.exact import int_div
from tripmart.graphs.edges import ENDPOINT_COLUMNS
from tripmart.sources.scratch import materialize

# Path length is encoded as cost * _HOP_RANGE + hops, so one integer orders paths by cost, then by hops.
_HOP_RANGE = 2**24


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Find the minimum `cost` from each `source` to every other reachable `target`, and the fewest `hops` at that cost.

    Expects at most one edge per ordered pair, with a positive integer `cost`. The hop limit doubles
    each iteration: a shortest path of n + 1 to 2n hops is a shortest path of exactly n hops followed
    by an already known path, so only paths of exactly n hops are extended.
    """
    num_partitions = edges_df.sparkSession.sparkContext.defaultParallelism
    hops = col("length") % _HOP_RANGE
    paths_df = materialize(
        edges_df.select(
            *ENDPOINT_COLUMNS,
            (col("cost").cast("bigint") * _HOP_RANGE + 1).alias("length"),
        ),
        "paths",
    )
    max_hops = 1
    while not (frontier_df := paths_df.filter(hops == max_hops)).isEmpty():
        # Repartition explicitly: the join fans out heavily, so its input size is a poor guide to parallelism.
        extended_df = (
            frontier_df.toDF("source", "via", "first_part")
            .repartition(num_partitions, "source")
            .join(paths_df.toDF("via", "target", "second_part"), "via")
            .filter(col("source") != col("target"))
            .select(*ENDPOINT_COLUMNS, col("first_part") + col("second_part"))
        )
        paths_df = materialize(
            paths_df.union(extended_df)
            .groupBy(*ENDPOINT_COLUMNS)
            .agg(F.min("length").alias("length")),
            "paths",
        )
        max_hops *= 2
    return paths_df.select(
        *ENDPOINT_COLUMNS,
        int_div(col("length"), _HOP_RANGE).alias("cost"),
        hops.cast("int").alias("hops"),
    )
