"""Connected components of a similarity graph, computed by iterative, batched edge contraction."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, xxhash64

from tripmart.graphs.edges import ENDPOINT_COLUMNS, contract_by_label, relabel
from tripmart.llm.arrays import splitmix64
from tripmart.llm.partitioning import salted_join
from tripmart.llm.workers import Arrays, map_groups
from tripmart.sources.scratch import materialize


def build_spanning_stars(
    sources: np.ndarray, targets: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node and its component's root, the node with the lowest seeded hash.

    These pairs preserve the connectivity of the input edges using only one pair per node.
    """
    nodes, endpoint_indices = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    order = np.argsort(splitmix64(splitmix64(nodes) + np.uint64(seed)))
    nodes = nodes[order]
    left, right = np.argsort(order)[endpoint_indices].reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return nodes, nodes[parent]


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, value_col: str, edges_per_task: int = 500_000
) -> DataFrame:
    """Add `minimum`, the smallest value of `value_col` in each node's connected component.

    `node` IDs are 64-bit integers, and edges between `source` and `target` are undirected. Each task
    processes at most about `edges_per_task` edges, regardless of component size.
    """
    labels = _label_components(
        materialize(edges.select(*ENDPOINT_COLUMNS), "edges"), edges_per_task, step=0
    )
    labelled = nodes.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
    labelled = materialize(labelled, "components")
    minima = labelled.groupBy("label").agg(F.min(value_col).alias("minimum"))
    return salted_join(labelled, minima, "label", spread_by="node").drop("label")


def _label_components(edges: DataFrame, edges_per_task: int, step: int) -> DataFrame:
    """Partition the edges, label each node with its lowest-hash local root, and recurse on the contracted graph."""

    def label_partition(partition: pa.Table) -> Arrays:
        nodes, roots = build_spanning_stars(
            partition["source"].to_numpy(), partition["target"].to_numpy(), step
        )
        root_hashes = splitmix64(splitmix64(roots) + np.uint64(step)) >> 1
        return {"node": nodes, "label": roots, "draw": root_hashes.astype(np.int64)}

    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    partitioned = edges.withColumn(
        "share", pmod(xxhash64(*ENDPOINT_COLUMNS), lit(num_partitions))
    )
    candidate_labels = map_groups(
        partitioned, "share", label_partition, "node long, label long, draw long"
    )
    labels = candidate_labels.groupBy("node").agg(
        min_by("label", "draw").alias("label")
    )
    if num_partitions == 1:
        return labels
    labels = materialize(labels, "labels")
    remaining_edges = (
        contract_by_label(edges, labels)
        .filter(col("source") != col("target"))
        .distinct()
    )
    return relabel(
        labels,
        _label_components(
            materialize(remaining_edges, "edges"), edges_per_task, step + 1
        ),
    )
