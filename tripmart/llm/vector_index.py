"""A proximity graph over all vectors, built on overlapping cluster shards and searched shard by shard."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    size,
    transform,
    xxhash64,
)

from tripmart.llm.arrays import (
    as_lists,
    run_start_mask,
    flatten_values,
    lengths_to_offsets,
)
from tripmart.llm.components import build_spanning_stars
from tripmart.llm.expressions import array_literal
from tripmart.llm.vector_graph import (
    build_graph,
    fit_centroids,
    find_medoids,
    find_nearest_neighbours,
    range_search,
)
from tripmart.llm.workers import Arrays, add_columns, map_cogroups, map_groups
from tripmart.operators.joins import union_all
from tripmart.sources.scratch import materialize

# Values of `kind` in the search results for a `node`:
LINKS = 0  # the node links to node 64 * `target` + i for each set bit i of `bits`
EDGE = 1  # the node is connected to node `target`; these edges span the connected components
VISIT = 2  # the node's search continues in shard `target`

SAMPLES_PER_CLUSTER = 64
MEDOIDS_PER_SHARD = 8

# The search also traverses points up to this far below the threshold. Only verified matches become links.
RANGE_MARGIN = 0.05

_RESULT_COLUMNS = ("kind", "node", "target", "bits")
_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class GraphSettings:
    """Index build parameters.

    Centroids are fitted on at most `sample_rows` vectors, and their count is capped at a quarter of that
    to bound the broadcast size. Each vector is assigned to its `overlap` nearest clusters. A cluster larger
    than `shard_rows` is split into several shards, all of which are searched. In each of its shards, a
    vector keeps `degree` neighbours, pruned with the factor `alpha`.
    """

    shard_rows: int = 2048
    overlap: int = 2
    degree: int = 24
    alpha: float = 1.2
    sample_rows: int = 131_072


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to zero-padded matrix rows, each scaled by a power of two to avoid overflow when squared."""
    values, offsets = flatten_values(vectors)
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < np.diff(offsets)[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the pairwise cosine similarity between the rows of two matrices, in double precision."""
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


@dataclass(frozen=True)
class VectorIndex:
    """Sharded index. `nodes` has one row per vector; `members` has one per vector and shard, with `neighbours`."""

    nodes: DataFrame
    members: DataFrame
    centres: Broadcast[np.ndarray]
    shards_per_cluster: Column
    shard_rows: int

    @classmethod
    def build(cls, vectors_df: DataFrame, settings: GraphSettings) -> VectorIndex:
        """Index a materialized DataFrame of distinct, finite, non-zero `vector`s. Its columns are kept in `nodes`."""
        vectors_df = vectors_df.withColumn("draw", xxhash64("vector"))
        centroids = vectors_df.sparkSession.sparkContext.broadcast(
            _fit_index_centroids(vectors_df, settings)
        )
        n_clusters, dimension = centroids.value.shape
        assigned_df = _assign_clusters(vectors_df, centroids, settings.overlap)
        sizes = dict(
            assigned_df.select(explode("clusters").alias("cluster"))
            .groupBy("cluster")
            .count()
            .collect()
        )
        shard_counts = array_literal(
            [
                math.ceil(sizes.get(i, 1) / settings.shard_rows)
                for i in range(n_clusters)
            ],
            "long",
        )
        shards = transform(
            "clusters",
            lambda cluster: _shard_id(cluster, pmod("draw", shard_counts[cluster])),
        )
        # Vectors with the same nearest shard get consecutive ids, so links in a dense cluster fill whole 64-bit masks.
        primary_shard = col("shards")[0]
        sorted_df = (
            assigned_df.withColumn("shards", shards)
            .repartition(primary_shard)
            .sortWithinPartitions(primary_shard, "draw")
        )
        nodes_df = materialize(
            sorted_df.withColumn("node", monotonically_increasing_id()).drop(
                "clusters"
            ),
            "nodes",
        )

        def build_shard(shard: pa.Table) -> Arrays:
            shard = shard.sort_by("draw")
            graph = build_graph(
                _l2_normalize(as_matrix(shard["vector"], dimension)),
                settings.degree,
                settings.alpha,
            )
            neighbours = shard["node"].to_numpy()[graph[graph >= 0]]
            return {
                "node": shard["node"],
                "neighbours": as_lists(
                    neighbours, lengths_to_offsets((graph >= 0).sum(axis=1))
                ),
            }

        member_cols = (
            "node",
            "draw",
            "vector",
            "shards",
            explode("shards").alias("shard"),
        )
        shard_graphs_df = map_groups(
            nodes_df.select(*member_cols),
            "shard",
            build_shard,
            "node long, neighbours array<long>",
        )
        merged_neighbours = array_distinct(flatten(collect_list("neighbours")))
        graph_df = shard_graphs_df.groupBy("node").agg(
            merged_neighbours.alias("neighbours")
        )
        members_df = materialize(
            nodes_df.join(graph_df, "node").select(*member_cols, "neighbours"),
            "vector-graph",
        )
        return cls(nodes_df, members_df, centroids, shard_counts, settings.shard_rows)

    @property
    def dimension(self) -> int:
        """The number of elements in the longest indexed vector."""
        return self.centres.value.shape[1]

    def search_all(self, threshold: float, n_probes: int, beam_width: int) -> DataFrame:
        """Run a range search for every node and return the `LINKS` and `EDGE` results.

        Each search starts in the shards of the `n_probes` nearest clusters. A matched node's adjacency list
        spans all of its shards, so the search continues in those until it reaches no unvisited shards.
        """
        cluster = col("cluster")
        visits_df = (
            _assign_clusters(self.nodes, self.centres, n_probes)
            .select("node", explode("clusters").alias("cluster"))
            .withColumn(
                "part", explode(sequence(lit(0), self.shards_per_cluster[cluster] - 1))
            )
            .select("node", _shard_id(cluster, col("part")).alias("shard"))
        )
        visit_dfs = [materialize(visits_df, "visits")]
        result_dfs = []
        while not result_dfs or not visit_dfs[-1].isEmpty():
            result_dfs.append(
                materialize(
                    self._search(visit_dfs[-1], threshold, beam_width), "findings"
                )
            )
            frontier_df = (
                result_dfs[-1]
                .where(col("kind") == VISIT)
                .select("node", col("target").alias("shard"))
            )
            visit_dfs.append(
                materialize(
                    frontier_df.distinct().join(
                        union_all(visit_dfs), frontier_df.columns, "anti"
                    ),
                    "visits",
                )
            )
        return union_all(result_dfs).where(col("kind") != VISIT)

    def _search(
        self, visits_df: DataFrame, threshold: float, beam_width: int
    ) -> DataFrame:
        """Run one search round, replicating hot shards so that each replica handles a bounded block of queries."""
        dimension = self.dimension
        block_counts_df = visits_df.groupBy("shard").agg(
            ceil(count("*") / (2 * self.shard_rows)).alias("blocks")
        )
        queries_df = visits_df.join(block_counts_df, "shard").join(self.nodes, "node")
        queries_df = queries_df.select(
            "shard", pmod(xxhash64("draw"), "blocks").alias("block"), "node", "vector"
        )
        block_ids = explode(sequence(lit(0), col("blocks") - 1))
        members_df = self.members.join(block_counts_df, "shard").withColumn(
            "block", block_ids
        )

        def search_block(shard: pa.Table, queries: pa.Table) -> Arrays:
            results = (
                _search_shard(
                    shard.sort_by("draw"), queries, dimension, threshold, beam_width
                )
                if len(shard)
                else ()
            )
            return dict(
                zip(
                    _RESULT_COLUMNS,
                    np.hstack(
                        [np.zeros((len(_RESULT_COLUMNS), 0), np.int64), *results]
                    ),
                )
            )

        schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
        return map_cogroups(
            members_df, queries_df, ["shard", "block"], search_block, schema
        )


def _fit_index_centroids(vectors_df: DataFrame, settings: GraphSettings) -> np.ndarray:
    """Fit centroids on a sample, choosing the cluster count so that an average cluster fills half a shard."""
    n_rows, dimension = vectors_df.agg(
        count("*"), coalesce(F.max(size("vector")), lit(1))
    ).first()
    n_clusters = max(
        1,
        min(
            math.ceil(2 * settings.overlap * n_rows / settings.shard_rows),
            settings.sample_rows // 4,
        ),
    )
    sample_size = min(settings.sample_rows, SAMPLES_PER_CLUSTER * n_clusters)
    sampled_df = vectors_df.where(
        pmod(xxhash64("draw"), lit(max(1, n_rows // (2 * sample_size)))) == 0
    )
    sample = sampled_df.orderBy("draw").limit(sample_size).select("vector").toArrow()
    return fit_centroids(
        _l2_normalize(as_matrix(sample["vector"], dimension)), n_clusters
    )


def _assign_clusters(
    vectors_df: DataFrame, centroids: Broadcast[np.ndarray], k: int
) -> DataFrame:
    def assign_batch(vectors: pa.Array) -> Arrays:
        nearest = find_nearest_neighbours(
            _l2_normalize(as_matrix(vectors, centroids.value.shape[1])),
            centroids.value,
            k,
        )
        return {
            "clusters": as_lists(
                nearest.ravel(), np.arange(len(nearest) + 1) * nearest.shape[1]
            )
        }

    return add_columns(vectors_df, assign_batch, "clusters array<int>", "vector")


def _shard_id(cluster: Column, part: Column) -> Column:
    return shiftleft(cluster.cast("long"), 32) + part


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _search_shard(
    shard: pa.Table,
    queries: pa.Table,
    dimension: int,
    threshold: float,
    beam_width: int,
) -> Iterator[np.ndarray]:
    """Search from the medoids and each query's own node (if in this shard), verify matches, and yield results."""
    nodes = shard["node"].to_numpy()
    vectors = as_matrix(shard["vector"], dimension)
    points = _l2_normalize(vectors)
    get_row_indices = pd.Index(nodes).get_indexer
    neighbours, offsets = flatten_values(shard["neighbours"])
    graph = np.full((len(nodes), np.diff(offsets).max()), -1)
    graph[np.arange(graph.shape[1]) < np.diff(offsets)[:, None]] = get_row_indices(
        neighbours
    )
    graph = np.sort(graph, axis=1)[:, -(graph >= 0).sum(axis=1).max() :]
    medoids = find_medoids(points, MEDOIDS_PER_SHARD)
    shard_ids, inverse_idx = np.unique(
        flatten_values(shard["shards"])[0], return_inverse=True
    )
    is_member = np.zeros((len(nodes), len(shard_ids)), np.float32)
    np.put_along_axis(is_member, inverse_idx.reshape(len(nodes), -1), 1, axis=1)

    for batch in queries.sort_by("node").to_batches(_QUERY_BATCH_SIZE):
        query_nodes = batch["node"].to_numpy()
        query_vectors = as_matrix(batch["vector"], dimension)
        entry_points = np.column_stack(
            [np.tile(medoids, (len(query_nodes), 1)), get_row_indices(query_nodes)]
        )
        matches = range_search(
            points,
            graph,
            _l2_normalize(query_vectors),
            entry_points,
            threshold - RANGE_MARGIN,
            beam_width,
        )
        matches &= query_nodes[:, None] != nodes
        rows = np.flatnonzero(matches.any(axis=1))
        cols = np.flatnonzero(matches.any(axis=0))
        matches = matches[np.ix_(rows, cols)] & (
            cosine_similarity(query_vectors[rows], vectors[cols]) >= threshold
        )
        query_nodes = query_nodes[rows]
        target_nodes = nodes[cols]
        yield _encode_link_bitmasks(query_nodes, target_nodes, matches)
        yield _encode_link_bitmasks(target_nodes, query_nodes, matches.T)
        query_idx, target_idx = np.nonzero(matches)
        yield _stack_results(
            EDGE,
            *build_spanning_stars(query_nodes[query_idx], target_nodes[target_idx]),
        )
        query_idx, shard_idx = np.nonzero(matches.astype(np.float32) @ is_member[cols])
        yield _stack_results(VISIT, query_nodes[query_idx], shard_ids[shard_idx])


def _encode_link_bitmasks(
    source_nodes: np.ndarray, target_nodes: np.ndarray, matches: np.ndarray
) -> np.ndarray:
    order = np.argsort(target_nodes)
    word_idx, bit_idx = np.divmod(target_nodes[order], 64)
    run_starts = np.flatnonzero(run_start_mask(word_idx))
    masks = np.bitwise_or.reduceat(
        matches[:, order].astype(np.int64) << bit_idx, run_starts, axis=1
    )
    rows, cols = np.nonzero(masks)
    return _stack_results(
        LINKS, source_nodes[rows], word_idx[run_starts[cols]], masks[rows, cols]
    )


def _stack_results(
    kind: int, nodes: np.ndarray, targets: np.ndarray, bits: np.ndarray | int = 0
) -> np.ndarray:
    return np.stack(np.broadcast_arrays(kind, nodes, targets, bits))
