"""Modularity-based community detection using parallel Louvain-style node moves and community merges."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, pmod, when, xxhash64

from tripmart.graphs.edges import (
    ENDPOINT_COLUMNS,
    symmetrize_edges,
    contract_by_label,
    relabel,
)
from tripmart.operators.dedup import keep_first
from tripmart.sources.scratch import materialize

# Moving all nodes at once would make neighbours oscillate between each other's communities.
_MOVE_PERCENT = 70

# A node's gain is its edge weight to a community minus the weight expected under the null model.
_BEST_MOVES_SQL = """
WITH volumes AS (
    SELECT label, sum(degree) AS volume FROM {members} GROUP BY label
),
offers AS (
    SELECT node AS target, label, volume FROM {members} JOIN volumes USING (label)
),
options AS (
    SELECT source AS node, degree, label, volume, sum(weight) AS tie, bool_or(source = target) AS stays
    FROM {links} JOIN offers USING (target)
    GROUP BY ALL
)
SELECT node, degree,
       max_by(label, stays) AS label, max_by(volume, stays) AS volume, max_by(tie, stays) AS tie,
       max_by(label, struct(tie - degree * ((volume - if(stays, degree, 0)) / {total}), stays, label)) AS favourite
FROM options
GROUP BY node, degree
"""


@dataclass(frozen=True)
class _CommunityAssignment:
    """The current `label` and highest-gain label (`favourite`) of each `node`, plus the overall modularity."""

    nodes: DataFrame
    modularity: float


def detect_communities(edges_df: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Return the community `label` and `degree` of each `node` in a weighted graph without self-loops.

    Edge direction is ignored. Nodes move to the neighbouring community with the highest modularity
    gain. When that stalls, communities merge in pairs. The search stops when both phases together
    improve modularity by less than `min_gain`. Each community is labelled with its lowest node ID.
    The result is deterministic because the nodes that move in each step are selected by hash.
    """
    graph = _Graph.of(edges_df)
    singletons_df = graph.links.filter(col("source") == col("target"))
    singletons_df = singletons_df.selectExpr(
        "source AS node", "source AS label", "degree"
    )
    if not graph.total:
        return singletons_df

    best = graph.assess(singletons_df)
    for step in count():
        target_modularity = best.modularity + min_gain
        best = _max_by_modularity(best, graph.assess(_move_nodes(best.nodes, step)))
        if best.modularity < target_modularity:
            best = _max_by_modularity(best, graph.assess(graph.merge_pairs(best.nodes)))
        if best.modularity < target_modularity:
            break

    community_ids_df = best.nodes.groupBy("label").agg(F.min("node").alias("name"))
    return best.nodes.join(community_ids_df, "label").select(
        "node", col("name").alias("label"), "degree"
    )


def _max_by_modularity(
    current: _CommunityAssignment, proposed: _CommunityAssignment
) -> _CommunityAssignment:
    return proposed if proposed.modularity > current.modularity else current


def _move_nodes(nodes_df: DataFrame, step: int) -> DataFrame:
    should_move = pmod(xxhash64("node", lit(f"step {step}")), lit(100)) < _MOVE_PERCENT
    return nodes_df.select(
        "node",
        when(should_move, col("favourite")).otherwise(col("label")).alias("label"),
        "degree",
    )


@dataclass(frozen=True)
class _Graph:
    """Symmetric edges, each with the `degree` of its source node, and the sum of all degrees."""

    links: DataFrame
    total: int

    @classmethod
    def of(cls, edges_df: DataFrame) -> _Graph:
        """Build the graph, adding zero-weight self-loops so a node's current community is always a candidate."""
        links_df = materialize(
            symmetrize_edges(edges_df)
            .groupBy(*ENDPOINT_COLUMNS)
            .agg(F.sum("weight").alias("weight")),
            "links",
        )
        degrees_df = links_df.groupBy("source").agg(F.sum("weight").alias("degree"))
        with_self_loops_df = links_df.union(
            degrees_df.select("source", "source", lit(0))
        ).join(degrees_df, "source")
        return cls(
            materialize(with_self_loops_df, "links"),
            links_df.agg(F.sum("weight")).first()[0] or 0,
        )

    def assess(self, members_df: DataFrame) -> _CommunityAssignment:
        """Compute the modularity and each node's best move from (`node`, `label`, `degree`) rows."""
        moves_df = members_df.sparkSession.sql(
            _BEST_MOVES_SQL, members=members_df, links=self.links, total=self.total
        )
        nodes_df = materialize(moves_df, "grouping")
        internal_weight, squared_volume_sum = nodes_df.selectExpr(
            "sum(tie)", "sum(CAST(degree AS DECIMAL(38)) * volume)"
        ).first()
        return _CommunityAssignment(
            nodes_df,
            (internal_weight * self.total - int(squared_volume_sum)) / self.total**2,
        )

    def merge_pairs(self, nodes_df: DataFrame) -> DataFrame:
        """Merge communities that are mutual best matches. Pairs are disjoint, so every merge improves modularity."""
        community_edges_df = contract_by_label(self.links, nodes_df).filter(
            col("source") != col("target")
        )
        community_edges_df = community_edges_df.groupBy(*ENDPOINT_COLUMNS).agg(
            F.sum("weight").alias("weight")
        )
        volumes_df = nodes_df.select("label", "volume").distinct()
        for endpoint in ENDPOINT_COLUMNS:
            community_edges_df = community_edges_df.join(
                volumes_df.toDF(endpoint, f"{endpoint}_volume"), endpoint
            )
        loss = col("source_volume").cast("double") * col(
            "target_volume"
        ) / self.total - col("weight")
        best_matches_df = keep_first(
            community_edges_df.select(*ENDPOINT_COLUMNS, loss.alias("loss")).filter(
                col("loss") < 0
            ),
            ["source"],
            ["loss"],
        )
        pairs_df = best_matches_df.groupBy(
            greatest(*ENDPOINT_COLUMNS).alias("node"),
            least(*ENDPOINT_COLUMNS).alias("label"),
        ).count()
        return relabel(
            nodes_df.select("node", "label", "degree"),
            pairs_df.filter(col("count") == 2),
        )
