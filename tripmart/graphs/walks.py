"""PageRank: the stationary distribution of a random walk with teleportation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, substr, try_divide, when

from tripmart.graphs.edges import ENDPOINT_COLUMNS
from tripmart.operators.convergence import NotConvergedError
from tripmart.sources.scratch import materialize

_STEPS_PER_CONVERGENCE_CHECK = 10

# Node names are prefixed to form state IDs, reserving the empty string for the teleport state.
_NODE_PREFIX = "="
_TELEPORT_STATE = ""


def stationary_distribution(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank `score` of each `node` by power iteration. Node IDs are strings.

    With probability `damping` the walk follows an edge, chosen by `weight`. Otherwise, and always
    at a dangling node, it teleports to a random node. Teleports pass through an auxiliary state, so each
    iteration is a single join and sum; dropping that state and renormalising gives the same scores.
    """
    transitions = materialize(_build_transitions(edges, damping), "moves")
    ranks = transitions.filter(col("source") == _TELEPORT_STATE).selectExpr(
        "target AS source", "chance AS share"
    )
    # Each iteration multiplies the error by at most `damping`, which bounds the iteration count.
    max_iterations = math.log(tolerance / 4) / math.log(damping)
    for _ in range(math.ceil(max_iterations / _STEPS_PER_CONVERGENCE_CHECK)):
        ranks = materialize(
            _run_power_iterations(ranks, transitions, _STEPS_PER_CONVERGENCE_CHECK),
            "shares",
        )
        if (
            _l1_distance(ranks, _run_power_iterations(ranks, transitions, 1))
            <= tolerance
        ):
            break
    else:
        raise NotConvergedError(
            f"rounding errors keep the walk from settling within {tolerance}"
        )
    nodes = ranks.filter(col("source") != _TELEPORT_STATE)
    score = col("share") / nodes.agg(F.sum("share")).scalar()
    return nodes.select(
        substr("source", lit(len(_NODE_PREFIX) + 1)).alias("node"), score.alias("score")
    )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Return the transition probability (`chance`) from state `source` to state `target`."""
    teleport = lit(_TELEPORT_STATE)
    edges = edges.withColumns(
        {endpoint: concat(lit(_NODE_PREFIX), endpoint) for endpoint in ENDPOINT_COLUMNS}
    )
    nodes = (
        edges.select("source", "weight")
        .union(edges.select("target", lit(0)))
        .groupBy("source")
        .agg(F.sum("weight").alias("outflow"))
    )
    node_count = nodes.agg(count("*").alias("nodes"))
    edge_probability = damping * col("weight") / col("outflow")
    edge_transitions = edges.join(nodes, "source").select(
        *ENDPOINT_COLUMNS, edge_probability.alias("chance")
    )
    to_teleport = nodes.select(
        "source", teleport, when(col("outflow") > 0, 1 - damping).otherwise(1.0)
    )
    from_teleport = nodes.select(
        teleport, "source", try_divide(lit(damping), node_count.scalar())
    )
    # The self-loop makes the chain aperiodic; without it, a graph of dangling nodes would oscillate forever.
    teleport_self_loop = node_count.select(teleport, teleport, lit(1 - damping))
    return (
        edge_transitions.union(to_teleport)
        .union(from_teleport)
        .union(teleport_self_loop)
    )


def _run_power_iterations(
    ranks: DataFrame, transitions: DataFrame, num_iterations: int
) -> DataFrame:
    incoming_rank = F.sum(col("share") * col("chance")).alias("share")
    next_state = col("target").alias("source")
    for _ in range(num_iterations):
        # The aggregate is already partitioned by the next join key, so each iteration needs only one shuffle.
        ranks = (
            transitions.join(ranks.hint("merge"), "source")
            .groupBy(next_state)
            .agg(incoming_rank)
        )
    return ranks


def _l1_distance(left: DataFrame, right: DataFrame) -> float:
    joined = left.join(right.withColumnRenamed("share", "other"), "source")
    return joined.agg(F.sum(F.abs(col("share") - col("other")))).first()[0] or 0.0
