"""Tests for the graph algorithms on edge-case topologies."""

from itertools import combinations

import pytest

from tests.comparing import rows
from tripmart.graphs.communities import detect_communities
from tripmart.graphs.components import connected_components
from tripmart.graphs.paths import shortest_paths
from tripmart.graphs.walks import stationary_distribution


def test_long_chain_and_star_each_form_one_component(spark):
    chain = [(node, node + 1) for node in range(500)]
    star = [(-1, leaf) for leaf in range(-50, -1)]
    labels = dict(
        rows(
            connected_components(
                spark.createDataFrame(chain + star, "source int, target int")
            )
        )
    )
    assert labels == {node: labels[0 if node >= 0 else -1] for node in range(-50, 501)}
    assert labels[-1] < 0 <= labels[0]


def test_stationary_distribution_converges_with_dangling_nodes(spark):
    leaves = [str(leaf) for leaf in range(9)]
    edges_df = spark.createDataFrame(
        [("", leaf, 1) for leaf in leaves],
        "source string, target string, weight bigint",
    )
    root_probability = 1 / (10 + 0.85)
    expected = {"": root_probability} | dict.fromkeys(
        leaves, (1 - root_probability) / 9
    )
    assert dict(rows(stationary_distribution(edges_df))) == pytest.approx(
        expected, rel=1e-9
    )


def test_shortest_paths_handle_long_chains_and_break_ties_by_fewest_hops(spark):
    chain = [(node, node + 1, 1) for node in range(20)]
    edges_df = spark.createDataFrame(
        [*chain, (0, 3, 3), (0, 20, 99)], "source int, target int, cost int"
    )
    assert rows(shortest_paths(edges_df)) == [
        (
            source,
            target,
            target - source,
            target - source - (2 if source == 0 and target >= 3 else 0),
        )
        for source, target in combinations(range(21), 2)
    ]


def test_bridged_cliques_and_isolated_pair_form_separate_communities(spark):
    clique_edges = [
        (*pair, 5) for clique in ("abcd", "efgh") for pair in combinations(clique, 2)
    ]
    weak_edges = [("d", "e", 1), ("y", "x", 1)]
    edges_df = spark.createDataFrame(
        clique_edges + weak_edges, "source string, target string, weight bigint"
    )
    assert (
        "".join(
            label for _, label in rows(detect_communities(edges_df), "node", "label")
        )
        == "aaaaeeeexx"
    )
