"""Tests for graph-based similarity search against a brute-force all-pairs baseline."""

import math
from collections import Counter

import numpy as np

from tests.comparing import parametrize_folders, rows
from tests.llm.made_up import create_df, read_table_rows, with_conflicting_columns
from tests.llm.test_simhash import reference_component_labels
from tripmart.llm.embeddings import group_embeddings
from tripmart.llm.queries import embedding_groups
from tripmart.llm.vector_graph import (
    build_graph,
    find_medoids,
    range_search,
    robust_prune,
)
from tripmart.llm.vector_index import GraphSettings

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    return adjacency.sum(axis=1) - 1, reference_component_labels(adjacency)


def run_group_embeddings(spark, vectors, **options):
    result, recall = group_embeddings(
        create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA), **options
    )
    return *np.array(rows(result, "vec_id", "n_links", "component_id")).T[1:], recall


def test_robust_prune_drops_occluded_neighbours():
    angles = np.radians([0, 10, 20, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = np.array([[1, 2, 3], [-1, -1, -1], [-1, -1, -1], [-1, -1, -1]])
    assert set(robust_prune(points @ points.T, candidates, 3, alpha=1.2)[0]) == {
        -1,
        1,
        3,
    }
    assert set(robust_prune(points @ points.T, candidates, 3, alpha=2.5)[0]) == {
        1,
        2,
        3,
    }
    assert set(robust_prune(points @ points.T, candidates, 2, alpha=2.5)[0]) == {1, 3}


def test_range_search_from_medoids_finds_isolated_neighbours_and_dense_clusters():
    rng = np.random.default_rng(0)
    isolated = normalize_vectors(rng.normal(size=(1000, 32)))
    points = rng.permutation(
        np.vstack([isolated, make_vectors_at_cosine(rng, isolated[[0] * 500], 0.999)])
    ).astype(np.float32)
    queries = make_vectors_at_cosine(rng, isolated[:200], 0.93).astype(np.float32)
    entry_points = np.tile(find_medoids(points, 8), (len(queries), 1))
    actual = range_search(
        points, build_graph(points, 24, 1.2), queries, entry_points, 0.9, 16
    )
    expected = queries @ points.T >= 0.9
    assert (
        actual[0].sum() == 501
        and not (actual & ~expected).any()
        and (actual == expected).all(axis=1).mean() > 0.95
    )


def test_groups_pairs_chains_and_a_cluster_larger_than_a_shard(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(500, 48)))
    neighbours = make_vectors_at_cosine(rng, base[:150], 0.9001)
    extra_vectors = (
        make_vectors_at_cosine(rng, neighbours[:50], 0.93),
        make_vectors_at_cosine(rng, base[150:250], 0.8999),
        base[:20],
        base[:5],
    )
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                3 * neighbours,
                *extra_vectors,
                make_vectors_at_cosine(rng, base[[499] * 450], 0.998),
            ]
        )
    )
    links, components, recall = run_group_embeddings(
        spark, vectors, settings=GraphSettings(shard_rows=200), audit_every=3
    )
    true_links, true_components = brute_force_groups(vectors)
    assert recall >= 0.95 and (links <= true_links).all() and links.sum() % 2 == 0
    assert (links == true_links).mean() > 0.97 and (
        links[true_links > 400] == 450
    ).all()
    assert (true_components[components] == true_components).all() and (
        components == true_components
    ).mean() > 0.98


def test_failed_recall_audit_widens_the_search(spark):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(100, 32)))
    vectors = np.vstack([base, make_vectors_at_cosine(rng, base, 0.905)])
    narrow_settings = GraphSettings(200, overlap=1, sample_rows=8)
    links, _, recall = run_group_embeddings(
        spark, vectors, settings=narrow_settings, probes=1, audit_every=1, min_recall=1
    )
    assert recall == 1 and (links == 1).all()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    similar_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-300]),
        (None, [2.0, 0.0, 0.1]),
    ]
    input_rows = [
        *enumerate(invalid_vectors * 2),
        *similar_rows,
        (30, [-1.0, 0.0]),
        (None, [0.0] * 4000 + [1.0]),
    ]
    result, _ = group_embeddings(
        with_conflicting_columns(create_df(spark, input_rows, VECTORS_SCHEMA))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 30, None]]
    assert Counter(rows(result)) == Counter(
        [*singletons, *((vec_id, 4, 20, vec_id == 20) for vec_id, _ in similar_rows)]
    )


def test_empty_input_returns_no_groups(spark):
    result, recall = group_embeddings(create_df(spark, [], VECTORS_SCHEMA))
    assert result.isEmpty() and recall == 1


@parametrize_folders("sf0.001")
def test_query_matches_brute_force(spark, folder):
    ids, vectors = map(
        np.array,
        zip(*sorted(read_table_rows(folder, "embeddings", "vec_id", "embedding"))),
    )
    links, component_labels = brute_force_groups(vectors)
    actual = rows(embedding_groups(spark, folder), "vec_id", "n_links", "component_id")
    assert actual == list(zip(ids, links, ids[component_labels]))
