"""A flat proximity graph on one shard of unit vectors: robust pruning and greedy range search.

Based on Subramanya et al., "DiskANN", 2019. A graph is stored as a matrix of adjacency lists: each
row holds the indices of one point's neighbours, padded with -1.
"""

from __future__ import annotations

import numpy as np

KMEANS_ITERATIONS = 8

_ROW_BATCH_SIZE = 512


def find_nearest_neighbours(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of up to `k` nearest candidates for each query, most similar first."""
    batches = [np.zeros((0, min(k, len(candidates))), np.int64)]
    for start in range(0, len(queries), _ROW_BATCH_SIZE):
        batches.append(
            _top_k_indices(queries[start : start + _ROW_BATCH_SIZE] @ candidates.T, k)
        )
    return np.concatenate(batches)


def fit_centroids(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run spherical k-means, seeded with the first of the pre-shuffled points. Rough centroids suffice for routing."""
    centroids = points[:n_clusters].copy()
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, find_nearest_neighbours(points, centroids, 1).ravel(), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def find_medoids(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return the distinct indices of the points nearest to each of `n_clusters` centroids."""
    return np.unique(
        find_nearest_neighbours(fit_centroids(points, n_clusters), points, 1)
    )


def build_graph(points: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Build the graph by pruning each point's nearest and random candidates, adding reverse edges, and pruning again.

    An extra edge from each point to the next guarantees that every point is reachable.
    """
    n_points = len(points)
    rows = np.arange(len(points))[:, None]
    similarity = points @ points.T
    random_neighbours = np.random.default_rng(n_points).integers(
        n_points, size=(n_points, degree)
    )
    graph = np.hstack([_top_k_indices(similarity, 2 * degree), random_neighbours])
    for add_reverse in (False, True):
        adjacency = _adjacency_matrix(graph)
        adjacency = adjacency | adjacency.T if add_reverse else adjacency
        np.fill_diagonal(adjacency, False)
        candidates = _top_k_indices(
            similarity - 4 * (~adjacency).astype(np.float32), 3 * degree
        )
        graph = robust_prune(
            similarity,
            np.where(adjacency[rows, candidates], candidates, -1),
            degree,
            alpha,
        )
    return np.hstack([graph, (rows + 1) % n_points])


def robust_prune(
    similarity: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select up to `degree` neighbours from each point's candidates, which must be sorted nearest first.

    A candidate is pruned if it is `alpha` times closer to an already selected neighbour than to the point.
    A first pass with a factor of 1 gives priority to diverse, long-range edges.
    """
    distances = np.maximum(1 - similarity, 0)
    dist_to_point = np.take_along_axis(distances, candidates, axis=1)
    selected = np.zeros(candidates.shape, bool)
    dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
    # Cosine distance is half the squared Euclidean distance, so the factor is squared.
    for factor in (1, alpha**2):
        for rank in range(candidates.shape[1]):
            is_eligible = (
                (candidates[:, rank] >= 0)
                & ~selected[:, rank]
                & (selected.sum(axis=1) < degree)
            )
            rows = np.flatnonzero(
                is_eligible
                & (factor * dist_to_selected[:, rank] > dist_to_point[:, rank])
            )
            selected[rows, rank] = True
            dist_to_new = distances[
                candidates[rows, rank, None], candidates[rows, rank + 1 :]
            ]
            dist_to_selected[rows, rank + 1 :] = np.minimum(
                dist_to_selected[rows, rank + 1 :], dist_to_new
            )
    return np.sort(np.where(selected, candidates, -1), axis=1)[:, -degree:]


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    min_cosine: float,
    beam_width: int,
) -> np.ndarray:
    """Return a query-by-point mask of the matches found with a cosine similarity of at least `min_cosine`.

    A greedy beam search of width `beam_width` runs from each query's row of `entry_points` to its neighbourhood.
    From there the candidate list is unbounded: every in-range point is expanded until no new matches are found.
    """
    visited, matches = np.zeros((2, len(queries), len(points) + 1), bool)
    visited[:, -1] = True
    active_queries = np.arange(len(queries))
    candidates = entry_points
    scores = np.full((len(queries), beam_width), -np.inf, np.float32)
    # A point's index in the beam is replaced by -1 once it has been expanded.
    unexpanded = np.full((len(queries), beam_width), -1)
    while len(active_queries):
        is_new = ~visited[active_queries[:, None], candidates]
        query_idx = np.repeat(active_queries, is_new.sum(axis=1))
        point_idx = candidates[is_new]
        new_scores = np.full(candidates.shape, -np.inf, np.float32)
        new_scores[is_new] = cosines = np.einsum(
            "ij,ij->i", queries.take(query_idx, axis=0), points.take(point_idx, axis=0)
        )
        visited[query_idx, point_idx], matches[query_idx, point_idx] = (
            True,
            cosines >= min_cosine,
        )
        scores = np.hstack([scores, new_scores])
        unexpanded = np.hstack([unexpanded, np.where(is_new, candidates, -1)])
        beam_idx = np.argsort(-scores, axis=1)[:, :beam_width]
        scores = np.take_along_axis(scores, beam_idx, 1)
        unexpanded = np.take_along_axis(unexpanded, beam_idx, 1)
        is_active = (unexpanded >= 0).any(axis=1)
        active_queries = active_queries[is_active]
        scores = scores[is_active]
        unexpanded = unexpanded[is_active]
        best_idx = np.arange(len(active_queries)), (unexpanded >= 0).argmax(axis=1)
        candidates = graph[unexpanded[best_idx]]
        unexpanded[best_idx] = -1
    return _expand_range(points, graph, queries, matches[:, :-1], min_cosine)


def _expand_range(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    matches: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Expand matches breadth-first by matrix products, as a frontier in a dense cluster holds thousands of points."""
    adjacency = _adjacency_matrix(graph)
    active_queries = np.arange(len(queries))
    frontier = matches.copy()
    while (is_active := frontier.any(axis=1)).any():
        active_queries = active_queries[is_active]
        frontier = frontier[is_active]
        in_frontier = frontier.any(axis=0)
        reached = (
            frontier[:, in_frontier].astype(np.float32)
            @ adjacency[in_frontier].astype(np.float32)
            > 0
        )
        frontier = reached & ~matches[active_queries]
        is_candidate = frontier.any(axis=0)
        frontier[:, is_candidate] &= (
            queries[active_queries] @ points[is_candidate].T >= min_cosine
        )
        matches[active_queries] |= frontier
    return matches


def _adjacency_matrix(graph: np.ndarray) -> np.ndarray:
    adjacency = np.zeros((len(graph), len(graph) + 1), bool)
    np.put_along_axis(adjacency, graph, True, axis=1)
    return adjacency[:, :-1]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    k = min(k, scores.shape[1])
    indices = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        indices, np.argsort(-np.take_along_axis(scores, indices, 1), axis=1), 1
    )
