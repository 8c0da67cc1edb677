"""The in-memory part of the vector index: balanced centroids and a neighbour graph over them. Distances are squared."""

from __future__ import annotations

import numpy as np

from rimecast.llm.arrays import expand_ranges

# Centroid adjacency lists in CSR format: (edge targets, offsets).
Graph = tuple[np.ndarray, np.ndarray]

_SPLIT_ROUNDS = 8
_GRAPH_DEGREE = 16
_MAX_BLOCK_ELEMENTS = 1 << 20


def row_block_slices(n_rows: int, row_size: int) -> list[slice]:
    """Return slices that split the rows into blocks of about a million elements."""
    step = 1 + _MAX_BLOCK_ELEMENTS // max(1, row_size)
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def pairwise_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return all squared point-to-centroid distances, clamped above zero so that their ratios are defined."""
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1),
        1e-12,
    )


def fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit the centroids of equal-sized clusters by recursively bisecting the points with balanced 2-means."""
    if n_clusters == 1:
        return points.mean(axis=0, keepdims=True)
    n_left = n_clusters // 2
    split_idx = len(points) * n_left // n_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(_SPLIT_ROUNDS):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_idx)], [split_idx]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return np.vstack(
        [
            fit_balanced_centroids(left, n_left, rng),
            fit_balanced_centroids(right, n_clusters - n_left, rng),
        ]
    )


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``k`` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    indices = np.empty((len(points), k), np.int32)
    distances = np.empty((len(points), k))
    for block in row_block_slices(len(points), len(centroids)):
        block_distances = pairwise_distances(points[block], centroids)
        indices[block] = np.argpartition(block_distances, np.arange(k), axis=1)[:, :k]
        distances[block] = np.take_along_axis(block_distances, indices[block], axis=1)
    return indices, distances


def build_neighbour_graph(centroids: np.ndarray) -> Graph:
    """Build a symmetric k-NN graph over the centroids, with power-of-two skip edges to keep it connected.

    Reverse edges are needed because the centroid of a tight cluster is far from all others and is in no k-NN list.
    """
    n_nodes = len(centroids)
    node_idx = np.arange(n_nodes)[:, None]
    skip_targets = (node_idx + 2 ** np.arange(n_nodes.bit_length())) % n_nodes
    neighbours = np.hstack(
        [
            find_nearest_centroids(centroids, centroids, _GRAPH_DEGREE + 1)[0],
            skip_targets,
        ]
    )
    sources, targets = np.divmod(
        np.union1d(node_idx * n_nodes + neighbours, neighbours * n_nodes + node_idx),
        n_nodes,
    )
    return targets, np.searchsorted(sources, np.arange(n_nodes + 1))


def search_graph(
    points: np.ndarray, centroids: np.ndarray, graph: Graph, ratio: float, beam: int
) -> np.ndarray:
    """Run a best-first graph search for all points at once and return a mask of the centroids selected for each.

    A centroid is expanded, and ultimately selected, as long as it is among the ``beam`` nearest visited or within
    ``ratio`` times the distance of the nearest.
    """
    (targets, offsets), shape, beam = (
        graph,
        (len(points), len(centroids)),
        min(beam, len(centroids)),
    )
    distances = np.full(shape, np.inf)
    expanded = np.zeros(shape, bool)
    frontier = np.zeros(shape, bool)
    frontier[:, :: len(centroids) // beam] = True
    while True:
        point_idx, node_idx = np.nonzero(frontier)
        for block in row_block_slices(len(point_idx), points.shape[1]):
            block_distances = (
                (points[point_idx[block]] - centroids[node_idx[block]]) ** 2
            ).sum(axis=1)
            distances[point_idx[block], node_idx[block]] = np.maximum(
                block_distances, 1e-12
            )
        best = np.partition(distances, [0, beam - 1], axis=1)
        selected = (
            distances <= np.maximum(ratio * best[:, 0], best[:, beam - 1])[:, None]
        ) & np.isfinite(distances)
        point_idx, node_idx = np.nonzero(selected & ~expanded)
        if not len(point_idx):
            return selected
        expanded |= selected
        degrees = np.diff(offsets)[node_idx]
        frontier[
            np.repeat(point_idx, degrees),
            targets[expand_ranges(offsets[node_idx], degrees)],
        ] = True
        frontier &= np.isinf(distances)
