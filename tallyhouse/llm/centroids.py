"""In-memory part of the vector index: balanced centroids and a nearest-neighbour graph over them.

All points are unit vectors, so the squared distance between a and b is 2 - 2 * dot(a, b).
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import run_start_mask, positions_in_run, concat_ranges

GRAPH_DEGREE = 16

# Lower bound on distances, so that distance ratios are always defined.
_MIN_DISTANCE = 1e-3
_PAIRS_PER_BATCH = 2**11


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def cosine_to_euclidean(similarities: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * similarities, _MIN_DISTANCE**2))


def fit_balanced_centroids(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return the centroids of `n_clusters` equal-sized clusters, by recursive balanced 2-means."""
    if n_clusters == 1:
        return l2_normalize(points.mean(axis=0, keepdims=True))
    n_left_clusters = n_clusters // 2
    left_size = len(points) * n_left_clusters // n_clusters
    direction = points[0] - points[(points @ points[0]).argmin()]
    for _ in range(8):
        is_left = np.zeros(len(points), bool)
        is_left[np.argpartition(points @ direction, left_size)[:left_size]] = True
        weights = np.where(
            is_left, -1 / left_size, 1 / (len(points) - left_size)
        ).astype(points.dtype)
        direction = weights @ points
    splits = (is_left, n_left_clusters), (~is_left, n_clusters - n_left_clusters)
    return np.vstack([fit_balanced_centroids(points[mask], k) for mask, k in splits])


class CentroidGraph:
    """k-NN graph of centroids, with ring edges between consecutive nodes to keep it connected."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        n_nodes = len(centroids)
        nodes = np.arange(len(centroids))
        degree = min(GRAPH_DEGREE + 1, n_nodes)
        nearest = np.empty((n_nodes, degree), np.int64)
        for batch in np.array_split(nodes, n_nodes // 256 + 1):
            nearest[batch] = np.argpartition(centroids[batch] @ centroids.T, -degree)[
                :, -degree:
            ]
        src = nodes.repeat(degree + 1)
        dst = np.column_stack([nearest, np.roll(nodes, 1)]).ravel()
        edges = np.unique(np.append(src * n_nodes + dst, dst * n_nodes + src))
        self._first_edge = np.searchsorted(edges, np.arange(n_nodes + 1) * n_nodes)
        self._targets = edges % n_nodes
        self._entries = nodes[:: int(n_nodes**0.5)]

    def __len__(self) -> int:
        return len(self.centroids)

    def _distances(
        self, points: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        similarities = np.empty(len(rows), np.float32)
        for start in range(0, len(rows), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            similarities[batch] = np.vecdot(
                points[rows[batch]], self.centroids[nodes[batch]]
            )
        return cosine_to_euclidean(similarities)

    def search(
        self, points: np.ndarray, at_least: int, ratio: float
    ) -> tuple[np.ndarray, ...]:
        """Run a batched beam search. Return arrays of point index, centroid index and distance.

        A point's beam holds its `at_least` nearest centroids so far, plus any others within `ratio`
        times the nearest distance. Their edges are expanded until no new centroid enters the beam.
        Results are sorted by point, then by distance.
        """
        n_nodes = len(self)
        visited = np.zeros(len(points) * n_nodes, bool)
        rows = nodes = np.empty(0, np.int64)
        distances = np.empty(0, np.float32)
        frontier = (np.arange(len(points))[:, None] * n_nodes + self._entries).ravel()
        while len(frontier):
            visited[frontier], n_previous = True, len(rows)
            distances = np.append(
                distances, self._distances(points, *np.divmod(frontier, n_nodes))
            )
            rows = np.append(rows, frontier // n_nodes)
            nodes = np.append(nodes, frontier % n_nodes)
            order = np.argsort(rows << 32 | distances.view(np.int32), kind="stable")
            ranks = positions_in_run(run_start_mask(rows[order]))
            min_distances = distances[order[np.arange(len(order)) - ranks]]
            beam = order[
                (ranks < at_least) | (distances[order] <= ratio * min_distances)
            ]
            added = beam[beam >= n_previous]
            starts = self._first_edge[nodes[added]]
            degrees = self._first_edge[nodes[added] + 1] - starts
            frontier = (
                rows[added].repeat(degrees) * n_nodes
                + self._targets[concat_ranges(starts, degrees)]
            )
            frontier = np.sort(frontier[~visited[frontier]])
            frontier = frontier[run_start_mask(frontier)]
            rows = rows[beam]
            nodes = nodes[beam]
            distances = distances[beam]
        return rows, nodes, distances

    def assign(
        self, points: np.ndarray, replicas: int, ratio: float
    ) -> tuple[np.ndarray, ...]:
        """Assign points to posting lists. Return the flattened list ids and the count per point.

        Each point is assigned to its nearest centroid's list. A point near a cluster boundary is
        replicated to at most `replicas` lists in total, whose centroids are within `ratio` times
        the nearest distance. A centroid that is closer to an already selected centroid than to the
        point is pruned, since searches visit both.
        """
        beam_width = min(2 * replicas, len(self))
        _, nodes, distances = (
            array.reshape(-1, beam_width)
            for array in self.search(points, beam_width, 0)
        )
        pairwise_distances = cosine_to_euclidean(
            self.centroids[nodes] @ self.centroids[nodes].transpose(0, 2, 1)
        )
        selected = distances <= max(ratio, 1) * distances[:, :1]
        for rank in range(1, beam_width):
            prev_selected = selected[:, :rank]
            pruned_by = prev_selected & (
                pairwise_distances[:, rank, :rank] < distances[:, rank, None]
            )
            selected[:, rank] &= ~pruned_by.any(axis=1) & (
                prev_selected.sum(axis=1) < replicas
            )
        return nodes[selected], selected.sum(axis=1)
