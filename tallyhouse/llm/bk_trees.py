"""BK-trees over 64-bit fingerprints (Burkhard and Keller, CACM 1973), vectorized across trees.

A node's children are keyed by their Hamming distance to it, and every value in a child's subtree is
at that same distance from the node. By the triangle inequality, a query at distance d from a node
only needs to follow the edges from d - radius to d + radius.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges

FINGERPRINT_BITS = 64


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edge_key(node: np.ndarray, distance: np.ndarray) -> np.ndarray:
    return node * (FINGERPRINT_BITS + 1) + np.clip(distance, 0, FINGERPRINT_BITS)


def build_trees(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one BK-tree per run of distinct values, processing all trees level by level.

    Returns each value's parent index within its run. The first value is the root, with parent -1.
    """
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    parents = roots.copy()
    is_root = roots == np.arange(len(values))
    pending = np.flatnonzero(~is_root)
    while len(pending):
        parent_nodes = parents[pending]
        edges = _edge_key(
            parent_nodes, _hamming_distance(values[pending], values[parent_nodes])
        )
        _, first_idx, edge_idx = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_idx][edge_idx]
        is_occupied = children != pending
        pending = pending[is_occupied]
        parents[pending] = children[is_occupied]
    return np.where(is_root, -1, parents - roots)


class Forest:
    """Searchable BK-trees from `build_trees`, with each node's edges sorted by distance."""

    def __init__(
        self, values: np.ndarray, parents: np.ndarray, sizes: np.ndarray
    ) -> None:
        self._values = values
        self._roots = lengths_to_offsets(sizes)[:-1]
        children = np.flatnonzero(parents >= 0)
        parent_nodes = (parents + np.repeat(self._roots, sizes))[children]
        edges = _edge_key(
            parent_nodes, _hamming_distance(values[children], values[parent_nodes])
        )
        order = np.argsort(edges)
        self._edges = edges[order]
        self._children = children[order]

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find (query, value) pairs within `radius` in each query's tree, excluding exact matches."""
        matches = [np.empty((2, 0), np.int64)]
        nodes = self._roots[tree_ids]
        while len(nodes):
            values = self._values[nodes]
            distance = _hamming_distance(queries, values)
            is_match = (0 < distance) & (distance <= radius)
            matches.append(np.stack([queries[is_match], values[is_match]]))
            starts = np.searchsorted(self._edges, _edge_key(nodes, distance - radius))
            counts = (
                np.searchsorted(
                    self._edges, _edge_key(nodes, distance + radius), "right"
                )
                - starts
            )
            queries = np.repeat(queries, counts)
            nodes = self._children[concat_ranges(starts, counts)]
        return tuple(np.concatenate(matches, axis=1))
