"""Vantage-point trees over 64-bit fingerprints (Yianilos, "Data Structures and Algorithms for Nearest
Neighbor Search in General Metric Spaces", 1993).

Each node assigns points within ``limit`` of its vantage point to the inside subtree and the rest to the
outside subtree. By the triangle inequality, a query at distance d from the vantage point can have
neighbours within radius r in the inside subtree only if d - r <= limit, and in the outside subtree only
if d + r > limit. Traversal is vectorized over arrays of queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_VANTAGE_CANDIDATES = 8
_SAMPLE_POINTS = 1024
_LEAF_SIZE = 96
_COMPARISON_BATCH_SIZE = 2**16


def hamming_distances(points: np.ndarray, other: np.ndarray | np.uint64) -> np.ndarray:
    """Compute Hamming distances between unsigned fingerprints."""
    return np.bitwise_count(points ^ other).view(np.int8)


@dataclass(frozen=True)
class _Node:
    vantage: np.uint64
    limit: int
    inside: "_Node | int"
    outside: "_Node | int"


class VantageTree:
    """A vantage-point tree over distinct fingerprints. Each of its ``leaves`` holds up to ``leaf_points`` indices."""

    def __init__(self, points: np.ndarray, leaf_points: int):
        self.leaves: list[np.ndarray] = []
        self._root = self._build(points, np.arange(len(points)), max(leaf_points, 1))

    def _build(
        self, points: np.ndarray, indices: np.ndarray, leaf_points: int
    ) -> _Node | int:
        if len(points) <= leaf_points:
            self.leaves.append(indices)
            return len(self.leaves) - 1
        # Pick the vantage point with the highest trimmed distance variance, so fewer queries visit both subtrees.
        candidates, sample = (
            points[:: max(1, len(points) // count)]
            for count in (_VANTAGE_CANDIDATES, _SAMPLE_POINTS)
        )
        trimmed = np.sort(hamming_distances(candidates[:, None], sample), axis=1)[
            :, len(sample) // 8 : len(sample) - len(sample) // 8
        ]
        vantage = candidates[trimmed.var(axis=1).argmax()]
        distances = hamming_distances(points, vantage)
        limit = int(
            np.abs(2 * np.cumsum(np.bincount(distances))[:-1] - len(points)).argmin()
        )
        children = (
            self._build(points[mask], indices[mask], leaf_points)
            for mask in (distances <= limit, distances > limit)
        )
        return _Node(vantage, limit, *children)

    def route(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf id, query indices) for each leaf that may contain a point within ``radius`` of those queries.

        With radius 0, every fingerprint maps to exactly one leaf, even if it was not used to build the tree.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, indices = stack.pop()
            if not len(indices):
                continue
            if isinstance(node, int):
                yield node, indices
                continue
            distances = hamming_distances(queries.take(indices), node.vantage)
            stack.append(
                (node.outside, indices.compress(distances > node.limit - radius))
            )
            stack.append(
                (node.inside, indices.compress(distances <= node.limit + radius))
            )


def find_near_pairs(
    tree: VantageTree, points: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all (query, point) pairs within ``radius``, in batches of bounded size."""
    for leaf_id, query_indices in tree.route(queries, radius):
        point_indices = tree.leaves[leaf_id]
        batch_size = _COMPARISON_BATCH_SIZE // max(len(point_indices), 1)
        for start in range(0, len(query_indices), batch_size):
            batch = query_indices[start : start + batch_size]
            hits = np.flatnonzero(
                hamming_distances(points[point_indices, None], queries.take(batch))
                <= radius
            )
            if len(hits):
                yield batch[hits % len(batch)], point_indices[hits // len(batch)]


class ShardClusterer:
    """Clusters one shard's fingerprints with union-find, without materializing the full list of near pairs."""

    def __init__(self, points: np.ndarray, radius: int):
        self._points = np.unique(points)
        self._radius = radius
        self._tree = VantageTree(self._points, _LEAF_SIZE)
        self._parent = np.arange(len(self._points))
        for left, right in find_near_pairs(
            self._tree, self._points, self._points, radius
        ):
            while (unmerged := left < right).any():
                left = self._roots(left[unmerged])
                right = self._roots(right[unmerged])
                left, right = np.minimum(left, right), np.maximum(left, right)
                np.minimum.at(self._parent, right, left)

    def _roots(self, indices: np.ndarray) -> np.ndarray:
        roots = self._parent[indices]
        while ((parents := self._parent[roots]) != roots).any():
            roots = parents
        self._parent[indices] = roots
        return roots

    def own_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return an edge from each fingerprint to the smallest one in its cluster, excluding self-loops."""
        root_points = self._points[self._roots(np.arange(len(self._points)))]
        return (
            self._points[root_points != self._points],
            root_points[root_points != self._points],
        )

    def links_from(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each fingerprint from another shard, return one edge to every cluster in which it has a neighbour."""
        pairs = find_near_pairs(self._tree, self._points, queries, self._radius)
        edge_batches = [
            np.unique(query_idx << 32 | self._roots(point_idx))
            for query_idx, point_idx in pairs
        ]
        packed_edges = np.unique(np.concatenate([np.empty(0, np.int64), *edge_batches]))
        return queries[packed_edges >> 32], self._points[packed_edges & 0xFFFFFFFF]
