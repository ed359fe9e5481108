"""A kd-tree for incremental nearest-neighbour search over low-dimensional points."""

from collections import deque
from collections.abc import Iterator
from math import ceil, log2

import numpy as np


class KdTree:
    """A kd-tree with at least `n_leaves` leaves, split at the median of the highest-variance axis.

    The children of node n are 2n and 2n + 1.
    """

    def __init__(self, points: np.ndarray, n_leaves: float):
        self.depth = ceil(log2(max(n_leaves, 1)))
        self.n_leaves = 2**self.depth
        self._axes, self._cuts = np.zeros(self.n_leaves, int), np.zeros(self.n_leaves)
        low, high = (
            np.full((2 * self.n_leaves, points.shape[1]), bound)
            for bound in (-np.inf, np.inf)
        )
        queue = deque([points])
        for node in range(1, self.n_leaves):
            node_points = queue.popleft()
            children = [2 * node, 2 * node + 1]
            if len(node_points):
                self._axes[node] = node_points.var(axis=0).argmax()
                self._cuts[node] = np.median(node_points[:, self._axes[node]])
            axis = self._axes[node]
            threshold = self._cuts[node]
            low[children], high[children] = low[node], high[node]
            high[2 * node, axis] = low[2 * node + 1, axis] = threshold
            queue += (
                node_points[node_points[:, axis] <= threshold],
                node_points[node_points[:, axis] > threshold],
            )
        self._low, self._high = low[self.n_leaves :], high[self.n_leaves :]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), int)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self._axes[nodes]] > self._cuts[nodes])
        return nodes - self.n_leaves

    def leaf_distances(self, point: np.ndarray) -> np.ndarray:
        """Return the minimum distance from `point` to each leaf's bounding box."""
        return np.linalg.norm(np.clip(point, self._low, self._high) - point, axis=1)


class PointIndex:
    """Spatial index that stores a kd-tree and the points assigned to each leaf."""

    def __init__(self, points: np.ndarray, leaf_size: int = 128):
        self._points, self._leaf_size = points, leaf_size
        self._tree = KdTree(points, len(points) / leaf_size)
        leaves = self._tree.leaves_of(points)
        ends = np.cumsum(np.bincount(leaves, minlength=self._tree.n_leaves))
        self._members = np.split(np.argsort(leaves, kind="stable"), ends[:-1])

    def nearest_first(self, point: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Yield all points by ascending distance, in batches of (minimum distance, point indices).

        Leaves are visited nearest first, and a point is yielded once no unvisited leaf can contain a closer one.
        """
        bounds = self._tree.leaf_distances(point)
        leaf_order, n_visited = np.argsort(bounds), 0
        candidates = np.empty(0, int)
        distances = np.empty(0)
        while n_visited < len(leaf_order):
            next_leaves = leaf_order[n_visited : 4 * n_visited + 1]
            n_visited += len(next_leaves)
            new_candidates = np.concatenate(
                [self._members[leaf] for leaf in next_leaves]
            )
            candidates = np.append(candidates, new_candidates)
            distances = np.append(
                distances, np.linalg.norm(self._points[new_candidates] - point, axis=1)
            )
            is_ready = distances <= (
                bounds[leaf_order[n_visited]] if n_visited < len(leaf_order) else np.inf
            )
            ready_idx = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            for start in range(0, len(ready_idx), self._leaf_size):
                yield distances[ready_idx[start]], candidates[
                    ready_idx[start : start + self._leaf_size]
                ]
            candidates = candidates[~is_ready]
            distances = distances[~is_ready]
