"""A random projection forest for maximum inner product search (MIPS).

Vectors are scaled into the unit ball and augmented with one component that puts them on the unit sphere, while queries
are padded with a 0. This reduces MIPS to nearest neighbour search (Bachrach et al., 2014).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Power iteration steps and sample size for moving a split's random direction towards the top principal component.
TURNING_STEPS, TURNING_ROWS = 2, 256


@dataclass(frozen=True)
class ProjectionForest:
    """Complete binary trees, indexed by tree and node.

    The root is 1, and node ``n`` has children ``2n`` and ``2n + 1``. Leaf ids are consecutive across all trees.
    """

    normals: np.ndarray
    cuts: np.ndarray
    radius: float

    @classmethod
    def grow(
        cls, sample: np.ndarray, radius: float, trees: int, depth: int, seed: int
    ) -> ProjectionForest:
        """Recursively split the sample near the median of a random projection. ``radius`` bounds all vector norms."""
        rng = np.random.default_rng(seed)
        points = _lift_to_unit_sphere(sample, radius)
        normals = rng.standard_normal((trees, 1 << depth, points.shape[1]))
        thresholds = np.zeros((trees, 1 << depth))
        for tree in range(trees):
            node_rows = {1: rng.permutation(len(points))}
            for node in range(1, 1 << depth):
                rows = node_rows.pop(node)
                normals[tree, node] = _refine_direction(
                    normals[tree, node], points[rows[:TURNING_ROWS]]
                )
                projections = points[rows] @ normals[tree, node]
                thresholds[tree, node] = _find_split_threshold(projections)
                is_above = projections > thresholds[tree, node]
                node_rows[2 * node], node_rows[2 * node + 1] = (
                    rows[~is_above],
                    rows[is_above],
                )
        return cls(normals, thresholds, radius)

    @property
    def trees(self) -> int:
        return len(self.cuts)

    @property
    def leaf_count(self) -> int:
        return self.cuts.size

    @property
    def dimensions(self) -> int:
        return self.normals.shape[2] - 1

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree."""
        points = _lift_to_unit_sphere(vectors, self.radius)
        width = self.cuts.shape[1]
        leaves = np.empty((len(points), self.trees), np.int32)
        for tree in range(self.trees):
            nodes = np.ones(len(points), np.int64)
            for _ in range(width.bit_length() - 1):
                nodes = 2 * nodes + (
                    np.einsum("ij,ij->i", points, self.normals[tree, nodes])
                    > self.cuts[tree, nodes]
                )
            leaves[:, tree] = tree * width + nodes - width
        return leaves

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order.

        The trees share one priority queue. A branch's priority is the sum of the squared margins of the splits that
        the query must cross to reach it, so the search continues in whichever tree has the closest branch.
        """
        point = np.append(_normalize(query), 0)
        width = self.cuts.shape[1]
        queue = [(0.0, tree, 1) for tree in range(self.trees)]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            while node < width:
                margin = float(
                    self.normals[tree, node].dot(point) - self.cuts[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield tree * width + node - width


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))]
    )


def _normalize(vector: np.ndarray) -> np.ndarray:
    vector = vector / np.abs(vector).max()
    return vector / np.linalg.norm(vector)


def _refine_direction(direction: np.ndarray, points: np.ndarray) -> np.ndarray:
    centred = points - points.mean(axis=0) if len(points) else points
    for _ in range(TURNING_STEPS):
        next_direction = centred.T @ (centred @ _normalize(direction))
        direction = next_direction if next_direction.any() else direction
    return _normalize(direction)


def _find_split_threshold(projections: np.ndarray) -> float:
    """Return a threshold near the median and between two distinct values, so rounding cannot separate equal vectors."""
    unique_values = np.unique(projections.round(9))
    if len(unique_values) < 2:
        return float(unique_values.sum()) + 1e-6
    upper_index = np.clip(
        np.searchsorted(unique_values, np.median(projections)),
        1,
        len(unique_values) - 1,
    )
    return float(unique_values[upper_index - 1 : upper_index + 1].mean())
