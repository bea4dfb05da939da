"""The top levels of an index's kd-tree, which route each vector and query to a cell."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from answermill.llm.projected_search import (
    Cell,
    box_distances,
    lift_to_unit_sphere,
    squared_search_radius,
)
from answermill.llm.task_files import memory_map_arrays

# Negligible compared to any meaningful distance, but large enough to separate duplicate vectors.
_JITTER = 1e-9


class CellTree(NamedTuple):
    """The projection for vectors of one dimension, and the kd-tree splits between numbered regions.

    The regions in [low, high) are divided by the split at index (low + high) // 2.
    """

    radius: float
    n_projections: int
    projection: np.ndarray
    axes: np.ndarray = np.zeros(1, np.int64)
    cuts: np.ndarray = np.zeros(1)

    @property
    def matrix(self) -> np.ndarray:
        """The projection matrix for vectors lifted to the unit sphere."""
        return self.projection.reshape(-1, self.n_projections)

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Lift indexed vectors to the unit sphere and project them."""
        return (
            lift_to_unit_sphere(vectors.astype(np.float64), self.radius)[0]
            @ self.matrix
        )

    def jittered(self, vectors: np.ndarray, row_hashes: np.ndarray) -> np.ndarray:
        """Project vectors and add hash-based jitter so that duplicates do not skew one cell."""
        return self.points(vectors) + _JITTER * (row_hashes / 2.0**63)[:, None]

    def query_points(self, queries: np.ndarray) -> np.ndarray:
        """Normalize and project query vectors."""
        return (
            queries / np.linalg.norm(queries, axis=1, keepdims=True) @ self.matrix[:-1]
        )

    def reaches(
        self, queries: np.ndarray, kth_scores: np.ndarray, stop_ratio: float
    ) -> np.ndarray:
        """Return each query's squared search radius, given its k-th best score so far."""
        return squared_search_radius(
            kth_scores / np.linalg.norm(queries, axis=1) / self.radius, stop_ratio
        )

    def fitted(self, sample: np.ndarray, n_regions: int) -> CellTree:
        """Return a tree that splits along the widest axes into regions with equal point counts."""
        axes = np.zeros(n_regions, np.int64)
        splits = np.zeros(n_regions)
        stack = [(sample, 0, n_regions)]
        while stack:
            points, low, high = stack.pop()
            if high - low > 1 and len(points):
                middle = (low + high) // 2
                axis = np.ptp(points, axis=0).argmax()
                split = np.quantile(points[:, axis], (middle - low) / (high - low))
                axes[middle], splits[middle], is_above = (
                    axis,
                    split,
                    points[:, axis] > split,
                )
                stack += [
                    (points[~is_above], low, middle),
                    (points[is_above], middle, high),
                ]
        return self._replace(axes=axes, cuts=splits)

    def regions(self, points: np.ndarray) -> np.ndarray:
        """Return the region index of each point."""
        low = np.zeros(len(points), np.int64)
        high = np.full(len(points), len(self.cuts))
        while (is_active := high - low > 1).any():
            middle = (low + high) // 2
            is_above = (
                points[np.arange(len(points)), self.axes[middle]] > self.cuts[middle]
            )
            low = np.where(is_above, middle, low)
            high = np.where(is_active & ~is_above, middle, high)
        return low


class StoredCell(NamedTuple):
    """A cell's file path and the bounding box of its points."""

    tree: CellTree
    path: str
    lows: list[float]
    highs: list[float]

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """Return the squared distance from each query to the bounding box."""
        return box_distances(
            self.tree.query_points(queries), [self.lows], [self.highs]
        )[:, 0]

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        stop_ratio: float,
        kth_scores: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Like `Cell.search`, but open the file only if the box is within some query's radius."""
        in_radius = self.distances(queries) <= self.tree.reaches(
            queries, kth_scores, stop_ratio
        )
        if in_radius.any():
            active_queries = query_ids[in_radius], queries[in_radius]
            results = self._open().search(
                *active_queries, k, stop_ratio, kth_scores[in_radius]
            )
            yield from (
                next(results) if is_active else ((), ()) for is_active in in_radius
            )

    def _open(self) -> Cell:
        ids, *arrays = memory_map_arrays(self.path).values()
        vectors, points = (
            array.reshape(len(ids), -1).astype(np.float64) for array in arrays
        )
        return Cell(ids, vectors, self.tree.matrix, self.tree.radius, points)
