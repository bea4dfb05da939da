"""Approximate search within an index cell using stable projections (after Sun et al., SRS, 2014).

An m-dimensional Gaussian projection multiplies a squared distance by a chi-square variable with m
degrees of freedom. A point whose projection is far from the query's, relative to the k-th best
distance found, is therefore unlikely to be among the k nearest neighbours.

Maximum inner product search is reduced to nearest-neighbour search by lifting: an extra coordinate
puts all vectors on a sphere, where those nearest the query direction have the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

LEAF_SIZE = 256

# Queries are batched so that a leaf's projected distances take a single matrix multiplication.
QUERY_BATCH_SIZE = 128

# Exceeds the floating-point rounding error of any distance or score on the unit sphere.
_TOLERANCE = 1e-12


class KdTree:
    """An implicit balanced kd-tree, stored as points in tree order plus leaf bounding boxes."""

    @staticmethod
    def arrange(points: np.ndarray) -> np.ndarray:
        """Return indices in tree order, splitting recursively at the median of the widest axis."""
        if len(points) <= LEAF_SIZE:
            return np.arange(len(points))
        order = np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")
        split_index = -(-len(points) // LEAF_SIZE) // 2 * LEAF_SIZE
        halves = (order[:split_index], order[split_index:])
        return np.concatenate([half[KdTree.arrange(points[half])] for half in halves])

    def __init__(self, ordered_points: np.ndarray):
        self._points = ordered_points
        self._squares = (ordered_points**2).sum(axis=1)
        self._starts = np.arange(0, len(ordered_points), LEAF_SIZE)
        self._lows = np.minimum.reduceat(ordered_points, self._starts)
        self._highs = np.maximum.reduceat(ordered_points, self._starts)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return the squared distance from each query to each leaf's bounding box."""
        return box_distances(queries, self._lows, self._highs)

    def first_radii(
        self, queries: np.ndarray, bounds: np.ndarray, n_points: int
    ) -> np.ndarray:
        """Return squared radii covering `n_points` of each query's nearest leaf, or all if fewer."""
        leaf_indices = self._starts[bounds.argmin(axis=1), None] + np.arange(LEAF_SIZE)
        distances = (
            (self._points.take(leaf_indices, 0, mode="clip") - queries[:, None]) ** 2
        ).sum(2)
        return np.sort(distances)[:, min(n_points, LEAF_SIZE) - 1] + _TOLERANCE

    def shells(
        self,
        queries: np.ndarray,
        bounds: np.ndarray,
        inner_radii: np.ndarray,
        outer_radii: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
        """Yield (query indices, leaf slice, mask) for points between each query's squared radii."""
        for index, start in enumerate(self._starts):
            query_indices = np.flatnonzero(
                (bounds[:, index] <= outer_radii) & (inner_radii < outer_radii)
            )
            active_queries, leaf = queries[query_indices], slice(
                start, start + LEAF_SIZE
            )
            distances = -2 * active_queries @ self._points[leaf].T
            distances += self._squares[leaf]
            lower, upper = (
                radii[query_indices] - (active_queries**2).sum(axis=1)
                for radii in (inner_radii, outer_radii)
            )
            in_shell = (distances > lower[:, None]) & (
                distances <= upper[:, None] + _TOLERANCE
            )
            has_match = in_shell.any(axis=1)
            yield query_indices[has_match], leaf, in_shell[has_match]


def projection(n_dimensions: int, n_projections: int, seed: int) -> np.ndarray:
    """Return a Gaussian random projection matrix for lifted vectors."""
    return np.random.default_rng(seed).standard_normal(
        (n_dimensions + 1, n_projections)
    )


def lift_to_unit_sphere(
    vectors: np.ndarray, radius: float | None = None
) -> tuple[np.ndarray, float]:
    """Return the vectors lifted to the unit sphere one dimension higher, and the scaling radius.

    `radius` must be at least the maximum vector norm, which is the default.
    """
    norms = np.linalg.norm(vectors, axis=1)
    radius = radius or norms.max()
    extra_coordinate = np.sqrt(np.maximum(1 - (norms / radius) ** 2, 0))
    return np.column_stack([vectors / radius, extra_coordinate]), radius


def box_distances(
    points: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to each bounding box."""
    return (
        (np.clip(points[:, None], lower_bounds, upper_bounds) - points[:, None]) ** 2
    ).sum(axis=2)


def squared_search_radius(cosines: np.ndarray, stop_ratio: float) -> np.ndarray:
    """Return the squared projected distance at which to stop, given the k-th best lifted cosine."""
    return stop_ratio * (2 - 2 * cosines + _TOLERANCE)


class Cell:
    """An index cell holding vectors and their ids, in the kd-tree order of the projected `points`.

    `n_verified` counts the inner products computed by searches, with no double counting.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projection_matrix: np.ndarray,
        radius: float | None = None,
        points: np.ndarray | None = None,
    ):
        self._ids = ids
        self._vectors = vectors
        self._matrix = projection_matrix
        self._radius = radius
        if points is None:
            lifted, self._radius = lift_to_unit_sphere(vectors, radius)
            points = lifted @ projection_matrix
        self._tree, self.n_verified = KdTree(points), 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        stop_ratio: float,
        min_scores: np.ndarray | float = -np.inf,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and inner products of each query's top k matches, excluding its own id.

        Vectors that score below the query's entry in `min_scores` are pruned from the search.
        """
        min_scores = np.broadcast_to(min_scores, len(queries))
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            candidate_mask = self._finalists(
                query_ids[batch], queries[batch], min_scores[batch], k, stop_ratio
            )
            for query, candidates in zip(
                queries[batch], map(np.flatnonzero, candidate_mask)
            ):
                # Sum sequentially so equal vectors get identical scores regardless of position.
                scores = np.cumsum(self._vectors[candidates] * query, axis=1)[:, -1]
                top_k = np.lexsort((self._ids[candidates], -scores))[:k]
                yield self._ids[candidates[top_k]], scores[top_k]

    def _finalists(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        stop_ratio: float,
    ) -> np.ndarray:
        """Score projected neighbours in expanding shells and return a top-k mask, including ties.

        A query stops once its shell reaches `stop_ratio` times its k-th true squared distance.
        """

        def get_stop_radii() -> np.ndarray:
            return squared_search_radius(kth_best, stop_ratio)

        norms = np.linalg.norm(queries, axis=1)
        directions = queries / norms[:, None]
        projected = directions @ self._matrix[:-1]
        scaled = directions / self._radius
        bounds = self._tree.bounds(projected)
        scores = np.full((len(queries), len(self._ids)), -np.inf)
        kth_best = min_scores / norms / self._radius
        inner_radii = np.full(len(queries), -np.inf)
        outer_radii = get_stop_radii()
        is_unbounded = np.isinf(kth_best)
        outer_radii[is_unbounded] = self._tree.first_radii(
            projected[is_unbounded], bounds[is_unbounded], k + 1
        )
        while len(active_indices := np.flatnonzero(inner_radii < outer_radii)):
            shell_mask = np.zeros(scores.shape, bool)
            for query_indices, leaf, in_shell in self._tree.shells(
                projected, bounds, inner_radii, outer_radii
            ):
                shell_mask[query_indices, leaf] = in_shell
            for i in active_indices:
                candidates = np.flatnonzero(shell_mask[i])
                needs_score = np.isinf(scores[i, candidates]) & (
                    self._ids[candidates] != query_ids[i]
                )
                scores[i, candidates[needs_score]] = (
                    self._vectors[candidates[needs_score]] @ scaled[i]
                )
                self.n_verified += int(needs_score.sum())
                if (
                    len(top_scores := scores[i][scores[i] > kth_best[i] - _TOLERANCE])
                    >= k
                ):
                    kth_best[i] = np.partition(top_scores, -k)[-k]
            inner_radii = outer_radii
            outer_radii = np.minimum(
                get_stop_radii(), np.maximum(2 * outer_radii, get_stop_radii() / 16)
            )
        return scores > kth_best[:, None] - _TOLERANCE


def search_cells(
    cells: Iterable[Cell],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    stop_ratio: float,
    min_scores: np.ndarray | float = -np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top k ids and scores across all cells. Unfilled slots score -inf.

    Cells are searched sequentially. The k-th best score so far becomes the next cell's minimum
    score, which progressively tightens the stopping criterion.
    """
    ids, scores = np.zeros((len(queries), 2 * k), np.int64), np.full(
        (len(queries), 2 * k), -np.inf
    )
    for cell in cells:
        scores[:, k:] = -np.inf
        results = cell.search(
            query_ids, queries, k, stop_ratio, np.maximum(scores[:, k - 1], min_scores)
        )
        for query_index, (new_ids, new_scores) in enumerate(results):
            slots = query_index, slice(k, k + len(new_ids))
            ids[slots], scores[slots] = new_ids, new_scores
        order = np.lexsort((ids, -scores))
        ids, scores = (np.take_along_axis(values, order, 1) for values in (ids, scores))
    return ids[:, :k], scores[:, :k]
