"""Vantage-point tree for batched nearest neighbour search over one shard's vectors.

The tree is stored implicitly as a row ordering. A range of more than `LEAF_SIZE` rows starts with
its vantage point, followed by the half inside that point's radius and then the half outside it.

See Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric Spaces"
(1993).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF_SIZE = 64

# Relative tolerance on bounds, so that rounding error never prunes a true neighbour or a tie.
_PRUNING_TOLERANCE = 1e-9


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray


def arrange(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the tree, returning the row order and the vantage point radii in that order."""
    order = np.arange(len(values))
    radii = np.zeros(len(values))
    stack = [(0, len(values))]
    while stack:
        start, stop = stack.pop()
        if stop - start <= LEAF_SIZE:
            continue
        # Use the row farthest from the parent's vantage point (the last), as such rows split best.
        vantage = order[stop - 1]
        others = order[start : stop - 1].copy()
        distances = _distances(values[others], values[vantage])
        nearest_first = np.argsort(distances, kind="stable")
        middle = _split_index(start, stop)
        order[start], order[start + 1 : stop] = vantage, others[nearest_first]
        radii[start] = distances[nearest_first[middle - start - 1]]
        stack += [(start + 1, middle), (middle, stop)]
    return order, radii


class KnnSearch:
    """Find each query's `k` nearest neighbours in `tree`, excluding self-matches.

    `tree` must be in the order returned by `arrange`. By the triangle inequality, a query's
    distance to a split boundary is a lower bound on its distance to any row on the other side.
    That subtree is pruned when the bound, multiplied by `relaxation`, exceeds the query's current
    k-th smallest distance.
    """

    def __init__(
        self,
        tree: Vectors,
        radii: np.ndarray,
        queries: Vectors,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._radii = radii
        self._queries = queries
        self._relaxation = relaxation
        self._tree_squares = _squared_norms(tree.values)
        self._query_squares = _squared_norms(queries.values)
        self._distances = np.full((len(queries.ids), k), np.inf)
        self._positions = np.zeros((len(queries.ids), k), np.int64)
        self.compared = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query ids, tree positions and distances of the matches."""
        self._visit(0, len(self._tree.ids), np.arange(len(self._queries.ids)))
        found = np.isfinite(self._distances)
        return (
            self._queries.ids[found.nonzero()[0]],
            self._positions[found],
            self._distances[found],
        )

    def _visit(self, start: int, stop: int, query_idx: np.ndarray) -> None:
        if not len(query_idx):
            return
        if stop - start <= LEAF_SIZE:
            self._compare(start, stop, query_idx)
            return
        self._compare(start, start + 1, query_idx)
        radius = self._radii[start]
        middle = _split_index(start, stop)
        distances = _distances(
            self._queries.values[query_idx], self._tree.values[start]
        )
        bounds = self._relaxation * (
            np.abs(distances - radius) - _PRUNING_TOLERANCE * (distances + radius)
        )
        inside = distances < radius

        # Queries with fewer than k matches visit their own side first. The rest run as one batch.
        outer_first = ~inside & np.isinf(self._distances[query_idx, -1])
        self._visit(middle, stop, query_idx[outer_first])
        self._visit(
            start + 1,
            middle,
            query_idx[inside | (bounds <= self._distances[query_idx, -1])],
        )
        visit_outer = ~outer_first & (
            ~inside | (bounds <= self._distances[query_idx, -1])
        )
        self._visit(middle, stop, query_idx[visit_outer])

    def _compare(self, start: int, stop: int, query_idx: np.ndarray) -> None:
        """Prefilter rows with one matrix product, then update the top k using exact distances."""
        self.compared += len(query_idx) * (stop - start)
        queries = self._queries.values[query_idx]
        values = self._tree.values[start:stop]
        squared_norms = (
            self._query_squares[query_idx, None] + self._tree_squares[start:stop]
        )
        approx_sq_distances = (
            1 - _PRUNING_TOLERANCE
        ) * squared_norms - 2 * queries @ values.T
        is_candidate = approx_sq_distances <= self._distances[query_idx, -1:] ** 2
        is_candidate &= self._queries.ids[query_idx, None] != self._tree.ids[start:stop]
        rows, columns = is_candidate.nonzero()
        if not len(rows):
            return
        exact_distances = np.full(is_candidate.shape, np.inf)
        exact_distances[rows, columns] = _distances(queries[rows], values[columns])

        has_candidates = is_candidate.any(axis=1)
        query_idx = query_idx[has_candidates]
        exact_distances = exact_distances[has_candidates]
        distances = np.hstack([self._distances[query_idx], exact_distances])
        new_positions = np.broadcast_to(np.arange(start, stop), exact_distances.shape)
        positions = np.hstack([self._positions[query_idx], new_positions])
        top_k = np.lexsort((self._tree.ids[positions], distances))[
            :, : self._positions.shape[1]
        ]
        self._distances[query_idx] = np.take_along_axis(distances, top_k, axis=1)
        self._positions[query_idx] = np.take_along_axis(positions, top_k, axis=1)


def _split_index(start: int, stop: int) -> int:
    return (start + 1 + stop) // 2


def _squared_norms(values: np.ndarray) -> np.ndarray:
    return np.square(values).sum(axis=1)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(_squared_norms(left - right))
