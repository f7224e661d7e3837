"""A vantage-point tree (Yianilos, 1993) for batched k-nearest-neighbor search over one shard of vectors.

The metric is the Euclidean distance between unit vectors, which decreases as cosine similarity increases. The tree is
stored implicitly, without pointers: each node is a range of rows holding its vantage point, then the half of the
points inside that point's radius, then the half outside it.
"""

from collections import deque

import numpy as np

from barloom.llm.arrays import concat_ranges, runs

# Allow for floating-point error in distances, so that exact search never prunes a tie.
_PRUNING_TOLERANCE = 1e-6
_NO_ID = np.iinfo(np.int64).max
_MAX_BATCH_CELLS = 1 << 20


class Vectors:
    """A batch of finite, non-zero row vectors and their ids."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        # Scaling by a power of two preserves cosines bit for bit and avoids overflow and underflow when squaring.
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        self.ids = ids
        self.values = np.ldexp(values.astype(np.float64), -exponents)
        self.norms = np.sqrt(np.square(self.values).sum(axis=1))
        self.directions = self.values / self.norms[:, None]


def build_tree(points: Vectors, leaf_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation that puts ``points`` in tree order, and the node radii in that order (NaN in leaves)."""
    order = np.arange(len(points.ids))
    radius = np.full(len(points.ids), np.nan)
    nodes = [(0, len(order))]
    while nodes:
        start, stop = nodes.pop()
        if stop - start > max(leaf_size, 2):
            # Pick the last row: it is the farthest from the parent's vantage point, which diversifies the splits.
            vantage = order[stop - 1]
            remaining = order[start : stop - 1]
            distance = _cosine_to_euclidean(
                points.directions[remaining] @ points.directions[vantage]
            )
            by_distance = np.argsort(distance, kind="stable")
            middle = _split_index(start, stop)
            order[start:stop] = np.append(vantage, remaining[by_distance])
            radius[start] = distance[by_distance[middle - start - 1]]
            nodes += [(start + 1, middle), (middle, stop)]
    return order, radius


class KnnSearch:
    """Find each query's top ``k`` ``ids`` and ``scores`` in one tree. Scores are descending and padded with -inf.

    The triangle inequality gives a lower bound on the distance to any point in a node. The node is pruned if
    ``relaxation`` times that bound exceeds the query's current k-th best distance. Only ``eligible`` points are returned.
    """

    def __init__(
        self,
        points: Vectors,
        radius: np.ndarray,
        eligible: np.ndarray,
        queries: Vectors,
        k: int,
        relaxation: float,
    ) -> None:
        self._points = points
        self._eligible = eligible
        self._queries = queries
        n_queries = len(queries.ids)
        self.ids = np.full((n_queries, k), _NO_ID)
        self.scores = np.full((n_queries, k), -np.inf)
        self.comparisons = 0
        self._reach = np.full(n_queries, np.inf)

        # Descend to each query's own leaf first, to tighten its search radius before backtracking to other nodes.
        nodes = deque(
            [(0, len(radius), np.arange(n_queries), np.zeros(n_queries), True)]
        )
        while nodes:
            start, stop, query_idx, lower_bound, descending = nodes.pop()
            in_range = lower_bound * relaxation <= self._reach[query_idx]
            query_idx = query_idx[in_range]
            lower_bound = lower_bound[in_range]
            if not len(query_idx):
                continue
            if np.isnan(radius[start]):
                self._visit(query_idx, start, stop)
                continue
            signed_gap = self._visit(query_idx, start, start + 1)[:, 0] - radius[start]
            middle = _split_index(start, stop)
            for child, gap in (
                ((start + 1, middle), signed_gap),
                ((middle, stop), -signed_gap),
            ):
                child_bound = np.maximum(lower_bound, gap - _PRUNING_TOLERANCE)
                on_path = (gap <= 0) & descending
                nodes.append((*child, query_idx[on_path], child_bound[on_path], True))
                (nodes.appendleft if descending else nodes.append)(
                    (*child, query_idx[~on_path], child_bound[~on_path], False)
                )

    def _visit(self, query_idx: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Compare the queries with a range of points, update their top-k results and return the distance matrix."""
        distance = _cosine_to_euclidean(
            self._queries.directions[query_idx] @ self._points.directions[start:stop].T
        )
        self.comparisons += distance.size
        not_self = self._queries.ids[query_idx, None] != self._points.ids[start:stop]
        rows, columns = (
            (distance <= self._reach[query_idx, None])
            & not_self
            & self._eligible[start:stop]
        ).nonzero()
        step = _MAX_BATCH_CELLS // self._points.values.shape[1] + 1
        for i in range(0, len(rows), step):
            self._keep_best(
                query_idx[rows[i : i + step]], start + columns[i : i + step]
            )
        return distance

    def _keep_best(self, query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        # Unlike a matrix product, a row-wise sum rounds equal vectors identically, so ties resolve to the smaller id.
        products = (
            self._queries.values[query_idx] * self._points.values[point_idx]
        ).sum(axis=1)
        cosines = products / (
            self._queries.norms[query_idx] * self._points.norms[point_idx]
        )
        updated = query_idx[runs(query_idx)[0]]
        k = self.ids.shape[1]
        query_keys = np.append(np.repeat(updated, k), query_idx)
        ids = np.append(self.ids[updated], self._points.ids[point_idx])
        scores = np.append(self.scores[updated], cosines)
        order = np.lexsort((ids, -scores, query_keys))
        top_k = order[
            concat_ranges(runs(query_keys[order])[0], np.full(len(updated), k))
        ].reshape(-1, k)
        self.ids[updated], self.scores[updated] = ids[top_k], scores[top_k]
        self._reach[updated] = (
            _cosine_to_euclidean(scores[top_k[:, -1]]) + _PRUNING_TOLERANCE
        )


def _split_index(start: int, stop: int) -> int:
    return (start + 1 + stop) // 2


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))
