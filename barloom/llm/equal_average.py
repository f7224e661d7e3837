"""Equal-average nearest-neighbour search (Guan and Kamel, 1992), which prunes most codebook entries.

By the Cauchy-Schwarz inequality, two d-dimensional vectors whose sums differ by g have a squared distance of at least
g * g / d. Entries are sorted by sum, and the search expands outward from the query vector's sum until this lower bound
exceeds the best distance found. Each step is vectorized across the batch.
"""

from typing import NamedTuple

import numpy as np

_INFINITE_DISTANCE = 1 << 62


class NearestNeighbourResult(NamedTuple):
    """Each vector's nearest ``entry`` and squared ``distance`` to it, plus the total number of distances computed."""

    entry: np.ndarray
    distance: np.ndarray
    n_compared: int


def nearest_entries(
    vectors: np.ndarray, codebook: np.ndarray
) -> NearestNeighbourResult:
    """Find each vector's exact nearest ``codebook`` row. Both inputs are integer arrays. Ties go to the lower index."""
    dim = codebook.shape[1]
    order = np.argsort(codebook.sum(axis=1), kind="stable")
    # Pad both ends with sentinels that are never chosen as the nearer sum.
    sums = np.concatenate(
        [[-_INFINITE_DISTANCE], codebook.sum(axis=1)[order], [_INFINITE_DISTANCE]]
    )
    nearest = np.zeros(len(vectors), np.int64)
    min_dist = np.full(len(vectors), _INFINITE_DISTANCE // dim)
    n_compared = 0

    active = np.arange(len(vectors))
    query_sums = vectors.sum(axis=1)
    upper = np.searchsorted(sums, query_sums)
    for n_visited in range(len(codebook)):
        lower = upper - n_visited - 1
        use_upper = sums[upper] - query_sums <= query_sums - sums[lower]
        pos = np.where(use_upper, upper, lower)
        # Use <= because an entry whose bound equals the best distance may still tie and have a lower index.
        remaining = ((sums[pos] - query_sums) ** 2 <= dim * min_dist[active]).nonzero()[
            0
        ]
        if not len(remaining):
            break
        active = active[remaining]
        query_sums = query_sums[remaining]
        upper = (upper + use_upper)[remaining]
        candidate = order[pos[remaining] - 1]
        diffs = vectors.take(active, axis=0) - codebook.take(candidate, axis=0)
        dist = np.einsum("ij,ij->i", diffs, diffs)
        prev_min = min_dist[active]
        improved = (
            (dist < prev_min) | (dist == prev_min) & (candidate < nearest[active])
        ).nonzero()[0]
        nearest[active[improved]], min_dist[active[improved]] = (
            candidate[improved],
            dist[improved],
        )
        n_compared += len(active)
    return NearestNeighbourResult(nearest, min_dist, n_compared)
