"""Exact all-pairs set similarity within a tile, a size-bounded group that fits in one task."""

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import runs

EDGE_SCHEMA = "src long, dst long"
# Per-row overhead added to each text's byte size, so that a tile's size limit also caps its row count.
ROW_BYTES = 2048

_MAX_MATRIX_CELLS = 1 << 20


def compute_intersection_sizes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes by multiplying the incidence matrix by its transpose."""
    sizes = np.diff(offsets)
    order = np.argsort(hashes)
    _, hash_counts = runs(hashes[order])
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order][
        np.repeat(hash_counts > 1, hash_counts)
    ]
    hash_counts = hash_counts[hash_counts > 1]
    columns = np.repeat(np.arange(len(hash_counts), dtype=np.int32), hash_counts)

    intersections = np.zeros((len(sizes), len(sizes)), np.int32)
    step = max(_MAX_MATRIX_CELLS // len(sizes), 1)
    for col_start in range(0, len(hash_counts), step):
        chunk = slice(
            *np.searchsorted(columns, np.array([col_start, col_start + step], np.int32))
        )
        incidence = np.zeros(
            (len(sizes), min(step, len(hash_counts) - col_start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - col_start] = 1
        for row in range(0, len(sizes), step):
            intersections[row : row + step] += (
                incidence[row : row + step] @ incidence.T
            ).astype(np.int32)
    np.fill_diagonal(intersections, sizes)
    return intersections


def find_similar_pairs(intersections: np.ndarray, threshold: float) -> np.ndarray:
    """Return a boolean matrix of the pairs with Jaccard similarity >= ``threshold``. All sets must be non-empty."""
    sizes = intersections.diagonal()
    return np.array(
        [
            overlap / (size + sizes - overlap) >= threshold
            for size, overlap in zip(sizes, intersections)
        ]
    )


def build_spanning_edges(is_similar: np.ndarray, components: np.ndarray) -> pa.Table:
    """Return a minimal set of edges (a spanning forest) that connects the components of all similar pairs."""
    components, edges = components.copy(), []
    for row in (
        (is_similar & (components[:, None] != components)).any(axis=1).nonzero()[0]
    ):
        neighbors = np.setdiff1d(components[is_similar[row]], components[row])
        edges += [{"src": components[row], "dst": neighbor} for neighbor in neighbors]
        components[np.isin(components, neighbors)] = components[row]
    return pa.Table.from_pylist(
        edges, pa.schema({"src": pa.int64(), "dst": pa.int64()})
    )
