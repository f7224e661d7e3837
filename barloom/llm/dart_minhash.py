"""Compute weighted word shingles and their DartMinHash signatures (Christiani, 2020) for batches of texts.

Each element's hash deterministically generates random points (the paper's "darts") in a weight-rank plane. A dart hits
a weighted set if it falls below its element's weight. Each dart is assigned to one signature coordinate, which stores
the minimum rank among its hits. Two sets then match in a coordinate with probability equal to their weighted Jaccard
similarity, and a signature of k coordinates needs about k log k darts instead of k hashes per element.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import (
    bounded_slices,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    runs,
    splitmix64,
)

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
_BATCH_DARTS = 1 << 16
_BATCH_BYTES = 1 << 16


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted shingle hashes, including duplicates, and their offsets.

    Words are split on ASCII whitespace. A text with fewer than ``shingle_size`` words, or none, yields one shingle.
    """
    word_hashes, word_offsets = _hash_words(*flatten_bytes(texts))
    n_words = np.diff(word_offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, shingle_size))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes

    n_shingles = np.diff(padded_offsets) - shingle_size + 1
    starts = concat_ranges(padded_offsets[:-1], n_shingles)
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(shingle_size):
        hashes = splitmix64(hashes ^ padded[shift:][starts])
    offsets = lengths_to_offsets(n_shingles)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    return hashes, offsets


def to_weighted_sets(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct elements of each sorted sequence, their counts and the per-sequence offsets."""
    starts, counts = runs(
        hashes, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    )
    return hashes[starts], counts, np.searchsorted(starts, offsets)


def multiset_shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Give each shingle occurrence a distinct hash, so set Jaccard similarity equals the texts' weighted Jaccard."""
    hashes, offsets = shingle_hashes(texts, shingle_size)
    _, counts, _ = to_weighted_sets(hashes, offsets)
    return hashes + concat_ranges(0, counts).view(np.uint64), offsets


def compute_minhash_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return each set's minimum dart ranks in ``size`` coordinates. Sets must be non-empty with positive weights."""
    lengths = np.diff(offsets)
    target_darts = math.ceil(size * (math.log(size) + 2))
    # Dart density is one per unit area. The few sets left with an empty coordinate retry with double the rank limit.
    rank_limit = target_darts / np.add.reduceat(weights, offsets[:-1])
    signatures = np.full((len(lengths), size), np.inf)
    pending = np.arange(len(lengths))
    while len(pending):
        for batch_slice in bounded_slices(
            lengths[pending] + target_darts, _BATCH_DARTS
        ):
            batch = pending[batch_slice]
            element_idx = concat_ranges(offsets[batch], lengths[batch])
            set_idx = np.repeat(batch, lengths[batch])
            hit_idx, rank, dart_hash = _hits(
                elements[element_idx], weights[element_idx], rank_limit[set_idx]
            )
            np.minimum.at(
                signatures.reshape(-1),
                set_idx[hit_idx] * size + (dart_hash % size).view(np.int64),
                rank,
            )
        pending = pending[np.isinf(signatures[pending]).any(axis=1)]
        rank_limit[pending] *= 2
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each band to a signed 64-bit key."""
    bands = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    keys = splitmix64(np.arange(n_bands))
    for row in range(bands.shape[2]):
        keys = splitmix64(keys ^ bands[:, :, row])
    return keys.view(np.int64)


def _hits(
    elements: np.ndarray, weights: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and hash of every dart below its element's weight and rank limit.

    Region v covers the weights from 2^v - 1 to 2^(v+1) - 1. It is split along the rank axis into unit-area cells, each
    containing a Poisson-distributed number of darts.
    """
    n_regions = np.ceil(np.log2(weights + 1)).astype(np.int64)
    element_idx = np.repeat(np.arange(len(elements)), n_regions)
    level = concat_ranges(0, n_regions)
    width = (1 << level).astype(float)
    coverage = (weights[element_idx] + 1) / width - 1
    scaled_limit = limits[element_idx] * width
    region_hash = splitmix64(splitmix64(elements)[element_idx] + level.view(np.uint64))

    n_cells = np.ceil(scaled_limit).astype(np.int64)
    region = np.repeat(np.arange(len(element_idx)), n_cells)
    cell = concat_ranges(0, n_cells)
    cell_hash = splitmix64(region_hash[region] + cell.view(np.uint64))
    n_darts = np.searchsorted(_POISSON_CDF, _hash_to_uniform(cell_hash))

    cell_idx = np.repeat(np.arange(len(cell)), n_darts)
    region = region[cell_idx]
    rank_hash = splitmix64(
        cell_hash[cell_idx] + concat_ranges(0, n_darts).view(np.uint64)
    )
    scaled_rank = cell[cell_idx] + _hash_to_uniform(rank_hash)
    weight_hash = splitmix64(rank_hash)
    hit_idx = (
        (scaled_rank < scaled_limit[region])
        & (_hash_to_uniform(weight_hash) < coverage[region])
    ).nonzero()[0]
    region = region[hit_idx]
    return (
        element_idx[region],
        scaled_rank[hit_idx] / width[region],
        splitmix64(weight_hash[hit_idx]),
    )


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) * 2.0**-53


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] != is_whitespace[:-1]
    is_boundary[offsets] = True
    starts = (is_boundary[:-1] & ~is_whitespace).nonzero()[0]
    lengths = (is_boundary[1:] & ~is_whitespace).nonzero()[0] + 1 - starts

    hashes = np.empty(len(starts), np.uint64)
    for batch in bounded_slices(lengths, _BATCH_BYTES):
        pos = concat_ranges(0, lengths[batch])
        word_bytes = data[np.repeat(starts[batch], lengths[batch]) + pos]
        hashes[batch] = np.add.reduceat(
            splitmix64(pos << 8 | word_bytes), lengths_to_offsets(lengths[batch])[:-1]
        )
    return hashes, np.searchsorted(starts, offsets)
