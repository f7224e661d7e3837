"""Prefix filtering with token combinations (Wang et al., 2016), vectorised over a batch of sets.

Tokens are sorted by ascending frequency. Two similar sets differ in only a few tokens, so their prefixes must share at
least one. Frequent tokens are not selective, however, so tokens in the k-th frequency class are indexed in
combinations of k, which unrelated text is far less likely to match.

To limit the number of combinations, each class is hash-partitioned into buckets, and tokens only combine within a
bucket. A candidate that matches no combination from a bucket of n tokens lacks at least n - k + 1 of them. The prefix
is extended until these guaranteed mismatches exceed the maximum for a similar set, so there are no false negatives.

Large sets need more buckets than small ones, but both sets in a pair must use the same number. It is determined by
the size band of the smaller set (its size rounded down to a power of two), and each set emits signatures for every
band in which it could form a similar pair.
"""

from typing import NamedTuple

import numpy as np

from barloom.llm.arrays import lengths_to_offsets, concat_ranges, runs, splitmix64


class Signatures(NamedTuple):
    """Parallel arrays holding each signature's set index (``owner``), hash (``value``) and size bound (``reach``).

    ``reach`` is the size of the largest set that can be similar to the owner if this is their first shared signature.
    """

    owner: np.ndarray
    value: np.ndarray
    reach: np.ndarray


def min_required_overlap(
    size: np.ndarray, other_size: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return the overlap that two sets of these sizes need to reach a Jaccard similarity of ``threshold_pct``."""
    return -(-threshold_pct * (size + other_size) // (100 + threshold_pct))


def compute_prefix_signatures(
    tokens: np.ndarray,
    freq_levels: np.ndarray,
    offsets: np.ndarray,
    class_boundaries: np.ndarray,
    threshold_pct: int,
) -> Signatures:
    """Compute signatures for sets of token hashes, ordered by set.

    Sets with a similarity of at least ``threshold_pct`` share a signature. ``freq_levels`` increase with token
    frequency and are 0 for tokens unique to one set. Tokens at or above the first of the ``class_boundaries`` are
    combined in pairs, those at or above the second in triples, and so on.
    """
    sizes = np.diff(offsets)
    n_classes = len(class_boundaries) + 1
    shared_idx = freq_levels.nonzero()[0]
    shared_offsets = np.searchsorted(shared_idx, offsets)
    n_unique = sizes - np.diff(shared_offsets)
    set_idx, band, max_mismatches = _compute_prefix_bounds(
        sizes, n_unique, threshold_pct
    )
    # With this many buckets, even a set of only frequent tokens has more guaranteed mismatches than its limit.
    n_buckets = min_required_overlap(1 << band, 1 << band, threshold_pct) // (
        n_classes * (n_classes - 1) // 2 + 1
    )

    lengths = np.diff(shared_offsets)[set_idx]
    prefix_idx = np.arange(len(set_idx)).repeat(lengths)
    token_idx = shared_idx[concat_ranges(shared_offsets[set_idx], lengths)]
    token_idx = token_idx[
        np.argsort(prefix_idx << 8 | freq_levels[token_idx], kind="stable")
    ]
    sorted_tokens = tokens[token_idx]
    bucket_counts = np.maximum(n_buckets, 1)[prefix_idx]
    n_others = np.where(
        n_buckets[prefix_idx] > 0,
        np.searchsorted(class_boundaries, freq_levels[token_idx], "right"),
        0,
    )
    bucket_keys = (prefix_idx * n_classes + n_others) << 32 | (
        sorted_tokens % bucket_counts.astype(np.uint64)
    ).astype(np.int64)

    bucket_order = np.argsort(bucket_keys, kind="stable")
    positions = np.empty(len(bucket_keys), np.int64)
    positions[bucket_order], rank_in_bucket = np.arange(
        len(bucket_keys)
    ), concat_ranges(0, runs(bucket_keys[bucket_order])[1])
    ends_combination = rank_in_bucket[positions] >= n_others
    cumulative_ends = lengths_to_offsets(ends_combination)
    mismatches = (
        n_unique[set_idx[prefix_idx]]
        + cumulative_ends[:-1]
        - cumulative_ends[lengths_to_offsets(lengths)[prefix_idx]]
    )
    end_idx = (ends_combination & (mismatches <= max_mismatches[prefix_idx])).nonzero()[
        0
    ]

    source_idx, sums = _combinations(
        sorted_tokens[bucket_order],
        rank_in_bucket,
        positions[end_idx],
        n_others[end_idx],
    )
    end_idx = end_idx[source_idx]
    set_size = sizes[set_idx[prefix_idx[end_idx]]]
    hashes = splitmix64(sums + splitmix64(band[prefix_idx[end_idx]])).view(np.int64)
    return Signatures(
        set_idx[prefix_idx[end_idx]],
        hashes,
        (100 + threshold_pct) * (set_size - mismatches[end_idx]) // threshold_pct
        - set_size,
    )


def _compute_prefix_bounds(
    sizes: np.ndarray, n_unique: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each (set, band) pair that could have a match, with the maximum number of tokens a match may lack."""
    min_match_sizes = -(-threshold_pct * sizes // 100)
    min_band, max_band = (
        np.frexp(size)[1].astype(np.int64) - 1 for size in (min_match_sizes, sizes)
    )
    n_bands = (max_band - min_band + 1) * (sizes > 0)
    set_idx = np.arange(len(sizes)).repeat(n_bands)
    band = concat_ranges(min_band, n_bands)
    max_mismatches = sizes[set_idx] - min_required_overlap(
        sizes[set_idx], np.maximum(min_match_sizes[set_idx], 1 << band), threshold_pct
    )
    is_feasible = n_unique[set_idx] <= max_mismatches
    return set_idx[is_feasible], band[is_feasible], max_mismatches[is_feasible]


def _combinations(
    tokens: np.ndarray,
    rank_in_bucket: np.ndarray,
    positions: np.ndarray,
    n_others: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Combine the token at each position with every choice of ``n_others`` preceding tokens in its bucket.

    Return each combination's index into ``positions`` and the sum of its token hashes.
    """
    source_idx = np.arange(len(positions))
    sums = tokens[positions]
    for n_chosen in range(n_others.max(initial=0)):
        n_choices = np.where(
            n_others[source_idx] > n_chosen, rank_in_bucket[positions], 1
        )
        source_idx = source_idx.repeat(n_choices)
        sums = sums.repeat(n_choices)
        positions = concat_ranges(positions - n_choices, n_choices)
        is_incomplete = n_others[source_idx] > n_chosen
        positions = np.where(is_incomplete, positions, 0)
        sums[is_incomplete] += tokens[positions[is_incomplete]]
    return source_idx, sums
