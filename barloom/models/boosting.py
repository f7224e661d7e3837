"""Gradient-boosted regression trees with squared-error loss for a single series.

Each instrument gets its own ensemble, trained within a single task. MLlib can only fit one model to a whole table,
with several cluster-wide jobs per tree; ``models.shared`` uses it for that purpose.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import accumulate, compress, pairwise
from typing import NamedTuple

import numpy as np

from barloom.models.buffers import (
    allocate_aligned_rows,
    reuse_freed_memory,
    short_buffers,
)
from barloom.operators.lags import Examples, FeatureColumns

TREES_SCHEMA = "n_trees int, base double, split_on array<int>, split_at array<double>, leaves array<double>"

# Number of feature values summed per chunk, sized to fit in the CPU cache.
_CACHED_VALUES = 65_536
# Number of features per candidate bundle, limited by how many bin indices pack into a 64-bit integer.
_TREES_PER_BATCH = 8
# Number of feature pairs whose joint histograms fit in the CPU cache.
_CACHED_PAIRS = 36
# If at least this fraction of bins is used, every feature is padded to the full number of splits.
_DENSE_THRESHOLD = 0.75
# Lag features share a run-length encoding if its lookup table needs at most this many cells per run saved.
_CELLS_PER_RUN = 4
# LRU cache size for materialized columns, since trees repeatedly split on the same few features.
_MAX_CACHED_COLUMNS = 48
# Maximum number of trees scored per batch.
_SCORED_TREES = 10
# Maximum total number of examples when several folds of a series are trained in one batch.
_MAX_BATCHED_EXAMPLES = 131_072

# A dataset as (feature columns, labels).
Sample = tuple[Sequence[np.ndarray], np.ndarray]


def assign_bins(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Count the sorted ``thresholds`` below each value. With few thresholds, this is faster than a binary search."""
    at_or_below = (values <= thresholds[:, None]).view(np.uint8)
    return len(thresholds) - at_or_below.sum(
        axis=0, dtype=np.min_scalar_type(len(thresholds))
    )


def assign_leaves(goes_right: np.ndarray) -> np.ndarray:
    """Return each example's leaf index in a complete tree, given a decision mask of shape (split, example)."""
    leaves = np.arange(len(goes_right) + 1, dtype=np.min_scalar_type(len(goes_right)))[
        :, None
    ]
    while half := len(leaves) // 2:
        leaves = leaves[::2] + goes_right[half - 1 : 2 * half - 1].view(np.uint8) * (
            leaves[1::2] - leaves[::2]
        )
    return leaves[0]


def _sizes_to_slices(sizes: Sequence[int]) -> list[slice]:
    """Return each fit's slice of the concatenated examples."""
    return [slice(*bounds) for bounds in pairwise(accumulate(sizes, initial=0))]


class _Scorer:
    """Scores several ``subsets`` of one dataset, each with its own tree."""

    def __init__(self, columns: Sequence[np.ndarray], subsets: Sequence[slice]):
        self._column = lru_cache(_MAX_CACHED_COLUMNS)(columns.__getitem__)
        self._parts = subsets
        sizes = [len(self._column(0)[subset]) for subset in subsets]
        self.spans = _sizes_to_slices(sizes)
        self._owners = np.arange(len(subsets)).repeat(sizes)

    def predict(
        self, split_on: np.ndarray, split_at: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Score trees indexed by (round, subset). Returns one row per round, with subsets located by ``spans``."""
        n_rounds, n_subsets, n_splits = split_on.shape
        goes_right = np.empty((n_splits * n_rounds, len(self._owners)), dtype=bool)
        by_subset = (
            nodes.transpose(1, 2, 0).reshape(n_subsets, -1).tolist()
            for nodes in (split_on, split_at)
        )
        for subset, span, features, thresholds in zip(
            self._parts, self.spans, *by_subset
        ):
            for mask, feature, threshold in zip(
                goes_right[:, span], features, thresholds
            ):
                np.greater(self._column(feature)[subset], threshold, out=mask)
        offsets = (n_splits + 1) * (
            n_subsets * np.arange(n_rounds)[:, None] + self._owners
        )
        return leaves.take(
            offsets
            + assign_leaves(goes_right.reshape(n_splits, -1)).reshape(offsets.shape)
        )


@dataclass(frozen=True)
class Trees:
    """Complete binary trees, one per row. Node i has children 2i + 1 and 2i + 2; larger values go right."""

    base: float
    split_on: np.ndarray
    split_at: np.ndarray
    leaves: np.ndarray

    @property
    def n_trees(self) -> int:
        return len(self.leaves)

    def predict(self, features: np.ndarray) -> np.ndarray:
        example = np.arange(len(features))[:, None]
        tree = np.arange(self.n_trees)
        n_splits = self.split_on.shape[1]
        node = np.zeros_like(tree)
        for _ in range(n_splits.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    features[example, self.split_on[tree, node]]
                    > self.split_at[tree, node]
                )
            )
        return self.base + self.leaves[tree, node - n_splits].sum(axis=1)

    @cached_property
    def _left_children(self) -> np.ndarray:
        """Index of each split's left child in the flattened splits, or in the flattened leaves at the last level."""
        n_splits = self.split_on.shape[1]
        tree = np.arange(self.n_trees)[:, None]
        child = 2 * np.arange(n_splits) + 1
        return np.where(
            child < n_splits,
            tree * n_splits + child,
            tree * (n_splits + 1) + child - n_splits,
        )

    def predict_one(self, features: np.ndarray) -> float:
        """Predict a single example with few array operations, to keep step-by-step forecasting fast."""
        next_nodes = self._left_children + (
            features.take(self.split_on) > self.split_at
        )
        node = next_nodes[:, 0]
        for _ in range(1, next_nodes.shape[1].bit_length()):
            node = next_nodes.take(node)
        return self.base + self.leaves.take(node).sum()

    def predict_by_column(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Predict from columnar features, reading only the columns used in splits."""
        total = self.base
        scorer = _Scorer(columns, [slice(None)])
        for start in range(0, self.n_trees, _SCORED_TREES):
            batch = (
                arr[start : start + _SCORED_TREES, None]
                for arr in (self.split_on, self.split_at, self.leaves)
            )
            total = sum(scorer.predict(*batch), total)
        return total

    def to_row(self) -> dict:
        """Serialize the ensemble to a row matching ``TREES_SCHEMA``."""
        arrays = {
            name: getattr(self, name).ravel().tolist()
            for name in ("split_on", "split_at", "leaves")
        }
        return {"n_trees": self.n_trees, "base": self.base, **arrays}

    @classmethod
    def from_row(cls, row: dict) -> "Trees":
        dtypes = {"split_on": int, "split_at": float, "leaves": float}
        arrays = (
            np.array(row[name], dtype).reshape(row["n_trees"], -1)
            for name, dtype in dtypes.items()
        )
        return cls(np.nan if row["base"] is None else row["base"], *arrays)


def _repeat_weights(weights: np.ndarray, width: int) -> np.ndarray:
    """Equivalent to ``weights.repeat(width)``, but several times faster by broadcasting into rows."""
    rows = np.empty((len(weights), width))
    rows[:] = weights[:, None]
    return rows.ravel()


def _scatter_add(
    slots: np.ndarray, indices: np.ndarray, weights: np.ndarray, n_slots: int
) -> np.ndarray:
    """Add the weight of each example in ``indices`` to every histogram slot listed in its row of ``slots``."""
    width, sums = slots.shape[1], None
    chunk_size = 1 + _CACHED_VALUES // (width + 1)
    for start in range(0, len(indices), chunk_size):
        chunk = slots.take(indices[start : start + chunk_size], axis=0)
        chunk_sums = np.bincount(
            chunk.ravel(),
            _repeat_weights(weights[start : start + chunk_size], width),
            n_slots,
        )
        sums = chunk_sums if sums is None else np.add(sums, chunk_sums, out=sums)
    return np.zeros(n_slots) if sums is None else sums


class _FeaturePairs:
    """Joint histograms of feature pairs. Each example updates one bin per pair, which is faster on large inputs."""

    def __init__(self, bins: np.ndarray, features: np.ndarray, size: int):
        n_blocks = math.ceil(len(features) / (2 * _CACHED_PAIRS))
        width = math.ceil(len(features) / (2 * n_blocks))
        self._ones = np.ones(size)
        self._n_joint = size * width * size
        self._joint = np.empty(
            (n_blocks, bins.shape[1], width), np.min_scalar_type(self._n_joint)
        )
        # Map each (feature, bin) to its position in a ``sums`` row. Other features map to the last one, which stays 0.
        positions = np.arange(n_blocks * 2 * width * size).reshape(n_blocks, 2, -1)
        dtype = self._joint.dtype
        self.places = np.full((len(bins), size), positions.size)
        self.n_places = positions.size + 1
        offsets = np.arange(0, width * size, size, dtype=dtype)[:, None]
        for block, (first, second) in enumerate(
            np.resize(features, (n_blocks, 2, width))
        ):
            self._joint[block] = (
                bins[first].astype(dtype) * (width * size) + offsets + bins[second]
            ).T
            self.places[first] = positions[block, 0].reshape(size, width).T
            self.places[second] = positions[block, 1].reshape(width, size)

    def sums(
        self, indices: np.ndarray, weights: np.ndarray, bounds: list[int]
    ) -> np.ndarray:
        """Return per-feature histograms of ``weights`` for each segment of ``indices`` delimited by ``bounds``."""
        (n_blocks, _, width), size = self._joint.shape, len(self._ones)
        rows = np.zeros((len(bounds) - 1, self.n_places))
        sums = rows[:, :-1].reshape(len(rows), n_blocks, 2, width * size)
        for row, (start, stop) in enumerate(pairwise(bounds)):
            if start == stop:
                continue
            segment = indices[start:stop]
            repeated = _repeat_weights(weights[start:stop], width)
            for block in range(n_blocks):
                joint_hist = np.bincount(
                    self._joint[block].take(segment, axis=0).ravel(),
                    repeated,
                    self._n_joint,
                )
                joint_hist.reshape(-1, size).dot(self._ones, out=sums[row, block, 0])
                self._ones.dot(joint_hist.reshape(size, -1), out=sums[row, block, 1])
        return rows


class _SharedRuns:
    """Run-length encoding shared by all lags of a slowly changing column, since each lag only shifts it by one row."""

    def __init__(self, bounds: np.ndarray, goes_left: np.ndarray, lags: int):
        """``bounds`` holds the series' run boundaries; ``goes_left`` is a mask of shape (condition, run)."""
        self._bounds = bounds
        self._goes_left = goes_left.astype(float)
        self._lags = lags
        self._running = np.zeros(bounds[-1] + lags + 1)
        self._windows = np.lib.stride_tricks.sliding_window_view(
            self._running, lags + 1
        )

    def left_sums(self, indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the total weight of the examples that go left, for each split condition and lag."""
        dense_weights = np.zeros(len(self._running), np.int64)
        dense_weights[self._lags + 1 :][indices] = weights
        self._running[:] = dense_weights.cumsum()
        prefix_sums = self._windows[self._bounds]
        return self._goes_left.dot(prefix_sums[1:] - prefix_sums[:-1])


class _SplitCandidates:
    """A flat list of candidate splits at each feature's quantiles, along with the binned feature values.

    Calendar features are constant over long runs of examples, so they are run-length encoded and summed per run. The
    hours of adjacent rows have few distinct combinations, so those features are bundled and summed once per bundle.

    Pass ``sizes`` to batch several fits, each on a prefix of that many examples. Their examples are concatenated, as
    are their splits, which are padded to ``per_fit`` by repeating the last one.
    """

    def __init__(
        self, columns: Sequence[np.ndarray], n_bins: int, sizes: Sequence[int] = ()
    ):
        self.sizes = list(sizes) or [len(columns[0])]
        self.spans, n_examples = _sizes_to_slices(self.sizes), sum(self.sizes)
        self._bounds = np.cumsum([0, *self.sizes])
        n_edges = self._bin(columns, n_bins)
        size = n_bins + 1
        n_changes = np.array(
            [np.count_nonzero(bins[1:] != bins[:-1]) for bins in self._bins]
        )
        use_rle = n_changes < n_examples / 8
        self._shared_runs = None
        is_shared = np.zeros_like(use_rle)
        shared_positions = 0
        if isinstance(columns, FeatureColumns) and len(self.sizes) == 1:
            is_shared, shared_positions = self._share_runs(
                columns, use_rle, n_changes + 1
            )
        self._lay_out(is_shared, shared_positions, size)
        # Bin indices spanning several fits are too large to pack into a bundle.
        can_bundle = (n_edges[0] <= min(n_bins, 256)) & (len(self.sizes) == 1)
        self._pair(self._bundle(np.flatnonzero(~use_rle), can_bundle), ~is_shared, size)
        rle_input = self._numbered_bins(use_rle & ~is_shared).ravel()
        starts = np.flatnonzero(
            np.append(rle_input[:1] >= 0, rle_input[1:] != rle_input[:-1])
        )
        lengths = np.diff(starts, append=len(rle_input))
        run_bins = rle_input[starts]
        order = np.argsort(run_bins, kind="stable")
        starts = starts[order] % n_examples
        self._runs = (
            *np.unique(run_bins[order].astype(np.intp), return_index=True),
            starts,
            starts + lengths[order],
        )

    def _bin(self, columns: Sequence[np.ndarray], n_bins: int) -> np.ndarray:
        """Bin each feature by quantile and record the candidate splits. Returns the bin count per fit and feature."""
        self._bins = np.empty(
            (len(columns), sum(self.sizes)), np.min_scalar_type(n_bins)
        )
        quantiles = np.empty((len(self.sizes), len(columns), n_bins + 1))
        is_distinct = np.ones(quantiles.shape, dtype=bool)
        chunk_size = 1 + _CACHED_VALUES // max(self.sizes)
        ranks = [
            np.linspace(0, size - 1, n_bins + 1).astype(int) for size in self.sizes
        ]
        for start in range(0, len(columns), chunk_size):
            chunk = slice(start, start + chunk_size)
            block = np.array(
                [columns[feature] for feature in range(len(columns))[chunk]]
            )
            for fit, (n, span) in enumerate(zip(self.sizes, self.spans)):
                quantiles[fit, chunk] = cuts = np.sort(block[:, :n]).take(
                    ranks[fit], axis=1
                )
                is_distinct[fit, chunk, 1:] = (cuts[:, 1:] != cuts[:, :-1]) & ~np.isnan(
                    cuts[:, :-1]
                )
                for bins, col, edges, mask in zip(
                    self._bins[chunk, span], block[:, :n], cuts, is_distinct[fit, chunk]
                ):
                    bins[:] = assign_bins(col, edges[mask][:-1])
        self._list_splits(quantiles, is_distinct)
        return is_distinct.sum(axis=2)

    def _list_splits(self, quantiles: np.ndarray, is_distinct: np.ndarray) -> None:
        """Create a candidate split at each distinct quantile of each fit and feature."""
        (n_fits, _, size), n_edges = is_distinct.shape, is_distinct.sum(
            axis=2, keepdims=True
        )
        # When few bins are unused, evaluating them is cheaper than filtering them out.
        by_fit = [
            np.flatnonzero(row)
            for row in (np.arange(size) < n_edges)
            | (is_distinct.mean() >= _DENSE_THRESHOLD)
        ]
        self.per_fit = max(map(len, by_fit))
        positions = np.concatenate(
            [
                candidates.take(np.arange(self.per_fit), mode="clip")
                for candidates in by_fit
            ]
        )
        self.feature, self._own_bins = np.divmod(positions, size)
        edges = np.sort(
            np.where(is_distinct, quantiles, quantiles[..., -1:]), kind="stable"
        )
        self.threshold = edges[
            np.arange(n_fits).repeat(self.per_fit), self.feature, self._own_bins
        ]

    def _lay_out(
        self, is_shared: np.ndarray, shared_positions: np.ndarray | int, size: int
    ) -> None:
        """Lay out a histogram grid with ``size`` bins per fit and feature, so prefix sums take one matrix product."""
        n_fits = len(self.sizes)
        rows = np.cumsum(~is_shared) - 1
        self._first_bins = size * (rows + (rows[-1] + 1) * np.arange(n_fits)[:, None])
        self._n_cells, self._triangle = int(n_fits * (rows[-1] + 1) * size), np.triu(
            np.ones((size, size))
        )
        positions = (
            self._first_bins[np.arange(n_fits).repeat(self.per_fit), self.feature]
            + self._own_bins
        )
        positions[is_shared[self.feature]] = self._n_cells + shared_positions
        self._places = (
            None if np.array_equal(positions, np.arange(self._n_cells)) else positions
        )

    def _numbered_bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bins of ``features`` as flat indices into the histogram grid."""
        bins = self._bins[features].astype(np.min_scalar_type(self._n_cells))
        for span, offsets in zip(self.spans, self._first_bins):
            bins[:, span] += offsets[features, None].astype(bins.dtype)
        return bins

    def _bundle(self, features: np.ndarray, can_bundle: np.ndarray) -> np.ndarray:
        """Record the ``_slots`` each example updates: single bins, or bin combinations that are expanded later.

        Returns the unbundled features, whose slots come first.
        """
        unbundled = features[~can_bundle[features]]
        candidates = features[can_bundle[features]]
        self._n_slots, mappings, slots = self._n_cells, [np.zeros((2, 0), np.intp)], []
        for start in range(0, len(candidates), _TREES_PER_BATCH):
            bins = self._numbered_bins(candidates[start : start + _TREES_PER_BATCH])
            packed = np.zeros((bins.shape[1], _TREES_PER_BATCH), np.uint8)
            packed[:, : len(bins)] = bins.T
            _, unique_idx, inverse = np.unique(
                packed.view(np.uint64)[:, 0], return_index=True, return_inverse=True
            )
            if len(unique_idx) > len(inverse) / 4:
                unbundled = np.append(
                    unbundled, candidates[start : start + _TREES_PER_BATCH]
                )
                continue
            bundle_slots = self._n_slots + np.arange(len(unique_idx))
            mappings.append(
                [bins[:, unique_idx].ravel(), np.tile(bundle_slots, len(bins))]
            )
            slots.append(
                bundle_slots.astype(np.min_scalar_type(bundle_slots[-1]))[inverse]
            )
            self._n_slots += len(unique_idx)
        self._slots, (bins, sources) = np.vstack(
            [self._numbered_bins(unbundled), *slots]
        ).T.copy(), np.hstack(mappings)
        order = np.argsort(bins)
        self._shares = *np.unique(bins[order], return_index=True), sources[order]
        return unbundled

    def _pair(self, unbundled: np.ndarray, in_grid: np.ndarray, size: int) -> None:
        """Set up joint histograms for pairs of ``unbundled`` features, if there are enough examples to fill them."""
        self._paired_from = (
            len(self.sizes) * size * size // 4 if len(unbundled) > 1 else math.inf
        )
        if len(self._slots) >= self._paired_from:
            self._pairs, self._combinations = (
                _FeaturePairs(self._bins, unbundled, size),
                self._slots[:, len(unbundled) :].copy(),
            )
            offsets = self._pairs.n_places * np.arange(len(self.sizes))[:, None]
            self._pair_places = (offsets + self._pairs.places[in_grid].ravel()).ravel()

    def _share_runs(
        self, columns: FeatureColumns, use_rle: np.ndarray, n_runs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray | int]:
        """Share one run-length encoding across slowly changing plain lag features, if that is cheaper.

        Returns a mask of the shared features and the positions of their sums.
        """
        (rows, sources), matrix, lags = (
            columns.design.origins(),
            columns.matrix,
            columns.design.lags,
        )
        is_shared = use_rle & (sources >= 0)
        (splits,) = is_shared[self.feature].nonzero()
        features, id_map = self.feature[splits], {}
        conditions = zip(sources[features].tolist(), self.threshold[splits].tolist())
        condition_ids = np.array(
            [id_map.setdefault(condition, len(id_map)) for condition in conditions]
        )
        values = matrix[:, np.unique(sources[is_shared])]
        bounds = np.flatnonzero(
            np.r_[True, (values[1:] != values[:-1]).any(axis=1), True]
        )
        if (
            not 0
            < len(id_map) * len(bounds)
            <= _CELLS_PER_RUN * n_runs[is_shared].sum()
        ):
            return np.zeros_like(is_shared), 0
        goes_left = np.array(
            [
                (matrix[bounds[:-1], col] <= cutoff) | math.isnan(cutoff)
                for col, cutoff in id_map
            ]
        )
        packed_rows = goes_left.view(f"V{len(bounds) - 1}")[:, 0]
        _, unique_idx, inverse = np.unique(
            packed_rows, return_index=True, return_inverse=True
        )
        self._shared_runs = _SharedRuns(bounds, goes_left[unique_idx], lags)
        return is_shared, inverse[condition_ids] * (lags + 1) + lags - rows[features]

    def send_right(self, splits: np.ndarray, goes_right: np.ndarray) -> None:
        """Fill ``goes_right`` in place by applying each fit's split to its examples."""
        for split, span in zip(splits.tolist(), self.spans):
            np.greater(
                self._bins[self.feature.item(split), span],
                self._own_bins.item(split),
                out=goes_right[span],
            )

    def goes_right(self, split: int) -> np.ndarray:
        """Return a mask of the examples that go right at ``split``. Assumes a single fit."""
        return self._bins[self.feature.item(split)] > self._own_bins.item(split)

    def _sums_by_slot(self, indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        if len(indices) < self._paired_from:
            return _scatter_add(self._slots, indices, weights, self._n_slots)
        paired = self._pairs.sums(
            indices, weights, indices.searchsorted(self._bounds).tolist()
        ).take(self._pair_places)
        if len(paired) == self._n_slots:
            return paired
        sums = _scatter_add(self._combinations, indices, weights, self._n_slots)
        sums[: len(paired)] = paired
        return sums

    def left_sums(self, indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the integer-valued ``weights`` of the examples going left at each split. ``indices`` must be sorted."""
        sums, (bins, offsets, sources) = (
            self._sums_by_slot(indices, weights),
            self._shares,
        )
        if len(bins):
            sums[bins] = np.add.reduceat(sums.take(sources), offsets)
        sums, (bins, offsets, starts, ends) = sums[: self._n_cells], self._runs
        if len(bins):
            prefix_sums = np.zeros(len(self._slots) + 1, np.int64)
            prefix_sums[1:][indices] = weights
            prefix_sums = prefix_sums.cumsum()
            sums[bins] = np.add.reduceat(
                prefix_sums.take(ends) - prefix_sums.take(starts), offsets
            )
        left = sums.reshape(-1, len(self._triangle)).dot(self._triangle).ravel()
        if self._shared_runs:
            left = np.concatenate(
                [left, self._shared_runs.left_sums(indices, weights).ravel()]
            )
        return left if self._places is None else left.take(self._places)


class _Node(NamedTuple):
    """A tree node's example mask, with the count and residual sum left of each candidate split (one row per fit)."""

    is_member: np.ndarray
    counts: np.ndarray
    sums: np.ndarray

    def best_splits(self, l2_penalty: float) -> np.ndarray:
        # The last split sends every example left, so it holds the node's totals.
        gains = np.square(self.sums)
        right = self.sums[:, -1:] - self.sums
        sizes = self.counts + l2_penalty
        gains /= sizes
        right *= right
        right /= np.subtract(sizes[:, -1:].copy(), self.counts, out=sizes)
        gains += right
        return gains.argmax(axis=1)


class _Residuals:
    """Training residuals, along with their count and sum to the left of each candidate split.

    Each example's weight is a large constant (the unit) plus its residual quantized to an integer. These weights sum
    exactly, so one pass yields both the example count (the number of units) and the residual sum (the remainder).
    """

    def __init__(self, splits: _SplitCandidates, residuals: Sequence[np.ndarray]):
        units = [2.0 ** (51 - len(res).bit_length()) for res in residuals]
        scales = [
            4 * np.sqrt(len(res) * np.square(res).sum()) / unit or 1.0
            for res, unit in zip(residuals, units)
        ]
        weights = [
            unit + np.rint(res / scale)
            for res, unit, scale in zip(residuals, units, scales)
        ]
        self._splits = splits
        self._weights = np.concatenate(weights)
        self._units, self._quanta = np.array([units, scales])[..., None]
        self._first_splits = np.arange(len(residuals)) * splits.per_fit
        self._root = self._node(np.ones(len(self._weights), dtype=bool))

    def finish(self, fit: int) -> None:
        """Exclude a fit's examples from all subsequent passes."""
        self._root.is_member[self._splits.spans[fit]] = False
        self._root.counts[fit] = self._root.sums[fit] = 0

    def subtract_trees(
        self, depth: int, learning_rate: float, l2_penalty: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Grow one tree per fit, subtract its predictions from the residuals, and return the splits and leaf values.

        Nodes are processed one at a time, depth-first, to keep their arrays in the CPU cache.
        """
        n_fits = len(self._units)
        n_internal = 2**depth - 1
        split_ids, (values, deltas) = np.zeros((n_fits, n_internal), np.intp), np.zeros(
            (2, n_fits, n_internal + 1)
        )
        goes_right = np.empty((n_internal, len(self._weights)), dtype=bool)
        # Apply the larger leaf's value to both siblings, so only the smaller leaf's examples need a correction pass.
        sum_updates = 0.0
        larger_leaf_values = np.zeros((n_fits, 1))
        stack = [(0, self._root)]
        in_smaller_leaf = np.zeros(len(self._weights), dtype=bool)
        while stack:
            node_id, node = stack.pop()
            best = node.best_splits(l2_penalty)
            split_ids[:, node_id] = self._first_splits + best
            self._splits.send_right(split_ids[:, node_id], goes_right[node_id])
            is_right = node.is_member & goes_right[node_id]
            masks, counts = (node.is_member ^ is_right, is_right), _split_totals(
                node.counts, best
            )
            smaller = [int(left > right) for left, right in counts]
            in_smaller = np.concatenate(
                [masks[side][span] for side, span in zip(smaller, self._splits.spans)]
            )
            if (leaf := 2 * node_id + 1 - n_internal) < 0:
                stack += enumerate(
                    _build_child_nodes(node, masks, self._node(in_smaller), smaller),
                    2 * node_id + 1,
                )
                continue
            in_smaller_leaf |= in_smaller
            for fit, (side, sizes, sums) in enumerate(
                zip(smaller, counts, _split_totals(node.sums, best))
            ):
                pair = _compute_leaf_values(sizes, sums, learning_rate, l2_penalty)
                values[fit, leaf], values[fit, leaf + 1] = pair
                larger_leaf_values[fit, 0], deltas[fit, leaf + side] = (
                    pair[1 - side],
                    pair[side] - pair[1 - side],
                )
            sum_updates += larger_leaf_values * node.counts
        leaf_ids, (indices,) = (
            assign_leaves(goes_right).astype(np.intp),
            in_smaller_leaf.nonzero(),
        )
        for fit, span in enumerate(self._splits.spans[1:], 1):
            leaf_ids[span] += fit * values.shape[1]
        self._weights -= values.take(leaf_ids)
        sum_updates += self._splits.left_sums(
            indices, deltas.take(leaf_ids.take(indices))
        ).reshape(n_fits, -1)
        np.subtract(self._root.sums, sum_updates, out=self._root.sums)
        return split_ids, values * self._quanta

    def _node(self, is_member: np.ndarray) -> _Node:
        (indices,) = is_member.nonzero()
        sums = self._splits.left_sums(indices, self._weights.take(indices)).reshape(
            len(self._units), -1
        )
        counts = sums * (1 / self._units)
        sums -= np.rint(counts, out=counts) * self._units
        return _Node(is_member, counts, sums)


class _SingleFitResiduals(_Residuals):
    """``_Residuals`` specialized for one fit, with scalar split choices and per-node buffers reused across trees."""

    _counts = _sums = ()

    def subtract_trees(
        self, depth: int, learning_rate: float, l2_penalty: float
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(self._counts) != (n_internal := 2**depth - 1):
            self._make_room(n_internal)
        counts = self._counts
        sums = self._sums
        stack = [(0, self._root.is_member)]
        split_ids, values, deltas, larger_leaf_values = [0] * n_internal, *np.zeros(
            (3, n_internal + 1)
        )
        *level_masks, in_smaller_leaf = np.zeros(
            (depth + 1, len(self._weights)), dtype=bool
        )
        while stack:
            node, is_member = stack.pop()
            split_ids[node] = best = self._best_split(
                counts[node], sums[node], l2_penalty
            )
            is_right = is_member & self._splits.goes_right(best)
            level_masks[(node + 1).bit_length() - 1] |= is_right
            masks = (is_member ^ is_right, is_right)
            n_left = counts[node].item(best)
            left_sum = sums[node].item(best)
            sizes = (n_left, counts[node].item(-1) - n_left)
            totals = (left_sum, sums[node].item(-1) - left_sum)
            side = int(sizes[0] > sizes[1])
            if (leaf := 2 * node + 1 - n_internal) < 0:
                smaller = 2 * node + 1 + side
                larger = 2 * node + 2 - side
                self._sum_up(masks[side], counts[smaller], sums[smaller])
                np.subtract(counts[node], counts[smaller], counts[larger])
                np.subtract(sums[node], sums[smaller], sums[larger])
                stack += (larger, masks[1 - side]), (smaller, masks[side])
                continue
            in_smaller_leaf |= masks[side]
            values[leaf], values[leaf + 1] = pair = _compute_leaf_values(
                sizes, totals, learning_rate, l2_penalty
            )
            larger_leaf_values[leaf], deltas[leaf + side] = (
                pair[1 - side],
                pair[side] - pair[1 - side],
            )
        leaf_ids, (indices,) = (
            level_masks[0].astype(np.min_scalar_type(n_internal)),
            in_smaller_leaf.nonzero(),
        )
        for level_mask in level_masks[1:]:
            leaf_ids += leaf_ids + level_mask.view(np.uint8)
        self._weights -= values.take(leaf_ids)
        sums[0] -= larger_leaf_values[::2] @ self._last_counts
        sums[0] -= self._splits.left_sums(indices, deltas.take(leaf_ids.take(indices)))
        return np.array([split_ids]), values * self._quanta

    def _make_room(self, n_nodes: int) -> None:
        counts, sums, scratch = np.split(
            allocate_aligned_rows(2 * n_nodes + 3, self._splits.per_fit),
            [n_nodes, 2 * n_nodes],
        )
        counts[:1], sums[:1] = self._root.counts, self._root.sums
        self._root, self._last_counts = (
            _Node(self._root.is_member, counts[:1], sums[:1]),
            counts[n_nodes // 2 :],
        )
        self._counts, self._sums, self._spare = list(counts), list(sums), list(scratch)

    def _best_split(
        self, counts: np.ndarray, sums: np.ndarray, l2_penalty: float
    ) -> int:
        gains, right, sizes = self._spare
        np.square(sums, gains)
        gains /= np.add(counts, l2_penalty, sizes)
        np.square(np.subtract(sums.item(-1), sums, right), right)
        right /= np.subtract(sizes.item(-1), counts, sizes)
        gains += right
        return int(gains.argmax())

    def _sum_up(
        self, is_member: np.ndarray, counts: np.ndarray, sums: np.ndarray
    ) -> None:
        (indices,), unit = is_member.nonzero(), self._units.item()
        weights = self._splits.left_sums(indices, self._weights.take(indices))
        np.rint(np.multiply(weights, 1 / unit, counts), counts)
        np.subtract(weights, np.multiply(counts, unit, sums), sums)


def _compute_leaf_values(
    sizes: Sequence[float], sums: Sequence[float], lr: float, l2_penalty: float
) -> list[float]:
    """Compute integer-rounded leaf values from leaf ``sizes`` and residual ``sums``, at learning rate ``lr``."""
    return [
        round(lr * total / (n + l2_penalty), 0) if n else 0.0
        for n, total in zip(sizes, sums)
    ]


def _split_totals(totals: np.ndarray, splits: np.ndarray) -> list[tuple[float, float]]:
    """Return a node's (left, right) counts or sums at each fit's split."""
    left_totals = [totals.item(index) for index in enumerate(splits.tolist())]
    return [
        (left, node_total - left)
        for left, node_total in zip(left_totals, totals[:, -1].tolist())
    ]


def _build_child_nodes(
    parent: _Node, masks: Sequence[np.ndarray], smaller: _Node, smaller_sides: list[int]
) -> list[_Node]:
    """Return the left and right children, deriving each fit's larger child by histogram subtraction."""
    stats = [smaller.counts, smaller.sums], [
        parent.counts - smaller.counts,
        parent.sums - smaller.sums,
    ]
    if to_swap := [
        fit for fit, side in enumerate(smaller_sides) if side != smaller_sides[0]
    ]:
        for smaller_stat, larger_stat in zip(*stats):
            smaller_stat[to_swap], larger_stat[to_swap] = (
                larger_stat[to_swap],
                smaller_stat[to_swap],
            )
    return [
        _Node(is_member, *stats[side != smaller_sides[0]])
        for side, is_member in enumerate(masks)
    ]


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Stops early after ``patience`` consecutive trees without a lower validation error."""

    max_depth: int = 3
    learning_rate: float = 0.05
    max_trees: int = 100
    patience: int = 10
    leaf_penalty: float = 1.0
    n_bins: int = 32

    def fit(self, train: Sample, valid: Sample) -> Trees:
        """Fit an ensemble truncated at the lowest validation error. It predicts NaN if the squared labels overflow."""
        return next(self._fit_each(train, valid, [(len(train[1]), slice(None))]))

    def fit_folds(
        self, examples: Examples, train_sizes: Sequence[int]
    ) -> Iterator[Trees]:
        """Fit on the first ``size`` examples for each size, holding out the last 20% of them for early stopping.

        Folds are trained in batches to share vectorized operations; no data leaks between them.
        """
        batch_size = max(_MAX_BATCHED_EXAMPLES // max(train_sizes, default=1), 1)
        for start in range(0, len(train_sizes), batch_size):
            sizes = train_sizes[start : start + batch_size]
            sample = examples.by_column(0, max(sizes))
            yield from self._fit_each(
                sample,
                sample,
                [(size * 4 // 5, slice(size * 4 // 5, size)) for size in sizes],
            )

    def _fit_each(
        self, train: Sample, valid: Sample, fits: Sequence[tuple[int, slice]]
    ) -> Iterator[Trees]:
        """Fit one ensemble for each (``train`` prefix length, ``valid`` slice) pair in ``fits``."""
        is_finite = [
            np.isfinite(size * np.square(train[1][:size]).sum()) for size, _ in fits
        ]
        trainable = list(compress(fits, is_finite))
        models = iter(self._grow(train, valid, *zip(*trainable)) if trainable else ())
        nan_model = Trees(
            np.nan, np.zeros((1, 1), int), np.zeros((1, 1)), np.zeros((1, 2))
        )
        return (next(models) if is_trained else nan_model for is_trained in is_finite)

    def _grow(
        self,
        train: Sample,
        valid: Sample,
        sizes: Sequence[int],
        valid_slices: Sequence[slice],
    ) -> list[Trees]:
        reuse_freed_memory()
        (columns, labels), (valid_columns, valid_labels) = train, valid
        bases = [
            float(labels[:size].mean() if np.ptp(labels[:size]) else labels[0])
            for size in sizes
        ]
        with short_buffers():
            splits = _SplitCandidates(columns, self.n_bins, sizes)
            scorer = _Scorer(valid_columns, valid_slices)
        residuals_cls = _SingleFitResiduals if len(sizes) == 1 else _Residuals
        residuals = residuals_cls(
            splits, [labels[:size] - base for size, base in zip(sizes, bases)]
        )
        valid_residuals = np.concatenate(
            [valid_labels[subset] - base for subset, base in zip(valid_slices, bases)]
        )
        rounds = []
        active_fits = list(range(len(sizes)))
        best_errors = {}
        n_trees = {}
        tree_params = self.max_depth, self.learning_rate, self.leaf_penalty
        while active_fits:
            # No fit can stop early until its patience is exhausted, so score the trees up to that round in batches.
            earliest_stop = min(
                self.max_trees,
                min(n_trees.get(fit, 1) for fit in active_fits) + self.patience,
            )
            n_rounds = min(max(earliest_stop - len(rounds), 1), _SCORED_TREES)
            with short_buffers():
                ids, leaves = map(
                    np.array,
                    zip(
                        *(
                            residuals.subtract_trees(*tree_params)
                            for _ in range(n_rounds)
                        )
                    ),
                )
                tree_batch = splits.feature[ids], splits.threshold[ids], leaves
                predictions = scorer.predict(*tree_batch)
            for trees, round_predictions in zip(zip(*tree_batch), predictions):
                rounds.append(trees)
                valid_residuals -= round_predictions
                squared_errors = np.square(valid_residuals)
                for fit in active_fits:
                    error = squared_errors[scorer.spans[fit]].sum()
                    if fit not in best_errors or error < best_errors[fit]:
                        best_errors[fit], n_trees[fit] = error, len(rounds)
            for fit in active_fits.copy():
                if len(rounds) >= min(self.max_trees, n_trees[fit] + self.patience):
                    active_fits.remove(fit)
                    residuals.finish(fit)
        by_fit = [np.stack(arrays, axis=1) for arrays in zip(*rounds)]
        return [
            Trees(base, *(arr[fit, : n_trees[fit]] for arr in by_fit))
            for fit, base in enumerate(bases)
        ]
