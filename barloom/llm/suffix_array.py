"""Linear-time, non-recursive suffix array construction by Lyndon grouping (Baier, 2016), vectorized across texts.

The first phase sorts suffixes into groups that share their longest Lyndon prefix. Suffixes are initially grouped by
first byte, and groups are processed in descending order. Each member extends the prefix of its previous smaller suffix,
which then moves to a new, higher group. The second phase scans the array in ascending order and, from each suffix,
follows the previous-smaller pointers to emit the suffixes whose Lyndon prefix ends there, each at the head of its group.

Both phases are sequential within a text. Each NumPy call advances all texts by one step, so batches should contain
many short texts.
"""

import numpy as np

from barloom.llm.arrays import lengths_to_offsets, concat_ranges, runs

_BATCH_WINDOWS = 4096


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as positions in ``data``. Positions must fit in 32 bits."""
    lengths = np.diff(offsets)
    # Insert a sentinel that sorts below every byte before each text and after the last one.
    sentinels = offsets + np.arange(len(offsets))
    text_idx = np.repeat(
        np.arange(len(offsets), dtype=np.int32), np.append(lengths + 1, 1)
    )
    symbols = np.insert(data.astype(np.int16) + 1, offsets, 0)
    order = _induce_suffix_order(
        *_lyndon_groups(text_idx << 9 | symbols, sentinels), sentinels
    )
    return np.delete(order - text_idx - 1, sentinels)


def _lyndon_groups(
    symbols: np.ndarray, sentinels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's Lyndon group and previous smaller suffix.

    A group's id is its start index in the suffix array. Members are stored by position in an append-only log, which
    keeps stale entries for those that have moved to a higher group. Unprocessed positions form a doubly linked list.
    """
    n = len(symbols)
    log, log_size = np.empty(2 * n, np.int32), n
    log[:n] = np.argsort(symbols, kind="stable")
    group, prev_smaller, group_sizes, log_offsets, log_counts, group_by_end = (
        np.zeros(n, np.int32) for _ in range(6)
    )
    left = np.arange(-1, n - 1, dtype=np.int32)
    right = np.arange(1, n + 1, dtype=np.int32)

    def create_groups(
        group_ids: np.ndarray,
        sizes: np.ndarray,
        members: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        group[members] = group_ids.repeat(sizes)
        group_sizes[group_ids] = log_counts[group_ids] = sizes
        log_offsets[group_ids] = offsets
        group_by_end[group_ids + sizes - 1] = group_ids

    starts, sizes = runs(symbols[log[:n]])
    create_groups(starts, sizes, log[:n], starts)

    current = sentinels[1:]
    lower_bound = sentinels[:-1] + 1
    while len(active := (current > lower_bound).nonzero()[0]):
        current = group_by_end[current[active] - 1]
        lower_bound = lower_bound[active]
        members = log[concat_ranges(log_offsets[current], log_counts[current])]
        members = members[group[members] == current.repeat(log_counts[current])]

        # Consecutive members in the linked list share the first one's previous smaller suffix.
        predecessors = left[members]
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = predecessors[1:] != members[:-1]
        boundaries = is_boundary.nonzero()[0]
        parents = predecessors[boundaries[:-1]]
        n_children = boundaries[1:] - boundaries[:-1]
        successors = right[members[boundaries[1:] - 1]]
        prev_smaller[members] = parents.repeat(n_children)
        right[parents], left[successors] = successors, parents

        # Split parents into new groups at the end of their old group, in ascending order of child count.
        parent_groups = group[parents].astype(np.int64)
        key = parent_groups * n + n_children
        order = key.argsort(kind="stable")
        parents = parents[order]
        parent_groups = parent_groups[order]
        run_starts, n_moved = runs(parent_groups)
        old_groups = parent_groups[run_starts]
        group_sizes[old_groups] -= n_moved
        free_starts = old_groups + group_sizes[old_groups]
        group_by_end[np.maximum(free_starts - 1, old_groups)] = old_groups
        starts, sizes = runs(key[order])
        create_groups(
            concat_ranges(free_starts, n_moved)[starts],
            sizes,
            parents,
            log_size + starts,
        )
        log[log_size : log_size + len(parents)] = parents
        log_size += len(parents)
    return group, prev_smaller


def _induce_suffix_order(
    group: np.ndarray, prev_smaller: np.ndarray, sentinels: np.ndarray
) -> np.ndarray:
    order = np.zeros_like(group)
    group_heads = np.arange(len(group), dtype=np.int32)
    is_placed = np.zeros(len(group), bool)
    is_placed[sentinels] = True
    # Each text's suffix array starts with the empty suffix, represented by its sentinel's slot.
    slot = sentinels[:-1].copy()
    last_slot = sentinels[1:] - 1
    suffix = sentinels[1:] - 1
    while len(slot):
        done = is_placed[suffix]
        emitting = (~done).nonzero()[0]
        advancing = done.nonzero()[0]
        emitted = suffix[emitting]
        group_ids = group[emitted]
        order[group_heads[group_ids]] = emitted
        group_heads[group_ids] += 1
        is_placed[emitted] = True
        suffix[emitting] = prev_smaller[emitted]

        slot[advancing] += 1
        suffix[advancing] = order[slot[advancing]] - 1
        active = slot < last_slot
        if not active.all():
            slot = slot[active]
            last_slot = last_slot[active]
            suffix = suffix[active]
    return order


def find_repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    text_starts: np.ndarray,
    ranks: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return a mask, in input order, of the ``width``-byte windows that occur in an earlier segment of the same text.

    ``offsets`` splits ``data`` into segments of at least ``width`` bytes, ``text_starts`` holds the index of each text's
    first segment, and ``ranks`` orders the segments, lowest first. Equal windows are adjacent in a text's suffix array.
    """
    counts = np.diff(offsets) - width + 1
    window_idx = np.full(len(data), -1, np.int32)
    window_idx[concat_ranges(offsets[:-1], counts)] = np.arange(counts.sum())
    text_offsets = np.append(offsets[text_starts], len(data))
    order = build_suffix_arrays(data, text_offsets)
    order = order[window_idx[order] >= 0]

    windows = np.ndarray(len(data) - width + 1, f"V{width}", data, strides=(1,))
    is_run_start = np.ones(len(order), bool)
    for start in range(1, len(order), _BATCH_WINDOWS):
        batch = windows[order[start - 1 : start + _BATCH_WINDOWS]].view(f"S{width}")
        is_run_start[start : start + _BATCH_WINDOWS] = batch[1:] != batch[:-1]
    is_run_start[lengths_to_offsets(counts)[text_starts]] = True
    window_ranks = ranks.repeat(counts)[window_idx[order]]
    is_repeated = np.empty(len(order), bool)
    is_repeated[window_idx[order]] = (
        window_ranks
        > np.minimum.reduceat(window_ranks, is_run_start.nonzero()[0])[
            np.cumsum(is_run_start) - 1
        ]
    )
    return is_repeated
