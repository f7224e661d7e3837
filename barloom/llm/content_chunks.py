"""Count and locate text units (characters, words or lines) using content-defined chunking and a chunk cache.

A rolling hash of the last few bytes determines chunk boundaries, so a passage shared by many documents produces the
same chunks regardless of its offset. A chunk's summary holds the number of units that start inside it, plus its first
and last bytes, which are used to detect units starting at chunk boundaries. Summaries are cached with the chunk's
bytes as the key, so cache hits are verified by content. A prefix sum over the counts finds the chunk in which a unit
starts, and only that chunk is rescanned.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    batch_by_size,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

# Given the previous and current byte, returns whether a unit starts there. A text's first byte always starts a unit.
UnitRule = Callable[[np.ndarray, np.ndarray], np.ndarray]

_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
UNITS: dict[str, UnitRule] = {
    "characters": lambda _prev_byte, byte: byte & 0xC0 != 0x80,
    "words": lambda prev_byte, byte: _IS_WHITESPACE[prev_byte] & ~_IS_WHITESPACE[byte],
    "lines": lambda prev_byte, _byte: prev_byte == ord("\n"),
}

_GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint16)
_WINDOW = 16
# One in 256 hashes falls below this threshold, giving an average chunk size of about 256 bytes.
_BOUNDARY_THRESHOLD = 1 << 8
_SHORTEST, _LONGEST = 32, 4096
_SCAN_BYTES = 1 << 17
# Per-entry cache overhead on top of the chunk's bytes. It dominates the cache size for short texts.
_ENTRY_BYTES = 128


def chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each chunk's start offset, then the final end offset. Chunks are non-empty and never span texts."""
    candidate_batches = [
        offsets[:0],
        *(_find_boundary_candidates(data, i) for i in range(0, len(data), _SCAN_BYTES)),
    ]
    candidates = np.concatenate(candidate_batches)
    # Drop candidates whose window overlaps the previous text, so boundaries depend only on their own text.
    candidates = candidates[
        candidates - offsets[np.searchsorted(offsets, candidates, "right") - 1]
        >= _WINDOW
    ]
    boundaries = np.union1d(candidates, offsets)
    boundaries = np.union1d(boundaries[1:][np.diff(boundaries) >= _SHORTEST], offsets)
    n_subchunks = -(-np.diff(boundaries) // _LONGEST)
    return np.append(
        boundaries[:-1].repeat(n_subchunks) + _LONGEST * concat_ranges(0, n_subchunks),
        len(data),
    )


def _find_boundary_candidates(data: np.ndarray, start: int) -> np.ndarray:
    """Scan one block from ``start`` and return the end offsets of windows whose hash is below the threshold.

    The gear hash (Xia et al., 2016) is computed by repeatedly doubling the window width.
    """
    hashes = _GEAR_TABLE.take(data[start : start + _SCAN_BYTES + _WINDOW - 1])
    width = 1
    while width < _WINDOW:
        hashes = (hashes[:-width] << width) + hashes[width:]
        width = 2 * width
    return (hashes < _BOUNDARY_THRESHOLD).nonzero()[0] + start + _WINDOW


class ChunkCache:
    """Per-task cache of chunk summaries, cleared whenever it exceeds ``capacity`` bytes."""

    def __init__(self, unit_rule: UnitRule, capacity: int):
        self.begins, self.bytes_summarised = unit_rule, 0
        self._capacity = capacity
        self._known = {}
        self._held = 0

    def summaries(
        self, chunks: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's count of units starting after its first byte, its first byte and its last byte."""
        misses = [chunk for chunk in dict.fromkeys(chunks) if chunk not in self._known]
        for batch in batch_by_size(misses, len, _SCAN_BYTES):
            data, offsets = flatten_bytes(pa.array(batch, pa.binary()))
            inner_counts = np.add.reduceat(
                self.inner_starts(data, offsets), offsets[:-1], dtype=np.int32
            )
            packed = (
                inner_counts << 16
                | data[offsets[:-1]].astype(np.int32) << 8
                | data[offsets[1:] - 1]
            )
            self._known.update(zip(batch, packed.tolist()))
            self._held += len(data) + _ENTRY_BYTES * len(batch)
            self.bytes_summarised += len(data)
        packed = np.fromiter(map(self._known.get, chunks), np.int64, len(chunks))
        if self._held > self._capacity:
            self._known, self._held = {}, 0
        return packed >> 16, packed >> 8 & 0xFF, packed & 0xFF

    def inner_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a unit, excluding the first byte of each chunk."""
        is_start = self.begins(np.roll(data, 1), data)
        is_start[offsets[:-1]] = False
        return is_start


class UnitIndex:
    """Index of unit start offsets for a batch of texts. ``counts`` holds the number of units per text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, cache: ChunkCache):
        self._memo = cache
        self._ends = offsets[1:]
        self._cuts = chunk_offsets(data, offsets)
        self._chunks = to_binary_array(data, self._cuts)
        inner_counts, first_bytes, last_bytes = cache.summaries(
            self._chunks.to_pylist()
        )
        self._opens = cache.begins(np.roll(last_bytes, 1), first_bytes) | np.isin(
            self._cuts[:-1], offsets
        )
        self._before_chunk = lengths_to_offsets(inner_counts + self._opens)
        self._before_text = self._before_chunk[np.searchsorted(self._cuts, offsets)]
        self.counts = np.diff(self._before_text)

    def after(self, n_units: np.ndarray) -> np.ndarray:
        """Return the byte offset in the batch at which each text's first ``n_units`` units end."""
        end_offsets = self._ends.copy()
        in_range = (n_units < self.counts).nonzero()[0]
        unit_idx = self._before_text[in_range] + n_units[in_range]
        chunk_idx = np.searchsorted(self._before_chunk, unit_idx, "right") - 1
        data, offsets = flatten_bytes(self._chunks.take(chunk_idx))
        is_start = self._memo.inner_starts(data, offsets)
        is_start[offsets[:-1]] = self._opens[chunk_idx]
        starts = is_start.nonzero()[0]
        target_starts = starts[
            np.searchsorted(starts, offsets[:-1])
            + unit_idx
            - self._before_chunk[chunk_idx]
        ]
        end_offsets[in_range] = self._cuts[chunk_idx] + target_starts - offsets[:-1]
        return end_offsets
