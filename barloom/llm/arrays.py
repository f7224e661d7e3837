"""Task-local utilities for ragged arrays: variable-length sequences stored as a flat NumPy array plus offsets."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Item = TypeVar("Item")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs in which all ``keys`` are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, producing unsigned 64-bit hashes that are well mixed even for similar inputs."""
    hashes = values.astype(np.uint64, copy=False) + 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array without nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, *columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most ``max_bytes`` in the text ``columns``, which bounds per-task memory use."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in columns
        )
        yield from (batch[rows] for rows in bounded_slices(sizes, max_bytes))


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def split_into_words(
    data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split at every text start and flagged byte. Return the words and each text's offset into them."""
    is_boundary = np.append(is_word_start, True)
    is_boundary[offsets] = True
    boundaries = is_boundary.nonzero()[0]
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def pack_int32_sequences(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence into one binary value of little-endian int32s, which Arrow copies much faster than a list."""
    return to_binary_array(values.astype("<i4", copy=False).view(np.uint8), 4 * offsets)


def unpack_int32_groups(
    sequences: pa.Array, group_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``pack_int32_sequences`` output and convert ``group_offsets`` from sequence indices to value offsets."""
    data, offsets = flatten_bytes(sequences)
    return data.view("<i4"), offsets[group_offsets] // 4


def append_to_each(
    values: np.ndarray, offsets: np.ndarray, value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``value`` to each sequence and return the new values and offsets."""
    return np.insert(values, offsets[1:], value), offsets + np.arange(len(offsets))
