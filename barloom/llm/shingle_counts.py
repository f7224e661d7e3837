"""Word shingle sets and their corpus-wide document frequencies.

One row per shingle would be several times the size of the corpus. Instead, each document bucket (``lot``)
pre-aggregates its counts and emits one packed row per hash range. Each range sums these partial counts and returns only
the shingles that occur more than once. A shingle present in every document therefore costs one entry per bucket.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.llm.arrays import (
    to_binary_array,
    bounded_slices,
    flatten_bytes,
    lengths_to_offsets,
    runs,
)
from barloom.llm.dart_minhash import shingle_hashes, to_weighted_sets
from barloom.llm.lots import TextBuckets
from barloom.operators.grouped import spread

_BATCH_BYTES = 1 << 18


def shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, and the offsets per text.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``width`` words yields
    one shingle, and a text with no words yields none.
    """
    texts = texts.combine_chunks().cast(pa.binary()).view(pa.string())
    (empty_hash,), _ = shingle_hashes(pa.array([""]), width)
    sets, sizes = [], []
    for rows in bounded_slices(pc.binary_length(texts).to_numpy(), _BATCH_BYTES):
        hashes, _, offsets = to_weighted_sets(
            *shingle_hashes(pc.ascii_lower(texts[rows]), width)
        )
        sets.append(hashes[hashes != empty_hash])
        sizes.append(np.diff(offsets) - (hashes[offsets[:-1]] == empty_hash))
    return np.concatenate(sets), lengths_to_offsets(np.concatenate(sizes))


def quantize_frequency(n_documents: np.ndarray) -> np.ndarray:
    """Quantize counts to one byte on a log scale, with four levels per doubling. Only a count of one maps to level 0."""
    return (4 * np.log2(n_documents)).astype(np.uint8)


def count_shared_shingles(buckets: TextBuckets, width: int) -> DataFrame:
    """Return the packed frequency levels of the shared shingles in each ``lot``, for ``lookup_frequency_levels``."""
    n_ranges = buckets.count

    def count_shingles(key: tuple[pa.Scalar], bucket: pa.Table) -> pa.Table:
        keys = np.sort(_shingle_keys(shingle_sets(bucket["text"], width)[0], n_ranges))
        run_starts, counts = runs(keys)
        return _pack_by_receiver(
            key[0],
            keys[run_starts] >> 32,
            keys[run_starts],
            counts.astype("<u4"),
            ["lot", "range", "counts"],
        )

    def merge_counts(key: tuple[pa.Scalar], partials: pa.Table) -> pa.Table:
        (fingerprints, sizes), (counts, _) = _unpack_column(
            partials["marks"], "<u4"
        ), _unpack_column(partials["counts"], "<u4")
        sorted_keys = np.sort(
            fingerprints.astype(np.uint64) << 32
            | np.arange(len(fingerprints), dtype=np.uint64)
        )
        (run_starts, run_lengths), order = runs(sorted_keys >> 32), sorted_keys.astype(
            np.uint32
        )
        levels = np.empty(len(fingerprints), np.uint8)
        levels[order] = quantize_frequency(
            np.add.reduceat(counts[order], run_starts, dtype=np.int64)
        ).repeat(run_lengths)
        shared = levels.nonzero()[0]
        bucket_ids = partials["lot"].to_numpy().repeat(sizes)[shared]
        return _pack_by_receiver(
            key[0],
            bucket_ids,
            fingerprints[shared],
            levels[shared],
            ["range", "lot", "levels"],
        )

    partial_counts = buckets.table.groupBy("lot").applyInArrow(
        count_shingles, "marks binary, lot long, range long, counts binary"
    )
    by_range = spread(partial_counts, ["range"]).groupBy("range")
    return by_range.applyInArrow(
        merge_counts, "marks binary, range long, lot long, levels binary"
    )


def lookup_frequency_levels(
    hashes: np.ndarray, frequencies: pa.Table, n_buckets: int
) -> np.ndarray:
    """Return the frequency level of each shingle in a bucket, given its rows from ``count_shared_shingles``."""
    if not frequencies.num_rows:
        return np.zeros(len(hashes), np.uint8)
    (fingerprints, sizes), (levels, _) = _unpack_column(
        frequencies["marks"], "<u4"
    ), _unpack_column(frequencies["levels"], "u1")
    keys = (
        frequencies["range"].to_numpy().astype(np.uint64).repeat(sizes) << 32
        | fingerprints
    )
    return np.append(levels, np.uint8(0))[
        pd.Index(keys).get_indexer(_shingle_keys(hashes, n_buckets))
    ]


def _shingle_keys(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Build keys with each shingle's hash range in the high 32 bits and its fingerprint in the low 32 bits.

    About one shingle in ten thousand has a fingerprint collision. This overestimates both frequencies, but equally in
    every bucket, which is safe because the shingle ordering only needs to be globally consistent.
    """
    return (hashes >> 32) * np.uint64(n_ranges) >> 32 << 32 | hashes & 0xFFFFFFFF


def _pack_by_receiver(
    sender: pa.Scalar,
    receivers: np.ndarray,
    keys: np.ndarray,
    values: np.ndarray,
    names: list,
) -> pa.Table:
    """Build one row per run of equal ``receivers``, packing its key fingerprints and values into binary columns."""
    run_starts, sizes = runs(receivers)
    fingerprints, values = (
        to_binary_array(
            part.view(np.uint8), lengths_to_offsets(sizes) * part.itemsize
        ).cast(pa.binary())
        for part in (keys.astype("<u4"), values)
    )
    routing_columns = pa.repeat(sender, len(run_starts)), receivers[run_starts].astype(
        np.int64
    )
    return pa.table([fingerprints, *routing_columns, values], ["marks", *names])


def _unpack_column(
    column: pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column.combine_chunks())
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize
