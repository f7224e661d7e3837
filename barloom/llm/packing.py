"""Best-fit-decreasing bin packing of documents into training sequences of several allowed lengths.

Document chunks are processed longest first. Each goes into the open sequence where it leaves the least free space,
regardless of that sequence's length. If none fits, a new sequence is opened, using the length with the lowest cost per
token that fits the chunk. Finally, every sequence shrinks to the cheapest length that fits its contents.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from barloom.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges, runs
from barloom.llm.lots import partition_into_buckets
from barloom.llm.piece_model import PieceModel
from barloom.llm.sentence_pieces import encode_texts
from barloom.llm.tables import sanitize_utf8_text
from barloom.session import truncate_lineage

_PLACEMENT_SCHEMA = "sequence_id long, capacity long, position long, doc_id long, doc_offset long, n_tokens long"
_SEQUENCE_SCHEMA = "sequence_id long, capacity long, ids array<int>, doc_ids array<long>, doc_offsets array<long>, lengths array<long>"


def estimate_training_costs(
    lengths: Iterable[int] = (512, 1024, 2048, 4096, 8192),
    overhead: int = 128,
    attention_breakeven: int = 32768,
) -> dict[int, float]:
    """Estimate the cost of each sequence length, in tokens: a fixed ``overhead`` plus token and attention costs.

    Attention cost is quadratic in the length, and equals the token cost at length ``attention_breakeven``.
    """
    return {
        length: overhead + length + length * length / attention_breakeven
        for length in lengths
    }


def pack_texts(
    docs: DataFrame,
    model: PieceModel,
    costs: Mapping[int, float] | None = None,
    pad_id: int = 0,
    lot_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize documents with SentencePiece, ending each with EOS, and pack the token ids into training sequences.

    A sequence has exactly ``capacity`` ``ids``: its chunks, padded with ``pad_id``. Each chunk has an entry in
    ``doc_ids``, ``doc_offsets`` and ``lengths`` for building attention masks. Documents are split and packed as in
    ``pack_documents``, in buckets of about ``lot_bytes``. A single task encodes, packs and assembles each bucket, so
    texts are shuffled once and token ids are never shuffled.

    A null or empty text encodes to just the EOS id, and very long texts are split into chunks. Chunks of equal length
    are processed in id order. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the
    greatest text. Other columns are ignored, and empty input produces an empty result.
    """
    costs = _validate_costs(costs)
    buckets = partition_into_buckets(
        docs.select(col("doc_id").cast("long"), sanitize_utf8_text().alias("text")),
        lot_bytes,
    )
    max_length, n_buckets = max(costs), buckets.count

    def pack_bucket(key: tuple[pa.Scalar], bucket: pa.Table) -> pa.Table:
        encoded = encode_texts(bucket["text"].combine_chunks(), model)
        token_ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        n_chunks = -(-np.diff(offsets) // max_length)
        doc_ids = bucket["doc_id"].to_numpy().repeat(n_chunks)
        doc_offsets = max_length * concat_ranges(0, n_chunks)
        starts = offsets[:-1].repeat(n_chunks) + doc_offsets
        lengths = np.minimum(offsets[1:].repeat(n_chunks) - starts, max_length)

        pack_order = np.lexsort((doc_offsets, doc_ids, -lengths))
        sequence_ids, positions, capacities = pack_best_fit(
            lengths[pack_order].tolist(), costs
        )
        sequence_order = np.argsort(sequence_ids, kind="stable")
        run_starts, chunk_counts = runs(sequence_ids[sequence_order])
        sequence_offsets = lengths_to_offsets(capacities[sequence_order[run_starts]])
        padded = np.full(sequence_offsets[-1], pad_id, np.int32)
        for target, start, length in zip(
            sequence_offsets[sequence_ids] + positions,
            starts[pack_order],
            lengths[pack_order],
        ):
            padded[target : target + length] = token_ids[start : start + length]

        chunks = {"doc_ids": doc_ids, "doc_offsets": doc_offsets, "lengths": lengths}
        chunk_columns = {
            name: to_list_array(
                values[pack_order[sequence_order]], lengths_to_offsets(chunk_counts)
            )
            for name, values in chunks.items()
        }
        sequence_columns = {
            "sequence_id": np.arange(len(run_starts)) * n_buckets + key[0].as_py(),
            "capacity": np.diff(sequence_offsets),
        }
        return pa.table(
            {
                **sequence_columns,
                "ids": to_list_array(padded, sequence_offsets),
                **chunk_columns,
            }
        )

    return buckets.table.groupBy("lot").applyInArrow(pack_bucket, _SEQUENCE_SCHEMA)


def pack_documents(
    doc_lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_group: int = 20_000,
) -> DataFrame:
    """Pack a table of ``doc_id`` and ``n_tokens`` into sequences, given the ``costs`` of the allowed lengths.

    Returns one row per chunk: the ``n_tokens`` tokens starting at ``doc_offset`` of ``doc_id`` are placed at
    ``position`` in sequence ``sequence_id``, whose length is ``capacity``. Sequence ids are unique but not consecutive.
    Only documents exceeding the maximum length are split, into chunks of that length and a remainder. Chunks are
    hash-partitioned into groups of about ``pieces_per_group`` and packed in parallel, which wastes at most a few
    sequences per group.

    Chunks of equal length are processed in id order, so the result is deterministic. Rows with a null id or without a
    positive length are dropped, and the rest are deduplicated by id, keeping the greatest length. Other columns are
    ignored, and empty input produces an empty result.
    """
    costs = _validate_costs(costs)
    max_length = max(costs)
    n_tokens = col("n_tokens")
    doc_lengths = doc_lengths.select(col("doc_id").cast("long"), n_tokens.cast("long"))
    deduplicated = doc_lengths.groupBy("doc_id").agg(F.max(n_tokens).alias("n_tokens"))
    offsets = explode(sequence(lit(0), n_tokens - 1, lit(max_length)))
    chunks = deduplicated.filter(isnotnull("doc_id") & (n_tokens > 0)).select(
        "doc_id", offsets.alias("doc_offset"), n_tokens
    )
    chunks = truncate_lineage(
        chunks.withColumn(
            "n_tokens", least(n_tokens - col("doc_offset"), lit(max_length))
        )
    )
    n_groups = max(math.ceil(chunks.count() / pieces_per_group), 1)

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("doc_offset", "ascending"),
            ]
        )
        sequence_ids, positions, capacities = pack_best_fit(
            group["n_tokens"].to_pylist(), costs
        )
        placements = {
            "sequence_id": sequence_ids * n_groups + key[0].as_py(),
            "capacity": capacities,
            "position": positions,
        }
        return pa.table(
            placements
            | {name: group[name] for name in ("doc_id", "doc_offset", "n_tokens")}
        )

    with_group_id = chunks.withColumn(
        "group", pmod(xxhash64("doc_id", "doc_offset"), lit(n_groups))
    )
    return with_group_id.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)


def assemble_sequences(
    placements: DataFrame, encoded: DataFrame, pad_id: int = 0
) -> DataFrame:
    """Build ``pack_texts``-style sequences from ``pack_documents`` placements and ids ``encoded`` by any tokenizer.

    ``encoded`` is deduplicated by ``doc_id``, keeping the longest ``ids`` to match the placements, and the greatest on
    ties. Null and empty ``ids`` have no placement. Other columns are ignored, and either table may be empty.
    """
    longest_ids = max_by("ids", struct(F.size("ids"), "ids")).alias("ids")
    chunk_tokens = F.slice(
        "ids", col("doc_offset").cast("int") + 1, col("n_tokens").cast("int")
    )
    chunks = (
        placements.drop("ids")
        .join(encoded.groupBy("doc_id").agg(longest_ids), "doc_id")
        .withColumn("ids", chunk_tokens)
    )
    sorted_chunks = sort_array(
        collect_list(struct("position", "doc_id", "doc_offset", "n_tokens", "ids"))
    )
    sequences = chunks.groupBy("sequence_id", "capacity").agg(
        sorted_chunks.alias("pieces"), F.sum("n_tokens").alias("used")
    )
    padding = array_repeat(lit(pad_id), (col("capacity") - col("used")).cast("int"))
    return sequences.withColumn(
        "ids", concat(flatten("pieces.ids"), padding)
    ).selectExpr(
        *("sequence_id", "capacity", "ids"),
        *(
            "pieces.doc_id AS doc_ids",
            "pieces.doc_offset AS doc_offsets",
            "pieces.n_tokens AS lengths",
        ),
    )


def _validate_costs(costs: Mapping[int, float] | None) -> dict[int, float]:
    costs = dict(estimate_training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and all must be positive"
        )
    return costs


def pack_best_fit(
    sizes: Iterable[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack chunks in the given order, returning each one's sequence id, position and final sequence capacity."""
    lengths_by_token_cost = sorted(
        costs, key=lambda length: (costs[length] / length, -length)
    )
    lengths_by_cost = sorted(costs, key=lambda length: (costs[length], length))
    # Track the sorted distinct amounts of free space in open sequences, and the sequences with each amount.
    free_spaces = []
    sequences_by_free_space = defaultdict(list)
    used_tokens, sequence_ids, positions = [], [], []
    for size in sizes:
        best_fit_index = bisect_left(free_spaces, size)
        if best_fit_index < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            sequence_id = sequences_by_free_space[free_space].pop()
            if not sequences_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        else:
            free_space = next(
                length for length in lengths_by_token_cost if length >= size
            )
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        positions.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += size
        if remaining := free_space - size:
            if not sequences_by_free_space[remaining]:
                insort(free_spaces, remaining)
            sequences_by_free_space[remaining].append(sequence_id)

    capacities = np.array(
        [
            next(length for length in lengths_by_cost if length >= total)
            for total in used_tokens
        ],
        np.int64,
    )
    return (
        np.array(sequence_ids, np.int64),
        np.array(positions, np.int64),
        capacities[sequence_ids],
    )
