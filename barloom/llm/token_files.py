"""Read and write a corpus as compressed token ids, sorted by ascending ``doc_id``.

Files use Parquet so that Spark can commit them to any storage backend, and are range-partitioned by ``doc_id``. Each
row is an independently decodable *frame* of whole documents:

- ``part``, ``offset``: the file's partition id and the frame's token offset within that file;
- ``n_ids``, ``doc_ids``, ``doc_lengths``: the frame's token count, and the id and token count of each document;
- ``blocks``: the token ids as checksummed ``range_coder`` blocks, usually just one.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.llm.arrays import (
    append_to_each,
    bounded_batches,
    bounded_slices,
    to_list_array,
    lengths_to_offsets,
    pack_int32_sequences,
)
from barloom.llm.byte_bpe import WordEncoder
from barloom.llm.range_coder import MAX_BLOCK_IDS, decode_block, encode_block
from barloom.llm.tables import sanitize_utf8_text
from barloom.sources.folders import require_complete

FRAME_SCHEMA = "part int, offset long, n_ids long, doc_ids array<long>, doc_lengths array<long>, blocks array<binary>"

_BATCH_BYTES = 12 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    block_ids: int = MAX_BLOCK_IDS,
) -> None:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write one file per shuffle partition.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, and ``folder`` must not exist yet. Null or empty text produces
    only ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Long texts span multiple blocks. Rows with a null
    ``doc_id`` are dropped; rows with a duplicate ``doc_id`` are all written, sorted by text. Other columns are
    ignored, and empty input produces a folder that reads back as an empty DataFrame.
    """
    if end_id < 0:
        raise ValueError("end_id must not be negative")
    texts = docs.select(col("doc_id").cast("long"), "text").where(isnotnull("doc_id"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves it and its word cache.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    schema = to_arrow_schema(StructType.fromDDL(FRAME_SCHEMA))

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = WordEncoder(broadcast.value["definition"])
        frame_offset = 0
        for batch in bounded_batches(batches, _BATCH_BYTES, "text"):
            ids, offsets = append_to_each(
                *broadcast.value["encoder"].encode(batch["text"]), end_id
            )
            for rows in bounded_slices(np.diff(offsets), block_ids):
                tokens = ids[offsets[rows.start] : offsets[rows.stop]]
                frame = {
                    "part": batch["part"][0].as_py(),
                    "offset": frame_offset,
                    "n_ids": len(tokens),
                    "doc_ids": batch["doc_id"][rows].to_numpy(),
                    "doc_lengths": np.diff(offsets)[rows],
                    "blocks": [
                        encode_block(tokens[i : i + block_ids])
                        for i in range(0, len(tokens), block_ids)
                    ],
                }
                frame_offset += len(tokens)
                yield pa.RecordBatch.from_pylist([frame], schema)

    partitioned = sorted_texts.select(
        "doc_id", sanitize_utf8_text().alias("text"), spark_partition_id().alias("part")
    )
    partitioned.mapInArrow(encode_frames, FRAME_SCHEMA).write.parquet(
        folder, compression="none"
    )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read ``write_token_files`` output as ``doc_id``, ``start`` and ``ids`` per document, without shuffling documents.

    ``start`` is the document's global token offset. ``ids`` is an array or, with ``as_bytes``, packed little-endian
    32-bit integers that a training loop can memory-map. An incomplete folder or a corrupt block raises an error.
    """
    require_complete(spark, folder, "token files")
    frames = spark.read.schema(FRAME_SCHEMA).parquet(folder)
    # Safe to collect: one count per file is smaller than the file listing that Spark already holds.
    token_counts = dict(frames.groupBy("part").sum("n_ids").collect())
    part_starts = lengths_to_offsets(
        np.array(
            [
                token_counts.get(part, 0)
                for part in range(max(token_counts, default=0) + 1)
            ]
        )
    )

    def decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            ids = np.concatenate(list(map(decode_block, frame["blocks"])))
            offsets = lengths_to_offsets(frame["doc_lengths"])
            columns = {
                "doc_id": frame["doc_ids"],
                "start": part_starts[frame["part"]] + frame["offset"] + offsets[:-1],
                "ids": (
                    pack_int32_sequences(ids, offsets).cast(pa.binary())
                    if as_bytes
                    else to_list_array(ids, offsets)
                ),
            }
            yield pa.record_batch(columns)

    return frames.mapInArrow(
        decode_frames,
        f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}",
    )
