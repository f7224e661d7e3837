"""Encode and decode corpora with a SentencePiece model. Neither operation requires a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce

from barloom.llm.arrays import (
    append_to_each,
    bounded_slices,
    flatten_lists,
    to_list_array,
)
from barloom.llm.piece_model import PieceModel
from barloom.llm.tables import sanitize_utf8_text

_BATCH_BYTES = 2 << 20
_BATCH_IDS = 1 << 20


def encode_pieces(
    docs: DataFrame, model: PieceModel, add_bos: bool = False, add_eos: bool = True
) -> DataFrame:
    """Add the token ``ids`` of each ``text``, exactly matching the sentencepiece library.

    Null text is treated as empty and yields only the requested BOS and EOS ids. Invalid UTF-8 is replaced with U+FFFD.
    Ties between merges go to the leftmost. Rows are encoded independently, without truncation and regardless of other
    columns, so duplicates are kept and empty input produces empty output. An existing ``ids`` column is replaced.
    """

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, model, add_bos, add_eos)

    return docs.withColumn("ids", encode(sanitize_utf8_text()))


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, matching the sentencepiece library.

    Null or empty ``ids`` decode to an empty string, null elements are skipped, and out-of-vocabulary ids raise an
    error. Rows are handled as in ``encode_pieces``, and an existing ``decoded`` column is replaced.
    """

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_id_lists(id_lists, model)

    return encoded.withColumn(
        "decoded", decode(coalesce(array_compact("ids"), array()))
    )


def round_trip_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode and decode in one UDF. Chaining ``encode_pieces`` and ``decode_pieces`` would encode once per column."""

    @arrow_udf("ids array<int>, decoded string")
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, model)
        return pa.StructArray.from_arrays(
            [ids, _decode_id_lists(ids, model)], ["ids", "decoded"]
        )

    result = round_trip(sanitize_utf8_text())
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def piece_count(model: PieceModel) -> Column:
    """Return the token count of ``text`` under the ``encode_pieces`` defaults. The ids never leave the Python worker."""

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.diff(offsets) + 1
                    for _, offsets in _encode_in_batches(texts, model)
                ]
            )
        )

    return count(sanitize_utf8_text())


def encode_texts(
    texts: pa.Array, model: PieceModel, add_bos: bool = False, add_eos: bool = True
) -> pa.Array:
    """Encode an Arrow array of non-null texts into lists of token ids. Runs inside a task."""
    id_lists = []
    for ids, offsets in _encode_in_batches(texts, model):
        if add_bos:
            ids = np.insert(ids, offsets[:-1], model.bos_id)
            offsets = offsets + np.arange(len(offsets))
        if add_eos:
            ids, offsets = append_to_each(ids, offsets, model.eos_id)
        id_lists.append(to_list_array(ids, offsets))
    return pa.concat_arrays(id_lists)


def _decode_id_lists(id_lists: pa.Array, model: PieceModel) -> pa.Array:
    parts = bounded_slices(pc.list_value_length(id_lists).to_numpy(), _BATCH_IDS)
    return pa.concat_arrays(
        [model.decode(*flatten_lists(id_lists[part])) for part in parts]
    )


def _encode_in_batches(
    texts: pa.Array, model: PieceModel
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        model.encode(texts[part])
        for part in bounded_slices(pc.binary_length(texts).to_numpy(), _BATCH_BYTES)
    )
