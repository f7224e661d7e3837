"""Corpus table schemas and shared helpers for reading documents."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)

from barloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# About 64 MB as a hash table.
MAX_BROADCAST_IDS = 4_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``. It is expected to have at least the columns listed in ``SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def coalesce_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def sanitize_utf8_text() -> Column:
    """Return ``coalesce_text`` with invalid UTF-8, which tokenizers would reject, replaced by U+FFFD."""
    return make_valid_utf8(coalesce_text())


def digest(value: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a string or binary column, for use as a join or grouping key."""
    return unhex(sha2(value, 256))


def filter_by_ids(docs: DataFrame, ids: DataFrame, keep: bool) -> DataFrame:
    """Keep the rows whose ``doc_id`` is in ``ids``, or drop them if ``keep`` is false.

    ``ids`` should be checkpointed because it is counted before the join. Up to ``MAX_BROADCAST_IDS`` ids are broadcast;
    above that threshold both sides are shuffled.
    """
    ids = ids.select("doc_id")
    join_ids = broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return docs.join(join_ids, "doc_id", "left_semi" if keep else "left_anti").select(
        docs["*"]
    )
