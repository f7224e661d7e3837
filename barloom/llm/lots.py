"""Hash-partition documents into buckets that fit in one task, for operations that need many full texts at once."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, octet_length, pmod, xxhash64

from barloom.operators.grouped import spread

# Per-row overhead on top of the text size, so that a bucket's row count is bounded as well as its bytes.
_ROW_BYTES = 256


class TextBuckets(NamedTuple):
    """A ``table`` of ``lot`` (bucket id), ``doc_id`` and ``text``, partitioned by ``lot``, and the bucket ``count``."""

    table: DataFrame
    count: int


def partition_into_buckets(texts: DataFrame, bucket_bytes: int) -> TextBuckets:
    """Partition a table of ``doc_id`` and ``text`` into buckets of about ``bucket_bytes``, shuffling the texts once.

    Buckets are assigned by id hash, so they are deterministic across runs and retries, and no source or group of
    duplicates can skew them. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the
    greatest text.
    """
    texts = texts.filter(isnotnull("doc_id"))
    (total_bytes,) = texts.agg(
        F.sum(octet_length("text").cast("long") + _ROW_BYTES)
    ).first()
    n_buckets = max(math.ceil((total_bytes or 0) / bucket_bytes), 1)
    bucketed = spread(
        texts.withColumn("lot", pmod(xxhash64("doc_id"), lit(n_buckets))), ["lot"]
    )
    return TextBuckets(
        bucketed.groupBy("lot", "doc_id").agg(F.max("text").alias("text")), n_buckets
    )
