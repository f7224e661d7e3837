"""Compress embeddings to a few bytes each with product quantisation (Jégou, Douze and Schmid, 2011).

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of the nearest centroid
in its subspace's codebook, found by ``equal_average`` search. Components are first scaled to integers, so sums are
exact and results are independent of partitioning. Vectors are never shuffled: in each training iteration a task emits
one partial sum per codebook component, and only the codebooks are collected to the driver.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    forall,
    length,
    size,
    when,
)

from barloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from barloom.llm.equal_average import nearest_entries

_CODEBOOK_SCHEMA = "entries array<array<array<long>>>, scale int"


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Integer ``entries`` indexed by (subspace, centroid, component). A component x maps to floor(``scale`` * x)."""

    entries: np.ndarray
    scale: int

    @property
    def dimension(self) -> int:
        """The vector dimension that these codebooks expect."""
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """Return the SHA-256 of the comma-separated decimal components, used to match codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the codebooks as a single-row DataFrame to store alongside the codes."""
        return spark.createDataFrame(
            [(self.entries.tolist(), self.scale)], _CODEBOOK_SCHEMA
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Codebooks":
        """Load codebooks from a DataFrame produced by ``to_table``."""
        entries, scale = table.select("entries", "scale").first()
        return cls(np.atleast_3d(np.array(entries, np.int64)), scale)

    def assign(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return integer subvectors by subspace, their nearest centroid indices, and each vector's squared error."""
        subvectors = _parts(
            flatten_lists(vectors)[0].reshape(len(vectors), self.dimension),
            len(self.entries),
            self.scale,
        )
        results = list(map(nearest_entries, subvectors, self.entries))
        return (
            subvectors,
            np.array([result.entry for result in results]),
            sum(result.distance for result in results),
        )


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows whose ``embedding`` is not null and has no null, NaN or infinite component."""
    return vectors.filter(forall("embedding", lambda value: F.abs(value) < math.inf))


def train_codebooks(
    vectors: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Train codebooks with Lloyd's algorithm (k-means) on all rows of ``vec_id`` and ``embedding``.

    Centroids are seeded from the ``n_entries`` vectors with the lowest ids, or from all vectors if there are fewer.
    Each iteration sets a centroid to the floored mean of its assigned subvectors; centroids with none are unchanged.

    The first valid vector determines the dimension. Vectors that ``encode_vectors`` cannot encode are excluded, and the
    codebooks are empty if none remain. Duplicate rows all count, id ties are broken by embedding and null ids sort
    last. Other columns are ignored.
    """
    if n_parts < 1 or not 1 <= n_entries <= 256:
        raise ValueError(
            "There must be at least one part, and 1 to 256 entries, so that an index is one byte"
        )
    dimension = size("embedding")
    embedding = col("embedding")
    valid_vectors = vectors.filter(
        (dimension > 0) & (dimension % n_parts == 0) & _is_in_range(scale)
    )
    sort_keys = asc_nulls_last("vec_id"), embedding
    first_row = valid_vectors.orderBy(*sort_keys).select(dimension).first()
    if first_row is None:
        return Codebooks(np.zeros((n_parts, 0, 1), np.int64), scale)
    valid_vectors = valid_vectors.filter(dimension == first_row[0])
    seeds = np.array(
        [
            seed
            for (seed,) in valid_vectors.orderBy(*sort_keys)
            .select(embedding)
            .take(n_entries)
        ]
    )
    codebooks = Codebooks(_parts(seeds, n_parts, scale), scale)
    for _ in range(rounds):
        codebooks = _run_lloyd_iteration(codebooks, valid_vectors.select(embedding))
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add a ``code`` (one byte per subvector) and a squared ``error`` (in scaled integers) for each ``embedding``.

    Ties resolve to the lowest centroid index. All rows are preserved, and existing ``code`` and ``error`` columns are
    overwritten. Both are null if the vector is null, does not match the codebooks' dimension, or has a component that
    is null, non-finite, or large enough for the error to overflow 64 bits.
    """

    @arrow_udf("code binary, error long")
    def encode(embeddings: pa.Array) -> pa.Array:
        _, assignments, errors = codebooks.assign(embeddings.drop_null())
        codes = to_binary_array(
            assignments.T.astype(np.uint8).ravel(),
            len(assignments) * np.arange(len(errors) + 1),
        )
        is_valid = np.asarray(embeddings.is_valid())
        columns = (
            _scatter_with_nulls(values, is_valid)
            for values in (codes.cast(pa.binary()), pa.array(errors))
        )
        return pa.StructArray.from_arrays(list(columns), ["code", "error"])

    is_encodable = (
        (size("embedding") == codebooks.dimension)
        & _is_in_range(codebooks.scale)
        & bool(codebooks.entries.size)
    )
    encoded = encode(when(is_encodable, col("embedding")))
    return vectors.withColumns({"code": encoded["code"], "error": encoded["error"]})


def decode_vectors(encoded: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Reconstruct a vector from each ``code`` as ``decoded``, overwriting any existing column of that name.

    All rows are preserved. The vector is null if the code is null or incompatible with these codebooks, meaning that it
    has the wrong length or an out-of-range centroid index.
    """
    n_parts, n_entries, _ = codebooks.entries.shape

    @arrow_udf("array<float>")
    def decode(codes: pa.Array) -> pa.Array:
        assignments = flatten_bytes(codes.fill_null(bytes(n_parts)))[0].reshape(
            len(codes), n_parts
        )
        is_valid = np.asarray(codes.is_valid()) & (assignments < n_entries).all(axis=1)
        centroids = codebooks.entries[np.arange(n_parts), assignments[is_valid]]
        # Add 1 to correct the bias from flooring both the components and their means, half a step each on average.
        values = ((centroids + 1) / codebooks.scale).astype(np.float32).ravel()
        return _scatter_with_nulls(
            to_list_array(
                values, lengths_to_offsets(np.full(len(centroids), codebooks.dimension))
            ),
            is_valid,
        )

    return encoded.withColumn(
        "decoded", decode(when(length("code") == n_parts, col("code")))
    )


def _parts(vectors: np.ndarray, n_parts: int, scale: int) -> np.ndarray:
    """Scale ``vectors`` to integers and split them into subvectors, indexed by (subspace, row, component)."""
    return np.stack(
        np.split(
            np.floor(vectors.astype(np.float64) * scale).astype(np.int64),
            n_parts,
            axis=1,
        )
    )


def _is_in_range(scale: int) -> Column:
    """Check that every component is finite and small enough to keep sums of squares in the search below 2 ** 62."""
    return forall(
        "embedding",
        lambda value: F.abs(value.cast("double")) * size("embedding") * scale < 2**29,
    )


def _scatter_with_nulls(values: pa.Array, is_valid: np.ndarray) -> pa.Array:
    """Scatter ``values`` to the positions where ``is_valid`` is true and fill the rest with nulls."""
    return values.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))


def _run_lloyd_iteration(codebooks: Codebooks, embeddings: DataFrame) -> Codebooks:
    """Run one Lloyd iteration. Each task pre-aggregates its sums, so heavily used centroids do not cause skew."""
    shape = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((2, math.prod(shape)), np.int64)
        for batch in batches:
            subvectors, assignments, _ = codebooks.assign(batch["embedding"])
            cells = (np.arange(shape[0])[:, None] * shape[1] + assignments)[
                ..., None
            ] * shape[2] + np.arange(shape[2])
            np.add.at(totals, cells.ravel(), subvectors.ravel())
            counts += np.bincount(cells.ravel(), minlength=len(counts))
        used_cells = counts.nonzero()[0]
        yield pa.record_batch(
            {
                "cell": used_cells,
                "total": totals[used_cells],
                "count": counts[used_cells],
            }
        )

    by_cell = embeddings.mapInArrow(
        compute_partial_sums, "cell long, total long, count long"
    ).groupBy("cell")
    centroids = codebooks.entries.flatten()
    for cell, total, count in by_cell.agg(
        F.sum(col("total").cast("decimal(38)")), F.sum("count")
    ).collect():
        centroids[cell] = int(total) // count
    return Codebooks(centroids.reshape(shape), codebooks.scale)
