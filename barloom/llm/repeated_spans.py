"""Exact substring deduplication (Lee et al., 2022) using distributed suffix arrays.

A byte is removed if it lies in a window of ``min_bytes`` that also occurs earlier in the corpus. A suffix array of the
whole corpus would not fit on one machine, so suffixes are first partitioned in a way that co-locates equal windows:

1. A window's anchor (its minimizer) is the minimum hash of its short substrings, so it depends only on the window's
   content. Adjacent windows usually share an anchor and are shuffled together as one segment.
2. Segments with a unique anchor contain no duplicates. This covers most of a corpus, and their bytes are never shuffled
   by anchor.
3. The segments of each remaining anchor are concatenated into one text, whose suffix array identifies repeated windows.
4. An anchor with too many segments for one text, or even for one task, is split. Windows not marked as repeated within
   their own text are then compared directly, or by digest across tasks, so the result is exact regardless of skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    md5,
    pmod,
    row_number,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from barloom.llm.arrays import (
    to_binary_array,
    bounded_slices,
    flatten_bytes,
    batch_by_size,
    lengths_to_offsets,
    concat_ranges,
    runs,
    splitmix64,
)
from barloom.llm.suffix_array import find_repeated_windows
from barloom.llm.tables import digest, coalesce_text
from barloom.operators.reshape import evaluate_once

_SEGMENTS_PER_TEXT = 32
_SEGMENTS_PER_SALT = 1000
_SAMPLED_SHARE = 0.02
_MAX_HOT_ANCHORS = 100_000
_SCAN_BYTES = 1 << 15
_CUT_BYTES = 1 << 18
_SORT_BYTES = 1 << 20
_GATHER_BYTES = 4 << 20

_SEGMENT_SCHEMA = "anchor long, doc_id long, start int, n_windows int"
_MATCH_SCHEMA = "doc_id long, start int, n_windows int, undecided binary"


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove repeated spans, returning ``doc_id``, ``n_bytes``, ``spans``, ``kept`` and ``text`` for each document.

    Texts are processed in full as UTF-8 bytes, and null is treated as empty. Windows never cross documents and are
    ordered by document id, then offset. Overlapping occurrences count, and all windows are matched against the original
    input. ``spans`` holds the maximal removed ranges, with ``start`` and ``end`` as zero-based byte offsets. ``kept``
    holds the remaining bytes, and ``text`` is ``kept`` without any partial characters left at span boundaries.

    Rows with a null ``doc_id`` are dropped, and duplicate ids are reduced to their lexicographically greatest text.
    Other columns are ignored, and empty input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    rows = docs.select(
        col("doc_id").cast("long"), coalesce_text().cast("binary").alias("data")
    )
    rows = rows.filter(isnotnull("doc_id"))
    # Everything below is a single query plan, so all consumers of the texts reuse this shuffle.
    texts = rows.groupBy("doc_id").agg(F.max("data").alias("data"))
    duplicates = _find_exact_duplicate_windows(texts, min_bytes)
    segments = _build_segments(texts.join(duplicates, "doc_id", "left_anti"), min_bytes)
    candidates = _filter_shared_segments(segments, _find_hot_anchors(rows, min_bytes))
    repeats = _resolve_matches(
        _find_matches(_with_segment_bytes(candidates, texts, min_bytes), min_bytes)
    ).union(duplicates)

    with_spans = texts.join(_merge_spans(repeats, min_bytes), "doc_id", "left")
    return with_spans.select(
        "doc_id",
        length("data").cast("long").alias("n_bytes"),
        coalesce("spans", array().cast(with_spans.schema["spans"].dataType)).alias(
            "spans"
        ),
        _bytes_outside_spans(whole_characters=False).alias("kept"),
        _bytes_outside_spans(whole_characters=True).cast("string").alias("text"),
    )


def drop_repeated_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Replace ``text`` with the output of ``remove_repeated_spans``, dropping documents whose text is fully removed.

    Returns one row per id. Other columns are preserved; for duplicate ids they come from an arbitrary row.
    """
    # Prevent filter pushdown, which would strip every text twice and use two Python workers per task.
    stripped = remove_repeated_spans(docs, min_bytes).withColumn(
        "text", evaluate_once(col("text"))
    )
    cleaned = stripped.filter("size(spans) = 0 OR text != ''").select("doc_id", "text")
    joined = docs.drop("text").dropDuplicates(["doc_id"]).join(cleaned, "doc_id")
    return joined.select(*(f"`{name}`" for name in docs.columns))


def _find_exact_duplicate_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return all windows of texts that exactly duplicate an earlier text, so they can skip the suffix array search."""
    digests = texts.select(
        "doc_id",
        digest("data").alias("digest"),
        (length("data") - width + 1).alias("n_windows"),
    )
    first_occurrences = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    duplicates = digests.join(first_occurrences, "doc_id", "left_anti").filter(
        "n_windows > 0"
    )
    return duplicates.select("doc_id", lit(0).alias("start"), "n_windows")


def _build_segments(texts: DataFrame, width: int) -> DataFrame:
    """Group each text's windows into segments: ``n_windows`` windows from ``start`` that share an ``anchor`` position."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, (data, offsets) = batch["doc_id"].to_numpy(), flatten_bytes(
                batch["data"]
            )
            chunk_starts = range(0, len(data) - width + 1, _SCAN_BYTES)
            chunk_segments = (
                _build_chunk_segments(chunk_start, data, offsets, width)
                for chunk_start in chunk_starts
            )
            for parts in batch_by_size(
                chunk_segments, lambda part: len(part[0]), _SCAN_BYTES
            ):
                anchor, row, start, count = map(np.concatenate, zip(*parts))
                columns = [
                    anchor,
                    ids[row],
                    start.astype(np.int32),
                    count.astype(np.int32),
                ]
                yield pa.record_batch(
                    columns, ["anchor", "doc_id", "start", "n_windows"]
                )

    return texts.mapInArrow(scan_batches, _SEGMENT_SCHEMA)


def _build_chunk_segments(
    first: int, data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, row, start and window count of each segment in the cache-sized chunk at offset ``first``."""
    chunk = data[first : first + _SCAN_BYTES + width - 1]
    hashes = splitmix64(np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,)))
    hash_width = 8
    while 6 * hash_width <= width:
        hashes = splitmix64(hashes[:-hash_width]) + hashes[hash_width:]
        hash_width = 2 * hash_width
    # Compute a sliding minimum by doubling. The low bits store the position, so ties go to the leftmost hash.
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    min_width = 1
    while step := min(min_width, width - hash_width + 1 - min_width):
        minima = np.minimum(minima[:-step], minima[step:])
        min_width = min_width + step

    # Also split segments at the start of each text and at the first window that extends past its end.
    is_boundary = np.append(np.append(True, minima[1:] != minima[:-1]), True)
    text_offsets = (
        offsets[slice(*np.searchsorted(offsets, [first, first + len(chunk) + 1]))]
        - first
    )
    is_boundary[np.clip([text_offsets, text_offsets - width + 1], 0, len(minima))] = (
        True
    )
    boundaries = is_boundary.nonzero()[0]
    row = np.searchsorted(offsets, first + boundaries[:-1], "right") - 1
    in_bounds = first + boundaries[:-1] + width <= offsets[row + 1]
    starts = boundaries[:-1][in_bounds]
    row = row[in_bounds]
    anchors = hashes[minima[starts] & 0xFFFFFFFF].view(np.int64)
    return anchors, row, first + starts - offsets[row], np.diff(boundaries)[in_bounds]


def _find_hot_anchors(texts: DataFrame, width: int) -> DataFrame:
    """Estimate the most frequent anchors and their number of ``salts`` from a sample. This only affects performance."""
    counts = (
        _build_segments(texts.sample(fraction=_SAMPLED_SHARE, seed=0), width)
        .groupBy("anchor")
        .count()
    )
    salted = counts.select(
        "anchor",
        ceil(col("count") / _SAMPLED_SHARE / _SEGMENTS_PER_SALT).alias("salts"),
    )
    return (
        salted.filter("salts > 1")
        .orderBy(desc("salts"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
    )


def _filter_shared_segments(segments: DataFrame, hot_anchors: DataFrame) -> DataFrame:
    """Keep segments whose anchor is shared or hot, adding a ``salt`` that is null unless the anchor is hot."""
    salt = pmod(xxhash64("doc_id", "start"), col("salts")).cast("int")
    salted = (
        segments.join(broadcast(hot_anchors), "anchor", "left")
        .withColumn("salt", salt)
        .drop("salts")
    )
    counted = salted.withColumn(
        "n", F.count("*").over(Window.partitionBy("anchor", "salt"))
    )
    return counted.filter("n > 1 OR salt IS NOT NULL").drop("n")


def _with_segment_bytes(segments: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Extract each ``segment`` in Arrow. SQL would copy the full text per segment, which is too slow for long texts."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (data, offsets), segment_specs = (
                flatten_bytes(batch["data"]),
                batch["wanted"].flatten(),
            )
            doc_indices = batch["wanted"].value_parent_indices().to_numpy()
            lengths = segment_specs.field("n_windows").to_numpy() + width - 1
            for part in bounded_slices(lengths, _CUT_BYTES):
                rows = pa.RecordBatch.from_struct_array(
                    segment_specs[part]
                ).drop_columns("n_windows")
                contents = data[
                    concat_ranges(
                        offsets[doc_indices[part]] + rows["start"].to_numpy(),
                        lengths[part],
                    )
                ]
                segment = to_binary_array(
                    contents, lengths_to_offsets(lengths[part])
                ).cast(pa.binary())
                yield rows.append_column(
                    "doc_id", batch["doc_id"].take(doc_indices[part])
                ).append_column("segment", segment)

    segment_specs = collect_list(struct("anchor", "salt", "start", "n_windows")).alias(
        "wanted"
    )
    segments_by_doc = (
        segments.repartition("doc_id")
        .groupBy("doc_id")
        .agg(segment_specs)
        .join(texts, "doc_id")
    )
    return segments_by_doc.mapInArrow(
        extract_segments,
        "anchor long, salt int, start int, doc_id long, segment binary",
    )


def _find_matches(segments: DataFrame, width: int) -> DataFrame:
    """Return runs of repeated windows, plus single windows (with their bytes) that may also occur in another task."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batch_by_size(batches, lambda batch: batch.nbytes, _GATHER_BYTES):
            yield from _find_batch_matches(pa.concat_batches(group), width)

    partitioned = segments.repartition("anchor", "salt").sortWithinPartitions(
        "anchor", "segment", "doc_id", "start"
    )
    return partitioned.mapInArrow(search_batches, _MATCH_SCHEMA)


def _find_batch_matches(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    # Equal segments are adjacent, earliest first. Only the first needs the suffix array; the rest are full duplicates.
    is_duplicate = np.append(
        False, pc.equal(batch["segment"][1:], batch["segment"][:-1])
    )
    duplicates = batch.filter(is_duplicate)
    distinct = batch.filter(~is_duplicate)
    yield _build_match_batch(
        duplicates["doc_id"],
        duplicates["start"],
        pc.binary_length(duplicates["segment"]).to_numpy() - width + 1,
    )

    _, sizes = runs(distinct["anchor"].to_numpy())
    candidates = distinct.filter(
        (sizes > 1).repeat(sizes) | _may_span_batches(distinct)
    )
    for rows in bounded_slices(
        pc.binary_length(candidates["segment"]).to_numpy(), _SORT_BYTES
    ):
        yield from _find_sorted_matches(candidates[rows], width)


def _may_span_batches(batch: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the rows in a sorted batch whose anchor may also have segments in other batches."""
    anchors = batch["anchor"].to_numpy()
    return np.isin(anchors, anchors[[0, -1]]) | np.asarray(batch["salt"].is_valid())


def _find_sorted_matches(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    (data, offsets), doc_ids, starts = (
        flatten_bytes(batch["segment"]),
        batch["doc_id"].to_numpy(),
        batch["start"].to_numpy(),
    )
    _, sizes = runs(batch["anchor"].to_numpy())
    text_starts = (concat_ranges(0, sizes) % _SEGMENTS_PER_TEXT == 0).nonzero()[0]
    ranks = np.lexsort((starts, doc_ids)).argsort()
    is_repeated = find_repeated_windows(data, offsets, text_starts, ranks, width)

    counts = np.diff(offsets) - width + 1
    may_span = _may_span_batches(batch)
    row_idx = np.arange(batch.num_rows).repeat(counts)
    window_offsets = concat_ranges(0, counts)
    candidates = (
        ~is_repeated & (may_span | (sizes > _SEGMENTS_PER_TEXT).repeat(sizes))[row_idx]
    ).nonzero()[0]
    candidates = candidates[ranks[row_idx[candidates]].argsort()]
    contents = sliding_window_view(data, width)[
        offsets[row_idx[candidates]] + window_offsets[candidates]
    ]
    windows = to_binary_array(contents.ravel(), np.arange(len(candidates) + 1) * width)
    _, first_occurrences = np.unique(
        windows.dictionary_encode().indices.to_numpy(), return_index=True
    )
    is_repeated[np.delete(candidates, first_occurrences)] = True

    run_starts, lengths = runs(row_idx, is_repeated)
    run_starts, lengths = (
        run_starts[is_repeated[run_starts]],
        lengths[is_repeated[run_starts]],
    )
    yield _build_match_batch(
        doc_ids[row_idx[run_starts]],
        starts[row_idx[run_starts]] + window_offsets[run_starts],
        lengths,
    )
    undecided = first_occurrences[may_span[row_idx[candidates[first_occurrences]]]]
    idx = candidates[undecided]
    yield _build_match_batch(
        doc_ids[row_idx[idx]],
        starts[row_idx[idx]] + window_offsets[idx],
        np.ones_like(idx),
        windows.take(undecided),
    )


def _build_match_batch(
    doc_ids: ArrayLike,
    starts: ArrayLike,
    n_windows: np.ndarray,
    undecided: pa.Array | None = None,
) -> pa.RecordBatch:
    columns = [
        doc_ids,
        starts,
        n_windows,
        pa.nulls(len(n_windows)) if undecided is None else undecided,
    ]
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "start": pa.int32(),
            "n_windows": pa.int32(),
            "undecided": pa.binary(),
        }
    )
    return pa.record_batch(columns, schema.names).cast(schema)


def _resolve_matches(matches: DataFrame) -> DataFrame:
    """Return the repeated runs, plus undecided windows that are not the first occurrence of their 128-bit digest.

    Each batch emits a distinct window only once. Decided runs pass through unchanged, so the search has one consumer.
    """
    hashed = matches.withColumn("undecided", unhex(md5("undecided")))
    is_decided = isnull("undecided")
    digest_window = Window.partitionBy(
        "undecided", when(is_decided, col("doc_id"))
    ).orderBy("doc_id", "start")
    ranked = hashed.withColumn("place", row_number().over(digest_window))
    return ranked.filter(is_decided | (col("place") > 1)).drop("undecided", "place")


def _merge_spans(repeats: DataFrame, width: int) -> DataFrame:
    """Merge overlapping or adjacent repeated windows into maximal byte ``spans`` for each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    intervals = repeats.withColumn("end", col("start") + col("n_windows") + width - 1)
    after_gap = col("start") > lag("end").over(doc_window)
    numbered = intervals.withColumn("gap", after_gap).withColumn(
        "span", count_if("gap").over(doc_window)
    )
    spans = numbered.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _bytes_outside_spans(whole_characters: bool) -> Column:
    """Return ``data`` with its ``spans`` removed. Texts without spans are not sent to Python."""

    @arrow_udf("binary")
    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        parts = bounded_slices(
            pc.binary_length(texts).fill_null(0).to_numpy(), _CUT_BYTES
        )
        return pa.concat_arrays(
            [_strip_spans(texts[rows], spans[rows], whole_characters) for rows in parts]
        )

    return coalesce(strip_spans(when(isnotnull("spans"), col("data")), "spans"), "data")


def _strip_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> pa.Array:
    """Remove each text's spans using a single byte mask over the batch. Null texts stay null."""
    (data, offsets), flat_spans = flatten_bytes(texts), spans.flatten()
    n_spans = pc.list_value_length(spans).fill_null(0).to_numpy()
    text_starts = offsets[:-1].repeat(n_spans)
    boundaries = np.column_stack(
        [text_starts + flat_spans.field(field).to_numpy() for field in ("start", "end")]
    )
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            boundaries += is_continuation_byte[boundaries] * [-1, 1]
    boundaries = np.maximum.accumulate(
        np.concatenate([[0], boundaries.ravel(), [len(data)]])
    )
    keep_mask = (np.arange(len(boundaries) - 1) % 2 == 0).repeat(np.diff(boundaries))
    removed_before = lengths_to_offsets(np.diff(boundaries)[1::2])[
        lengths_to_offsets(n_spans)
    ]
    return pc.if_else(
        texts.is_valid(),
        to_binary_array(data[keep_mask], offsets - removed_before).cast(pa.binary()),
        None,
    )
