"""Build training texts from chat logs that record a full snapshot of a conversation each time it grows.

Each turn gets a rolling hash of the preceding turns. A conversation whose full hash matches a prefix hash of another
is an earlier snapshot and is dropped with an anti-join. Deduplication shuffles only hashes; texts are shuffled once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    floor,
    inline,
    isnotnull,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)

from barloom.llm.scans import assign_range_partitions, with_prefix_sum
from barloom.llm.tables import digest, coalesce_text
from barloom.session import truncate_lineage

_TURN_ORDER = ("turn", "role", "digest")
# Per-turn overhead added to the text size, so a part is bounded in turn count as well as in bytes.
_TURN_BYTES = 1024
_MAX_BROADCAST_SPLITS = 200_000


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a turn: ``opening``, role, newline, text, ``closing``, ``separator``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_conversations(
    turns: DataFrame, template: ChatTemplate | None = None, part_bytes: int = 4 << 20
) -> DataFrame:
    """Render conversations, dropping prefixes of longer ones and keeping the lowest ``conv_id`` among duplicates.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The result has ``conv_id``, ``part``, ``n_parts``,
    ``n_turns``, ``n_copies`` (how many times the full conversation was logged), ``text`` and ``loss_spans``: the
    zero-based ``start`` and ``end`` character offsets of each trained role's text and closing marker.

    Each conversation produces one row unless its size (text plus 1 KB per turn) exceeds ``part_bytes``, whose default
    is far larger than any context window. Oversized conversations are split across rows to bound per-task memory;
    concatenating their ``n_parts`` rows in order, starting at part 0, gives the full text.

    Conversations are compared by their sequence of roles and full texts; turn numbers are only used for ordering. Null
    turns sort first, and ties are broken by role and text digest. Null roles become ``unknown`` and null texts become
    empty. Template markers inside a role or text are escaped with a space after their first character to prevent turn
    injection. Duplicate rows count once, rows with a null ``conv_id`` and extra columns are ignored, and empty input
    produces empty output.
    """
    template = template or ChatTemplate()
    turns = turns.filter(isnotnull("conv_id")).select(
        "conv_id",
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        digest(coalesce_text()).alias("digest"),
        coalesce_text().alias("text"),
    )
    turn_sizes = (
        turns.withColumn("weight", octet_length("text").cast("long") + _TURN_BYTES)
        .drop("text")
        .distinct()
    )
    turn_metadata = assign_range_partitions(turn_sizes, "conv_id", *_TURN_ORDER)
    splits = _cuts(turn_metadata, part_bytes)
    parts = (
        _assign_parts(turn_metadata, splits)
        .select("conv_id", "part", "n_parts")
        .distinct()
    )
    parts = parts.join(
        truncate_lineage(_deduplicate_conversations(turn_metadata)), "conv_id"
    )
    # collect_set deduplicates rows before the shuffle, and the join and rendering reuse the resulting partitioning.
    distinct_turns = collect_set(struct("turn", "role", "text")).alias("turns")
    turns_by_part = (
        _assign_parts(turns, splits).groupBy("conv_id", "part").agg(distinct_turns)
    )
    deduplicated = turns_by_part.join(parts, ["conv_id", "part"]).select(
        *parts.columns, inline("turns")
    )
    return _render_conversations(
        deduplicated.withColumn("digest", digest("text")), template
    )


def _add_turn_prefix_sum(
    turn_metadata: DataFrame, value: Column, output_col: str
) -> DataFrame:
    return with_prefix_sum(
        turn_metadata, value, output_col, ["conv_id"], ["_range"], _TURN_ORDER
    )


def _cuts(turn_metadata: DataFrame, part_bytes: int) -> DataFrame:
    """Return split points for the rare multi-part conversations: ``cuts`` lists the turns to split after."""
    offset, weight = col("before"), col("weight")
    oversized = (
        turn_metadata.groupBy("conv_id")
        .agg(F.sum(weight).alias("total"))
        .filter(col("total") > part_bytes)
    )
    is_part_end = floor((offset + weight) / part_bytes) > floor(offset / part_bytes)
    last_turns = (
        _add_turn_prefix_sum(turn_metadata, weight, "before")
        .filter(is_part_end)
        .join(oversized, "conv_id")
    )
    last_turns = truncate_lineage(
        last_turns.filter(offset + weight < col("total")).select(
            "conv_id", *_TURN_ORDER
        )
    )
    splits = last_turns.groupBy("conv_id").agg(
        collect_list(struct(*_TURN_ORDER)).alias("cuts")
    )
    return (
        broadcast(splits)
        if last_turns.count() <= _MAX_BROADCAST_SPLITS
        else truncate_lineage(splits)
    )


def _assign_parts(turns: DataFrame, splits: DataFrame) -> DataFrame:
    prior_splits = F.filter("cuts", lambda split: split < struct(*_TURN_ORDER))
    part_cols = {
        "part": zeroifnull(array_size(prior_splits)),
        "n_parts": zeroifnull(array_size("cuts")) + 1,
    }
    return turns.join(splits, "conv_id", "left").withColumns(part_cols)


def _deduplicate_conversations(turn_metadata: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for the conversations left after dropping duplicates and prefixes.

    A prefix hash is the sum of 88-bit hashes of its turns and their positions, so it can be accumulated across tasks.
    """
    hex_hash = sha2(concat_ws(":", "position", F.hex("digest"), "role"), 256)
    high, low = (
        conv(substring(hex_hash, pos, n), 16, 10).cast("decimal(19)")
        for pos, n in ((1, 15), (16, 7))
    )
    numbered = _add_turn_prefix_sum(turn_metadata, lit(1), "position")
    hashed = truncate_lineage(
        numbered.withColumn("step", (high * 16**7 + low).cast("decimal(27)"))
    )
    prefix_hashes = (
        _add_turn_prefix_sum(hashed, col("step"), "hash").select("hash").distinct()
    )
    full_hashes = hashed.groupBy("conv_id").agg(F.sum("step").alias("hash"))
    deduplicated = full_hashes.groupBy("hash").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    return deduplicated.join(prefix_hashes, "hash", "left_anti").drop("hash")


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    def escape_markers(value: Column) -> Column:
        for marker in filter(None, (template.opening, template.closing)):
            value = replace(value, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return value

    header = concat(lit(template.opening), escape_markers(col("role")), lit("\n"))
    body = concat(escape_markers(col("text")), lit(template.closing))
    rendered = turns.withColumns(
        {"text": concat(header, body, lit(template.separator)), "body": length(body)}
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy(*_TURN_ORDER)
    with_offsets = rendered.withColumn(
        "end", F.sum(length("text")).over(part_window) - len(template.separator)
    )
    span = struct((col("end") - col("body")).alias("start"), "end")
    return with_offsets.groupBy("conv_id", "part").agg(
        F.max("n_parts").alias("n_parts"),
        count("*").alias("n_turns"),
        F.max("n_copies").alias("n_copies"),
        array_join(sort_array(collect_list(struct("end", "text")))["text"], "").alias(
            "text"
        ),
        sort_array(
            collect_list(when(col("role").isin(*template.trained_roles), span))
        ).alias("loss_spans"),
    )
