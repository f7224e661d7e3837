"""Training texts for filling in the middle (Bavarian et al., 2022): a document's middle is moved to its end.

All draws come from a hash of the document's id, so reruns and retries agree, and nothing is shuffled. Python only
locates the two cuts (``content_chunks``); choosing the form, writing it and undoing it are SQL.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    greatest,
    lit,
    sha2,
    substring,
    substring_index,
    when,
    zeroifnull,
)

from barloom.columns import ColumnNames
from barloom.llm.arrays import to_binary_array, bounded_batches, flatten_bytes
from barloom.llm.content_chunks import UNITS, ChunkCache, UnitIndex
from barloom.llm.tables import sanitize_utf8_text
from barloom.operators.grouped import extend_schema

_PARTS = ("prefix", "middle", "suffix")
# The order in which each form writes the parts.
_FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}
_OUTPUT_COLUMNS = ("doc_id", "n_units", "form", "prefix_units", "middle_units", "text")
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class InfillingSettings:
    """``percent`` of the documents are cut between ``unit``s, and ``spm_percent`` of those begin with their suffix.

    The unit is "characters" (code points), "words" or "lines"; white space goes with the word or line before it.
    ``markers`` announce the prefix, the middle and the suffix. Another ``seed`` gives other cuts, as for another epoch.
    ``memo_bytes`` bounds a task's memory of chunks, and has no effect on the result.
    """

    percent: int = 90
    spm_percent: int = 20
    unit: str = "characters"
    markers: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    seed: int = 1
    memo_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if self.unit not in UNITS:
            raise ValueError(
                f"The unit must be one of {list(UNITS)}, not {self.unit!r}"
            )
        pairs = product(self.markers, repeat=2)
        overlap = any(
            right.startswith(left[at:])
            for left, right in pairs
            for at in range(1, len(left))
        )
        if overlap or any(
            left in right for left, right in permutations(self.markers, 2)
        ):
            raise ValueError(
                f"Texts could forge markers that contain or overlap each other: {self.markers}"
            )

    def marker(self, part: str) -> str:
        """What announces the "prefix", the "middle" or the "suffix"."""
        return self.markers[_PARTS.index(part)]


def fill_in_middle(
    docs: DataFrame,
    settings: InfillingSettings | None = None,
    carried: ColumnNames = (),
) -> DataFrame:
    """A row for each row: ``doc_id``, ``n_units``, ``form``, ``prefix_units``, ``middle_units`` and the new ``text``.

    Both cuts are drawn evenly from 0 to ``n_units``, so any part may be empty; equal draws give an empty middle. The
    ``form`` is "psm" or "spm", after the order of the parts. It is "plain", with the text as it was and null lengths,
    for the documents that are not drawn, and for those that are empty, hold a marker or have no ``doc_id``.

    Texts of any length are cut whole. A null text is empty, and bytes that are not UTF-8 are read as U+FFFD. Repeated
    rows give repeated rows, and an empty table gives an empty table. The ``carried`` columns follow unchanged, which
    saves joining the texts back to them, unless they are named like one of the result. Other columns are ignored.
    """
    settings = settings or InfillingSettings()
    hidden = {
        f"carried_{at}": name
        for at, name in enumerate(carried)
        if name.lower() not in _OUTPUT_COLUMNS
    }
    digits = sha2(concat(lit(f"{settings.seed}:"), col("doc_id").cast("string")), 256)
    first, second, chance, order = (
        conv(substring(digits, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)
    )
    text = col("text")
    is_unfit = greatest(
        text == "", *(text.contains(marker) for marker in settings.markers)
    )
    drawn_form = when(order % 100 < settings.spm_percent, "spm").otherwise("psm")
    form = when(~is_unfit & (chance % 100 < settings.percent), drawn_form).otherwise(
        "plain"
    )
    others = [
        col(f"`{name.replace('`', '``')}`").alias(alias)
        for alias, name in hidden.items()
    ]
    texts = docs.select(
        col("doc_id").cast("long"), sanitize_utf8_text().alias("text"), *others
    )
    draws = {"form": form, "first": zeroifnull(first), "second": zeroifnull(second)}
    cut = _cut(texts.withColumns(draws), ["doc_id", "form", *hidden], settings)

    written = when(col("form") == "plain", concat(*_PARTS))
    for name, parts in _FIM_FORMATS.items():
        pieces = [
            piece for part in parts for piece in (lit(settings.marker(part)), col(part))
        ]
        written = written.when(col("form") == name, concat(*pieces))
    lengths = [
        when(col("form") != "plain", col(name)).alias(name)
        for name in ("prefix_units", "middle_units")
    ]
    others = [col(alias).alias(name) for alias, name in hidden.items()]
    return cut.select(
        "doc_id", "n_units", "form", *lengths, written.alias("text"), *others
    )


def restore_text(settings: InfillingSettings | None = None) -> Column:
    """The original of a row of ``fill_in_middle``, from its ``text`` and ``form`` alone."""
    settings = settings or InfillingSettings()
    restored = when(col("form") == "plain", col("text"))
    for name, parts in _FIM_FORMATS.items():
        found, rest = {}, col("text")
        for part in reversed(parts):
            found[part] = substring_index(rest, settings.marker(part), -1)
            rest = substring_index(col("text"), settings.marker(part), 1)
        restored = restored.when(col("form") == name, concat(*map(found.get, _PARTS)))
    return restored


def _cut(texts: DataFrame, kept: ColumnNames, settings: InfillingSettings) -> DataFrame:
    """Each text as its three parts, cut after ``first`` and ``second`` units, both modulo one more than it has."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = ChunkCache(UNITS[settings.unit], settings.memo_bytes)
        for batch in bounded_batches(batches, _BATCH_BYTES, "text"):
            data, offsets = flatten_bytes(batch["text"])
            index = UnitIndex(data, offsets, memo)
            low, high = np.sort(
                [
                    batch[draw].to_numpy() % (index.counts + 1)
                    for draw in ("first", "second")
                ],
                axis=0,
            )
            borders = np.append(
                np.column_stack([offsets[:-1], index.after(low), index.after(high)]),
                len(data),
            )
            pieces = to_binary_array(data, borders).cast(pa.string())
            parts = {
                name: pieces.take(np.arange(at, len(pieces), 3))
                for at, name in enumerate(_PARTS)
            }
            lengths = {
                "n_units": index.counts,
                "prefix_units": low,
                "middle_units": high - low,
            }
            yield pa.record_batch(
                {name: batch[name] for name in kept} | lengths | parts
            )

    lengths = "n_units long, prefix_units long, middle_units long"
    parts = "prefix string, middle string, suffix string"
    return texts.mapInArrow(cut, extend_schema(texts, kept, f"{lengths}, {parts}"))
