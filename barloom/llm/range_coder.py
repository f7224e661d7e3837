"""A range coder for token ids, driven by an adaptive mixture of order-0, order-1 and order-2 predictions.

The weight of the next id is the sum of three terms: its frequency in the block so far, a bonus if the previous id
predicts it, and a bonus if the previous two do. Each context's bonus grows with its ratio of hits to misses.

Each block starts from a fresh model, so it can be decoded independently. Its ids are split into lanes of consecutive
ids that are coded in lockstep so that NumPy can vectorise the work, and the model is updated from all lanes at fixed
steps. Only integer arithmetic is used. The block layout is:

- the number of ids and their CRC-32, as little-endian 32-bit integers;
- a deflated bitmap of the ids present, which maps them to dense symbol indices;
- the lanes' codes as little-endian 32-bit words, in the order the decoder reads them.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

MAX_BLOCK_IDS = 1 << 21

_HEADER = "<II"
# Avoid a power of two, which would thrash the cache when transposing lanes into steps.
_IDS_PER_LANE = 500
_LEARNING_STEPS = (1, 2, 4, 8, 16, 32, 64, 128, 256)
_ORDER2_BITS = 16
_MAX_BONUS = 1 << 24
# Renormalisation threshold, larger than any total weight. A narrower interval is shifted left by one word.
_NARROW = 1 << 30

# For each context order, the predicted symbols' cumulative order-0 weights and their bonuses.
Predictions = list[tuple[np.ndarray, np.ndarray]]


def encode_block(ids: np.ndarray) -> bytes:
    """Encode 1 to ``MAX_BLOCK_IDS`` non-negative ids as a block."""
    if not 0 < len(ids) <= MAX_BLOCK_IDS:
        raise ValueError(f"A block holds 1 to {MAX_BLOCK_IDS} ids")
    is_present = np.bincount(ids) > 0
    model = _MixtureModel(len(ids), np.count_nonzero(is_present))
    dense_ids = (np.cumsum(is_present, dtype=np.int32) - 1)[ids]
    model.symbols.T[:] = np.pad(
        dense_ids, (0, model.symbols.size - len(ids)), "edge"
    ).reshape(model.lanes, -1)

    # A lane's code is the sum of all increments to its lower bound. Accumulate per word and propagate carries later.
    words, prev_word_idx = np.zeros((2, model.symbols.size + model.lanes), np.int64)
    current_idx = np.arange(model.lanes)
    n_words = model.lanes
    low = np.zeros(model.lanes, np.int64)
    width = np.full(model.lanes, _NARROW)
    for symbols, predictions, total_weight in model.steps():
        (cum_weight, weight), unit = (
            model.interval(symbols, predictions),
            width // total_weight,
        )
        low += unit * cum_weight
        width = unit * weight
        renorm_lanes = (width < _NARROW).nonzero()[0]
        finished_idx = current_idx[renorm_lanes]
        new_idx = np.arange(n_words, n_words + len(renorm_lanes))
        words[finished_idx], prev_word_idx[new_idx] = low[renorm_lanes], finished_idx
        current_idx[renorm_lanes], low[renorm_lanes], n_words = (
            new_idx,
            0,
            n_words + len(renorm_lanes),
        )
        width[renorm_lanes] <<= 32
    words[current_idx] = low

    carry_idx = np.arange(n_words)
    while len(carry_idx := carry_idx[words[carry_idx] >> 32 > 0]):
        overflowed = words[carry_idx]
        words[carry_idx], carry_idx = overflowed & 0xFFFFFFFF, prev_word_idx[carry_idx]
        words[carry_idx] += overflowed >> 32
    header = struct.pack(_HEADER, len(ids), _checksum(ids)) + zlib.compress(
        np.packbits(is_present)
    )
    return header + words[:n_words].astype("<u4").tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block produced by ``encode_block``. Raise ValueError if it is corrupt."""
    decompressor = zlib.decompressobj()
    try:
        n_ids, checksum = struct.unpack_from(_HEADER, block)
        bitmap = decompressor.decompress(block[struct.calcsize(_HEADER) :])
    except (struct.error, zlib.error) as error:
        raise ValueError("A block of ids has a damaged header") from error
    alphabet = (
        np.unpackbits(np.frombuffer(bitmap, np.uint8)).nonzero()[0].astype(np.int32)
    )
    if not 0 < len(alphabet) <= n_ids <= MAX_BLOCK_IDS:
        raise ValueError("A block of ids has a damaged header")

    model = _MixtureModel(n_ids, len(alphabet))
    max_words = model.symbols.size + model.lanes
    words = np.frombuffer(
        decompressor.unused_data.ljust(4 * max_words), "<u4", max_words
    )
    n_words = model.lanes
    offset = words[:n_words].astype(np.int64)
    width = np.full(model.lanes, _NARROW)
    for symbols, predictions, total_weight in model.steps():
        unit = width // total_weight
        symbols[:] = model.locate((offset // unit).astype(np.int32), predictions)
        cum_weight, weight = model.interval(symbols, predictions)
        offset -= unit * cum_weight
        width = unit * weight
        renorm_lanes = (width < _NARROW).nonzero()[0]
        offset[renorm_lanes] = (
            offset[renorm_lanes] << 32 | words[n_words : n_words + len(renorm_lanes)]
        )
        width[renorm_lanes] <<= 32
        n_words += len(renorm_lanes)
    ids = alphabet[model.symbols].T.ravel()[:n_ids]
    if _checksum(ids) != checksum:
        raise ValueError("A block of ids fails its checksum")
    return ids


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))


class _ContextModel:
    """The predicted next symbol for each context slot. It is replaced when it misses every observation in an update."""

    def __init__(self, n_slots: int) -> None:
        self.successor, self._hits, self._misses = np.zeros((3, n_slots), np.int64)
        self.bonus = np.zeros(n_slots, np.int32)

    def learn(self, slots: np.ndarray, symbols: np.ndarray, scale: int) -> None:
        slot_counts = np.bincount(slots, minlength=len(self.bonus))
        seen_slots = slot_counts.nonzero()[0]
        hits = np.bincount(
            slots[self.successor[slots] == symbols], minlength=len(self.bonus)
        )[seen_slots]
        has_hit = hits > 0
        prev_predictions = self.successor[seen_slots]
        self.successor[slots] = symbols
        self.successor[seen_slots[has_hit]] = prev_predictions[has_hit]
        self._hits[seen_slots] = total_hits = (self._hits[seen_slots] + hits) * has_hit
        self._misses[seen_slots] = total_misses = (
            self._misses[seen_slots] + slot_counts[seen_slots] - hits
        ) * has_hit
        # A new prediction starts with prior odds of 1:16.
        self.bonus[seen_slots] = np.minimum(
            scale * (16 * total_hits + 1) // (16 * total_misses + 16), _MAX_BONUS
        )


class _MixtureModel:
    """The adaptive model for one block. ``symbols`` holds its symbols, with one row per step and one column per lane."""

    def __init__(self, n_ids: int, n_symbols: int) -> None:
        self.lanes = -(-n_ids // _IDS_PER_LANE)
        # Two rows of zero padding provide the context for the first steps.
        self._rows = np.zeros((-(-n_ids // self.lanes) + 2, self.lanes), np.intp)
        self.symbols = self._rows[2:]
        self._scale = max(8 * n_symbols, 1 << 16)
        self._counts = np.zeros(n_symbols, np.int64)
        self._contexts = (_ContextModel(n_symbols), _ContextModel(1 << _ORDER2_BITS))
        self._reweigh()

    def steps(self) -> Iterator[tuple[np.ndarray, Predictions, np.ndarray]]:
        """Yield each row of ``symbols`` with per-lane predictions and total weights. A decoder must fill in the row."""
        update_steps = [step for step in _LEARNING_STEPS if step < len(self.symbols)]
        for start, stop in pairwise([0, *update_steps, len(self.symbols)]):
            for step in range(start, stop):
                tables = zip(self._slots(step, step + 1), self._places, self._contexts)
                predictions = [
                    (predicted_starts[slots], context.bonus[slots])
                    for slots, predicted_starts, context in tables
                ]
                yield self.symbols[step], predictions, predictions[0][1] + predictions[
                    1
                ][1] + len(self._owners)
            if stop < len(self.symbols):
                self._learn(start, stop)

    def interval(
        self, symbols: np.ndarray, predictions: Predictions
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each symbol, the cumulative mixture weight of all lower symbols and its own weight."""
        cum_weight = start = self._begins[symbols]
        weight = self._weights[symbols]
        for predicted_start, bonus in predictions:
            cum_weight = cum_weight + bonus * (predicted_start < start)
            weight += bonus * (predicted_start == start)
        return cum_weight, weight

    def locate(self, target: np.ndarray, predictions: Predictions) -> np.ndarray:
        """Return the symbols whose intervals contain ``target``. Subtracting the bonuses gives an order-0 offset."""
        (order1_start, order1_bonus), (order2_start, order2_bonus) = predictions
        order1_offset = (
            target - order1_start - order2_bonus * (order2_start < order1_start)
        )
        target = target - np.minimum(np.maximum(order1_offset, 0), order1_bonus)
        return self._owners.take(
            np.maximum(np.minimum(target, order2_start), target - order2_bonus),
            mode="clip",
        )

    def _slots(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        prev1 = self._rows[start + 1 : stop + 1].ravel()
        prev2 = self._rows[start:stop].ravel()
        return prev1, (prev1 * 40_503 + prev2) & ((1 << _ORDER2_BITS) - 1)

    def _learn(self, start: int, stop: int) -> None:
        symbols = self.symbols[start:stop].ravel()
        self._counts += np.bincount(symbols, minlength=len(self._counts))
        for context, slots in zip(self._contexts, self._slots(start, stop)):
            context.learn(slots, symbols, self._scale)
        self._reweigh()

    def _reweigh(self) -> None:
        self._weights = (
            self._counts * self._scale // max(self._counts.sum(), 1) + 1
        ).astype(np.int32)
        self._begins = np.cumsum(self._weights, dtype=np.int32) - self._weights
        self._owners = np.arange(len(self._weights), dtype=np.int32).repeat(
            self._weights
        )
        self._places = [self._begins[context.successor] for context in self._contexts]
