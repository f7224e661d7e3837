"""An array-backed SentencePiece BPE model for vectorised batch encoding and decoding.

Encoding runs in merge rounds over one flat array of symbols. Each round uses a segmented minimum to find the
best-ranked pair in every word (leftmost on ties), merges those pairs at once, and drops words with no mergeable pair.
"""

import heapq
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from barloom.llm.arrays import (
    to_binary_array,
    split_into_words,
    flatten_bytes,
    unpack_int32_groups,
    lengths_to_offsets,
    pack_int32_sequences,
)

_SPACE_MARK = "▁"
_NO_RANK = 1 << 30
# Each round merges one pair per word, so the cost is quadratic in word length. Longer words use a heap instead.
_MAX_LENGTH_FOR_MERGE_ROUNDS = 512
# Probe string that detects any normalisation other than replacing spaces with the space marker.
_NORMALIZATION_PROBE = " A  ﬁ\t é\n "
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True, eq=False)
class PieceModel:
    """Lookup tables for a BPE model. Arrays paired with an index have a sentinel entry at -1 for missing keys."""

    bos_id: int
    eos_id: int
    adds_space: bool
    byte_ids: np.ndarray
    characters: pd.Index
    character_ids: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    surfaces: pa.Array
    begins_with_space: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file. It must be BPE with byte fallback and no normalisation other than marking spaces."""
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [processor.id_to_piece(piece_id) for piece_id in range(len(processor))]
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        vocab = {
            piece.replace(_SPACE_MARK, " "): piece_id
            for piece_id, piece in enumerate(pieces)
            if not any(check(piece_id) for check in special_checks)
        }
        byte_ids = [
            piece_id for piece_id in range(len(pieces)) if processor.is_byte(piece_id)
        ]
        marked = _NORMALIZATION_PROBE.replace(" ", _SPACE_MARK)
        normalised = processor.normalize(_NORMALIZATION_PROBE)
        # BPE scores are integers. User-defined symbols all score 0, as does the first merge.
        scores = [processor.get_score(piece_id) for piece_id in vocab.values()]
        is_plain_bpe = (
            all(score.is_integer() for score in scores) and scores.count(0) <= 1
        )
        has_valid_pieces = not any(
            " " in text.lstrip(" ") or processor.is_unused(piece_id)
            for text, piece_id in vocab.items()
        )
        if not (
            is_plain_bpe
            and has_valid_pieces
            and len(byte_ids) == 256
            and normalised in (marked, _SPACE_MARK + marked)
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and without normalisation or own symbols"
            )

        rank_by_score = {
            score: rank for rank, score in enumerate(sorted(set(scores), reverse=True))
        }
        merges = {
            vocab[text[:split]] << 32 | vocab[text[split:]]: piece_id
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        characters = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        surfaces = {piece_id: text.encode() for text, piece_id in vocab.items()}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        return cls(
            bos_id=processor.bos_id(),
            eos_id=processor.eos_id(),
            adds_space=normalised != marked,
            byte_ids=np.array(byte_ids, np.int32),
            characters=pd.Index(list(characters)),
            character_ids=np.array([*characters.values(), -1], np.int32),
            pairs=pd.Index(list(merges)),
            pair_ranks=np.array(
                [
                    *(
                        rank_by_score[processor.get_score(piece_id)]
                        for piece_id in merges.values()
                    ),
                    _NO_RANK,
                ]
            ),
            pair_ids=np.array([*merges.values(), -1], np.int32),
            surfaces=pa.array(
                [surfaces.get(piece_id, b"") for piece_id in range(len(pieces))],
                pa.large_binary(),
            ),
            begins_with_space=np.array(
                [piece.startswith(_SPACE_MARK) for piece in pieces]
            ),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode an array of non-null strings into flat token ids and per-text offsets."""
        data, offsets = flatten_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
        if self.adds_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + lengths_to_offsets(non_empty)
        is_space = data == ord(" ")
        words, word_offsets = split_into_words(
            data, offsets, is_space & ~np.roll(is_space, 1)
        )
        words = words.dictionary_encode()
        return unpack_int32_groups(
            self._encode_words(words.dictionary).take(words.indices), word_offsets
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode id sequences into strings. Control ids are skipped, and each invalid UTF-8 byte becomes U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.surfaces):
            raise ValueError(
                f"Piece ids must lie between 0 and {len(self.surfaces) - 1}"
            )
        data, piece_offsets = flatten_bytes(self.surfaces.take(ids))
        text_offsets = piece_offsets[offsets]
        # The prefix space added during encoding is at the start of the first non-empty piece.
        first_pieces = np.append(ids, 0)[
            np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1
        ]
        has_prefix_space = (
            self.begins_with_space[first_pieces] & self.adds_space
        ).tolist()
        texts = to_binary_array(data, text_offsets).to_pylist()
        return pa.array(
            [
                _decode_utf8_lenient(text[skip:])
                for text, skip in zip(texts, has_prefix_space)
            ],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        symbols, offsets = self._symbols(*flatten_bytes(words))
        lengths = np.diff(offsets)
        # Each piece is written at the position of its first symbol; the positions of its other symbols stay -1.
        pieces = np.full(len(symbols), -1, np.int32)
        is_short = lengths <= _MAX_LENGTH_FOR_MERGE_ROUNDS
        positions = np.repeat(is_short, lengths).nonzero()[0]
        self._merge_in_rounds(symbols[positions], positions, lengths[is_short], pieces)
        for start, stop in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            pieces[start:stop] = self._merge_by_heap(symbols[start:stop])
        is_piece = pieces >= 0
        return pack_int32_sequences(
            pieces[is_piece], lengths_to_offsets(is_piece)[offsets]
        )

    def _symbols(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the character ids, with byte fallback for unknown characters, and the word offsets into them."""
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        is_lead_byte = (data & 0xC0) != 0x80
        char_ids = self.character_ids[self.characters.get_indexer(code_points)][
            np.cumsum(is_lead_byte) - 1
        ]
        is_symbol = is_lead_byte | (char_ids < 0)
        return (
            np.where(char_ids < 0, self.byte_ids[data], char_ids)[is_symbol],
            lengths_to_offsets(is_symbol)[offsets],
        )

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        out: np.ndarray,
    ) -> None:
        # pair_idx[i] is the merge table index for symbols i and i + 1, or -1 if they cannot merge.
        pair_idx = self._find_pairs(symbols, np.roll(symbols, -1))
        offsets = lengths_to_offsets(lengths)
        rank_keys = self.pair_ranks << 32
        while len(symbols):
            pair_idx[offsets[1:] - 1] = -1
            best_keys = np.minimum.reduceat(
                rank_keys[pair_idx] | np.arange(len(pair_idx)), offsets[:-1]
            )
            can_merge = best_keys < _NO_RANK << 32
            merge_pos = best_keys[can_merge] & 0xFFFFFFFF
            symbols[merge_pos] = self.pair_ids[pair_idx[merge_pos]]

            is_active = np.repeat(can_merge, lengths)
            finished_idx = (~is_active).nonzero()[0]
            out[positions[finished_idx]] = symbols[finished_idx]
            is_active[merge_pos + 1] = False
            active_idx = is_active.nonzero()[0]
            symbols = symbols[active_idx]
            positions = positions[active_idx]
            pair_idx = pair_idx[active_idx]

            merge_pos -= offsets[:-1][can_merge]
            lengths = lengths[can_merge] - 1
            offsets = lengths_to_offsets(lengths)
            merge_pos += offsets[:-1]
            changed_idx = np.concatenate([merge_pos - 1, merge_pos])
            pair_idx[changed_idx] = self._find_pairs(
                symbols[changed_idx], symbols.take(changed_idx + 1, mode="clip")
            )

    def _merge_by_heap(self, word: np.ndarray) -> list[int]:
        """Apply BPE merges to one very long word using a heap, in the same order as ``_merge_in_rounds``."""
        symbols = [*word.tolist(), -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap = []

        def push_candidate(pos: int) -> None:
            if (
                pos >= 0
                and (key := symbols[pos] << 32 | symbols[next_pos[pos]]) in self.pairs
            ):
                pair_idx = self.pairs.get_loc(key)
                heapq.heappush(
                    heap,
                    (
                        self.pair_ranks.item(pair_idx),
                        pos,
                        key,
                        self.pair_ids.item(pair_idx),
                    ),
                )

        for pos in range(len(word)):
            push_candidate(pos)
        while heap:
            _, pos, key, merged_id = heapq.heappop(heap)
            if key == symbols[pos] << 32 | symbols[next_pos[pos]]:
                symbols[pos], symbols[next_pos[pos]] = merged_id, -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols[:-1]


def _decode_utf8_lenient(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
