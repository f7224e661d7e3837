"""Tokenization with a word-level cache, so the tokenizers library encodes distinct words, not every occurrence."""

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from barloom.llm.arrays import (
    to_binary_array,
    bounded_slices,
    split_into_words,
    flatten_bytes,
    unpack_int32_groups,
    lengths_to_offsets,
    pack_int32_sequences,
    splitmix64,
)

_WORD_CACHE_BYTES = 32 << 20
_SLOT_BITS = 23
_BYTES_PER_CALL = 1 << 15
_CACHED_BYTES = 1 << 19
_WORDS_PER_RUN = 48
# Covers the leading byte of every UTF-8 whitespace character.
_MAY_BE_SPACE = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# A space or newline followed by Latin or Cyrillic letters, which the library's pre-tokenizer regex keeps together.
_PLAIN_WORD = r"\A[ \n][A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+\z"
# A token that could span two plain words. Byte-level tokens encode space, newline and no-break space as Ġ, Ċ and Âł.
_SPANNING_TOKEN = "[^ĠĊÂł][ĠĊ]|Ċ[^ĠĊÂ]"


class _WordCache:
    """Hash table mapping words to packed token ids. On a collision, the existing entry keeps its slot."""

    def __init__(self) -> None:
        # Empty slots point to the empty word, a sentinel that is never looked up.
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = self._ids = pa.array([b""], pa.large_binary())

    def recall(
        self, words: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the packed token ids of ``words``, calling ``encode_fn`` on the distinct cache misses."""
        slots = (_hash_words(words) >> (64 - _SLOT_BITS)).view(np.int64)
        indices = self._slots.take(slots)
        misses = np.asarray(pc.not_equal(self._words.take(indices), words)).nonzero()[0]
        new_words = words.take(misses).dictionary_encode()
        to_insert = misses[indices[misses] == 0]
        indices[misses] = new_words.indices.to_numpy() + len(self._words)
        ids = pa.concat_arrays([self._ids, encode_fn(new_words.dictionary)])
        # Frequent words appear early, so a full cache stops inserting instead of evicting.
        if self._words.nbytes + new_words.dictionary.nbytes <= _WORD_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words.dictionary]),
                ids,
            )
            self._slots[slots[to_insert]] = indices[to_insert]
        return ids.take(indices)


class WordEncoder:
    """Encoder matching ``Tokenizer.encode(text, add_special_tokens=False)`` for a JSON tokenizer definition.

    Byte-level BPE never merges across the start of the last whitespace byte before a word, or between a letter and a
    comma or period. Texts are therefore split at those boundaries and token ids are cached per word. Other tokenizer
    types fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_bpe(json.loads(definition))
        # No token spans two plain words, so they can be encoded in concatenated runs, halving time in the library.
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )

        vocab = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        # Byte-level tokens use one character per byte.
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        can_follow_split = np.ones(256, bool)
        can_follow_split[
            _MAY_BE_SPACE
            + [token.content.encode()[0] for token in added_tokens.values()]
        ] = False
        self._follows_cut = can_follow_split.tobytes()
        self._memory = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets for a non-empty string array without nulls."""
        if not self._by_word:
            sequences = [_ids(self._tokenizer, text) for text in texts.to_pylist()]
            return np.concatenate(sequences), lengths_to_offsets(
                np.array(list(map(len, sequences)))
            )
        batches = [
            self._cut(texts[rows])
            for rows in bounded_slices(
                pc.binary_length(texts).to_numpy(), _CACHED_BYTES
            )
        ]
        packed_ids = self._memory.recall(
            pa.concat_arrays([words.dictionary for words, _ in batches]), self._find
        )
        ids, lengths = [], []
        for words, word_offsets in batches:
            batch_ids, offsets = unpack_int32_groups(
                packed_ids.take(words.indices), word_offsets
            )
            ids.append(batch_ids)
            lengths.append(np.diff(offsets))
            packed_ids = packed_ids[len(words.dictionary) :]
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_word_start = (data == ord(" ")) | (data == ord("\n"))
        is_word_start[:-1] &= np.frombuffer(
            data[1:].tobytes().translate(self._follows_cut), bool
        )
        # Trailing whitespace never starts a word, regardless of the next text's first byte.
        is_word_start[offsets[offsets > 0] - 1] = False
        is_word_start[1:] |= ((data == ord(",")) | (data == ord(".")))[1:] & (
            data[:-1] - ord("a") < 26
        )
        words, word_offsets = split_into_words(data, offsets, is_word_start)
        return words.dictionary_encode(), word_offsets

    def _find(self, words: pa.Array) -> pa.Array:
        is_plain = np.asarray(
            pc.match_substring_regex(words.cast(pa.large_string()), _PLAIN_WORD)
        )
        encoded_batches = [
            words[:0],
            *self._ask(self._tokenizer, words.filter(~is_plain), words_per_run=1),
            *self._ask(self._unsplit, words.filter(is_plain), _WORDS_PER_RUN),
        ]
        return pa.concat_arrays(encoded_batches).take(
            is_plain.argsort(kind="stable").argsort(kind="stable")
        )

    def _ask(
        self, tokenizer: Tokenizer, words: pa.Array, words_per_run: int
    ) -> Iterator[pa.Array]:
        """Yield batches of packed token ids per word, splitting the tokenizer's flat output by token byte lengths."""
        for batch_slice in bounded_slices(
            pc.binary_length(words).to_numpy(), _BYTES_PER_CALL
        ):
            data, offsets = flatten_bytes(words[batch_slice])
            runs = to_binary_array(
                data, np.append(offsets[:-1:words_per_run], len(data))
            ).cast(pa.large_string())
            ids = _ids(tokenizer, runs.to_numpy(zero_copy_only=False).tolist())
            yield pack_int32_sequences(
                ids,
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets),
            )


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash the first and last eight bytes of each word. Words must be non-empty."""
    data, offsets = flatten_bytes(words)
    windows = np.ndarray(len(data), "<i8", np.pad(data, (0, 8)), strides=(1,))
    starts = offsets[:-1]
    excess_bytes = np.maximum(8 - np.diff(offsets), 0)
    prefix, suffix = (
        windows[pos] << 8 * excess_bytes
        for pos in (starts, offsets[1:] - 8 + excess_bytes)
    )
    return splitmix64(splitmix64(prefix) + suffix.view(np.uint64))


def _ids(tokenizer: Tokenizer, text: str | list[str]) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast(
        [text], isinstance(text, list), add_special_tokens=False
    )
    return np.array(encoding.ids, np.int32)


def _is_plain_byte_bpe(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not model.get("ignore_merges")
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(re.search(_SPANNING_TOKEN, token) for token in model["vocab"])
        and all(_is_plain_token(token) for token in definition.get("added_tokens", []))
    )


def _is_plain_token(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not (
        is_context_sensitive
        or token["content"].isalpha()
        or set(token["content"]) & set(" \n,.")
    )
