"""Encode a Spark task's texts as token ids using the ``tokenizers`` library."""

import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tillwatch.llm.arrays import (
    NOT_SPACE,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    flatten_bytes,
    span_hashes,
)

# The word cache is cleared once it exceeds this size.
_MAX_MEMORY_BYTES = 80 << 20

_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))
_PROBE = " It's 10 o'clock,\tcafé\n\nAND  so on... e.g. 1,5 "

# Cased Latin, Greek and Cyrillic letters. Unicode normalization never composes these with each other.
_ALPHABETS = [
    letter
    for letter in map(chr, range(0x530))
    if unicodedata.category(letter) in ("Lu", "Ll")
]

# Number of words batched into one text, since the library's per-text overhead exceeds the cost of encoding a word.
_WORDS_PER_TEXT = 256


class TokenEncoder:
    """Encodes texts whole or word by word. Both methods return the concatenated token ids and each text's offset."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._plain = _PlainWordEncoder(self._tokenizer)
        self._forget()

    def can_work_by_word(self) -> bool:
        """Check whether the tokenizer drops whitespace and splits before a comma or period that follows a letter."""
        probe = pa.array([_PROBE])
        return np.array_equal(self.whole(probe)[0], self.by_word(probe)[0])

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _encode(self._tokenizer, texts)

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts word by word, tokenizing only cache misses. The cache is keyed by a 64-bit word hash."""
        data, offsets = flatten_bytes(texts)
        data = np.insert(data, offsets, ord(" "))
        offsets = offsets + np.arange(len(offsets))
        in_word = NOT_SPACE.take(data)
        at_punctuation = _LETTER.take(data[:-1]) & (
            (data[1:] == ord(",")) | (data[1:] == ord("."))
        )
        starts = np.flatnonzero(at_punctuation | (in_word[1:] & ~in_word[:-1])) + 1
        stops = np.flatnonzero(at_punctuation | (in_word[:-1] & ~in_word[1:])) + 1

        hashes, word_indices = np.unique(
            span_hashes(data, starts, stops), return_inverse=True
        )
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[word_indices] = np.arange(len(starts))
        self._learn(hashes, data, starts[unique_indices], stops[unique_indices])

        cache_indices = np.searchsorted(self._hashes, hashes)
        id_starts = self._firsts[cache_indices][word_indices]
        counts = self._counts[cache_indices][word_indices]
        ids = np.frombuffer(self._ids, np.int32).take(concat_ranges(id_starts, counts))
        return ids, sizes_to_offsets(counts)[np.searchsorted(starts, offsets)]

    def _forget(self) -> None:
        # Reset the cache: sorted word hashes, plus each word's start offset and token count in a shared id buffer.
        self._hashes, self._firsts, self._counts = (
            np.zeros(0, np.uint64),
            np.zeros(0, np.int32),
            np.zeros(0, np.int32),
        )
        self._ids = bytearray()

    def _learn(
        self,
        hashes: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> None:
        if len(self._ids) + 2 * self._hashes.nbytes > _MAX_MEMORY_BYTES:
            self._forget()
        cache_indices = np.searchsorted(self._hashes, hashes)
        misses = np.flatnonzero(
            np.searchsorted(self._hashes, hashes, side="right") == cache_indices
        )
        words = _extract_substrings(data, starts[misses], stops[misses])
        is_plain = self._plain.are_plain(words)
        id_starts, counts = np.empty((2, len(misses)), np.int32)
        for mask, encode in ((is_plain, self._plain.encode), (~is_plain, self.whole)):
            ids, offsets = encode(words.filter(mask))
            id_starts[mask], counts[mask] = len(self._ids) // 4 + offsets[:-1], np.diff(
                offsets
            )
            self._ids += ids.tobytes()
        self._hashes = np.insert(self._hashes, cache_indices[misses], hashes[misses])
        self._firsts = np.insert(self._firsts, cache_indices[misses], id_starts)
        self._counts = np.insert(self._counts, cache_indices[misses], counts)


class _PlainWordEncoder:
    """Fast path for plain (letters-only) words that bypasses the tokenizer's normalizer and pre-tokenizer.

    Each letter's normalized form is precomputed. The ids match the full tokenizer's as long as it does not pre-split
    runs of letters and marks the last token of each word. For any other tokenizer, the fast path is disabled.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

        letter_pieces = {
            letter: _pre_tokenize(tokenizer, letter) for letter in _ALPHABETS
        }
        self._spellings = {
            ord(letter): pieces[0]
            for letter, pieces in letter_pieces.items()
            if len(pieces) == 1
        }
        self._letters = "".join(map(chr, self._spellings))
        probe = pa.array([*self._letters, self._letters, self._letters[::-1], "The"])
        # An alphabetic added token would be split out of a word before it reached the model.
        splits_words = any(
            token.content.isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._usable = not splits_words and all(
            map(np.array_equal, self.encode(probe), _encode(tokenizer, probe))
        )

    def are_plain(self, words: pa.Array) -> np.ndarray:
        if not self._usable:
            return np.zeros(len(words), bool)
        return pc.match_substring_regex(words, f"^[{self._letters}]+$").to_numpy(
            zero_copy_only=False
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batch_offsets = np.append(np.arange(0, len(words), _WORDS_PER_TEXT), len(words))
        texts = pc.binary_join(list_array(words, batch_offsets), " ").to_pylist()
        ids, _ = _encode(
            self._bare, pa.array([text.translate(self._spellings) for text in texts])
        )
        return ids, np.append(0, np.flatnonzero(self._ends_word.take(ids)) + 1)


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize ``text`` into the pieces passed to the tokenizer's model."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    text = text if normalizer is None else normalizer.normalize_str(text)
    return (
        [text]
        if pre_tokenizer is None
        else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    id_lists = pa.array(
        [encoding.ids for encoding in encodings], pa.large_list(pa.int32())
    )
    return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    offsets = sizes_to_offsets(stops - starts).astype(np.int32)
    values = data.take(concat_ranges(starts, stops - starts))
    return pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(values)
    )
