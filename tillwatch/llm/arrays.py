"""Vectorized NumPy operations on Arrow text columns, so that a task processes thousands of texts per call."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limit the chunk size to bound memory use: intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 1 << 18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.arange(256)
_LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)

# Lookup tables of word bytes: any non-whitespace byte, or the letters and digits of text normalized by ``fold``.
NOT_SPACE = ~np.isin(_BYTES, list(b" \t\n\x0b\x0c\r"))
ALPHANUMERIC = (_BYTES >= 128) | np.isin(
    _BYTES, list(b"abcdefghijklmnopqrstuvwxyz0123456789")
)


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return one or more slices of about ``max_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // max_bytes)) + 1),
        len(texts),
    ]
    return [
        slice(int(start), int(stop)) for start, stop in zip(boundaries, boundaries[1:])
    ]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks whose ``text`` column holds about ``max_bytes``."""
    for batch in batches:
        yield from (batch[bounds] for bounds in chunk_slices(batch["text"], max_bytes))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment, or zero if it is empty. Unsigned sums wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])[
            : len(sorted_values)
        ]
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    if len(values) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def list_values(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array. The inverse of ``list_array``."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def fold(texts: pa.Array) -> pa.Array:
    """Lowercase and replace non-ASCII symbols and punctuation with spaces, preserving character positions."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each variable-length span ``data[start:stop]``."""
    blocks = sliding_uint64(data)
    sizes = stops - starts
    hashes = splitmix64(
        blocks[starts] & _LEADING_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    byte_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_blocks = (
        blocks[starts[span_ids] + byte_offsets]
        & _LEADING_BYTE_MASKS[np.minimum(sizes[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        splitmix64(tail_blocks + byte_offsets.astype(np.uint64) * _HASH_MULTIPLIER),
        sizes_to_offsets(tail_counts),
    )
    return splitmix64(hashes)


def word_hashes(
    texts: pa.Array, word_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each word, in order. A word is a run of ``word_bytes``."""
    data, offsets = flatten_bytes(texts)
    data = np.insert(data, offsets, ord(" "))
    in_word = word_bytes.take(data)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, stops = boundaries[::2], boundaries[1::2]
    return span_hashes(data, starts, stops), offsets_to_segment_ids(
        np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def window_hashes(tokens: np.ndarray, *sizes: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all full sliding windows over ``tokens`` for each size. ``sizes`` must be ascending."""
    hashes = np.ones(len(tokens), np.uint64)
    for size in range(1, sizes[-1] + 1):
        prefix_hashes = hashes[: max(len(tokens) - size + 1, 0)]
        hashes = prefix_hashes >> np.uint64(29)
        hashes ^= prefix_hashes
        hashes += tokens[size - 1 :]
        hashes *= _HASH_MULTIPLIER
        if size in sizes:
            yield hashes


def ngrams(
    tokens: np.ndarray, text_indices: np.ndarray, *sizes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and their text indices for each size, excluding windows that cross a text boundary."""
    for size, hashes in zip(sizes, window_hashes(tokens, *sizes)):
        start_text_indices = text_indices[: len(hashes)]
        in_same_text = start_text_indices == text_indices[size - 1 :]
        yield hashes[in_same_text], start_text_indices[in_same_text]


class HashLookup:
    """Membership lookup for a fixed set of 64-bit hashes. A prefilter on the high bits rejects most non-members."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        prefix_bits = min(max(len(sorted_hashes).bit_length() + 6, 12), 26)
        self._shift = np.uint64(64 - prefix_bits)
        self._seen = np.zeros(1 << prefix_bits, bool)
        self._seen[sorted_hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matches in ``hashes`` and their corresponding indices in ``self.hashes``."""
        candidate_indices = np.flatnonzero(
            self._seen.take((hashes >> self._shift).view(np.int64))
        )
        lookup_indices = np.minimum(
            np.searchsorted(self.hashes, hashes[candidate_indices]),
            len(self.hashes) - 1,
        )
        is_match = self.hashes[lookup_indices] == hashes[candidate_indices]
        return candidate_indices[is_match], lookup_indices[is_match]
