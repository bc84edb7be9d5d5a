"""Executor-side b-bit MinHash (Li and König, 2010): sketch texts and compare blocks of candidates."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm import arrays

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest array<long>, signature array<long>, bands array<long>"


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Each text is represented by its set of ``shingle_words``-word shingles, after ASCII lowercasing. A
    shorter text has one shingle, and a text with no words has none. Two texts are near duplicates if their
    Jaccard similarity is at least ``min_similarity_pct`` percent. Shingles are compared by 64-bit hashes.

    The signature stores the lowest ``bits`` bits of ``permutations`` min-hashes. For a pair exactly at the
    threshold, LSH banding and the estimate filter each have a false negative rate of at most ``max_miss``.
    """

    shingle_words: int = 5
    min_similarity_pct: int = 80
    permutations: int = 192
    bits: int = 2
    max_miss: float = 1e-6

    def __post_init__(self):
        if self.permutations % 64:
            raise ValueError("permutations must be a multiple of 64")

    @cached_property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that satisfies ``max_miss``, to minimize false positives."""
        similarity = self.min_similarity_pct / 100
        n_perm = self.permutations
        valid_sizes = (
            rows
            for rows in range(1, n_perm + 1)
            if (1 - similarity**rows) ** (n_perm // rows) <= self.max_miss
        )
        return max(valid_sizes, default=1)

    @cached_property
    def min_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for exact verification."""
        p_collision = 0.5**self.bits
        n_perm = self.permutations
        p_match = p_collision + (1 - p_collision) * self.min_similarity_pct / 100
        cdf = np.cumsum(
            [
                math.comb(n_perm, n) * p_match**n * (1 - p_match) ** (n_perm - n)
                for n in range(n_perm + 1)
            ]
        )
        return (np.searchsorted(cdf, self.max_miss) / n_perm - p_collision) / (
            1 - p_collision
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
        word_hashes, text_indices = arrays.word_hashes(
            pc.ascii_lower(texts), arrays.NOT_SPACE
        )
        counts = np.bincount(text_indices, minlength=len(texts))
        pad_sizes = np.where(counts > 0, np.maximum(self.shingle_words - counts, 0), 0)
        padded = np.insert(word_hashes, np.repeat(np.cumsum(counts), pad_sizes), 0)
        text_indices = arrays.offsets_to_segment_ids(
            arrays.sizes_to_offsets(counts + pad_sizes)
        )
        shingles, text_indices = next(
            arrays.ngrams(padded, text_indices, self.shingle_words)
        )
        for text_shingles in np.split(shingles, arrays.run_starts(text_indices)[1:]):
            text_shingles.sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return shingles[is_first], np.searchsorted(
            text_indices[is_first], np.arange(len(texts) + 1)
        )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map ``doc_id`` and ``text`` to ``SKETCH_SCHEMA`` rows. Identical shingle sets share a 128-bit ``digest``."""
        for chunk in arrays.chunk_batches(batches):
            shingles, offsets = self.shingle_sets(chunk["text"])
            hashes = arrays.splitmix64(shingles)
            digest = [
                arrays.segment_sums(half, offsets)
                for half in (hashes, arrays.splitmix64(~shingles))
            ]
            min_hashes = self._minima(hashes.astype(np.uint32), offsets)
            matrices = {
                "digest": np.stack(digest, 1),
                "signature": self._pack(min_hashes),
                "bands": self._bands(min_hashes),
            }
            list_columns = {
                name: _matrix_to_list_array(matrix) for name, matrix in matrices.items()
            }
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": np.diff(offsets),
                    **list_columns,
                }
            )

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of min-hashes per shingle set. Multiplying by an odd number permutes the 32-bit values."""
        factors = arrays.splitmix64(
            np.arange(1, self.permutations + 1, dtype=np.uint64)
        ).astype(np.uint32) | np.uint32(1)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        permuted = np.empty_like(shingles)
        min_hashes = np.zeros((len(offsets) - 1, self.permutations), np.uint32)
        min_hashes[non_empty] = np.stack(
            [
                np.minimum.reduceat(np.multiply(shingles, f, permuted), starts)
                for f in factors
            ],
            1,
        )
        return min_hashes

    def _pack(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the min-hashes into 64-bit words by bit plane, least significant plane first."""
        planes = [
            np.packbits((min_hashes >> bit & 1).astype(np.uint8), axis=1)
            for bit in range(self.bits)
        ]
        return np.concatenate(planes, axis=1).view(np.uint64)

    def _bands(self, min_hashes: np.ndarray) -> np.ndarray:
        n_bands = self.permutations // self.band_rows
        indexed_hashes = min_hashes | np.arange(
            self.permutations, dtype=np.uint64
        ) << np.uint64(32)
        return (
            arrays.splitmix64(indexed_hashes[:, : n_bands * self.band_rows])
            .reshape(-1, n_bands, self.band_rows)
            .sum(axis=2)
        )

    def signatures(self, block: pa.Table) -> np.ndarray:
        return (
            arrays.list_values(block["signature"])[0]
            .view(np.uint64)
            .reshape(-1, self.bits, self.permutations // 64)
        )

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the fraction of matching b-bit hashes, corrected for random collisions."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(signature ^ others, axis=-2)
        ).sum(axis=-1)
        p_collision = 0.5**self.bits
        return ((self.permutations - mismatches) / self.permutations - p_collision) / (
            1 - p_collision
        )

    def with_likely_partner(self, block: pa.Table) -> pa.Table:
        """Return rows whose signature is similar enough to another row's to justify fetching their text."""
        signatures = self.signatures(block)
        is_candidate = np.zeros(len(block), bool)
        for row in range(len(block)):
            if not is_candidate[row]:
                is_similar = (
                    self.estimate(signatures[row], signatures) >= self.min_estimate
                )
                is_candidate |= is_similar & (is_similar.sum() > 1)
        return block.filter(is_candidate)

    def confirm(self, block: pa.Table) -> pa.Table:
        """Compare each ``probe`` row with all rows in other components and return edges that merge components.

        Pairs that pass the estimate filter are verified by exact Jaccard similarity. Already connected
        pairs are skipped, so a cluster of mutual duplicates costs one comparison per member.
        """
        block = block.sort_by([("probe", "descending"), ("component", "ascending")])
        signatures = self.signatures(block)
        initial_components = block["component"].to_numpy()
        shingles, offsets = self.shingle_sets(block["text"].combine_chunks())
        vocabulary, shingles = np.unique(shingles, return_inverse=True)
        sizes = np.diff(offsets)
        components = initial_components.copy()
        last_probe_row = np.full(len(vocabulary), -1)
        for row in range(pc.sum(block["probe"], min_count=0).as_py()):
            candidates = (
                row + 1 + np.flatnonzero(components[row + 1 :] != components[row])
            )
            candidates = candidates[
                self.estimate(signatures[row], signatures[candidates])
                >= self.min_estimate
            ]
            if len(candidates):
                last_probe_row[shingles[offsets[row] : offsets[row + 1]]] = row
                is_shared = (
                    last_probe_row[
                        shingles[
                            arrays.concat_ranges(offsets[candidates], sizes[candidates])
                        ]
                    ]
                    == row
                )
                n_shared = arrays.segment_sums(
                    is_shared, arrays.sizes_to_offsets(sizes[candidates])
                )
                matches = candidates[
                    100 * n_shared
                    >= self.min_similarity_pct
                    * (sizes[row] + sizes[candidates] - n_shared)
                ]
                components_to_merge = components[np.append(matches, row)]
                components[np.isin(components, components_to_merge)] = (
                    components_to_merge.min()
                )
        return pa.table({"child": initial_components, "parent": components}).filter(
            initial_components != components
        )

    def shingle_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Explode each document into one row per distinct ``shingle``, dropping ``text``."""
        for chunk in arrays.chunk_batches(batches):
            shingles, offsets = self.shingle_sets(chunk["text"])
            rows = chunk.drop_columns("text").take(
                arrays.offsets_to_segment_ids(offsets)
            )
            yield rows.append_column("shingle", pa.array(shingles.view(np.int64)))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return arrays.list_array(
        matrix.ravel().view(np.int64), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
