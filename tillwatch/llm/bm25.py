"""A BM25 inverted index that retrieves all items above a score threshold using block-max WAND (Ding and Suel, 2011)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillwatch.llm.arrays import (
    HashLookup,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
)

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

_ROUNDING_MARGIN = 1 + 1e-9


@dataclass(frozen=True)
class CollectionStats:
    """Statistics of the full collection, of which an index may cover only one shard.

    Stores the item count, the total term count and each term's document frequency (``holders``).
    ``term_hashes`` is sorted ascending and may omit terms with a document frequency of one.
    """

    n_items: int
    n_terms: int
    term_hashes: np.ndarray
    holders: np.ndarray

    def rarity(self, term_hashes: np.ndarray) -> np.ndarray:
        positions, term_ids = HashLookup(self.term_hashes).find(term_hashes)
        doc_freqs = np.ones(len(term_hashes))
        doc_freqs[positions] = self.holders[term_ids]
        return np.log1p((self.n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        return K1 * (1 - B + B * lengths * self.n_items / max(self.n_terms, 1))


class Bm25Index:
    """Posting lists over items with zero-based IDs.

    Scores are normalized: an item's BM25 score for the query is divided by its score for its own terms, so
    one threshold works for both long and short items. Blocks are ranges of ``block_items`` item IDs,
    aligned across posting lists so that block maxima can be summed for many queries at once.
    """

    def __init__(
        self,
        term_hashes: np.ndarray,
        item_ids: np.ndarray,
        n_items: int,
        block_items: int = 16,
        collection: CollectionStats | None = None,
        enough: np.ndarray | None = None,
        threshold: float = 1.0,
    ):
        """Build the index from term occurrences, given as parallel arrays of term hashes and item IDs.

        Scoring uses the statistics in ``collection``, which default to those of the indexed items.

        A search at ``threshold`` also returns item ``n`` for any query that matches ``enough[n]`` of its term
        occurrences, however common the terms: the item's threshold is lowered to the minimum score of such a match.
        """
        vocabulary, terms = np.unique(term_hashes, return_inverse=True)
        self.vocabulary = HashLookup(vocabulary)
        self._n_items = n_items
        self._block_items = block_items
        self._n_blocks = n_items // block_items + 1

        # Store all posting lists in one sorted array so that a single binary search advances many cursors.
        self._postings, frequencies = np.unique(
            terms * n_items + item_ids, return_counts=True
        )
        terms, items = np.divmod(self._postings, n_items)
        collection = collection or CollectionStats(
            n_items, len(term_hashes), vocabulary, np.bincount(terms)
        )
        idf = collection.rarity(vocabulary)
        length_norms = collection.damping(np.bincount(item_ids))
        weights = (
            idf[terms] * frequencies * (K1 + 1) / (frequencies + length_norms[items])
        )
        impacts = weights / np.bincount(items, weights)[items]

        # Boosting an item's impacts lowers its effective threshold, so the search can use one global threshold.
        self._boosts = np.ones(n_items)
        if enough is not None:
            min_scores = _score_lower_bounds(
                np.repeat(impacts / frequencies, frequencies),
                np.repeat(items, frequencies),
                enough,
            )
            self._boosts[min_scores > 0] = np.maximum(
                threshold * _ROUNDING_MARGIN / min_scores[min_scores > 0], 1
            )
        self._impacts = impacts * self._boosts[items]

        self._list_max = np.maximum.reduceat(self._impacts, run_starts(terms))
        cells = terms * self._n_blocks + items // block_items
        self._cells, self._block_max = cells[run_starts(cells)], np.maximum.reduceat(
            self._impacts, run_starts(cells)
        )
        self._cell_offsets = np.searchsorted(
            self._cells, np.arange(len(vocabulary) + 1) * self._n_blocks
        )

    def search_all(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Given (query, term ID) pairs, yield every ``(query, item, score)`` that meets a positive ``threshold``."""
        n_terms = len(self._list_max)
        pairs = np.sort(queries * n_terms + terms)
        queries, terms = np.divmod(pairs[run_starts(pairs)], n_terms)
        offsets = np.append(run_starts(queries), len(queries))
        query_indices, blocks = self._live_blocks(
            offsets_to_segment_ids(offsets), terms, threshold
        )
        starts = run_starts(query_indices)
        for i, candidate_blocks in zip(
            query_indices[starts], np.split(blocks, starts[1:])
        ):
            for item, score in self._search(
                terms[offsets[i] : offsets[i + 1]], candidate_blocks, threshold
            ):
                yield int(queries[offsets[i]]), item, score / float(self._boosts[item])

    def _live_blocks(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, block) pairs whose summed block maxima meet the threshold, for queries with a pivot."""
        has_pivot = (np.bincount(queries, self._list_max[terms]) >= threshold)[queries]
        queries = queries[has_pivot]
        terms = terms[has_pivot]
        counts = self._cell_offsets[terms + 1] - self._cell_offsets[terms]
        cells = concat_ranges(self._cell_offsets[terms], counts)
        query_blocks = (
            np.repeat(queries, counts) * self._n_blocks
            + self._cells[cells] % self._n_blocks
        )
        candidates = np.flatnonzero(
            np.bincount(query_blocks, self._block_max[cells]) >= threshold
        )
        return np.divmod(candidates, self._n_blocks)

    def _search(
        self, terms: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Run block-max WAND for one query over its candidate ``blocks``, skipping any that cannot contain a match."""
        target = 0
        while len(
            blocks := blocks[np.searchsorted(blocks, target // self._block_items) :]
        ):
            terms, positions, items = self._cursors(
                terms, max(target, blocks[0] * self._block_items)
            )
            pivot = np.searchsorted(np.cumsum(self._list_max[terms]), threshold)
            if pivot == len(terms):
                return
            item = int(items[pivot])
            n_leading = np.searchsorted(items, item, side="right")
            block = item // self._block_items
            if self._block_bound(terms[:n_leading], block) < threshold:
                target = min(
                    [(block + 1) * self._block_items, *items[n_leading : n_leading + 1]]
                )
            elif items[0] < item:
                target = item
            else:
                if (
                    score := float(self._impacts[positions[:n_leading]].sum())
                ) >= threshold:
                    yield item, score
                target = item + 1

    def _cursors(
        self, terms: np.ndarray, target: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the term, position and item of each list's first posting at or after ``target``, sorted by item.

        Exhausted posting lists are omitted.
        """
        positions = np.searchsorted(self._postings, terms * self._n_items + target)
        items = self._postings.take(positions, mode="clip") - terms * self._n_items
        active = np.flatnonzero((items >= target) & (items < self._n_items))
        order = active[np.argsort(items[active])]
        return terms[order], positions[order], items[order]

    def _block_bound(self, terms: np.ndarray, block: int) -> float:
        cells = terms * self._n_blocks + block
        positions = np.minimum(
            np.searchsorted(self._cells, cells), len(self._cells) - 1
        )
        return self._block_max[positions[self._cells[positions] == cells]].sum()


def _score_lower_bounds(
    impacts: np.ndarray, items: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the sum of the ``counts[n]`` smallest impacts for each item ``n``."""
    order = np.lexsort((impacts, items))
    impacts, items = impacts[order], items[order]
    smallest = np.arange(len(items)) - np.searchsorted(items, items) < counts[items]
    return np.bincount(items[smallest], impacts[smallest], len(counts))
