"""License detection: find known license text in documents and report its location and coverage.

Documents and templates are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003). Case, whitespace
and punctuation are ignored, so comment markers and line wrapping do not affect matching. An inverted index of
template fingerprints selects candidates and their approximate positions, and banded word alignment runs only
on those regions. One inserted word can change every fingerprint of a short notice, so notice candidates are
selected by word lookup instead.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm import arrays
from tillwatch.llm.frames import select_id_and_text
from tillwatch.llm.license_templates import COMMON_TEMPLATES, QUALIFIERS, Template

# Any common substring of GRAM_BYTES + WINDOW - 1 alphanumeric bytes guarantees a shared fingerprint.
GRAM_BYTES, WINDOW = 12, 6

_MATCH, _MISMATCH, _GAP = 2, -1, -1
_FOLDED_WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")

_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "license": pa.string(),
        "coverage": pa.float64(),
        "matched_words": pa.int64(),
        "span_start": pa.int64(),
        "span_end": pa.int64(),
    }
)


class Alignment(NamedTuple):
    """A local alignment over document words ``[start, stop)``, of which ``matched`` match the template."""

    score: int
    matched: int
    start: int
    stop: int


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = COMMON_TEMPLATES, band: int = 16
) -> DataFrame:
    """Scan the full text of each document and return one row per template match, without a shuffle.

    Output columns are ``doc_id``, ``license``, ``matched_words``, ``coverage`` (the fraction of template
    words matched) and the zero-based character range ``[span_start, span_end)``. A match tolerates at
    least ``band`` inserted or deleted words, provided the score on each side of a gap exceeds the gap
    penalty: +2 per matched word, -1 per skipped word. A notice (a template that requires full coverage)
    is rejected if a qualifier such as "not" or "Lesser" is inserted. Overlapping matches are resolved by
    highest alignment score, then highest coverage, then template order.

    Documents with no match, including null and empty ones, produce no rows. Duplicate input rows are not
    deduplicated, and other columns are ignored. Raises ``ValueError`` if a template is too short to fingerprint.
    """
    return select_id_and_text(docs).mapInArrow(
        _FingerprintIndex(templates, band).matches, from_arrow_schema(_MATCH_SCHEMA)
    )


def winnow(normalized: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return fingerprints, their text indices and a text offset inside each k-gram, in alphanumeric bytes."""
    data, offsets = arrays.flatten_bytes(normalized)
    positions = np.flatnonzero(arrays.ALPHANUMERIC.take(data))
    byte_windows = arrays.sliding_uint64(data[positions])
    offsets = np.searchsorted(positions, offsets)
    n_grams = max(len(positions) - GRAM_BYTES + 1, 0)
    min_hashes = arrays.splitmix64(
        arrays.splitmix64(byte_windows[:n_grams])
        + byte_windows[GRAM_BYTES - 8 :][:n_grams]
    )
    for _ in range(WINDOW - 1):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    is_selected = np.ones(len(min_hashes), bool)
    is_selected[1:] = min_hashes[1:] != min_hashes[:-1]
    is_selected[offsets[offsets < len(min_hashes)]] = True
    starts = np.flatnonzero(is_selected)
    text_indices = arrays.offsets_to_segment_ids(np.searchsorted(starts, offsets))
    in_bounds = starts + GRAM_BYTES + WINDOW - 1 <= offsets[text_indices + 1]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]
    return (
        arrays.splitmix64(min_hashes[starts]),
        text_indices,
        starts + WINDOW - 1 - offsets[text_indices],
    )


def align(
    template: Sequence[str],
    words: Sequence[str | None],
    min_offset: int,
    max_offset: int,
) -> Alignment:
    """Return the best banded local alignment (Smith-Waterman) of ``template`` against ``words``.

    Template word ``i`` can align with positions ``i + min_offset`` through ``i + max_offset``.
    Alignments cannot cross a masked (``None``) word.
    """
    best = Alignment(0, 0, 0, 0)
    prev_row = {}
    empty_cell = (0, 0, 0)
    for i, expected in enumerate(template):
        row = {}
        for j in range(max(i + min_offset, 0), min(i + max_offset + 1, len(words))):
            if words[j] is None:
                continue
            score, matched, start = prev_row.get(j - 1) or (0, 0, j)
            diagonal = (
                (score + _MATCH, matched + 1, start)
                if words[j] == expected
                else (score + _MISMATCH, matched, start)
            )
            score, matched, start = max(
                prev_row.get(j, empty_cell), row.get(j - 1, empty_cell)
            )
            if (cell := max(diagonal, (score + _GAP, matched, start)))[0] > 0:
                row[j] = cell
                if cell[0] > best.score:
                    best = Alignment(*cell, j + 1)
        prev_row = row
    return best


class _TokenizedText:
    """The words of a normalized text and their offsets."""

    def __init__(self, normalized: str):
        self.found = list(_FOLDED_WORD.finditer(normalized))
        self.words = [match[0] for match in self.found]
        self._ends = np.cumsum([len(word.encode()) for word in self.words])

    def at(self, byte_offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._ends, byte_offsets, side="right")


class _FingerprintIndex:
    """Inverted index from each fingerprint to the templates containing it and its first word position in each."""

    def __init__(self, templates: Sequence[Template], band: int):
        self._templates = tuple(templates)
        self._band = band
        normalized = arrays.fold(
            pa.array([template.text for template in templates], pa.string())
        )
        texts = [_TokenizedText(text) for text in normalized.to_pylist()]
        self._words = [text.words for text in texts]

        postings = {}
        for fingerprint, template_id, byte_offset in zip(
            *(column.tolist() for column in winnow(normalized))
        ):
            postings.setdefault(
                (fingerprint, template_id), texts[template_id].at(byte_offset)
            )
        sorted_keys = sorted(postings)
        fingerprints = np.array(
            [fingerprint for fingerprint, _ in sorted_keys], np.uint64
        )
        self._template_of = np.array(
            [template_id for _, template_id in sorted_keys], np.int64
        )
        self._word_of = np.array([postings[key] for key in sorted_keys], np.int64)
        self._offsets = np.append(arrays.run_starts(fingerprints), len(fingerprints))
        self._lookup = arrays.HashLookup(fingerprints[self._offsets[:-1]])

        counts = np.bincount(self._template_of, minlength=len(templates))
        if not counts.all():
            raise ValueError(
                f"A template needs at least {GRAM_BYTES + WINDOW - 1} letters and digits."
            )
        # A fingerprint spans about four words and only matches if all of them do.
        self._needed = np.ceil(
            counts * np.array([template.min_coverage for template in templates]) ** 4
        )

        self._notices = np.flatnonzero(
            [template.min_coverage >= 1 for template in templates]
        )
        self._needed[self._notices] = np.inf
        hashes, notice_indices = arrays.word_hashes(
            normalized.take(self._notices), arrays.ALPHANUMERIC
        )
        vocabulary, word_ids = np.unique(hashes, return_inverse=True)
        self._notice_vocabulary = arrays.HashLookup(vocabulary)
        self._notice_words = np.zeros((len(self._notices), len(vocabulary)), bool)
        self._notice_words[notice_indices, word_ids] = True

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_batches(batches):
            normalized = arrays.fold(chunk["text"])
            hits, notices = {
                row: row_hits for row, *row_hits in self._candidates(normalized)
            }, self._notice_candidates(normalized)
            no_hits = np.zeros((2, 0), np.int64)
            records = [
                dict(zip(_MATCH_SCHEMA.names, (chunk["doc_id"][row].as_py(), *match)))
                for row in sorted({*hits, *notices})
                for match in self._best_matches(
                    _TokenizedText(normalized[row].as_py()),
                    *hits.get(row, no_hits),
                    notices[row],
                )
            ]
            yield pa.RecordBatch.from_pylist(records, _MATCH_SCHEMA)

    def _candidates(
        self, normalized: pa.Array
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the row index, postings and byte offsets for each text that meets a template's fingerprint threshold."""
        fingerprints, rows, byte_offsets = winnow(normalized)
        hits, key_indices = self._lookup.find(fingerprints)
        counts = self._offsets[key_indices + 1] - self._offsets[key_indices]
        hits = np.repeat(hits, counts)
        postings = arrays.concat_ranges(self._offsets[key_indices], counts)
        template_ids = self._template_of[postings]
        _, pair_ids = np.unique(
            rows[hits] * len(self._templates) + template_ids, return_inverse=True
        )
        _, unique_indices = np.unique(
            rows[hits] * len(self._template_of) + postings, return_index=True
        )
        meets_threshold = (
            np.bincount(pair_ids[unique_indices])[pair_ids]
            >= self._needed[template_ids]
        )
        hits = hits[meets_threshold]
        postings = postings[meets_threshold]
        bounds = np.append(arrays.run_starts(rows[hits]), len(hits))
        for start, stop in zip(bounds, bounds[1:]):
            yield int(rows[hits[start]]), postings[start:stop], byte_offsets[
                hits[start:stop]
            ]

    def _notice_candidates(self, normalized: pa.Array) -> defaultdict[int, list[int]]:
        """Map each row index to the notices whose words all appear in that row's text."""
        hashes, rows = arrays.word_hashes(normalized, arrays.ALPHANUMERIC)
        positions, word_ids = self._notice_vocabulary.find(hashes)
        is_present = np.zeros((self._notice_words.shape[1], len(normalized)), bool)
        is_present[word_ids, rows[positions]] = True
        is_candidate = ~self._notice_words[:, ~is_present.any(axis=1)].any(axis=1)
        notices = defaultdict(list)
        for template_id, word_mask in zip(
            self._notices[is_candidate].tolist(), self._notice_words[is_candidate]
        ):
            for row in np.flatnonzero(is_present[word_mask].all(axis=0)).tolist():
                notices[row].append(template_id)
        return notices

    def _best_matches(
        self,
        text: _TokenizedText,
        postings: np.ndarray,
        byte_offsets: np.ndarray,
        notices: list,
    ) -> Iterator[tuple]:
        template_ids = self._template_of[postings]
        positions = text.at(byte_offsets)
        candidates = []
        for template_id in np.unique(template_ids).tolist():
            hits = np.column_stack([postings, self._word_of[postings], positions])[
                template_ids == template_id
            ]
            candidates.append((template_id, hits.tolist(), self._needed[template_id]))
        for template_id in notices:
            notice = self._words[template_id]
            shared_words = [
                (text_pos, word)
                for text_pos, word in enumerate(text.words)
                if word in notice
            ]
            hits = [
                (i, i, text_pos)
                for text_pos, word in shared_words
                for i, expected in enumerate(notice)
                if word == expected
            ]
            candidates.append((template_id, hits, len(notice)))
        scored_matches = [
            (
                alignment.score,
                alignment.matched / len(self._words[template_id]),
                -template_id,
                alignment,
            )
            for template_id, hits, min_hits in candidates
            for alignment in self._occurrences(
                template_id, list(text.words), hits, min_hits
            )
        ]
        is_covered = np.zeros(len(text.words), bool)
        for _, coverage, negated_id, alignment in sorted(scored_matches, reverse=True):
            if not is_covered[alignment.start : alignment.stop].any():
                is_covered[alignment.start : alignment.stop] = True
                span = (
                    text.found[alignment.start].start(),
                    text.found[alignment.stop - 1].end(),
                )
                yield self._templates[
                    -negated_id
                ].license, coverage, alignment.matched, *span

    def _occurrences(
        self, template_id: int, words: list, hits: list, min_hits: float
    ) -> Iterator[Alignment]:
        """Yield a template's alignments in each diagonal band with enough hits, masking matched words in place.

        Each hit is a (posting or word id, template position, text position) triple.
        """
        template = self._words[template_id]
        band = self._band
        hits_by_band = defaultdict(list)
        min_coverage = self._templates[template_id].min_coverage
        forbidden = (
            QUALIFIERS.difference(template) if min_coverage >= 1 else frozenset()
        )
        for key, template_pos, text_pos in hits:
            hits_by_band[(text_pos - template_pos) // band].append((key, text_pos))
        for band_id in sorted(
            hits_by_band, key=lambda band_id: -len(hits_by_band[band_id])
        ):
            nearby_hits, masked_spans = [
                hit
                for step in (-1, 0, 1)
                for hit in hits_by_band.get(band_id + step, ())
            ], []
            while (
                len(
                    {
                        key
                        for key, text_pos in nearby_hits
                        if words[text_pos] is not None
                    }
                )
                >= min_hits
            ):
                alignment = align(
                    template, words, (band_id - 1) * band, (band_id + 2) * band
                )
                span = slice(alignment.start, alignment.stop)
                if alignment.matched >= max(
                    min_coverage * len(template), 1
                ) and forbidden.isdisjoint(words[span]):
                    yield alignment
                elif alignment.matched and min_coverage >= 1:
                    # A rejected match can outscore an adjacent valid notice with gaps, so mask it temporarily.
                    masked_spans.append((span, words[span]))
                else:
                    break
                words[span] = [None] * (alignment.stop - alignment.start)
            for span, original_words in masked_spans:
                words[span] = original_words
