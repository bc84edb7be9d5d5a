"""Benchmark decontamination: find the training documents that contain test items.

Questions and answers are indexed separately for BM25, using word trigrams as terms to keep posting lists short
in a large benchmark. Every passage of every document is a query. Each retrieved item is verified by measuring
the passage's overlap with its question and its answer. Case, punctuation and whitespace are ignored.
"""

import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.arrays import (
    ALPHANUMERIC,
    fold,
    list_array,
    ngrams,
    chunk_slices,
    chunk_batches,
    window_hashes,
    word_hashes,
)
from tillwatch.llm.bm25 import Bm25Index, CollectionStats
from tillwatch.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    materialize,
    text_or_empty,
)
from tillwatch.session import new_scratch_path

_TERM_WORDS = 3
_MIN_STRIDE = 64

# Bytes of word hashes that a task buffers before iterating over the indexes, to amortize the cost of loading them.
_MAX_BUFFER_BYTES = 64 << 20

# A serialized index is split into rows of this many bytes.
_CHUNK_BYTES = 1 << 20

_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "contaminated": pa.bool_(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds that determine whether a passage is contaminated by a benchmark item.

    The overlap of a question or answer is the fraction of its words covered by n-grams of ``run_words`` words
    (or the whole part, if shorter) that also occur in the passage. The passage is contaminated if either overlap
    reaches ``min_overlap`` and the two parts total ``min_words`` overlapping words, or all words of a shorter item.

    An item is retrieved if the passage scores at least ``min_score`` relative to either part's BM25 self-score.
    If a contaminated passage could score less, that part's threshold is lowered to match, so ``min_score`` never
    causes false negatives.
    """

    min_score: float = 0.25
    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 10


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    max_index_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per document and retrieved item, with the result for the best-matching passage.

    ``items`` has ``item_id``, ``question`` and ``answer``. The result has ``doc_id``, ``item_id``,
    ``contaminated``, the normalized BM25 ``score`` of the best retrieved part, ``question_overlap`` and
    ``answer_overlap``.

    Passages overlap so that any item fits inside one. Documents are never shuffled: the items are sharded
    into indexes of about ``max_index_bytes`` of text, which tasks build and write to the shared scratch directory.
    The documents are scanned once, by tasks that load one index at a time. All indexes use statistics from
    the whole benchmark, so the number of shards does not affect scores.

    Null texts and parts are treated as empty, and an empty part has zero overlap. Items shorter than three words
    never match. Items are deduplicated, but documents are not. Other columns are ignored.
    """
    parts = [text_or_empty(name).alias(name) for name in ("question", "answer")]
    items = items.select(F.col("item_id").cast("long"), *parts).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length("question") + F.octet_length("answer") + 64)
    ).first()[0]
    n_indexes = math.ceil((total_bytes or 1) / max_index_bytes)
    search = partial(
        _search, _write_index_files(_build_indexes(items, n_indexes, rule))
    )
    return materialize(
        select_id_and_text(docs).mapInArrow(search, from_arrow_schema(_MATCH_SCHEMA))
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop rows whose ``doc_id`` is contaminated, preserving all columns. Rows with a null ID are kept."""
    contaminated_ids = (
        find_contamination(docs, items, rule).where("contaminated").select("doc_id")
    )
    return docs.join(
        broadcast_if_small(contaminated_ids),
        docs["doc_id"] == contaminated_ids["doc_id"],
        "left_anti",
    )


class _TokenizedDocs(NamedTuple):
    """A batch of tokenized documents, with each word's hash and the row index of its document."""

    doc_ids: list[int | None]
    words: np.ndarray
    text_numbers: np.ndarray


class _ItemParts:
    """Tokenized benchmark items and their index terms. Part 2n is item n's question and part 2n + 1 is its answer."""

    def __init__(self, items: pa.Table | pa.RecordBatch, rule: ContaminationRule):
        texts = [
            part
            for pair in zip(items["question"].to_pylist(), items["answer"].to_pylist())
            for part in pair
        ]
        self.words, part_ids = word_hashes(
            fold(pa.array(texts, pa.string())), ALPHANUMERIC
        )
        self.offsets = np.searchsorted(part_ids, np.arange(len(texts) + 1))
        lengths = np.diff(self.offsets)
        sibling = np.arange(len(texts)) ^ 1
        self.item_words = lengths + lengths[sibling]

        # A contaminated passage matches at least min_part_words words in one of the item's parts.
        min_item_words = np.minimum(rule.min_words, self.item_words)
        min_part_words = np.maximum(
            np.ceil(rule.min_overlap * lengths - 1e-9),
            min_item_words - lengths[sibling],
        )
        # Parts of one or two words match everywhere. Unless such a part is sufficient for contamination on its
        # own, search for the remaining words in the sibling part instead.
        too_short = (
            (lengths < _TERM_WORDS)
            & (lengths < lengths[sibling])
            & (lengths < min_item_words)
        )
        min_part_words = np.where(
            (too_short & (lengths > 0))[sibling],
            min_item_words - lengths[sibling],
            min_part_words,
        )

        run_lengths = np.clip(lengths, 1, rule.run_words)
        sizes = np.minimum(run_lengths, _TERM_WORDS)
        # Overlapping words produce the fewest terms when they form disjoint runs of the minimum length.
        self.enough = np.ceil(
            np.maximum(min_part_words, run_lengths)
            * (run_lengths - sizes + 1)
            / run_lengths
        )
        sizes[too_short | (lengths == 0) | (self.item_words < _TERM_WORDS)] = 0
        self.term_sizes = sorted({*sizes[sizes > 0].tolist(), _TERM_WORDS})
        by_size = zip(self.term_sizes, ngrams(self.words, part_ids, *self.term_sizes))
        selected = [
            (terms[sizes[parts] == size], parts[sizes[parts] == size])
            for size, (terms, parts) in by_size
        ]
        self.terms, self.term_parts = map(np.concatenate, zip(*selected))


class _ContaminationIndex:
    """A BM25 index over one shard of items, with their word hashes for verifying candidates."""

    def __init__(
        self,
        items: pa.Table,
        rule: ContaminationRule,
        collection: CollectionStats | None = None,
        max_item_words: int = 0,
    ):
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        parts = _ItemParts(items, rule)
        self._words = parts.words
        self._part_offsets = parts.offsets
        self._term_sizes = parts.term_sizes
        self._index = Bm25Index(
            parts.terms,
            parts.term_parts,
            2 * len(items),
            collection=collection,
            enough=parts.enough,
            threshold=rule.min_score,
        )
        self._stride = int(
            parts.item_words.max(initial=max(max_item_words, _MIN_STRIDE))
        )

    def matches(self, docs: _TokenizedDocs) -> pa.RecordBatch:
        doc_ids, words, doc_indices = docs
        offsets = np.searchsorted(doc_indices, np.arange(len(doc_ids) + 1))
        best = {}
        for (start, item), score in self._retrieve(words, doc_indices, offsets).items():
            row = int(doc_indices[start])
            passage = words[
                start : min(
                    start + 2 * self._stride + _TERM_WORDS - 1, offsets[row + 1]
                )
            ]
            contaminated, *overlaps = self._verify(item, passage)
            best[row, item] = max(
                best.get((row, item), ()),
                (contaminated, sum(overlaps), min(score, 1.0), *overlaps),
            )
        results = [
            (doc_ids[row], self._item_ids[item], contaminated, *rest)
            for (row, item), (contaminated, _, *rest) in best.items()
        ]
        return pa.RecordBatch.from_pylist(
            [dict(zip(_MATCH_SCHEMA.names, match)) for match in results], _MATCH_SCHEMA
        )

    def _retrieve(
        self, words: np.ndarray, doc_indices: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple, float]:
        """Return scores keyed by (passage, item). A passage spans two strides and is identified by its start offset."""
        passages, query_terms = [], []
        for size, hashes in zip(
            self._term_sizes, window_hashes(words, *self._term_sizes)
        ):
            positions, terms = self._index.vocabulary.find(hashes)
            within_doc = doc_indices[positions] == doc_indices[positions + size - 1]
            positions = positions[within_doc]
            terms = terms[within_doc]
            doc_starts = offsets[doc_indices[positions]]
            for shift in {0, self._stride, self._stride + _TERM_WORDS - size}:
                passages.append(
                    doc_starts
                    + np.maximum(positions - doc_starts - shift, 0)
                    // self._stride
                    * self._stride
                )
                query_terms.append(terms)
        hits = self._index.search_all(
            np.concatenate(passages), np.concatenate(query_terms), self._rule.min_score
        )
        scores = {}
        for start, part, score in hits:
            scores[start, part // 2] = max(scores.get((start, part // 2), 0), score)
        return scores

    def _verify(self, item: int, passage: np.ndarray) -> tuple[bool, float, float]:
        start, answer_start, stop = self._part_offsets[2 * item : 2 * item + 3]
        parts = self._words[start:answer_start], self._words[answer_start:stop]
        overlap_counts = [
            _count_overlapping_words(part, passage, self._rule.run_words)
            for part in parts
        ]
        question, answer = (
            count / max(len(part), 1) for count, part in zip(overlap_counts, parts)
        )
        has_min_words = sum(overlap_counts) >= min(self._rule.min_words, stop - start)
        return (
            bool(has_min_words and max(question, answer) >= self._rule.min_overlap),
            question,
            answer,
        )


def _search(
    index_files: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    load_cached = lru_cache(maxsize=1)(_load_index)
    for buffer in _buffer_batches(batches):
        for path in index_files:
            yield from map(load_cached(path).matches, buffer)


def _buffer_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[_TokenizedDocs]]:
    buffer, buffer_bytes = [], 0
    for chunk in chunk_batches(batches):
        words, doc_indices = word_hashes(fold(chunk["text"]), ALPHANUMERIC)
        buffer.append(_TokenizedDocs(chunk["doc_id"].to_pylist(), words, doc_indices))
        buffer_bytes += words.nbytes + doc_indices.nbytes + 64 * len(chunk)
        if buffer_bytes >= _MAX_BUFFER_BYTES:
            yield buffer
            buffer.clear()
            buffer_bytes = 0
    if buffer:
        yield buffer


def _load_index(path: str) -> _ContaminationIndex:
    with pq.ParquetFile(path if os.path.isabs(path) else SparkFiles.get(path)) as file:
        chunks = file.read(use_threads=False).sort_by("place")["chunk"].to_pylist()
    return cloudpickle.loads(b"".join(chunks))


def _write_index_files(chunks: DataFrame) -> list[str]:
    """Write one file per index. Return absolute paths if the scratch directory is mounted, else ``SparkFiles`` names.

    On any other file system, Spark distributes the files to the tasks, since Python may have no client for it.
    """
    spark = chunks.sparkSession
    output_dir = new_scratch_path(chunks.sparkSession)
    chunks.write.option("maxRecordsPerFile", 0).partitionBy("index").parquet(output_dir)
    files = [
        urlparse(uri)
        for uri in sorted(
            spark.read.schema(chunks.schema).parquet(output_dir).inputFiles()
        )
    ]
    if all(file.scheme == "file" for file in files):
        return [unquote(file.path) for file in files]
    spark.sparkContext.addFile(files[0].geturl().rsplit("/", 2)[0], recursive=True)
    return ["/".join(file.path.split("/")[-3:]) for file in files]


def _build_index_chunks(
    items: pa.Table,
    rule: ContaminationRule,
    collection: CollectionStats | None = None,
    max_item_words: int = 0,
) -> pa.Table:
    data = cloudpickle.dumps(
        _ContaminationIndex(items, rule, collection, max_item_words)
    )
    offsets = range(0, len(data), _CHUNK_BYTES)
    chunks = [data[offset : offset + _CHUNK_BYTES] for offset in offsets]
    return pa.table(
        {
            "index": [items["index"][0].as_py()] * len(offsets),
            "place": list(offsets),
            "chunk": chunks,
        }
    )


def _build_indexes(
    items: DataFrame, n_indexes: int, rule: ContaminationRule
) -> DataFrame:
    """Build the index shards.

    Spark aggregates term statistics over all items; each shard's task receives only its own items and the
    document frequencies of their terms.
    """
    schema = "index long, place long, chunk binary"
    if n_indexes == 1:
        single_group = items.withColumn("index", F.lit(0).cast("long")).groupBy("index")
        return single_group.applyInArrow(
            lambda shard_items: _build_index_chunks(shard_items, rule), schema
        )
    items = materialize(
        items.withColumn("index", F.pmod(F.xxhash64(*items.columns), F.lit(n_indexes)))
    )
    terms = materialize(
        items.mapInArrow(
            partial(_extract_term_lists, rule),
            "index long, item_words long, terms array<long>",
        )
    )
    n_parts, n_terms, max_item_words = terms.agg(
        F.count("*"), F.sum(F.size("terms")), F.max("item_words")
    ).first()
    by_term = terms.select(
        "index", F.explode(F.array_distinct("terms")).alias("term")
    ).groupBy("term")
    doc_freqs = by_term.agg(
        F.count("*").alias("holders"), F.collect_set("index").alias("indexes")
    )
    doc_freqs = doc_freqs.where(F.col("holders") > 1).select(
        F.explode("indexes").alias("index"), "term", "holders"
    )

    def build_shard(shard_items: pa.Table, shard_freqs: pa.Table) -> pa.Table:
        hashes, order = np.unique(
            shard_freqs["term"].to_numpy().view(np.uint64), return_index=True
        )
        collection = CollectionStats(
            n_parts, n_terms, hashes, shard_freqs["holders"].to_numpy()[order]
        )
        return _build_index_chunks(shard_items, rule, collection, max_item_words)

    return (
        items.groupBy("index")
        .cogroup(doc_freqs.groupBy("index"))
        .applyInArrow(build_shard, schema)
    )


def _extract_term_lists(
    rule: ContaminationRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per question or answer, with its terms and its item's ``index`` and word count."""
    for batch in batches:
        for bounds in chunk_slices(
            pc.binary_join_element_wise(batch["question"], batch["answer"], "")
        ):
            parts = _ItemParts(batch[bounds], rule)
            order = np.argsort(parts.term_parts)
            offsets = np.searchsorted(
                parts.term_parts[order], np.arange(len(parts.offsets))
            )
            terms = list_array(parts.terms[order].view(np.int64), offsets)
            index = np.repeat(batch["index"][bounds].to_numpy(), 2)
            yield pa.record_batch(
                {"index": index, "item_words": parts.item_words, "terms": terms}
            )


def _count_overlapping_words(
    part: np.ndarray, passage: np.ndarray, ngram_size: int
) -> int:
    """Count the words of ``part`` covered by an n-gram that also occurs in ``passage``."""
    if not (n := min(ngram_size, len(part))):
        return 0
    passage_ngrams = set(next(window_hashes(passage, n)).tolist())
    is_shared = [
        ngram in passage_ngrams for ngram in next(window_hashes(part, n)).tolist()
    ]
    return int(np.count_nonzero(np.convolve(is_shared, np.ones(n))))
