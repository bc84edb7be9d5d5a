"""Language identification with a byte-level CNN that processes the full text in fixed-length windows."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import arrays
from tillwatch.llm.byte_network import PADDING, ByteNetwork
from tillwatch.llm.frames import (
    apply_text_udf,
    materialize,
    text_or_empty,
    uniform_hash,
)
from tillwatch.operators.skew import join_lookup

UNDETERMINED = "und"
WINDOW_BYTES = 128

_LETTER_BYTES = arrays.ALPHANUMERIC & ~np.isin(np.arange(256), list(b"0123456789"))


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteNetwork

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most probable language, averaging window probabilities weighted by letter count."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(_has_letter(texts).to_numpy(zero_copy_only=False))
        if self.languages and len(valid_rows):
            windows, offsets = byte_windows(texts.take(valid_rows))
            letter_counts = _LETTER_BYTES.take(windows).sum(axis=1, keepdims=True)
            votes = np.add.reduceat(
                self.network.probabilities(windows) * letter_counts, offsets[:-1]
            )
            labels[valid_rows], scores[valid_rows] = votes.argmax(axis=1), votes.max(
                axis=1
            ) / votes.sum(axis=1)
        names = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [names, pa.array(scores)], ["language", "probability"]
        )


def train_language_model(
    docs: DataFrame,
    *,
    examples_per_language: int = 1000,
    max_examples: int = 50_000,
    windows_per_example: int = 8,
    steps: int = 1500,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    The training set is bounded: about ``examples_per_language`` documents per language and at most
    ``max_examples`` in total, sampled by a hash of ``doc_id``, with up to ``windows_per_example`` evenly spaced
    windows from each. Rows with a null ID, a null language or no letters are skipped; duplicate rows count once.
    """
    labelled = docs.select("doc_id", "lang", text_or_empty().alias("text")).dropna(
        subset=["doc_id", "lang"]
    )
    # Estimate each document's rank within its language to avoid shuffling a whole language into one partition.
    lang_counts = materialize(labelled.groupBy("lang").count())
    ranked = join_lookup(
        labelled.drop("text"), lang_counts, ["lang"], spread_by=["doc_id"]
    )
    ranked = ranked.withColumn("place", uniform_hash("doc_id") * F.col("count"))
    sampled_keys = (
        ranked.filter(F.col("place") < examples_per_language)
        .orderBy("place", "lang")
        .limit(max_examples)
    )
    sample = labelled.join(F.broadcast(sampled_keys), ["doc_id", "lang"], "left_semi")
    sample = sample.groupBy("doc_id", "lang").agg(F.max("text").alias("text"))

    def sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_batches(batches):
            chunk = chunk.filter(_has_letter(chunk["text"]))
            windows, offsets = byte_windows(chunk["text"])
            n_windows = np.diff(offsets)
            n_sampled = np.minimum(n_windows, windows_per_example)
            rows = np.repeat(np.arange(len(chunk)), n_sampled)
            indices = (
                offsets[rows]
                + arrays.concat_ranges(np.zeros_like(n_sampled), n_sampled)
                * n_windows[rows]
                // n_sampled[rows]
            )
            window_array = pa.array(
                [window.tobytes() for window in windows[indices]], pa.binary()
            )
            yield pa.record_batch(
                {"lang": chunk["lang"].take(rows), "window": window_array}
            )

    examples = sample.mapInArrow(sample_windows, "lang string, window binary").toArrow()
    examples = examples.sort_by([("lang", "ascending"), ("window", "ascending")])
    labels = examples["lang"].combine_chunks().dictionary_encode()
    network = ByteNetwork(len(labels.dictionary))
    if len(examples):
        windows = arrays.flatten_bytes(examples["window"].combine_chunks())[0].reshape(
            -1, WINDOW_BYTES
        )
        network.fit(windows, labels.indices.to_numpy(), steps)
    return LanguageModel(tuple(labels.dictionary.to_pylist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` in [0, 1], predicted from the full ``text`` and no other column.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties are broken alphabetically by language. Rows are scored independently, without a
    shuffle. Existing ``lang_pred`` and ``score`` columns are overwritten; all others are preserved.
    """
    scored = docs.withColumn(
        "lang_pred",
        apply_text_udf(model.predict, "language string, probability double"),
    )
    return scored.withColumns(
        {
            "lang_pred": F.col("lang_pred.language"),
            "score": F.col("lang_pred.probability"),
        }
    )


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, prepend a space and split it into padded windows of ``WINDOW_BYTES`` bytes.

    Return the window matrix and the row offset of each text.
    """
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    data = np.insert(data, offsets[:-1], ord(" "))
    sizes = np.diff(offsets) + 1
    row_offsets = arrays.sizes_to_offsets(-(-sizes // WINDOW_BYTES))
    windows = np.full(row_offsets[-1] * WINDOW_BYTES, PADDING, np.uint8)
    windows[arrays.concat_ranges(row_offsets[:-1] * WINDOW_BYTES, sizes)] = data
    return windows.reshape(-1, WINDOW_BYTES), row_offsets


def _has_letter(texts: pa.Array) -> pa.BooleanArray:
    return pc.match_substring_regex(texts, r"\pL")
