"""Linear text classifiers on hashed n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Spark draws a bounded sample of labelled documents, counts their n-grams by class and converts them
to sparse vectors over the most discriminative n-grams. A solver then fits the weights on at most
``max_examples`` vectors, each with at most ``max_features`` entries.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import list_array, list_values, chunk_batches, run_starts
from tillwatch.llm.frames import select_id_and_text, apply_text_udf, materialize

BUCKET_BITS = 21
BUCKETS = 1 << BUCKET_BITS

# Added to each n-gram's count during feature selection to downweight n-grams seen only once or twice.
_SMOOTHING_STRENGTH = 3

_EXAMPLES_PER_TASK = 2500

# Sparse matrix in COO format: (text indices, n-gram buckets, values), sorted by text index.
SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]

# Maps texts and a boolean mask of buckets to include to sparse entries.
Featurizer = Callable[[pa.Array, np.ndarray], SparseEntries]


@dataclass(frozen=True)
class TrainingExamples:
    """Training vectors in CSR format, each labelled +1 or -1."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    signs: np.ndarray
    width: int


# Fits the training examples and returns weights and an intercept on the log-odds scale.
Solver = Callable[[TrainingExamples], tuple[np.ndarray, float]]


@dataclass(frozen=True)
class ScaledFeatures:
    """The selected n-gram buckets, in ascending order, and their log-count ratios."""

    featurize: Featurizer
    buckets: np.ndarray
    ratios: np.ndarray

    @cached_property
    def _wanted(self) -> np.ndarray:
        bucket_mask = np.zeros(BUCKETS, bool)
        bucket_mask[self.buckets] = True
        return bucket_mask

    def of(self, texts: pa.Array) -> SparseEntries:
        """Return scaled sparse entries, with each bucket mapped to its index among the selected features."""
        text_indices, buckets, values = self.featurize(texts, self._wanted)
        columns = np.searchsorted(self.buckets, buckets)
        return text_indices, columns, values * self.ratios[columns]


@dataclass(frozen=True)
class LinearModel:
    features: ScaledFeatures
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> pa.Array:
        text_indices, columns, values = self.features.of(texts)
        return pa.array(
            sigmoid(
                np.bincount(text_indices, values * self.weights[columns], len(texts))
                + self.intercept
            )
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def bucket_counts(
    ngrams: Iterable[tuple[np.ndarray, np.ndarray]], bucket_mask: np.ndarray
) -> SparseEntries:
    """Count occurrences of each selected bucket per text, given n-gram hashes and their text indices."""
    key_arrays = []
    for hashes, text_indices in ngrams:
        buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
        is_selected = bucket_mask.take(buckets)
        key_arrays.append(
            text_indices[is_selected] << BUCKET_BITS | buckets[is_selected]
        )
    keys = np.concatenate(key_arrays)
    keys.sort()
    starts = run_starts(keys)
    return (
        keys[starts] >> BUCKET_BITS,
        keys[starts] & (BUCKETS - 1),
        np.diff(starts, append=len(keys)),
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Featurizer,
    solve: Solver,
    *,
    max_examples: int,
    max_features: int
) -> LinearModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Other labels and null ids are ignored, rows are deduplicated, and conflicting labels resolve to 1.
    If either class has no examples, the model predicts the smoothed prior of label 1 for every text,
    which is 0.5 for an empty sample. The number of features is capped at the number of examples.
    """
    sample = materialize(_sample_labelled_docs(docs, labels, max_examples))
    class_sizes = dict(sample.groupBy("label").count().collect())
    negatives = class_sizes.get(0, 0)
    positives = class_sizes.get(1, 0)
    if not (negatives and positives):
        empty_features = ScaledFeatures(featurize, np.zeros(0, np.int64), np.zeros(0))
        return LinearModel(
            empty_features, np.zeros(0), np.log((positives + 1) / (negatives + 1))
        )
    counts = _counts_by_class(sample, featurize)
    buckets = select_top_features(
        counts, negatives, positives, min(max_features, negatives + positives)
    )
    features = ScaledFeatures(
        featurize, buckets, log_count_ratios(counts[:, buckets], negatives, positives)
    )
    return LinearModel(features, *solve(_collect_examples(sample, features)))


def with_scores(
    docs: DataFrame, score_fn: Callable[[pa.Array], pa.Array], threshold: float
) -> DataFrame:
    scored = docs.withColumn("score", apply_text_udf(score_fn, "double"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def log_count_ratios(counts: np.ndarray, negatives: int, positives: int) -> np.ndarray:
    """Return the log ratio of each n-gram's mean count per document in class 1 versus class 0.

    One pseudo-count is split in proportion to class size, so an unseen n-gram has a log ratio of zero.
    """
    smoothing = 1 / (negatives + positives)
    return np.log(
        (counts[1] / positives + smoothing) / (counts[0] / negatives + smoothing)
    )


def select_top_features(
    counts: np.ndarray, negatives: int, positives: int, limit: int
) -> np.ndarray:
    """Select the buckets whose mean count differs most between classes, using a chi-squared statistic."""
    observed = np.flatnonzero(counts.sum(axis=0))
    mean_diff = counts[1, observed] / positives - counts[0, observed] / negatives
    chi2_scores = mean_diff**2 / (counts[:, observed].sum(axis=0) + _SMOOTHING_STRENGTH)
    return np.sort(observed[np.argsort(-chi2_scores, kind="stable")[:limit]])


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` labelled texts. Sampling uses only ids to avoid shuffling unsampled texts."""
    texts = select_id_and_text(docs)
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    ).filter(F.col("label").isin(0, 1))
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(sample_size)
    sample = texts.join(F.broadcast(sampled_labels), "doc_id").repartition(
        math.ceil(sample_size / _EXAMPLES_PER_TASK), "doc_id"
    )
    return sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def _counts_by_class(sample: DataFrame, featurize: Featurizer) -> np.ndarray:
    """Sum feature values by class and bucket."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * BUCKETS)
        all_buckets = np.ones(BUCKETS, bool)
        for chunk in chunk_batches(batches):
            text_indices, buckets, values = featurize(chunk["text"], all_buckets)
            np.add.at(
                totals,
                chunk["label"].to_numpy()[text_indices] * BUCKETS + buckets,
                values,
            )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices.astype(np.int32), "total": totals[nonzero_indices]}
        )

    sums = (
        sample.mapInArrow(sum_partition, "cell int, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    counts = np.zeros(2 * BUCKETS, np.float32)
    counts[sums[0].to_numpy()] = sums[1].to_numpy()
    return counts.reshape(2, BUCKETS)


def _collect_examples(sample: DataFrame, features: ScaledFeatures) -> TrainingExamples:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            text_indices, columns, values = features.of(chunk["text"])
            offsets = np.searchsorted(text_indices, np.arange(len(chunk) + 1))
            vectors = chunk.drop_columns("text").append_column(
                "columns", list_array(columns.astype(np.int32), offsets)
            )
            yield vectors.append_column(
                "values", list_array(values.astype(np.float32), offsets)
            )

    schema = "doc_id long, label int, columns array<int>, values array<float>"
    table = sample.mapInArrow(vectorize, schema).toArrow().sort_by("doc_id")
    (columns, offsets), (values, _) = list_values(table["columns"]), list_values(
        table["values"]
    )
    return TrainingExamples(
        offsets,
        columns,
        values,
        2.0 * table["label"].to_numpy() - 1,
        len(features.buckets),
    )
