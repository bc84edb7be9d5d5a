"""Quality classifier: a linear SVM on binary n-gram features scaled by naive Bayes log-count ratios (NBSVM)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm.arrays import (
    NOT_SPACE,
    ngrams,
    offsets_to_segment_ids,
    flatten_bytes,
    span_hashes,
)
from tillwatch.llm.naive_bayes import (
    SparseEntries,
    TrainingExamples,
    LinearModel,
    bucket_counts,
    train,
    with_scores,
)

WORD_GRAM_SIZES = (1, 2)
SHAPE_GRAM_SIZES = (1, 2, 4, 8)

# Scales the SVM output so that a text on the positive margin scores 0.95.
_LOG_ODDS_PER_MARGIN = 3.0

# Character class bit flags per byte, combined to form a word shape. Non-ASCII bytes count as lowercase letters.
_LOWER, _UPPER, _DIGIT, _SYMBOL = 1, 2, 4, 8
_BYTE_CLASSES = np.where(NOT_SPACE, _SYMBOL, 0).astype(np.uint8)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = _LOWER
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_features: int = 1024,
    cost: float = 0.1,
) -> LinearModel:
    """Train a quality classifier on the ``docs`` whose ``doc_id`` has ``label`` 1 (good) or 0 in ``labels``.

    Samples at most ``max_examples`` full documents by id hash and selects up to ``max_features``
    informative n-grams. ``cost`` is the SVM's C parameter, which trades hinge loss against regularization.
    See ``naive_bayes.train`` for how missing, duplicate and single-class labels are handled.
    """

    def fit_weights(examples: TrainingExamples) -> tuple[np.ndarray, float]:
        weights, intercept = fit_linear_svm(examples, cost)
        return _LOG_ODDS_PER_MARGIN * weights, _LOG_ODDS_PER_MARGIN * intercept

    return train(
        docs,
        labels,
        token_indicators,
        fit_weights,
        max_examples=max_examples,
        max_features=max_features,
    )


def score_quality(
    docs: DataFrame, model: LinearModel, threshold: float = 0.3
) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1, and ``predicted``, which is 1 when ``score >= threshold``.

    Rows are scored independently, without a shuffle. Null text is treated as empty and scored using
    only the intercept. Existing columns with those two names are overwritten; all others are preserved.
    """
    return with_scores(docs, model.scores, threshold)


def token_indicators(texts: pa.Array, wanted: np.ndarray) -> SparseEntries:
    """Extract binary features for each text's word unigrams and bigrams, symbol runs and word shape n-grams.

    A word shape encodes the classes of a word's first, last and other characters, and whether it repeats the
    previous word. Shapes detect all-caps text, tables and repeated words even when the words are out of vocabulary.
    """
    data, offsets = flatten_bytes(texts)
    data, offsets = np.insert(data, offsets, ord(" ")), offsets + np.arange(
        len(offsets)
    )
    classes = _BYTE_CLASSES.take(data)

    def find_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
        return (
            edges[::2],
            edges[1::2],
            offsets_to_segment_ids(np.searchsorted(edges[::2], offsets)),
        )

    starts, stops, text_ids = find_spans(classes == _SYMBOL)
    features = list(ngrams(~span_hashes(data, starts, stops), text_ids, 1))

    starts, stops, text_ids = find_spans(classes != 0)
    word_hashes = span_hashes(data, starts, stops)
    shapes = (
        np.bitwise_or.reduceat(classes, starts).astype(np.uint64) << 8
        | classes[starts] << 4
        | classes[stops - 1]
    )
    shapes[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ] |= (1 << 12)
    features += ngrams(word_hashes, text_ids, *WORD_GRAM_SIZES)
    features += ngrams(shapes, text_ids, *SHAPE_GRAM_SIZES)

    row_ids, buckets, _ = bucket_counts(features, wanted)
    return row_ids, buckets, np.ones(len(buckets))


def fit_linear_svm(
    examples: TrainingExamples,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 200,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent on the L2-regularized hinge loss (Hsieh et al., 2008).

    The intercept is the weight of a constant feature. Each epoch updates the non-optimal dual variables
    in a seeded random order. Training stops early once all projected gradients are within ``tolerance``.
    """
    signs = examples.signs
    offsets = examples.offsets
    rows = offsets_to_segment_ids(examples.offsets)
    hessian_diag = np.bincount(rows, examples.values**2, len(signs)) + 1
    weights = np.zeros(examples.width)
    intercept = 0.0
    duals = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        gradients = (
            signs
            * (
                np.bincount(
                    rows, examples.values * weights[examples.columns], len(signs)
                )
                + intercept
            )
            - 1
        )
        projected_gradients = (
            np.where(gradients > 0, duals > 0, duals < cost) * gradients
        )
        if np.abs(projected_gradients).max() < tolerance:
            break
        for row in rng.permutation(np.flatnonzero(projected_gradients)):
            row_slice = slice(offsets[row], offsets[row + 1])
            columns = examples.columns[row_slice]
            values = examples.values[row_slice]
            gradient = signs[row] * (weights[columns] @ values + intercept) - 1
            new_dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            delta = (new_dual - duals[row]) * signs[row]
            if delta:
                weights[columns] += delta * values
                intercept, duals[row] = intercept + delta, new_dual
    return weights, intercept
