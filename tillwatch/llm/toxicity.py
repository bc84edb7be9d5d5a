"""Toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Character n-grams detect inflected, compounded and misspelt abuse in any language with training examples.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwatch.llm.arrays import (
    ALPHANUMERIC,
    fold,
    ngrams,
    sizes_to_offsets,
    offsets_to_segment_ids,
    chunk_slices,
    flatten_bytes,
)
from tillwatch.llm.naive_bayes import (
    SparseEntries,
    TrainingExamples,
    LinearModel,
    bucket_counts,
    sigmoid,
    train,
    with_scores,
)

NGRAM_SIZES = (4, 5, 6)

# Smoothing term added to each text's length, so that a single n-gram cannot dominate a short text's score.
_RATE_PRIOR_CHARS = 500


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_features: int = 1024,
    penalty: float = 1.0,
) -> LinearModel:
    """Train on the ``docs`` whose ``doc_id`` has ``label`` 1 (toxic) or 0 in ``labels``.

    Samples at most ``max_examples`` full documents by id hash, and fits weights for up to ``max_features``
    informative n-grams with L2 regularization strength ``penalty``. See ``naive_bayes.train`` for how
    missing, duplicate and single-class labels are handled.
    """
    return train(
        docs,
        labels,
        compute_char_ngram_rates,
        lambda examples: fit_logistic(examples, penalty),
        max_examples=max_examples,
        max_features=max_features,
    )


def score_toxicity(
    docs: DataFrame,
    model: LinearModel,
    threshold: float = 0.5,
    passage_chars: int = 6000,
) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``.

    Long texts are split into equal passages of up to roughly ``passage_chars`` characters and take the
    maximum passage score, so that surrounding non-toxic text cannot dilute abuse.

    Rows are scored independently, without a shuffle. Null text is treated as empty and scored by the
    intercept alone. Existing ``score`` and ``predicted`` columns are overwritten; all others are preserved.
    """

    def compute_max_passage_scores(texts: pa.Array) -> pa.Array:
        passages = pa.array(
            [_split_passages(text, passage_chars) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )
        flat_passages = passages.values
        scores = np.concatenate(
            [
                model.scores(flat_passages[chunk_slice])
                for chunk_slice in chunk_slices(flat_passages)
            ]
        )
        return pa.array(np.maximum.reduceat(scores, passages.offsets.to_numpy()[:-1]))

    return with_scores(docs, compute_max_passage_scores, threshold)


def _split_passages(text: str, max_chars: int) -> list[str]:
    """Split ``text`` into equal passages with just enough overlap to preserve n-grams at the boundaries."""
    if len(text) <= max_chars:
        return [text]
    stride = math.ceil(len(text) / math.ceil(len(text) / max_chars))
    return [
        text[start : start + stride + NGRAM_SIZES[-1] - 1]
        for start in range(0, len(text), stride)
    ]


def compute_char_ngram_rates(texts: pa.Array, wanted: np.ndarray) -> SparseEntries:
    """Return the square root of each n-gram's count per thousand characters, ignoring case and punctuation."""
    normalized_texts = fold(texts)
    text_bytes, _ = flatten_bytes(normalized_texts)
    cleaned_text = (
        np.where(ALPHANUMERIC.take(text_bytes), text_bytes, np.uint8(ord(" ")))
        .tobytes()
        .decode()
    )
    lengths = pc.utf8_length(normalized_texts).to_numpy()
    # Pad each text with a space at both ends so its first and last words get the same n-grams as any other.
    padded = np.insert(
        np.frombuffer(cleaned_text.encode("utf-32-le"), "<u4"),
        np.repeat(sizes_to_offsets(lengths), 2)[1:-1],
        32,
    )
    code_points = padded.astype(np.uint64)
    char_text_ids = offsets_to_segment_ids(sizes_to_offsets(lengths + 2))
    text_ids, buckets, counts = bucket_counts(
        ngrams(code_points, char_text_ids, *NGRAM_SIZES), wanted
    )
    return (
        text_ids,
        buckets,
        np.sqrt(counts * (1000 / (lengths + _RATE_PRIOR_CHARS))[text_ids]),
    )


def fit_logistic(
    examples: TrainingExamples, penalty: float, max_iterations: int = 50
) -> tuple[np.ndarray, float]:
    """Minimize L2-regularized logistic loss by Newton's method. The last coefficient is the unpenalized intercept."""
    row_indices = offsets_to_segment_ids(examples.offsets)
    signs = examples.signs
    penalties = np.append(np.full(examples.width, penalty), 0)

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                row_indices, examples.values * weights[examples.columns], len(signs)
            )
            + weights[-1]
        )

    def transpose_matvec(vector: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(
                examples.columns, examples.values * vector[row_indices], examples.width
            ),
            vector.sum(),
        )

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -signs * compute_logits(weights)).sum()
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(examples.width + 1)
    for _ in range(max_iterations):
        error_probs = sigmoid(-signs * compute_logits(weights))
        neg_gradient = transpose_matvec(signs * error_probs) - penalties * weights
        if np.abs(neg_gradient).max() < 1e-2:
            break
        curvature = error_probs * (1 - error_probs)
        step = _solve_conjugate_gradient(
            lambda v: transpose_matvec(curvature * compute_logits(v)) + penalties * v,
            neg_gradient,
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights += step
    return weights[:-1], float(weights[-1])


def _solve_conjugate_gradient(
    matvec: Callable, rhs: np.ndarray, max_iterations: int = 25
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` for a positive definite linear operator."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(max_iterations):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 0.01 * (rhs @ rhs):
            break
        matvec_result = matvec(direction)
        step_size = residual_norm_sq / (direction @ matvec_result)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_result
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
