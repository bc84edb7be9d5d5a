"""Tests for the toxicity and quality classifiers. The toxic and low-quality texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.llm.naive_bayes import (
    BUCKETS,
    TrainingExamples,
    log_count_ratios,
    sigmoid,
)
from tillwatch.llm.quality_classifier import (
    fit_linear_svm,
    score_quality,
    train_quality,
)
from tillwatch.llm.toxicity import (
    NGRAM_SIZES,
    compute_char_ngram_rates,
    fit_logistic,
    score_toxicity,
    train_toxicity_model,
)
from tillwatch.session import create_literal_df

TRAIN_SIZE = 240


def generate_toxic_text(seed: int, length: int = 60) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, length).split()
    for _ in range(2 + length // 30):
        words.insert(
            rng.randrange(length),
            rng.choice(["grobnak", "Fleegwit"]) + rng.choice(["", "s", "ish!"]),
        )
    return " ".join(words)


def generate_low_quality_text(seed: int) -> str:
    words = generate_text(seed).split()
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(sorted(words[:4] * 15)),
    ]
    return variants[seed // 3 % 4]


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, label int")


@pytest.fixture(scope="module", params=["toxicity", "quality"])
def classifier(request, spark):
    """Train a model on the training split and return its scoring function, all texts and their true labels."""
    if request.param == "toxicity":
        train, score, generate_minority_text, minority_label = (
            train_toxicity_model,
            score_toxicity,
            generate_toxic_text,
            1,
        )
    else:
        train, score, generate_minority_text, minority_label = (
            train_quality,
            score_quality,
            generate_low_quality_text,
            0,
        )
    texts = [
        generate_text(seed) if seed % 3 else generate_minority_text(seed)
        for seed in range(330)
    ]
    true_labels = [
        1 - minority_label if seed % 3 else minority_label for seed in range(330)
    ]
    train_labels = list(enumerate(true_labels[:TRAIN_SIZE]))
    edge_case_labels = [
        *train_labels[:9],
        (None, 1),
        (250, None),
        (251, 7),
        (9999, 1),
        (330, 1 - minority_label),
    ]
    docs = with_conflicting_columns(documents(spark, texts + EDGE_CASE_TEXTS), "label")
    model = train(
        docs.union(docs.limit(5)),
        labels(spark, train_labels + edge_case_labels),
        max_examples=200,
    )
    return lambda df: score(df, model), texts, true_labels


def test_classifies_held_out_texts(spark, classifier):
    score, texts, true_labels = classifier
    assert [
        row.predicted for row in score(documents(spark, texts[TRAIN_SIZE:])).collect()
    ] == true_labels[TRAIN_SIZE:]


def test_edge_case_scores_depend_only_on_text(spark, classifier):
    score, *_ = classifier
    rows = [(1, text, "aa", "web") for text in EDGE_CASE_TEXTS] + [
        (None, text, None, None) for text in EDGE_CASE_TEXTS
    ]
    predictions = score(
        with_conflicting_columns(
            create_documents_df(spark, rows), "score", "predicted", "label"
        )
    ).collect()
    scores = [row.score for row in predictions]
    assert (
        scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
        and scores[0] == scores[1]
    )
    assert all(0 <= row.score <= 1 and row.label == "clutter" for row in predictions)
    assert score(documents(spark, [])).collect() == []


def test_long_text_is_not_truncated(spark, classifier):
    score, texts, true_labels = classifier
    clean_text = generate_text(1, 30_000)
    clean_row, extended_row = score(
        documents(spark, [clean_text, "\n".join([clean_text, *texts[:36:3]])])
    ).collect()
    assert (clean_row.predicted, extended_row.predicted) == (
        true_labels[1],
        true_labels[0],
    )


@pytest.mark.parametrize(
    ("texts", "known", "expected"),
    [([], [], 0.5), (["a", "b"], [(0, 1), (1, 1)], 0.75)],
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, texts, known, expected):
    model = train_quality(documents(spark, texts), labels(spark, known))
    assert score_quality(
        documents(spark, ["any text"]), model
    ).first().score == pytest.approx(expected)


def test_char_ngram_rates_match_reference_counts():
    texts = ["Ää, ää! ää ää", "", "ab", "𝐀bc bc bc"]
    text_indices, _, values = compute_char_ngram_rates(
        pa.array(texts), np.ones(BUCKETS, bool)
    )
    for i, text in enumerate(texts):
        padded = (
            f" {''.join(char if char.isalnum() else ' ' for char in text.lower())} "
        )
        ngram_counts = Counter(
            padded[start : start + size]
            for size in NGRAM_SIZES
            for start in range(len(padded) - size + 1)
        )
        actual_counts = values[text_indices == i] ** 2 * (len(text) + 500) / 1000
        assert sorted(actual_counts) == pytest.approx(sorted(ngram_counts.values()))


def test_log_count_ratios_compare_rates_not_counts():
    ratios = log_count_ratios(
        np.array([[0, 30, 0], [0, 10, 10]]), negatives=30, positives=10
    )
    assert ratios == pytest.approx([0, 0, np.log(41)])


@pytest.mark.parametrize("loss", ["hinge", "logistic"])
def test_solver_converges_to_minimum(loss):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(80, 3))
    signs = np.sign(features @ [1, -2, 0] + 0.5 + rng.normal(size=80))
    examples = TrainingExamples(
        np.arange(0, 241, 3), np.tile(np.arange(3), 80), features.ravel(), signs, 3
    )

    def objective(weights: np.ndarray) -> float:
        margins = signs * (features @ weights[:3] + weights[3])
        if loss == "hinge":
            return np.maximum(1 - margins, 0).sum() + weights @ weights / 2
        return np.logaddexp(0, -margins).sum() + weights[:3] @ weights[:3] / 2

    solution = np.append(
        *(
            fit_linear_svm(examples, 1, 1e-5, 5000)
            if loss == "hinge"
            else fit_logistic(examples, 1)
        )
    )
    assert all(
        objective(solution) < objective(solution + step) + 1e-4
        for step in rng.normal(size=(200, 4)) / 50
    )
    assert (
        np.mean((sigmoid(features @ solution[:3] + solution[3]) > 0.5) == (signs > 0))
        > 0.8
    )
