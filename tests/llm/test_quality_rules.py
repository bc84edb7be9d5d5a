"""Tests for the text quality rules. All low-quality documents are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tillwatch.llm.quality_rules import (
    chi_squared_quantile,
    fit_robust_covariance,
    apply_quality_rules,
    compute_text_statistics,
)
from tillwatch.session import create_literal_df

BASE_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_text_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_without_udfs_or_shuffles(spark, capsys):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#é\t", "\r\n"], k=rng.randrange(60)))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "ab c d e f a bc d e f",
        generate_text(1, 20_000) * 2,
        "same " * 50_000,
    ]
    stats_df = compute_text_statistics(
        with_conflicting_columns(documents(spark, texts), "words", "n_words")
    ).select(*BASE_STAT_COLUMNS)
    assert stats_df.collect() == [reference_text_statistics(text) for text in texts]
    stats_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_robust_covariance_tolerates_25_percent_outliers(spark):
    rng = np.random.default_rng(0)
    inliers = rng.normal(size=(3000, 6)) @ (5 * np.eye(6) + rng.normal(size=(6, 6)))
    groups = {
        "clean": inliers,
        "polluted": np.vstack([inliers, rng.normal(40, 5, size=(1000, 6))]),
    }
    rows = [
        (doc_id, name, *point)
        for name, points in groups.items()
        for doc_id, point in enumerate(points.tolist())
    ]
    schema = "doc_id long, group string, " + ", ".join(
        f"x{axis} double" for axis in range(6)
    )
    models = {
        row.group: row
        for row in fit_robust_covariance(
            create_literal_df(spark, rows, schema), support=0.7
        ).collect()
    }

    assert np.abs(groups["polluted"].mean(axis=0)).min() > 9
    for model in models.values():
        assert np.abs(model.centre).max() < 1
        assert model.log_det == pytest.approx(-np.linalg.slogdet(model.precision)[1])
    assert np.array(models["clean"].precision) @ np.cov(inliers.T) == pytest.approx(
        np.eye(6), abs=0.3
    )


@pytest.mark.usefixtures("as_if_large")
def test_outliers_are_detected_per_language_and_source(spark):
    def make_table_text(seed: int) -> str:
        return " | ".join(generate_text(seed).split())

    cases = [(generate_text(seed, 30 + seed), "aa", "web", True) for seed in range(120)]
    cases += [(make_table_text(seed), "aa", "web", False) for seed in range(25)]
    cases += [(make_table_text(seed), "aa", "tables", True) for seed in range(30)]
    cases += [(generate_text(7), None, None, True)] * 30 + [
        (generate_text(7).upper(), None, None, False)
    ]
    cases += [
        (make_table_text(1), "bb", "alone", True),
        (generate_text(3, 3000), "aa", "web", True),
    ]
    failing_texts = [*EDGE_CASE_TEXTS, generate_text(2, 9), generate_text(2) * 2]
    cases += [(text, "aa", "web", False) for text in failing_texts] + [
        (None, "cc", "nothing", False)
    ]
    rows = [(doc_id or None, *case[:3]) for doc_id, case in enumerate(cases)]

    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows + rows[:2]), "kept", "group", "x0", "_salt"
    )
    actual = apply_quality_rules(docs_df).collect()
    assert len(actual) == len(rows) + 2
    assert {row.doc_id or 0: row.kept for row in actual} == dict(
        enumerate(case[3] for case in cases)
    )
    assert sum(row.base_failed for row in actual) == len(failing_texts) + 1
    assert all(row.base_failed == (row.distance is None) for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_chi_squared_quantiles_match_published_values():
    assert [chi_squared_quantile(0.975, dof) for dof in (1, 6)] == pytest.approx(
        [5.024, 14.449], abs=1e-3
    )
