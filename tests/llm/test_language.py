import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.llm.byte_network import ByteNetwork
from tillwatch.llm.language import identify_languages, train_language_model


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa"] * 200 + ["bb"] * 20 + ["cc"] * 20
    rows = [
        (doc_id, generate_text(doc_id, lang=lang), lang, None)
        for doc_id, lang in enumerate(languages)
    ]
    rows += [
        *rows[-3:],
        (500, generate_text(1), None, None),
        (501, None, "dd", None),
        (502, "1 2", "dd", None),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows), "place", "window")
    return train_language_model(docs, examples_per_language=50, steps=200)


def test_identifies_language_of_held_out_texts_of_any_length(spark, model):
    cases = [
        (generate_text(1000 + size, size, lang), lang)
        for lang in SYLLABLES
        for size in (4, 5, 9, 20, 50, 400)
    ]
    cases += [(text.upper(), lang) for text, lang in cases]
    cases += [
        (generate_text(1, 5000, "aa") + " " + generate_text(2, 20_000, "bb"), "bb")
    ]
    predictions = identify_languages(
        documents(spark, [text for text, _ in cases]), model
    ).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert [row.lang_pred for row in predictions] == [lang for _, lang in cases]


def test_edge_case_predictions_depend_only_on_text(spark, model):
    rows = [(1, text, "bb", "web") for text in EDGE_CASE_TEXTS] + [
        (None, text, None, None) for text in EDGE_CASE_TEXTS
    ]
    predictions = identify_languages(
        with_conflicting_columns(
            create_documents_df(spark, rows), "score", "lang_pred"
        ),
        model,
    ).collect()
    for row, same_text_row in zip(predictions, predictions[len(EDGE_CASE_TEXTS) :]):
        assert (row.lang_pred, row.score) == (
            same_text_row.lang_pred,
            pytest.approx(same_text_row.score),
        )
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, ["some text"]), empty_model).first()[
        -2:
    ] == ("und", 0)
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(classes=3, filters=2, depth=3)
    windows = rng.integers(0, 256, (5, 20), dtype=np.uint8)
    labels = rng.integers(0, 3, 5)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        loss_before = compute_loss()
        step = 1e-6 * rng.normal(size=gradient.shape) * (gradient != 0)
        network.weights[name] += step
        assert gradient.any() and compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-2, abs=1e-13
        )
