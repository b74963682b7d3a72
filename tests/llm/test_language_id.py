"""Tests for the byte-level language identification model."""

from dataclasses import astuple

import numpy as np
import pytest

from basketry.llm import queries
from basketry.llm.language_id import ByteNetwork, LanguageModel
from basketry.session import scratch_scope
from tests.llm.support import collect_by_id, documents, make_test_df, prose

SYLLABLES = {
    "el": "λο μα κε τη σω ρι".split(),
    "fi": "ää kk ssa nen yö llä".split(),
    "it": "zio gli tto che ne pa".split(),
}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def predict_languages(spark, model, texts):
    predictions = collect_by_id(
        documents(spark, texts).select("doc_id", model.identify("text").alias("answer"))
    )
    return [
        tuple(predictions[doc_id]["answer"].values()) for doc_id in sorted(predictions)
    ]


@pytest.fixture(scope="module")
def training(spark):
    valid_records = [
        (n, prose(n, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(12)
    ]
    invalid_records = [(20, None, "xx"), (21, "123 !", "yy"), (22, "unlabelled", None)]
    return make_test_df(
        spark, valid_records + invalid_records + valid_records[:2], LABELLED_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return LanguageModel.fit(training, steps=60)


def test_predicts_languages_of_held_out_documents(spark, corpus, corpus_sql):
    predictions = collect_by_id(queries.document_languages(spark, corpus))
    expected = corpus_sql("SELECT doc_id, lang FROM documents")
    held_out = [row for row in expected if predictions[row["doc_id"]]["held_out"]]
    assert (
        len(predictions) == len(expected)
        and 0.15 < len(held_out) / len(expected) < 0.25
    )
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_long_text_is_not_classified_by_prefix_alone(spark, model):
    text = prose(1, 3000, SYLLABLES["it"]) + prose(2, 150_000, SYLLABLES["fi"])
    predictions = predict_languages(
        spark, model, [text, prose(99, 20, SYLLABLES["el"]).upper()]
    )
    assert [lang for lang, _ in predictions] == ["fi", "el"]


def test_text_without_letters_is_undetermined(spark, model):
    assert model.languages == list(SYLLABLES)
    *no_letter_predictions, (unseen_script_lang, _) = predict_languages(
        spark, model, [None, "", " \n", "12 + 3 😀", "字"]
    )
    assert (
        no_letter_predictions == [("und", 0.0)] * 4 and unseen_script_lang in SYLLABLES
    )


def test_inference_does_not_require_training_session_state(spark):
    windows = np.repeat(np.uint8([[ord("a")], [ord("b")]]), 68, axis=1)
    model = LanguageModel(
        ["aa", "bb"], ByteNetwork.train(windows, np.arange(2), 4, 40, 0)
    )
    with scratch_scope():
        predictions = predict_languages(spark, model, ["a" * 64, "b" * 64, None])
    assert [lang for lang, _ in predictions] == ["aa", "bb", "und"]


def test_partitioning_does_not_change_the_model(training, model):
    refitted_model = LanguageModel.fit(training.repartition(7), steps=60)
    assert np.array_equal(refitted_model.network.kernels, model.network.kernels)


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    model = LanguageModel.fit(make_test_df(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, model, ["some text"]) == [("und", 0.0)]
    assert predict_languages(spark, model, []) == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(256, size=(6, 20), dtype=np.uint8)
    labels = np.arange(6) % 3
    layers = [
        np.float64(layer)
        for layer in astuple(ByteNetwork.train(windows, labels, 2, 1, 0))
    ]

    def cross_entropy_loss(weights):
        return -np.log(
            ByteNetwork(*weights).probabilities(windows)[np.arange(6), labels]
        ).mean()

    for i, gradient in enumerate(ByteNetwork(*layers).gradients(windows, labels)):
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = [*layers[:i], layers[i] + delta, *layers[i + 1 :]]
        assert cross_entropy_loss(perturbed) - cross_entropy_loss(
            layers
        ) == pytest.approx((gradient * delta).sum(), rel=1e-3, abs=0)
