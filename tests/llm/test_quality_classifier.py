"""Tests for the quality classifier trained on trusted and unlabelled texts."""

import numpy as np
import pytest

from basketry.llm import queries
from basketry.llm.quality_classifier import QualityModel
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.support import rows


def predict_scores(model, docs):
    scored = collect_by_id(docs.select("doc_id", model.score("text").alias("score")))
    return np.array([scored[doc_id]["score"] for doc_id in sorted(scored)])


def test_predicts_held_out_sample_labels(spark, corpus, corpus_sql):
    scored = collect_by_id(queries.document_quality_scores(spark, corpus))
    assert len(scored) == len(corpus_sql("SELECT doc_id FROM documents"))
    labels = [
        label
        for label in corpus_sql("FROM labels")
        if scored[label["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        predictions = [
            scored[x["doc_id"]]["predicted"] for x in labels if x["quality"] == quality
        ]
        assert np.mean(np.equal(predictions, quality)) > 0.95


def test_learns_class_prior_and_separates_classes_by_vocabulary(spark):
    # 30% of the texts are synthetic spam that differs from the rest only in vocabulary.
    is_good = np.arange(1500) % 10 >= 3
    texts = [prose(seed) for seed in range(len(is_good))]
    spam = [text.replace(" the ", " buy ").replace(" and ", " win ") for text in texts]
    docs = documents(spark, np.where(is_good, texts, spam).tolist())
    model = QualityModel.fit(docs, docs.filter("doc_id % 10 >= 6"), sample_size=1200)
    assert model.prior == pytest.approx(0.7, abs=0.08)
    assert np.mean((predict_scores(model, docs) >= 0.5) == is_good) > 0.93


def test_edge_case_scores_are_invariant_to_partitioning_and_duplicates(spark):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, prose(0, 200_000), *map(prose, range(30))]
    )
    trusted = docs.filter("doc_id >= 20")
    scores = predict_scores(QualityModel.fit(docs, trusted), docs)
    assert ((scores >= 0) & (scores <= 1)).all() and scores[0] == scores[1]
    refitted_model = QualityModel.fit(
        docs.union(docs).repartition(5), trusted.union(trusted)
    )
    assert predict_scores(refitted_model, docs.repartition(2)) == pytest.approx(scores)


def test_scores_default_to_half_without_trusted_texts(spark):
    docs = documents(spark, ["some text", None])
    empty_docs = documents(spark, [])
    assert predict_scores(QualityModel.fit(docs, empty_docs), docs).tolist() == [
        0.5,
        0.5,
    ]
    assert not rows(empty_docs.select(QualityModel.fit(empty_docs, docs).score("text")))
