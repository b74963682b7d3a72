"""Tests for tokenisation, the sentiment classifier, its metrics and customer sentiment features."""

import unicodedata
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from basketry.operators.sentiment import (
    SentimentModel,
    compute_agreement_metrics,
    with_sentiment,
)
from basketry.plans import sentiment
from basketry.plans.features_sql import CUSTOMER_FEATURES
from basketry.plans.run import Run
from basketry.plans.sentiment_sql import TEXT_REVIEWS
from basketry.sources.schemas import CUSTOMER_KEY
from tests.support import assert_same_rows, rows


def key(review):
    return review["review_id"], review["order_id"]


def plain_words(text):
    def is_word_char(char):
        return char.isalpha() or char.isdecimal()

    decomposed = unicodedata.normalize("NFD", text.lower())
    unaccented = [char for char in decomposed if unicodedata.category(char) != "Mn"]
    return [
        "".join(chars)
        for is_word, chars in groupby(unaccented, is_word_char)
        if is_word
    ]


@pytest.fixture(scope="module")
def scored(spark, market):
    """Return every text review with its predicted sentiment."""
    predictions = rows(
        sentiment.score_review_sentiment(spark, market.source, market.output)
    )
    reviews_by_key = {key(review): review for review in market.sql(TEXT_REVIEWS)}
    assert sorted(map(key, predictions)) == sorted(reviews_by_key)
    assert all(
        row["review_score"] == reviews_by_key[key(row)]["review_score"]
        for row in predictions
    )
    return [reviews_by_key[key(row)] | row for row in predictions]


def test_tokenisation_ignores_case_accents_and_separators(spark, market):
    expected = [
        {
            "review_id": review["review_id"],
            "order_id": review["order_id"],
            "tokens": (tokens := plain_words(review["review_text"]))[:128],
            "token_count": len(tokens),
            "truncated": len(tokens) > 128,
        }
        for review in market.sql(TEXT_REVIEWS)
    ]
    assert_same_rows(sentiment.tokenize_reviews(spark, market.source), expected)


def test_classifier_beats_majority_baseline_on_holdout_reviews(spark, sample, tmp_path):
    (metrics,) = rows(
        sentiment.train_sentiment_classifier(spark, sample.source, tmp_path)
    )
    label_counts = Counter(
        row["label"] for row in sample.sql(f"FROM ({TEXT_REVIEWS}) WHERE label >= 0")
    )
    holdout_counts = [round(count / 5) for count in label_counts.values()]
    assert (
        metrics["validation_rows"]
        == sum(holdout_counts)
        == label_counts.total() - metrics["train_rows"]
    )
    assert metrics["majority_accuracy"] == pytest.approx(
        max(holdout_counts) / sum(holdout_counts)
    )
    assert metrics["accuracy"] > metrics["majority_accuracy"] + 0.1

    store = Run(spark, sample.source, tmp_path).store("sentiment_validation")
    predictions = rows(store.read("predictions"))
    is_correct = [row["predicted_sentiment"] == row["label"] + 1 for row in predictions]
    assert metrics["accuracy"] == pytest.approx(np.mean(is_correct))


def test_accuracy_is_null_without_reviews(spark, empty):
    metrics_df = sentiment.train_sentiment_classifier(spark, empty.source)
    assert metrics_df.collect() == [(0, 0, None, None)]


def test_save_and_load_preserve_predictions_and_labels_with_missing_classes(
    spark, tmp_path
):
    examples = [("não gostei", 0), ("gostei muito", 4)] * 20
    reviews_df = spark.createDataFrame(examples, "review_text string, label int")
    trained_model = SentimentModel.train(reviews_df)
    trained_model.save(str(tmp_path / "model"))
    for model in (trained_model, SentimentModel.load(spark, str(tmp_path / "model"))):
        assert set(model.predict(reviews_df).collect()) == {
            ("não gostei", 0, 1),
            ("gostei muito", 4, 5),
        }


def test_prediction_depends_only_on_tokens(scored):
    predictions_by_tokens = defaultdict(set)
    for review in scored:
        predictions_by_tokens[tuple(plain_words(review["review_text"]))].add(
            review["predicted_sentiment"]
        )
    assert all(
        len(ratings) == 1 and ratings <= {1, 2, 3, 4, 5}
        for ratings in predictions_by_tokens.values()
    )


def test_confusion_matrix_and_correlation_match_scored_reviews(spark, market, scored):
    pairs = [(row["review_score"], row["predicted_sentiment"]) for row in scored]
    y_true, y_pred = np.array([pair for pair in pairs if pair[0]]).T
    expected_confusion = [
        (
            score,
            sum(y_true == score),
            *(pairs.count((score, rating)) for rating in range(1, 6)),
        )
        for score in sorted(set(y_true))
    ]
    confusion_df = sentiment.sentiment_confusion(spark, market.source, market.output)
    assert sorted(confusion_df.collect()) == expected_confusion

    metrics = sentiment.sentiment_correlation(
        spark, market.source, market.output
    ).first()
    expected_metrics = (
        len(y_true),
        np.corrcoef(y_true, y_pred)[0, 1],
        np.mean(y_true == y_pred),
    )
    assert tuple(metrics) == pytest.approx(expected_metrics)
    assert metrics["correlation"] > 0.5


def test_correlation_is_null_for_constant_predictions(spark):
    scores_df = spark.createDataFrame(
        [(1, 5), (5, 5)], "review_score int, predicted_sentiment int"
    )
    assert compute_agreement_metrics(scores_df).collect() == [(2, None, 0.5)]


def test_merge_overwrites_existing_sentiment_columns(spark):
    columns = [CUSTOMER_KEY, "avg_sentiment", "num_reviews_with_text"]
    existing_df = spark.createDataFrame([("a", 1.0, 9), ("b", 2.0, 9)], columns)
    merged_df = with_sentiment(
        existing_df, spark.createDataFrame([("a", 4.5, 2)], columns)
    )
    assert sorted(merged_df.collect()) == [("a", 4.5, 2), ("b", 0, 0)]


def test_sentiment_merge_preserves_other_features(spark, market, scored):
    sentiments_by_customer = defaultdict(list)
    for review in scored:
        sentiments_by_customer[review[CUSTOMER_KEY]].append(
            review["predicted_sentiment"]
        )
    expected = [
        {
            **customer,
            "avg_sentiment": float(
                np.mean(sentiments_by_customer[customer[CUSTOMER_KEY]] or 0)
            ),
            "num_reviews_with_text": len(
                sentiments_by_customer[customer[CUSTOMER_KEY]]
            ),
        }
        for customer in market.sql(CUSTOMER_FEATURES)
    ]
    for _ in range(2):
        merged_df = sentiment.merge_sentiment_features(
            spark, market.source, market.output
        )
        assert_same_rows(merged_df, expected)
