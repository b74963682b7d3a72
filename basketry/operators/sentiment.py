"""Five-class sentiment classifier, evaluation metrics and customer sentiment features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    covar_pop,
    lit,
    stddev_pop,
    transform,
    try_divide,
)

from basketry.frames import create_literal_df
from basketry.functions.text import STAR_RATINGS, words
from basketry.operators.reviews import MAX_TOKENS, extract_review_texts
from basketry.sources.schemas import CUSTOMER_KEY, REVIEW_KEY

SENTIMENT_FEATURES = ("avg_sentiment", "num_reviews_with_text")
TERM_BUCKETS = 2**15
SMOOTHING = 0.1


def _with_term_vector(texts: DataFrame, num_buckets: int) -> DataFrame:
    """Add binary ``features`` from hashed unigrams and bigrams. Bigrams capture negation."""
    tokens = col("tokens")
    bigrams = transform(
        F.slice(tokens, 2, MAX_TOKENS),
        lambda token, prev_index: concat_ws(" ", tokens[prev_index], token),
    )
    terms_df = texts.withColumn("tokens", F.slice(words("review_text"), 1, MAX_TOKENS))
    terms_df = terms_df.withColumn("terms", concat(tokens, bigrams))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_buckets, binary=True
    )
    return hashing_tf.transform(terms_df)


@dataclass(frozen=True)
class SentimentModel:
    """Naive Bayes classifier over hashed terms.

    Training sums integer counts in a single pass, so the model is identical regardless of
    partitioning, and its size does not depend on the data.
    """

    classifier: NaiveBayesModel

    @classmethod
    def train(
        cls, examples: DataFrame, num_buckets: int = TERM_BUCKETS
    ) -> SentimentModel:
        """Train the classifier on the ``review_text`` and ``label`` columns."""
        # Spark indexes only observed labels, so one empty example per class keeps all five aligned.
        placeholder_rows = [("", star - 1) for star in STAR_RATINGS]
        placeholder_df = create_literal_df(
            examples.sparkSession, placeholder_rows, "review_text string, label int"
        )
        vectors = _with_term_vector(
            examples.select(*placeholder_df.columns).union(placeholder_df), num_buckets
        )
        estimator = NaiveBayes(
            smoothing=SMOOTHING, rawPredictionCol="", probabilityCol=""
        )
        return cls(estimator.fit(vectors))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SentimentModel:
        """Load a saved model."""
        return cls(NaiveBayesModel.read().session(spark).load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.classifier.save(path)

    def predict(self, texts: DataFrame) -> DataFrame:
        """Add ``predicted_sentiment`` (1-5) for ``review_text``. Supports streaming DataFrames."""
        scored = self.classifier.transform(
            _with_term_vector(texts, self.classifier.numFeatures)
        )
        predicted_rating = col("prediction").cast("int") + 1
        return scored.select(
            *texts.columns, predicted_rating.alias("predicted_sentiment")
        )


def score_reviews(reviews: DataFrame, model: SentimentModel) -> DataFrame:
    """Return the actual and predicted score of each distinct review with a message.

    Scoring runs before deduplication, so only keys and scores are shuffled.
    """
    scored = model.predict(extract_review_texts(reviews))
    return scored.select(*REVIEW_KEY, "review_score", "predicted_sentiment").distinct()


def compute_validation_metrics(predictions: DataFrame, train_rows: int) -> DataFrame:
    """Return one row with the validation accuracy and the majority-class baseline."""
    correct_count = count_if(col("predicted_sentiment") == col("label") + 1)
    return (
        predictions.groupBy("label")
        .agg(count("*").alias("rows"), correct_count.alias("right"))
        .agg(
            lit(train_rows).cast("bigint").alias("train_rows"),
            coalesce(F.sum("rows"), lit(0)).alias("validation_rows"),
            (F.max("rows") / F.sum("rows")).alias("majority_accuracy"),
            (F.sum("right") / F.sum("rows")).alias("accuracy"),
        )
    )


def build_confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count reviews by actual score (rows) and predicted score (columns)."""
    predicted = col("predicted_sentiment")
    return (
        scored.filter(col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(
            count("*").alias("reviews"),
            *[
                count_if(predicted == star).alias(f"predicted_{star}")
                for star in STAR_RATINGS
            ],
        )
    )


def _safe_corr(left: str, right: str) -> Column:
    """Return the correlation, or null for a constant column, where ``corr`` fails in ANSI mode."""
    return try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right))


def compute_agreement_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with the correlation and exact match rate of actual and predicted scores."""
    is_match = col("review_score") == col("predicted_sentiment")
    return scored.filter(col("review_score").isNotNull()).agg(
        count("*").alias("reviews"),
        _safe_corr("review_score", "predicted_sentiment").alias("correlation"),
        avg(is_match.cast("int")).alias("agreement"),
    )


def sentiment_totals(scored: DataFrame) -> DataFrame:
    """Sum predicted ``stars`` and count reviews per customer. Both are additive across batches."""
    return scored.groupBy(CUSTOMER_KEY).agg(
        F.sum("predicted_sentiment").alias("stars"),
        count("*").alias("num_reviews_with_text"),
    )


def mean_sentiment(totals: DataFrame) -> DataFrame:
    """Derive each customer's mean sentiment and review count from ``sentiment_totals``."""
    review_count = col("num_reviews_with_text")
    return totals.select(
        CUSTOMER_KEY, (col("stars") / review_count).alias("avg_sentiment"), review_count
    )


def customer_sentiment(scored: DataFrame) -> DataFrame:
    """Return the mean predicted sentiment and review count of each customer with scored reviews."""
    return mean_sentiment(sentiment_totals(scored))


def with_sentiment(features: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Add or replace the sentiment features, defaulting to 0 for customers with no review text."""
    joined = features.drop(*SENTIMENT_FEATURES).join(sentiment, CUSTOMER_KEY, "left")
    return joined.fillna(0, subset=list(SENTIMENT_FEATURES))
