"""Review sentiment jobs: text preprocessing, classifier training, scoring and evaluation."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.lots import SEED
from basketry.operators import reviews, sentiment
from basketry.operators.sampling import TRAIN, VALIDATION, StratifiedSplit, sample_rows
from basketry.operators.sentiment import SentimentModel
from basketry.plans.features import FEATURE_STORE, purchase_features
from basketry.plans.run import Run, load_customer_orders, stage
from basketry.session import materialize, repartition_small_scan
from basketry.sources.marketplace import Marketplace
from basketry.sources.schemas import CUSTOMER_KEY, REVIEW_KEY
from basketry.sources.store import Version


def text_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Return cleaned review texts with their score, class label and customer ID, if known."""
    shop = Marketplace(spark, source)
    texts = reviews.extract_review_texts(shop["order_reviews"]).distinct()
    return texts.join(load_customer_orders(shop), "order_id", "left").select(
        *texts.columns, CUSTOMER_KEY
    )


def tokenize_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Split each review into uncased word tokens, truncated to the model's 128-token limit."""
    return reviews.tokenize(Marketplace(spark, source)["order_reviews"])


def stratified_review_split(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Split the labelled reviews 80/20 into training and validation sets, stratified by score."""
    labelled = reviews.extract_labelled_texts(
        Marketplace(spark, source)["order_reviews"]
    )
    split = StratifiedSplit.fit(labelled, REVIEW_KEY, "label", seed)
    return labelled.drop("review_text").distinct().select("*", split.side())


def review_tuning_sample(
    spark: SparkSession, source: str, size: int = 5000, seed: int = SEED
) -> DataFrame:
    """Randomly sample labelled review texts and split them 80/20 for fine-tuning."""
    labelled = reviews.extract_labelled_texts(
        Marketplace(spark, source)["order_reviews"]
    )
    sample = materialize(sample_rows(labelled, REVIEW_KEY, size, seed))
    return sample.select(
        "*", StratifiedSplit.fit(sample, REVIEW_KEY, "label", seed).side()
    )


@stage("sentiment_model")
def sentiment_classifier(shop: Marketplace, version: Version) -> None:
    """Train the classifier on the training set only and save it with the split parameters."""
    labelled = reviews.extract_labelled_texts(shop["order_reviews"])
    split = StratifiedSplit.fit(labelled, REVIEW_KEY, "label")
    training_set = labelled.filter(split.side() == TRAIN).distinct()
    SentimentModel.train(training_set).save(version.folder.path_of("model"))
    version.notes["split"] = asdict(split)


def load_classifier(version: Version) -> SentimentModel:
    """Load the model that ``sentiment_classifier`` saved in a version."""
    return SentimentModel.load(version.folder.spark, version.folder.path_of("model"))


@stage("review_sentiment", needs=(sentiment_classifier,))
def scored_reviews(shop: Marketplace, version: Version, classifier: Version) -> None:
    """Score every review that has text with the saved classifier and write the results."""
    model = load_classifier(classifier)
    version.write(
        sentiment.score_reviews(repartition_small_scan(shop["order_reviews"]), model)
    )


@stage(FEATURE_STORE, needs=(purchase_features, scored_reviews))
def sentiment_features(
    shop: Marketplace, version: Version, stored: Version, scored: Version
) -> None:
    """Join the two sentiment columns onto the saved feature table and write the result."""
    customer_sentiment = sentiment.customer_sentiment(
        scored.read().join(load_customer_orders(shop), "order_id")
    )
    version.write(sentiment.with_sentiment(stored.read(), customer_sentiment))


def train_sentiment_classifier(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train and save the classifier; save and return the reloaded model's validation metrics."""
    run = Run(spark, source, output)
    model_version = run.build(sentiment_classifier)
    split = StratifiedSplit(**model_version.notes["split"])
    validation_set = reviews.extract_labelled_texts(run.shop["order_reviews"]).filter(
        split.side() == VALIDATION
    )
    predictions = (
        load_classifier(model_version)
        .predict(validation_set)
        .drop("review_text")
        .distinct()
    )
    with run.store("sentiment_validation").new_version() as version:
        saved_predictions = version.write(predictions, "predictions")
        return version.write(
            sentiment.compute_validation_metrics(saved_predictions, split.train_rows)
        )


def score_review_sentiment(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Save and return a sentiment score from 1 to 5 for every review with text."""
    return Run(spark, source, output).build(scored_reviews).read()


def sentiment_confusion(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the confusion matrix of review scores against predicted sentiment."""
    return sentiment.build_confusion_matrix(
        Run(spark, source, output).finish(scored_reviews).read()
    )


def sentiment_correlation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute agreement metrics between predicted sentiment and review scores."""
    return sentiment.compute_agreement_metrics(
        Run(spark, source, output).finish(scored_reviews).read()
    )


def merge_sentiment_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge each customer's mean sentiment and text review count into the saved feature table."""
    return Run(spark, source, output).build(sentiment_features).read()
