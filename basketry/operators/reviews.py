"""Review text preprocessing for sentiment analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, size

from basketry.functions.dates import week_start
from basketry.functions.text import has_text, parse_star_rating, strip_whitespace, words
from basketry.sources.schemas import ANSWERED_AT, REVIEW_MESSAGE, REVIEW_KEY

# Maximum input length of the sentiment model.
MAX_TOKENS = 128


def extract_review_texts(reviews: DataFrame) -> DataFrame:
    """Return the trimmed text, score (1-5) and class label (0-4) of reviews with a message.

    Duplicates are kept so that callers can deduplicate where the rows are narrowest.
    """
    score = parse_star_rating("review_score")
    return reviews.filter(has_text(REVIEW_MESSAGE)).select(
        *REVIEW_KEY,
        strip_whitespace(REVIEW_MESSAGE).alias("review_text"),
        score.alias("review_score"),
        (score - 1).alias("label"),
    )


def extract_labelled_texts(reviews: DataFrame) -> DataFrame:
    """Return labelled review texts that have a valid score, without deduplicating."""
    return (
        extract_review_texts(reviews)
        .filter(col("label").isNotNull())
        .drop("review_score")
    )


def tokenize(reviews: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Return the first ``max_tokens`` tokens and full token count of each distinct review with text."""
    token_count = size("words")
    return (
        reviews.filter(has_text(REVIEW_MESSAGE))
        .select(*REVIEW_KEY, REVIEW_MESSAGE)
        .distinct()
        .select(*REVIEW_KEY, words(REVIEW_MESSAGE).alias("words"))
        .select(
            *REVIEW_KEY,
            F.slice("words", 1, max_tokens).alias("tokens"),
            token_count.alias("token_count"),
            (token_count > max_tokens).alias("truncated"),
        )
    )


def aggregate_weekly_scores(reviews: DataFrame) -> DataFrame:
    """Compute the distinct review count, mean score and comment count by week answered."""
    return (
        reviews.filter(col(ANSWERED_AT).isNotNull())
        .select(
            *REVIEW_KEY,
            week_start(col(ANSWERED_AT)).alias("week_start"),
            parse_star_rating("review_score").alias("score"),
            col(REVIEW_MESSAGE).isNotNull().alias("commented"),
        )
        .distinct()
        .groupBy("week_start")
        .agg(
            count("*").alias("reviews"),
            count("score").alias("scored_reviews"),
            avg("score").alias("avg_score"),
            count_if("commented").alias("reviews_with_text"),
        )
    )
