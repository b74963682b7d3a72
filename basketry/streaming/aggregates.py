"""Streaming aggregates by customer, customer-product pair or week, with late and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from basketry.operators import features, purchases, reviews, sentiment
from basketry.operators.order_values import compute_order_totals
from basketry.plans.sentiment import load_classifier, sentiment_classifier
from basketry.sources.schemas import CUSTOMER_KEY, PURCHASED_AT
from basketry.streaming.attribution import accumulate_by_customer
from basketry.streaming.micro_batches import StreamRun


def stream_customer_rfm(
    spark: SparkSession, source: str, output: str | None = None, poll_seconds: int = 0
) -> DataFrame:
    """Update each customer's recency, frequency and monetary value (RFM) as orders arrive.

    The last purchase timestamp is stored and recency is derived at read time, so a new order
    updates one row instead of all. Orders with no matching customer are grouped under a null key,
    because they still advance the reference date for recency.
    """
    run = StreamRun(spark, source, "shop_orders", output, poll_seconds)
    order_totals = compute_order_totals(run.shop["order_items"]).drop("item_count")
    customer_keys = run.shop["shop_customers"].select("customer_id", CUSTOMER_KEY)
    orders = run.arriving.select("order_id", "customer_id", PURCHASED_AT)
    orders_with_totals = run.join(orders, order_totals, "order_id", "left")
    customer_totals = (
        run.join(orders_with_totals, customer_keys, "customer_id", "left")
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.max(PURCHASED_AT).alias("last_purchase_at"),
            count("*").alias("orders"),
            F.sum("cents").alias("cents"),
        )
    )
    stored_totals = run.keep_current(
        "live_customer_totals", customer_totals, [CUSTOMER_KEY]
    )
    as_of = stored_totals.agg(F.max("last_purchase_at")).scalar()
    customers = stored_totals.filter(col(CUSTOMER_KEY).isNotNull())
    return customers.select(
        CUSTOMER_KEY, "last_purchase_at", *features.rfm_columns(as_of)
    )


def stream_interaction_matrix(
    spark: SparkSession, source: str, output: str | None = None, poll_seconds: int = 0
) -> DataFrame:
    """Update the purchase counts per customer and product as order items arrive."""
    run = StreamRun(spark, source, "order_items", output, poll_seconds)
    items = purchases.deduplicate_items(run.arriving)
    count_purchases = purchases.interaction_matrix
    return accumulate_by_customer(
        run, "live_interactions", items, purchases.INTERACTION_KEY, count_purchases
    )


def stream_review_sentiment(
    spark: SparkSession, source: str, output: str | None = None, poll_seconds: int = 0
) -> DataFrame:
    """Score incoming reviews with the saved classifier and update each customer's sentiment."""
    run = StreamRun(spark, source, "order_reviews", output, poll_seconds)
    model = load_classifier(run.load(sentiment_classifier))
    scored = sentiment.score_reviews(run.arriving, model)
    totals = accumulate_by_customer(
        run, "live_sentiment", scored, [CUSTOMER_KEY], sentiment.sentiment_totals
    )
    return sentiment.mean_sentiment(totals)


def stream_weekly_review_scores(
    spark: SparkSession, source: str, output: str | None = None, poll_seconds: int = 0
) -> DataFrame:
    """Update review count, mean score and comment count by event-time week, including late rows."""
    run = StreamRun(spark, source, "order_reviews", output, poll_seconds)
    weekly_scores = reviews.aggregate_weekly_scores(run.arriving)
    return run.keep_current("live_weekly_scores", weekly_scores, ["week_start"])
