"""Jobs that serve logged API requests from stored models and explain the recommendations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    struct,
)

from basketry.frames import create_literal_df, union_by_name
from basketry.functions.lots import SEED
from basketry.operators import experiments, explanations, sampling, serving
from basketry.operators.collaborative import recommend_popular, filter_by_kind
from basketry.operators.purchases import CUSTOMER
from basketry.operators.ranking import top_n_rows
from basketry.operators.recommender import TOP_N, Recommender
from basketry.plans.features import purchase_features, weekly_features
from basketry.plans.purchases import purchased_categories
from basketry.plans.recommendations import recommender_bundle, load_recommender
from basketry.plans.run import Run, load_customer_orders
from basketry.plans.segmentation import labelled_customers, weekly_labelled_customers
from basketry.plans.sentiment import sentiment_features
from basketry.session import run_concurrently, materialize
from basketry.sources.marketplace import Marketplace
from basketry.sources.schemas import CUSTOMER_KEY


def _read_requests(shop: Marketplace, endpoint: str) -> DataFrame:
    requests = shop["api_requests"].filter(col("endpoint") == endpoint)
    return requests.drop("requested_at").distinct()


def served_customers(run: Run) -> DataFrame:
    """Return the most complete stored customer table, preferring one with sentiment and segments.

    The weekly table has no sentiment, so it is only a fallback, even if it is newer.
    """
    version = (
        run.last(labelled_customers)
        or run.last(weekly_labelled_customers)
        or run.last(sentiment_features, purchase_features, weekly_features)
        or run.build(labelled_customers)
    )
    return version.read()


def load_serving_artifacts(run: Run) -> tuple[DataFrame, Recommender]:
    """Load the stored customer table and recommender as is, training only what is missing."""
    steps = partial(served_customers, run), partial(run.load, recommender_bundle)
    customers, bundle = run_concurrently(run.spark, *steps)
    return customers, load_recommender(bundle)


def serve_segments(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store and return responses to all segment requests; unknown customers get status 404."""
    run = Run(spark, source, output)
    responses = serving.answer_segments(
        _read_requests(run.shop, serving.SEGMENTS), served_customers(run)
    )
    return run.store("segment_responses").replace(responses)


def serve_recommendations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store and return responses to all recommendation requests, each with its own ``top_n``."""
    run = Run(spark, source, output)
    requests = _read_requests(run.shop, serving.RECOMMENDATIONS)
    responses = serving.answer(requests, *load_serving_artifacts(run))
    return run.store("recommendation_responses").replace(responses.drop("endpoint"))


def serve_similar_products(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    product_ids: Sequence[str] | None = None,
    top_n: int = TOP_N,
) -> DataFrame:
    """Store and return the saved model's nearest neighbours for the given or all sold products."""
    run = Run(spark, source, output)
    if product_ids is None:
        products = run.shop["order_items"]
    else:
        products = create_literal_df(spark, zip(product_ids), "product_id string")
    responses = serving.answer_similar(
        products, load_recommender(run.load(recommender_bundle)), top_n
    )
    return run.store("similar_product_responses").replace(responses)


def assign_ab_test(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    seed: int = SEED,
    top_n: int = TOP_N,
) -> DataFrame:
    """Assign buyers to control (popular) and treatment (personalized) arms within each segment."""
    run = Run(spark, source, output)
    steps = [
        partial(run.load, artifact)
        for artifact in (labelled_customers, recommender_bundle)
    ]
    customers, bundle = run_concurrently(spark, *steps)
    model = load_recommender(bundle)
    buyers = (
        customers.read()
        .select(
            CUSTOMER_KEY, "segment_name", "frequency", "monetary", "avg_review_score"
        )
        .join(filter_by_kind(model.factors, CUSTOMER), CUSTOMER_KEY, "left_semi")
    )
    arms = materialize(experiments.assign_arms(buyers, "segment_name", seed))
    is_control = col("arm") == experiments.CONTROL
    popular = recommend_popular(arms.filter(is_control), model.interactions, top_n)
    personalized = model.on_request(
        arms.filter(~is_control).withColumn("top_n", lit(top_n))
    )
    ranked_ids = sort_array(collect_list(struct("rank", "product_id")))["product_id"]
    recommendations = (
        union_by_name([popular, personalized])
        .groupBy(CUSTOMER_KEY)
        .agg(ranked_ids.alias("product_ids"))
    )
    assignments = arms.join(recommendations, CUSTOMER_KEY, "left")
    result = assignments.withColumn("product_ids", coalesce("product_ids", array()))
    return run.store("ab_test").replace(result)


def unknown_customer_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the requested customer ids that match no customer, with their request counts."""
    shop = Marketplace(spark, source)
    return serving.unknown_ids(shop["api_requests"], load_customer_orders(shop))


def sample_customers(
    spark: SparkSession, source: str, size: int = 5, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of known customer ids for testing the endpoints."""
    return sampling.sample_rows(
        load_customer_orders(Marketplace(spark, source)).select(CUSTOMER_KEY),
        [CUSTOMER_KEY],
        size,
        seed,
    )


def top_buyer_recommendations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    buyers: int = 3,
    top_n: int = 3,
) -> DataFrame:
    """Return the top buyers with their segment and recommendations, to spot-check a new model."""
    run = Run(spark, source, output)
    customers, bundle = run.finish_all(labelled_customers, recommender_bundle)
    model = load_recommender(bundle)
    totals = filter_by_kind(model.factors, CUSTOMER).select(CUSTOMER_KEY, "purchases")
    top_buyers = top_n_rows(
        totals, [desc("purchases"), CUSTOMER_KEY], buyers, "buyer_rank"
    )
    recommendations = model.on_request(top_buyers.withColumn("top_n", lit(top_n))).drop(
        "top_n"
    )
    segments = customers.read().select(CUSTOMER_KEY, "segment_name")
    return top_buyers.join(segments, CUSTOMER_KEY).join(recommendations, CUSTOMER_KEY)


def explanation_prompts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the LLM prompts for explaining each buyer's top three recommendations."""
    run = Run(spark, source, output)

    def generate_recommendations() -> DataFrame:
        model = load_recommender(run.finish(recommender_bundle))
        return model.for_everyone(explanations.EXPLANATIONS_PER_CUSTOMER)

    def load_segments() -> DataFrame:
        return run.finish(labelled_customers).read()

    load_histories = partial(purchased_categories, spark, source)
    return explanations.build_prompts(
        *run_concurrently(
            spark, generate_recommendations, load_segments, load_histories
        )
    )
