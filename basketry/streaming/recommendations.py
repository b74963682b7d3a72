"""Streaming jobs that refresh recommendations and serve requests between model retrains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, struct

from basketry.frames import lookup
from basketry.operators import recommender, serving
from basketry.operators.purchases import INTERACTION_KEY
from basketry.operators.recommender import TOP_N
from basketry.operators.similarity import nearest_products
from basketry.plans.catalogue import load_product_vectors
from basketry.plans.run import stage
from basketry.plans.serving import load_serving_artifacts
from basketry.session import materialize, scratch_scope
from basketry.sources.keyed_table import KeyedTable
from basketry.sources.marketplace import Marketplace
from basketry.sources.schemas import CUSTOMER_KEY
from basketry.sources.store import Version
from basketry.streaming.attribution import upsert_by_customer
from basketry.streaming.micro_batches import StreamRun, append_idempotently


@stage("product_neighbours")
def neighbour_table(shop: Marketplace, version: Version) -> None:
    """Store each product's nearest neighbours so that a restarted stream uses the same ones."""
    version.write(nearest_products(load_product_vectors(shop), TOP_N))


def stream_content_recommendations(
    spark: SparkSession, source: str, output: str | None = None, poll_seconds: int = 0
) -> DataFrame:
    """Refresh a customer's content-based recommendations on their first purchase of a product."""
    run = StreamRun(spark, source, "order_items", output, poll_seconds)
    neighbours_df = run.load(neighbour_table).read()
    baskets_table = KeyedTable(
        run.store("live_baskets"), INTERACTION_KEY, bucket_by=[CUSTOMER_KEY]
    )
    recommendations_table = KeyedTable(
        run.store("live_recommendations"), [CUSTOMER_KEY]
    )

    def refresh_recommendations(items_df: DataFrame) -> DataFrame:
        # Recommendations are written before the new pairs, so an interrupted batch recomputes them.
        pairs_df = items_df.select(*INTERACTION_KEY)
        existing_df = baskets_table.read(touched_by=items_df)
        existing_df = pairs_df.limit(0) if existing_df is None else existing_df
        new_pairs_df = materialize(pairs_df.subtract(existing_df))
        buyers_df = new_pairs_df.select(CUSTOMER_KEY).distinct()
        purchases_df = materialize(
            lookup(existing_df, buyers_df, [CUSTOMER_KEY], "left_semi").union(
                new_pairs_df
            )
        )
        recommendations_df = (
            recommender.recommend_by_content(purchases_df, neighbours_df)
            .groupBy(CUSTOMER_KEY)
            .agg(
                collect_list(struct("rank", "product_id", "content_score")).alias(
                    "picks"
                )
            )
        )
        # The left join keeps buyers with no candidates, which clears their stale recommendations.
        recommendations_table.upsert(
            buyers_df.join(recommendations_df, CUSTOMER_KEY, "left")
        )
        return new_pairs_df

    upsert_by_customer(
        run,
        run.arriving.select("order_id", "product_id"),
        baskets_table,
        refresh_recommendations,
    )
    return recommendations_table.read().select(CUSTOMER_KEY, inline("picks"))


def stream_serve_requests(
    spark: SparkSession, source: str, output: str | None = None, poll_seconds: int = 0
) -> DataFrame:
    """Serve each incoming request once, using the segments and model bundle loaded at startup."""
    run = StreamRun(spark, source, "api_requests", output, poll_seconds)
    customers_df, model = load_serving_artifacts(run)
    request_store = run.store("live_requests")
    response_store = run.store("live_responses")

    @scratch_scope()
    def serve_batch(requests_df: DataFrame, batch_id: int) -> None:
        requests_df = append_idempotently(request_store, requests_df, batch_id)
        responses_df = serving.answer(requests_df, customers_df, model)
        product_ids = col("recommendations.product_id").alias("product_ids")
        passthrough_cols = ["request_id", "endpoint", "status", "segment"]
        append_idempotently(
            response_store,
            responses_df.select(*passthrough_cols, product_ids, "result_count"),
            batch_id,
        )

    run.drain(run.arriving.dropDuplicates(["request_id"]), response_store, serve_batch)
    return response_store.read_appended()
