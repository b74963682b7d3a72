"""Hybrid recommendations that combine collaborative filtering with content similarity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    lit,
    sort_array,
    struct,
)

from basketry.frames import union_by_name
from basketry.operators.catalogue import with_category
from basketry.operators.collaborative import recommend_from_factors, filter_by_kind
from basketry.operators.purchases import CUSTOMER, INTERACTION_KEY, PRODUCT
from basketry.operators.ranking import top_n_per_group
from basketry.operators.similarity import ProductIndex, nearest_products
from basketry.operators.skew import ROWS_PER_SALT_BUCKET, hot_keys, apply_per_key
from basketry.operators.vector_search import SearchConfig
from basketry.session import materialize
from basketry.sources.schemas import CUSTOMER_KEY

TOP_N = 5
CF_WEIGHT = 0.6
CONTENT_WEIGHT = 0.4

# Number of collaborative filtering candidates generated per recommendation slot.
CF_CANDIDATES_PER_PLACE = 2

SCORES = ("hybrid_score", "cf_score", "content_score")
SERVED_DECIMALS = 4


def _get_content_candidates(purchases: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return the ``top_n`` neighbours of each purchased product as candidates for its customer."""
    return (
        purchases.join(neighbours, "product_id")
        .filter(col("rank") <= col("top_n"))
        .select(
            CUSTOMER_KEY,
            "top_n",
            col("similar_product_id").alias("product_id"),
            col("similarity").alias("content_score"),
        )
    )


def _rank_candidates(
    candidates: DataFrame, purchases: DataFrame, score: Column, max_top_n: int
) -> DataFrame:
    """Deduplicate each customer's candidates, exclude purchased products and rank by ``score``.

    A product missing from one candidate source scores 0 for that source. Purchases are unioned
    into the same aggregation as flagged rows, which avoids an anti join.
    """
    score_aggs = [greatest(F.max("content_score"), lit(0.0)).alias("content_score")]
    if "cf_score" in candidates.columns:
        score_aggs.append(coalesce(F.max("cf_score"), lit(0.0)).alias("cf_score"))

    def rank_unpurchased(df: DataFrame) -> DataFrame:
        unpurchased = (
            df.groupBy(*INTERACTION_KEY, "top_n")
            .agg(F.max("owned").alias("owned"), *score_aggs)
            .filter(col("owned").isNull())
            .withColumn("score", score)
        )
        return top_n_per_group(
            unpurchased,
            [CUSTOMER_KEY, "top_n"],
            [desc("score"), "product_id"],
            max_top_n,
        )

    combined = union_by_name([candidates, purchases.withColumn("owned", lit(True))])
    # Each purchase fans out into a list of candidates, so scale the hot key threshold down to match.
    hot_customers = hot_keys(
        purchases, CUSTOMER_KEY, max(ROWS_PER_SALT_BUCKET // max(max_top_n, 1), 1)
    )
    ranked = apply_per_key(combined, CUSTOMER_KEY, hot_customers, rank_unpurchased)
    return ranked.filter(col("rank") <= col("top_n"))


def recommend_by_content(
    purchases: DataFrame, neighbours: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Recommend unpurchased products from the ``top_n`` neighbours of each customer's purchases."""
    purchases = purchases.select(*INTERACTION_KEY, lit(top_n).alias("top_n"))
    candidates = _get_content_candidates(purchases, neighbours)
    ranked = _rank_candidates(candidates, purchases, col("content_score"), top_n)
    return ranked.select(CUSTOMER_KEY, "rank", "product_id", "content_score")


@dataclass(frozen=True)
class Recommender:
    """Hybrid recommender backed by precomputed tables that do not need the source data.

    Attributes:
        interactions: one row per customer and purchased product.
        factors: the latent ``factors`` of each customer and product, keyed by ``kind`` and ``id``.
        product_vectors: the catalogue's content vectors and categories.
        neighbours: precomputed nearest neighbours, up to ``neighbour_depth`` per product.
        neighbour_depth: the largest ``top_n`` served without an on-demand neighbour search.
        decimals: if set, hybrid scores are rounded to this many decimals before ranking.
        search: how the search for collaborative filtering candidates is partitioned.
        index: prebuilt index for on-demand searches; without it, each search builds its own.
    """

    interactions: DataFrame
    factors: DataFrame
    product_vectors: DataFrame
    neighbours: DataFrame
    neighbour_depth: int
    decimals: int | None = None
    search: SearchConfig = SearchConfig()
    index: ProductIndex | None = None

    def for_everyone(self, top_n: int = TOP_N) -> DataFrame:
        """Return the ``top_n`` recommendations for every customer with a purchase."""
        top_n_col = lit(top_n).alias("top_n")
        customer_factors = filter_by_kind(self.factors, CUSTOMER).select("*", top_n_col)
        cf_candidates = self._proposals(customer_factors, self.interactions).select(
            "*", top_n_col
        )
        return self._blend(
            cf_candidates, self.interactions.select(*INTERACTION_KEY, top_n_col), top_n
        ).drop("top_n")

    def on_request(self, requests: DataFrame) -> DataFrame:
        """Return recommendations for each distinct customer and positive ``top_n`` in ``requests``.

        The candidate set depends on ``top_n``, so a short list may not be a prefix of a longer one.
        Requests beyond ``neighbour_depth`` are planned separately so they do not slow the others.
        """
        requests = materialize(
            requests.select(CUSTOMER_KEY, "top_n").filter(col("top_n") > 0).distinct()
        )
        max_top_n = requests.agg(F.max("top_n")).first()[0] or 1
        customers = requests.groupBy(CUSTOMER_KEY).agg(F.max("top_n").alias("top_n"))
        customer_factors = materialize(
            filter_by_kind(self.factors, CUSTOMER).join(customers, CUSTOMER_KEY)
        )
        purchases = materialize(
            self.interactions.select(*INTERACTION_KEY).join(
                requests, CUSTOMER_KEY, "left_semi"
            )
        )
        cf_candidates = (
            self._proposals(customer_factors, purchases)
            .join(requests, CUSTOMER_KEY)
            .filter(col("rank") / CF_CANDIDATES_PER_PLACE <= col("top_n"))
        )
        purchases = purchases.join(requests, CUSTOMER_KEY)
        if max_top_n <= self.neighbour_depth:
            return self._blend(cf_candidates, purchases, max_top_n)
        cf_candidates, exceeds_depth = (
            materialize(cf_candidates),
            col("top_n") > self.neighbour_depth,
        )
        return union_by_name(
            self._blend(
                cf_candidates.filter(condition), purchases.filter(condition), limit
            )
            for condition, limit in (
                (~exceeds_depth, self.neighbour_depth),
                (exceeds_depth, max_top_n),
            )
        )

    def nearest(self, requested_products: DataFrame, max_depth: int) -> DataFrame:
        """Return neighbours covering each ``product_id`` to its ``depth``, precomputed if possible."""
        if max_depth <= self.neighbour_depth:
            return self.neighbours
        if self.index is not None:
            return self.index.nearest(max_depth, requested_products)
        return nearest_products(self.product_vectors, max_depth, requested_products)

    def _proposals(
        self, customer_factors: DataFrame, purchases: DataFrame
    ) -> DataFrame:
        depth = col("top_n").cast("bigint") * CF_CANDIDATES_PER_PLACE
        product_factors = filter_by_kind(self.factors, PRODUCT)
        return recommend_from_factors(
            customer_factors.withColumn("depth", depth),
            product_factors,
            purchases,
            self.search,
        )

    def _blend(
        self, cf_candidates: DataFrame, purchases: DataFrame, max_top_n: int
    ) -> DataFrame:
        requested_products = purchases.groupBy("product_id").agg(
            F.max("top_n").alias("depth")
        )
        content_candidates = _get_content_candidates(
            purchases, self.nearest(requested_products, max_top_n)
        )
        candidates = union_by_name([cf_candidates.drop("rank"), content_candidates])
        hybrid_score = CF_WEIGHT * col("cf_score") + CONTENT_WEIGHT * col(
            "content_score"
        )
        if self.decimals is not None:
            hybrid_score = F.round(hybrid_score, self.decimals)
        ranked = _rank_candidates(candidates, purchases, hybrid_score, max_top_n)
        enriched = with_category(
            ranked.withColumnRenamed("score", "hybrid_score"), self.product_vectors
        )
        return enriched.select(
            CUSTOMER_KEY, "top_n", "rank", "product_id", "category", *SCORES
        )


def nest_recommendations(recommendations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect a ``recommendations`` array per key, ordered by rank and with rounded scores."""
    rounded_scores = [F.round(name, SERVED_DECIMALS).alias(name) for name in SCORES]
    entry = struct("product_id", "category", *rounded_scores).alias("entry")
    sorted_entries = sort_array(collect_list(struct("rank", entry)))["entry"]
    return recommendations.groupBy(*keys).agg(sorted_entries.alias("recommendations"))
