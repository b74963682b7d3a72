"""Collaborative filtering recommendations: the top unpurchased products for each customer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from basketry.operators.cones import HOME, in_cones
from basketry.operators.purchases import CUSTOMER, PRODUCT, compute_matrix_marginals
from basketry.operators.vector_search import (
    SearchConfig,
    find_top_matches,
    explode_ranked_matches,
)
from basketry.session import materialize
from basketry.sources.schemas import CUSTOMER_KEY

# Score each customer against the 512 highest-norm products and at most eight cones of the rest.
APPROXIMATE_SEARCH = SearchConfig(cell_size=512, cone_size=64, probes=8)


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Select the customer or product rows of a combined table and rename ``id`` to their key column."""
    id_col = CUSTOMER_KEY if kind == CUSTOMER else "product_id"
    return df.filter(col("kind") == kind).drop("kind").withColumnRenamed("id", id_col)


def build_popularity_factors(matrix: DataFrame) -> DataFrame:
    """Build a single-factor popularity model as a drop-in alternative to ``train_factors``.

    Each customer's factor is 1. Each product's is its buyer count divided by the maximum buyer count.
    """
    marginals = materialize(compute_matrix_marginals(matrix))
    max_buyers = filter_by_kind(marginals, PRODUCT).agg(F.max("pairs")).first()[0]
    factor = when(col("kind") == PRODUCT, col("pairs") / max_buyers).otherwise(1.0)
    return marginals.select("kind", "id", array(factor).alias("factors"))


def recommend_popular(customers: DataFrame, matrix: DataFrame, depth: int) -> DataFrame:
    """Return each customer's top ``depth`` unpurchased products, ranked by buyer count."""
    queries = customers.select(
        CUSTOMER_KEY, lit([1.0]).alias("factors"), lit(depth).alias("depth")
    )
    products = filter_by_kind(build_popularity_factors(matrix), PRODUCT)
    return recommend_from_factors(
        queries, products, matrix, popularity_search_settings(depth)
    )


def popularity_search_settings(depth: int) -> SearchConfig:
    """Configure a small first band; customers share one ranking, so only high-volume buyers need more."""
    return SearchConfig(cell_size=16 * depth)


def recommend_from_factors(
    customers: DataFrame,
    products: DataFrame,
    purchased: DataFrame,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each customer's top unpurchased products with their ``rank`` and ``cf_score``.

    Every customer is scored against the highest-norm products first. A cone of lower-norm products
    is searched only if its norm and direction could improve on the customer's current matches.

    Args:
        customers: the customers to score, with their ``factors`` and requested ``depth``.
        products: all candidate products, with their ``factors``.
        purchased: the (customer, product) pairs to exclude.
        config: the sizes of the first band, cones and tiles, and the search accuracy.
    """
    query = col(CUSTOMER_KEY).alias("query")
    vector = col("factors").alias("vector")
    home_cell = lit(HOME).alias("cell")
    indexed_products, cones = in_cones(products.select("product_id", vector), config)
    excluded = purchased.select(query, "product_id", home_cell)
    if len(cones.cells):
        product_cells = indexed_products.select("product_id", "cell")
        excluded = materialize(excluded.drop("cell").join(product_cells, "product_id"))
    queries = customers.select(query, "depth", vector, home_cell)
    find_candidate_cells = partial(cones.in_reach, probes=config.probes)
    matches = find_top_matches(
        queries, indexed_products, find_candidate_cells, config, excluded
    )
    matches = matches.withColumnRenamed("query", CUSTOMER_KEY)
    return explode_ranked_matches(matches, CUSTOMER_KEY, "product_id", "cf_score")
