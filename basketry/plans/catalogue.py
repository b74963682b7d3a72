"""Content-based catalogue jobs: category encoding, product vectors and similarity search."""

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import catalogue, similarity
from basketry.operators.recommender import TOP_N
from basketry.sources.marketplace import Marketplace


def _load_translated_products(shop: Marketplace) -> DataFrame:
    return catalogue.translate_categories(
        shop["products"], shop["category_translation"]
    )


def load_product_vectors(shop: Marketplace) -> DataFrame:
    """Load the marketplace's products and build their content vectors."""
    return catalogue.product_vectors(_load_translated_products(shop))


def category_codes(spark: SparkSession, source: str) -> DataFrame:
    """Label-encode the English categories in sorted order, as used in the content vectors."""
    return catalogue.encode_categories(
        _load_translated_products(Marketplace(spark, source))
    )


def product_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's standardised vector of category, weight, size and photo count."""
    return load_product_vectors(Marketplace(spark, source))


def similar_products(spark: SparkSession, source: str, top_n: int = TOP_N) -> DataFrame:
    """Find each product's exact nearest neighbours by cosine similarity, excluding itself."""
    vectors_df = product_vectors(spark, source)
    neighbours_df = similarity.nearest_products(vectors_df, top_n)
    enriched_df = catalogue.with_category(
        neighbours_df, vectors_df, "similar_product_id"
    )
    return enriched_df.select(
        "product_id", "rank", "similar_product_id", "category", "similarity"
    )


def approx_similar_products(
    spark: SparkSession,
    source: str,
    top_n: int = TOP_N,
    reach: float = similarity.APPROX_RADIUS_FACTOR,
) -> DataFrame:
    """Find approximate nearest neighbours within a reduced search radius. Scores remain exact."""
    return similarity.nearest_products(
        product_vectors(spark, source), top_n, reach=reach
    )
