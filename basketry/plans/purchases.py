"""Purchase jobs: customer-product interactions, the interaction matrix and buyer summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from basketry.operators import catalogue, evaluation, purchases
from basketry.operators.ranking import top_n_rows
from basketry.plans.run import load_customer_orders
from basketry.sources.marketplace import Marketplace
from basketry.sources.schemas import CUSTOMER_KEY


def load_purchases(shop: Marketplace, *item_columns: str) -> DataFrame:
    """Load one row per unit purchased by a known customer."""
    return purchases.build_purchases(
        shop["order_items"], load_customer_orders(shop), *item_columns
    )


def load_interaction_matrix(shop: Marketplace) -> DataFrame:
    """Load purchase counts per customer and product."""
    return purchases.interaction_matrix(load_purchases(shop))


def purchase_interactions(spark: SparkSession, source: str) -> DataFrame:
    """Return each purchased unit with its customer, price and purchase timestamp."""
    return load_purchases(Marketplace(spark, source), "price")


def interaction_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return the sparse purchase count matrix used to train the collaborative filtering model."""
    return load_interaction_matrix(Marketplace(spark, source))


def interaction_stats(spark: SparkSession, source: str) -> DataFrame:
    """Return the interaction matrix's size and sparsity, and the random baseline hit rate."""
    stats = purchases.compute_matrix_stats(interaction_matrix(spark, source))
    return stats.withColumn(
        "random_hit_rate", evaluation.random_hit_rate(col("product_count"))
    )


def id_indexes(spark: SparkSession, source: str) -> DataFrame:
    """Assign dense integer indexes to the customers and products in the interaction matrix."""
    shop = Marketplace(spark, source)
    ids = purchases.distinct_ids(
        shop["order_items"].join(load_customer_orders(shop), "order_id")
    )
    return purchases.with_dense_index(ids)


def repeat_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Return customers with purchases in two or more orders, along with their latest order."""
    shop = Marketplace(spark, source)
    orders = purchases.orders_with_items(
        load_customer_orders(shop), shop["order_items"]
    )
    return purchases.find_repeat_buyers(orders)


def top_buyers(spark: SparkSession, source: str, size: int = 3) -> DataFrame:
    """Return the top ``size`` customers by units purchased."""
    interactions = load_purchases(Marketplace(spark, source))
    purchase_counts = interactions.groupBy(CUSTOMER_KEY).agg(
        count("*").alias("purchases")
    )
    return top_n_rows(purchase_counts, [desc("purchases"), CUSTOMER_KEY], size)


def holdout_last_order(spark: SparkSession, source: str) -> DataFrame:
    """Split all purchases for evaluation by holding out each repeat buyer's last order."""
    shop = Marketplace(spark, source)
    split = purchases.hold_out_last_orders(
        shop["order_items"], load_customer_orders(shop)
    )
    return purchases.with_novelty(split)


def purchased_categories(spark: SparkSession, source: str) -> DataFrame:
    """Return the categories of each customer's first five products as a comma-separated string."""
    shop = Marketplace(spark, source)
    categories = catalogue.translate_categories(
        shop["products"], shop["category_translation"]
    )
    purchased_items = shop["order_items"].join(load_customer_orders(shop), "order_id")
    return purchases.summarise_purchase_history(purchased_items, categories)
