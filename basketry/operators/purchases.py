"""Customer-product interactions, built by joining orders and items to unique customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from basketry.frames import lookup, union_by_name
from basketry.functions.lots import hash_uniform, uniform_bucket
from basketry.operators.ranking import top_n_per_group, with_positions
from basketry.operators.sampling import TRAIN
from basketry.session import materialize
from basketry.sources.schemas import ITEM_KEY, CUSTOMER_KEY, PURCHASED_AT

INTERACTION_KEY = [CUSTOMER_KEY, "product_id"]
HOLDOUT = "holdout"
CUSTOMER = "customer"
PRODUCT = "product"


def join_orders_to_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return matched orders with their checkout ``customer_id``, customer key and purchase time."""
    customer_keys = customers.select("customer_id", CUSTOMER_KEY).filter(
        col(CUSTOMER_KEY).isNotNull()
    )
    customer_orders = orders.join(customer_keys, "customer_id")
    return customer_orders.select("order_id", "customer_id", CUSTOMER_KEY, PURCHASED_AT)


def deduplicate_items(items: DataFrame, *columns: str) -> DataFrame:
    """Drop duplicate item rows, leaving one row per unit sold."""
    return items.select(*ITEM_KEY, "product_id", *columns).distinct()


def build_purchases(
    items: DataFrame, customer_orders: DataFrame, *item_columns: str
) -> DataFrame:
    """Return one row per unit purchased, with its product and the ``customer_orders`` columns."""
    return deduplicate_items(items, *item_columns).join(customer_orders, "order_id")


def interaction_matrix(bought: DataFrame) -> DataFrame:
    """Count ``purchases`` per customer-product pair."""
    return bought.groupBy(*INTERACTION_KEY).agg(count("*").alias("purchases"))


def _explode_entity_ids() -> Column:
    entity_ids = create_map(lit(CUSTOMER), CUSTOMER_KEY, lit(PRODUCT), "product_id")
    return explode(entity_ids).alias("kind", "id")


def distinct_ids(bought: DataFrame) -> DataFrame:
    """Return the distinct customer and product IDs in the purchases, labelled by ``kind``."""
    return bought.select(_explode_entity_ids()).distinct()


def compute_matrix_marginals(matrix: DataFrame) -> DataFrame:
    """Count the ``purchases`` and interaction ``pairs`` of each customer and each product."""
    return (
        matrix.select(_explode_entity_ids(), "purchases")
        .groupBy("kind", "id")
        .agg(F.sum("purchases").alias("purchases"), count("*").alias("pairs"))
    )


def compute_matrix_stats(matrix: DataFrame) -> DataFrame:
    """Return one row with purchase, customer, product and pair counts, plus matrix sparsity."""
    is_customer = col("kind") == CUSTOMER
    cell_count = col("users").cast("double") * col("product_count")
    return (
        compute_matrix_marginals(matrix)
        .agg(
            F.sum(when(is_customer, col("purchases"))).alias("interactions"),
            count_if(is_customer).alias("users"),
            count_if(~is_customer).alias("product_count"),
            F.sum(when(is_customer, col("pairs"))).alias("pairs"),
        )
        .fillna(0)
        .withColumn("sparsity", 1 - try_divide("pairs", cell_count))
    )


def with_dense_index(ids: DataFrame) -> DataFrame:
    """Add ``idx``, a contiguous zero-based index per ``kind`` that depends only on the IDs."""
    indexed = with_positions(
        ids, uniform_bucket(hash_uniform(["id"], "index")), ["id"], ["kind"]
    )
    return indexed.select(*ids.columns, col("position").alias("idx"))


def orders_with_items(customer_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the orders that have at least one item."""
    item_order_ids = items.select("order_id").distinct()
    return customer_orders.select("order_id", CUSTOMER_KEY, PURCHASED_AT).join(
        item_order_ids, "order_id"
    )


def find_repeat_buyers(orders: DataFrame) -> DataFrame:
    """Return customers with multiple orders and their latest order, breaking ties by highest ID."""
    last_order = F.max(struct(PURCHASED_AT, "order_id"))
    return (
        orders.groupBy(CUSTOMER_KEY)
        .agg(
            count("*").alias("order_count"),
            last_order["order_id"].alias("last_order_id"),
            last_order[PURCHASED_AT].alias("last_purchase_at"),
        )
        .filter(col("order_count") >= 2)
    )


def hold_out_last_orders(items: DataFrame, customer_orders: DataFrame) -> DataFrame:
    """Assign each purchase a ``split``, holding out each repeat buyer's entire last order."""
    orders = materialize(orders_with_items(customer_orders, items))
    holdout_orders = find_repeat_buyers(orders).select(
        col("last_order_id").alias("order_id"), lit(HOLDOUT).alias("split")
    )
    order_splits = orders.join(holdout_orders, "order_id", "left").fillna(
        {"split": TRAIN}
    )
    return lookup(deduplicate_items(items), order_splits, ["order_id"], "inner").select(
        *ITEM_KEY, *INTERACTION_KEY, "split"
    )


def with_novelty(purchases: DataFrame) -> DataFrame:
    """Flag holdout rows as ``new_to_customer`` if the customer-product pair is not in training."""
    purchases = materialize(purchases)
    train = purchases.filter(col("split") == TRAIN)
    train_pairs = (
        train.select(*INTERACTION_KEY)
        .distinct()
        .withColumn("new_to_customer", lit(False))
    )
    holdout = lookup(
        purchases.filter(col("split") == HOLDOUT), train_pairs, INTERACTION_KEY
    )
    return union_by_name([train, holdout.fillna({"new_to_customer": True})])


def summarise_purchase_history(
    bought: DataFrame, categories: DataFrame, max_products: int = 5
) -> DataFrame:
    """Count catalogued products per customer and list categories for the first ``max_products``."""
    products = materialize(
        bought.groupBy(*INTERACTION_KEY)
        .agg(F.min(PURCHASED_AT).alias("first_bought_at"))
        .join(categories.select("product_id", "category"), "product_id", "left")
    )
    product_counts = products.groupBy(CUSTOMER_KEY).agg(
        count("category").alias("catalogued_products")
    )
    catalogued = products.filter(col("category").isNotNull())
    sorted_categories = sort_array(collect_list(struct("rank", "category")))["category"]
    category_lists = (
        top_n_per_group(
            catalogued, [CUSTOMER_KEY], ["first_bought_at", "product_id"], max_products
        )
        .groupBy(CUSTOMER_KEY)
        .agg(array_join(sorted_categories, ", ").alias("bought_categories"))
    )
    return product_counts.join(category_lists, CUSTOMER_KEY, "left").fillna(
        {"bought_categories": ""}
    )
