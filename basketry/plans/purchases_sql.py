"""DuckDB SQL equivalents of the purchase jobs, run against the source tables."""

CUSTOMER_ORDERS = """
SELECT shop_orders.*, customer_unique_id
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL
"""

PRODUCT_CATEGORIES = """
SELECT products.*, coalesce(product_category_name_english, 'unknown') AS category
FROM products LEFT JOIN category_translation USING (product_category_name)
"""

PURCHASE_INTERACTIONS = f"""
SELECT order_id, order_item_id, product_id, price, customer_id, customer_unique_id,
       order_purchase_timestamp
FROM (SELECT DISTINCT * FROM order_items) JOIN ({CUSTOMER_ORDERS}) USING (order_id)
"""

INTERACTION_MATRIX = f"""
SELECT customer_unique_id, product_id, count(*) AS purchases
FROM ({PURCHASE_INTERACTIONS}) GROUP BY ALL
"""

INTERACTION_STATS = f"""
SELECT *, 1 - pairs / nullif(users::DOUBLE * product_count, 0) AS sparsity,
       10 / nullif(product_count, 0) AS random_hit_rate
FROM (
    SELECT coalesce(sum(purchases), 0)::BIGINT AS interactions,
           count(DISTINCT customer_unique_id) AS users,
           count(DISTINCT product_id) AS product_count, count(*) AS pairs
    FROM ({INTERACTION_MATRIX})
)
"""

REPEAT_BUYERS = f"""
SELECT customer_unique_id, count(DISTINCT order_id) AS order_count,
       first(order_id ORDER BY order_purchase_timestamp DESC, order_id DESC) AS last_order_id,
       max(order_purchase_timestamp) AS last_purchase_at
FROM ({PURCHASE_INTERACTIONS}) GROUP BY customer_unique_id HAVING order_count >= 2
"""

TOP_BUYERS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, customer_unique_id)::INT AS rank,
       customer_unique_id, count(*) AS purchases
FROM ({PURCHASE_INTERACTIONS}) GROUP BY customer_unique_id QUALIFY rank <= 3
"""

HOLDOUT_LAST_ORDER = f"""
WITH marked AS (
    SELECT order_id, order_item_id, customer_unique_id, product_id,
           if(order_id = last_order_id, 'holdout', 'train') AS split
    FROM ({PURCHASE_INTERACTIONS}) LEFT JOIN ({REPEAT_BUYERS}) USING (customer_unique_id)
)
SELECT *, CASE WHEN split = 'holdout'
               THEN bool_and(split = 'holdout') OVER (PARTITION BY customer_unique_id, product_id)
          END AS new_to_customer
FROM marked
"""

PURCHASED_CATEGORIES = f"""
WITH firsts AS (
    SELECT customer_unique_id, product_id, min(order_purchase_timestamp) AS first_bought_at
    FROM ({PURCHASE_INTERACTIONS}) GROUP BY ALL
), listed AS (
    SELECT customer_unique_id, count(category) AS catalogued_products,
           list(category ORDER BY first_bought_at, product_id)
               FILTER (WHERE category IS NOT NULL) AS categories
    FROM firsts LEFT JOIN ({PRODUCT_CATEGORIES}) USING (product_id) GROUP BY customer_unique_id
)
SELECT customer_unique_id, catalogued_products,
       coalesce(array_to_string(categories[1:5], ', '), '') AS bought_categories
FROM listed
"""
