"""DuckDB reference queries for the exploration jobs, run against the source tables."""

from basketry.operators.profiling import FOREIGN_KEYS
from basketry.plans.sentiment_sql import STAR_SCORE
from basketry.sources.schemas import SOURCE_TABLES

TABLE_SHAPES = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, count(*) AS row_count, {len(schema)} AS column_count,
       {" + ".join(f"count(*) - count({name})" for name in schema.names)} AS null_cells,
       100 * null_cells / nullif(row_count * column_count, 0) AS pct_missing
FROM {table}
""" for table, schema in SOURCE_TABLES.items())

COLUMN_PROFILE = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS column_position,
       typeof(min({name})).lower().replace('integer', 'int').replace('varchar', 'string')
           AS data_type,
       count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count
FROM {table}
"""
    for table, schema in SOURCE_TABLES.items()
    for position, name in enumerate(schema.names, start=1)
)

KEY_INTEGRITY = "UNION ALL".join(f"""
SELECT '{child}.{key}' AS link, count(*) AS child_rows, count(*) - count({key}) AS null_keys,
       (SELECT count({key}) FROM {child} ANTI JOIN {parent} USING ({key})) AS orphan_rows,
       (SELECT count(*) FROM {parent} ANTI JOIN {child} USING ({key})) AS unused_parents,
       (SELECT coalesce(max(n), 0) FROM (SELECT count({key}) AS n FROM {child} GROUP BY {key}))
           AS max_children
FROM {child}
""" for child, key, parent in FOREIGN_KEYS)

REVIEW_SCORE_DISTRIBUTION = f"""
SELECT score AS review_score, count(*) AS reviews
FROM (SELECT {STAR_SCORE} AS score FROM order_reviews) GROUP BY score
"""

PAYMENT_TYPE_COUNTS = (
    "SELECT payment_type, count(*) AS payments FROM order_payments GROUP BY ALL"
)

TOP_CATEGORIES = """
SELECT row_number() OVER (ORDER BY product_count DESC, category)::INT AS rank, *
FROM (
    SELECT product_category_name_english AS category, count(*) AS product_count
    FROM products JOIN category_translation USING (product_category_name)
    WHERE category IS NOT NULL GROUP BY ALL
) QUALIFY rank <= 10
"""

ORDER_VALUES = """
SELECT order_id, count(*) AS item_count,
       coalesce(sum(price::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS order_value
FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
"""

ORDER_VALUE_SUMMARY = f"""
SELECT count(*) AS order_count, avg(v) AS mean_value, stddev_samp(v) AS stddev_value,
       min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (SELECT order_value::DOUBLE AS v FROM ({ORDER_VALUES}))
"""

ORDER_VALUE_HISTOGRAM = f"""
WITH placed AS (
    SELECT (order_value * 100)::BIGINT AS cents, 99 * (count(*) OVER () - 1) AS hundredths,
           row_number() OVER (ORDER BY order_value) - 1 AS place,
           lead((order_value * 100)::BIGINT) OVER (ORDER BY order_value) AS following
    FROM ({ORDER_VALUES})
), kept AS (
    SELECT cents FROM placed
    WHERE cents * 100 < (
        SELECT cents * 100 + coalesce(following - cents, 0) * (hundredths % 100)
        FROM placed WHERE place = hundredths // 100
    )
), bins AS (
    SELECT unnest(range(1, 51))::INT AS bin, low, high - low AS span
    FROM (
        SELECT min(cents) - if(min(cents) = max(cents), 50, 0) AS low,
               max(cents) + if(min(cents) = max(cents), 50, 0) AS high
        FROM kept HAVING count(*) > 0
    )
)
SELECT bin, (low + span * (bin - 1) / 50) / 100 AS bin_low,
       (low + span * bin / 50) / 100 AS bin_high, count(cents) AS order_count
FROM bins LEFT JOIN kept
    ON (cents - low) * 50 >= span * (bin - 1) AND ((cents - low) * 50 < span * bin OR bin = 50)
GROUP BY ALL
"""

_WIDE_ORDERS = f"""
SELECT * REPLACE ({STAR_SCORE} AS review_score)
FROM shop_orders
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN order_items USING (order_id)
{{payments}}
LEFT JOIN order_reviews USING (order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
"""
WIDE_ORDER_TABLE = _WIDE_ORDERS.format(
    payments="LEFT JOIN order_payments USING (order_id)"
)
ORDER_LINES_WITH_REVIEWS = _WIDE_ORDERS.format(payments="")

JOIN_INFLATION = """
WITH totals AS (
    SELECT 'items' AS join_variant, count(*) AS joined_rows, sum(price::DECIMAL(18, 2)) AS total
    FROM shop_orders LEFT JOIN (SELECT DISTINCT * FROM order_items) USING (order_id)
    UNION ALL
    SELECT 'weekly', count(*), sum(price::DECIMAL(18, 2))
    FROM shop_orders LEFT JOIN order_items USING (order_id) LEFT JOIN order_reviews USING (order_id)
    UNION ALL
    SELECT 'notebook', count(*), sum(price::DECIMAL(18, 2))
    FROM shop_orders LEFT JOIN order_items USING (order_id) LEFT JOIN order_reviews USING (order_id)
    LEFT JOIN order_payments USING (order_id)
)
SELECT join_variant, joined_rows, coalesce(total, 0)::DECIMAL(18, 2) AS total_price,
       total::DOUBLE / (SELECT nullif(total, 0)::DOUBLE FROM totals WHERE join_variant = 'items')
           AS inflation
FROM totals
"""

HEADLINE_FIGURES = """
SELECT (SELECT count(DISTINCT customer_unique_id) FROM shop_customers) AS unique_customers,
       (SELECT count(DISTINCT order_id) FROM shop_orders) AS unique_orders,
       (SELECT count(DISTINCT product_id) FROM products) AS unique_products,
       (SELECT count(DISTINCT seller_id) FROM sellers) AS unique_sellers,
       (SELECT min(order_purchase_timestamp)::DATE FROM shop_orders) AS first_order_date,
       (SELECT max(order_purchase_timestamp)::DATE FROM shop_orders) AS last_order_date,
       count(*) AS reviews, count(review_comment_message) AS reviews_with_text,
       100 * reviews_with_text / nullif(reviews, 0) AS text_pct
FROM order_reviews
"""
