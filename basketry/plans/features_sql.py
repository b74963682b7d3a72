"""DuckDB SQL equivalents of the feature jobs, run against the source tables."""

from basketry.operators.features import PURCHASE_FEATURES
from basketry.plans.exploration_sql import ORDER_LINES_WITH_REVIEWS, WIDE_ORDER_TABLE
from basketry.plans.purchases_sql import CUSTOMER_ORDERS
from basketry.plans.sentiment_sql import STAR_SCORE

_LATEST_PURCHASE_AT = "(SELECT max(order_purchase_timestamp) FROM shop_orders)"
_CALENDAR_DAYS = "date_diff('day', {start}::DATE, {end}::DATE)"
_ELAPSED_DAYS = "floor((epoch_us({end}) - epoch_us({start})) / 86400e6)"
_DELIVERY_DELAY_COLUMNS = {
    "start": "order_estimated_delivery_date",
    "end": "order_delivered_customer_date",
}


def _features_as_of_sql(
    as_of_dates_sql: str, answered: str = "true", delivered: str = "true"
) -> str:
    return f"""
WITH counting AS (
    SELECT * FROM ({CUSTOMER_ORDERS}) JOIN ({as_of_dates_sql}) ON order_purchase_timestamp::DATE <= as_of
), of_orders AS (
    SELECT as_of, customer_unique_id, count(*) AS frequency,
           max(order_purchase_timestamp)::DATE AS last_day,
           avg({_CALENDAR_DAYS.format(**_DELIVERY_DELAY_COLUMNS)}) FILTER (WHERE {delivered}) AS delay
    FROM counting GROUP BY as_of, customer_unique_id
), of_items AS (
    SELECT as_of, customer_unique_id, sum(price::DECIMAL(18, 2))::DOUBLE AS spend,
           count(DISTINCT product_id) AS breadth
    FROM counting JOIN (SELECT DISTINCT * FROM order_items) USING (order_id) GROUP BY ALL
), of_reviews AS (
    SELECT as_of, customer_unique_id, avg({STAR_SCORE}) AS score
    FROM counting JOIN (SELECT DISTINCT * FROM order_reviews) USING (order_id)
    WHERE {answered} GROUP BY ALL
)
SELECT as_of, customer_unique_id, date_diff('day', last_day, as_of)::INT AS recency, frequency,
       coalesce(spend, 0) AS monetary, monetary / frequency AS avg_order_value,
       coalesce(breadth, 0) AS num_products, coalesce(score, 0) AS avg_review_score,
       coalesce(delay, 0) AS delivery_diff
FROM of_orders
LEFT JOIN of_items USING (as_of, customer_unique_id)
LEFT JOIN of_reviews USING (as_of, customer_unique_id)
"""


def _joined_row_features_sql(joined_rows_sql: str, day_diff_template: str) -> str:
    return f"""
SELECT customer_unique_id,
       {day_diff_template.format(start="max(order_purchase_timestamp)", end=_LATEST_PURCHASE_AT)}::INT AS recency,
       count(DISTINCT order_id) AS frequency,
       coalesce(sum(price::DECIMAL(18, 2)), 0)::DOUBLE AS monetary,
       monetary / frequency AS avg_order_value, count(DISTINCT product_id) AS num_products,
       coalesce(avg(review_score), 0) AS avg_review_score,
       coalesce(avg({day_diff_template.format(**_DELIVERY_DELAY_COLUMNS)}), 0) AS delivery_diff
FROM ({joined_rows_sql}) WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
"""


def standardise_sql(column: str) -> str:
    """Return SQL for a column's z-score (population standard deviation), or 0 if it is constant."""
    z_score = f"({column} - avg({column}) OVER ()) / stddev_pop({column}) OVER ()"
    return f"if(min({column}) OVER () = max({column}) OVER (), 0, {z_score})"


CUSTOMER_FEATURES = f"""
SELECT * EXCLUDE (as_of) FROM ({_features_as_of_sql(f"SELECT {_LATEST_PURCHASE_AT}::DATE AS as_of")})
"""

FEATURE_SNAPSHOTS = _features_as_of_sql(
    """
    SELECT DISTINCT last_day(date_trunc('quarter', order_purchase_timestamp) + INTERVAL 2 MONTH)
        AS as_of
    FROM shop_orders
    """,
    answered="review_answer_timestamp::DATE <= as_of",
    delivered="order_delivered_customer_date::DATE <= as_of",
)

NOTEBOOK_FEATURES = _joined_row_features_sql(WIDE_ORDER_TABLE, _CALENDAR_DAYS)
WEEKLY_FEATURES = _joined_row_features_sql(ORDER_LINES_WITH_REVIEWS, _ELAPSED_DAYS)

SCALED_FEATURES = f"""
SELECT customer_unique_id,
       {", ".join(f"{standardise_sql(name)} AS {name}_z" for name in PURCHASE_FEATURES)}
FROM ({CUSTOMER_FEATURES})
"""
