"""DuckDB reference queries for the streaming aggregates once all input has been processed."""

from basketry.plans.features_sql import CUSTOMER_FEATURES
from basketry.plans.purchases_sql import CUSTOMER_ORDERS
from basketry.plans.sentiment_sql import STAR_SCORE

CUSTOMER_RFM = f"""
SELECT customer_unique_id, last_purchase_at, recency, frequency, monetary, avg_order_value
FROM ({CUSTOMER_FEATURES}) JOIN (
    SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase_at
    FROM ({CUSTOMER_ORDERS}) GROUP BY ALL
) USING (customer_unique_id)
"""

WEEKLY_REVIEW_SCORES = f"""
SELECT date_trunc('week', review_answer_timestamp)::DATE AS week_start, count(*) AS reviews,
       count({STAR_SCORE}) AS scored_reviews, avg({STAR_SCORE}) AS avg_score,
       count(review_comment_message) AS reviews_with_text
FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_answer_timestamp IS NOT NULL GROUP BY ALL
"""
