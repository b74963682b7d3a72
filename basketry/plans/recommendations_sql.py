"""Brute-force DuckDB SQL equivalents of the recommendation jobs that need no trained model."""

from basketry.plans.catalogue_sql import nearest_products_sql
from basketry.plans.purchases_sql import (
    HOLDOUT_LAST_ORDER,
    INTERACTION_MATRIX,
    PRODUCT_CATEGORIES,
)


def _content_candidates_sql(num_neighbours: int) -> str:
    """Return SQL for each customer's unpurchased neighbours of products in the ``bought`` table."""
    return f"""
SELECT * FROM (
    SELECT customer_unique_id, similar_product_id AS product_id,
           greatest(max(similarity), 0) AS content_score
    FROM bought JOIN ({nearest_products_sql(num_neighbours)}) USING (product_id)
    GROUP BY customer_unique_id, similar_product_id
) ANTI JOIN bought USING (customer_unique_id, product_id)
"""


def _rank_sql(score_column: str) -> str:
    return f"row_number() OVER (PARTITION BY customer_unique_id ORDER BY {score_column} DESC, product_id)"


CONTENT_RECOMMENDATIONS = f"""
WITH bought AS ({INTERACTION_MATRIX})
SELECT customer_unique_id, {_rank_sql("content_score")}::INT AS rank, product_id, category,
       content_score
FROM ({_content_candidates_sql(5)}) JOIN ({PRODUCT_CATEGORIES}) USING (product_id) QUALIFY rank <= 5
"""

POPULARITY_HYBRID = f"""
WITH bought AS ({INTERACTION_MATRIX}), popularity AS (
    SELECT product_id, count(*) / max(count(*)) OVER () AS cf_score,
           row_number() OVER (ORDER BY count(*) DESC, product_id) AS place
    FROM bought GROUP BY product_id
), places AS (
    -- Someone who bought n products finds ten others within the first n + 10 places.
    SELECT customer_unique_id, unnest(generate_series(1, count(*) + 10)) AS place
    FROM bought GROUP BY customer_unique_id
), popular AS (
    SELECT customer_unique_id, product_id, cf_score
    FROM places JOIN popularity USING (place)
    ANTI JOIN bought USING (customer_unique_id, product_id)
    QUALIFY {_rank_sql("cf_score")} <= 10
), blended AS (
    SELECT customer_unique_id, product_id, coalesce(cf_score, 0) AS cf,
           coalesce(content_score, 0) AS content,
           round(0.6 * cf + 0.4 * content, 10) AS hybrid_score
    FROM popular FULL JOIN ({_content_candidates_sql(5)}) USING (customer_unique_id, product_id)
)
SELECT customer_unique_id, {_rank_sql("hybrid_score")}::INT AS rank, product_id,
       coalesce(category, 'unknown') AS category, hybrid_score, cf AS cf_score,
       content AS content_score
FROM blended LEFT JOIN ({PRODUCT_CATEGORIES}) USING (product_id) QUALIFY rank <= 5
"""

CONTENT_HIT_RATE = f"""
WITH divided AS ({HOLDOUT_LAST_ORDER}), bought AS (
    SELECT DISTINCT customer_unique_id, product_id FROM divided WHERE split = 'train'
), recommended AS (
    SELECT *, {_rank_sql("content_score")} AS rank FROM ({_content_candidates_sql(10)}) QUALIFY rank <= 10
)
SELECT count(DISTINCT customer_unique_id) AS users,
       count(DISTINCT customer_unique_id) FILTER (WHERE rank IS NOT NULL) AS hits,
       hits / nullif(users, 0) AS hit_rate,
       (SELECT 10 / nullif(count(DISTINCT product_id), 0) FROM divided) AS random_baseline
FROM divided LEFT JOIN recommended USING (customer_unique_id, product_id) WHERE split = 'holdout'
"""
