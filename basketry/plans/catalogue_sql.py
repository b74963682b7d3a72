"""DuckDB reference queries for the catalogue jobs. Similarity is computed by brute force."""

from basketry.operators.catalogue import CONTENT_FEATURES, VECTOR_COLUMNS
from basketry.plans.features_sql import standardise_sql
from basketry.plans.purchases_sql import PRODUCT_CATEGORIES

CATEGORY_CODES = f"""
SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS category_code,
       count(*) AS product_count
FROM ({PRODUCT_CATEGORIES}) GROUP BY category
"""

_SCALED = [
    f"{standardise_sql(f'coalesce({raw}, 0)')} AS {name}_z"
    for name, raw in CONTENT_FEATURES.items()
]

PRODUCT_VECTORS = f"""
SELECT product_id, category, {", ".join(_SCALED)}
FROM ({PRODUCT_CATEGORIES}) JOIN ({CATEGORY_CODES}) USING (category)
"""


def nearest_products_sql(top_n: int) -> str:
    """Build the query for each product's ``top_n`` nearest neighbours, excluding itself."""
    return f"""
WITH vectors AS (
    SELECT product_id, category, [{", ".join(VECTOR_COLUMNS)}] AS v,
           sqrt(list_dot_product(v, v)) AS length
    FROM ({PRODUCT_VECTORS})
), pairs AS (
    SELECT a.product_id, b.product_id AS similar_product_id, b.category,
           round(coalesce(list_dot_product(a.v, b.v) / nullif(a.length * b.length, 0), 0), 9)
               AS similarity
    FROM vectors a JOIN vectors b ON a.product_id <> b.product_id
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, similar_product_id)::INT
           AS rank,
       similar_product_id, category, similarity
FROM pairs QUALIFY rank <= {top_n}
"""


SIMILAR_PRODUCTS = nearest_products_sql(5)
