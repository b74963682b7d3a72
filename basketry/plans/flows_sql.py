"""DuckDB SQL for the row counts reported by the weekly run, computed from the source tables."""

from basketry.plans.purchases_sql import INTERACTION_MATRIX, CUSTOMER_ORDERS

WEEKLY_OUTPUT_ROWS = f"""
WITH owned AS ({CUSTOMER_ORDERS}), matrix AS ({INTERACTION_MATRIX})
SELECT 'features' AS output_name, count(DISTINCT customer_unique_id) AS row_count FROM owned
UNION ALL SELECT 'segments', count(DISTINCT customer_unique_id) FROM owned
UNION ALL SELECT 'interactions', count(*) FROM matrix
UNION ALL SELECT 'customer_factors', count(DISTINCT customer_unique_id) FROM matrix
UNION ALL SELECT 'product_factors', count(DISTINCT product_id) FROM matrix
UNION ALL SELECT 'product_vectors', count(*) FROM products
"""
