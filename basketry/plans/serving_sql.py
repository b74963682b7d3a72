"""DuckDB reference queries over the source tables for the serving jobs that need no model."""

from basketry.plans.purchases_sql import CUSTOMER_ORDERS

UNKNOWN_CUSTOMER_IDS = f"""
SELECT asked.customer_id, count(DISTINCT request_id) AS requests,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM api_requests asked ANTI JOIN ({CUSTOMER_ORDERS}) ON asked.customer_id = customer_unique_id
GROUP BY asked.customer_id
"""
