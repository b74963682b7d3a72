"""DuckDB reference SQL for the streaming recommendations after all input has been processed."""

from basketry.plans.recommendations_sql import CONTENT_RECOMMENDATIONS

CURRENT_CONTENT_RECOMMENDATIONS = (
    f"SELECT * EXCLUDE (category) FROM ({CONTENT_RECOMMENDATIONS})"
)
