"""LLM prompts for explaining recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string

from basketry.sources.schemas import CUSTOMER_KEY

EXPLANATIONS_PER_CUSTOMER = 3

PROMPT_TEMPLATE = """\
A shop has picked a product for one of its customers. This is what it knows:

Customer segment: %s
Products they previously bought (categories): %s
Recommended product category: %s

In one or two sentences addressed to the customer, give a brief, friendly explanation of it."""


def build_prompts(
    recommendations: DataFrame, segments: DataFrame, histories: DataFrame
) -> DataFrame:
    """Build one prompt per recommendation from the customer's segment and first purchased categories."""
    context_cols = ["segment_name", "bought_categories"]
    return (
        recommendations.join(
            segments.select(CUSTOMER_KEY, "segment_name"), CUSTOMER_KEY
        )
        .join(histories, CUSTOMER_KEY)
        .select(CUSTOMER_KEY, "rank", "product_id", "category", *context_cols)
        .withColumn("prompt", format_string(PROMPT_TEMPLATE, *context_cols, "category"))
    )
