"""Stratified assignment of customers to A/B test arms."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, when

from basketry.functions.lots import SEED, hash_uniform, uniform_bucket
from basketry.operators.ranking import with_positions
from basketry.sources.schemas import CUSTOMER_KEY

CONTROL = "control"
TREATMENT = "treatment"


def assign_arms(customers: DataFrame, stratum_col: str, seed: int = SEED) -> DataFrame:
    """Add an ``arm`` column; arm sizes differ by at most one customer within each stratum.

    Customers alternate between arms in a seeded random order. The starting arm is also randomised,
    so the extra customer in an odd-sized stratum is equally likely to get either arm.
    """
    sort_key = hash_uniform([CUSTOMER_KEY], "arm", seed)
    ranked = with_positions(
        customers, uniform_bucket(sort_key), [sort_key, CUSTOMER_KEY], [stratum_col]
    )
    shifted_position = col("position") + floor(
        2 * hash_uniform([stratum_col], "first arm", seed)
    )
    arm = when(shifted_position % 2 == 0, CONTROL).otherwise(TREATMENT)
    return ranked.select(*customers.columns, arm.alias("arm"))
