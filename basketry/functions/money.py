"""Represent money as integer cents, so sums are exact regardless of summation order."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, rint


def to_cents(amount_col: str) -> Column:
    """Convert an amount with at most two decimal places to integer cents; null becomes 0."""
    return coalesce(rint(col(amount_col) * 100).cast("bigint"), lit(0))


def from_cents(cents: Column) -> Column:
    """Convert integer cents to an exact amount with two decimal places."""
    return (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)")
