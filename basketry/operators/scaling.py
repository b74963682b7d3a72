"""Feature standardisation to zero mean and unit population standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_if,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
)


def _fill_null_with_zero(name: str) -> Column:
    return coalesce(F.col(name).cast("double"), lit(0.0))


@dataclass(frozen=True)
class Scaling:
    """Per-column z-score parameters. Nulls are treated as 0, and constant columns scale to 0.

    Spark ML's StandardScaler uses the sample standard deviation instead, and needs a vector column.
    """

    names: list[str]
    means: list[float]
    deviations: list[float]
    rows: int

    @classmethod
    def fit(cls, df: DataFrame, feature_names: Sequence[str]) -> Scaling:
        """Compute each column's mean and standard deviation in a single pass."""
        cols = [_fill_null_with_zero(name) for name in feature_names]
        # Floating-point error can give a constant column a nonzero stddev, so compare min and max.
        stddevs = [
            when(F.min(col) < F.max(col), stddev_pop(col)).otherwise(0.0)
            for col in cols
        ]
        means = [coalesce(avg(col), lit(0.0)) for col in cols]
        stats = df.agg(array(*means), array(*stddevs), count("*")).first()
        return cls(list(feature_names), *stats)

    def columns(self) -> list[Column]:
        """Return the standardised columns, each named after its source with a ``_z`` suffix."""
        return [
            (
                (_fill_null_with_zero(name) - mean) / stddev if stddev else lit(0.0)
            ).alias(f"{name}_z")
            for name, mean, stddev in zip(self.names, self.means, self.deviations)
        ]

    def report(self, df: DataFrame) -> DataFrame:
        """Report each feature's null count before scaling and its mean and stddev after scaling."""
        feature_stats = [
            struct(
                lit(name).alias("feature"),
                count_if(F.col(name).isNull()).alias("null_count"),
                avg(f"{name}_z").alias("scaled_mean"),
                stddev_pop(f"{name}_z").alias("scaled_deviation"),
            )
            for name in self.names
        ]
        scaled = df.select(*self.names, *self.columns())
        return scaled.agg(array(*feature_stats).alias("checks")).select(
            inline("checks")
        )
