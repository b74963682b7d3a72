"""Fixed-size sampling for fitting models and indexes."""

from pyspark.sql import Column, DataFrame


def bottom_k_sample(df: DataFrame, sample_key: Column, size: int) -> DataFrame:
    """Return up to ``size`` rows with the lowest ``sample_key``, which must be uniform on [0, 1).

    Rows with high keys are filtered out map-side, so the sort input does not grow with the data.
    """
    return df.filter(sample_key * df.count() < 2 * size).orderBy(sample_key).limit(size)
