"""Distributed summation of fixed-size arrays, used for the clustering passes over the data."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Partial sums with at most this many cells across all partitions are collected without a shuffle.
MAX_FETCHED_CELLS = 2**18


def split_into_chunks(rows: np.ndarray, size: int) -> list[np.ndarray]:
    """Split rows into chunks of at most ``size`` so intermediate results fit in the CPU cache."""
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def sum_over_rows(
    points: DataFrame,
    aggregate_chunk: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
    chunk_size: int = 4096,
) -> np.ndarray:
    """Apply ``aggregate_chunk`` to matrix chunks of a DataFrame of doubles and sum the results.

    Each task keeps one running sum of ``shape``. With many tasks, these are reduced element-wise on
    the cluster, so the data collected to the driver is bounded regardless of row or task count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack([column.to_numpy() for column in batch.columns])
            for chunk in split_into_chunks(rows, chunk_size):
                total += aggregate_chunk(chunk)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    sums = points.mapInArrow(sum_partition, "cell bigint, value double")
    result = np.zeros(shape)
    if points.rdd.getNumPartitions() * result.size > MAX_FETCHED_CELLS:
        sums = sums.groupBy("cell").agg(F.sum("value").alias("value"))
    collected = sums.toArrow()
    np.add.at(
        result.ravel(), collected["cell"].to_numpy(), collected["value"].to_numpy()
    )
    return result
