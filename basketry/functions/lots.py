"""Deterministic random values derived from a row's key and a seed, independent of partitioning."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

SEED = 42
RANDOM_BUCKETS = 2**12


def hash_uniform(keys: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Hash the keys to a uniform value in [0, 1); different salts give independent values."""
    hashed = xxhash64(lit(f"{salt}:{seed}"), *keys)
    return shiftrightunsigned(hashed, 11) / float(2**53)


def uniform_bucket(uniform_value: Column) -> Column:
    """Map a uniform value to one of ``RANDOM_BUCKETS`` equal-width buckets, preserving order."""
    return floor(uniform_value * RANDOM_BUCKETS)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def hash_uniform_matrix(hashes: np.ndarray, count: int, draw: int = 0) -> np.ndarray:
    """Generate ``count`` uniform values in (0, 1) per 64-bit hash, for use inside a task.

    Each ``draw`` index gives a different set of values.
    """
    salts = splitmix64(np.arange(draw * count, (draw + 1) * count, dtype=np.uint64))
    return (
        (splitmix64(hashes.view(np.uint64)[:, None] ^ salts) >> np.uint64(12)) + 0.5
    ) / 2**52
