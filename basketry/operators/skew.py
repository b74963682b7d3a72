"""Skew-aware joins and per-key transformations.

Hot keys are detected by sampling, which affects only the partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from basketry.frames import create_literal_df, union_by_name
from basketry.functions.lots import SEED

ROWS_PER_SALT_BUCKET = 200_000

_SAMPLES_PER_SALT_BUCKET = 100
_MAX_SALTED_KEYS = 4096


def estimate_salt_buckets(
    dfs: Sequence[DataFrame], key: str, rows_per_slice: int = ROWS_PER_SALT_BUCKET
) -> list[Row]:
    """Estimate how many salt buckets (``slices``) each hot key needs in each DataFrame.

    Returns at most ``_MAX_SALTED_KEYS`` keys, most skewed first.
    """
    sample_fraction = min(_SAMPLES_PER_SALT_BUCKET / rows_per_slice, 1.0)

    def estimate_bucket_count(table_index: int) -> Column:
        estimated_rows = count_if(col("table") == table_index) / sample_fraction
        return greatest(ceil(estimated_rows / rows_per_slice), lit(1))

    sampled_df = union_by_name(
        df.select(key, lit(index).alias("table")).sample(sample_fraction, SEED)
        for index, df in enumerate(dfs)
    )
    return (
        sampled_df.groupBy(key)
        .agg(array(*map(estimate_bucket_count, range(len(dfs)))).alias("slices"))
        .filter(array_max("slices") > 1)
        .orderBy(array_max("slices").desc())
        .limit(_MAX_SALTED_KEYS)
        .collect()
    )


def hot_keys(
    df: DataFrame, key: str, rows_per_slice: int = ROWS_PER_SALT_BUCKET
) -> list:
    """Return the key values estimated to have too many rows for a single task."""
    return [
        key_value for key_value, _ in estimate_salt_buckets([df], key, rows_per_slice)
    ]


def apply_per_key(
    df: DataFrame,
    key: str,
    hot_key_values: list,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a per-key ``transform`` with as few shuffles as the skew allows.

    ``transform`` must not combine rows with different keys. Non-skewed keys are repartitioned
    once, so later steps need no shuffle. Hot keys skip that repartition, so each step can reduce
    their rows before shuffling them.
    """
    if not hot_key_values:
        return transform(df.repartition(key))
    is_hot = col(key).isin(hot_key_values).eqNullSafe(True)
    return transform(df.filter(~is_hot).repartition(key)).union(
        transform(df.filter(is_hot))
    )


def left_join_all(
    parent_df: DataFrame,
    child_dfs: Sequence[DataFrame],
    key: str,
    salt_buckets: list[Row],
) -> DataFrame:
    """Left join each child to the parent on ``key``, salting the hot keys.

    Equivalent to chaining ``join(child_df, key, "left")``. The join key must be the only column
    shared between tables.

    Adaptive query execution cannot split the right side of a left join or joins chained on one
    key. Each child's hot-key rows are therefore split into salt buckets, and every combination of
    one bucket per child is joined separately. ``salt_buckets`` is the result of
    ``estimate_salt_buckets`` for the children.
    """
    if not salt_buckets:
        for child_df in child_dfs:
            parent_df = parent_df.join(child_df, key, "left")
        return parent_df

    ddl = f"{key} {parent_df.schema[key].dataType.simpleString()}, slices array<bigint>"
    buckets_df = broadcast(create_literal_df(parent_df.sparkSession, salt_buckets, ddl))
    bucket_counts = [coalesce(col("slices")[i], lit(1)) for i in range(len(child_dfs))]
    salt_cols = [f"slice_{i}" for i in range(len(child_dfs))]

    def add_salt_columns(df: DataFrame, split_col: str | None = None) -> DataFrame:
        salted_df = df.join(buckets_df, key, "left")
        for salt_col, num_buckets in zip(salt_cols, bucket_counts):
            if salt_col == split_col:
                salted_df = _with_round_robin_salt(salted_df, salt_col, num_buckets)
            else:
                salted_df = salted_df.withColumn(
                    salt_col, explode(sequence(lit(0), num_buckets - 1))
                )
        return salted_df

    joined_df = add_salt_columns(parent_df)
    for child_df, salt_col, num_buckets in zip(child_dfs, salt_cols, bucket_counts):
        salted_child_df = (
            add_salt_columns(child_df, salt_col)
            .drop("slices")
            .withColumn("matched", lit(True))
        )
        # A key salted in this child always has matches, so an empty bucket must not add null rows.
        joined_df = joined_df.join(salted_child_df, [key, *salt_cols], "left").filter(
            col("matched") | (num_buckets == 1)
        )
        joined_df = joined_df.drop("matched")
    return joined_df.drop("slices", *salt_cols)


def _with_round_robin_salt(
    df: DataFrame, salt_col: str, num_buckets: Column
) -> DataFrame:
    """Add a round-robin salt column with values from 0 to ``num_buckets`` - 1.

    Unlike hashing, this also spreads duplicate rows. Partitions are sorted first so that a retried
    task assigns the same salts.
    """
    row_index = monotonically_increasing_id() + spark_partition_id()
    return df.sortWithinPartitions(*df.columns).withColumn(
        salt_col, row_index % num_buckets
    )
