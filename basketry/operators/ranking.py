"""Ranking and row numbering without shuffling a large group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

SortOrder = Sequence[Column | str]


def top_n_rows(
    df: DataFrame, order_by: SortOrder, n: int, rank_column: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(row_number.alias(rank_column), *df.columns)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a one-based ``rank``.

    Spark applies the limit in each task before the shuffle, so large groups are pruned early.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(col("rank") <= n)


def compute_bucket_offsets(
    bucketed: DataFrame, group_keys: Sequence[str], weight: Column
) -> DataFrame:
    """Compute the ``size``, starting ``offset`` and group ``total`` per group and ``bucket``.

    A group must have far fewer buckets than rows, since a single task sorts its buckets.
    """
    group_window = Window.partitionBy(*group_keys)
    return (
        bucketed.groupBy(*group_keys, "bucket")
        .agg(F.sum(weight).alias("size"))
        .withColumn(
            "offset", F.sum("size").over(group_window.orderBy("bucket")) - col("size")
        )
        .withColumn("total", F.sum("size").over(group_window))
    )


def with_positions(
    df: DataFrame,
    bucket: Column,
    order_by: SortOrder,
    group_keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group and the group's ``total`` row count.

    Rows are ordered by ``bucket``, then ``order_by``. They are sorted only within buckets and offset
    using ``compute_bucket_offsets``. With a ``weight`` column, each row counts as that many rows.
    """
    row_weight = col(weight) if weight else lit(1)
    bucketed = df.withColumn("bucket", coalesce(bucket, lit(0)))
    running_window = (
        Window.partitionBy(*group_keys, "bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.withColumn(
            "in_bucket", F.sum(row_weight).over(running_window) - row_weight
        )
        .join(
            compute_bucket_offsets(bucketed, group_keys, row_weight),
            [*group_keys, "bucket"],
        )
        .select(
            *df.columns, (col("offset") + col("in_bucket")).alias("position"), "total"
        )
    )
