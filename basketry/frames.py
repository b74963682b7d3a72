"""General DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it starts no Python task."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a table already partitioned by the join keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A plain join would reuse the partitioning of ``table`` from an earlier aggregation or join and
    process the hot key in one task; packing the join keys into a struct prevents that. ``table``
    must not have null keys.
    """
    value_cols = [name for name in table.columns if name not in keys]
    packed = table.select(struct(*keys).alias("packed_key"), *value_cols)
    return rows.join(packed, struct(*keys) == col("packed_key"), how).drop("packed_key")
