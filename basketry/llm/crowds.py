"""Salt skewed rows that hash partitioning would otherwise send to a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from basketry.session import materialize, shuffle_partitions


def salt_skewed_rows(
    df: DataFrame, is_skewed: Column, salt_col: str, num_salts: int
) -> DataFrame:
    """Set ``salt_col`` to a value in [0, ``num_salts``) for rows matching ``is_skewed``.

    The salt is a hash of the whole row, and duplicates get subsequent salts round-robin.
    Duplicates are counted map-side and expanded after repartitioning, so they never concentrate in
    one task and the result is independent of row order. ``is_skewed`` must not be null.
    """
    copies = col("count")
    offset = col("turn")
    modulus = lit(num_salts)
    base_salt = pmod(xxhash64(col("row").cast("string")), modulus)
    salt = ((base_salt + offset) % modulus).cast(df.schema[salt_col].dataType)
    row_counts = (
        df.filter(is_skewed).select(struct("*").alias("row")).groupBy("row").count()
    )
    salted = (
        materialize(row_counts)
        .withColumn("turn", explode(sequence(lit(1), least(copies, modulus))))
        .withColumn("row", col("row").withField(salt_col, salt))
        .repartition(shuffle_partitions(df.sparkSession), col("row")[salt_col])
        .withColumn("copy", explode(sequence(offset, copies, modulus)))
        .select("row.*")
    )
    return df.filter(~is_skewed).union(salted)
