"""Build bounded-size comparison tiles from hash buckets without enumerating candidate pairs.

Similar rows collide in many hash tables. Buckets with the same minimum id, their *leader*, are
therefore merged into one *group*, so a row is shuffled to a few groups instead of all its buckets.
Large groups are split into *slices*, and a *tile* is a pair of slices compared in one call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from basketry.frames import lookup

TILE_KEYS = ("leader", "low_slice", "high_slice")


def build_candidate_groups(df: DataFrame) -> DataFrame:
    """Return one row per ``leader`` and ``id`` sharing a bucket, with the matching ``tables``.

    ``df`` must have an ``id`` and ``keys``, one per hash table; other columns are passed through.
    """
    passthrough_cols = [name for name in df.columns if name != "keys"]
    entries = df.select(*passthrough_cols, posexplode("keys").alias("table", "key"))
    shared_buckets = (
        entries.groupBy("key")
        .agg(F.min("id").alias("leader"), F.max("id").alias("last"))
        .filter(col("leader") < col("last"))
        .drop("last")
    )
    members = lookup(entries, shared_buckets, ["key"], "inner").groupBy(
        "leader", *passthrough_cols
    )
    return members.agg(collect_set("table").alias("tables"))


def assign_slice(num_slices: Column, salt: int = 0) -> Column:
    """Hash a member to one of ``num_slices`` slices; the split varies by group and ``salt``."""
    return pmod(xxhash64("leader", "id", lit(salt)), num_slices)


def in_tiles(members: DataFrame, own: Column, partners: Column) -> DataFrame:
    """Replicate members to tiles pairing their ``own`` slice with the first ``partners`` slices."""
    paired = members.withColumn("slice", own)
    paired = paired.withColumn("partner", explode(sequence(lit(0), partners - 1)))
    keys = {
        "low_slice": least("slice", "partner"),
        "high_slice": greatest("slice", "partner"),
    }
    return paired.withColumns(keys).drop("partner")
