"""Resolve and upsert the latest versions of orders and other records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    pmod,
    rank,
    shiftright,
    struct,
    when,
    xxhash64,
)

from basketry.frames import union_by_name
from basketry.operators.ranking import top_n_per_group
from basketry.sources.schemas import SOURCE_TABLES

ORDER_COLUMNS = SOURCE_TABLES["shop_orders"].names

# Versions are compared on these columns, in this order; larger values are newer.
_LINEAGE_FIELDS = {
    "exported_at": "timestamp_ntz",
    "source_file_id": "bigint",
    "record_no": "int",
}

# Maximum number of words in the Bloom filter of incoming keys, which bounds its broadcast size.
_FILTER_WORDS = 2**19


def snapshot_to_order_rows(orders: DataFrame) -> DataFrame:
    """Convert snapshot orders to the order table schema; any incoming version supersedes them."""
    null_lineage = [
        lit(None).cast(dtype).alias(name) for name, dtype in _LINEAGE_FIELDS.items()
    ]
    return orders.select(
        *ORDER_COLUMNS, lit("kept").alias("change_type"), *null_lineage
    )


def get_latest_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest update for each order, unless the target row is at least as recent.

    Rows retain their lineage, so applying files is idempotent and order-independent.
    ``change_type`` is 'updated' for orders present in the snapshot and 'inserted' otherwise.
    """
    updates = updates.withColumnRenamed("file_id", "source_file_id")
    latest_updates = top_n_per_group(
        updates, ["order_id"], [desc(name) for name in _LINEAGE_FIELDS], 1
    )
    target_lineage = target.select(
        "order_id",
        (col("change_type") != "inserted").alias("in_snapshot"),
        when(col("source_file_id").isNotNull(), struct(*_LINEAGE_FIELDS)).alias(
            "stored_origin"
        ),
    )
    change_type = when(col("in_snapshot"), "updated").otherwise("inserted")
    return (
        latest_updates.join(target_lineage, "order_id", "left")
        .filter(
            col("stored_origin").isNull()
            | (struct(*_LINEAGE_FIELDS) > col("stored_origin"))
        )
        .select(*ORDER_COLUMNS, change_type.alias("change_type"), *_LINEAGE_FIELDS)
    )


def upsert_versions(
    target: DataFrame, updates: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the full table with each key's latest version replacing all its earlier rows.

    ``target`` is a snapshot or previous result. Only rows that may match an update are shuffled.
    """
    unchanged, candidates = _split_by_bloom_filter(target, updates, keys)
    versions = union_by_name(
        [candidates, updates.withColumnRenamed("file_id", "source_file_id")]
    )
    version_rank = rank().over(
        Window.partitionBy(*keys).orderBy(*map(desc, _LINEAGE_FIELDS))
    )
    return union_by_name(
        [
            unchanged,
            versions.withColumn("age", version_rank)
            .filter(col("age") == 1)
            .drop("age"),
        ]
    )


def _split_by_bloom_filter(
    target: DataFrame, updates: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split target rows into non-matches and possible matches by a Bloom filter of update keys."""
    key_hash = xxhash64(*[col(key).cast("string") for key in keys])

    def bit_mask(shift: int) -> Column:
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_index)

    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    mask = bit_mask(40).bitwiseOR(bit_mask(46)).bitwiseOR(bit_mask(52))
    bloom_filter = updates.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    joined = target.join(
        broadcast(bloom_filter), word_index == col("filter_word"), "left"
    )
    might_match = col("filter_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        joined.filter(condition).select(*target.columns)
        for condition in (~might_match, might_match)
    )
