"""Tests for upserting a small batch of incoming rows into a large target table."""

from collections import Counter
from datetime import datetime

from pyspark.sql.functions import col, spark_partition_id

from basketry.frames import create_literal_df
from basketry.operators import order_versions
from basketry.operators.order_versions import upsert_versions
from basketry.session import materialize
from basketry.sources.store import Store

VERSION_SCHEMA = (
    "id bigint, value string, exported_at timestamp_ntz, file_id bigint, record_no int"
)


def make_versions_df(spark, *versions):
    records = [
        (key, value, datetime(2024, 1, day), day, 1) for key, value, day in versions
    ]
    return create_literal_df(spark, records, VERSION_SCHEMA)


def test_rows_without_updates_stay_in_their_partition(spark):
    partition_id = spark_partition_id().cast("string")
    target_df = materialize(
        spark.range(0, 9000, 1, 3).withColumn("value", partition_id)
    )
    result_df = materialize(
        upsert_versions(
            target_df, make_versions_df(spark, (7, "new", 1), (-1, "new", 1)), ["id"]
        )
    )
    assert result_df.count() == 9001
    assert result_df.filter(col("value") == partition_id).count() == 8999


def test_saturated_filter_preserves_duplicates_and_applies_only_latest_version(
    spark, monkeypatch
):
    monkeypatch.setattr(order_versions, "_FILTER_WORDS", 1)
    snapshot = [(key, "old") for key in (None, 1, 2)] * 2
    upserts = [(key, "new") for key in (None, 1, *range(10, 400))]
    target_df = create_literal_df(spark, snapshot, "id bigint, value string")
    target_df = materialize(
        upsert_versions(
            target_df, make_versions_df(spark, *[(*row, 5) for row in upserts]), ["id"]
        )
    )
    target_df = upsert_versions(
        target_df, make_versions_df(spark, (1, "late", 2)), ["id"]
    )
    row_counts = Counter(map(tuple, target_df.select("id", "value").collect()))
    assert row_counts == Counter([*upserts, (2, "old"), (2, "old")])


def test_store_defaults_to_zstd_unless_session_sets_codec(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    df = spark.range(0, 5, 1, 1)
    assert store.replace(df).inputFiles()[0].endswith(".zstd.parquet")
    spark.conf.set("spark.sql.parquet.compression.codec", "snappy")
    try:
        assert store.replace(df).inputFiles()[0].endswith(".snappy.parquet")
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
