"""Tests for running on a cluster: data skew, column pruning and the shared checkpoint directory."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, desc, lit, when, xxhash64

from basketry.frames import lookup
from basketry.operators import partial_sums
from basketry.operators.ranking import top_n_per_group
from basketry.operators.skew import (
    hot_keys,
    left_join_all,
    apply_per_key,
    estimate_salt_buckets,
)
from basketry.plans import exploration, purchases, recommendations, sentiment
from basketry.plans.recommendations_sql import POPULARITY_HYBRID
from basketry.session import (
    SKEW_DEFAULTS,
    build_session,
    new_scratch_path,
    shared_folder,
    staged_by,
)
from tests.support import assert_same_rows, physical_plan, rows, session_settings


@pytest.fixture
def as_if_large(spark):
    """Configure Spark to plan small test inputs as if they were large tables."""
    settings = {
        **SKEW_DEFAULTS,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, settings):
        yield


def make_skewed_df(spark, value_col, num_rows=30_000, hot=0):
    """Return a DataFrame in which the hot key accounts for a third of the rows."""
    key = when(col("id") % 3 == 0, hot).otherwise(col("id"))
    ids_df = spark.range(num_rows, numPartitions=16)
    return ids_df.select(key.alias("key"), xxhash64("id").alias(value_col))


def largest_task_share(df):
    partition_sizes = df.rdd.mapPartitions(
        lambda records: [sum(1 for _ in records)]
    ).collect()
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_mitigates_skew_unlike_plain_join(spark, as_if_large):
    skewed_df = make_skewed_df(spark, "value")
    counts_df = skewed_df.groupBy("key").count()
    assert largest_task_share(skewed_df.join(counts_df, "key")) > 0.3
    assert largest_task_share(lookup(skewed_df, counts_df, ["key"])) < 0.1


def test_left_joins_mitigate_skew_in_any_child_table(spark, as_if_large):
    parent_df = spark.range(30_000).toDF("key")
    duplicates_df = make_skewed_df(spark, "copy", hot=3).withColumn("copy", lit(1))
    child_dfs = [make_skewed_df(spark, "different"), duplicates_df]
    salt_buckets = estimate_salt_buckets(child_dfs, "key", rows_per_slice=300)
    assert (
        largest_task_share(left_join_all(parent_df, child_dfs, "key", salt_buckets))
        < 0.1
    )


@pytest.mark.parametrize("rows_per_slice", [1, 7, 10_000])
def test_salted_left_joins_match_plain_left_joins(spark, rows_per_slice):
    parent_df = spark.createDataFrame(
        [(0,), (0,), (1,), (3,), (99,), (None,)], "key bigint"
    )
    duplicates_df = make_skewed_df(spark, "copy", 30, hot=3).withColumn(
        "copy", lit(None).cast("int")
    )
    child_dfs = [
        make_skewed_df(spark, "first", 60),
        make_skewed_df(spark, "second", 45),
        duplicates_df,
    ]
    expected_df = parent_df
    for child_df in child_dfs:
        expected_df = expected_df.join(child_df, "key", "left")
    salt_buckets = estimate_salt_buckets(child_dfs, "key", rows_per_slice)
    assert_same_rows(
        left_join_all(parent_df, child_dfs, "key", salt_buckets), rows(expected_df)
    )


def test_apply_per_key_shuffles_regular_keys_once_and_keeps_hot_keys_distributed(
    spark, as_if_large
):
    def get_top_two(df):
        return top_n_per_group(df.distinct(), ["key"], [desc("value")], 2)

    skewed_df = make_skewed_df(spark, "value")
    skewed_keys = hot_keys(skewed_df, "key", rows_per_slice=1000)
    assert skewed_keys == [0]
    assert (
        largest_task_share(apply_per_key(skewed_df, "key", skewed_keys, lambda df: df))
        < 0.1
    )
    assert_same_rows(
        apply_per_key(skewed_df, "key", skewed_keys, get_top_two),
        rows(get_top_two(skewed_df)),
    )
    assert (
        physical_plan(apply_per_key(skewed_df, "key", [], get_top_two)).count(
            "Exchange"
        )
        == 1
    )


def test_hot_key_handling_does_not_change_recommendations(spark, odd, monkeypatch):
    monkeypatch.setattr(
        "basketry.operators.recommender.hot_keys", lambda *_: ["reseller", "3"]
    )
    recs_df = recommendations.popularity_hybrid_recommendations(spark, odd.source)
    assert_same_rows(recs_df, odd.sql(POPULARITY_HYBRID))


@pytest.mark.parametrize(
    "fetched_cells", [0, 1000], ids=["added on the cluster", "fetched"]
)
def test_partial_sums_give_same_total_on_executors_and_driver(
    spark, monkeypatch, fetched_cells
):
    monkeypatch.setattr(partial_sums, "MAX_FETCHED_CELLS", fetched_cells)
    points_df = spark.range(0, 100, 1, 5).selectExpr(
        "double(id) AS x", "0d AS y", "2d AS z"
    )
    total = partial_sums.sum_over_rows(
        points_df, lambda batch: batch.sum(axis=0), (1, 3), 7
    )
    assert total.tolist() == [[4950, 0, 200]]


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    plan = physical_plan(
        top_n_per_group(make_skewed_df(spark, "value", 300), ["key"], ["value"], 5)
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (purchases.interaction_matrix, ["price", "customer_city", "order_status"]),
        (exploration.order_values, ["product_id", "freight_value"]),
        (exploration.join_inflation_audit, ["review_comment_message", "payment_value"]),
        (sentiment.tokenize_reviews, ["review_comment_title", "review_score"]),
    ],
)
def test_plans_prune_columns_and_avoid_python_udfs_and_cross_joins(
    spark, odd, job, unread
):
    plan = physical_plan(job(spark, odd.source))
    assert "FileScan parquet" in plan
    assert not [
        term for term in [*unread, "Python", "Cartesian", "NestedLoop"] if term in plan
    ]


def test_intermediate_results_use_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "test").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_checkpoint_dir_is_reconfigurable_and_staged_tables_are_cleaned_up(
    spark, tmp_path
):
    original_dir = spark.conf.get("spark.checkpoint.dir")
    build_session(settings={"spark.checkpoint.dir": str(tmp_path)})
    try:
        with staged_by(
            spark.range(4).withColumn("odd", col("id") % 2), "odd"
        ) as staged_df:
            assert staged_df.filter("odd = 1").count() == 2 and any(
                tmp_path.rglob("*.parquet")
            )
        assert str(tmp_path) in spark.sparkContext.getCheckpointDir()
    finally:
        build_session(settings={"spark.checkpoint.dir": original_dir})
    assert not any(Path(tmp_path, "basketry").iterdir())


def test_task_helpers_unpickle_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['basketry'] = None; pickle.load(sys.stdin.buffer)"
    pickled_helpers = cloudpickle.dumps([shared_folder, new_scratch_path, lookup])
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_helpers, cwd=tmp_path, check=True
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
