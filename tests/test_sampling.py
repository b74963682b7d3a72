"""Tests for samples, splits, indexes and sketches: size, bias and independence from row order."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, least, lit

from basketry.operators.purchases import with_dense_index
from basketry.operators.sampling import StratifiedSplit, sample_rows
from basketry.plans import exploration, purchases, sentiment, serving
from basketry.plans.exploration_sql import HEADLINE_FIGURES, ORDER_VALUES
from basketry.plans.purchases_sql import INTERACTION_MATRIX, CUSTOMER_ORDERS
from basketry.plans.sentiment_sql import TEXT_REVIEWS
from basketry.sources.schemas import REVIEW_MESSAGE, CUSTOMER_KEY
from tests.support import assert_same_rows, group_records, rows


@pytest.fixture(scope="module")
def numbers(spark):
    """Return 10,000 labelled keys, the first 100 of which have 50 duplicates each."""
    keys_df = spark.range(10_000).union(spark.range(5000).select(col("id") % 100))
    return keys_df.withColumn("label", least(col("id") % 7, lit(2)).cast("int"))


def assert_stratified_holdout(records):
    for stratum in group_records(records, "label", "split").values():
        split_counts = Counter(row["split"] for row in stratum)
        assert (
            split_counts["validation"]
            == round(len(stratum) / 5)
            == len(stratum) - split_counts["train"]
        )


def test_sample_is_uniform_and_depends_only_on_seed(numbers):
    sampled = rows(sample_rows(numbers, ["id"], 1000))
    assert sorted(row["draw"] for row in sampled) == list(range(1, 1001))
    assert len({row["id"] for row in sampled}) == 1000
    assert sum(row["id"] < 100 for row in sampled) < 25
    assert 450 < sum(row["id"] < 5000 for row in sampled) < 550
    assert_same_rows(sample_rows(numbers.repartition(7), ["id"], 1000), sampled)
    reseeded_ids = {
        row["id"] for row in rows(sample_rows(numbers, ["id"], 1000, seed=1))
    }
    assert len(reseeded_ids & {row["id"] for row in sampled}) < 150


def test_stratified_split_is_exact_unbiased_and_independent_of_partitioning(numbers):
    split = StratifiedSplit.fit(numbers, ["id"], "label")
    assignments = rows(numbers.distinct().select("*", split.side()))
    assert_stratified_holdout(assignments)
    assert split.train_rows == sum(row["split"] == "train" for row in assignments)
    assert (
        900
        < sum(row["split"] == "validation" for row in assignments if row["id"] < 5000)
        < 1100
    )
    assert StratifiedSplit.fit(numbers.repartition(7), ["id"], "label") == split


def test_every_labelled_review_is_assigned_to_a_split(spark, market):
    actual = rows(sentiment.stratified_review_split(spark, market.source))
    assert_stratified_holdout(actual)
    columns = "review_id, order_id, label, '' AS split"
    labelled_query = f"SELECT {columns} FROM ({TEXT_REVIEWS}) WHERE label >= 0"
    assert_same_rows(
        [row | {"split": ""} for row in actual], market.sql(labelled_query)
    )


def test_tuning_sample_is_subset_of_labelled_reviews(spark, market):
    actual = rows(sentiment.review_tuning_sample(spark, market.source, size=500))
    columns = "review_id, order_id, review_text, label"
    population = market.sql(f"SELECT {columns} FROM ({TEXT_REVIEWS}) WHERE label >= 0")
    sampled = {tuple(row.values())[1:-1] for row in actual}
    assert sampled <= {tuple(row.values()) for row in population}
    assert len(sampled) == min(500, len(population))
    assert sorted(row["draw"] for row in actual) == list(range(1, len(sampled) + 1))
    assert_stratified_holdout(actual)


def test_oversized_sample_returns_entire_population(spark, odd):
    columns = f"review_id, order_id, review_score, {REVIEW_MESSAGE}"
    expected_reviews = odd.sql(
        f"SELECT DISTINCT {columns} FROM order_reviews WHERE {REVIEW_MESSAGE} IS NOT NULL"
    )
    sampled_df = exploration.sample_review_texts(spark, odd.source, 999)
    assert_same_rows(sampled_df.drop("draw"), expected_reviews)
    expected_customers = odd.sql(
        f"SELECT DISTINCT {CUSTOMER_KEY} FROM ({CUSTOMER_ORDERS})"
    )
    assert_same_rows(
        serving.sample_customers(spark, odd.source, 999).drop("draw"),
        expected_customers,
    )


@pytest.mark.parametrize(
    "job", [exploration.sample_review_texts, serving.sample_customers]
)
def test_default_sample_size_is_five(spark, sample, job):
    assert sorted(row["draw"] for row in rows(job(spark, sample.source))) == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_indexes_are_dense_and_independent_of_partitioning(spark, market):
    indexes_df = purchases.id_indexes(spark, market.source)
    interactions = market.sql(INTERACTION_MATRIX)
    actual = rows(indexes_df)
    for kind, column in {"customer": CUSTOMER_KEY, "product": "product_id"}.items():
        index_rows, expected_ids = group_records(actual, "kind", "idx")[kind], {
            row[column] for row in interactions
        }
        assert {row["id"] for row in index_rows} == expected_ids
        assert [row["idx"] for row in index_rows] == list(range(len(expected_ids)))
    assert_same_rows(with_dense_index(indexes_df.drop("idx").repartition(5)), actual)


def test_approx_key_counts_are_within_tolerance(spark, market):
    (exact,) = market.sql(HEADLINE_FIGURES)
    estimates = rows(exploration.approx_key_counts(spark, market.source))
    assert len(estimates) == 4
    for row in estimates:
        assert row["estimate"] == pytest.approx(
            exact[f"unique_{row['entity']}"], rel=0.03, abs=2
        )


def test_approx_percentiles_are_observed_values_within_rank_error(spark, market):
    values = sorted(row["order_value"] for row in market.sql(ORDER_VALUES))
    percentiles = rows(exploration.approx_order_value_summary(spark, market.source))
    assert [row["quantile_pct"] for row in percentiles] == [25, 50, 75, 99]
    for row in percentiles:
        target_rank = len(values) * row["quantile_pct"] / 100
        ranks = [
            rank
            for rank, value in enumerate(values, start=1)
            if value == row["order_value"]
        ]
        assert min(abs(rank - target_rank) for rank in ranks) <= 0.001 * len(values) + 1
        assert row["order_count"] == len(values)
