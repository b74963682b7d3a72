"""Tests for jobs on empty and minimal datasets."""

from datetime import datetime

import pytest

from basketry.plans import catalogue, exploration, purchases
from basketry.plans.recommendations import evaluate_hit_rate, hybrid_recommendations
from tests.support import make_market, rows


def test_percentiles_are_null_without_orders(spark, empty):
    summary = exploration.approx_order_value_summary(spark, empty.source)
    assert summary.collect() == [
        (percentile, 0, None) for percentile in (25, 50, 75, 99)
    ]


def test_hit_rate_is_null_without_purchases(spark, empty):
    assert evaluate_hit_rate(spark, empty.source).collect() == [(0, 0, 0, None, None)]


def make_source_with_prices(base_dir, prices):
    items = [(f"o{n}", 1, "p", "s", None, price) for n, price in enumerate(prices)]
    return make_market(base_dir, {"order_items": items}).source


def test_single_order_has_quartiles_and_null_stddev(spark, tmp_path):
    summary = exploration.order_value_summary(
        spark, make_source_with_prices(tmp_path, [-2.5])
    )
    assert summary.collect() == [(1, -2.5, None, *[-2.5] * 5)]


def test_histogram_is_centred_on_single_value_left_after_trimming(spark, tmp_path):
    bins = exploration.order_value_histogram(
        spark, make_source_with_prices(tmp_path, [7.1, 7.1, 900.0])
    ).collect()
    assert len(bins) == 50
    assert [row for row in bins if row["order_count"]] == [(26, 7.1, 7.12, 2)]


def test_similarities_are_zero_when_all_products_are_identical(spark, tmp_path):
    products = [(product_id, "casa", *[0.1] * 5) for product_id in "cab"]
    source = make_market(tmp_path, {"products": products}).source
    neighbours = (
        catalogue.similar_products(spark, source).filter("product_id = 'b'").collect()
    )
    assert sorted(neighbours) == [
        ("b", 1, "a", "unknown", 0),
        ("b", 2, "c", "unknown", 0),
    ]


def test_single_purchase_produces_recommendations(spark, tmp_path):
    tables = {
        "shop_customers": [("c", "buyer")],
        "shop_orders": [("o", "c", "sent", datetime(2023, 1, 1))],
        "order_items": [("o", 1, "cup", "s")],
        "products": [("cup", None, 1.0), ("mug", None, 1.0), ("sofa", None, 9.0)],
    }
    results = rows(
        hybrid_recommendations(spark, make_market(tmp_path, tables).source).sort("rank")
    )
    scores = [(row["product_id"], row["hybrid_score"]) for row in results]
    assert scores == [("mug", 0.4), ("sofa", 0)]
