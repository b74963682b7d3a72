"""Tests for feature table values, scaling, incremental refreshes and backfills."""

from datetime import date, datetime

import pytest

from basketry.operators.features import PURCHASE_FEATURES
from basketry.operators.scaling import Scaling
from basketry.plans import features
from basketry.plans.features_sql import CUSTOMER_FEATURES, FEATURE_SNAPSHOTS
from basketry.plans.purchases_sql import CUSTOMER_ORDERS
from basketry.plans.run import Run
from basketry.sources.schemas import CUSTOMER_KEY
from tests.odd_market import generate_edge_case_tables
from tests.support import assert_same_rows, append_source_file, make_market, rows


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (features.customer_features, (1, 1, 30.0, 30.0, 2, 4.0, -1.0)),
        (features.weekly_customer_features, (0, 1, 60.0, 60.0, 2, 4.0, -1.0)),
        (features.notebook_customer_features, (1, 1, 180.0, 180.0, 2, 4.0, -1.0)),
    ],
)
def test_features_for_order_with_multiple_items_reviews_and_payments(
    spark, tmp_path, job, expected
):
    purchased_at = datetime(2023, 3, 11, 23)
    estimated_delivery = datetime(2023, 3, 20)
    tables = {
        "shop_customers": [("c", "buyer")],
        "shop_orders": [
            (
                "o",
                "c",
                "delivered",
                purchased_at,
                datetime(2023, 3, 19, 23),
                estimated_delivery,
            ),
            ("later", "nobody", "sent", datetime(2023, 3, 12, 2, 30)),
        ],
        "order_items": [
            ("o", 1, "cup", "s", None, 10.0),
            ("o", 2, "pot", "s", None, 20.0),
        ],
        "order_reviews": [("r1", "o", "5"), ("r2", "o", "3")],
        "order_payments": [("o", 1), ("o", 2), ("o", 3)],
    }
    assert job(spark, make_market(tmp_path, tables).source).collect() == [
        ("buyer", *expected)
    ]


def test_refresh_matches_full_rebuild_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables()
    initial_orders = tables["shop_orders"][::2]
    late_orders = tables["shop_orders"][1::2]
    market = make_market(tmp_path, tables | {"shop_orders": initial_orders})
    before = rows(
        features.refresh_customer_features(spark, market.source, market.output)
    )
    append_source_file(market.source, "shop_orders", late_orders)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("basketry.operators.features.feature_columns", lambda *_: 1 / 0)
        features.refresh_customer_features(spark, market.source, market.output)
    store = Run(spark, market.source, market.output).store(features.REFRESH_STORE)
    assert_same_rows(store.read(), before)

    existing_keys = {row[CUSTOMER_KEY] for row in before}
    late_ids = {order[0] for order in late_orders}
    upserted_keys = {
        row[CUSTOMER_KEY]
        for row in market.sql(CUSTOMER_ORDERS)
        if row["order_id"] in late_ids
    }
    change_types = dict.fromkeys(existing_keys, "aged") | dict.fromkeys(
        upserted_keys, "inserted"
    )
    change_types |= dict.fromkeys(existing_keys & upserted_keys, "updated")
    rebuilt = market.sql(CUSTOMER_FEATURES)
    expected = [
        row | {"change_type": change_types[row[CUSTOMER_KEY]]} for row in rebuilt
    ]
    for _ in range(2):
        refreshed = features.refresh_customer_features(
            spark, market.source, market.output
        )
        assert_same_rows(refreshed, expected)


def test_refresh_includes_late_arriving_items_reviews_and_customers(
    spark, odd, tmp_path
):
    tables = generate_edge_case_tables()
    late_tables = ["order_items", "order_reviews", "shop_customers"]
    market = make_market(
        tmp_path, tables | {name: tables[name][::2] for name in late_tables}
    )
    features.refresh_customer_features(spark, market.source, market.output)
    for name in late_tables:
        append_source_file(market.source, name, tables[name][1::2])
    refreshed = features.refresh_customer_features(spark, market.source, market.output)
    assert_same_rows(refreshed.drop("change_type"), odd.sql(CUSTOMER_FEATURES))


def test_scaling_handles_nulls_and_constant_columns(spark):
    df = spark.createDataFrame(
        [(None, 7), (0, 7), (4, 7), (4, 7)], "gappy int, flat int"
    )
    scaling = Scaling.fit(df, df.columns)
    assert df.select(*scaling.columns()).collect() == [(-1, 0), (-1, 0), (1, 0), (1, 0)]
    nullable_stats, constant_stats = scaling.report(df).collect()
    assert tuple(nullable_stats) == pytest.approx(
        ("gappy", 1, 0, 1)
    ) and constant_stats == ("flat", 0, 0, 0)


def test_scaling_report_covers_all_purchase_features(spark, odd):
    expected_stats = {"null_count": 0, "scaled_mean": 0.0, "scaled_deviation": 1.0}
    expected = [{"feature": name, **expected_stats} for name in PURCHASE_FEATURES]
    assert_same_rows(features.feature_scaling_report(spark, odd.source), expected)


def test_snapshot_rerun_overwrites_only_its_date(spark, tmp_path):
    market = make_market(tmp_path, generate_edge_case_tables())
    as_of = date(2023, 3, 31)
    before = rows(
        features.customer_feature_snapshots(spark, market.source, market.output)
    )
    append_source_file(
        market.source, "order_items", [("o-empty", 1, "p01", "s", None, 50.0)]
    )
    after = features.customer_feature_snapshots(
        spark, market.source, market.output, dates=[as_of]
    )
    recomputed = [row for row in market.sql(FEATURE_SNAPSHOTS) if row["as_of"] == as_of]
    assert_same_rows(
        after, recomputed + [row for row in before if row["as_of"] != as_of]
    )
