"""Tests for recommender training and serving, checked against a brute-force reference."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from basketry.operators.collaborative import (
    APPROXIMATE_SEARCH,
    recommend_from_factors,
    filter_by_kind,
)
from basketry.operators.factorisation import AlsSettings
from basketry.operators.similarity import KDTree
from basketry.operators.vector_search import SearchConfig
from basketry.plans import recommendations, serving
from basketry.plans.purchases_sql import (
    HOLDOUT_LAST_ORDER,
    PURCHASED_CATEGORIES,
    TOP_BUYERS,
)
from basketry.plans.run import Run
from basketry.plans.segmentation import labelled_customers
from basketry.sources.schemas import CUSTOMER_KEY
from basketry.streaming.recommendations import stream_serve_requests
from tests.brute_force import ReferenceRecommender
from tests.support import assert_same_rows, append_source_file, group_records, rows


@pytest.fixture(scope="module")
def keeper(spark, market):
    factors_df = recommendations.train_recommender(spark, market.source, market.output)
    return ReferenceRecommender(market, rows(factors_df))


@pytest.fixture(scope="module")
def customers(spark, market):
    labelled_df = (
        Run(spark, market.source, market.output).finish(labelled_customers).read()
    )
    return {customer[CUSTOMER_KEY]: customer for customer in rows(labelled_df)}


def approx_recommendations(recs):
    return [pytest.approx(rec, abs=5.01e-5) for rec in recs]


def expected_recommendations(reference, request):
    top_n = 5 if request["top_n"] is None else request["top_n"]
    return reference.blended(request["customer_id"], top_n)


def pair_requests_with_responses(market, responses_df, endpoint):
    query = f"SELECT DISTINCT * FROM api_requests WHERE endpoint LIKE '{endpoint}' ORDER BY 1"
    pairs = list(
        zip(market.sql(query), rows(responses_df.sort("request_id")), strict=True)
    )
    assert all(
        request["request_id"] == response["request_id"] for request, response in pairs
    )
    return pairs


def test_purchased_products_score_above_median(keeper):
    assert set(keeper.products) == set().union(*keeper.bought.values())
    assert len(keeper.factors) == len(keeper.bought) + len(keeper.products)
    assert all(
        vector.shape == (50,) and np.isfinite(vector).all()
        for vector in keeper.factors.values()
    )
    above_median = []
    for customer_id, purchased in keeper.bought.items():
        if len(purchased) < len(keeper.products) / 2:
            scores = keeper.product_factors @ keeper.factors["customer", customer_id]
            purchased_scores = scores[np.searchsorted(keeper.products, list(purchased))]
            above_median.extend(purchased_scores > np.median(scores))
    assert np.mean(above_median) > 0.95


def test_cf_recommends_top_scoring_unpurchased_products(spark, market, keeper):
    expected = [
        {
            CUSTOMER_KEY: customer_id,
            "rank": rank,
            "product_id": product,
            "cf_score": score,
        }
        for customer_id in keeper.bought
        for rank, (product, score) in enumerate(
            keeper.collaborative(customer_id, 5).items(), start=1
        )
    ]
    actual_df = recommendations.cf_recommendations(spark, market.source, market.output)
    assert_same_rows(actual_df, expected)


def test_approx_cf_returns_unpurchased_products_with_exact_scores_and_high_recall(
    spark, market, keeper
):
    actual_df = recommendations.approx_cf_recommendations(
        spark, market.source, market.output
    )
    recs_by_customer = group_records(rows(actual_df), CUSTOMER_KEY)
    in_top_n = []
    for customer_id in keeper.bought:
        scores = keeper.collaborative(customer_id, len(keeper.products))
        top_scores = list(scores.values())[:5]
        assert len(recs_by_customer[customer_id]) == len(top_scores)
        for rec in recs_by_customer[customer_id]:
            assert rec["cf_score"] == pytest.approx(scores[rec["product_id"]])
            in_top_n.append(rec["cf_score"] >= top_scores[-1])
    assert np.mean(in_top_n) >= 0.9


def test_approx_search_keeps_high_recall_when_pruning_large_catalogue(
    spark, test_data, tmp_path
):
    model = Run(spark, test_data / "sf0.1", tmp_path).build(
        recommendations.collaborative_model
    )
    products_df = filter_by_kind(model.read("factors"), "product")
    customers_df = filter_by_kind(model.read("factors"), "customer").withColumn(
        "depth", lit(5)
    )
    assert products_df.count() > 5000

    def get_recommended_pairs(search_config):
        recs_df = recommend_from_factors(
            customers_df, products_df, model.read("interactions"), search_config
        )
        return {(row[CUSTOMER_KEY], row["product_id"]) for row in rows(recs_df)}

    exact, approximate, no_probes = map(
        get_recommended_pairs,
        [SearchConfig(), APPROXIMATE_SEARCH, replace(APPROXIMATE_SEARCH, probes=0)],
    )
    assert (
        len(exact & approximate) / len(exact)
        >= 0.98
        > len(exact & no_probes) / len(exact)
    )


def test_hybrid_recommendations_match_reference(spark, market, keeper):
    expected = [
        {CUSTOMER_KEY: customer_id, "rank": rank, **rec}
        for customer_id in keeper.bought
        for rank, rec in enumerate(keeper.blended(customer_id, 5), start=1)
    ]
    actual_df = recommendations.hybrid_recommendations(
        spark, market.source, market.output
    )
    assert_same_rows(actual_df, expected)


def test_hit_rate_is_evaluated_on_holdout_orders(spark, market, monkeypatch):
    train_purchase_counts = []
    original_train = recommendations.train_factors

    def train_spy(interactions_df):
        train_purchase_counts.append(interactions_df.agg(F.sum("purchases")).first()[0])
        return original_train(interactions_df)

    monkeypatch.setattr(recommendations, "train_factors", train_spy)
    (metrics,) = rows(
        recommendations.evaluate_hit_rate(spark, market.source, market.output)
    )
    split_rows = market.sql(HOLDOUT_LAST_ORDER)
    assert train_purchase_counts == [sum(row["split"] == "train" for row in split_rows)]

    holdout = group_records(
        (row for row in split_rows if row["split"] == "holdout"),
        CUSTOMER_KEY,
        "product_id",
    )
    outcomes = rows(Run(spark, market.source, market.output).store("evaluation").read())
    for outcome in outcomes:
        new_products = {
            row["product_id"]
            for row in holdout[outcome[CUSTOMER_KEY]]
            if row["new_to_customer"]
        }
        assert outcome["hit"] == bool(new_products & set(outcome["recommended"]))
        assert outcome["reachable"] == bool(new_products)
    hits = sum(outcome["hit"] for outcome in outcomes)
    assert metrics == {
        "users": len(holdout),
        "reachable_users": sum(outcome["reachable"] for outcome in outcomes),
        "hits": hits,
        "hit_rate": hits / len(holdout),
        "random_baseline": 10 / len({row["product_id"] for row in split_rows}),
    }
    assert (
        metrics["users"] < 500 or metrics["hit_rate"] > 5 * metrics["random_baseline"]
    )


def test_serving_respects_top_n_of_each_request(
    spark, market, keeper, customers, monkeypatch
):
    monkeypatch.setattr(Run, "build", lambda *_: pytest.fail("serving must not train"))
    responses_df = serving.serve_recommendations(spark, market.source, market.output)
    for request, response in pair_requests_with_responses(
        market, responses_df, "recommendations"
    ):
        expected = [request["customer_id"], 404, None, None, None]
        if customer := customers.get(request["customer_id"]):
            recs = expected_recommendations(keeper, request)
            expected[1:] = [
                200,
                customer["segment_name"],
                approx_recommendations(recs),
                len(recs),
            ]
        assert list(response.values())[1:] == expected


@pytest.mark.parametrize("top_n", [0, 5, 30])
def test_similar_products_are_served_from_model_bundle_only(
    spark, market, keeper, tmp_path, monkeypatch, top_n
):
    monkeypatch.setattr(KDTree, "fit", lambda *_: pytest.fail("serving must not index"))
    requested_ids = [*sorted(keeper.category)[:20] * 2, "no such product", None]
    responses = rows(
        serving.serve_similar_products(
            spark, tmp_path, market.output, requested_ids, top_n
        )
    )
    assert len(responses) == len(set(requested_ids))
    for response in responses:
        neighbours = keeper.neighbours[response["product_id"]][:top_n]
        pairs = [(row["similar_product_id"], row["similarity"]) for row in neighbours]
        expected = [
            (product, keeper.category[product], similarity)
            for product, similarity in pairs
        ]
        assert [
            tuple(row.values()) for row in response["neighbours"]
        ] == approx_recommendations(expected)
        assert response["found"] == (response["product_id"] in keeper.category)
        assert response["result_count"] == len(expected)


def test_ab_assignment_balances_popular_and_personalised_arms_per_segment(
    spark, market, keeper, customers
):
    assignments = rows(serving.assign_ab_test(spark, market.source, market.output))
    buyer_counts = Counter(
        product for purchased in keeper.bought.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    arm_imbalance = Counter()
    assert sorted(row[CUSTOMER_KEY] for row in assignments) == sorted(keeper.bought)
    for row in assignments:
        customer_id, is_control = row[CUSTOMER_KEY], row.pop("arm") == "control"
        arm_imbalance[row["segment_name"]] += 1 if is_control else -1
        unpurchased = [
            product for product in popular if product not in keeper.bought[customer_id]
        ]
        personalised = [rec["product_id"] for rec in keeper.blended(customer_id, 5)]
        assert row.pop("product_ids") == (
            unpurchased[:5] if is_control else personalised
        )
        assert row.items() <= customers[customer_id].items()
    assert max(map(abs, arm_imbalance.values())) <= 1


def test_tuning_refits_first_best_setting_on_all_purchases(spark, odd, tmp_path):
    settings = [
        AlsSettings(factors=num_factors, iterations=2) for num_factors in (1, 8, 8)
    ]
    report = rows(
        recommendations.tune_recommender(spark, odd.source, tmp_path, settings)
    )
    report.sort(key=lambda row: row["setting"])
    run = Run(spark, odd.source, tmp_path)
    hits = [row["hits"] for row in report]
    best_index = hits.index(max(hits))
    assert hits[1] == hits[2] and [row["chosen"] for row in report] == [
        i == best_index for i in range(3)
    ]
    assert (
        run.store("recommender_tuning").read("outcomes_1").filter("hit").count()
        == hits[0]
    )
    bundle = run.store("tuned_recommender").latest()
    factors = rows(recommendations.load_recommender(bundle).factors)
    assert AlsSettings(**bundle.notes["settings"]) == settings[best_index]
    assert {len(row["factors"]) for row in factors} == {settings[best_index].factors}
    assert sum(row["purchases"] for row in factors) == 2 * len(
        odd.sql(HOLDOUT_LAST_ORDER)
    )
    assert run.store("recommender").latest() is None


def test_streaming_serves_each_request_once_without_source_tables(
    spark, market, keeper, customers, tmp_path
):
    request_rows = [
        list(request.values()) for request in market.sql("FROM api_requests")
    ]
    for batch in (request_rows[::2], request_rows[1::2] + request_rows[:9]):
        append_source_file(tmp_path, "api_requests", batch)
        responses_df = stream_serve_requests(spark, str(tmp_path), market.output)
    for request, response in pair_requests_with_responses(market, responses_df, "%"):
        endpoint = request["endpoint"]
        customer = customers.get(request["customer_id"])
        expected = [endpoint, 404, None, None, None]
        if customer and endpoint in ("segments", "recommendations"):
            expected[1:3] = [200, customer["segment_name"]]
        if customer and endpoint == "recommendations":
            product_ids = [
                rec["product_id"] for rec in expected_recommendations(keeper, request)
            ]
            expected[3:] = [product_ids, len(product_ids)]
        assert list(response.values())[1:] == expected


def test_top_buyers_get_three_personalised_recommendations(
    spark, market, keeper, customers
):
    expected = [
        buyer
        | {"segment_name": customers[buyer[CUSTOMER_KEY]]["segment_name"], "rank": rank}
        | rec
        for buyer in market.sql(
            f"SELECT * RENAME (rank AS buyer_rank) FROM ({TOP_BUYERS})"
        )
        for rank, rec in enumerate(keeper.blended(buyer[CUSTOMER_KEY], 3), start=1)
    ]
    actual_df = serving.top_buyer_recommendations(spark, market.source, market.output)
    assert_same_rows(actual_df, expected)


def test_prompts_include_segment_purchase_history_and_recommendation(
    spark, market, keeper, customers
):
    prompts = group_records(
        rows(serving.explanation_prompts(spark, market.source, market.output)),
        CUSTOMER_KEY,
    )
    for history in market.sql(PURCHASED_CATEGORIES):
        customer_id = history[CUSTOMER_KEY]
        for row, rec in zip(
            prompts.pop(customer_id, []), keeper.blended(customer_id, 3), strict=True
        ):
            assert row["product_id"] == rec["product_id"]
            assert (
                f"\nCustomer segment: {customers[customer_id]['segment_name']}"
                f"\nProducts they previously bought (categories): {history['bought_categories']}"
                f"\nRecommended product category: {rec['category']}\n"
            ) in row["prompt"]
    assert not prompts
