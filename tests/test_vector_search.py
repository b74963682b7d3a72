"""Tests for pruned vector search, with cells and tiles small enough to cover every code path."""

import json
from dataclasses import replace

import numpy as np
import pytest

from basketry.operators import similarity
from basketry.operators.catalogue import VECTOR_COLUMNS
from basketry.operators.collaborative import recommend_from_factors
from basketry.operators.vector_search import SearchConfig
from basketry.plans import catalogue
from basketry.plans.catalogue_sql import SIMILAR_PRODUCTS
from basketry.session import materialize
from basketry.sources.schemas import CUSTOMER_KEY
from tests.support import assert_same_rows, group_records, rows

SMALL_CELL_CONFIG = replace(
    similarity.DEFAULT_SEARCH_CONFIG, cell_size=40, tile_size=32
)


@pytest.fixture(scope="module")
def vectors():
    """Return random vectors where a third are identical and some are zero or differ only in norm."""
    vectors = np.random.default_rng(5).normal(size=(900, 6))
    vectors[::3], vectors[1:40:3], vectors[2:9:3] = (
        vectors[0],
        0,
        vectors[11] * [[2], [3], [0.1]],
    )
    return vectors


@pytest.fixture(scope="module")
def products(spark, vectors):
    records = [(f"p{n:03}", *vector) for n, vector in enumerate(vectors.tolist())]
    return spark.createDataFrame(records, ["product_id", *VECTOR_COLUMNS])


@pytest.fixture(scope="module")
def cosines(vectors):
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300
    )
    cosines = (unit_vectors @ unit_vectors.T).round(9)
    np.fill_diagonal(cosines, -np.inf)
    return cosines


def reference_top_k(scores, k):
    top_indices = [
        idx for idx in np.argsort(-scores, kind="stable")[:k] if scores[idx] > -np.inf
    ]
    return [(rank, idx, scores[idx]) for rank, idx in enumerate(top_indices, start=1)]


def neighbours(cosines, depths):
    return [
        {
            "product_id": f"p{n:03}",
            "rank": rank,
            "similar_product_id": f"p{idx:03}",
            "similarity": score,
        }
        for n, depth in depths.items()
        for rank, idx, score in reference_top_k(cosines[n], depth)
    ]


def test_nearest_products_match_brute_force(products, cosines):
    result_df = similarity.nearest_products(products, 5, search=SMALL_CELL_CONFIG)
    assert_same_rows(result_df, neighbours(cosines, dict.fromkeys(range(900), 5)))


def test_nearest_products_respect_per_query_depth(spark, products, cosines):
    depths = {0: 2, 3: 350, 1: 7, 50: 5000}
    queries = [(f"p{n:03}", depth) for n, depth in depths.items()] + [
        ("uncatalogued", 3)
    ]
    queries = spark.createDataFrame(queries, "product_id string, depth int")
    result_df = similarity.nearest_products(
        products, 5000, queries, search=SMALL_CELL_CONFIG
    )
    assert_same_rows(result_df, neighbours(cosines, depths))


def test_index_with_deserialized_kd_tree_supports_any_depth(spark, products, cosines):
    original_index = similarity.ProductIndex.build(products, SMALL_CELL_CONFIG)
    kd_tree = similarity.KDTree.from_dict(
        json.loads(json.dumps(original_index.boxes.to_dict()))
    )
    candidates_df = materialize(original_index.candidates)
    index = similarity.ProductIndex(kd_tree, candidates_df, candidates_df)
    top_3_df = index.nearest(3, search=SMALL_CELL_CONFIG)
    assert_same_rows(top_3_df, neighbours(cosines, dict.fromkeys(range(900), 3)))
    depths = {0: 40, 3: 350, 50: 5000}
    queries = [(f"p{n:03}", depth) for n, depth in depths.items()]
    queries = spark.createDataFrame(queries, "product_id string, depth int")
    assert_same_rows(
        index.nearest(5000, queries, search=SMALL_CELL_CONFIG),
        neighbours(cosines, depths),
    )


def test_approximate_search_has_90_percent_recall_with_exact_similarities(
    products, cosines
):
    radius_factor = similarity.APPROX_RADIUS_FACTOR
    results = rows(
        similarity.nearest_products(
            products, 5, reach=radius_factor, search=SMALL_CELL_CONFIG
        )
    )
    query_indices = [int(row["product_id"][1:]) for row in results]
    neighbour_indices = [int(row["similar_product_id"][1:]) for row in results]
    similarities = np.array([row["similarity"] for row in results])
    assert len(set(zip(query_indices, neighbour_indices))) == len(results) == 900 * 5
    assert similarities == pytest.approx(
        cosines[query_indices, neighbour_indices], abs=2e-9
    )
    assert np.mean(similarities >= np.sort(cosines)[query_indices, -5] - 2e-9) >= 0.9


def test_approx_similar_products_has_90_percent_recall(spark, market):
    exact = group_records(market.sql(SIMILAR_PRODUCTS), "product_id")
    results = rows(catalogue.approx_similar_products(spark, market.source))
    hits = [
        row["similarity"] >= exact[row["product_id"]][-1]["similarity"]
        for row in results
    ]
    assert len(results) == 5 * len(exact) and np.mean(hits) >= 0.9


@pytest.fixture(scope="module")
def clustered(spark):
    """Return product vectors clustered in 12 directions with widely varying norms, a few zero."""
    rng = np.random.default_rng(7)
    item_vectors = rng.normal(size=(12, 8))[np.arange(1200) % 12] + rng.normal(
        0, 0.1, (1200, 8)
    )
    item_vectors *= rng.lognormal(0, 0.5, (1200, 1))
    item_vectors[:3] = 0
    records = [(f"p{n:04}", vector) for n, vector in enumerate(item_vectors.tolist())]
    return spark.createDataFrame(records, ["product_id", "vector"])


def test_probing_returns_remaining_products_when_nearly_all_are_purchased(
    spark, clustered
):
    products_df = clustered.withColumnRenamed("vector", "factors")
    customer_df = spark.createDataFrame(
        [("c", [1.0] * 8, 5)], [CUSTOMER_KEY, "factors", "depth"]
    )
    purchases_df = products_df.filter("product_id > 'p0003'").selectExpr(
        f"'c' AS {CUSTOMER_KEY}", "product_id"
    )
    result_df = recommend_from_factors(
        customer_df,
        products_df,
        purchases_df,
        SearchConfig(cell_size=100, cone_size=8, probes=1),
    )
    assert sorted(row["product_id"] for row in rows(result_df)) == [
        f"p{n:04}" for n in range(4)
    ]


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(),
        SearchConfig(cell_size=50, tile_size=64),
        SearchConfig(cell_size=50, cone_size=10),
    ],
    ids=["one cell", "bands", "cones"],
)
def test_top_unpurchased_products_match_brute_force(spark, search):
    rng = np.random.default_rng(6)
    item_factors = rng.normal(size=(1500, 5)) * rng.lognormal(0, 2, (1500, 1))
    item_factors[:, 0] = np.abs(item_factors[:, 0])
    item_factors[10:40], item_factors[40:44] = item_factors[10] * 50, 0
    user_factors = rng.normal(size=(90, 5))
    user_factors[0], user_factors[1] = 0, [-1, 0, 0, 0, 0]
    is_purchased = rng.random((90, 1500)) < 0.02
    is_purchased[2], is_purchased[3, 3:] = True, True
    depths = rng.choice([1, 5, 70, 2000], 90, p=[0.3, 0.5, 0.17, 0.03]).tolist()

    customers = [
        (f"c{n}", factors, depths[n]) for n, factors in enumerate(user_factors.tolist())
    ]
    products = [
        (f"p{n:04}", factors) for n, factors in enumerate(item_factors.tolist())
    ]
    purchases = [(f"c{c}", f"p{p:04}") for c, p in np.argwhere(is_purchased)]
    result_df = recommend_from_factors(
        spark.createDataFrame(customers, [CUSTOMER_KEY, "factors", "depth"]),
        spark.createDataFrame(products, ["product_id", "factors"]),
        spark.createDataFrame(purchases, [CUSTOMER_KEY, "product_id"]),
        search,
    )
    scores = np.where(
        is_purchased, -np.inf, (user_factors[:, None] * item_factors).sum(axis=2)
    )
    expected = [
        {
            CUSTOMER_KEY: f"c{n}",
            "rank": rank,
            "product_id": f"p{idx:04}",
            "cf_score": score,
        }
        for n, depth in enumerate(depths)
        for rank, idx, score in reference_top_k(scores[n], depth)
    ]
    assert_same_rows(result_df, expected)
