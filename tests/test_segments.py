"""Tests for segmentation and its metrics, checked against NumPy k-means, silhouette and PCA."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from basketry.operators.features import PURCHASE_FEATURES
from basketry.operators.segments import ALL_FEATURES, SEGMENT_NAMES, SegmentModel
from basketry.operators.silhouette import mean_silhouettes
from basketry.plans import segmentation
from basketry.plans.features_sql import CUSTOMER_FEATURES, WEEKLY_FEATURES
from basketry.plans.purchases_sql import CUSTOMER_ORDERS
from basketry.plans.run import Run
from basketry.sources.schemas import CUSTOMER_KEY
from tests import brute_force
from tests.support import assert_same_rows, rows, standardise_columns


def get_segment_labels(customers):
    return np.array([customer["segment"] for customer in customers])


def assert_well_clustered_and_named(customers, feature_cols, engagement_col):
    points = standardise_columns(customers, feature_cols)
    labels = get_segment_labels(customers)
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            brute_force.squared_distances(points, centroids).argmin(axis=1) == labels
        )
        >= 0.99
    )
    inertia = ((points - centroids[labels]) ** 2).sum()
    assert inertia <= 1.05 * brute_force.best_of_ten_inertia(points, 5)

    feature_means = dict(zip(feature_cols, centroids.T))
    assert feature_means["frequency"].argmax() == 4
    assert (feature_means["monetary"] + feature_means["avg_order_value"])[
        :4
    ].argmax() == 1
    assert (
        feature_means["avg_review_score"][3]
        <= feature_means["avg_review_score"][[0, 2]].min()
    )
    assert feature_means[engagement_col][2] >= feature_means[engagement_col][0]
    assert all(
        row["segment_name"] == SEGMENT_NAMES[row["segment"]] for row in customers
    )


@pytest.fixture(scope="module")
def customers(spark, market):
    labelled = rows(segmentation.segment_customers(spark, market.source, market.output))
    return sorted(labelled, key=lambda customer: customer[CUSTOMER_KEY])


def test_segments_use_behaviour_and_sentiment_features(spark, market, customers):
    assert len(customers) == len(market.sql(CUSTOMER_FEATURES))
    assert_well_clustered_and_named(customers, ALL_FEATURES, "num_reviews_with_text")
    assert_same_rows(
        segmentation.segment_customers(spark, market.source, market.output), customers
    )


def test_weekly_segments_use_only_purchase_features(spark, market):
    labelled_df = segmentation.weekly_segments(spark, market.source, market.output)
    assert_same_rows(
        labelled_df.drop("segment", "segment_name"), market.sql(WEEKLY_FEATURES)
    )
    assert_well_clustered_and_named(
        rows(labelled_df), PURCHASE_FEATURES, "avg_review_score"
    )
    refitted_df = SegmentModel.fit(
        labelled_df.repartition(3), PURCHASE_FEATURES
    ).assign(labelled_df)
    assert_same_rows(refitted_df.drop("distance"), rows(labelled_df))


def test_k_sweep_finds_low_inertia_clusterings_and_reports_accurate_metrics(
    spark, market, customers
):
    points = standardise_columns(customers, ALL_FEATURES)
    sweep = rows(segmentation.segment_count_sweep(spark, market.source, market.output))
    assert [row["k"] for row in sweep] == list(range(2, 11))
    assert all(
        curr["inertia"] <= 1.02 * prev["inertia"]
        for prev, curr in zip(sweep, sweep[1:])
    )
    for row in sweep:
        sq_distances = brute_force.squared_distances(points, np.array(row["centres"]))
        assert sq_distances.shape == (row["persons"], row["k"])
        assert row["inertia"] == pytest.approx(sq_distances.min(axis=1).sum())
        assert row["inertia"] <= 1.1 * brute_force.best_of_ten_inertia(points, row["k"])
        expected = brute_force.silhouette(points, sq_distances.argmin(axis=1))
        assert row["silhouette"] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("given", [None, 3])
def test_segmentation_uses_given_k_or_selects_by_silhouette(spark, odd, given):
    labelled = rows(
        segmentation.segment_with_chosen_k(spark, odd.source, odd.output, given)
    )
    store, k = Run(spark, odd.source, odd.output).store("chosen_segments"), given
    if given is None:
        k = max(
            rows(store.read("sweep").filter("k >= 4")),
            key=lambda row: row["silhouette"],
        )["k"]
    points = standardise_columns(labelled, ALL_FEATURES)
    labels = get_segment_labels(labelled)
    assert {row["k"] for row in labelled} == {k} and set(labels) == set(range(k))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(k)]
    )
    assert (
        (points - centroids[labels]) ** 2
    ).sum() <= 1.1 * brute_force.best_of_ten_inertia(points, k)
    sizes = store.read("profiles").select("segment", "size").collect()
    assert dict(sizes) == dict(enumerate(np.bincount(labels)))


def test_export_preserves_labelled_features(spark, market, customers):
    exported = rows(
        segmentation.export_labelled_features(spark, market.source, market.output)
    )
    assert sorted(exported, key=lambda customer: customer[CUSTOMER_KEY]) == customers


def test_segment_silhouette_matches_reference(spark, market, customers):
    expected = brute_force.silhouette(
        standardise_columns(customers, ALL_FEATURES), get_segment_labels(customers)
    )
    actual = segmentation.segment_silhouette(
        spark, market.source, market.output
    ).first()
    assert tuple(actual) == pytest.approx((len(customers), expected), abs=1e-6)


def test_approx_silhouette_refines_cells_until_within_tolerance(spark):
    points = np.random.default_rng(3).lognormal(size=(6000, 2))
    centroids = np.array([[0.5, 0.5], [4.0, 1.0], [1.0, 4.0]])
    points_df = spark.createDataFrame(
        [(n, *xy) for n, xy in enumerate(points.tolist())], list("nxy")
    )
    expected = brute_force.silhouette(
        points, brute_force.squared_distances(points, centroids).argmin(axis=1)
    )
    assert mean_silhouettes(points_df, "n", 6000, [centroids], 1500) == pytest.approx(
        [expected], abs=0.02
    )
    refined = mean_silhouettes(
        points_df, "n", 6000, [centroids], cells=2, tolerance=0.001
    )
    assert refined == pytest.approx([expected], abs=0.001)


def test_segments_and_silhouette_are_accurate_for_over_20k_customers(
    spark, test_data, tmp_path
):
    run = Run(spark, test_data / "sf0.1", tmp_path)
    version = run.build(segmentation.weekly_labelled_customers)
    labelled = rows(version.read())
    assert len(labelled) > 20_000
    assert_well_clustered_and_named(labelled, PURCHASE_FEATURES, "avg_review_score")
    expected = brute_force.silhouette(
        standardise_columns(labelled, PURCHASE_FEATURES), get_segment_labels(labelled)
    )
    actual = segmentation.load_model(version).silhouette(version.read()).first()
    assert actual["silhouette"] == pytest.approx(expected, abs=0.02)


def test_pca_matches_numpy_svd(spark, market, customers):
    points = standardise_columns(customers, ALL_FEATURES)
    left_vectors, singular_values, _ = np.linalg.svd(points, full_matrices=False)
    actual = (
        segmentation.customer_pca(spark, market.source, market.output)
        .toArrow()
        .sort_by(CUSTOMER_KEY)
    )
    assert actual["segment"].to_pylist() == get_segment_labels(customers).tolist()
    for index, component in enumerate(["pc1", "pc2"]):
        coordinates = actual[component].to_numpy()
        expected = left_vectors[:, index] * singular_values[index]
        assert coordinates == pytest.approx(
            expected * np.sign(expected @ coordinates), abs=1e-8
        )
        explained_variance_ratio = (
            singular_values[index] ** 2 / (singular_values**2).sum()
        )
        assert actual[f"{component}_share"].to_numpy() == pytest.approx(
            explained_variance_ratio
        )


def test_segment_profiles_and_heatmap_match_feature_means(spark, market, customers):
    profiles = rows(segmentation.segment_profiles(spark, market.source, market.output))
    assert sorted(profile["segment"] for profile in profiles) == [0, 1, 2, 3, 4]
    expected_cells = []
    for profile in profiles:
        members = [row for row in customers if row["segment"] == profile["segment"]]
        assert profile["size"] == len(members)
        assert profile["pct"] == pytest.approx(
            100 * len(members) / len(customers), abs=0.0501
        )
        for feature in ALL_FEATURES:
            mean = profile[feature]
            means = [row[feature] for row in profiles]
            assert mean == pytest.approx(
                np.mean([row[feature] for row in members]), abs=0.00501
            )
            cell = {
                "segment": profile["segment"],
                "feature": feature,
                "mean_value": mean,
            }
            expected_cells.append(
                cell | {"normalized_value": (mean - min(means)) / np.ptp(means)}
            )
    heatmap_df = segmentation.segment_profile_heatmap(
        spark, market.source, market.output
    )
    assert_same_rows(heatmap_df, expected_cells)


def test_new_customers_are_assigned_without_changing_centroids(spark, market):
    expected = market.sql(f"""
        FROM ({CUSTOMER_FEATURES}) JOIN (
            SELECT {CUSTOMER_KEY}, min(order_purchase_timestamp) + INTERVAL 28 DAY
                > (SELECT max(order_purchase_timestamp) FROM shop_orders) AS is_new
            FROM ({CUSTOMER_ORDERS}) GROUP BY {CUSTOMER_KEY}
        ) USING ({CUSTOMER_KEY}) ORDER BY {CUSTOMER_KEY}
    """)
    assigned_df = segmentation.assign_new_customers(spark, market.source, market.output)
    actual = rows(assigned_df.sort(CUSTOMER_KEY))
    assert [(r[CUSTOMER_KEY], r["is_new"]) for r in actual] == [
        (r[CUSTOMER_KEY], r["is_new"]) for r in expected
    ]
    existing_customers = [
        row | assignment
        for row, assignment in zip(expected, actual)
        if not row["is_new"]
    ]
    assert 0 < len(existing_customers) < len(expected)
    assert_well_clustered_and_named(
        existing_customers, PURCHASE_FEATURES, "avg_review_score"
    )

    features = np.array([[row[name] for name in PURCHASE_FEATURES] for row in expected])
    is_existing = ~np.array([row["is_new"] for row in expected])
    labels = get_segment_labels(actual)
    points = (features - features[is_existing].mean(axis=0)) / features[
        is_existing
    ].std(axis=0)
    centroids = np.array(
        [points[is_existing & (labels == segment)].mean(axis=0) for segment in range(5)]
    )
    min_distances = np.sqrt(
        brute_force.squared_distances(points, centroids).min(axis=1)
    )
    assert [row["distance"] for row in actual] == pytest.approx(min_distances, abs=0.05)


def make_mostly_identical_features(spark, different):
    value = when(col("id") < different, col("id")).otherwise(0)
    features = [value.alias(name) for name in PURCHASE_FEATURES]
    return spark.range(20_000).select(col("id").alias(CUSTOMER_KEY), *features)


def test_four_outliers_among_identical_customers_yield_five_segments(spark):
    features_df = make_mostly_identical_features(spark, different=5)
    sizes_df = (
        SegmentModel.fit(features_df, PURCHASE_FEATURES)
        .assign(features_df)
        .groupBy("segment")
        .count()
    )
    assert sorted(row["count"] for row in rows(sizes_df)) == [1, 1, 1, 1, 19_996]


def test_fit_rejects_fewer_than_five_distinct_feature_vectors(spark):
    with pytest.raises(ValueError, match="at least 5"):
        SegmentModel.fit(
            make_mostly_identical_features(spark, different=4), PURCHASE_FEATURES
        )
