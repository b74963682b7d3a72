"""Tests for the cluster assignment pass shared by all k-means initialisations."""

import numpy as np
import pytest

from basketry.operators import kmeans


def test_assignment_computes_norms_once_and_breaks_ties_by_first_centroid(monkeypatch):
    rng = np.random.default_rng(0)
    points = rng.integers(-2, 3, (500, 3)).astype(float)
    centroid_sets = [
        points[start : start + k] for k in (2, 5, 300) for start in range(4)
    ]

    def squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    input_sizes, original_vecdot = [], np.vecdot
    monkeypatch.setattr(
        np, "vecdot", lambda x, y: input_sizes.append(len(x)) or original_vecdot(x, y)
    )
    monkeypatch.setattr(
        kmeans, "sum_over_rows", lambda rows, aggregate, _: aggregate(rows)
    )
    previous = [
        kmeans.Clustering(c, np.ones(len(c)), c + 1, 0.0) for c in centroid_sets
    ]
    for centroids, actual, num_reassigned in zip(
        centroid_sets, *kmeans._assign_clusters(points, centroid_sets, previous)
    ):
        labels = squared_distances(centroids).argmin(axis=1)
        assert (
            actual.sizes.tolist()
            == np.bincount(labels, minlength=len(centroids)).tolist()
        )
        assert actual.means[0] == pytest.approx(points[labels == 0].mean(axis=0))
        assert actual.inertia == squared_distances(centroids).min(axis=1).sum()
        assert num_reassigned == np.count_nonzero(
            labels != squared_distances(centroids + 1).argmin(axis=1)
        )
    assert input_sizes.count(len(points)) == 1
