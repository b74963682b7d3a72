"""Tests for the silhouette pass that computes distances from every row to the cells."""

import numpy as np
import pytest

from basketry.operators import silhouette
from basketry.operators.kmeans import nearest


def test_many_cells_are_processed_in_small_chunks_and_yield_exact_sum(monkeypatch):
    points = np.random.default_rng(0).normal(size=(1500, 3))
    centroid_sets = [points[:2], points[2:7]]
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    expected = []
    for centroids in centroid_sets:
        membership = nearest(points, centroids)[:, None] == np.arange(len(centroids))
        distance_sums = distances @ membership
        cluster_sizes = membership.sum(axis=0)
        intra_dist = (distance_sums / (cluster_sizes - 1))[membership]
        inter_dist = np.where(membership, np.inf, distance_sums / cluster_sizes).min(
            axis=1
        )
        expected.append(
            ((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)).sum()
        )

    def local_sum_over_rows(rows, summarise, shape, rows_at_once=4096):
        return sum(map(summarise, silhouette.split_into_chunks(rows, rows_at_once)))

    chunk_sizes, sqrt = [], np.sqrt
    monkeypatch.setattr(
        np, "sqrt", lambda x, **kwargs: chunk_sizes.append(x.size) or sqrt(x, **kwargs)
    )
    monkeypatch.setattr(silhouette, "sum_over_rows", local_sum_over_rows)
    singleton_cells = np.column_stack(
        [np.ones(len(points)), np.zeros(len(points)), points]
    )
    lower, upper = silhouette._silhouette_sum_bounds(
        points, singleton_cells, centroid_sets
    )
    assert lower == pytest.approx(expected) and upper == pytest.approx(expected)
    assert max(chunk_sizes) < 40_000
