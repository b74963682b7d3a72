"""Tests for near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from basketry.llm import embedding_duplicates, queries
from basketry.llm.binary_codes import CodeBook, learn_rotation
from basketry.llm.candidate_groups import in_tiles
from basketry.llm.embedding_duplicates import IndexSettings, find_duplicate_embeddings
from tests.llm.support import (
    collect_by_id,
    make_test_df,
    reference_connected_components,
)
from tests.support import rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def normalise_vectors(vectors):
    return np.float64(vectors) / np.linalg.norm(
        np.float64(vectors), axis=1, keepdims=True
    )


def reference_adjacency_matrix(vectors, labels):
    adjacency = (
        normalise_vectors(vectors) @ normalise_vectors(vectors).T >= 0.98
    ) & np.equal.outer(labels, labels)
    return adjacency & ~np.eye(len(labels), dtype=bool)


@pytest.mark.parametrize(
    "dimensions, offset, slice_size", [(64, 0, 512), (48, 1, 20), (3, 0, 64)]
)
def test_links_have_high_recall_and_are_not_overcounted(
    spark, dimensions, offset, slice_size
):
    rng = np.random.default_rng(dimensions)
    centroids = normalise_vectors(rng.normal(offset, 1, (150, dimensions)))
    # A third of the rows form one cluster, and most pairs are close to the similarity threshold.
    cluster_ids = np.concatenate([np.zeros(200, int), rng.integers(150, size=400)])
    noise = rng.normal(0, 0.14 / dimensions**0.5, (600, dimensions))
    vectors = np.float32(centroids[cluster_ids] + noise)
    vectors = np.vstack([vectors, vectors[195:215], 4 * vectors[300:310]])
    labels = np.concatenate(
        [cluster_ids % 3, cluster_ids[195:215] % 2, cluster_ids[300:310] % 3]
    )
    embeddings_df = make_test_df(
        spark, zip(range(630), vectors.tolist(), labels.tolist()), EMBEDDING_SCHEMA
    )
    actual = collect_by_id(
        find_duplicate_embeddings(embeddings_df, IndexSettings(slice_size=slice_size)),
        "vec_id",
    )

    expected_links = reference_adjacency_matrix(vectors, labels)
    link_counts = np.array([actual[vec_id]["n_links"] for vec_id in range(630)])
    assert (
        link_counts <= expected_links.sum(axis=1)
    ).all() and link_counts.sum() >= 0.995 * expected_links.sum() > 10_000
    expected_components = reference_connected_components(
        range(630), np.argwhere(expected_links).tolist()
    )
    assert (
        np.mean(
            [
                actual[vec_id]["component_id"] == expected_components[vec_id]
                for vec_id in expected_components
            ]
        )
        > 0.99
    )
    assert all(
        row["kept"] == (row["component_id"] == vec_id) for vec_id, row in actual.items()
    )


def test_tile_count_scales_linearly_with_duplicate_cluster_size(spark, monkeypatch):
    tile_counts = []

    def in_tiles_spy(*args, **kwargs):
        tiles_df = in_tiles(*args, **kwargs)
        tile_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(embedding_duplicates, "in_tiles", in_tiles_spy)
    rng = np.random.default_rng(1)
    centroid = normalise_vectors(rng.normal(size=(1, 32)))
    # Each of the six boundary vectors links to only part of the cluster.
    directions = rng.normal(size=(6, 32))
    boundary_vectors = centroid + 0.203 * normalise_vectors(
        directions - directions @ centroid.T * centroid
    )
    cluster = centroid + rng.normal(0, 0.003, (2400, 32))
    for size in (600, 2400):
        vectors = np.float32(np.vstack([boundary_vectors, cluster[:size]]))
        records = [
            (vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())
        ]
        result_df = find_duplicate_embeddings(
            make_test_df(spark, records, EMBEDDING_SCHEMA), IndexSettings(slice_size=16)
        )
        actual, expected_links = collect_by_id(
            result_df, "vec_id"
        ), reference_adjacency_matrix(vectors, np.zeros(len(vectors)))
        link_counts = np.array(
            [actual[vec_id]["n_links"] for vec_id in range(len(vectors))]
        )
        assert (link_counts <= expected_links.sum(axis=1)).all() and (
            link_counts[6:] >= size - 1
        ).all()
        assert link_counts[:6].sum() >= 0.99 * expected_links[:6].sum() > size
    assert tile_counts[1] < 8 * tile_counts[0]


def test_shared_id_does_not_link_dissimilar_vectors(spark):
    records = [
        (1, [1.0, 0.0], 1),
        (2, [1.0, 0.15], 1),
        (1, [0.0, 1.0], 1),
        (3, [0.15, 1.0], 2),
    ]
    actual = collect_by_id(
        find_duplicate_embeddings(make_test_df(spark, records, EMBEDDING_SCHEMA)),
        "vec_id",
    )
    assert {vec_id: row["n_links"] for vec_id, row in actual.items()} == {
        1: 1,
        2: 1,
        3: 0,
    }


def test_invalid_or_unlabelled_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ]
    records = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    records += [(1, [1.0, 0.0], None), (2, [1.0, 0.0], None), (None, [1.0, 0.0], 1)]
    records += [(3, [1.0, 0.0, 0.0], 1), (4, [1.0, 0.0], 2), (8, [-1.0, 0.0], 1)]
    linked_records = [
        (5, [3e38, 0.0], 1),
        (6, [1e-30, 1e-31], 1),
        (7, [1.0, 0.29], 1),
        (7, [1.0, 0.29], 1),
    ]
    actual = find_duplicate_embeddings(
        make_test_df(spark, records + linked_records, EMBEDDING_SCHEMA)
    ).collect()
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in records]
    expected_linked = [
        (5, 1, 5, True),
        (6, 3, 5, False),
        (7, 2, 5, False),
        (7, 2, 5, False),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(
        expected_singletons + expected_linked, key=str
    )


def test_empty_input_has_no_links(spark):
    assert not rows(
        find_duplicate_embeddings(make_test_df(spark, [], EMBEDDING_SCHEMA))
    )


def test_sample_link_counts_match_brute_force(spark, corpus, corpus_sql):
    embeddings = corpus_sql("FROM embeddings")
    expected_links = reference_adjacency_matrix(
        [row["embedding"] for row in embeddings], [row["label"] for row in embeddings]
    )
    actual = collect_by_id(queries.near_duplicate_embeddings(spark, corpus), "vec_id")
    assert [
        actual[row["vec_id"]]["n_links"] for row in embeddings
    ] == expected_links.sum(axis=1).tolist()


def test_rotation_reduces_quantisation_loss_and_bits_are_balanced():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 16)) * np.linspace(0.2, 2, 16)

    def quantisation_loss(rotation):
        return np.square(np.sign(points @ rotation) - points @ rotation).sum()

    learned_rotation = learn_rotation(points, rng)
    assert learned_rotation @ learned_rotation.T == pytest.approx(np.eye(16))
    assert quantisation_loss(learned_rotation) < min(
        quantisation_loss(np.linalg.qr(rng.normal(size=(16, 16))).Q) for _ in range(20)
    )
    shifted_vectors = normalise_vectors(points + 1)
    codes = CodeBook.fit(shifted_vectors, 0.98, 8, 0.9, 0).substrings(
        pa.array(shifted_vectors.tolist())
    )
    assert (codes & 1).mean(axis=0) == pytest.approx(0.5, abs=0.1)
