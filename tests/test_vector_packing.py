"""Tests for lossless packing of vectors before a shuffle."""

import numpy as np
import pyarrow as pa
import pytest

from basketry.operators.vector_packing import pack_vectors, unpack_vectors


@pytest.mark.parametrize("width", [1, 3, 50])
def test_round_trip_preserves_arbitrary_bit_patterns(width):
    rng = np.random.default_rng(0)
    edge_values = np.float32(
        [0.0, -0.0, np.inf, -np.inf, np.nan, 1e-45, -3e38] * width
    ).tobytes()
    cells = [rng.bytes(4 * width * count) for count in (2, 1, 0, 999)] + [edge_values]
    packed = pack_vectors(pa.array(cells)[1:], width)
    assert unpack_vectors(packed, width).to_pylist() == cells[1:]
    assert unpack_vectors(packed[2:], width).to_pylist() == cells[3:]


def test_null_and_empty_cells_pack_to_zero_bytes():
    empty_cells = pa.array([None, b""], pa.binary())
    assert pack_vectors(empty_cells, 50).to_pylist() == [b"", b""]
    assert unpack_vectors(empty_cells, 50).to_pylist() == [b"", b""]
    assert unpack_vectors(pack_vectors(empty_cells[:0], 50), 50).to_pylist() == []


def test_packing_compresses_vectors_with_widely_varying_norms():
    rng = np.random.default_rng(1)
    vectors = np.float32(
        rng.normal(size=(5000, 50)) * 10 ** rng.uniform(-15, 0, (5000, 1))
    )
    assert (
        pack_vectors(pa.array([vectors.tobytes()]), 50).nbytes < 0.87 * vectors.nbytes
    )


def test_packing_deduplicates_identical_vectors_but_not_permutations():
    distinct_vectors = np.float32(np.random.default_rng(2).normal(size=(100, 50)))
    cells = pa.array(
        [np.vstack([*[distinct_vectors] * 10, distinct_vectors[:, ::-1]]).tobytes()]
    )
    packed = pack_vectors(cells, 50)
    assert unpack_vectors(packed, 50) == cells
    assert packed.nbytes < 2.5 * distinct_vectors.nbytes
