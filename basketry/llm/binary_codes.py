"""Encode vectors as binary codes by iterative quantisation, split into multi-index hash keys.

Vectors are centred, projected onto their principal axes and rotated to minimise the error of sign
quantisation (Gong and Lazebnik, "Iterative Quantization"). Codes at a small Hamming distance very
likely match in at least one substring, so each substring keys a hash table (Norouzi, Punjani and
Fleet, "Fast Search in Hamming Space with Multi-Index Hashing").
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SUBSTRING_BITS = 32

_MAX_AXES = 256
_ITERATIONS = 20
_PROBES = 8192


def to_unit_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Return L2-normalised float64 vectors. Components beyond ``dimensions`` wrap around."""
    lengths = np.int64(pc.list_value_length(vectors))
    values = np.asarray(pc.list_flatten(vectors), np.float64)
    if (lengths != dimensions).any():
        row_idx = np.repeat(np.arange(len(lengths)), lengths)
        col_idx = (
            np.arange(len(row_idx)) - (np.cumsum(lengths) - lengths)[row_idx]
        ) % dimensions
        values = np.bincount(
            row_idx * dimensions + col_idx, values, len(lengths) * dimensions
        )
    return _l2_normalise(values.reshape(-1, dimensions))


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    tiny = np.finfo(float).tiny
    rows = rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True), tiny)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), tiny)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Refine a random rotation by alternating sign quantisation and orthogonal Procrustes steps."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q.astype(
        points.dtype
    )
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-3 * rotation
        )
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class CodeBook:
    """The mean (``centre``) and hyperplanes (``planes``) used to compute each hash table's key.

    Vectors are considered dissimilar if the Hamming distance of their codes exceeds ``radius``.
    """

    centre: np.ndarray
    planes: np.ndarray
    tables: int
    radius: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        threshold: float,
        n_tables: int,
        recall: float,
        seed: int,
    ) -> CodeBook:
        """Fit a codebook to unit vectors, concatenating enough rotations to cover all tables.

        Calibration pairs sample vectors with synthetic neighbours exactly at the threshold, the
        hardest pairs to find, and picks the longest substrings that reach ``recall`` on them.
        """
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        centred = sample - centre
        max_bits = n_tables * MAX_SUBSTRING_BITS
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_AXES:]
        projected = np.float32(centred @ axes)
        n_rotations = math.ceil(max_bits / axes.shape[1])
        rotations = [learn_rotation(projected, rng) for _ in range(n_rotations)]
        planes = axes @ np.hstack(rotations)[:, :max_bits]

        probes = np.resize(sample, (_PROBES, sample.shape[1]))
        pair_codes = [
            np.float32(vectors - centre) @ np.float32(planes) > 0
            for vectors in (probes, _simulate_neighbours(probes, threshold, rng))
        ]
        mismatches = (pair_codes[0] != pair_codes[1]).reshape(_PROBES, n_tables, -1)
        longest_match = (
            np.logical_and.accumulate(~mismatches, axis=2).sum(axis=2).max(axis=1)
        )
        key_bits = np.quantile(longest_match, 1 - recall, method="lower")
        radius = math.ceil(1.25 * mismatches[:, :, :key_bits].sum(axis=(1, 2)).max())
        key_planes = planes.reshape(len(planes), n_tables, -1)[:, :, :key_bits]
        return cls(
            centre,
            key_planes.reshape(len(planes), n_tables * key_bits),
            n_tables,
            radius,
        )

    def substrings(self, vectors: pa.Array) -> np.ndarray:
        """Return the code substring for each vector and hash table, packed into an integer."""
        signs = (
            to_unit_vectors(vectors, len(self.centre)) - self.centre
        ) @ self.planes > 0
        powers = 1 << np.arange(signs.shape[1] // self.tables, dtype=np.uint32)
        return signs.reshape(len(signs), self.tables, len(powers)) @ powers


def _simulate_neighbours(
    probes: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Create neighbours at the given cosine similarity, rotating roughly towards random probes."""
    targets = rng.permutation(probes) + rng.normal(0, 1e-4, probes.shape)
    orthogonal = _l2_normalise(targets - probes * np.vecdot(targets, probes)[:, None])
    return cosine * probes + math.sqrt(1 - cosine**2) * orthogonal
