"""Lossless compression of float32 vectors to reduce shuffle size.

The three low bytes of a float are effectively random. The high byte holds the sign and most of the
exponent. Magnitudes within a vector are similar, so high bytes are delta-encoded and compressed.
Customers with the same purchases have identical vectors, so vectors are also deduplicated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_FLOAT_BYTE_LAYOUT = np.dtype([("low", "<u2"), ("middle", "u1"), ("high", "u1")])
_CODEC = "zstd"


def pack_vectors(cells: pa.Array, width: int) -> pa.Array:
    """Compress binary values that each hold any number of ``width``-dimensional vectors."""
    payloads = [
        _encode_vectors(raw, width) if len(raw) else []
        for raw in _to_byte_arrays(cells)
    ]
    packed, buffers = _allocate_binary_array(
        [sum(segment.nbytes for segment in segments) for segments in payloads]
    )
    for buffer, segments in zip(buffers, payloads):
        for segment in segments:
            target, buffer = np.split(buffer, [segment.nbytes])
            target.view(segment.dtype)[:] = segment
    return packed


def unpack_vectors(cells: pa.Array, width: int) -> pa.Array:
    """Decompress the output of ``pack_vectors`` bit for bit. Nulls become empty values."""
    payloads = _to_byte_arrays(cells)
    counts = [
        int(np.frombuffer(payload, np.int32, 1)[0]) if len(payload) else 0
        for payload in payloads
    ]
    unpacked, buffers = _allocate_binary_array(
        [count * width * _FLOAT_BYTE_LAYOUT.itemsize for count in counts]
    )
    for buffer, payload in zip(buffers, payloads):
        if len(payload):
            _decode_vectors_into(payload, buffer.view(np.uint32).reshape(-1, width))
    return unpacked


def _encode_vectors(raw: np.ndarray, width: int) -> list[np.ndarray]:
    """Encode raw vector bytes as a header followed by the deduplicated vectors' byte segments.

    The header holds the vector count, the duplicate count and the ``_find_duplicates`` indices.
    """
    vectors = raw.view(np.uint32).reshape(-1, width)
    duplicate_idx, original_idx = _find_duplicates(vectors)
    header = np.concatenate(
        [[len(vectors), len(duplicate_idx)], duplicate_idx, original_idx],
        dtype=np.int32,
    )
    float_bytes = (
        np.delete(vectors, duplicate_idx, axis=0).ravel().view(_FLOAT_BYTE_LAYOUT)
    )
    high = float_bytes["high"].copy().reshape(-1, width)
    max_high = (high & 0x7F).max(axis=1, keepdims=True)
    compressed = pa.compress(np.append(max_high, max_high - high), _CODEC)
    return [
        header,
        float_bytes["low"],
        float_bytes["middle"],
        np.frombuffer(compressed, np.uint8),
    ]


def _decode_vectors_into(payload: np.ndarray, vectors: np.ndarray) -> None:
    """Decode concatenated ``_encode_vectors`` segments from ``payload`` into ``vectors``."""
    num_vectors, num_duplicates = np.frombuffer(payload, np.int32, 2).tolist()
    header = np.frombuffer(payload, np.int32, 2 + 2 * num_duplicates)
    duplicate_idx, original_idx = np.split(header[2:], 2)
    distinct = np.empty((num_vectors - num_duplicates, vectors.shape[1]), np.uint32)
    low, middle, compressed = np.split(
        payload[header.nbytes :], [2 * distinct.size, 3 * distinct.size]
    )
    decompressed = pa.decompress(compressed, len(distinct) + distinct.size, _CODEC)
    max_high, deltas = np.split(np.frombuffer(decompressed, np.uint8), [len(distinct)])
    float_bytes = distinct.ravel().view(_FLOAT_BYTE_LAYOUT)
    float_bytes["low"], float_bytes["middle"] = (
        low.view(_FLOAT_BYTE_LAYOUT["low"]),
        middle,
    )
    float_bytes["high"] = (max_high[:, None] - deltas.reshape(distinct.shape)).ravel()
    vectors[np.delete(np.arange(num_vectors), duplicate_idx)] = distinct
    vectors[duplicate_idx] = vectors[original_idx]


def _find_duplicates(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate vectors and of their first occurrences.

    Each vector is compared only with the first vector that has the same checksum.
    """
    checksums = np.unique_all(vectors.sum(axis=1))
    first_idx = checksums.indices[checksums.inverse_indices]
    candidate_idx = np.flatnonzero(first_idx != np.arange(len(vectors)))
    duplicate_idx = candidate_idx[
        (vectors[candidate_idx] == vectors[first_idx[candidate_idx]]).all(axis=1)
    ]
    return duplicate_idx, first_idx[duplicate_idx]


def _to_byte_arrays(cells: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(cell.as_buffer() or b"", np.uint8) for cell in cells]


def _allocate_binary_array(sizes: list[int]) -> tuple[pa.Array, list[np.ndarray]]:
    """Allocate a binary array with the given value sizes, plus a zero-copy writable view of each."""
    offsets = np.cumsum([0, *sizes])
    data = np.empty(offsets[-1], np.uint8)
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers), np.split(
        data, offsets[1:-1]
    )
