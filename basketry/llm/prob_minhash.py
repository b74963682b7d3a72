"""Weighted shingles, probability Jaccard similarity and ProbMinHash signatures.

The similarity is defined in Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index
of Probability Distributions"; with equal weights it is the usual Jaccard index. The signature is
from Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability)
Jaccard Similarity".
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from basketry.functions.lots import splitmix64
from basketry.llm.words import TokenBatch, rolling_hashes

_MAX_CELLS_PER_BATCH = 2**20


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of a batch of texts, stored as ``hashes`` sorted within each text.

    A shingle occurring n times in a text has weight 1 + ln n, so repetition counts but a heavily
    repeated line does not dominate. ``bounds`` holds the offsets that delimit the texts.
    """

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build lowercase ``width``-word shingles. Shorter or blank texts yield one shingle."""
        words = TokenBatch.words(texts)
        counts = words.counts()
        padding = np.maximum(width - counts, 0)
        hashes = np.insert(
            words.folded_hashes(), np.repeat(np.cumsum(counts), padding), 0
        )
        windows = rolling_hashes(hashes, width)
        ends = np.cumsum(counts + padding)
        distinct = [
            np.unique(windows[start : end - width + 1], return_counts=True)
            for start, end in zip(ends - counts - padding, ends)
        ]
        hashes, frequencies = map(np.concatenate, zip(*distinct))
        bounds = np.cumsum([0, *(len(text_hashes) for text_hashes, _ in distinct)])
        return cls(hashes, 1 + np.log(frequencies), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """Return the text index of each shingle."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def parts(self) -> np.ndarray:
        """Return the shingle weights, normalised to sum to 1 within each text."""
        return (
            self.weights
            / np.add.reduceat(self.weights, self.bounds[:-1])[self.owners()]
        )

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit hashes per text, equal for texts with the same shingles and weights."""
        mixed_hashes = splitmix64(
            self.hashes + np.uint64(np.rint(np.exp(self.weights - 1)))
        )
        return np.add.reduceat(
            np.column_stack([mixed_hashes, splitmix64(mixed_hashes)]), self.bounds[:-1]
        )

    def signatures(self, num_registers: int) -> np.ndarray:
        """Return each text's ProbMinHash signature, with one shingle hash per register.

        Two texts match on a register with probability equal to their similarity. Each shingle is a
        Poisson process, seeded by its hash, with its weight as the rate. Each arrival goes to a
        random register, which keeps the earliest shingle. A shingle stops once its arrival time
        exceeds those of all its text's registers, leaving about ``num_registers`` *
        ln ``num_registers`` arrivals per text in addition to one per shingle.
        """
        min_times = np.full(len(self) * num_registers, np.inf)
        registers = np.zeros(len(min_times), np.uint64)
        text_indices = self.owners()
        hashes = self.hashes
        weights = self.weights
        last_times, num_draws = np.zeros(len(hashes)), 0
        while len(hashes):
            steps = np.arange(
                num_draws, num_draws + 1 + num_draws // 3, dtype=np.uint64
            )
            bits = splitmix64(hashes + splitmix64(steps)[:, None])
            intervals = (
                -np.log((np.int64(bits >> np.uint64(24)) + 0.5) / 2**40) / weights
            )
            times = last_times + np.cumsum(intervals, axis=0)
            slots = text_indices * num_registers + (
                (bits.view(np.int64) & 2**24 - 1) * num_registers >> 24
            )
            np.minimum.at(min_times, slots.ravel(), times.ravel())
            min_indices = np.flatnonzero(min_times[slots] == times)
            registers[slots.ravel()[min_indices]] = hashes[min_indices % len(hashes)]
            stop_times = min_times.reshape(-1, num_registers).max(axis=1)
            active = np.flatnonzero(times[-1] < stop_times[text_indices])
            text_indices = text_indices[active]
            hashes = hashes[active]
            weights = weights[active]
            last_times = times[-1, active]
            num_draws = num_draws + len(steps)
        return registers.reshape(-1, num_registers)

    def similarity(self, left: int, right: int) -> float:
        """Return the exact probability Jaccard similarity of two texts in the batch.

        This is the sum, over shared shingles i, of 1 / sum_j max(x_j / x_i, y_j / y_i). With
        shingles sorted by x / y, the maximum is the y term up to i and the x term after it.
        """
        left_slice, right_slice = (
            slice(*self.bounds[index : index + 2]) for index in (left, right)
        )
        _, left_indices, right_indices = np.intersect1d(
            self.hashes[left_slice], self.hashes[right_slice], True, True
        )
        x = self.weights[left_slice][left_indices]
        y = self.weights[right_slice][right_indices]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sums = self.weights[left_slice].sum() - np.cumsum(x)
        y_prefix_sums = self.weights[right_slice].sum() - y.sum() + np.cumsum(y)
        return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))

    def similarity_bounds(self) -> np.ndarray:
        """Return a matrix of upper bounds on pairwise ``similarity``, exact for most pairs.

        If shared shingles make up fractions a and b of two texts' weights, the similarity is at most
        1 / (1/a + 1/b - 1). The fractions are matrix products over shingles found in multiple texts.
        """
        text_indices = self.owners()
        fractions = self.parts()
        order = np.argsort(self.hashes)
        equals_next = np.diff(self.hashes[order]) == 0
        is_shared = np.append(equals_next, False) | np.append(False, equals_next)
        entries = order[is_shared]
        col_indices = np.cumsum(np.append(True, ~equals_next)[is_shared]) - 1
        overlap = np.zeros((len(self), len(self)))
        block_width = max(_MAX_CELLS_PER_BATCH // len(self), 1)
        for start in range(0, col_indices.max(initial=-1) + 1, block_width):
            block = slice(*col_indices.searchsorted([start, start + block_width]))
            block_weights = np.zeros((len(self), col_indices[block][-1] - start + 1))
            block_weights[text_indices[entries[block]], col_indices[block] - start] = (
                fractions[entries[block]]
            )
            overlap += block_weights @ np.sign(block_weights).T
        product = overlap * overlap.T
        return np.divide(
            product, overlap + overlap.T - product, out=product, where=product > 0
        )


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and return one hash per band."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for register in signatures.reshape(len(signatures), num_bands, -1).transpose(
        2, 0, 1
    ):
        keys = splitmix64(keys ^ register)
    return keys.view(np.int64)
