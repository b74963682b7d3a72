"""Splitting and hashing the words of many texts at once, inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from basketry.functions.lots import splitmix64

# Texts are worked on in slices of about this size, in which every row counts as some bytes more.
_SLICE_BYTES = 2**20
_ROW_BYTES = 1024


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts, so that working memory does not follow the batch size."""
    sizes = np.int64(pc.binary_length(texts)) + _ROW_BYTES
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _SLICE_BYTES, prepend=-1)
    )
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def sanitise_utf8(text: Column | str) -> Column:
    """The text as the functions here need it: never null, and with broken UTF-8 replaced."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_text_batches(
    text: Column | str, compute: Callable[[pa.Array], pa.Array], ddl: str
) -> Column:
    """A column of type ``ddl`` from a function that gives one value for each text of a slice."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(some) for some in iter_slices(texts)])

    return arrow_udf(compute_batch, ddl)(sanitise_utf8(text))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets that bound each text in them."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The offsets in ``utf8_bytes`` at which a word begins."""
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    after_blank = np.concatenate([[True], blank])
    after_blank[bounds] = True
    return np.flatnonzero(after_blank[:-1] & ~blank)


def word_count(text: Column | str) -> Column:
    """The number of words; 0 for a null text."""

    def count(texts: pa.Array) -> pa.Array:
        data, bounds = utf8_bytes(texts)
        return pa.array(np.diff(word_starts(data, bounds).searchsorted(bounds)))

    return map_text_batches(text, count, "bigint")


@dataclass(frozen=True)
class TokenBatch:
    """The words or lines of some texts, in order: each one's ``owner`` text and vocabulary id."""

    vocabulary: pa.Array
    ids: np.ndarray
    owner: np.ndarray
    texts: int

    @classmethod
    def words(cls, texts: pa.Array) -> TokenBatch:
        """All words."""
        return cls._of(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> TokenBatch:
        """The lines that have a word. Only a line feed ends a line."""
        return cls._of(pc.split_pattern(texts, "\n"))

    @classmethod
    def _of(cls, lists: pa.ListArray) -> TokenBatch:
        coded = lists.flatten().dictionary_encode()
        ids = np.int64(coded.indices)
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths())
        filled = (
            np.asarray(pc.binary_length(pc.ascii_ltrim_whitespace(coded.dictionary)))
            > 0
        )
        return cls(coded.dictionary, ids[filled[ids]], owner[filled[ids]], len(lists))

    def folded_hashes(self) -> np.ndarray:
        """A hash of each token in lower case, which is the same in every task."""
        folded = pc.utf8_lower(self.vocabulary).to_numpy(zero_copy_only=False)
        return pd.util.hash_array(folded, categorize=False)[self.ids]

    def counts(self) -> np.ndarray:
        """Per text, its number of tokens."""
        return np.diff(self._bounds())

    def total(self, per_token: np.ndarray) -> np.ndarray:
        """Per text, the sum of a whole number or flag that is given for each token."""
        sums = np.zeros(len(per_token) + 1, np.int64)
        np.cumsum(per_token, out=sums[1:])
        return np.diff(sums[self._bounds()])

    def frequencies(self) -> tuple[np.ndarray, np.ndarray]:
        """For every distinct token of every text: that text, and how often the token is in it."""
        size = max(len(self.vocabulary), 1)
        keys, counts = np.unique(self.owner * size + self.ids, return_counts=True)
        return keys // size, counts

    def _bounds(self) -> np.ndarray:
        return self.owner.searchsorted(np.arange(self.texts + 1))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive hashes; their order matters."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(width):
        combined = splitmix64(combined ^ hashes[offset : offset + count])
    return combined
