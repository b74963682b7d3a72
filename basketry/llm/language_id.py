"""Language identification using a small byte-level convolutional neural network (CNN).

The model embeds the bytes of a fixed-length window, applies convolution filters of several widths,
max-pools each filter and predicts the language with a softmax. Texts of any length are split into
overlapping windows, and the window predictions are averaged, weighted by letter count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, substring

from basketry.functions.lots import SEED, hash_uniform
from basketry.llm.adam import adam_optimise
from basketry.llm.words import map_text_batches, sanitise_utf8, utf8_bytes
from basketry.operators.partial_sums import split_into_chunks
from basketry.session import materialize

UNDETERMINED = "und"
SAMPLE_SIZE = 4096
MAX_LANGUAGES = 1024

_EXCERPT_CHARS = 1024
_WINDOW_BYTES = 64
_KERNEL_WIDTHS = (2, 3, 5)
_MAX_KERNEL_WIDTH = max(_KERNEL_WIDTHS)
_EMBEDDING_DIM = 8
_PAD_BYTE = ord(" ")

_TRAIN_BATCH_SIZE = 128
_LEARNING_RATE = 0.02
_INFERENCE_BATCH_SIZE = 512


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN weights. Each filter is a column of ``kernels``, zero-padded past its width."""

    embedding: np.ndarray
    kernels: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def train(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        num_filters: int,
        steps: int,
        seed: int,
    ) -> ByteNetwork:
        """Minimise cross-entropy on class-balanced batches. Labels are zero-based class indices."""
        rng = np.random.default_rng(seed)
        class_counts = np.bincount(labels)
        kernel_mask = (
            np.arange(_MAX_KERNEL_WIDTH * _EMBEDDING_DIM)[:, None]
            < np.repeat(_KERNEL_WIDTHS, num_filters) * _EMBEDDING_DIM
        )
        params = [
            rng.normal(0, 1, (256, _EMBEDDING_DIM)),
            rng.normal(0, 0.2, kernel_mask.shape) * kernel_mask,
            np.zeros(kernel_mask.shape[1]),
            rng.normal(0, 0.05, (kernel_mask.shape[1], len(class_counts))),
            np.zeros(len(class_counts)),
        ]
        params = [np.float32(param) for param in params]
        sample_probs = 1 / (class_counts[labels] * len(class_counts))
        network = cls(*params)
        batches = iter(
            rng.choice(len(labels), (steps, _TRAIN_BATCH_SIZE), p=sample_probs)
        )

        def compute_batch_gradients() -> list[np.ndarray]:
            batch = next(batches)
            # Randomly truncate some windows to simulate short texts.
            length_mask = np.arange(windows.shape[1]) < rng.integers(
                4, 4 * _WINDOW_BYTES, (_TRAIN_BATCH_SIZE, 1)
            )
            grads = network.gradients(
                np.where(length_mask, windows[batch], _PAD_BYTE), labels[batch]
            )
            grads[1] *= kernel_mask
            return grads

        adam_optimise(params, compute_batch_gradients, steps, _LEARNING_RATE)
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities per window, pooling incrementally to stay in the CPU cache."""
        max_activations = np.full(
            (len(windows), self.kernels.shape[1]), -np.inf, self.kernels.dtype
        )
        for patches in self._patches(windows).transpose(1, 0, 2):
            np.maximum(max_activations, patches @ self.kernels, out=max_activations)
        return self._softmax(np.maximum(max_activations + self.kernel_bias, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy for each parameter, in field order."""
        patches = np.ascontiguousarray(self._patches(windows))
        activations = patches @ self.kernels
        max_indices = activations.argmax(axis=1, keepdims=True)
        pooled = np.maximum(
            np.take_along_axis(activations, max_indices, 1)[:, 0] + self.kernel_bias, 0
        )
        d_output = self._softmax(pooled) / len(labels)
        d_output[np.arange(len(labels)), labels] -= 1 / len(labels)
        d_pooled = (d_output @ self.output.T) * (pooled > 0)
        d_activations = np.zeros_like(activations)
        np.put_along_axis(d_activations, max_indices, d_pooled[:, None], 1)
        d_patches = (d_activations @ self.kernels.T).reshape(-1, _EMBEDDING_DIM)
        patch_bytes = sliding_window_view(windows, _MAX_KERNEL_WIDTH, axis=1).ravel()
        return [
            np.column_stack(
                [np.bincount(patch_bytes, grad, 256) for grad in d_patches.T]
            ),
            np.tensordot(patches, d_activations, axes=([0, 1], [0, 1])),
            d_pooled.sum(axis=0),
            pooled.T @ d_output,
            d_output.sum(axis=0),
        ]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the byte embeddings spanned by the widest filter, per window and position."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        return sliding_window_view(
            embedded, _MAX_KERNEL_WIDTH * _EMBEDDING_DIM, axis=1
        )[:, ::_EMBEDDING_DIM]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the sorted language labels and the trained network."""

    languages: list[str]
    network: ByteNetwork | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_size: int = SAMPLE_SIZE,
        num_filters: int = 16,
        steps: int = 400,
        seed: int = SEED,
    ) -> LanguageModel:
        """Train on ``text`` and ``lang``, skipping rows with no language label or no letters.

        Training uses a random excerpt from each of at most ``sample_size`` distinct texts, roughly
        balanced across languages. ``num_filters`` is the number of filters per kernel width. For
        dozens of languages, increase ``sample_size``, ``num_filters`` and ``steps``.
        """
        sample = _sample_excerpts(docs, sample_size, seed)
        if not len(sample):
            return cls([], None)
        languages, labels = np.unique_inverse(np.asarray(sample["lang"]))
        windows, text_indices = _build_byte_windows(sample["excerpt"].combine_chunks())
        return cls(
            list(languages),
            ByteNetwork.train(windows, labels[text_indices], num_filters, steps, seed),
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the full text's most likely ``lang`` and its probability, ``score``.

        Ties resolve to the first language. Returns 'und' with score 0 if the text is null or has
        no letters, or if the model had no training data.
        """
        # A bound method would serialise this class to executors, including session state via ``fit``.
        predict_fn = partial(_predict_batch, self.languages, self.network)
        return map_text_batches(text, predict_fn, "lang string, score double")


def _predict_batch(
    languages: list[str], network: ByteNetwork | None, texts: pa.Array
) -> pa.StructArray:
    probs = np.zeros((len(texts), 1 + len(languages)))
    if network:
        windows, text_indices = _build_byte_windows(texts)
        chunks = split_into_chunks(windows, _INFERENCE_BATCH_SIZE)
        window_probs = np.vstack([network.probabilities(chunk) for chunk in chunks])
        window_weights = (
            np.count_nonzero(windows[:, :_WINDOW_BYTES] >= ord("a"), axis=1) + 1e-3
        )
        sums = np.column_stack(
            [np.bincount(text_indices, window_weights * p) for p in window_probs.T]
        )
        probs[:, 1:] = sums / sums.sum(axis=1, keepdims=True)
        probs[~np.asarray(pc.match_substring_regex(texts, r"\pL"))] = 0
    predictions = pa.array([UNDETERMINED, *languages]).take(probs.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [predictions, probs.max(axis=1).round(4)], ["lang", "score"]
    )


def _build_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased byte windows, at least one per text, and the text index of each window.

    Windows overlap so that a filter sees each byte n-gram once. A text's last window is padded.
    """
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    length = _WINDOW_BYTES + _MAX_KERNEL_WIDTH - 1
    counts = np.maximum(-(-np.diff(offsets) // _WINDOW_BYTES), 1)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    starts = (
        offsets[text_indices]
        + (np.arange(len(text_indices)) - (np.cumsum(counts) - counts)[text_indices])
        * _WINDOW_BYTES
    )
    windows = sliding_window_view(np.pad(data, (0, length)), length)[starts]
    windows[np.arange(length) >= (offsets[text_indices + 1] - starts)[:, None]] = (
        _PAD_BYTE
    )
    return windows, text_indices


def _sample_excerpts(docs: DataFrame, sample_size: int, seed: int) -> pa.Table:
    """Return a stratified training sample with ``lang`` and ``excerpt``, in deterministic order."""
    labelled = docs.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull()
    )
    lang_counts = materialize(labelled.groupBy("lang").count())
    languages = lang_counts.count()
    if languages > MAX_LANGUAGES:
        raise ValueError(
            f"{languages} languages are labelled; at most {MAX_LANGUAGES} are learnt."
        )
    # Approximate each text's rank in a random ordering of its language.
    sample_rank = (
        hash_uniform(["text"], "language sample", seed) * col("count")
    ).alias("ticket")
    max_offset = greatest(F.length("text") - _EXCERPT_CHARS, lit(0))
    start = (hash_uniform(["text"], "language excerpt", seed) * max_offset).cast(
        "int"
    ) + 1
    excerpt = sanitise_utf8(substring("text", start, _EXCERPT_CHARS))
    return (
        labelled.join(broadcast(lang_counts), "lang")
        .filter((sample_rank * languages < sample_size) & col("text").rlike(r"\p{L}"))
        .select(sample_rank, "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("ticket", "lang")
        .limit(sample_size)
        .toArrow()
    )
