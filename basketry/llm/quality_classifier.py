"""Text quality classifier trained by positive-unlabelled (PU) learning, without negative labels.

Unlabelled text is a mixture of high-quality (positive) and low-quality (negative) examples. Given
the positive fraction, or class prior, the negative risk is the unlabelled risk minus the
prior-weighted risk on the positives. Training keeps this estimate non-negative (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator"). The prior comes from the best-bin
estimator of Garg et al., "Mixture Proportion Estimation and PU Learning: A Modern Approach".
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from basketry.functions.lots import SEED, hash_uniform
from basketry.llm.adam import adam_optimise
from basketry.llm.samples import bottom_k_sample
from basketry.llm.text_statistics import RATIOS, compute_batch_counts
from basketry.llm.words import TokenBatch, map_text_batches

SAMPLE_SIZE = 8000

_WORD_BUCKETS = 512
_NUM_STATISTICS = len(RATIOS) + 1
_NUM_FEATURES = _NUM_STATISTICS + _WORD_BUCKETS
_MAX_PRIOR = 0.99
_TRAIN_STEPS = 300
_LEARNING_RATE = 0.2

# Weight decay, later divided by the number of positives: weak on the few text statistics, strong
# on the hashed word features, none on the bias.
_WEIGHT_DECAY = np.float32([0.1] * _NUM_STATISTICS + [3] * _WORD_BUCKETS + [0])


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression over text statistics and hashed words, with its estimated class prior."""

    weights: np.ndarray
    bias: float
    prior: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        positives: DataFrame,
        sample_size: int = SAMPLE_SIZE,
        seed: int = SEED,
    ) -> QualityModel:
        """Train on documents whose ``doc_id`` is in ``positives``, with all ``docs`` as unlabelled.

        Samples at most ``sample_size`` documents from each set, deduplicated by id, and does not
        truncate their text. If there are no positive documents, every text scores 0.5.
        """

        def sample_ids(ids: DataFrame, is_positive: bool) -> DataFrame:
            sample_key = hash_uniform(
                ["doc_id"], f"quality sample, trusted {is_positive}", seed
            )
            sampled_ids = bottom_k_sample(
                ids.select("doc_id").distinct(), sample_key, sample_size
            )
            return sampled_ids.withColumn("is_trusted", lit(is_positive))

        def featurise_batch(texts: pa.Array) -> pa.Array:
            rows = pa.FixedSizeListArray.from_arrays(
                _extract_features(texts).ravel(), _NUM_FEATURES
            )
            return rows.cast(pa.list_(pa.float32()))

        sample = (
            docs.select("doc_id", "text")
            .join(
                broadcast(sample_ids(positives, True).union(sample_ids(docs, False))),
                "doc_id",
            )
            .withColumn(
                "features", map_text_batches("text", featurise_batch, "array<float>")
            )
            .groupBy("doc_id", "is_trusted")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = np.asarray(sample["features"].combine_chunks().flatten()).reshape(
            -1, _NUM_FEATURES
        )
        is_positive = np.asarray(sample["is_trusted"], bool)
        return cls.from_features(features[is_positive], features[~is_positive])

    @classmethod
    def from_features(
        cls, positives: np.ndarray, unlabelled: np.ndarray
    ) -> QualityModel:
        """Estimate the class prior and minimise the non-negative PU risk."""
        if not len(positives) or not len(unlabelled):
            return cls(np.zeros(_NUM_FEATURES), 0.0, 0.5)
        mean = unlabelled.mean(axis=0)
        scale = np.ones(_NUM_FEATURES, np.float32)
        scale[:_NUM_STATISTICS] = np.maximum(
            unlabelled[:, :_NUM_STATISTICS].std(axis=0), 0.05
        )
        positives, unlabelled = (
            np.pad((features - mean) / scale, [(0, 0), (0, 1)], constant_values=1)
            for features in (positives, unlabelled)
        )
        prior = _estimate_class_prior(positives, unlabelled)
        *weights, bias = _minimise_risk(positives, unlabelled, prior, prior)
        return cls(weights / scale, float(bias - weights @ (mean / scale)), prior)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is treated as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            logits = (np.float64(_extract_features(texts)) * self.weights).sum(
                axis=1
            ) + self.bias
            return pa.array(_sigmoid(logits))

        return map_text_batches(text, score_batch, "double")


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return each text's log-scaled word count and ratios, and sqrt hashed term frequencies."""
    words = TokenBatch.words(texts)
    counts = compute_batch_counts(words, TokenBatch.lines(texts))
    ratios = [
        counts[numer] / np.maximum(counts[denom], 1) for numer, denom in RATIOS.values()
    ]
    indices = words.owner * _WORD_BUCKETS + np.int64(
        words.folded_hashes() % _WORD_BUCKETS
    )
    term_freqs = np.bincount(indices, minlength=len(texts) * _WORD_BUCKETS).reshape(
        len(texts), -1
    )
    term_freqs = np.sqrt(term_freqs / np.maximum(counts["n_words"], 1)[:, None])
    return np.float32(
        np.column_stack([*np.log1p([counts["n_words"], *ratios]), term_freqs])
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, pos_weight: float, prior: float
) -> np.ndarray:
    """Fit logistic weights, bias last. A prior of 0 treats all unlabelled texts as negative."""
    weights = np.zeros(positives.shape[1], np.float32)
    decay = _WEIGHT_DECAY / len(positives)
    pos_mean = positives.mean(axis=0)

    def compute_gradients() -> list[np.ndarray]:
        pos_logits = positives @ weights
        unl_logits = unlabelled @ weights
        neg_risk = (
            np.logaddexp(0, unl_logits).mean()
            - prior * np.logaddexp(0, pos_logits).mean()
        )
        pos_as_neg_grad = _sigmoid(pos_logits) @ positives / len(positives)
        neg_grad = (
            _sigmoid(unl_logits) @ unlabelled / len(unlabelled)
            - prior * pos_as_neg_grad
        )
        if neg_risk < 0:
            return [decay * weights - neg_grad]
        return [decay * weights + neg_grad + pos_weight * (pos_as_neg_grad - pos_mean)]

    adam_optimise([weights], compute_gradients, _TRAIN_STEPS, _LEARNING_RATE)
    return weights


def _estimate_class_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the positive fraction of the unlabelled texts, lowered by two standard errors.

    At a score threshold that no negative reaches, the ratio of the unlabelled pass rate to the
    positive pass rate equals the prior. Scores are out-of-fold, using two folds. The estimate is
    biased low because underestimating the prior only reduces the scores of positives, while
    overestimating it inflates the scores of negatives.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return 0.5
    fold_models = [
        _minimise_risk(positives[fold::2], unlabelled[fold::2], 1, 0) for fold in (1, 0)
    ]
    pos_scores, unl_scores = (
        np.sort(
            np.concatenate(
                [rows[fold::2] @ model for fold, model in enumerate(fold_models)]
            )
        )
        for rows in (positives, unlabelled)
    )
    pos_tail, unl_tail = (
        1 - x.searchsorted(pos_scores) / len(x) for x in (pos_scores, unl_scores)
    )
    margin = 2 * np.sqrt(1 / len(pos_scores) + 1 / len(unl_scores))
    best_bin = np.argmin((unl_tail + margin) / pos_tail)
    pos_rate = pos_tail[best_bin]
    unl_rate = max(unl_tail[best_bin], 1 / len(unl_scores))
    rel_error = np.sqrt(
        (1 / pos_rate - 1) / len(pos_scores) + (1 / unl_rate - 1) / len(unl_scores)
    )
    return float(min(unl_rate / pos_rate * np.exp(-2 * rel_error), _MAX_PRIOR))
