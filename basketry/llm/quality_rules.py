"""Quality filtering by weak supervision: a label model weights the votes of heuristic rules.

No rule acts as a hard filter. Expectation-maximisation (EM) estimates each rule's accuracy on good
and junk texts from how the rules agree across the corpus (Dawid and Skene, "Maximum Likelihood
Estimation of Observer Error-Rates Using the EM Algorithm"). No labels are needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, greatest, lit, when

from basketry.llm.columns import unique_column_name
from basketry.llm.text_statistics import RATIOS, text_counts
from basketry.session import materialize

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Hard limits: shorter or more repetitive texts are rejected regardless of the rules' votes.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Fitting collects one count per distinct vote pattern, and there are up to 3 ** len(rules) of them.
MAX_RULES = 12

# Pseudo-count that smooths each estimate towards its prior. It only matters in a tiny corpus.
_PRIOR_DOCUMENTS = 10
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.97
_PRIOR_ACCURACY_ON_JUNK = 0.4
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Rule:
    """A labelling function over the text ratio named by ``share``.

    Votes ``GOOD`` inside the ``usual`` range and ``JUNK`` outside the ``tolerable`` range. Abstains
    in between, and on texts with fewer than ``min_words`` words.
    """

    share: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int = 1

    def vote(self, counts: Column) -> Column:
        """Return ``GOOD``, ``ABSTAIN`` or ``JUNK`` based on a text's ``text_counts``."""
        numerator, denominator = RATIOS[self.share]
        ratio = counts[numerator] / greatest(counts[denominator], lit(1))
        return (
            when(counts["n_words"] < self.min_words, ABSTAIN)
            .when(ratio.between(*self.usual), GOOD)
            .when(ratio.between(*self.tolerable), ABSTAIN)
            .otherwise(JUNK)
        )


RULES = (
    Rule("symbols", usual=(0, 0.01), tolerable=(0, 0.05)),
    Rule("plain_words", usual=(0.85, 1), tolerable=(0.7, 1), min_words=10),
    Rule("function_words", usual=(0.15, 1), tolerable=(0.08, 1), min_words=30),
    Rule("word_length", usual=(3.5, 7), tolerable=(2.5, 10), min_words=10),
    Rule("capital_words", usual=(0, 0.1), tolerable=(0, 0.5), min_words=5),
    Rule("repeated_words", usual=(0, 0.2), tolerable=(0, 0.5)),
    Rule("duplicate_lines", usual=(0, 0.1), tolerable=(0, 0.4)),
    Rule("top_word", usual=(0, 0.15), tolerable=(0, 0.25), min_words=30),
    Rule("distinct_words", usual=(0.3, 1), tolerable=(0.05, 1), min_words=30),
    Rule("finished_lines", usual=(0.8, 1), tolerable=(0.2, 1), min_words=30),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: the class prior and each rule's accuracy on good and junk texts."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, counts: Column, rules: Sequence[Rule] = RULES
    ) -> LabelModel:
        """Fit on all rows in one pass, initialising EM from the fraction of ``GOOD`` votes."""
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(
                f"A label model takes 1 to {MAX_RULES} rules, not {len(rules)}."
            )
        votes_col = array(*[rule.vote(counts) for rule in rules]).alias("votes")
        pattern_counts = sorted(
            docs.select(votes_col).groupBy("votes").count().collect()
        )
        votes = np.reshape([pattern for pattern, _ in pattern_counts], (-1, len(rules)))
        doc_counts = np.array([count for _, count in pattern_counts])
        p_good = 1 - (votes == JUNK).sum(axis=1) / np.maximum(
            (votes != ABSTAIN).sum(axis=1), 1
        )
        for _ in range(_MAX_ITERATIONS):
            model = cls._most_likely(
                rules, votes, doc_counts * p_good, doc_counts * (1 - p_good)
            )
            bias, good_weights, junk_weights = model._log_odds()
            log_odds = (
                bias + (votes == GOOD) @ good_weights + (votes == JUNK) @ junk_weights
            )
            p_good, prev_p_good = 1 / (1 + np.exp(-log_odds)), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
                break
        return model

    def probability(self, counts: Column) -> Column:
        """Return the posterior probability that a text is good, ignoring abstentions."""
        log_odds, *vote_weights = self._log_odds()
        for rule, good_weight, junk_weight in zip(self.rules, *vote_weights):
            weights = lit([float(junk_weight), 0.0, float(good_weight)])
            log_odds = weights[rule.vote(counts) - JUNK] + log_odds
        return 1 / (1 + exp(-log_odds))

    @classmethod
    def _most_likely(
        cls,
        rules: Sequence[Rule],
        votes: np.ndarray,
        n_good: np.ndarray,
        n_junk: np.ndarray,
    ) -> LabelModel:
        def estimate_rate(
            successes: np.ndarray, trials: np.ndarray, prior: float
        ) -> np.ndarray:
            return (successes + prior * _PRIOR_DOCUMENTS) / (trials + _PRIOR_DOCUMENTS)

        has_vote = votes != ABSTAIN
        return cls(
            rules,
            estimate_rate(n_good.sum(), n_good.sum() + n_junk.sum(), _PRIOR_GOOD_SHARE),
            estimate_rate(
                n_good @ (votes == GOOD), n_good @ has_vote, _PRIOR_ACCURACY_ON_GOOD
            ),
            estimate_rate(
                n_junk @ (votes == JUNK), n_junk @ has_vote, _PRIOR_ACCURACY_ON_JUNK
            ),
        )

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds and each rule's ``GOOD`` and ``JUNK`` log-likelihood ratios."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_junk),
        )


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, its ``text_counts``, ``base_failed``, ``kept`` and ``quality`` per row.

    ``quality`` is the probability that the text is good. ``base_failed`` flags texts that are too
    short or too repetitive. A row is ``kept`` if it reaches the threshold and is not flagged, so
    null or blank texts are never kept. Texts are not truncated, and duplicate rows each count.
    """
    counts = col("counts")
    counts_df = materialize(docs.select("doc_id", text_counts("text").alias("counts")))
    quality_cols = _quality_columns(
        LabelModel.fit(counts_df, counts, rules), counts, threshold
    )
    return counts_df.withColumns(quality_cols).select(
        "doc_id", "counts.*", *quality_cols
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows ``evaluate_quality`` keeps. Texts are scanned twice but never shuffled."""
    temp_name = unique_column_name(docs, "counts")
    counts_df = docs.withColumn(temp_name, text_counts("text"))
    counts = col(temp_name)
    quality_cols = _quality_columns(
        LabelModel.fit(counts_df, counts, rules), counts, threshold
    )
    return counts_df.filter(quality_cols["kept"]).drop(temp_name)


def _quality_columns(
    model: LabelModel, counts: Column, threshold: float
) -> dict[str, Column]:
    n_words = counts["n_words"]
    quality = model.probability(counts)
    failed = (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    return {
        "base_failed": failed,
        "kept": ~failed & (quality >= threshold),
        "quality": quality,
    }
