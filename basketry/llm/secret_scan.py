"""Detect and redact credentials using known patterns and randomness tests.

Detection uses only column expressions. Texts are scanned twice, first to calibrate the randomness
test on the whole corpus, and are never shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    log2,
    map_from_arrays,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from basketry.llm import randomness
from basketry.llm.columns import bind, cumulative_sums, span, extract_spans

RANDOM = "random"
PLACEHOLDER = "[SECRET]"
FALSE_DISCOVERY_RATE = 0.01


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose capture ``group`` is a secret if it has at least ``min_length`` characters.

    The group must end where the match ends. ``hint`` is a cheaper prefilter regex found in every
    such match, so skipping texts without it does not change the result.
    """

    regex: str
    min_length: int = 0
    group: int = 0
    hint: str | None = None

    def find(self, text: Column, whole_matches: bool = False) -> Column:
        """Return the secret's ``start``, ``end`` and ``value`` per leftmost non-overlapping match.

        With ``whole_matches``, ``start`` is the start of the full match rather than of the secret.
        """

        def extract_secret(match: Column, end: Column) -> Column:
            def build_span(value: Column) -> Column:
                start = end - length(match if whole_matches else value)
                return span(start, end).withField("value", value)

            return bind(regexp_extract(match, self.regex, self.group), build_span)

        def locate_secrets(matches: Column) -> Column:
            gaps = F.slice(split(text, self.regex), 1, array_size(matches))
            lengths = zip_with(
                gaps, matches, lambda gap, match: length(gap) + length(match)
            )
            spans = zip_with(matches, cumulative_sums(lengths), extract_secret)
            valid_spans = F.filter(
                spans, lambda s: length(s["value"]) >= self.min_length
            )
            return when(array_size(matches) > 0, valid_spans).otherwise(array())

        secrets = bind(regexp_extract_all(text, lit(self.regex), 0), locate_secrets)
        return (
            when(text.rlike(self.hint), secrets).otherwise(array())
            if self.hint
            else secrets
        )


def _build_run_pattern(symbols: str, min_length: int) -> SecretPattern:
    """Build a pattern that matches runs of at least ``min_length`` characters from ``symbols``.

    Characters are listed individually because Java's regex engine checks those with a lookup table,
    but tests ranges sequentially.
    """
    char_class = re.escape("".join(sorted(set(symbols))))
    return SecretPattern(f"[{char_class}]{{{min_length},}}")


# The known kinds of secret. Spans with the same start are listed in this order.
PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
        hint=r"""[:=] *["']?[A-Za-z0-9+/_.=-]{8}""",
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{12,}"),
    "hex": _build_run_pattern(randomness.ENCODINGS["hex"], 32),
}

# A run of an encoding's symbols is tested if it has at least two of digits, uppercase and
# lowercase letters. Below this length no test can distinguish a key from a word.
MIN_CANDIDATE_LENGTH = 20
_CANDIDATE = _build_run_pattern(
    "".join(randomness.ENCODINGS.values()), MIN_CANDIDATE_LENGTH
)

# P-values are clamped to a minimum and bucketed on a log scale, with this many buckets per halving.
_STEPS_PER_HALVING = 8
_SMALLEST_P_VALUE = 2.0**-64


@dataclass(frozen=True)
class Scanner:
    """Secret scanner with a calibrated randomness threshold per (encoding, length) stratum.

    A candidate is non-random if its ``surprise`` is at or above its stratum's entry in ``cutoffs``.
    """

    cutoffs: dict[str, int]

    @classmethod
    def calibrate(cls, docs: DataFrame, fdr: float = FALSE_DISCOVERY_RATE) -> Scanner:
        """Compute cutoffs with the Benjamini-Hochberg procedure on each stratum's candidates.

        A candidate is dismissed when the null hypothesis of randomness is rejected, so the false
        discovery rate ``fdr`` bounds the fraction of real keys among those dismissed. The more
        non-random strings a stratum has, the less evidence each needs. Tests have more power on
        longer strings, so the rate halves each time the length doubles.
        """
        matches = regexp_extract_all("text", lit(_CANDIDATE.regex), 0)
        candidates = docs.select(explode(matches).alias("run"))
        scored_df = candidates.select(inline(array(_score_candidate(col("run")))))
        window = Window.partitionBy("stratum")
        count_sum = F.sum("count")
        rank_fraction = count_sum.over(
            window.orderBy(desc("surprise"))
        ) / count_sum.over(window)
        p_value = F.pow(0.5, col("surprise") / _STEPS_PER_HALVING)
        return cls(
            dict(
                scored_df.groupBy("stratum", "doublings", "surprise")
                .count()
                .withColumn("limit", rank_fraction * fdr * F.pow(0.5, "doublings"))
                .filter(p_value <= col("limit"))
                .groupBy("stratum")
                .agg(F.min("surprise"))
                .collect()
            )
        )

    def spans(self, text: Column | str, whole_matches: bool = False) -> Column:
        """Return each secret's ``kind``, ``start`` and ``end``, sorted by start.

        Spans of different kinds may overlap.
        """
        text = coalesce(text, lit(""))
        cutoffs = map_from_arrays(
            lit(list(self.cutoffs)).cast("array<string>"),
            lit(list(self.cutoffs.values())).cast("array<bigint>"),
        )

        def is_random(score: Column) -> Column:
            cutoff = try_element_at(cutoffs, score["stratum"])
            return score.isNotNull() & coalesce(score["surprise"] < cutoff, lit(True))

        def tag_spans(rank: int, kind: str) -> Column:
            return transform(
                spans_by_kind[kind],
                lambda s: struct(
                    s["start"].alias("start"),
                    lit(rank).alias("rank"),
                    lit(kind).alias("kind"),
                    s["end"].alias("end"),
                ),
            )

        spans_by_kind = {
            kind: pat.find(text, whole_matches) for kind, pat in PATTERNS.items()
        }
        spans_by_kind[RANDOM] = F.filter(
            _CANDIDATE.find(text),
            lambda s: bind(_score_candidate(s["value"]), is_random),
        )
        sorted_spans = sort_array(
            concat(*[tag_spans(*x) for x in enumerate(spans_by_kind)])
        )
        fields = ("kind", "start", "end")
        return transform(
            sorted_spans, lambda s: struct(*[s[x].alias(x) for x in fields])
        )


def _score_candidate(candidate: Column) -> Column:
    """Return the ``stratum``, length bucket (``doublings``) and -log2 p bucket (``surprise``)."""
    num_classes = sum(
        candidate.rlike(regex).cast("int") for regex in ("[0-9]", "[A-Z]", "[a-z]")
    )
    length_bucket = floor(log2((octet_length(candidate) + 0.5) / MIN_CANDIDATE_LENGTH))

    def build_score(encoding: Column) -> Column:
        p_value = greatest(
            randomness.combined_p_value(candidate, encoding), lit(_SMALLEST_P_VALUE)
        )
        fields = struct(
            concat_ws("/", encoding, length_bucket.cast("string")).alias("stratum"),
            length_bucket.alias("doublings"),
            floor(-log2(p_value) * _STEPS_PER_HALVING).alias("surprise"),
        )
        return when(encoding.isNotNull(), fields)

    return when(
        num_classes > 1, bind(randomness.detect_encoding(candidate), build_score)
    )


def find_secrets(
    docs: DataFrame, fdr: float = FALSE_DISCOVERY_RATE, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column of spans from ``PATTERNS`` and randomness tests (kind 'random').

    Texts are not truncated, and null or empty texts have no spans. Duplicate rows each get their
    spans and each count towards calibration. An assignment's span covers its value, or with
    ``whole_matches`` everything from its keyword to the end of its value.
    """
    return docs.withColumn(
        "secrets", Scanner.calibrate(docs, fdr).spans("text", whole_matches)
    )


def redact_secrets(
    docs: DataFrame, fdr: float = FALSE_DISCOVERY_RATE, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace the spans that ``find_secrets`` detects in ``text`` with ``placeholder``.

    Overlapping or adjacent spans are merged. All other characters and null texts are unchanged.
    """
    text = col("text")

    def redact(spans: Column) -> Column:
        # With starts and ends sorted independently, each gap runs from an end to the next start.
        gaps = zip_with(
            array_prepend(sort_array(spans["end"]), 0),
            array_append(spans["start"], length(text)),
            span,
        )
        retained_spans = F.filter(
            gaps,
            lambda gap, i: (gap["start"] < gap["end"]) | i.isin(0, array_size(spans)),
        )
        redacted_text = array_join(extract_spans(text, retained_spans), placeholder)
        return when(array_size(spans) > 0, redacted_text).otherwise(text)

    return docs.withColumn(
        "text", bind(Scanner.calibrate(docs, fdr).spans(text), redact)
    )
