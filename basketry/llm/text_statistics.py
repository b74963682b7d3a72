"""Word- and line-level statistics used for text quality scoring."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from basketry.functions.lots import splitmix64
from basketry.llm.words import TokenBatch, map_text_batches, rolling_hashes

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3

# A plain word consists of letters, with optional quotes or brackets and at most one trailing punctuation mark.
_OPENING_PUNCTUATION = r"""[\p{Pi}\p{Ps}"'¿¡]*"""
_CLOSING_PUNCTUATION = r"""[\p{Pf}\p{Pe}"']*"""
_PLAIN_WORD = rf"^{_OPENING_PUNCTUATION}\pL[\pL\pM'’-]*{_CLOSING_PUNCTUATION}[.,;:!?…।]?{_CLOSING_PUNCTUATION}$"
_SENTENCE_END = rf"[.!?…।。]{_CLOSING_PUNCTUATION}\s*$"

# In most space-delimited languages, words up to this length are function words (articles, particles, etc.).
_FUNCTION_WORD_CHARS = 3

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_finished_lines",
    "n_distinct_words",
    "n_top_word",
    "n_plain_words",
    "n_function_words",
    "n_capital_words",
)

# Maps each ratio to its (numerator, denominator) counts. A ratio is 0 when its denominator is 0.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "finished_lines": ("n_finished_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "top_word": ("n_top_word", "n_words"),
    "plain_words": ("n_plain_words", "n_words"),
    "function_words": ("n_function_words", "n_words"),
    "capital_words": ("n_capital_words", "n_words"),
}


def text_counts(text: Column | str) -> Column:
    """Return a struct of ``COUNT_FIELDS`` for the full text; all are 0 for null or blank text.

    ``word_chars`` counts code points in words and ``n_symbols`` counts ``SYMBOLS`` matches. Blank
    lines are ignored: ``n_dup_lines`` counts duplicates of an earlier line and ``n_finished_lines``
    counts lines that end a sentence. ``n_repeat_words`` counts words covered by a repeated trigram,
    including its first occurrence. ``n_top_word`` is the frequency of the most common word.
    """

    def compute_counts_struct(texts: pa.Array) -> pa.StructArray:
        counts = compute_batch_counts(TokenBatch.words(texts), TokenBatch.lines(texts))
        return pa.StructArray.from_arrays(
            [counts[name] for name in COUNT_FIELDS], COUNT_FIELDS
        )

    return map_text_batches(
        text,
        compute_counts_struct,
        ", ".join(f"{name} bigint" for name in COUNT_FIELDS),
    )


def compute_batch_counts(words: TokenBatch, lines: TokenBatch) -> dict[str, np.ndarray]:
    """Compute the ``text_counts`` fields for a batch of tokenised texts."""

    def sum_per_text(vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        return words.total(np.asarray(vocab_values)[words.ids])

    lengths = np.asarray(pc.utf8_length(words.vocabulary))
    is_plain = np.asarray(pc.match_substring_regex(words.vocabulary, _PLAIN_WORD))
    is_upper = np.asarray(pc.utf8_is_upper(words.vocabulary))
    ends_sentence = np.asarray(
        pc.match_substring_regex(lines.vocabulary, _SENTENCE_END)
    )
    text_indices, frequencies = words.frequencies()
    top_word_counts = np.zeros(words.texts, np.int64)
    np.maximum.at(top_word_counts, text_indices, frequencies)
    return {
        "n_words": words.counts(),
        "word_chars": sum_per_text(lengths),
        "n_symbols": sum_per_text(pc.count_substring_regex(words.vocabulary, SYMBOLS)),
        "n_dup_lines": lines.counts()
        - np.bincount(lines.frequencies()[0], minlength=words.texts),
        "n_repeat_words": words.total(_in_repeated_window(words)),
        "n_lines": lines.counts(),
        "n_finished_lines": lines.total(ends_sentence[lines.ids]),
        "n_distinct_words": np.bincount(text_indices, minlength=words.texts),
        "n_top_word": top_word_counts,
        "n_plain_words": sum_per_text(is_plain),
        "n_function_words": sum_per_text(is_plain & (lengths <= _FUNCTION_WORD_CHARS)),
        "n_capital_words": sum_per_text(is_upper & (lengths > 1)),
    }


def _in_repeated_window(words: TokenBatch) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    # Salt each word hash with its text index so that a window spanning two texts matches no other.
    salted_hashes = splitmix64(
        np.uint64(words.owner * len(words.vocabulary) + words.ids)
    )
    window_hashes = rolling_hashes(salted_hashes, REPEAT_WINDOW)
    order = np.argsort(window_hashes)
    duplicates = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    starts = np.concatenate([order[duplicates], order[duplicates + 1]])
    covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return covered
