"""Render chat turns as training text with a loss mask, and parse both back losslessly."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    concat,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from basketry.llm.chat_layouts import ASSISTANT, LAYOUTS, Layout, make_turn, with_turns
from basketry.llm.columns import bind, cumulative_sums, span, extract_spans


@dataclass(frozen=True)
class Template:
    """Format each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Roles and text are escaped to prevent injection of these control tokens or of tokens
    ``reserved`` by other models: a backslash is inserted after each token's first character, and
    existing backslashes are doubled.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        for token in self.controls:
            suffixes = [token[i:] for i in range(1, len(token))]
            overlaps = (
                x.startswith(y) or y.startswith(x)
                for x in suffixes
                for y in self.controls
            )
            if not suffixes or "\\" in token or any(overlaps):
                raise ValueError(
                    f"{token!r} is too short, has a backslash or overlaps a marker."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens that are escaped."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control tokens and backslashes in the text."""
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        ]
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Render turns as a struct of ``text`` and ``loss_mask``, the spans of assistant text."""

        def format_turn(turn: Column) -> Column:
            tokens = [lit(token) for token in self.controls]
            return concat(tokens[0], turn["role"], tokens[1], turn["text"], tokens[2])

        def get_loss_span(turn: Column, end_offset: Column) -> Column:
            end = end_offset - len(self.turn_end)
            return when(
                turn["role"] == ASSISTANT, span(end - length(turn["text"]), end)
            )

        def render_escaped(escaped: Column) -> Column:
            ends = cumulative_sums(
                transform(escaped, lambda turn: length(format_turn(turn)))
            )
            return struct(
                array_join(transform(escaped, format_turn), "").alias("text"),
                array_compact(zip_with(escaped, ends, get_loss_span)).alias(
                    "loss_mask"
                ),
            )

        escaped = transform(
            turns, lambda x: make_turn(self.escape(x["role"]), self.escape(x["text"]))
        )
        return when(turns.isNotNull(), bind(escaped, render_escaped))

    def read_turns(self, formatted: Column) -> Column:
        """Parse the output of ``render`` back into turns, using only its text."""

        def parse_turn(segment: Column) -> Column:
            body = substring_index(segment, self.turn_end, 1)
            role, text = (
                substring_index(body, self.role_end, side) for side in (1, -1)
            )
            return make_turn(self.unescape(role), self.unescape(text))

        segments = split(formatted["text"], re.escape(self.turn_start))
        return transform(F.filter(segments, lambda _, i: i > 0), parse_turn)

    def learnt_texts(self, formatted: Column) -> Column:
        """Return the unescaped text of each span in the loss mask."""
        span_texts = extract_spans(formatted["text"], formatted["loss_mask"])
        return transform(span_texts, lambda text: self.unescape(text))


def format_chats(
    records: DataFrame,
    template: Template = Template(),
    layouts: Mapping[str, Layout] = LAYOUTS,
) -> DataFrame:
    """Add ``layout``, ``turns`` and ``formatted`` (rendered text and loss mask) to JSON records.

    Text is never truncated. Null or empty text produces an empty turn, with an empty span for
    assistant turns. All three columns are null if ``with_turns`` finds no matching layout.
    """
    return with_turns(records, layouts).withColumn(
        "formatted", template.render(col("turns"))
    )
