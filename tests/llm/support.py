"""Test helpers: synthetic text, edge cases, and extra columns that collide with internal names."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketry.frames import create_literal_df
from tests.support import rows

CONFLICTING_COLUMNS = """
    id key keys size count counts votes kept kept_id quality score ticket tokens pattern plan lot
    content vector copies component fingerprint load leader slice features is_trusted excerpt run
    stratum secrets shard position virtual_slot drawn_for parsed chosen paths turns layout value
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "a a a a",
    "x y z\nx y z\r\nx y z\n\n \n \nx y z",
    "no\xa0break\u3000space \x85 \x1c nul\x00inside \ufeffmark",
    "😀 é e\u0301 İß <#> 100% a|b&c *$",
]

_SYLLABLES = "ka lo mi ten sor vul ra pe din gast".split()
_STOP_WORDS = "the of and a to in is it".split()


def prose(seed: int, length: int = 120, syllables: Sequence[str] = _SYLLABLES) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""
    rng, words = Random(seed), []
    for position in range(1, length + 1):
        synthetic_word = "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else synthetic_word
        words.append(
            word + (".\n" if position % 12 == 0 or position == length else " ")
        )
    return "".join(words).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_test_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    return with_conflicting_columns(
        create_literal_df(spark, records, schema).coalesce(3)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with ``doc_id`` starting at 0."""
    return make_test_df(spark, enumerate(texts), "doc_id bigint, text string")


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in rows(df)}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
