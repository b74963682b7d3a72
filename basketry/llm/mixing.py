"""Mixing sources to target weights, where a document may belong to several sources.

Token counts are aggregated by *pattern*, the set of sources a document belongs to. A min-cost flow
allocates each pattern's tokens to its sources. The pattern's documents are then put in a seeded
order, repeated each epoch, and each source is assigned a contiguous range. No document is therefore
repeated until all documents in its pattern have been sampled. Only token counts are shuffled, plus
the distinct rows of any id that is too skewed to be sampled as one document.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    json_array_length,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from basketry.frames import create_literal_df
from basketry.functions.lots import SEED, hash_uniform, uniform_bucket
from basketry.llm.columns import unique_column_name
from basketry.llm.crowds import salt_skewed_rows
from basketry.llm.source_flow import (
    SourcePattern,
    Source,
    compute_capped_targets,
    route_tokens,
    source_order,
)
from basketry.operators.ranking import with_positions
from basketry.session import materialize

MAX_EPOCHS = 3

# Capped because the flow is solved on the driver and its ranges are broadcast to every task.
MAX_MEMBERSHIPS = 200_000

# An id is salted if its row count exceeds total rows / _SKEW_SPLITS + _SKEW_MARGIN.
_SKEW_SPLITS = 4096
_SKEW_MARGIN = 64

_SOURCE_REPORT_SCHEMA = (
    "source string, source_size bigint, target double, routed bigint"
)

Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]


def cycling_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign the repeating weights 1, 2, 3 to the sources in order."""
    return dict(zip(sources, cycle((1, 2, 3))))


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a source mix.

    Attributes:
        sources: one row per ``source``, with its ``source_size``, ``target`` and ``routed`` tokens.
        draws: every input row, with an array holding the source of each sampled copy.
        name: the name of that array column in ``draws``.
    """

    sources: DataFrame
    draws: DataFrame
    name: str

    def documents(self) -> DataFrame:
        """Return one row per sampled copy, with the source it was sampled for."""
        return self.draws.withColumn(self.name, explode(self.name))


def mix_sources(
    docs: DataFrame,
    token_count: Column,
    weights: Weights,
    budget_fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    name: str = "drawn_for",
) -> MixPlan:
    """Sample whole documents to meet each source's token target.

    ``source`` is a name or an array of names; null or empty counts as a separate source. The budget,
    ``budget_fraction`` of all tokens, is split by ``weights``. Each source is capped at ``max_epochs``
    times its own size, and each document at ``max_epochs`` copies. A source deviates from its
    allocation by at most one document, of any length, per pattern. Rows with a null or zero token
    count are never sampled. Rows with the same ``doc_id`` (including null) and sources count as one
    document, unless they exceed 1/4,096 of the table by more than 64 rows. In that case they are
    salted into up to 4,096 documents so that the target is still met.

    Args:
        docs: rows with ``doc_id`` and ``source``.
        token_count: the number of tokens in each row.
        weights: weight per source (0 if absent), or a function of the sorted sources returning them.
        budget_fraction: the size of the mix relative to the total size of the input.
        max_epochs: the maximum number of times a document may be sampled.
        seed: determines which documents are sampled once more than the others.
        name: the output column name.
    """
    spark = docs.sparkSession
    pattern = _source_pattern(docs)
    salt_col = unique_column_name(docs, "crowd_part")
    docs = docs.withColumn(salt_col, lit(None).cast("int"))
    sample_key = hash_uniform(["doc_id", salt_col], "mix", seed)
    key_stats = _aggregate_by_sample_key(docs, sample_key, token_count)
    if skewed_keys := _find_skewed_keys(key_stats):
        docs = salt_skewed_rows(
            docs, sample_key.isin(skewed_keys), salt_col, _SKEW_SPLITS
        )
        key_stats = _aggregate_by_sample_key(docs, sample_key, token_count)
    pattern_json, sizes = _collect_pattern_sizes(key_stats)

    totals = dict.fromkeys(
        sorted({source for key in sizes for source in key}, key=source_order), 0
    )
    routed = dict(totals)
    for key in sizes:
        for source in key:
            totals[source] += sizes[key]
    targets = compute_capped_targets(
        weights(list(totals)) if callable(weights) else weights,
        {source: max_epochs * total for source, total in totals.items()},
        budget_fraction * sum(sizes.values()),
    )
    flows = route_tokens(
        sizes, {source: round(target) for source, target in targets.items()}, max_epochs
    )
    token_ranges = [
        (pattern_json[key], *token_range)
        for key in sizes
        for token_range in _allocate_token_ranges(flows[key], sizes[key])
    ]
    for _, source, _, start, end in token_ranges:
        routed[source] += end - start
    report = [
        (source, totals[source], targets[source], routed[source]) for source in totals
    ]

    plan_col = unique_column_name(docs, "plan")
    key_ranges = _build_sample_key_ranges(key_stats, token_ranges).select(
        struct("*").alias(plan_col)
    )
    joined = docs.join(
        broadcast(key_ranges), pattern == col(f"{plan_col}.pattern"), "left"
    )
    matching_ranges = F.filter(
        f"{plan_col}.ranges", lambda r: sample_key.between(r["first"], r["last"])
    )
    sampled_sources = coalesce(
        when(token_count > 0, matching_ranges["source"]), array()
    )
    draws = joined.withColumn(name, sampled_sources).drop(plan_col, salt_col)
    return MixPlan(create_literal_df(spark, report, _SOURCE_REPORT_SCHEMA), draws, name)


def _source_pattern(docs: DataFrame) -> Column:
    """Return each row's sorted, distinct sources as a JSON array."""
    source = col("source")
    names = (
        source
        if isinstance(docs.schema["source"].dataType, ArrayType)
        else array(source)
    )
    names = array_sort(array_distinct(names.cast("array<string>")))
    return when(array_size(names) > 0, to_json(names)).otherwise("[null]")


def _aggregate_by_sample_key(
    docs: DataFrame, sample_key: Column, token_count: Column
) -> DataFrame:
    """Count ``rows`` and ``tokens`` per ``pattern`` and sample key (``ticket``)."""
    doc_sizes = docs.select(
        _source_pattern(docs).alias("pattern"),
        sample_key.alias("ticket"),
        token_count.alias("size"),
    )
    tokens = F.sum(greatest("size", lit(0))).alias("tokens")
    return materialize(
        doc_sizes.groupBy("pattern", "ticket").agg(count("*").alias("rows"), tokens)
    )


def _find_skewed_keys(key_stats: DataFrame) -> list[float]:
    """Return keys with too many rows to sample as one document (fewer than ``_SKEW_SPLITS`` keys)."""
    max_rows = key_stats.agg(F.sum("rows")).scalar() / _SKEW_SPLITS + _SKEW_MARGIN
    return [row["ticket"] for row in key_stats.filter(col("rows") > max_rows).collect()]


def _collect_pattern_sizes(
    key_stats: DataFrame,
) -> tuple[dict[SourcePattern, str], dict[SourcePattern, int]]:
    """Collect each pattern's JSON string and total token count to the driver."""
    totals = materialize(key_stats.groupBy("pattern").agg(F.sum("tokens")))
    memberships = totals.agg(F.sum(json_array_length("pattern"))).first()[0] or 0
    if memberships > MAX_MEMBERSHIPS:
        raise ValueError(
            f"The patterns name {memberships} sources, over {MAX_MEMBERSHIPS}."
        )
    sizes = dict(sorted(totals.collect()))
    pattern_json = {tuple(json.loads(encoded)): encoded for encoded in sizes}
    return pattern_json, {
        pattern: sizes[encoded] for pattern, encoded in pattern_json.items()
    }


def _allocate_token_ranges(
    flows: Mapping[Source, int], pattern_size: int
) -> Iterator[tuple[Source, int, int, int]]:
    """Yield consecutive (source, epoch, start, end) token ranges for a pattern's sources."""
    offset = 0
    for source, num_tokens in flows.items():
        end_offset = offset + num_tokens
        while offset < end_offset:
            epoch, start = divmod(offset, pattern_size)
            end = min(start + end_offset - offset, pattern_size)
            yield source, epoch, start, end
            offset += end - start


def _build_sample_key_ranges(
    key_stats: DataFrame, token_ranges: list[tuple]
) -> DataFrame:
    """Map token ranges to sample key ``ranges`` per ``pattern``, using each key's token midpoint."""
    ddl = "pattern string, source string, epoch int, start bigint, end bigint"
    key_positions = with_positions(
        key_stats, uniform_bucket(col("ticket")), ["ticket"], ["pattern"], "tokens"
    )
    midpoint = col("position") + col("tokens") / 2
    sorted_ranges = sort_array(collect_list(struct("epoch", "first", "last", "source")))
    return materialize(
        key_positions.join(
            broadcast(create_literal_df(key_stats.sparkSession, token_ranges, ddl)),
            "pattern",
        )
        .filter((col("start") <= midpoint) & (midpoint < col("end")))
        .groupBy("pattern", "epoch", "source")
        .agg(F.min("ticket").alias("first"), F.max("ticket").alias("last"))
        .groupBy("pattern")
        .agg(sorted_ranges.alias("ranges"))
    )
