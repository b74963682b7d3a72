"""Best-fit packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length (Ding et al., "Fewer Truncations
Improve Language Modeling"). Chunks are placed longest first, each in the open sequence with the
tightest fit. If none has room, a new sequence is opened at the length with the lowest cost per
token. Finally, each sequence shrinks to the shortest length that fits (Friesen and Langston,
"Variable Sized Bin Packing"). Documents are hash-partitioned into groups of a few megabytes, and
each group is packed independently.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from basketry.llm.crowds import salt_skewed_rows
from basketry.llm.words import sanitise_utf8, utf8_bytes, word_starts
from basketry.operators.skew import hot_keys

PACKING_GROUP_BYTES = 2**23

_MAX_TASKS = 2**17

# Estimated bytes per row and per token id, used to size packing groups.
_ROW_BYTES = 256
_TOKEN_BYTES = 4


@dataclass(frozen=True)
class SequenceLengths:
    """Allowed sequence ``capacities`` in tokens, ascending, and their training cost model.

    Each sequence has a fixed cost of ``overhead`` extra tokens. Attention cost is quadratic in the
    sequence length, and matches the linear cost at length ``attention_parity``.
    """

    capacities: tuple[int, ...] = (512, 1024, 2048, 4096)
    overhead: int = 32
    attention_parity: int = 24576

    def __post_init__(self) -> None:
        if not self.capacities or min(np.diff([0, *self.capacities])) <= 0:
            raise ValueError(
                f"Capacities must be positive and ascend, unlike {self.capacities}."
            )

    def cost(self, capacity: int) -> float:
        """Return the training cost of one sequence, regardless of how full it is."""
        return self.overhead + capacity * (1 + capacity / self.attention_parity)


def best_fit_decreasing(
    sizes: list[int], lengths: SequenceLengths
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's sequence id and each sequence's capacity. ``sizes`` must be descending."""
    ascending_sizes = sizes[::-1]
    prefix_sums = [0, *accumulate(ascending_sizes)]
    open_seqs, seq_ids, num_seqs, total_free = [], [], 0, 0

    def cost_per_token(capacity: int, size: int, num_remaining: int) -> float:
        # Only chunks that fit alongside this one and overflow the open sequences can fill a new one.
        candidate_tokens = prefix_sums[
            bisect_right(ascending_sizes, capacity - size, hi=num_remaining)
        ]
        return lengths.cost(capacity) / min(
            size + max(candidate_tokens - total_free, 0), capacity
        )

    for num_placed, size in enumerate(sizes, 1):
        index = bisect_left(open_seqs, (size, 0))
        if index < len(open_seqs):
            free_space, seq_id = open_seqs.pop(index)
        else:
            valid_capacities = lengths.capacities[
                bisect_left(lengths.capacities, size) :
            ]
            free_space = min(
                valid_capacities,
                key=lambda x: cost_per_token(x, size, len(sizes) - num_placed),
            )
            seq_id, num_seqs, total_free = (
                num_seqs,
                num_seqs + 1,
                total_free + free_space,
            )
        seq_ids.append(seq_id)
        total_free -= size
        if free_space > size:
            insort(open_seqs, (free_space - size, seq_id))
    seq_ids = np.array(seq_ids, int)
    capacities = np.array(lengths.capacities)
    return seq_ids, capacities[capacities.searchsorted(np.bincount(seq_ids, sizes))]


def pack_sequences(
    docs: DataFrame,
    content_col: str = "text",
    lengths: SequenceLengths = SequenceLengths(),
    lot_bytes: int = PACKING_GROUP_BYTES,
) -> DataFrame:
    """Return one row per sequence, with ``sequence_id``, ``capacity``, ``n_tokens`` and its chunks.

    Chunks are listed in the arrays ``doc_ids``, ``starts`` and ``lengths`` (in tokens), and
    ``pieces`` (the content). ``content_col`` holds token ids, or text that is tokenised into words.
    Concatenating a document's chunks in start order reproduces its content exactly, at any length.
    Documents that are null or have no tokens are skipped. Duplicate rows and rows with a null id are
    packed normally. Among chunks of equal length, the one with the smaller id is placed first.
    """
    content_type = docs.schema[content_col].dataType
    if isinstance(content_type, ArrayType):
        value = col(content_col)
        content_bytes = array_size("content") * _TOKEN_BYTES
    else:
        value = sanitise_utf8(content_col)
        content_bytes = octet_length("content")
    df = docs.filter(col(content_col).isNotNull()).select(
        col("doc_id").cast("bigint"), value.alias("content")
    )
    df = df.withColumn("key", xxhash64("doc_id", "content"))
    num_rows, total_bytes = df.agg(
        count("*"), F.sum(content_bytes + _ROW_BYTES)
    ).first()
    num_groups = math.ceil((total_bytes or 1) / lot_bytes)

    df = df.withColumn("lot", pmod(xxhash64("key"), lit(num_groups)))
    # Salt any row with enough duplicates to fill a group, spreading it across all groups.
    if num_groups > 1 and (
        skewed_keys := hot_keys(df, "key", max(num_rows // num_groups, 1000))
    ):
        df = salt_skewed_rows(df, col("key").isin(skewed_keys), "lot", num_groups)
    # With one group per task, tasks are evenly sized and read all their input before writing.
    num_tasks = min(num_groups, _MAX_TASKS)
    return (
        df.withColumn("task", (col("lot") % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "lot")
        .applyInArrow(
            lambda table: _pack_group(table, lengths),
            "sequence_id bigint, capacity int, n_tokens int, doc_ids array<bigint>,"
            f" starts array<int>, lengths array<int>, pieces array<{content_type.simpleString()}>",
        )
    )


def _pack_group(table: pa.Table, lengths: SequenceLengths) -> pa.Table:
    table = table.sort_by([("doc_id", "ascending"), ("key", "ascending")])
    row_indices, starts, sizes, chunks = _split_into_chunks(
        table["content"].combine_chunks(), lengths.capacities[-1]
    )
    order = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]
    seq_ids, capacities = best_fit_decreasing(sizes[order].tolist(), lengths)
    token_counts = np.bincount(seq_ids, sizes[order])
    order, offsets = order[np.argsort(seq_ids, kind="stable")], np.cumsum(
        [0, *np.bincount(seq_ids)]
    )

    def group_by_sequence(chunk_values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(offsets, chunk_values.take(order))

    return pa.table(
        {
            "sequence_id": (table["lot"][0].as_py() << 32) + np.arange(len(capacities)),
            "capacity": np.int32(capacities),
            "n_tokens": np.int32(token_counts),
            "doc_ids": group_by_sequence(
                table["doc_id"].combine_chunks().take(row_indices)
            ),
            "starts": group_by_sequence(pa.array(starts, pa.int32())),
            "lengths": group_by_sequence(pa.array(sizes, pa.int32())),
            "pieces": group_by_sequence(chunks),
        }
    )


def _split_into_chunks(
    contents: pa.Array, max_tokens: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Split into chunks of up to ``max_tokens``; return each one's row, start, size and content."""
    is_text = not pa.types.is_list(contents.type)
    if is_text:
        data, text_offsets = utf8_bytes(contents)
        word_offsets = word_starts(data, text_offsets)
        token_counts = np.diff(word_offsets.searchsorted(text_offsets))
    else:
        token_counts = np.int64(pc.list_value_length(contents))
    chunk_counts = np.maximum(-(-token_counts // max_tokens), 1)
    row_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
    starts = (
        np.arange(len(row_indices))
        - (np.cumsum(chunk_counts) - chunk_counts)[row_indices]
    ) * max_tokens
    sizes = np.minimum(token_counts[row_indices] - starts, max_tokens)
    token_offsets = np.cumsum([0, *sizes])
    if not is_text:
        return (
            row_indices,
            starts,
            sizes,
            pa.ListArray.from_arrays(token_offsets, contents.flatten()),
        )
    byte_offsets = np.append(text_offsets[row_indices], text_offsets[-1])
    continuation_indices = np.flatnonzero(starts)
    byte_offsets[continuation_indices] = word_offsets[
        token_offsets[continuation_indices]
    ]
    buffers = pa.py_buffer(np.int32(byte_offsets)), pa.py_buffer(data)
    return (
        row_indices,
        starts,
        sizes,
        pa.StringArray.from_buffers(len(row_indices), *buffers),
    )
