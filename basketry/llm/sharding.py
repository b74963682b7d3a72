"""Size-balanced sharding using a fixed number of virtual slots.

Rows are hashed to slots by id. Only the small slot-to-shard map depends on the data distribution.
Each write stores a new version of the map, derived from the previous one, so most rows stay in the
same shard when the data grows or the shard count changes.

No map can balance a slot that is skewed by a heavily duplicated id, so the rows of such a slot are
salted across all slots instead.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from basketry.llm.crowds import salt_skewed_rows
from basketry.sources.store import ROWS_PART, Store, Version

VIRTUAL_SLOTS = 4096
MAX_VIRTUAL_SLOTS = 2**20
SLOT_MAP = "slot_map"

# Per-row overhead in bytes, in addition to the text.
ID_BYTES = 8

# A slot is skewed if it exceeds twice the mean row count plus this margin. Distinct ids alone do
# not reach that threshold.
_SKEW_MARGIN = 64

_SLOT_MAP_FIELDS = {
    "virtual_slot": "int",
    "shard": "int",
    "previous_shard": "int",
    "rows": "bigint",
    "bytes": "bigint",
    "position": "bigint",
}


def write_shards(
    docs: DataFrame,
    store: Store,
    num_shards: int,
    virtual_slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.01,
) -> Version:
    """Write all rows partitioned by ``shard``, along with the ``SLOT_MAP`` that was used.

    Adds or replaces ``virtual_slot``, ``shard`` and ``position`` (contiguous from 0 in each shard).
    A row's size is the UTF-8 length of its text (0 if null) plus ``ID_BYTES``, and rows are never
    split. Rows with a null id are hashed by text. Duplicate rows are all kept and stay adjacent
    unless their slot is skewed. An empty table gets an evenly distributed map.

    The previous map is reused while every shard is within ``tolerance`` of the mean size. Each slot
    is processed by one task and the slot count is fixed per store, so choose ``virtual_slots`` to
    give about 1 GB per slot at full size.
    """
    if not 0 < num_shards <= virtual_slots <= MAX_VIRTUAL_SLOTS:
        raise ValueError(
            f"Expected 0 < shards <= virtual slots <= {MAX_VIRTUAL_SLOTS}."
        )
    prev_shards = _read_shard_assignments(store, virtual_slots)
    key = xxhash64("doc_id", when(col("doc_id").isNull(), col("text")))
    slot_col = pmod(key, lit(virtual_slots)).cast("int")
    slotted_df = docs.drop("shard", "position").withColumn("virtual_slot", slot_col)

    row_counts, slot_bytes = _collect_slot_totals(slotted_df, virtual_slots)
    skew_threshold = 2 * sum(row_counts) / virtual_slots + _SKEW_MARGIN
    if skewed_slots := [
        slot for slot, count in enumerate(row_counts) if count > skew_threshold
    ]:
        is_skewed = col("virtual_slot").isin(skewed_slots)
        slotted_df = salt_skewed_rows(
            slotted_df, is_skewed, "virtual_slot", virtual_slots
        )
        row_counts, slot_bytes = _collect_slot_totals(slotted_df, virtual_slots)

    entries, offsets = [], [0] * num_shards
    for slot, shard in enumerate(
        rebalance(slot_bytes, prev_shards, num_shards, tolerance)
    ):
        values = (
            slot,
            shard,
            prev_shards[slot],
            row_counts[slot],
            slot_bytes[slot],
            offsets[shard],
        )
        entries.append(dict(zip(_SLOT_MAP_FIELDS, values)))
        offsets[shard] += row_counts[slot]
    ddl = ", ".join(f"{name}: {dtype}" for name, dtype in _SLOT_MAP_FIELDS.items())
    map_rows = inline(from_json(lit(json.dumps(entries)), f"array<struct<{ddl}>>"))

    slot_window = Window.partitionBy("shard", "virtual_slot").orderBy("doc_id", "text")
    with store.new_version(shards=num_shards, virtual_slots=virtual_slots) as version:
        slot_map = version.write(
            docs.sparkSession.range(0, 1, 1, 1).select(map_rows), SLOT_MAP
        )
        offsets_df = broadcast(slot_map.select("virtual_slot", "shard", "position"))
        position = col("position") + row_number().over(slot_window) - 1
        sharded_df = slotted_df.join(offsets_df, "virtual_slot").withColumn(
            "position", position
        )
        version.write(sharded_df, ROWS_PART, partition_by="shard")
    return version


def rebalance(
    slot_bytes: Sequence[int],
    prev_shards: Sequence[int | None],
    num_shards: int,
    tolerance: float,
) -> list[int]:
    """Assign each slot to a shard, balancing sizes with near-minimal data movement.

    Shards above the mean release slots. Released and unassigned slots go to the least-loaded shard,
    largest first. Empty slots are assigned round-robin so that future rows are spread evenly.
    """
    assignments = [s if s is not None and s < num_shards else None for s in prev_shards]
    loads = [0] * num_shards
    mean = sum(slot_bytes) / num_shards
    for slot, shard in enumerate(assignments):
        if shard is not None:
            loads[shard] += slot_bytes[slot]
    largest_first = sorted(range(len(slot_bytes)), key=lambda slot: -slot_bytes[slot])

    if any(abs(load - mean) > tolerance * mean for load in loads):
        for slot in largest_first:
            shard = assignments[slot]
            if shard is not None and 0 < slot_bytes[slot] <= loads[shard] - mean:
                loads[shard] -= slot_bytes[slot]
                assignments[slot] = None

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in largest_first:
        if assignments[slot] is None and slot_bytes[slot]:
            load, assignments[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + slot_bytes[slot], assignments[slot]))
    return [
        slot % num_shards if shard is None else shard
        for slot, shard in enumerate(assignments)
    ]


def _collect_slot_totals(
    slotted_df: DataFrame, virtual_slots: int
) -> tuple[list[int], list[int]]:
    """Return the row count and size in bytes of each slot."""
    row_counts = [0] * virtual_slots
    slot_bytes = [0] * virtual_slots
    row_bytes = zeroifnull(octet_length("text")) + ID_BYTES
    totals = slotted_df.groupBy("virtual_slot").agg(F.count("*"), F.sum(row_bytes))
    for slot, count, num_bytes in totals.collect():
        row_counts[slot], slot_bytes[slot] = count, num_bytes
    return row_counts, slot_bytes


def _read_shard_assignments(store: Store, virtual_slots: int) -> list[int | None]:
    latest = store.latest()
    if latest is None:
        return [None] * virtual_slots
    if latest.notes["virtual_slots"] != virtual_slots:
        raise ValueError(
            f"{store.folder.path} has {latest.notes['virtual_slots']} virtual slots."
        )
    entries = latest.read(SLOT_MAP).select("virtual_slot", "shard").collect()
    return [shard for _, shard in sorted(entries)]
