"""Implicit-feedback matrix factorisation by alternating least squares.

Implements the model from Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback
Datasets". Customers and products are each partitioned into blocks. In each half-iteration, one
side's blocks solve for their factors and send the other side its inputs in a single shuffle.

This addresses two limitations of Spark ML's ALS on marketplace data:

* Skew: it shuffles the factors of all buyers of a best seller into one task. Here an id with many
  pairs is *heavy* (all others are *light*): each block pre-aggregates its contribution to that
  id's normal equations and sends only the partial sums.
* It solves one equation per factor for every id. Most customers have two or three products, and
  by the Woodbury identity a system of that size gives the same result.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    inline,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from basketry.frames import lookup, union_by_name
from basketry.functions.lots import SEED, hash_uniform_matrix
from basketry.operators.partial_sums import split_into_chunks
from basketry.operators.purchases import CUSTOMER, PRODUCT, compute_matrix_marginals
from basketry.operators.vector_packing import pack_vectors, unpack_vectors
from basketry.session import materialize, relay, staged_by
from basketry.sources.schemas import CUSTOMER_KEY

_MAX_HEAVY_IDS = 2**18
_PAIR_BATCH_SIZE = 4096
_VECTOR_BATCH_SIZE = 2**14
_INIT_RANGE = 0.035

# Checkpoint to free shuffle files once this many blocks per side have been solved. For a large
# model, that means after every iteration.
_BLOCKS_PER_CHECKPOINT = 16

# With fewer blocks, most product vectors are sent to most blocks even if buyers are colocated.
_MIN_BLOCKS_TO_COLOCATE = 8

# The factors of a customer who shares no product with anyone decay with every iteration. Clamp
# them to this norm so that single precision preserves their direction and can still rank products.
_MIN_NORM = 1e-15

# A block's sorted ids and its index arrays, in which a *row* is an index into those ids.
_LAYOUT_SCHEMA = """
    kind string, block int, size int, ids array<string>, purchases array<bigint>,
    hashes binary, heavy_rows binary, own_pairs binary, sent_rows binary, summed_pairs binary
"""

# The number of columns in each layout array.
_LAYOUT_ARRAY_WIDTHS = {
    "hashes": 1,
    "heavy_rows": 1,
    "own_pairs": 3,
    "sent_rows": 2,
    "summed_pairs": 4,
}

# A message between blocks: the sender's Gram matrix, the vectors that the receiver's light ids
# need, and partial normal equations for its heavy ids, indexed by ``places``.
_MESSAGE_SCHEMA = (
    "block int, sender int, gram binary, vectors binary, places binary, sums binary"
)

# Sentinel destination for Gram-only messages, which are summed before being sent to every block.
_ALL_BLOCKS = -1

# Messages to the same block are pre-aggregated in groups of this many senders.
_SENDERS_PER_TASK = 1024

_FACTORS_SCHEMA = "kind string, id string, purchases bigint, factors array<float>"


@dataclass(frozen=True)
class AlsSettings:
    """ALS training settings; the confidence of a pair is 1 + ``alpha`` * purchases.

    ``pairs_per_block`` controls task size. An id is heavy if it has more than ``heavy_per_block``
    pairs per block, roughly where its partial sums become smaller than the vectors they replace.
    With up to ``direct_blocks`` blocks, Gram matrices are exchanged directly to save a step; with
    more, they are all-reduced. These three settings affect only execution, not the model.
    """

    factors: int = 50
    regularisation: float = 0.1
    iterations: int = 20
    alpha: float = 1.0
    seed: int = SEED
    pairs_per_block: int = 500_000
    heavy_per_block: int = 100
    direct_blocks: int = 32

    def blocks_for(self, pairs: int) -> int:
        """Return the number of blocks needed to keep each within about ``pairs_per_block`` pairs."""
        blocks = pairs / self.pairs_per_block
        # Round up to a multiple of a typical core count to avoid idle cores in the last task wave.
        step = 8 if pairs > self.pairs_per_block / 5 else 4
        return step * max(math.ceil(blocks / step), 1)


def train_factors(
    matrix: DataFrame, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Fit ALS and return ``kind``, ``id``, ``purchases`` and ``factors`` per buyer and purchased product.

    ``matrix`` is read several times, so it should be materialised. Initial product factors depend
    only on the id and the seed, so the model is independent of how the matrix is partitioned.
    """
    blocks = settings.blocks_for(matrix.count())
    links = _build_links(
        matrix, blocks, min(settings.heavy_per_block * blocks, settings.pairs_per_block)
    )
    links = links.withColumn("hash", xxhash64(lit(f"factors:{settings.seed}"), "id"))
    links_by_block = links.repartitionById(blocks, "block").groupBy("block", "kind")
    with (
        staged_by(
            links_by_block.applyInArrow(_build_block_layout, _LAYOUT_SCHEMA), "kind"
        ) as layouts,
        relay(matrix.sparkSession) as customer_checkpointer,
        relay(matrix.sparkSession) as product_checkpointer,
    ):
        checkpointers = {CUSTOMER: customer_checkpointer, PRODUCT: product_checkpointer}
        return materialize(
            _run_als_iterations(layouts, blocks, settings, checkpointers)
        )


def _run_als_iterations(
    layouts: DataFrame,
    blocks: int,
    settings: AlsSettings,
    checkpointers: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """Run all iterations and return the factors; ``checkpointers`` store each side's latest messages."""
    index_layouts = layouts.drop("ids", "purchases", "hashes")
    is_direct = blocks <= settings.direct_blocks

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartitionById(blocks, "block").groupBy("block")

    def emit_messages(
        layout: pa.Table, factors: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        return _transcode_messages(
            _iter_outgoing_messages(layout, factors, blocks, settings),
            pack_vectors,
            settings.factors,
        )

    def solve_group(
        batches: Iterator[pa.RecordBatch],
    ) -> tuple[pa.Table, np.ndarray] | None:
        layout, messages = _split_layout_and_messages(
            _transcode_messages(batches, unpack_vectors, settings.factors)
        )
        return (
            (layout, _solve_block(layout, messages, settings)) if len(layout) else None
        )

    def init_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = _decompress_layout(pa.Table.from_batches(batches))
        yield from emit_messages(layout, _init_factors(layout, settings.factors))

    def update_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if solution := solve_group(batches):
            yield from emit_messages(*solution)

    def finalise_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if solution := solve_group(batches):
            yield from _iter_factor_batches(*solution)

    def route_messages(kind: str, messages: DataFrame) -> DataFrame:
        if is_direct:
            return messages
        messages = checkpointers[kind](messages)
        is_gram_message = col("block") == _ALL_BLOCKS
        gram = _all_reduce_gram(
            messages.filter(is_gram_message), blocks, settings.factors
        )
        return _combine_partial_sums(
            messages.filter(~is_gram_message), settings.factors
        ).unionByName(gram)

    def group_with_layouts(
        kind: str, messages: DataFrame, block_layouts: DataFrame
    ) -> GroupedData:
        return group_by_block(
            union_by_name([messages, block_layouts.filter(col("kind") == kind)])
        )

    def update_side(
        kind: str, messages: DataFrame, block_layouts: DataFrame = index_layouts
    ) -> DataFrame:
        return route_messages(
            kind,
            group_with_layouts(kind, messages, block_layouts).applyInArrow(
                update_block, _MESSAGE_SCHEMA
            ),
        )

    def compute_final_factors(kind: str, messages: DataFrame) -> DataFrame:
        return group_with_layouts(kind, messages, layouts).applyInArrow(
            finalise_block, _FACTORS_SCHEMA
        )

    product_layouts = layouts.filter(col("kind") == PRODUCT).drop("ids", "purchases")
    to_customers = route_messages(
        PRODUCT,
        group_by_block(product_layouts).applyInArrow(init_block, _MESSAGE_SCHEMA),
    )
    for remaining in reversed(range(settings.iterations - 1)):
        to_customers = update_side(PRODUCT, update_side(CUSTOMER, to_customers))
        if is_direct and remaining % math.ceil(_BLOCKS_PER_CHECKPOINT / blocks) == 0:
            to_customers = checkpointers[PRODUCT](to_customers)
    # Use the full layouts so that the last customer update and the customer factors share one shuffle.
    to_products = update_side(CUSTOMER, to_customers, layouts)
    return compute_final_factors(CUSTOMER, to_customers).union(
        compute_final_factors(PRODUCT, to_products)
    )


def _all_reduce_gram(messages: DataFrame, blocks: int, width: int) -> DataFrame:
    """Sum the Gram matrices with a two-level tree aggregation and send the total to every block."""

    def merge_grams(grams: pa.Table) -> pa.Table:
        return _build_gram_message(
            pc.min(grams["sender"]).as_py(), _sum_gram_matrices(grams, width)
        )

    return (
        messages.withColumn("block", floor(col("sender") / _SENDERS_PER_TASK))
        .groupBy("block")
        .applyInArrow(merge_grams, _MESSAGE_SCHEMA)
        .groupBy("block")
        .applyInArrow(merge_grams, _MESSAGE_SCHEMA)
        .withColumn("block", explode(sequence(lit(0), lit(blocks - 1))))
    )


def _combine_partial_sums(messages: DataFrame, width: int) -> DataFrame:
    """Pre-aggregate the normal equations of heavy ids to limit fan-in at the receiving task."""

    def merge_sums(group: pa.Table) -> pa.Table:
        heavy_indices, sums = _sum_normal_equations(group, width)
        header = group.select(["block", "sender"]).sort_by("sender")[:1]
        payload = {
            "gram": b"",
            "vectors": b"",
            "places": heavy_indices.tobytes(),
            "sums": sums.tobytes(),
        }
        return pa.Table.from_pylist([header.to_pylist()[0] | payload], group.schema)

    empty_bytes = lit(b"")
    combined = (
        messages.filter(length("places") > 0)
        .withColumn("vectors", empty_bytes)
        .groupBy("block", floor(col("sender") / _SENDERS_PER_TASK))
        .applyInArrow(merge_sums, _MESSAGE_SCHEMA)
    )
    return messages.withColumns(
        {"places": empty_bytes, "sums": empty_bytes}
    ).unionByName(combined)


def _assign_customer_blocks(
    matrix: DataFrame, blocks: int, heavy_from: int
) -> DataFrame:
    """Add a ``customer_block`` that colocates customers with the same least popular product.

    That product's vector is then sent once for all of them. To limit skew, each product brings at
    most ``heavy_from`` pairs to the block; other customers, including heavy ones, are hashed by id.
    """
    customer_hash = xxhash64(CUSTOMER_KEY)
    product_hash = xxhash64("product_id")
    if blocks < _MIN_BLOCKS_TO_COLOCATE:
        return matrix.withColumn(
            "customer_block", pmod(customer_hash, lit(blocks)).cast("int")
        )

    # Hashes are smaller than ids, and a collision only moves customers to another block.
    pairs = matrix.select(customer_hash.alias("person"), product_hash.alias("product"))
    buyer_counts = pairs.groupBy("product").agg(F.count("*").alias("buyers"))
    buyers_and_block = col("buyers") * blocks + pmod("product", lit(blocks))
    assignments = (
        lookup(pairs, buyer_counts.filter(col("buyers") <= heavy_from), ["product"])
        .groupBy("person")
        .agg(F.count("*").alias("pairs"), F.min(buyers_and_block).alias("rarest"))
        .filter(floor(col("rarest") / blocks) * col("pairs") <= heavy_from)
        .drop("pairs")
    )
    block = pmod(coalesce("rarest", "person"), lit(blocks)).cast("int")
    joined = lookup(matrix.withColumn("person", customer_hash), assignments, ["person"])
    return joined.select(*matrix.columns, block.alias("customer_block"))


def _build_links(matrix: DataFrame, blocks: int, heavy_from: int) -> DataFrame:
    """Build a link in each direction per pair, with both blocks and the target's index if it is heavy.

    Links from a heavy id to light ids are collapsed into one link per target block.
    """

    def hash_to_block(name: str) -> Column:
        return pmod(xxhash64(name), lit(blocks)).cast("int")

    def broadcast_heavy_indices(kind: str, name: str) -> DataFrame:
        heavy_indices = heavy_ids.filter(col("kind") == kind).select("id", "place")
        return broadcast(heavy_indices.toDF(name, f"{kind}_place"))

    def build_link(kind: str, name: str, other_kind: str, other_name: str) -> Column:
        return struct(
            lit(kind).alias("kind"),
            col(name).alias("id"),
            col(f"{kind}_place").isNotNull().alias("heavy"),
            col(other_name).alias("other"),
            col(f"{other_kind}_place").alias("other_place"),
            col(f"{kind}_block").alias("block"),
            col(f"{other_kind}_block").alias("other_block"),
        )

    # The limit caps the broadcast size. Ids beyond it are solved as light ids, with the same result.
    heavy_index = (
        row_number().over(Window.partitionBy("kind", hash_to_block("id")).orderBy("id"))
        - 1
    )
    heavy_ids = compute_matrix_marginals(matrix).filter(col("pairs") > heavy_from)
    heavy_ids = heavy_ids.orderBy(desc("pairs"), "kind", "id").limit(_MAX_HEAVY_IDS)
    heavy_ids = materialize(heavy_ids.withColumn("place", heavy_index))
    customer = (CUSTOMER, CUSTOMER_KEY)
    product = (PRODUCT, "product_id")
    both_directions = F.array(
        build_link(*customer, *product), build_link(*product, *customer)
    )
    links = (
        _assign_customer_blocks(matrix, blocks, heavy_from)
        .withColumn("product_block", hash_to_block("product_id"))
        .join(broadcast_heavy_indices(*customer), CUSTOMER_KEY, "left")
        .join(broadcast_heavy_indices(*product), "product_id", "left")
        .select(inline(both_directions), "purchases")
    )
    is_heavy_to_light = col("heavy") & col("other_place").isNull()
    block_links = (
        links.filter(is_heavy_to_light)
        .groupBy("kind", "id", "heavy", "block", "other_block")
        .agg(F.sum("purchases").alias("purchases"))
    )
    return union_by_name([links.filter(~is_heavy_to_light), block_links])


def _build_block_layout(links: pa.Table) -> pa.Table:
    """Convert a block's links into the index arrays reused by every iteration.

    ``own_pairs`` holds (row, incoming vector index, purchases) for the pairs of light rows.
    ``sent_rows`` holds (target block, row) for outgoing vectors. ``summed_pairs`` holds
    (target block, heavy index, row, purchases) for pairs whose target is heavy.
    """

    def encode_ids(ids: pa.ChunkedArray) -> np.ndarray:
        return np.int64(pc.rank(ids, tiebreaker="dense")) - 1

    def filter_and_sort(mask: np.ndarray, *columns: np.ndarray) -> np.ndarray:
        table = np.column_stack(columns)[mask]
        return table[np.lexsort(table.T[::-1])]

    row = encode_ids(links["id"])
    other = encode_ids(links["other"])
    count = links["purchases"]
    other_block = np.int64(links["other_block"])
    other_heavy_index = np.int64(links["other_place"].fill_null(-1))
    is_light = ~np.asarray(links["heavy"])
    other_is_light = other_heavy_index < 0

    # Incoming vectors are ordered by block, then by id.
    vector_index = np.zeros_like(row)
    vector_index[is_light] = np.unique_inverse(
        (other_block * len(links) + other)[is_light]
    ).inverse_indices
    outgoing_keys = np.unique((other_block * len(links) + row)[other_is_light])
    first_indices = np.unique(row, return_index=True)[1]
    arrays = {
        "hashes": links["hash"].to_numpy()[first_indices],
        "heavy_rows": np.unique(row[~is_light]),
        "own_pairs": filter_and_sort(
            is_light, np.bincount(row)[row], row, vector_index, count
        )[:, 1:],
        "sent_rows": np.column_stack(np.divmod(outgoing_keys, len(links))),
        "summed_pairs": filter_and_sort(
            ~other_is_light, other_block, other_heavy_index, row, count
        ),
    }
    ids = links["id"].take(first_indices).combine_chunks()
    purchases = np.int64(np.bincount(row, count))
    return pa.table(
        {
            "kind": links["kind"][:1],
            "block": links["block"][:1],
            "size": pa.array([len(ids)], pa.int32()),
            "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "purchases": pa.ListArray.from_arrays([0, len(ids)], purchases),
            **{
                name: [_compress_array(array, _LAYOUT_ARRAY_WIDTHS[name])]
                for name, array in arrays.items()
            },
        }
    )


def _compress_array(array: np.ndarray, num_columns: int) -> bytes:
    """Compress a layout array, which is shuffled every iteration. Transposed bytes compress better."""
    row_bytes = np.frombuffer(array.tobytes(), np.uint8).reshape(-1, 8 * num_columns)
    return zlib.compress(row_bytes.T.ravel(), level=1)


def _decompress_layout(layout: pa.Table) -> pa.Table:
    """Decompress the arrays of a stored layout, reversing ``_compress_array``."""
    for name in _LAYOUT_ARRAY_WIDTHS.keys() & set(layout.column_names):
        transposed_bytes = np.frombuffer(
            zlib.decompress(layout[name][0].as_buffer()), np.uint8
        )
        row_bytes = transposed_bytes.reshape(
            8 * _LAYOUT_ARRAY_WIDTHS[name], -1
        ).T.ravel()
        layout = layout.drop_columns(name).append_column(name, [[row_bytes.tobytes()]])
    return layout


def _read_layout_array(layout: pa.Table, name: str, *shape: int) -> np.ndarray:
    return np.frombuffer(layout[name][0].as_buffer(), np.int64).reshape(-1, *shape)


def _transcode_messages(
    messages: Iterator[pa.RecordBatch],
    transcode: Callable[[pa.Array, int], pa.Array],
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Pack or unpack the vectors. Other columns are copied so that the input batch can be freed."""
    for batch in messages:
        columns = [
            (
                transcode(column, width)
                if name == "vectors"
                else pa.concat_arrays([column])
            )
            for name, column in zip(batch.schema.names, batch.columns)
        ]
        yield pa.record_batch(columns, batch.schema.names)


def _split_layout_and_messages(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Table, pa.Table]:
    """Return a block's layout (empty if absent) and messages as slices, since a filter would copy."""
    table = pa.Table.from_batches(batches)
    layout_index = pc.index(table["sender"].is_null(), True).as_py()
    if layout_index < 0:
        return table[:0], table
    return _decompress_layout(table[layout_index : layout_index + 1]), pa.concat_tables(
        [table[:layout_index], table[layout_index + 1 :]]
    )


def _init_factors(layout: pa.Table, width: int) -> np.ndarray:
    hashes = _read_layout_array(layout, "hashes")
    factors = np.empty((len(hashes), width))
    for factor_chunk, hash_chunk in zip(
        split_into_chunks(factors, _PAIR_BATCH_SIZE),
        split_into_chunks(hashes, _PAIR_BATCH_SIZE),
    ):
        factor_chunk[:] = (hash_uniform_matrix(hash_chunk, width) - 0.5) * _INIT_RANGE
    return factors


def _read_message_arrays(
    messages: pa.Table, name: str, dtype: type, *shape: int
) -> list[np.ndarray]:
    """Decode column ``name`` of each message into an array, ordered by sender."""
    buffers = (
        messages[name][index].as_buffer() for index in np.argsort(messages["sender"])
    )
    return [np.frombuffer(buffer, dtype).reshape(-1, *shape) for buffer in buffers]


def _make_vector_reader(
    messages: pa.Table, width: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that gathers vectors directly from the message buffers, indexed in sender order."""

    def view_as_matrix(chunk: pa.Array) -> np.ndarray:
        _, offsets, values = chunk.buffers()
        start, end = np.frombuffer(offsets, np.int32)[
            [chunk.offset, chunk.offset + len(chunk)]
        ]
        return np.frombuffer(values[start:end], np.float32).reshape(-1, width)

    matrices = [
        view_as_matrix(chunk) for chunk in messages["vectors"].chunks if len(chunk)
    ]
    sizes = np.int64(pc.binary_length(messages["vectors"])) // (
        width * np.float32().itemsize
    )
    sender_order = np.argsort(messages["sender"])
    ends = np.cumsum(sizes[sender_order])
    shifts = np.cumsum(sizes)[sender_order] - ends

    def gather_vectors(indices: np.ndarray) -> np.ndarray:
        rows = indices + shifts[ends.searchsorted(indices, "right")]
        vectors = np.empty((*indices.shape, width), np.float32)
        for matrix in matrices:
            in_chunk = (rows >= 0) & (rows < len(matrix))
            vectors[in_chunk] = matrix[rows[in_chunk]]
            rows -= len(matrix)
        return vectors

    return gather_vectors


def _sum_gram_matrices(messages: pa.Table, width: int) -> np.ndarray:
    return np.concatenate(
        _read_message_arrays(messages, "gram", np.float64, width, width)
    ).sum(axis=0)


def _sum_normal_equations(
    messages: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the heavy ids in the messages and the summed normal equations of each."""
    message_indices = _read_message_arrays(messages, "places", np.int64)
    heavy_indices = np.unique(np.concatenate(message_indices))
    sums = np.zeros((len(heavy_indices), width, width + 1))
    for indices, partial_sums in zip(
        message_indices,
        _read_message_arrays(messages, "sums", np.float64, width, width + 1),
    ):
        sums[heavy_indices.searchsorted(indices)] += partial_sums
    return heavy_indices, sums


def _build_gram_message(sender: int, gram: np.ndarray) -> pa.Table:
    header = {"block": np.int32([_ALL_BLOCKS]), "sender": np.int32([sender])}
    empty_fields = dict.fromkeys(["vectors", "places", "sums"], [b""])
    return pa.table(header | {"gram": [gram.tobytes()]} | empty_fields)


def _build_normal_equations(
    other_factors: np.ndarray, extra_confidence: np.ndarray
) -> np.ndarray:
    """Return the pairs' contribution to the normal equations; the last column is the right-hand side."""
    extra_confidence = extra_confidence[..., None]
    return other_factors.mT @ np.concatenate(
        [other_factors * extra_confidence, 1 + extra_confidence], axis=-1
    )


def _solve_normal_equations(
    regularised_gram: np.ndarray, equations: np.ndarray
) -> np.ndarray:
    return np.linalg.solve(regularised_gram + equations[..., :-1], equations[..., -1:])[
        ..., 0
    ]


def _batch_by_pair_count(own_pairs: np.ndarray) -> Iterator[np.ndarray]:
    """Yield small batches of rows with the same pair count, shaped (rows, pairs, columns)."""
    pair_counts = np.bincount(own_pairs[:, 0])[own_pairs[:, 0]]
    starts = np.flatnonzero(np.diff(pair_counts, prepend=0))
    for num_pairs, group in zip(pair_counts[starts], np.split(own_pairs, starts[1:])):
        rows, batch_size = group.reshape(-1, num_pairs, 3), math.ceil(
            _PAIR_BATCH_SIZE / num_pairs
        )
        yield from (
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        )


def _solve_block(
    layout: pa.Table, messages: pa.Table, settings: AlsSettings
) -> np.ndarray:
    """Solve for a block's least-squares factors, holding the other side's factors fixed."""
    width = settings.factors
    regularised_gram = _sum_gram_matrices(messages, width)
    regularised_gram += settings.regularisation * np.eye(width)
    factors = np.empty((layout["size"][0].as_py(), width))

    heavy_indices, sums = _sum_normal_equations(messages, width)
    factors[_read_layout_array(layout, "heavy_rows")[heavy_indices]] = (
        _solve_normal_equations(regularised_gram, sums)
    )

    # Whitening turns the regularised Gram matrix, which all rows share, into the identity.
    whitening = np.linalg.inv(np.linalg.cholesky(regularised_gram))
    gather_vectors = _make_vector_reader(messages, width)
    for pairs in _batch_by_pair_count(_read_layout_array(layout, "own_pairs", 3)):
        other_factors = np.tensordot(gather_vectors(pairs[..., 1]), whitening.T, axes=1)
        extra_confidence = settings.alpha * pairs[..., 2]
        if pairs.shape[1] < width:
            system = np.eye(pairs.shape[1]) + extra_confidence[..., None] * (
                other_factors @ other_factors.mT
            )
            solution = (
                np.linalg.solve(system, 1 + extra_confidence[..., None]).mT
                @ other_factors
            )[:, 0]
        else:
            solution = _solve_normal_equations(
                np.eye(width), _build_normal_equations(other_factors, extra_confidence)
            )
        factors[pairs[:, 0, 0]] = solution @ whitening
    norms = np.sqrt(np.vecdot(factors, factors))
    below_min_norm = (norms > 0) & (norms < _MIN_NORM)
    factors[below_min_norm] *= _MIN_NORM / norms[below_min_norm, None]
    return factors


def _iter_outgoing_messages(
    layout: pa.Table, factors: np.ndarray, blocks: int, settings: AlsSettings
) -> Iterator[pa.RecordBatch]:
    """Yield a block's outgoing messages for a few receivers at a time to limit memory use."""
    gram = factors.T @ factors
    is_direct = blocks <= settings.direct_blocks
    gram_bytes = gram.tobytes() if is_direct else b""
    step = math.ceil(
        blocks
        * _VECTOR_BATCH_SIZE
        / max(len(_read_layout_array(layout, "sent_rows", 2)), 1)
    )
    for start in range(0, blocks, step):
        messages = _build_messages(
            layout, factors, min(start + step, blocks), settings, start, gram_bytes
        )
        yield from messages.to_batches()
    if not is_direct:
        yield from _build_gram_message(layout["block"][0].as_py(), gram).to_batches()


def _build_messages(
    layout: pa.Table,
    factors: np.ndarray,
    end: int,
    settings: AlsSettings,
    start: int = 0,
    gram: bytes = b"",
) -> pa.Table:
    """Build messages with the vectors and partial sums needed by the blocks in ``[start, end)``.

    A non-empty ``gram`` goes to every block in the range. Arrays are written once and passed to Arrow zero-copy.
    """

    def slice_block_range(table: np.ndarray) -> np.ndarray:
        return table[bisect_left(table[:, 0], start) : bisect_left(table[:, 0], end)]

    def split_by_receiver(target_blocks: np.ndarray, values: np.ndarray) -> pa.Array:
        row_bytes = values.itemsize * math.prod(values.shape[1:])
        offsets = (
            np.append(target_blocks.searchsorted(receivers), len(values)) * row_bytes
        )
        buffers = [
            None,
            pa.array(offsets, pa.int32()).buffers()[1],
            pa.py_buffer(values.ravel()),
        ]
        return pa.Array.from_buffers(pa.binary(), len(receivers), buffers)

    vector_targets, sent_rows = slice_block_range(
        _read_layout_array(layout, "sent_rows", 2)
    ).T
    summed_pairs = slice_block_range(_read_layout_array(layout, "summed_pairs", 4))
    group_starts = np.flatnonzero(
        np.diff(summed_pairs[:, :2], axis=0, prepend=-1).any(axis=1)
    )
    sums = np.zeros((len(group_starts), settings.factors, settings.factors + 1))
    for total, group_pairs in zip(sums, np.split(summed_pairs, group_starts)[1:]):
        for pairs in split_into_chunks(group_pairs, _VECTOR_BATCH_SIZE):
            total += _build_normal_equations(
                factors[pairs[:, 2]], settings.alpha * pairs[:, 3]
            )
    vectors = np.empty((len(sent_rows), settings.factors), np.float32)
    for vector_chunk, rows in zip(
        split_into_chunks(vectors, _PAIR_BATCH_SIZE),
        split_into_chunks(sent_rows, _PAIR_BATCH_SIZE),
    ):
        vector_chunk[:] = factors[rows]
    sum_targets, heavy_indices = summed_pairs[group_starts, :2].T
    receivers = np.int32(
        np.arange(start, end) if gram else np.union1d(vector_targets, sum_targets)
    )
    return pa.table(
        {
            "block": receivers,
            "sender": pa.repeat(layout["block"][0], len(receivers)),
            "gram": pa.repeat(gram, len(receivers)),
            "vectors": split_by_receiver(vector_targets, vectors),
            "places": split_by_receiver(sum_targets, heavy_indices),
            "sums": split_by_receiver(sum_targets, sums),
        }
    )


def _iter_factor_batches(
    layout: pa.Table, factors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    columns = layout["ids"][0].values, layout["purchases"][0].values, factors
    for ids, purchases, factor_chunk in zip(
        *(split_into_chunks(column, _VECTOR_BATCH_SIZE) for column in columns)
    ):
        vectors = pa.FixedSizeListArray.from_arrays(
            np.float32(factor_chunk).ravel(), factor_chunk.shape[1]
        )
        yield pa.record_batch(
            {
                "kind": pa.repeat(layout["kind"][0], len(ids)),
                "id": ids,
                "purchases": purchases,
                "factors": vectors.cast(pa.list_(pa.float32())),
            }
        )
