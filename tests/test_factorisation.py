"""Tests for alternating least squares (ALS), checked against a dense reference solver."""

import tracemalloc
from contextlib import nullcontext
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from basketry.operators import factorisation
from basketry.operators.factorisation import AlsSettings, train_factors
from basketry.sources.schemas import CUSTOMER_KEY
from tests.support import group_records, rows

SETTINGS = AlsSettings(factors=4, iterations=2, alpha=2.0)


@pytest.fixture(scope="module")
def counts():
    """Return purchase counts for 120 customers; customer 0 buys everything, all buy product 0."""
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 4, (120, 40)) * (rng.random((120, 40)) < 0.06)
    counts[0] += 1
    counts[:, 0] += 1
    return counts


def train_factor_matrices(spark, counts, settings, partitions=2):
    pairs = [
        (f"c{c:03}", f"p{p:03}", int(counts[c, p])) for c, p in np.argwhere(counts)
    ]
    matrix = spark.createDataFrame(pairs, [CUSTOMER_KEY, "product_id", "purchases"])
    rows_by_kind = group_records(
        rows(train_factors(matrix.repartition(partitions), settings)), "kind", "id"
    )
    assert [row["purchases"] for row in rows_by_kind["customer"]] == counts.sum(
        axis=1
    ).tolist()
    assert [row["purchases"] for row in rows_by_kind["product"]] == counts.sum(
        axis=0
    ).tolist()
    return [
        np.array([row["factors"] for row in rows_by_kind[kind]])
        for kind in ("customer", "product")
    ]


def solve_als_step(fixed_factors, counts):
    ridge = SETTINGS.regularisation * np.eye(SETTINGS.factors)
    weighted = [
        (fixed_factors.T * (1 + SETTINGS.alpha * row), row > 0) for row in counts
    ]
    return np.array(
        [
            np.linalg.solve(w @ fixed_factors + ridge, w @ preferences)
            for w, preferences in weighted
        ]
    )


@pytest.fixture(scope="module")
def factors(spark, counts):
    return train_factor_matrices(spark, counts, SETTINGS)


def test_iteration_solves_customer_and_product_normal_equations(spark, counts, factors):
    _, previous_products = train_factor_matrices(
        spark, counts, replace(SETTINGS, iterations=1)
    )
    customers, products = factors
    assert customers == pytest.approx(
        solve_als_step(previous_products, counts), abs=1e-4
    )
    assert products == pytest.approx(solve_als_step(customers, counts.T), abs=1e-4)


def test_partial_aggregation_of_hot_keys_preserves_factors(spark, counts, factors):
    actual = train_factor_matrices(spark, counts, replace(SETTINGS, heavy_per_block=1))
    assert np.vstack(actual) == pytest.approx(np.vstack(factors), abs=1e-4)


@pytest.mark.parametrize("direct_blocks", [0, 100])
def test_factors_are_invariant_to_block_count(spark, counts, factors, direct_blocks):
    settings = replace(SETTINGS, pairs_per_block=30, direct_blocks=direct_blocks)
    num_pairs = np.count_nonzero(counts)
    assert settings.blocks_for(num_pairs) >= 4 * SETTINGS.blocks_for(num_pairs)
    actual = train_factor_matrices(spark, counts, settings)
    assert np.vstack(actual) == pytest.approx(np.vstack(factors), abs=1e-4)


def test_intermediate_merge_of_partial_sums_preserves_factors(
    spark, counts, factors, monkeypatch
):
    monkeypatch.setattr(factorisation, "_SENDERS_PER_TASK", 3)
    settings = replace(SETTINGS, pairs_per_block=60, heavy_per_block=1, direct_blocks=0)
    actual = train_factor_matrices(spark, counts, settings)
    assert np.vstack(actual) == pytest.approx(np.vstack(factors), abs=1e-4)


def test_factors_are_invariant_to_partitioning(spark, counts, factors):
    actual = train_factor_matrices(spark, counts, SETTINGS, partitions=5)
    assert np.array_equal(np.vstack(actual), np.vstack(factors))


@pytest.mark.parametrize("direct_blocks", [0, 100])
def test_scratch_files_do_not_accumulate_across_iterations(
    spark, counts, direct_blocks
):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    folders = [*disk_manager.localDirsString(), spark.conf.get("spark.checkpoint.dir")]

    def find_files(pattern):
        return {path.name for folder in folders for path in Path(folder).rglob(pattern)}

    def get_shuffle_ids():
        return {name.split("_")[1] for name in find_files("shuffle_*.data")}

    initial_checkpoints = find_files("rdd-*")
    initial_shuffle_ids = get_shuffle_ids()
    train_factor_matrices(
        spark, counts, replace(SETTINGS, iterations=4, direct_blocks=direct_blocks)
    )
    # Only the hot-key and factor checkpoints and the block layout shuffles should remain.
    assert len(find_files("rdd-*") - initial_checkpoints) <= 2
    assert len(get_shuffle_ids() - initial_shuffle_ids) <= 8


def test_build_messages_holds_one_copy_of_outgoing_vectors():
    block_factors = np.random.default_rng(1).normal(size=(20_000, 50))
    routes = np.column_stack(
        np.divmod(np.arange(4 * len(block_factors)), len(block_factors))
    )
    arrays = {"sent_rows": [routes.tobytes()], "summed_pairs": [b""]}
    layout = pa.table({"block": np.int32([0])} | arrays)
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        messages = factorisation._build_messages(
            layout, block_factors, 4, AlsSettings()
        )
        peak = (
            tracemalloc.get_traced_memory()[1]
            + pa.total_allocated_bytes()
            - initial_arrow_bytes
        )
    finally:
        tracemalloc.stop()
    assert messages["vectors"].to_pylist() == [np.float32(block_factors).tobytes()] * 4
    assert peak < 1.25 * messages.nbytes


def test_solve_block_does_not_copy_incoming_vectors():
    vectors = np.random.default_rng(2).normal(size=(4, 50_000, 50)).astype(np.float32)
    indices = np.arange(0, 200_000, 100)
    own_pairs = np.column_stack(
        [np.arange(len(indices)), indices, np.ones_like(indices)]
    )
    layout = pa.table({"size": [len(indices)], "heavy_rows": [b""]})
    layout = layout.append_column("own_pairs", [[own_pairs.tobytes()]])

    def make_messages(*senders):
        common_fields = {"gram": np.eye(50).tobytes(), "places": b"", "sums": b""}
        records = [
            common_fields | {"sender": i, "vectors": vectors[i].tobytes()}
            for i in senders
        ]
        return pa.Table.from_pylist(records)

    messages = pa.concat_tables([make_messages(1, 2, 0)[1:], make_messages(3, 1)])
    tracemalloc.start()
    try:
        block_factors = factorisation._solve_block(layout, messages, AlsSettings())
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    fixed_factors = np.float64(np.vstack(vectors)[indices])
    assert np.allclose(
        block_factors,
        2 * fixed_factors / (4.1 + np.vecdot(fixed_factors, fixed_factors))[:, None],
        atol=1e-12,
    )
    assert peak < vectors.nbytes / 4


def test_outgoing_messages_are_streamed_with_bounded_memory():
    block_factors = np.random.default_rng(3).normal(size=(10_000, 50))
    routes = np.column_stack(
        np.divmod(np.arange(32 * len(block_factors)), len(block_factors))
    )
    arrays = {"sent_rows": [routes.tobytes()], "summed_pairs": [b""]}
    layout = pa.table({"block": np.int32([0])} | arrays)
    expected = pa.scalar(np.float32(block_factors).tobytes())
    receivers = []
    tracemalloc.start()
    try:
        for batch in factorisation._iter_outgoing_messages(
            layout, block_factors, 32, AlsSettings()
        ):
            receivers += batch["block"].to_pylist()
            assert all(vectors == expected for vectors in batch["vectors"])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert receivers == list(range(32))
    assert peak < 32 * np.float32(block_factors).nbytes / 4


def test_layout_shuffled_each_iteration_uses_few_bytes_per_pair():
    num_pairs, rng = 20_000, np.random.default_rng(4)
    ids = rng.integers(7000, size=num_pairs)
    other_ids = rng.integers(2000, size=num_pairs)
    common_fields = {"kind": "customer", "block": 0, "heavy": False, "purchases": 1}
    links = pa.table(
        {name: [value] * num_pairs for name, value in common_fields.items()}
        | {"id": ids.astype(str), "hash": ids, "other": other_ids.astype(str)}
        | {"other_block": other_ids % 8, "other_place": pa.nulls(num_pairs, pa.int32())}
    )
    layout = factorisation._build_block_layout(links)
    assert layout.select(["own_pairs", "sent_rows"]).nbytes < 5 * num_pairs
    own_pairs = factorisation._read_layout_array(
        factorisation._decompress_layout(layout), "own_pairs", 3
    )
    decoded_ids = layout["ids"][0].values.take(own_pairs[:, 0]).to_pylist()
    assert sorted(decoded_ids) == sorted(links["id"].to_pylist())


@pytest.fixture
def bytes_sent(monkeypatch):
    """Record the vector payload size, in bytes, of each message exchange during training."""
    sizes = []

    def record_payload_size(messages):
        sizes.append(messages.agg(F.sum(length("vectors"))).first()[0])
        return messages

    monkeypatch.setattr(
        factorisation, "relay", lambda _: nullcontext(record_payload_size)
    )
    return sizes


def make_interaction_matrix(spark, person, product):
    id_exprs = [
        f"string({person}) AS {CUSTOMER_KEY}",
        f"string({product}) AS product_id",
    ]
    return spark.range(4000).selectExpr(*id_exprs, "1L AS purchases")


def test_vector_payload_is_smaller_than_raw_float32(spark, bytes_sent):
    one_buyer_per_product = make_interaction_matrix(
        spark, person="id % 1000", product="id"
    )
    assert (
        train_factors(one_buyer_per_product, AlsSettings(iterations=2)).count() == 5000
    )
    assert 0 < max(bytes_sent) < 0.9 * np.empty((4000, 50), np.float32).nbytes


def test_rare_product_vector_is_sent_once_for_all_buyers(spark, bytes_sent):
    few_buyers_per_product = make_interaction_matrix(
        spark, person="id", product="id % 250"
    )
    settings = AlsSettings(iterations=2, pairs_per_block=500)
    assert train_factors(few_buyers_per_product, settings).count() == 4250
    assert 0 < max(bytes_sent) < np.empty((250, 50), np.float32).nbytes


@pytest.mark.parametrize("products", [1, 20])
def test_customers_with_identical_purchases_do_not_skew_blocks(spark, products):
    identical_purchases = make_interaction_matrix(
        spark, person=f"id DIV {products}", product=f"id % {products}"
    )
    links = factorisation._build_links(identical_purchases, blocks=8, heavy_from=500)
    block_counts = links.filter(col("kind") == "customer").groupBy("block").count()
    sizes = [row["count"] for row in rows(block_counts)]
    assert sum(sizes) == 4000 and max(sizes) < 1000


def test_empty_input_returns_no_factors(spark):
    empty_df = spark.createDataFrame(
        [], f"{CUSTOMER_KEY} string, product_id string, purchases bigint"
    )
    assert train_factors(empty_df, SETTINGS).count() == 0
