"""Find near-duplicate vectors: retrieve by binary code, then rerank by exact cosine similarity.

Exact duplicates are collapsed before the search. The remaining vectors are bucketed in hash tables
and compared in bounded-size tiles, which emit only counts and a spanning forest, not all pairs.

Near-identical vectors skip pairwise comparison. By the triangle inequality, vectors within half
the threshold angle of a pivot are all linked. They form a *core*, whose links are simply counted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from basketry.frames import lookup
from basketry.functions.lots import SEED, hash_uniform
from basketry.llm.binary_codes import CodeBook, to_unit_vectors
from basketry.llm.candidate_groups import (
    TILE_KEYS,
    build_candidate_groups,
    in_tiles,
    assign_slice,
)
from basketry.llm.components import connected_components, merge_labels, with_component
from basketry.llm.samples import bottom_k_sample
from basketry.operators.partial_sums import split_into_chunks
from basketry.session import materialize

_VECTOR_BATCH_SIZE = 1024
_EPSILON = 1e-9


@dataclass(frozen=True)
class IndexSettings:
    """Similarity threshold and index parameters for near-duplicate detection.

    The codebook is trained on at most ``sample_size`` vectors; all are indexed. ``recall`` is the
    target for pairs exactly at the threshold; more similar pairs are much easier to find. More
    ``tables`` allow longer keys and so smaller buckets. ``slice_size`` only divides the work.
    """

    threshold: float = 0.98
    recall: float = 0.9995
    tables: int = 32
    sample_size: int = 4096
    slice_size: int = 128
    seed: int = SEED


def find_duplicate_embeddings(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (minimum reachable id) and ``kept`` per row.

    Two rows are linked if they share a ``label`` and their ``embedding`` cosine similarity meets
    the threshold; vectors of different dimensions never match. A row is kept with no links if its
    id, label or vector is null, or if the vector is empty, all zeros or has a null or non-finite
    element. A repeated row counts as another identical vector.
    """
    rows = vectors.select(
        col("vec_id").cast("bigint").alias("id"),
        "label",
        col("embedding").alias("vector"),
    )
    is_valid = (
        col("id").isNotNull() & col("label").isNotNull() & _is_valid_vector("vector")
    )
    fingerprint = struct(
        xxhash64("label", "vector"), xxhash64("vector", "label", lit(1))
    )
    distinct = materialize(
        rows.filter(is_valid)
        .groupBy("label", "vector")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    matches = materialize(
        _rerank_candidates(distinct, _train_codebook(distinct, settings), settings)
    )
    link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
    results = with_component(
        distinct, connected_components(matches.select("id", "component"))
    )
    results = results.join(link_counts, "id", "left").select(
        fingerprint.alias("fingerprint"),
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        "component",
    )
    component_id = coalesce("component", "id")
    return (
        rows.select("id", when(is_valid, fingerprint).alias("fingerprint"))
        .join(results, "fingerprint", "left")
        .select(
            col("id").alias("vec_id"),
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
    )


def _is_valid_vector(vector_col: str) -> Column:
    # NaN sorts above infinity.
    max_abs = greatest(array_max(vector_col), -array_min(vector_col))
    has_no_nulls = array_size(array_compact(vector_col)) == array_size(vector_col)
    return has_no_nulls & (max_abs > 0) & (max_abs < float("inf"))


def _train_codebook(df: DataFrame, settings: IndexSettings) -> CodeBook:
    """Train a codebook at the sample's most common dimension; it can encode other sizes too."""
    sampled = bottom_k_sample(
        df, hash_uniform(["id"], "codes", settings.seed), settings.sample_size
    )
    vectors = sampled.select("vector").toArrow()["vector"].combine_chunks()
    sample = np.ones((1, 1))
    if len(vectors):
        sample = to_unit_vectors(
            vectors, pc.mode(pc.list_value_length(vectors))[0]["mode"].as_py()
        )
    return CodeBook.fit(
        sample, settings.threshold, settings.tables, settings.recall, settings.seed
    )


def _rerank_candidates(
    df: DataFrame, codebook: CodeBook, settings: IndexSettings
) -> DataFrame:
    """Return the ``links`` count and local ``component`` of each linked ``id`` per core or tile."""

    def encode(vectors: pa.Array) -> pa.Array:
        codes = np.vstack(
            [
                codebook.substrings(batch)
                for batch in split_into_chunks(vectors, _VECTOR_BATCH_SIZE)
            ]
        )
        offsets = np.arange(len(codes) + 1) * codebook.tables
        return pa.ListArray.from_arrays(offsets, codes.view(np.int32).ravel())

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, codebook, settings.threshold)

    code = arrow_udf(encode, "array<int>")("vector")
    encoded = materialize(
        df.withColumns({"code": code, "length": array_size("vector")})
    )
    keys = transform(
        "code", lambda bits, table: xxhash64("label", "length", table, bits)
    )
    members = materialize(
        build_candidate_groups(encoded.select("id", keys.alias("keys")))
    )
    with_cores = materialize(_with_core(encoded, members, settings.threshold))
    tiles = _build_tiles(members, with_cores, settings.slice_size).groupBy(
        *TILE_KEYS, "label", "length"
    )
    tile_links = tiles.applyInArrow(
        compare, "id bigint, links bigint, component bigint"
    )
    return tile_links.union(_count_core_links(with_cores))


def _with_core(encoded: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """Return grouped vectors with ``core`` set to their pivot's id if close enough, else null.

    A vector's pivot is the member with the minimum id hash across all its candidate groups, so a
    large cluster of near-identical vectors almost always shares one pivot.
    """

    def compute_cosines(vectors: pa.Array, pivots: pa.Array) -> pa.Array:
        lengths = np.asarray(pc.list_value_length(vectors))
        similarities = np.empty(len(vectors))
        for length in np.unique(lengths):
            mask = lengths == length
            normalised = (
                to_unit_vectors(side.filter(mask), length) for side in (vectors, pivots)
            )
            similarities[mask] = np.vecdot(*normalised)
        return pa.array(similarities)

    sort_key = struct(xxhash64("id"), "id")
    group_pivots = members.groupBy("leader").agg(F.min(sort_key).alias("first"))
    pivot_ids = lookup(members, group_pivots, ["leader"], "inner").groupBy("id")
    pivot_ids = pivot_ids.agg(F.min("first")["id"].alias("core"))
    pivots = (
        encoded.withColumnRenamed("id", "core")
        .join(pivot_ids, "core", "left_semi")
        .groupBy("core")
        .agg(F.min(struct("label", "length", "vector")).alias("pivot"))
    )
    cosine = arrow_udf(compute_cosines, "double")("vector", "pivot.vector")
    is_comparable = (col("label") == col("pivot.label")) & (
        col("length") == col("pivot.length")
    )
    is_close = is_comparable & (cosine >= math.sqrt((1 + threshold) / 2) + _EPSILON)
    paired = lookup(encoded.join(pivot_ids, "id"), pivots, ["core"], "inner")
    return paired.withColumn("core", when(is_close, col("core"))).drop("pivot")


def _count_core_links(with_cores: DataFrame) -> DataFrame:
    """Count each id's ``links`` within its core, using the core's minimum id as ``component``."""
    rows = with_cores.select("id", "core", "copies").dropna()
    totals = rows.groupBy("core").agg(
        F.sum("copies").alias("all"), F.min("id").alias("component")
    )
    rows = lookup(rows, totals, ["core"], "inner")
    links = (col("all") - col("copies")).alias("links")
    return rows.select("id", links, "component").filter(col("links") > 0)


def _build_tiles(
    members: DataFrame, with_cores: DataFrame, slice_size: int
) -> DataFrame:
    """Assign members to tiles covering all pairs in a group except those within its largest core.

    That core's pairs are skipped only if it is the whole group or larger than one slice.
    """
    core_size, total, other_slices, core_slices = map(
        col, ("top.count", "total", "outer", "inner")
    )
    main_core_size = when(
        (core_size == total) | (core_size > slice_size), core_size
    ).otherwise(0)
    sizes = (
        members.join(with_cores.select("id", "core"), "id")
        .groupBy("leader", "core")
        .agg(count("core").alias("count"), count("*").alias("members"))
        .groupBy("leader")
        .agg(
            F.max(struct("count", "core")).alias("top"), F.sum("members").alias("total")
        )
        .select(
            "leader",
            when(main_core_size > 0, col("top.core")).alias("main_core"),
            ceil((total - main_core_size) / slice_size).alias("outer"),
            ceil(main_core_size / slice_size).alias("inner"),
        )
    )
    in_core = col("core") == col("main_core")
    return in_tiles(
        lookup(members, sizes.filter(other_slices > 0), ["leader"], "inner").join(
            with_cores, "id"
        ),
        own=when(in_core, other_slices + assign_slice(core_slices)).otherwise(
            assign_slice(other_slices)
        ),
        partners=when(in_core, other_slices).otherwise(other_slices + core_slices),
    )


def _compare_tile(tile: pa.Table, codebook: CodeBook, threshold: float) -> pa.Table:
    """Compare a tile's candidate pairs and return link counts and local components.

    A pair may occur in several groups, so it is counted only in the group for the first hash table
    in which it collides.
    """
    ids, copies, slice_ids = (
        tile[name].to_numpy() for name in ("id", "copies", "slice")
    )
    core = tile["core"].fill_null(0).to_numpy()
    no_core = np.asarray(tile["core"].is_null())
    left, right = (
        np.flatnonzero(slice_ids == tile[side][0].as_py()) for side in TILE_KEYS[1:]
    )
    codes = (
        np.asarray(pc.list_flatten(tile["code"])).view(np.uint32).reshape(len(tile), -1)
    )
    tables = tile["tables"].combine_chunks()
    in_group = np.zeros(codes.shape, bool)
    in_group[
        np.asarray(tables.value_parent_indices()), np.asarray(tables.flatten())
    ] = True

    distances = np.bitwise_count(codes[left, None] ^ codes[right])
    candidates = (distances.min(axis=2) == 0) & (
        distances.sum(axis=2) <= codebook.radius
    )
    candidates &= np.take_along_axis(in_group[left], distances.argmin(axis=2), axis=1)
    candidates &= (slice_ids[left, None] != slice_ids[right]) | (left[:, None] < right)
    candidates &= (
        (core[left, None] != core[right]) | no_core[left, None] | no_core[right]
    )
    normalised = to_unit_vectors(
        tile["vector"].combine_chunks(), tile["length"][0].as_py()
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = candidates & (
        normalised[left] @ normalised[right].T >= threshold
    )

    link_counts = (adjacency | adjacency.T) @ copies
    result = pa.table(
        {"id": ids, "links": link_counts, "component": merge_labels(ids, adjacency)}
    )
    return result.filter(link_counts > 0)
