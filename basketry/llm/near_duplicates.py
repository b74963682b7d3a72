"""Near-duplicate text clustering using ProbMinHash, LSH banding and exact verification.

1. Deduplicate texts with identical shingles, keeping one representative.
2. Build candidate groups from representatives whose signatures match in a band.
3. Verify each slice of a group independently. This resolves every small group. Large groups are
   sliced in two different ways, so a large group of near duplicates is connected in linear time.
4. If a large group still has several clusters, compare texts outside its largest cluster with the
   whole group, pruning those that share too little shingle weight with other clusters.

No bucket is capped, so the clusters are the same as if every candidate pair had been verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    struct,
    when,
)

from basketry.frames import lookup
from basketry.llm.candidate_groups import (
    TILE_KEYS,
    build_candidate_groups,
    in_tiles,
    assign_slice,
)
from basketry.llm.columns import unique_column_name
from basketry.llm.components import connected_components, merge_labels, with_component
from basketry.llm.prob_minhash import Shingles, compute_band_keys
from basketry.llm.words import iter_slices, map_text_batches, sanitise_utf8
from basketry.session import materialize

_EPSILON = 1e-9

# Slices compared pairwise are larger by this factor, so that fewer copies are shuffled.
_PAIRED_SLICE_FACTOR = 4


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity and partitioning settings for near-duplicate detection.

    LSH misses a pair of similarity s with probability (1 - s ** ``band_size``) ** ``bands``:
    6 in 100,000 at 0.8 and 3 in 10 million at 0.85. A slice holds about ``slice_texts`` texts or
    ``slice_bytes`` bytes, whichever is smaller; neither setting affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 6
    slice_texts: int = 64
    slice_bytes: int = 2**19


def find_duplicate_clusters(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``kept`` for each row.

    Two texts are linked if the probability Jaccard similarity of their weighted shingles meets the
    threshold. Texts are compared in full, ignoring case and whitespace. A text shorter than one
    shingle only matches texts with the same words, so blank texts match each other. Rows with a null
    text or id match nothing, and rows with a null id are kept. Duplicate rows get the same result.
    """
    texts = docs.select(col("doc_id").cast("bigint").alias("id"), "text")
    sketches = materialize(_compute_sketches(texts, settings))
    representatives = materialize(
        sketches.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint", "keys")
        .agg(F.min("id").alias("id"), F.max("load").alias("load"))
    )
    components = _find_linked_components(
        texts, representatives.drop("fingerprint"), settings
    )
    clusters = with_component(
        representatives.select("fingerprint", "id"), components
    ).drop("id")
    cluster_id = coalesce("component", "id")
    return sketches.join(clusters, "fingerprint", "left").select(
        col("id").alias("doc_id"),
        cluster_id.alias("class_id"),
        cluster_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one copy of the row with the smallest id in each ``find_duplicate_clusters`` cluster.

    Texts are joined once, against only the dropped or duplicated ids. Only rows with a duplicated
    id are shuffled again, to be deduplicated.
    """
    id_col = unique_column_name(docs, "listed_id")
    flagged_ids = materialize(
        find_duplicate_clusters(docs, settings)
        .groupBy(col("doc_id").alias(id_col))
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter(~col("kept") | (col("rows") > 1))
    )
    same_id = col("doc_id").eqNullSafe(col(id_col))
    duplicate_ids = flagged_ids.filter("kept").select(id_col)
    unique_docs = docs.join(flagged_ids.select(id_col), same_id, "left_anti")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_docs = docs.join(duplicate_ids, same_id, "left_semi")
    return unique_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))


def _compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return ``id``, ``fingerprint``, LSH band ``keys`` and ``load`` (bytes, for sizing slices)."""

    def sketch_batch(batch: pa.Array) -> pa.StructArray:
        shingles = Shingles.of(batch, settings.shingle_words)
        keys = compute_band_keys(
            shingles.signatures(settings.bands * settings.band_size), settings.bands
        )
        key_lists = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * settings.bands, keys.ravel()
        )
        fingerprints = pa.array([pair.tobytes() for pair in shingles.fingerprints()])
        return pa.StructArray.from_arrays(
            [fingerprints, key_lists], ["fingerprint", "keys"]
        )

    can_link = col("id").isNotNull() & col("text").isNotNull()
    row_bytes = greatest(
        octet_length("text"), lit(settings.slice_bytes // settings.slice_texts)
    )
    return texts.select(
        "id",
        can_link.alias("can_link"),
        row_bytes.alias("load"),
        map_text_batches(
            "text", sketch_batch, "fingerprint binary, keys array<bigint>"
        ).alias("sketch"),
    ).select(
        "id",
        when(col("can_link"), col("sketch.fingerprint")).alias("fingerprint"),
        "sketch.keys",
        "load",
    )


def _find_linked_components(
    texts: DataFrame, representatives: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the connected components formed by verified links between representatives."""
    members = materialize(build_candidate_groups(representatives).drop("tables"))
    num_slices = _slice_count(col("load"), settings.slice_bytes).alias("slices")
    slice_counts = members.groupBy("leader").agg(num_slices)
    groups = collect_list(struct("leader", "slices")).alias("groups")
    memberships = (
        lookup(members, slice_counts, ["leader"], "inner")
        .groupBy("id", "load")
        .agg(groups)
    )
    candidates = materialize(
        texts.join(memberships, "id").withColumn("text", sanitise_utf8("text"))
    )

    slice_ids = array_distinct(
        array(*(assign_slice(col("slices"), scheme) for scheme in (0, 1)))
    )
    sliced = candidates.select(
        "id", col("id").alias("component"), "text", inline("groups")
    )
    sliced = sliced.withColumn("slice", explode(slice_ids)).groupBy("leader", "slice")
    components = connected_components(_verify_links(sliced, settings))

    large_group_docs = candidates.withColumn(
        "groups", F.filter("groups", lambda group: group["slices"] > 1)
    )
    large_group_docs = materialize(
        with_component(large_group_docs.filter(array_size("groups") > 0), components)
    )
    tiles = _find_unresolved_tiles(large_group_docs, settings)
    return (
        components
        if tiles is None
        else connected_components(components.union(_verify_links(tiles, settings)))
    )


def _slice_count(row_bytes: Column, slice_bytes: int) -> Column:
    """Return the number of slices needed for a group's total bytes, capped at its text count."""
    return least(ceil(F.sum(row_bytes) / slice_bytes), count(row_bytes))


def _verify_links(tiles: GroupedData, settings: MinHashSettings) -> DataFrame:
    """Return enough edges between ``component`` labels to connect all similar texts in each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingles = Shingles.of(tile["text"].combine_chunks(), settings.shingle_words)
        labels = tile["component"].to_numpy()
        threshold = settings.threshold - _EPSILON
        merged = merge_labels(
            labels,
            np.triu(shingles.similarity_bounds() >= threshold, 1),
            lambda left, right: shingles.similarity(left, right) >= threshold,
        )
        return pa.table(
            {"id": labels[merged != labels], "component": merged[merged != labels]}
        )

    return tiles.applyInArrow(verify_tile, "id bigint, component bigint")


def _find_unresolved_tiles(
    large_group_docs: DataFrame, settings: MinHashSettings
) -> GroupedData | None:
    """Return the tiles that could still merge clusters in a multi-slice group, or None."""
    members = large_group_docs.select("id", "component", inline("groups"))
    largest_clusters = (
        members.groupBy("leader", "component")
        .count()
        .groupBy("leader")
        .agg(
            F.max(struct("count", "component")).alias("top"),
            count("*").alias("classes"),
        )
        .filter(col("classes") > 1)
    )
    is_outside = (col("component") != col("top.component")).alias("is_outside")
    groups = collect_list(struct("leader", is_outside)).alias("groups")
    memberships = (
        lookup(members, largest_clusters, ["leader"], "inner").groupBy("id").agg(groups)
    )
    unresolved_docs = materialize(
        large_group_docs.drop("groups").join(memberships, "id")
    )
    if unresolved_docs.isEmpty():
        return None

    candidates = unresolved_docs.join(
        _find_unlinkable_ids(unresolved_docs, settings), "id", "left_anti"
    )
    candidates = materialize(candidates).select(
        "id", "component", "load", "text", inline("groups")
    )
    outside = col("is_outside")
    outer_slices = col("outer")
    inner_slices = col("inner")
    slice_bytes = settings.slice_bytes * _PAIRED_SLICE_FACTOR
    slice_counts = candidates.groupBy("leader").agg(
        _slice_count(when(outside, col("load")), slice_bytes).alias("outer"),
        _slice_count(when(~outside, col("load")), slice_bytes).alias("inner"),
    )
    slice_counts = materialize(slice_counts.filter(outer_slices > 0))
    if slice_counts.isEmpty():
        return None
    return in_tiles(
        lookup(candidates, slice_counts, ["leader"], "inner"),
        own=when(outside, assign_slice(outer_slices)).otherwise(
            outer_slices + assign_slice(inner_slices)
        ),
        partners=when(outside, outer_slices + inner_slices).otherwise(outer_slices),
    ).groupBy(*TILE_KEYS)


def _find_unlinkable_ids(
    unresolved_docs: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the ``id`` of texts that share too little shingle weight to match another cluster.

    This prunes pages that only share a template, in linear time. A shingle that is known to be
    shared, or occurs in a group's largest cluster, is emitted once per slice with a null component.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_slices(batch["text"]):
                shingles = Shingles.of(text_slice, settings.shingle_words)
                rows = batch.select(["id", "component"]).take(shingles.owners())
                yield from _build_shingle_batches(rows, shingles)
                batch = batch[len(text_slice) :]

    outside_component = when(
        ~array_contains("groups.is_outside", False), col("component")
    )
    texts = unresolved_docs.select("id", outside_component.alias("component"), "text")
    shingle_rows = texts.mapInArrow(
        explode_shingles, "id bigint, component bigint, shingle bigint, part double"
    )
    shingle_rows = materialize(shingle_rows)
    component = col("component")
    in_one_cluster = bool_and(component.isNotNull()) & (
        F.min(component) == F.max(component)
    )
    exclusive_shingles = (
        shingle_rows.groupBy("shingle")
        .agg(in_one_cluster.alias("is_private"))
        .filter("is_private")
    )
    return (
        lookup(shingle_rows, exclusive_shingles, ["shingle"], "left_semi")
        .groupBy("id")
        .agg(F.sum("part").alias("part"))
        .filter(col("part") > 1 - settings.threshold + 2 * _EPSILON)
    )


def _build_shingle_batches(
    rows: pa.RecordBatch, shingles: Shingles
) -> list[pa.RecordBatch]:
    """Build one batch of single-cluster shingles and one of deduplicated shared shingles.

    ``rows`` holds the ``id`` and ``component`` of each shingle's text.
    """
    hashes = shingles.hashes.view(np.int64)
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    component = rows["component"].fill_null(0).to_numpy()
    differs = (component != component[first_indices][inverse]) | np.asarray(
        rows["component"].is_null()
    )
    is_shared = np.bincount(inverse, differs) > 0
    shingle_rows = rows.append_column("shingle", hashes).append_column(
        "part", shingles.parts()
    )
    null_rows = shingle_rows.take(pa.nulls(is_shared.sum(), pa.int64()))
    return [
        shingle_rows.filter(~is_shared[inverse]),
        null_rows.set_column(2, "shingle", hashes[first_indices[is_shared]]),
    ]
