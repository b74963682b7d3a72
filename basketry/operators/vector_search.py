"""Exact top-k maximum inner product search that avoids scoring every query-product pair.

The caller partitions products into *cells* and assigns each query a primary cell.

1. Each query is scored against its primary cell. Its k-th best score there becomes its score
   threshold (the ``floor`` column).
2. The caller identifies the other cells that could hold a product at or above that threshold, and
   the query probes only those.

Scoring runs in *tiles*: a slice of a cell's queries against a slice of its products. Larger cells
are split into more slices, so the work per tile stays bounded regardless of data size or skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    nullif,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketry.frames import union_by_name
from basketry.session import materialize, shuffle_partitions

# Threshold for a query with fewer than k matches so far: any score qualifies.
NO_SCORE_THRESHOLD = -1e300

# Callers must not exceed this many cells, which bounds the broadcast table of slice counts.
MAX_CELLS = 2**16

_INITIAL_PRODUCT_BATCH_SIZE = 512
_SCORE_BATCH_SIZE = 2**17

# Parallel arrays of query indices (rows), product indices (columns) and scores.
ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchConfig:
    """Partitioning and accuracy settings for a vector search.

    Attributes:
        cell_size: target number of products per cell.
        tile_size: target number of queries, and of products, per tile.
        cone_size: target number of products per cone (a cell partitioned by direction).
        probes: if set, the maximum number of cones probed by a query that already has k matches.
        decimals: if set, scores are rounded to this many decimal places before ranking.
    """

    cell_size: int = 2**14
    tile_size: int = 2**14
    cone_size: int = 2**13
    probes: int | None = None
    decimals: int | None = None


def find_top_matches(
    queries: DataFrame,
    products: DataFrame,
    get_candidate_cells: Callable[[Column, Column], Column],
    config: SearchConfig,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``matches`` per ``query``, ascending by ``minus_score`` and ``product_id``.

    Args:
        queries: a unique ``query``, its ``vector``, primary ``cell`` and ``depth`` (k).
        products: ``product_id``, ``vector`` and ``cell``.
        get_candidate_cells: maps a query's vector, and its score threshold divided by its norm,
            to the array of cells to probe.
        config: tile size and score precision.
        excluded: ``query`` and ``product_id`` pairs to exclude, with the product's ``cell``.
    """
    queries_df = queries.select("query", col("depth").cast("bigint"), "vector", "cell")
    queries_df = queries_df.withColumn("floor", lit(NO_SCORE_THRESHOLD))
    threshold = nullif("floor", lit(NO_SCORE_THRESHOLD))
    normalised_threshold = coalesce(
        try_divide(threshold, "length"), lit(NO_SCORE_THRESHOLD)
    )
    probe_cells = array_remove(
        get_candidate_cells(col("vector"), normalised_threshold), col("cell")
    )
    should_probe = (col("product_slice") == 0) & (size("further") > 0)
    primary_matches_df = materialize(
        _score_in_tiles(queries_df, products, excluded, config)
        .withColumn("further", probe_cells)
        .select(
            "query",
            "depth",
            "matches",
            when(should_probe, struct("vector", "floor", "further")).alias("trip"),
            (should_probe | (col("product_slices") > 1)).alias("is_partial"),
        )
    )
    probes_df = primary_matches_df.select(
        "query",
        "depth",
        "trip.vector",
        "trip.floor",
        explode("trip.further").alias("cell"),
    )
    probe_matches_df = _score_in_tiles(probes_df, products, excluded, config).filter(
        size("matches") > 0
    )
    complete_df = primary_matches_df.filter(~col("is_partial")).select(
        "query", "matches"
    )
    return _merge_tile_matches(
        union_by_name([primary_matches_df.filter("is_partial"), probe_matches_df])
    ).union(complete_df)


def _merge_tile_matches(matches_df: DataFrame) -> DataFrame:
    """Merge per-tile ``matches`` into the top ``depth`` for each ``query`` in one shuffle.

    Matches are ranked with a sort, which can spill, so no row holds more than ``depth`` of them.
    """
    rank = row_number().over(
        Window.partitionBy("query").orderBy(asc_nulls_last("match"))
    )
    return (
        matches_df.select("query", "depth", "matches")
        .repartition("query")
        .select("query", "depth", explode_outer("matches").alias("match"))
        .withColumn("place", rank)
        .filter(col("place") <= col("depth"))
        .groupBy("query")
        .agg(sort_array(collect_list("match")).alias("matches"))
    )


def explode_ranked_matches(
    matches_df: DataFrame, key: str, product_col: str, score_col: str
) -> DataFrame:
    """Explode ``matches`` into rows of ``key``, ``rank``, ``product_col`` and ``score_col``."""
    return matches_df.select(key, posexplode("matches")).select(
        key,
        (col("pos") + 1).alias("rank"),
        col("col.product_id").alias(product_col),
        (0.0 - col("col.minus_score")).alias(score_col),
    )


def _score_in_tiles(
    queries: DataFrame,
    products: DataFrame,
    excluded: DataFrame | None,
    config: SearchConfig,
) -> DataFrame:
    """Score queries against their cells, returning one row of top ``matches`` per query and tile."""

    def count_slices(key: str) -> Column:
        return ceil(count(key) / config.tile_size).cast("int")

    def assign_slices(key: str, count_col: str) -> Column:
        hashed_slice = F.array(pmod(F.hash(key), col(count_col)))
        all_slices = sequence(lit(0), col(count_col) - 1)
        return explode(when(col(key).isNull(), all_slices).otherwise(hashed_slice))

    def score(tile: pa.Table) -> pa.Table:
        return _score_tile(tile, config).select(schema.names).cast(arrow_schema)

    combined_df = union_by_name(
        [queries, products.select("product_id", "vector", "cell")]
    )
    slice_counts_df = combined_df.groupBy("cell").agg(
        count_slices("query").alias("query_slices"),
        greatest(count_slices("product_id"), lit(1)).alias("product_slices"),
    )
    schema = StructType.fromDDL(
        f"query string, depth bigint, vector {dict(combined_df.dtypes)['vector']}, cell int,"
        " product_slice int, product_slices int, length double, floor double,"
        " matches array<struct<minus_score: double, product_id: string>>"
    )
    arrow_schema = to_arrow_schema(schema)

    # Tiles are few and expensive, so partition them round-robin rather than by hash.
    tile_offset = col("cell") + col("query_slice") * col("product_slices").cast(
        "bigint"
    )
    num_partitions = shuffle_partitions(combined_df.sparkSession)
    return (
        (combined_df if excluded is None else union_by_name([combined_df, excluded]))
        .join(broadcast(slice_counts_df.filter(col("query_slices") > 0)), "cell")
        .withColumn("query_slice", assign_slices("query", "query_slices"))
        .withColumn("product_slice", assign_slices("product_id", "product_slices"))
        .withColumn(
            "task", ((tile_offset + col("product_slice")) % num_partitions).cast("int")
        )
        .repartitionById(num_partitions, "task")
        .groupBy("task", "cell", "query_slice", "product_slice")
        .applyInArrow(score, schema)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a float64 matrix."""
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _score_tile(tile: pa.Table, config: SearchConfig) -> pa.Table:
    """Find the top matches for each query in a tile.

    Each input row identifies a query, a product, or both if it is an excluded pair.
    """
    queries = tile.filter(tile["product_id"].is_null()).sort_by("depth")
    products = tile.filter(tile["query"].is_null()).sort_by("product_id")
    indices = {
        "row": pc.index_in(tile["query"], queries["query"]),
        "column": pc.index_in(tile["product_id"], products["product_id"]),
    }
    excluded = [
        np.asarray(idx) for idx in pa.table(indices).drop_null().sort_by("row").columns
    ]
    query_matrix = to_matrix(queries["vector"])
    product_matrix = to_matrix(products["vector"])
    k_per_query = queries["depth"].to_numpy()
    thresholds = queries["floor"].to_numpy().copy()

    row, column, scores = _find_top_k_pairs(
        query_matrix, product_matrix, k_per_query, thresholds, excluded, config
    )
    product_ids = products["product_id"].take(column).combine_chunks()
    matches = pa.StructArray.from_arrays(
        [0.0 - scores, product_ids], ["minus_score", "product_id"]
    )
    offsets = np.searchsorted(row, np.arange(len(queries) + 1))
    return (
        queries.drop_columns("floor")
        .append_column("length", pa.array(np.linalg.norm(query_matrix, axis=1)))
        .append_column("floor", pa.array(thresholds))
        .append_column("matches", pa.ListArray.from_arrays(offsets, matches))
    )


def _find_top_k_pairs(
    query_matrix: np.ndarray,
    product_matrix: np.ndarray,
    k_per_query: np.ndarray,
    thresholds: np.ndarray,
    excluded: list[np.ndarray],
    config: SearchConfig,
) -> ScoredPairs:
    """Return each query's top-k products in rank order, raising ``thresholds`` in place.

    Products are scanned by descending norm in batches of doubling size. A query is pruned once the
    remaining norms are too small to reach its threshold.
    """
    query_norms = np.linalg.norm(query_matrix, axis=1)
    product_norms = np.linalg.norm(product_matrix, axis=1)
    max_norm = product_norms.max(initial=0)
    tolerance = 1e-12 * max_norm * query_norms + (
        2 * 0.1**config.decimals if config.decimals else 0
    )

    def score_candidates(
        rows: np.ndarray, columns: np.ndarray
    ) -> Iterator[ScoredPairs]:
        in_batch = np.isin(excluded[0], rows) & np.isin(excluded[1], columns)
        excluded_rows = rows.searchsorted(excluded[0][in_batch])
        excluded_columns = columns.searchsorted(excluded[1][in_batch])
        product_batch = product_matrix[columns].T
        chunk_size = max(_SCORE_BATCH_SIZE // len(columns), 1)
        for offset in range(0, len(rows), chunk_size):
            chunk_rows = rows[offset : offset + chunk_size]
            approx_scores = query_matrix[chunk_rows] @ product_batch
            exclusion_slice = slice(
                *excluded_rows.searchsorted([offset, offset + chunk_size])
            )
            approx_scores[
                excluded_rows[exclusion_slice] - offset,
                excluded_columns[exclusion_slice],
            ] = -np.inf
            row, column = _select_candidates(
                approx_scores,
                k_per_query[chunk_rows].max(),
                thresholds[chunk_rows],
                tolerance[chunk_rows],
            )
            row, column = chunk_rows[row], columns[column]
            # Rescore element-wise: matrix multiplication may round identical vectors differently.
            scores = (query_matrix[row] * product_matrix[column]).sum(axis=1)
            yield row, column, (
                scores.round(config.decimals) if config.decimals else scores
            )

    by_norm_desc = np.argsort(-product_norms, kind="stable")
    top_k, finalised, start = (np.empty(0, int), np.empty(0, int), np.empty(0)), [], 0
    while start < len(product_matrix):
        columns = np.sort(
            by_norm_desc[start : max(2 * start, _INITIAL_PRODUCT_BATCH_SIZE)]
        )
        is_active = thresholds - tolerance <= query_norms * product_norms[columns].max()
        finalised.append([array[~is_active[top_k[0]]] for array in top_k])
        active_pairs = [array[is_active[top_k[0]]] for array in top_k]
        candidates = zip(
            active_pairs, *score_candidates(np.flatnonzero(is_active), columns)
        )
        top_k = _keep_top_k(*map(np.concatenate, candidates), k_per_query, thresholds)
        start += len(columns)
    row, column, scores = map(np.concatenate, zip(top_k, *finalised))
    order = np.argsort(row, kind="stable")
    return row[order], column[order], scores[order]


def _select_candidates(
    approx_scores: np.ndarray, k: int, thresholds: np.ndarray, tolerance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of scores that could be in their row's top k, including ties."""
    is_candidate = approx_scores >= (thresholds - tolerance)[:, None]
    if np.count_nonzero(is_candidate) > 2 * k * len(approx_scores):
        kth_scores = np.partition(approx_scores, -k, axis=1)[:, -k]
        is_candidate &= approx_scores >= (kth_scores - tolerance)[:, None]
    return np.divmod(np.flatnonzero(is_candidate), approx_scores.shape[1])


def _keep_top_k(
    row: np.ndarray,
    column: np.ndarray,
    scores: np.ndarray,
    k_per_query: np.ndarray,
    thresholds: np.ndarray,
) -> ScoredPairs:
    """Keep each query's top k pairs in rank order and set its threshold to the k-th score, if any."""
    order = np.lexsort((column, -scores, row))
    row = row[order]
    column = column[order]
    scores = scores[order]
    remaining_slots = k_per_query[row] - (np.arange(len(row)) - row.searchsorted(row))
    thresholds[row[remaining_slots == 1]] = scores[remaining_slots == 1]
    return (
        row[remaining_slots > 0],
        column[remaining_slots > 0],
        scores[remaining_slots > 0],
    )
