"""Nearest neighbour search over products by cosine similarity of their content vectors.

For unit vectors, higher cosine similarity means smaller distance. A k-d tree therefore partitions
the products into cells of similar size, and each product searches only the cells that are closer
than the neighbours found in its own. Products with identical vectors share a single query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    md5,
    spark_partition_id,
    sqrt,
    try_divide,
)

from basketry.functions.lots import hash_uniform
from basketry.operators.catalogue import VECTOR_COLUMNS
from basketry.operators.ranking import top_n_per_group, with_positions
from basketry.operators.vector_search import (
    MAX_CELLS,
    SearchConfig,
    find_top_matches,
    explode_ranked_matches,
    to_matrix,
)
from basketry.session import materialize

DEFAULT_SEARCH_CONFIG = SearchConfig(cell_size=2048, tile_size=8192, decimals=9)

# Approximate search skips cells that intersect only the outer half of a product's search radius.
APPROX_RADIUS_FACTOR = 0.5

_SAMPLES_PER_LEAF = 16


@dataclass(frozen=True)
class KDTree:
    """Array-backed k-d tree in which node n splits at ``cuts[n]`` along ``axes[n]``.

    Split points are estimated from a sample, as in range partitioning. They affect load
    balancing, never the result.
    """

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, products: DataFrame, cell_size: int) -> KDTree:
        """Split at the median of the highest-variance axis until cells hold about ``cell_size`` rows."""
        row_count = max(products.count(), 1)
        num_cells = min(
            2 ** math.ceil(math.log2(max(row_count / cell_size, 1))), MAX_CELLS
        )
        tree = cls(np.zeros(num_cells, dtype=np.int8), np.zeros(num_cells))
        if num_cells == 1:
            return tree
        sample_size = max(num_cells * _SAMPLES_PER_LEAF, cell_size)
        sample = products.filter(
            hash_uniform(["product_id"], "boxes") * row_count < sample_size
        ).limit(2 * sample_size)
        points_by_node = {
            1: np.unique(to_matrix(sample.select("vector").toArrow()["vector"]), axis=0)
        }
        for node in range(1, num_cells):
            points = points_by_node.pop(node)
            if len(points):
                tree.axes[node] = points.var(axis=0).argmax()
                tree.cuts[node] = np.median(points[:, tree.axes[node]])
            above_split = points[:, tree.axes[node]] > tree.cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~above_split],
                points[above_split],
            )
        return tree

    @classmethod
    def from_dict(cls, data: dict) -> KDTree:
        """Deserialise a tree from the output of ``to_dict``."""
        return cls(np.int8(data["axes"]), np.float64(data["cuts"]))

    def to_dict(self) -> dict:
        """Return the tree as a JSON-serialisable dict."""
        return {"axes": self.axes.tolist(), "cuts": self.cuts.tolist()}

    def place(self, products: DataFrame) -> DataFrame:
        """Add the ``cell`` that contains each product's ``vector``."""
        return products.withColumn("cell", self.within(col("vector"), lit(0.0))[0])

    def within(self, vector: Column, radius: Column) -> Column:
        """Return the cells closer to ``vector`` than ``radius``, always including its own cell."""
        if len(self.cuts) == 1:
            return array(lit(0))

        def find_cells_in_radius(vectors: pa.Array, radii: pa.Array) -> pa.Array:
            row_ids, cell_ids = self._descend(to_matrix(vectors), np.asarray(radii))
            offsets = np.searchsorted(row_ids, np.arange(len(vectors) + 1))
            return pa.ListArray.from_arrays(offsets, pa.array(cell_ids, pa.int32()))

        return arrow_udf(find_cells_in_radius, "array<int>")(vector, radius)

    def _descend(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the tree for all points at once, returning matching row and cell indices.

        ``offsets`` tracks how far each point lies outside its node along each axis.
        """
        row_ids = np.arange(len(points))
        nodes = np.ones(len(points), int)
        offsets = np.zeros_like(points)
        for _ in range(len(self.cuts).bit_length() - 1):
            split_axes = self.axes[nodes]
            split_offsets = points[row_ids, split_axes] - self.cuts[nodes]
            near_children = 2 * nodes + (split_offsets > 0)
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(row_ids)), split_axes] = split_offsets
            crosses_split = np.linalg.norm(far_offsets, axis=1) < radii[row_ids]
            row_ids = np.concatenate([row_ids, row_ids[crosses_split]])
            nodes = np.concatenate([near_children, near_children[crosses_split] ^ 1])
            offsets = np.concatenate([offsets, far_offsets[crosses_split]])
        order = np.argsort(row_ids, kind="stable")
        return row_ids[order], nodes[order] - len(self.cuts)


def _normalise_vectors(vectors: DataFrame) -> DataFrame:
    """Return each product's unit ``vector`` and a ``query`` hash key shared by identical vectors."""
    components = [col(name) for name in VECTOR_COLUMNS]
    norm = sqrt(sum(x * x for x in components))
    unit_vector = array(
        *[coalesce(try_divide(x, "length"), lit(0.0)) for x in components]
    )
    return (
        vectors.withColumn("length", norm)
        .select("product_id", unit_vector.alias("vector"))
        .withColumn("query", md5(col("vector").cast("string")))
    )


@dataclass(frozen=True)
class ProductIndex:
    """A k-d tree index of the catalogue. A search shuffles only the products in cells it visits.

    Attributes:
        boxes: the k-d tree that partitions the vector space into cells.
        members: maps every ``product_id`` to its ``query`` key.
        candidates: the searchable products, with ``query``, ``vector``, ``cell`` and their
            ``rank`` by ID among products with identical vectors.
    """

    boxes: KDTree
    members: DataFrame
    candidates: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, search: SearchConfig = DEFAULT_SEARCH_CONFIG
    ) -> ProductIndex:
        """Build an index for any depth; ``candidates`` holds all products and is worth persisting.

        Identical vectors are ranked across range partitions, so a large group does not skew one task.
        """
        catalogue = _normalise_vectors(vectors)
        partitioned = catalogue.repartitionByRange("query", "product_id")
        partitioned = materialize(partitioned.withColumn("range", spark_partition_id()))
        ranked = with_positions(partitioned, col("range"), ["product_id"], ["query"])
        ranked = ranked.select(*catalogue.columns, (col("position") + 1).alias("rank"))
        tree = KDTree.fit(partitioned, search.cell_size)
        return cls(tree, partitioned, tree.place(ranked))

    def nearest(
        self,
        depth: int,
        requested_products: DataFrame | None = None,
        reach: float = 1.0,
        search: SearchConfig = DEFAULT_SEARCH_CONFIG,
    ) -> DataFrame:
        """Search this index for nearest neighbours. See ``nearest_products`` for details."""
        query_keys = self.members.select("product_id", "query")
        requests = query_keys.withColumn("depth", lit(depth))

        # Ties are broken by lowest ID, so only the first few products with the same vector qualify.
        # Fetch one extra match, because each product also matches itself.
        eligible = self.candidates.filter(col("rank") <= depth + 1)
        queries = eligible.filter(col("rank") == 1).withColumn("depth", lit(depth + 1))
        if requested_products is not None:
            requests = query_keys.join(requested_products, "product_id")
            max_depth = F.max("depth").cast("bigint")
            query_depths = requests.groupBy("query").agg((max_depth + 1).alias("depth"))
            queries = queries.drop("depth").join(query_depths, "query")

        def find_cells_to_search(vector: Column, min_similarity: Column) -> Column:
            cosine_lower_bound = min_similarity - 10.0**-search.decimals
            return self.boxes.within(vector, sqrt(2 - 2 * cosine_lower_bound) * reach)

        query_matches = find_top_matches(
            queries, eligible, find_cells_to_search, search
        )
        non_self_matches = F.filter(
            "matches", lambda match: match["product_id"] != col("product_id")
        )
        neighbours = F.filter(non_self_matches, lambda _, i: i < col("depth")).alias(
            "matches"
        )
        product_matches = requests.join(query_matches, "query").select(
            "product_id", neighbours
        )
        return explode_ranked_matches(
            product_matches, "product_id", "similar_product_id", "similarity"
        )


def nearest_products(
    vectors: DataFrame,
    depth: int,
    requested_products: DataFrame | None = None,
    reach: float = 1.0,
    search: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Return each product's nearest neighbours as ``rank``, ``similar_product_id``, ``similarity``.

    Args:
        vectors: the content vectors of the whole catalogue.
        depth: the number of neighbours per product.
        requested_products: if given, limits the results to these ``product_id`` values, each with
            its own ``depth``, up to the overall one.
        reach: the fraction of the search radius used to select other cells; 1 is an exact search.
        search: the cell size, tile size and decimal precision of similarities.
    """
    catalogue = _normalise_vectors(vectors)
    tree = KDTree.fit(catalogue, search.cell_size)
    eligible = top_n_per_group(catalogue, ["query"], ["product_id"], depth + 1)
    index = ProductIndex(tree, catalogue, materialize(tree.place(eligible)))
    return index.nearest(depth, requested_products, reach, search)
