"""Connected components: in memory for small graphs, and distributed for graphs of any size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, stack

from basketry.session import materialize


def merge_labels(
    labels: np.ndarray,
    candidates: np.ndarray,
    is_match: Callable[[int, int], bool] = lambda left, right: True,
) -> np.ndarray:
    """Return the minimum label in each row's connected component.

    Rows are connected by equal labels and by candidate pairs that pass ``is_match``, which is not
    called for pairs that are already connected.
    """
    labels = labels.copy()
    for left in np.flatnonzero(candidates.any(axis=1)):
        for right in np.flatnonzero(candidates[left] & (labels != labels[left])):
            if labels[left] != labels[right] and is_match(left, right):
                low, high = sorted((labels[left], labels[right]))
                labels[labels == high] = low
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` to its ``component``, the minimum reachable id, omitting component roots.

    ``edges`` holds arbitrary pairs in the same two columns. In each iteration, every vertex takes
    its smallest neighbour as parent, moves its other edges to that parent and links to its
    grandparent, halving path lengths (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for
    Connected Components"). Edges never multiply, and those of a high-degree vertex are only
    aggregated and joined, so they need not be collected in one task.
    """
    high = greatest("id", "component").alias("id")
    low = least("id", "component").alias("other")
    neighbour = col("other")
    while True:
        edges = materialize(
            edges.filter(col("id") != col("component")).select(high, low)
        )
        needs_update = (F.min(neighbour) < F.max(neighbour)) | bool_or(
            neighbour.isNull()
        )
        endpoints = stack(lit(2), "id", neighbour, neighbour, lit(None)).alias(
            "id", "other"
        )
        parents = materialize(
            edges.select(endpoints)
            .groupBy("id")
            .agg(
                F.min(neighbour).alias("component"), needs_update.alias("is_unsettled")
            )
            .filter(col("component").isNotNull())
        )
        components = parents.select("id", "component")
        if parents.filter("is_unsettled").isEmpty():
            return components
        to_relabel = edges.union(components.select("component", "id"))
        edges = with_component(to_relabel, components).select(
            neighbour.alias("id"), "component"
        )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each row's ``component``, defaulting to its own ``id`` if absent from ``components``."""
    return df.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
