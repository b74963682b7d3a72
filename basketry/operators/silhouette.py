"""Mean silhouette with non-squared Euclidean distance, which Spark ML's evaluator does not support.

The exact score needs all pairwise distances. Instead, rows are aggregated into small *cells* that
never cross a cluster boundary, and every row is compared with every cell. A row's mean distance
to a cell's rows lies between d and sqrt(d * d + variance), where d is its distance to the cell's
mean. This bounds the exact score, and cells are refined until the bounds are within tolerance.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, count, var_pop

from basketry.functions.lots import SEED, hash_uniform
from basketry.operators.kmeans import augment_centres, nearest, augment_rows
from basketry.operators.partial_sums import split_into_chunks, sum_over_rows

TOLERANCE = 0.02
INITIAL_CELLS = 4096
MAX_CELLS = 2**19

_DISTANCE_BATCH_SIZE = 2**15
_CELL_BATCH_SIZE = 256


def mean_silhouettes(
    points: DataFrame,
    key: str,
    rows: int,
    centre_sets: Sequence[np.ndarray],
    cells: int = INITIAL_CELLS,
    tolerance: float = TOLERANCE,
    seed: int = SEED,
) -> list[float]:
    """Estimate the mean silhouette of all rows per set of centres, guaranteed within ``tolerance``.

    All sets share each pass. Raises ``ValueError`` if the tolerance needs over ``MAX_CELLS`` cells.
    """
    while True:
        cell_stats = _summarise_cells(points, key, cells / rows, centre_sets, seed)
        lower, upper = (
            _silhouette_sum_bounds(points.drop(key), cell_stats, centre_sets) / rows
        )
        if (upper - lower).max() <= 2 * tolerance or cells >= rows:
            return ((lower + upper) / 2).tolist()
        cells *= 4


def _collect_as_numpy(df: DataFrame) -> np.ndarray:
    table = df.limit(MAX_CELLS + 1).toArrow()
    if len(table) > MAX_CELLS:
        raise ValueError(
            f"The silhouette needs over {MAX_CELLS} cells; allow a larger tolerance."
        )
    return np.column_stack([column.to_numpy() for column in table.columns])


def _summarise_cells(
    points: DataFrame,
    key: str,
    sample_fraction: float,
    centre_sets: Sequence[np.ndarray],
    seed: int,
) -> np.ndarray:
    """Return each cell's row count, variance and mean.

    Cells form around anchor rows chosen by importance sampling, which favours outliers.
    """
    feature_names = [name for name in points.columns if name != key]
    importance = 1 + sum(col(name) ** 2 for name in feature_names) / len(feature_names)
    sample = points.filter(
        hash_uniform([key], "cell", seed) < sample_fraction * importance
    )
    anchors = np.unique(_collect_as_numpy(sample.drop(key)), axis=0)

    def assign_cells(*columns: pa.Array) -> pa.Array:
        rows = np.column_stack([column.to_numpy() for column in columns])
        augmented_anchors = augment_centres(anchors)
        anchor_ids = [
            np.abs(batch @ augmented_anchors).argmin(axis=1)
            for batch in split_into_chunks(augment_rows(rows), 8)
        ]
        labels = [
            np.concatenate(anchor_ids),
            *(nearest(rows, centres) for centres in centre_sets),
        ]
        return pa.array([row.tobytes() for row in np.int32(labels).T])

    by_cell = points.withColumn(
        key, arrow_udf(assign_cells, "binary")(*feature_names)
    ).groupBy(key)
    variance = sum(var_pop(name) for name in feature_names)
    return _collect_as_numpy(
        by_cell.agg(count("*"), variance, *map(avg, feature_names)).drop(key)
    )


def _silhouette_sum_bounds(
    coordinates: DataFrame, cells: np.ndarray, centre_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return lower and upper bounds on the sum of silhouette scores for each set of centres."""
    # Clusters are convex, so a cell's mean lies in the same cluster as its rows.
    cell_labels = np.array([nearest(cells[:, 2:], centres) for centres in centre_sets])
    cluster_sizes = [
        np.bincount(labels, cells[:, 0], len(centres))
        for labels, centres in zip(cell_labels, centre_sets)
    ]
    offsets = np.cumsum([0, *map(len, centre_sets)])
    # Cells with the same cluster in every set form a region, which is summed once for all sets.
    regions, region_ids = np.unique(
        cell_labels.T + offsets[:-1], axis=0, return_inverse=True
    )
    cells_by_region = [
        cells[region_ids.ravel() == index] for index in range(len(regions))
    ]

    def compute_chunk_bounds(chunk: np.ndarray) -> np.ndarray:
        augmented_rows = augment_rows(chunk)
        totals = np.zeros((offsets[-1], 2, len(chunk)))
        for clusters, region_cells in zip(regions, cells_by_region):
            cell_batches = split_into_chunks(region_cells, _CELL_BATCH_SIZE)
            totals[clusters] += sum(
                _distance_bounds(augmented_rows, batch) for batch in cell_batches
            )
        distance_sums = (
            np.hsplit(bound, offsets[1:-1]) for bound in totals.transpose(1, 2, 0)
        )
        bounds = []
        for centres, sizes, lower, upper in zip(
            centre_sets, cluster_sizes, *distance_sums
        ):
            labels = nearest(chunk, centres)
            bounds.append(
                [
                    _sum_silhouettes(labels, sizes, upper, lower),
                    _sum_silhouettes(labels, sizes, lower, upper),
                ]
            )
        return np.transpose(bounds)

    return sum_over_rows(coordinates, compute_chunk_bounds, (2, len(centre_sets)))


def _distance_bounds(augmented_rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return lower and upper bounds on each row's total distance to the rows in ``cells``.

    ``augmented_rows`` is the output of ``augment_rows``.
    """
    counts, variances = np.ascontiguousarray(cells[:, :2].T)
    augmented_means = augment_centres(cells[:, 2:])
    bounds = []
    for batch in split_into_chunks(
        augmented_rows, math.ceil(_DISTANCE_BATCH_SIZE / len(cells))
    ):
        lower_squared = batch @ augmented_means
        upper_squared = np.abs(lower_squared, out=lower_squared) + variances
        bounds.append(
            [
                np.sqrt(squared, out=squared) @ counts
                for squared in (lower_squared, upper_squared)
            ]
        )
    return np.hstack(bounds)


def _sum_silhouettes(
    labels: np.ndarray,
    cluster_sizes: np.ndarray,
    intra_sums: np.ndarray,
    inter_sums: np.ndarray,
) -> float:
    """Sum silhouette scores, given row-by-cluster distance sums for the intra and inter terms."""
    own_cluster = (np.arange(len(labels)), labels)
    intra_distance = intra_sums[own_cluster] / np.maximum(cluster_sizes[labels] - 1, 1)
    mean_distances = np.where(
        cluster_sizes > 0, inter_sums / np.maximum(cluster_sizes, 1), np.inf
    )
    mean_distances[own_cluster] = np.inf
    inter_distance = mean_distances.min(axis=1)
    denominator = np.maximum(intra_distance, inter_distance)
    is_valid = (
        (cluster_sizes[labels] > 1) & (denominator > 0) & np.isfinite(denominator)
    )
    return float(
        ((inter_distance - intra_distance)[is_valid] / denominator[is_valid]).sum()
    )
