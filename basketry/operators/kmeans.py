"""K-means with multiple starts and values of k, fitted in shared passes over the data.

Spark ML runs one start per fit and does not accept initial centres, so ten starts for nine values
of k would scan the data thousands of times. Here all runs share each pass:

1. Initialise each start with greedy k-means++, one pass per centre. Each k uses the start's first
   k centres.
2. Run Lloyd's algorithm from each start until its cluster assignments converge.
3. For each k, select the start with the lowest inertia and iterate until its centres also converge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from basketry.functions.lots import SEED, hash_uniform_matrix
from basketry.operators.partial_sums import split_into_chunks, sum_over_rows

NUM_STARTS = 10
MAX_ITERATIONS = 300

# A run has converged once moving its centres to their means reassigns at most this row fraction.
REASSIGNMENT_TOLERANCE = 0.003

# Maximum distance between a final centre and its cluster mean, in standard deviations.
FINAL_SHIFT_TOLERANCE = 0.02

# Over-relax the centre updates. Any factor below 2 lowers the inertia, and this one saves passes.
_RELAXATION_FACTOR = 1.5

# Relative differences below this are floating-point error, which varies with row order.
_EPSILON = 1e-12


@dataclass(frozen=True)
class Clustering:
    """Cluster centres, with the counts, means and total squared distance of their assigned rows."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float

    def shifts(self) -> np.ndarray:
        """Return the distance from each centre to its cluster mean."""
        return np.linalg.norm(self.means - self.centres, axis=1)

    def inertia_at_means(self) -> float:
        """Return the inertia around the cluster means, keeping the assignments fixed."""
        return self.inertia - self.sizes @ self.shifts() ** 2


def augment_rows(rows: np.ndarray) -> np.ndarray:
    """Append the squared norm and a constant 1 to each row."""
    return np.column_stack([rows, np.vecdot(rows, rows), np.ones(len(rows))])


def augment_centres(centres: np.ndarray) -> np.ndarray:
    """Return one column per centre, whose product with ``augment_rows`` is the squared distance."""
    return np.vstack(
        [-2 * centres.T, np.ones(len(centres)), np.vecdot(centres, centres)]
    )


def squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute all row-to-centre squared Euclidean distances with one matrix product."""
    distances = augment_rows(rows) @ augment_centres(centres)
    return np.abs(distances, out=distances)


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centre."""
    return squared_distances(rows, centres).argmin(axis=1)


def fit_kmeans(
    points: DataFrame,
    key: str,
    rows: int,
    k_values: Sequence[int],
    spare: int = 0,
    starts: int = NUM_STARTS,
    seed: int = SEED,
) -> dict[int, Clustering]:
    """Return the best clustering for each k with at least k + ``spare`` distinct points.

    ``points`` has ``rows`` rows, each with a unique ``key`` and standardised coordinates. Raises
    ``ValueError`` if no start converges with k non-empty clusters.
    """
    initial_centres = _init_centres(points, key, max(k_values) + spare, starts, seed)
    k_values = sorted(k for k in k_values if k + spare <= initial_centres.shape[1])

    def select_best(fits: list[Clustering], k: int) -> Clustering:
        valid_fits = [fit for fit in fits if len(fit.centres) == k and fit.sizes.all()]
        if not valid_fits:
            raise ValueError(
                f"No start settled with {k} clusters in {MAX_ITERATIONS} passes."
            )
        return valid_fits[
            _argmin_with_tolerance(
                np.array([fit.inertia_at_means() for fit in valid_fits]), rows
            )
        ]

    coordinates = points.drop(key)
    centre_sets = [centres[:k] for k in k_values for centres in initial_centres]
    converged = _run_lloyd(coordinates, centre_sets, rows, _RELAXATION_FACTOR, math.inf)
    refined = _run_lloyd(
        coordinates,
        [select_best(converged, k).means for k in k_values],
        rows,
        1,
        FINAL_SHIFT_TOLERANCE,
    )
    return {k: select_best(refined, k) for k in k_values}


def _argmin_with_tolerance(costs: np.ndarray, scale: float) -> np.ndarray:
    return (costs <= costs.min(axis=-1, keepdims=True) + _EPSILON * scale).argmax(
        axis=-1
    )


def _init_centres(
    points: DataFrame, key: str, k: int, starts: int, seed: int
) -> np.ndarray:
    """Select ``k`` initial centres per start, or fewer if there are not enough distinct points."""
    feature_names = [name for name in points.columns if name != key]
    keyed_points = points.select(xxhash64(lit(f"centres:{seed}"), key), *feature_names)
    centres = np.empty((starts, 0, len(feature_names)))
    candidates = np.zeros((starts, 2 + int(math.log(k)), len(feature_names)))
    for step in range(k + 1):
        costs, next_candidates = _evaluate_candidate_centres(
            keyed_points, centres, candidates, step
        )
        # The first centre is sampled uniformly; each later one is the lowest-inertia candidate.
        best_indices = np.arange(starts), _argmin_with_tolerance(costs, costs.max()) * (
            step > 1
        )
        if step:
            centres = np.concatenate(
                [centres, candidates[best_indices][:, None]], axis=1
            )
        candidates = next_candidates[best_indices]
        if np.isnan(candidates).any():
            break
    return centres


def _evaluate_candidate_centres(
    keyed_points: DataFrame,
    selected_centres: np.ndarray,
    candidates: np.ndarray,
    step: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inertia and next candidates after adding each start's candidates, one at a time.

    Takes one pass. Candidates are drawn by weighted reservoir sampling on the squared distance to
    the nearest centre, and are NaN if every row is already a centre. Step 0 uses uniform weights.
    """
    starts, num_candidates, num_features = candidates.shape
    num_cells = starts * num_candidates * num_candidates

    def score_rows(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centres = np.concatenate([candidates, selected_centres], axis=1).reshape(
            -1, num_features
        )
        distances = squared_distances(rows, centres).reshape(len(rows), starts, -1)
        current_distances = distances[..., num_candidates:].min(
            axis=2, keepdims=True, initial=np.inf
        )
        distances = np.minimum(distances[..., :num_candidates], current_distances)
        distances *= distances > _EPSILON * (1 + np.vecdot(rows, rows))[:, None, None]
        weights = distances if step else np.ones_like(distances)
        exp_draws = -np.log(
            hash_uniform_matrix(keys, starts * num_candidates, step)
        ).reshape(-1, starts, 1, num_candidates)
        return distances.sum(axis=0).repeat(num_candidates), (
            weights[..., None] / exp_draws
        ).reshape(-1, num_cells)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = np.zeros(num_cells)
        max_priorities = np.zeros(num_cells)
        samples = np.full((num_cells, num_features), np.nan)
        for batch in (
            chunk
            for input_batch in batches
            for chunk in split_into_chunks(input_batch, 2048)
        ):
            keys, *columns = (column.to_numpy() for column in batch.columns)
            rows = np.column_stack(columns)
            batch_costs, priorities = score_rows(keys, rows)
            replace_mask = priorities.max(axis=0) > max_priorities
            samples[replace_mask] = rows[priorities.argmax(axis=0)[replace_mask]]
            costs = costs + batch_costs
            max_priorities = np.maximum(max_priorities, priorities.max(axis=0))
        columns = {
            "cell": np.arange(num_cells),
            "cost": costs,
            "lead": max_priorities,
            "row": list(samples),
        }
        yield pa.record_batch(columns)

    merged_samples = (
        keyed_points.mapInArrow(
            sample_partition, "cell bigint, cost double, lead double, row array<double>"
        )
        .groupBy("cell")
        .agg(F.sum("cost"), F.max(struct("lead", "row"))["row"])
    )
    costs = np.zeros(num_cells)
    next_candidates = np.full((num_cells, num_features), np.nan)
    for cell, cost, row in merged_samples.collect():
        costs[cell], next_candidates[cell] = cost, row
    return costs[::num_candidates].reshape(
        starts, num_candidates
    ), next_candidates.reshape(starts, num_candidates, num_candidates, num_features)


def _find_nearest_centres(
    centre_matrix: np.ndarray, point_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre and squared distance, breaking ties by lowest index.

    Inputs are augmented and transposed to vectorise over thousands of points, not a few centres.
    """
    distances = centre_matrix @ point_matrix
    min_distances = np.abs(distances, out=distances).min(axis=0)
    reverse_indices = np.arange(len(centre_matrix), 0, -1).astype(
        np.min_scalar_type(len(centre_matrix))
    )
    return (
        len(centre_matrix)
        - ((distances == min_distances) * reverse_indices[:, None]).max(axis=0),
        min_distances,
    )


def _assign_clusters(
    coordinates: DataFrame,
    centre_sets: list[np.ndarray],
    previous_fits: Sequence[Clustering] = (),
) -> tuple[list[Clustering], list[float]]:
    """In one pass, cluster by each centre set and count rows the previous means would reassign."""
    centre_matrices = [augment_centres(centres).T for centres in centre_sets]
    previous_matrices = [
        (augment_centres(fit.centres).T, augment_centres(fit.means).T)
        for fit in previous_fits
    ]

    def compute_cluster_stats(rows: np.ndarray) -> np.ndarray:
        point_matrix = np.ascontiguousarray(augment_rows(rows).T)
        values = np.vstack(
            [np.zeros((2, len(rows))), np.ones(len(rows)), point_matrix[:-2]]
        )
        cost, reassigned = values[:2]
        cluster_stats = []
        for index, centre_matrix in enumerate(centre_matrices):
            labels, cost[:] = _find_nearest_centres(centre_matrix, point_matrix)
            if previous_matrices:
                centre_labels, mean_labels = (
                    _find_nearest_centres(matrix, point_matrix)[0]
                    for matrix in previous_matrices[index]
                )
                reassigned[:] = centre_labels != mean_labels
            membership = (
                labels == np.arange(len(centre_matrix), dtype=labels.dtype)[:, None]
            )
            cluster_stats.append(membership.astype(float) @ values.T)
        return np.vstack(cluster_stats)

    end_offsets = np.cumsum([len(centres) for centres in centre_sets])
    sums = sum_over_rows(
        coordinates,
        compute_cluster_stats,
        (end_offsets[-1], 3 + centre_sets[0].shape[1]),
    )
    clusterings, reassignment_counts = [], []
    for centres, stats in zip(centre_sets, np.split(sums, end_offsets[:-1])):
        costs, reassigned, sizes = stats[:, :3].T
        means = np.divide(
            stats[:, 3:], sizes[:, None], centres.copy(), where=sizes[:, None] > 0
        )
        clusterings.append(Clustering(centres, sizes, means, float(costs.sum())))
        reassignment_counts.append(reassigned.sum())
    return clusterings, reassignment_counts


def _run_lloyd(
    coordinates: DataFrame,
    initial_centres: list[np.ndarray],
    rows: int,
    relaxation: float,
    max_shift: float,
) -> list[Clustering]:
    """Run Lloyd's algorithm from all initial centre sets at once and return the converged fits."""
    active, converged = (
        _assign_clusters(coordinates, initial_centres)[0] if initial_centres else []
    ), []
    for _ in range(MAX_ITERATIONS):
        if not active:
            break
        centres = [
            fit.centres + relaxation * (fit.means - fit.centres) for fit in active
        ]
        updates, active = (
            zip(active, *_assign_clusters(coordinates, centres, active)),
            [],
        )
        for current_fit, next_fit, num_reassigned in updates:
            if (
                num_reassigned <= REASSIGNMENT_TOLERANCE * rows
                and current_fit.shifts().max() <= max_shift
            ):
                converged.append(current_fit)
            else:
                active.append(next_fit)
    return converged
