"""Customer segmentation into five named segments, with profiles and clustering metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    get,
    lit,
    sqrt,
    try_divide,
)

from basketry.frames import create_literal_df
from basketry.functions.lots import SEED
from basketry.operators.features import PURCHASE_FEATURES
from basketry.operators.kmeans import fit_kmeans
from basketry.operators.scaling import Scaling
from basketry.operators.sentiment import SENTIMENT_FEATURES
from basketry.operators.silhouette import mean_silhouettes
from basketry.session import repartition_small_scan
from basketry.sources.schemas import CUSTOMER_KEY

ALL_FEATURES = (*PURCHASE_FEATURES, *SENTIMENT_FEATURES)

# Segment names, indexed by segment ID (0-4).
SEGMENT_NAMES = (
    "Silent Satisfied",
    "High-Value Buyers",
    "Engaged Enthusiasts",
    "Dissatisfied / At Risk",
    "Repeat Loyalists",
)
SILENT, HIGH_VALUE, ENGAGED, AT_RISK, LOYAL = range(len(SEGMENT_NAMES))

SILHOUETTE_SCHEMA = "persons bigint, silhouette double"
SWEEP_SCHEMA = "k int, persons bigint, inertia double, silhouette double, centres array<array<double>>"


def match_clusters_to_segments(
    cluster_means: np.ndarray, feature_names: Sequence[str]
) -> list[int]:
    """Return the cluster ID for each segment, based on the clusters' standardised means.

    Cluster IDs are arbitrary, so each segment is greedily matched to its highest-scoring
    unassigned cluster.
    """
    means_by_feature = dict(zip(feature_names, cluster_means.T))
    scores_by_segment = {
        LOYAL: means_by_feature["frequency"],
        HIGH_VALUE: means_by_feature["monetary"] + means_by_feature["avg_order_value"],
        AT_RISK: -means_by_feature["avg_review_score"],
        ENGAGED: means_by_feature.get(
            "num_reviews_with_text", means_by_feature["avg_review_score"]
        ),
        SILENT: np.zeros(len(cluster_means)),
    }
    assignments: dict[int, int] = {}
    for segment, scores in scores_by_segment.items():
        unassigned = [
            cluster
            for cluster in range(len(cluster_means))
            if cluster not in assignments.values()
        ]
        assignments[segment] = unassigned[scores[unassigned].argmax()]
    return [assignments[segment] for segment in sorted(assignments)]


@dataclass(frozen=True)
class SegmentModel:
    """Fitted scaling parameters, plus the standardised centre and name of each segment."""

    scaling: Scaling
    centres: list[list[float]]
    names: list[str]

    @classmethod
    def fit(
        cls, features: DataFrame, feature_names: Sequence[str], seed: int = SEED
    ) -> SegmentModel:
        """Cluster a persisted feature table on ``feature_names``, ignoring other features."""
        k = len(SEGMENT_NAMES)
        scaling = Scaling.fit(features, feature_names)
        models = fit_kmeans(
            _select_scaled_features(features, scaling),
            CUSTOMER_KEY,
            scaling.rows,
            [k],
            seed=seed,
        )
        if k not in models:
            raise ValueError(
                f"Segmentation needs at least {k} customers with different features."
            )
        centres = models[k].centres[
            match_clusters_to_segments(models[k].means, feature_names)
        ]
        return cls(scaling, centres.tolist(), list(SEGMENT_NAMES))

    @classmethod
    def from_dict(cls, data: dict) -> SegmentModel:
        """Deserialise a model from the output of ``to_dict``."""
        return cls(Scaling(**data["scaling"]), data["centres"], data["names"])

    def to_dict(self) -> dict:
        """Return the model as a JSON-serialisable dict."""
        return asdict(self)

    def assign(self, features: DataFrame) -> DataFrame:
        """Set ``segment``, ``segment_name`` and ``distance`` from each row's nearest centre."""
        base_df = features.drop("segment", "segment_name", "distance")
        scaled_cols = [col(f"{name}_z") for name in self.scaling.names]
        squared_distances = [
            sum((x - c) ** 2 for x, c in zip(scaled_cols, centre))
            for centre in self.centres
        ]
        segment = (array_position("gaps", array_min("gaps")) - 1).cast("int")
        return (
            base_df.select("*", *self.scaling.columns())
            .select(*base_df.columns, array(*squared_distances).alias("gaps"))
            .select(
                *base_df.columns,
                segment.alias("segment"),
                get(lit(self.names), segment).alias("segment_name"),
                sqrt(array_min("gaps")).alias("distance"),
            )
        )

    def silhouette(self, features: DataFrame) -> DataFrame:
        """Return one row with the estimated mean silhouette of the model's training data."""
        row_count = self.scaling.rows
        points = repartition_small_scan(_select_scaled_features(features, self.scaling))
        (score,) = mean_silhouettes(
            points, CUSTOMER_KEY, row_count, [np.array(self.centres)]
        )
        return create_literal_df(
            features.sparkSession, [(row_count, score)], SILHOUETTE_SCHEMA
        )


def assign_numbered_segments(
    features: DataFrame,
    feature_names: Sequence[str],
    k: int,
    centres: list[list[float]] | None = None,
) -> DataFrame:
    """Add ``k`` and a zero-based ``segment`` ID, using the sweep's ``centres`` or a new fit."""
    scaling = Scaling.fit(features, feature_names)
    if centres is None:
        models = (
            fit_kmeans(
                _select_scaled_features(features, scaling),
                CUSTOMER_KEY,
                scaling.rows,
                [k],
            )
            if k >= 2
            else {}
        )
        if k not in models:
            raise ValueError(
                f"k is {k}, but must be from 2 to the number of different customers."
            )
        centres = models[k].centres.tolist()
    assigned = SegmentModel(scaling, centres, [""] * k).assign(features)
    return assigned.select(*features.columns, lit(k).alias("k"), "segment")


def _select_scaled_features(features: DataFrame, scaling: Scaling) -> DataFrame:
    return features.select(CUSTOMER_KEY, *scaling.columns())


def sweep_cluster_counts(
    features: DataFrame,
    feature_names: Sequence[str],
    k_values: Sequence[int] = range(2, 11),
    seed: int = SEED,
) -> DataFrame:
    """Compute inertia, silhouette and centres for each k below the distinct feature row count."""
    scaling = Scaling.fit(features, feature_names)
    points = _select_scaled_features(features, scaling)
    models = fit_kmeans(
        points, CUSTOMER_KEY, scaling.rows, k_values, spare=1, seed=seed
    )
    centre_sets = [model.centres for model in models.values()]
    scores = (
        mean_silhouettes(
            repartition_small_scan(points), CUSTOMER_KEY, scaling.rows, centre_sets
        )
        if models
        else []
    )
    rows = [
        (k, scaling.rows, model.inertia, score, model.centres.tolist())
        for (k, model), score in zip(models.items(), scores)
    ]
    return create_literal_df(features.sparkSession, rows, SWEEP_SCHEMA)


def with_principal_components(
    features: DataFrame, scaling: Scaling, num_components: int = 2
) -> DataFrame:
    """Add the PCA projections ``pc1``, ... and each component's explained variance ratio.

    Spark aggregates the covariance matrix, whose size depends only on the number of features.
    """
    scaled = features.select("*", *scaling.columns())
    scaled_cols = [col(f"{name}_z") for name in scaling.names]
    lower_triangle = np.tril_indices(len(scaled_cols))
    covariance_aggs = [
        avg(scaled_cols[i] * scaled_cols[j]) for i, j in zip(*lower_triangle)
    ]
    covariance = np.zeros((len(scaled_cols), len(scaled_cols)))
    covariance[lower_triangle] = scaled.agg(array(*covariance_aggs)).first()[0]

    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    projections, variance_ratios = {}, {}
    for rank in range(1, num_components + 1):
        component = eigenvectors[:, -rank]
        # A component's sign is arbitrary; making its largest weight positive keeps it stable.
        component = component * np.sign(component[np.abs(component).argmax()])
        projections[f"pc{rank}"] = sum(
            x * weight for x, weight in zip(scaled_cols, component.tolist())
        )
        variance_ratios[f"pc{rank}_share"] = lit(
            float(eigenvalues[-rank] / eigenvalues.sum())
        )
    return scaled.withColumns(projections | variance_ratios).select(
        *features.columns, *projections, *variance_ratios
    )


def build_profiles(
    segmented: DataFrame, feature_names: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Compute each segment's size, percentage of customers and feature means to two decimals."""
    means = [F.round(avg(name), 2).alias(name) for name in feature_names]
    pct = F.round(col("size") * 100 / F.sum("size").over(Window.partitionBy()), 1)
    group_keys = [
        name for name in ("segment", "segment_name") if name in segmented.columns
    ]
    return (
        segmented.groupBy(*group_keys)
        .agg(count("*").alias("size"), *means)
        .select(*group_keys, "size", pct.alias("pct"), *feature_names)
    )


def build_heatmap(
    segment_profiles: DataFrame, feature_names: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Unpivot to one row per segment and feature, min-max scaling the means across segments."""
    feature_window = Window.partitionBy("feature")
    min_value = F.min("mean_value").over(feature_window)
    max_value = F.max("mean_value").over(feature_window)
    unpivoted = segment_profiles.unpivot(
        "segment", list(feature_names), "feature", "mean_value"
    )
    return unpivoted.withColumn(
        "normalized_value",
        try_divide(col("mean_value") - min_value, max_value - min_value),
    )
