"""Customer segmentation jobs: clustering, selecting k, profiling and segment assignment."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from basketry.functions.dates import subtract_days
from basketry.operators import segments
from basketry.operators.features import PURCHASE_FEATURES, latest_purchase_time
from basketry.operators.segments import ALL_FEATURES, SegmentModel
from basketry.plans.features import export_csv, purchase_features, weekly_features
from basketry.plans.run import Run, load_customer_orders, stage
from basketry.plans.sentiment import sentiment_features
from basketry.session import materialize
from basketry.sources.marketplace import Marketplace
from basketry.sources.schemas import CUSTOMER_KEY, PURCHASED_AT
from basketry.sources.store import Version

MODEL_FILE = "segment_model.json"

# A smaller k nearly always has the best silhouette score, but is too coarse to be actionable.
MIN_CHOSEN_SEGMENTS = 4


def save_model(model: SegmentModel, version: Version) -> None:
    """Save the model's scaling parameters, centroids and segment names to a version as JSON."""
    version.folder.create_text(MODEL_FILE, json.dumps(model.to_dict()))


def load_model(version: Version) -> SegmentModel:
    """Load the segment model saved in a version."""
    return SegmentModel.from_dict(json.loads(version.folder.read_text(MODEL_FILE)))


def _fit_and_label(
    version: Version, features: DataFrame, feature_names: tuple[str, ...]
) -> None:
    model = SegmentModel.fit(features, feature_names)
    save_model(model, version)
    version.write(model.assign(features).drop("distance"))


@stage("customer_segments", needs=(sentiment_features,))
def labelled_customers(shop: Marketplace, version: Version, features: Version) -> None:
    """Write the feature table labelled with segments fitted on all nine features."""
    _fit_and_label(version, features.read(), ALL_FEATURES)


@stage("weekly_segments", needs=(weekly_features,))
def weekly_labelled_customers(
    shop: Marketplace, version: Version, features: Version
) -> None:
    """Write the weekly feature table labelled with segments fitted on its seven features."""
    _fit_and_label(version, features.read(), PURCHASE_FEATURES)


def segment_customers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Cluster customers on behaviour and sentiment; save and return the labelled feature table."""
    return Run(spark, source, output).build(labelled_customers).read()


def weekly_segments(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Cluster customers on the weekly purchase features; save and return the labelled table."""
    return Run(spark, source, output).build(weekly_labelled_customers).read()


def segment_count_sweep(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute inertia and silhouette score for 2 to 10 clusters, to help select k."""
    features = Run(spark, source, output).finish(sentiment_features).read()
    return segments.sweep_cluster_counts(features, ALL_FEATURES)


def segment_with_chosen_k(
    spark: SparkSession, source: str, output: str | None = None, k: int | None = None
) -> DataFrame:
    """Save and return customers labelled with ``k`` numbered segments; also save the profiles.

    If ``k`` is omitted, run and save the sweep, then use the k >= 4 with the best silhouette score.
    """
    run = Run(spark, source, output)
    features = run.finish(sentiment_features).read()
    centroids = None
    with run.store("chosen_segments").new_version() as version:
        if k is None:
            sweep = version.write(
                segments.sweep_cluster_counts(features, ALL_FEATURES), "sweep"
            )
            eligible = sweep.filter(col("k") >= MIN_CHOSEN_SEGMENTS)
            best = eligible.orderBy(desc("silhouette"), "k").first()
            if best is None:
                raise ValueError("There are too few different customers to choose a k.")
            k, centroids = best["k"], best["centres"]
        labelled = version.write(
            segments.assign_numbered_segments(features, ALL_FEATURES, k, centroids)
        )
        version.write(segments.build_profiles(labelled), "profiles")
    return labelled


def export_labelled_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the saved feature table with sentiment and segments to CSV, then read it back."""
    run = Run(spark, source, output)
    return export_csv(
        run.store("labelled_features_csv"), run.load(labelled_customers).read()
    )


def segment_silhouette(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the mean silhouette score to measure how well the segments are separated."""
    version = Run(spark, source, output).finish(labelled_customers)
    return load_model(version).silhouette(version.read())


def customer_pca(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Project customers onto the first two principal components for plotting the segments."""
    version = Run(spark, source, output).finish(labelled_customers)
    projected = segments.with_principal_components(
        version.read(), load_model(version).scaling
    )
    pca_columns = ["pc1", "pc2", "pc1_share", "pc2_share"]
    return projected.select(CUSTOMER_KEY, "segment", "avg_sentiment", *pca_columns)


def segment_profiles(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each segment's name, size, share of customers and feature means."""
    return segments.build_profiles(
        Run(spark, source, output).finish(labelled_customers).read()
    )


def segment_profile_heatmap(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Min-max scale the segment means to [0, 1] per feature so segments can be compared."""
    return segments.build_heatmap(segment_profiles(spark, source, output))


def assign_new_customers(
    spark: SparkSession, source: str, output: str | None = None, new_days: int = 28
) -> DataFrame:
    """Fit segments on established customers only, then assign all customers, including new ones.

    A customer is new if their first order falls within the last ``new_days`` days of the data.
    """
    run = Run(spark, source, output)
    cutoff = subtract_days(latest_purchase_time(run.shop["shop_orders"]), new_days)
    first_orders = (
        load_customer_orders(run.shop)
        .groupBy(CUSTOMER_KEY)
        .agg(F.min(PURCHASED_AT).alias("first_order_at"))
    )
    is_new_flags = first_orders.select(
        CUSTOMER_KEY, (col("first_order_at") > cutoff).alias("is_new")
    )
    customers = materialize(
        run.finish(purchase_features).read().join(is_new_flags, CUSTOMER_KEY)
    )
    with run.store("established_segments").new_version() as version:
        save_model(
            SegmentModel.fit(customers.filter(~col("is_new")), PURCHASE_FEATURES),
            version,
        )
    assignments = load_model(version).assign(customers)
    return assignments.select(
        CUSTOMER_KEY, "is_new", "segment", "segment_name", "distance"
    )
