"""Recommendation jobs: model training, batch scoring and hit rate evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from basketry.frames import lookup, create_literal_df
from basketry.operators import collaborative, evaluation, recommender
from basketry.operators.catalogue import with_category
from basketry.operators.collaborative import filter_by_kind
from basketry.operators.evaluation import LIST_LENGTH
from basketry.operators.factorisation import AlsSettings, train_factors
from basketry.operators.purchases import CUSTOMER, PRODUCT, hold_out_last_orders
from basketry.operators.recommender import TOP_N, Recommender
from basketry.operators.similarity import KDTree, ProductIndex, nearest_products
from basketry.operators.vector_search import SearchConfig
from basketry.plans.catalogue import load_product_vectors
from basketry.plans.purchases import load_interaction_matrix
from basketry.plans.run import Run, load_customer_orders, stage
from basketry.session import run_concurrently, materialize, scratch_scope
from basketry.sources.marketplace import Marketplace
from basketry.sources.schemas import CUSTOMER_KEY
from basketry.sources.store import Version

# Neighbours precomputed per product in the bundle; a larger top-N needs a query-time search.
STORED_NEIGHBOURS = 20

# The default settings, plus variants that each change one hyperparameter.
TUNING_CANDIDATES = (
    AlsSettings(),
    AlsSettings(factors=25),
    AlsSettings(regularisation=1.0),
    AlsSettings(iterations=10),
)

# A second trial uses the cores the first leaves idle; disk usage grows with each extra trial.
_MAX_CONCURRENT_TRIALS = 2

_TUNING_REPORT_SCHEMA = """
    setting int, factors int, regularization double, iterations int,
    users bigint, reachable_users bigint, hits bigint, hit_rate double, chosen boolean
"""


def _write_factors(shop: Marketplace, version: Version, settings: AlsSettings) -> None:
    matrix = version.write(load_interaction_matrix(shop), "interactions")
    version.write(train_factors(matrix, settings), "factors", partition_by="kind")
    version.notes["settings"] = asdict(settings)


def _load_product_index(bundle: Version) -> ProductIndex | None:
    if "product_index" not in bundle.schemas:
        return None
    products = bundle.read("product_index")
    return ProductIndex(KDTree.from_dict(bundle.notes["boxes"]), products, products)


def _write_bundle(shop: Marketplace, version: Version, settings: AlsSettings) -> None:
    def write_content_model() -> None:
        vectors = version.write(load_product_vectors(shop), "product_vectors")
        index = ProductIndex.build(vectors)
        version.write(index.candidates, "product_index")
        version.notes["boxes"] = index.boxes.to_dict()
        version.write(
            _load_product_index(version).nearest(STORED_NEIGHBOURS), "neighbours"
        )

    run_concurrently(
        shop.spark,
        partial(_write_factors, shop, version, settings),
        write_content_model,
    )
    version.notes["neighbour_depth"] = STORED_NEIGHBOURS


@stage("collaborative_model")
def collaborative_model(shop: Marketplace, version: Version) -> None:
    """Write only the interactions and ALS factors, for jobs that do not need the catalogue."""
    _write_factors(shop, version, AlsSettings())


@stage("recommender")
def recommender_bundle(shop: Marketplace, version: Version) -> None:
    """Write the serving bundle: interactions, factors, product vectors, index and neighbours."""
    _write_bundle(shop, version, AlsSettings())


def load_recommender(bundle: Version) -> Recommender:
    """Load the recommender from a saved bundle without reading any source tables."""
    tables = map(
        bundle.read, ("interactions", "factors", "product_vectors", "neighbours")
    )
    return Recommender(
        *tables, bundle.notes["neighbour_depth"], index=_load_product_index(bundle)
    )


@stage("recommendations", needs=(recommender_bundle,))
def recommendation_table(shop: Marketplace, version: Version, bundle: Version) -> None:
    """Write the top five hybrid recommendations for each buyer."""
    version.write(load_recommender(bundle).for_everyone())


def train_recommender(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train on all purchases, save the bundle and return the factors read back from it."""
    bundle = Run(spark, source, output).build(recommender_bundle)
    return load_recommender(bundle).factors.select("kind", "id", "purchases", "factors")


def hybrid_recommendations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Save and return each buyer's top five products (60% collaborative, 40% content score)."""
    return Run(spark, source, output).build(recommendation_table).read()


def _get_top_cf_recommendations(
    run: Run, top_n: int, search: SearchConfig
) -> DataFrame:
    model = run.current(recommender_bundle) or run.finish(collaborative_model)
    customers = filter_by_kind(model.read("factors"), CUSTOMER).withColumn(
        "depth", lit(top_n)
    )
    products = filter_by_kind(model.read("factors"), PRODUCT)
    return collaborative.recommend_from_factors(
        customers, products, model.read("interactions"), search
    )


def cf_recommendations(
    spark: SparkSession, source: str, output: str | None = None, top_n: int = TOP_N
) -> DataFrame:
    """Return each buyer's top unpurchased products using collaborative filtering only."""
    return _get_top_cf_recommendations(
        Run(spark, source, output), top_n, SearchConfig()
    )


def approx_cf_recommendations(
    spark: SparkSession, source: str, output: str | None = None, top_n: int = TOP_N
) -> DataFrame:
    """Return collaborative recommendations using approximate search; the scores remain exact."""
    return _get_top_cf_recommendations(
        Run(spark, source, output), top_n, collaborative.APPROXIMATE_SEARCH
    )


def _build_vectors_and_neighbours(
    shop: Marketplace, num_neighbours: int
) -> tuple[DataFrame, DataFrame]:
    """Return the product vectors and their nearest neighbours."""
    vectors = load_product_vectors(shop)
    return vectors, materialize(nearest_products(vectors, num_neighbours))


def content_recommendations(
    spark: SparkSession, source: str, top_n: int = TOP_N
) -> DataFrame:
    """Recommend the products most similar to each buyer's purchases; one purchase is enough."""
    shop = Marketplace(spark, source)
    matrix, (vectors, neighbours) = run_concurrently(
        spark,
        lambda: materialize(load_interaction_matrix(shop)),
        lambda: _build_vectors_and_neighbours(shop, top_n),
    )
    recommendations = with_category(
        recommender.recommend_by_content(matrix, neighbours, top_n), vectors
    )
    return recommendations.select(
        CUSTOMER_KEY, "rank", "product_id", "category", "content_score"
    )


def popularity_hybrid_recommendations(
    spark: SparkSession, source: str, top_n: int = TOP_N
) -> DataFrame:
    """Return hybrid recommendations using popularity instead of ALS, as a baseline and fallback."""
    shop = Marketplace(spark, source)

    def build_popularity_model() -> tuple[DataFrame, DataFrame]:
        matrix = materialize(load_interaction_matrix(shop))
        return matrix, collaborative.build_popularity_factors(matrix)

    (matrix, factors), (vectors, neighbours) = run_concurrently(
        spark,
        build_popularity_model,
        lambda: _build_vectors_and_neighbours(shop, top_n),
    )
    search = collaborative.popularity_search_settings(top_n)
    model = Recommender(
        matrix, factors, vectors, neighbours, top_n, decimals=10, search=search
    )
    return model.for_everyone(top_n)


def _build_holdout_pairs(shop: Marketplace) -> DataFrame:
    return evaluation.pair_counts(
        hold_out_last_orders(shop["order_items"], load_customer_orders(shop))
    )


def evaluate_hit_rate(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    top_n: int = LIST_LENGTH,
) -> DataFrame:
    """Compute the hybrid recommender's hit rate on repeat buyers' held-out last orders.

    Also saves the recommendations and hit flag for each evaluated customer.
    """
    run = Run(spark, source, output)

    def split_and_train() -> tuple[DataFrame, DataFrame]:
        pairs = _build_holdout_pairs(run.shop)
        return pairs, materialize(train_factors(evaluation.training_matrix(pairs)))

    (pairs, factors), (vectors, neighbours) = run_concurrently(
        spark, split_and_train, lambda: _build_vectors_and_neighbours(run.shop, top_n)
    )
    model = Recommender(
        evaluation.training_matrix(pairs), factors, vectors, neighbours, top_n
    )
    results = run.store("evaluation").replace(_evaluate_model(model, pairs, top_n))
    return evaluation.hit_rate(results, pairs, top_n)


def _evaluate_model(model: Recommender, pairs: DataFrame, top_n: int) -> DataFrame:
    requests = evaluation.evaluated_persons(pairs).withColumn("top_n", lit(top_n))
    return evaluation.outcomes(pairs, model.on_request(requests))


def tune_recommender(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Sequence[AlsSettings] = TUNING_CANDIDATES,
    top_n: int = LIST_LENGTH,
) -> DataFrame:
    """Tune ALS hyperparameters by hit rate on held-out last orders and save the best model.

    Each trial's per-customer outcomes are saved with the report. The candidate with the most hits
    (the first, on a tie) is retrained on all purchases and saved as a bundle in
    'tuned_recommender', which ``load_recommender`` can read.
    """
    run = Run(spark, source, output)
    pairs, (vectors, neighbours) = run_concurrently(
        spark,
        lambda: _build_holdout_pairs(run.shop),
        lambda: _build_vectors_and_neighbours(run.shop, top_n),
    )
    matrix = evaluation.training_matrix(pairs)

    @scratch_scope()
    def run_trial(report: Version, trial_number: int, candidate: AlsSettings) -> Row:
        model = Recommender(
            matrix, train_factors(matrix, candidate), vectors, neighbours, top_n
        )
        results = report.write(
            _evaluate_model(model, pairs, top_n), f"outcomes_{trial_number}"
        )
        return (
            evaluation.hit_rate(results, pairs, top_n).drop("random_baseline").first()
        )

    with run.store("recommender_tuning").new_version() as report:
        trials = [
            partial(run_trial, report, *trial_args)
            for trial_args in enumerate(settings, start=1)
        ]
        metrics = run_concurrently(spark, *trials, at_once=_MAX_CONCURRENT_TRIALS)
        best_index = max(range(len(settings)), key=lambda i: metrics[i]["hits"])
        with scratch_scope(), run.store("tuned_recommender").new_version() as bundle:
            _write_bundle(run.shop, bundle, settings[best_index])
        rows = [
            (
                i + 1,
                candidate.factors,
                candidate.regularisation,
                candidate.iterations,
                *metrics[i],
                i == best_index,
            )
            for i, candidate in enumerate(settings)
        ]
        return report.write(create_literal_df(spark, rows, _TUNING_REPORT_SCHEMA))


def content_hit_rate(
    spark: SparkSession, source: str, top_n: int = LIST_LENGTH
) -> DataFrame:
    """Compute the content-only hit rate, to measure the lift from collaborative filtering."""
    shop = Marketplace(spark, source)
    pairs, (_, neighbours) = run_concurrently(
        spark,
        lambda: _build_holdout_pairs(shop),
        lambda: _build_vectors_and_neighbours(shop, top_n),
    )
    matrix = evaluation.training_matrix(pairs)
    eval_customers = evaluation.evaluated_persons(pairs)
    purchase_history = materialize(
        lookup(matrix, eval_customers, [CUSTOMER_KEY], "left_semi")
    )
    recommendations = recommender.recommend_by_content(
        purchase_history, neighbours, top_n
    )
    results = evaluation.outcomes(pairs, recommendations)
    return evaluation.hit_rate(results, pairs, top_n).drop("reachable_users")
