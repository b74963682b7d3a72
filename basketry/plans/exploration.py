"""Exploratory analysis jobs: table profiles, distributions, samples and referential integrity."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from basketry.frames import create_literal_df, union_by_name
from basketry.functions.lots import SEED
from basketry.functions.money import from_cents
from basketry.functions.text import parse_star_rating
from basketry.operators import catalogue, joined_orders, profiling, sampling
from basketry.operators import order_values as values
from basketry.operators.ranking import top_n_rows
from basketry.plans.run import Run, stage
from basketry.session import run_concurrently, materialize
from basketry.sources.marketplace import Marketplace
from basketry.sources.schemas import REVIEW_MESSAGE, REVIEW_KEY
from basketry.sources.store import Version


def table_shapes(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count, column count and null percentage of each source table."""
    return profiling.profile_table_shapes(Marketplace(spark, source))


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the data type, null count and exact distinct count of each source column."""
    return profiling.compute_column_profile(Marketplace(spark, source))


def key_integrity_report(spark: SparkSession, source: str) -> DataFrame:
    """Report orphan rows, null keys, unreferenced parents and maximum fan-out per foreign key."""
    return profiling.check_referential_integrity(Marketplace(spark, source))


def source_readiness(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each source table exists, its row count and any missing columns.

    Use this to diagnose why a weekly run would fail source validation.
    """
    shop = Marketplace(spark, source)
    statuses = [
        (name, shop.has(name), missing)
        for name, missing in shop.missing_columns().items()
    ]
    schema = "table_name string, present boolean, missing_columns array<string>"
    status_df = create_literal_df(spark, statuses, schema)
    count_dfs = [
        shop[name].agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, present, _ in statuses
        if present
    ]
    empty_df = create_literal_df(spark, [], "table_name string, row_count bigint")
    return status_df.join(union_by_name([empty_df, *count_dfs]), "table_name", "left")


def approx_key_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct counts of customers, orders, products and sellers."""
    return profiling.estimate_entity_counts(Marketplace(spark, source))


def review_score_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count review rows per star rating, grouping invalid scores under null."""
    reviews = Marketplace(spark, source)["order_reviews"]
    score = parse_star_rating("review_score").alias("review_score")
    return reviews.groupBy(score).agg(count("*").alias("reviews"))


def payment_type_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count payment rows per payment type, without normalising the values."""
    payments = Marketplace(spark, source)["order_payments"]
    return payments.groupBy("payment_type").agg(count("*").alias("payments"))


def top_categories(spark: SparkSession, source: str, size: int = 10) -> DataFrame:
    """Return the top English categories by product count."""
    shop = Marketplace(spark, source)
    raw_counts_df = shop["products"].groupBy("product_category_name").count()
    category_counts_df = (
        raw_counts_df.join(
            shop["category_translation"].dropna(), "product_category_name"
        )
        .groupBy(col(catalogue.ENGLISH_NAME).alias("category"))
        .agg(F.sum("count").alias("product_count"))
    )
    return top_n_rows(category_counts_df, [desc("product_count"), "category"], size)


def sample_review_texts(
    spark: SparkSession, source: str, size: int = 5, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of review comments and scores for manual inspection."""
    reviews = Marketplace(spark, source)["order_reviews"]
    comments_df = reviews.select(*REVIEW_KEY, "review_score", REVIEW_MESSAGE).dropna(
        subset=REVIEW_MESSAGE
    )
    return sampling.sample_rows(comments_df, REVIEW_KEY, size, seed)


def _load_order_cents(spark: SparkSession, source: str) -> DataFrame:
    return values.compute_order_totals(Marketplace(spark, source)["order_items"])


def order_values(spark: SparkSession, source: str) -> DataFrame:
    """Return the item count and exact merchandise value of each order."""
    order_value = from_cents(col("cents")).alias("order_value")
    return _load_order_cents(spark, source).select(
        "order_id", "item_count", order_value
    )


def order_value_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise order values: count, mean, standard deviation, min, max and exact quartiles."""
    return values.summarise_order_values(_load_order_cents(spark, source))


def order_value_histogram(
    spark: SparkSession, source: str, bins: int = 50
) -> DataFrame:
    """Compute a histogram of the order values below the exact 99th percentile."""
    return values.compute_histogram(_load_order_cents(spark, source), bins)


def approx_order_value_summary(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of order values with a quantile sketch."""
    return values.approximate_percentiles(_load_order_cents(spark, source))


def wide_order_table(spark: SparkSession, source: str) -> DataFrame:
    """Left join orders to customers, items, payments, reviews, products and English categories."""
    return joined_orders.wide_orders(Marketplace(spark, source))


def order_lines_with_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Return the wide order table without payments, the grain underlying the weekly features."""
    return joined_orders.wide_orders(Marketplace(spark, source), with_payments=False)


def join_inflation_audit(spark: SparkSession, source: str) -> DataFrame:
    """Measure how fan-out from joining reviews and payments to items inflates rows and spend."""
    shop = Marketplace(spark, source)
    return joined_orders.inflation_audit(
        shop["shop_orders"],
        shop["order_items"],
        shop["order_reviews"],
        shop["order_payments"],
    )


_DETAIL_JOBS = (
    table_shapes,
    review_score_distribution,
    sample_review_texts,
    top_categories,
    payment_type_counts,
)


@stage("exploration_report")
def report_tables(shop: Marketplace, version: Version) -> None:
    """Write the summary metrics, plus each detail table as a part named after its job."""

    def write_detail(job: Callable[[SparkSession, str], DataFrame]) -> None:
        version.write(job(shop.spark, shop.folder.path), job.__name__)

    def write_order_values() -> None:
        cents_df = materialize(
            values.compute_order_totals(shop["order_items"]).select("cents")
        )
        run_concurrently(
            shop.spark,
            lambda: version.write(
                values.summarise_order_values(cents_df), "order_value_summary"
            ),
            lambda: version.write(
                values.compute_histogram(cents_df), "order_value_histogram"
            ),
        )

    detail_writers = [
        write_order_values,
        *(partial(write_detail, job) for job in _DETAIL_JOBS),
    ]
    run_concurrently(
        shop.spark,
        partial(version.write, profiling.compute_summary_metrics(shop)),
        *detail_writers,
    )


def exploration_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the summary metrics and seven detail tables, and return the metrics."""
    return Run(spark, source, output).build(report_tables).read()
