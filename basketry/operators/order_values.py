"""Order merchandise values and their distribution.

Exact quantiles are computed from the cumulative counts of distinct values. Spark's built-in exact
``percentile`` would collect all of those values in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    least,
    lit,
    log2,
    percentile_approx,
    posexplode,
    signum,
    sqrt,
    try_divide,
    when,
)

from basketry.frames import create_literal_df, union_by_name
from basketry.functions.money import from_cents, to_cents
from basketry.operators.ranking import with_positions
from basketry.session import materialize
from basketry.sources.schemas import ITEM_KEY

QUARTILES = (25, 50, 75)
HISTOGRAM_SCHEMA = "bin int, bin_low double, bin_high double, order_count bigint"

# Values are sorted within log-scale buckets; 64-bit cent amounts need at most 33,000 buckets.
_BUCKETS_PER_DOUBLING = 256


def compute_order_totals(items: DataFrame) -> DataFrame:
    """Compute each order's ``item_count`` and value in ``cents`` from deduplicated item rows."""
    return (
        items.select(*ITEM_KEY, to_cents("price").alias("cents"))
        .distinct()
        .groupBy("order_id")
        .agg(count("*").alias("item_count"), F.sum("cents").alias("cents"))
    )


def _count_by_value(orders: DataFrame) -> DataFrame:
    return materialize(orders.groupBy("cents").agg(count("*").alias("orders")))


def _with_cumulative_position(value_counts: DataFrame) -> DataFrame:
    """Add ``last``, the last zero-based position of each value among all orders sorted by value."""
    cents = col("cents")
    bucket = floor(signum(cents) * log2(F.abs(cents) + 1) * _BUCKETS_PER_DOUBLING)
    ranked_values = with_positions(value_counts, bucket, ["cents"], weight="orders")
    return ranked_values.withColumn("last", col("position") + col("orders") - 1)


def _scaled_percentile_position(percent: int, total: Column) -> Column:
    """Return a percentile's position, scaled by 100 to keep it an integer."""
    return (total - 1) * percent


def _percentile(percent: int) -> Column:
    """Build an aggregate that interpolates between the values around a percentile's position."""
    scaled_position = _scaled_percentile_position(percent, col("total"))
    lower = F.min(when((col("last") + 1) * 100 > scaled_position, col("cents")))
    upper = F.min(when(col("last") * 100 >= scaled_position, col("cents")))
    fraction = _scaled_percentile_position(percent, F.max("total")) % 100 / 100
    return lower + (upper - lower) * fraction


def summarise_order_values(orders: DataFrame) -> DataFrame:
    """Summarise order values in one row: count, mean, sample stddev, min, max, exact quartiles."""
    value_counts = _count_by_value(orders)
    total = F.sum(col("cents").cast("decimal(18,0)") * col("orders"))
    mean = total.cast("double") / F.sum("orders")
    deviation = col("cents") - value_counts.agg(mean).scalar()
    variance = try_divide(F.sum(col("gap") ** 2 * col("orders")), F.sum("orders") - 1)
    stats_in_cents = {
        "mean_value": mean,
        "stddev_value": sqrt(variance),
        "min_value": F.min("cents"),
        **{f"p{percent}": _percentile(percent) for percent in QUARTILES},
        "max_value": F.max("cents"),
    }
    return (
        _with_cumulative_position(value_counts)
        .withColumn("gap", deviation)
        .agg(
            coalesce(F.sum("orders"), lit(0)).alias("order_count"),
            *[(stat / 100).alias(name) for name, stat in stats_in_cents.items()],
        )
    )


def compute_histogram(
    orders: DataFrame, bins: int = 50, cutoff_percentile: int = 99
) -> DataFrame:
    """Count order values strictly below a percentile in equal-width bins, including empty bins."""
    spark = orders.sparkSession
    ranked_values = _with_cumulative_position(_count_by_value(orders))
    is_below_cutoff = col("last") * 100 < _scaled_percentile_position(
        cutoff_percentile, col("total")
    )
    trimmed_values = materialize(
        ranked_values.filter(is_below_cutoff).select("cents", "orders")
    )
    low, high = trimmed_values.agg(F.min("cents"), F.max("cents")).first()
    if low is None:
        return create_literal_df(spark, [], HISTOGRAM_SCHEMA)
    if low == high:
        low, high = low - 50, high + 50

    def bin_edge(edge_index: Column) -> Column:
        return (edge_index * (high - low) + low * bins) / (100 * bins)

    # Integer division assigns a value exactly on a bin edge to the upper bin.
    bin_index = least(expr(f"(cents - {low}) * {bins} div {high - low}"), lit(bins - 1))
    all_bins = spark.range(bins, numPartitions=1).select("id", lit(0).alias("orders"))
    return (
        union_by_name(
            [trimmed_values.select(bin_index.alias("id"), "orders"), all_bins]
        )
        .groupBy("id")
        .agg(F.sum("orders").alias("order_count"))
        .select(
            (col("id") + 1).cast("int").alias("bin"),
            bin_edge(col("id")).alias("bin_low"),
            bin_edge(col("id") + 1).alias("bin_high"),
            "order_count",
        )
    )


def approximate_percentiles(
    orders: DataFrame,
    percents: Sequence[int] = (*QUARTILES, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one row per estimated percentile, with relative rank error at most 1/``accuracy``."""
    estimates = percentile_approx(
        "cents", [percent / 100 for percent in percents], accuracy
    )
    return (
        orders.agg(count("*").alias("order_count"), estimates.alias("found"))
        .select("*", posexplode(lit(list(percents))).alias("index", "quantile_pct"))
        .withColumn("order_value", from_cents(get("found", "index")))
        .select("quantile_pct", "order_count", "order_value")
    )
