"""One feature row per customer: recency, frequency, spend, distinct products, reviews and delivery.

Orders, items and reviews are unioned as *facts* rather than joined, which avoids join fan-out.
Facts are aggregated into *totals* per customer, and the features are derived from those totals.
Totals can be merged incrementally, which the snapshots and the weekly refresh rely on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    lead,
    lit,
    try_divide,
    when,
)

from basketry.frames import union_by_name
from basketry.functions.dates import calendar_days, quarter_end
from basketry.functions.money import to_cents
from basketry.functions.text import parse_star_rating
from basketry.sources.schemas import (
    ANSWERED_AT,
    DELIVERED_AT,
    ITEM_KEY,
    CUSTOMER_KEY,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    REVIEW_KEY,
)

PURCHASE_FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "avg_order_value",
    "num_products",
    "avg_review_score",
    "delivery_diff",
)

# Additive fact measures; each is null in the fact rows that it does not apply to.
ADDITIVE_COLUMNS = ("orders", "cents", "score_sum", "scores", "delay_sum", "deliveries")

DayCount = Callable[[Column, Column], Column]


def _order_columns() -> list[Column]:
    return [lit(1).alias("orders"), col(PURCHASED_AT).alias("last_purchase_at")]


def _delivery_columns() -> list[Column]:
    delay = calendar_days(col(ESTIMATED_DELIVERY_AT), col(DELIVERED_AT))
    return [delay.alias("delay_sum"), delay.isNotNull().cast("int").alias("deliveries")]


def _item_facts(items: DataFrame) -> DataFrame:
    item_prices = items.select(
        *ITEM_KEY, "product_id", to_cents("price").alias("cents")
    )
    return item_prices.distinct().drop("order_item_id")


def _review_facts(reviews: DataFrame, *extra_columns: Column) -> DataFrame:
    return (
        reviews.select(
            *REVIEW_KEY,
            parse_star_rating("review_score").alias("score_sum"),
            *extra_columns,
        )
        .dropna()
        .distinct()
        .drop("review_id")
        .withColumn("scores", lit(1))
    )


def build_order_facts(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one fact row per order, distinct item and distinct review with a valid score."""
    order_facts = orders.select("order_id", *_order_columns(), *_delivery_columns())
    return union_by_name([order_facts, _item_facts(items), _review_facts(reviews)])


def with_person(facts: DataFrame, customer_orders: DataFrame) -> DataFrame:
    """Replace ``order_id`` with the customer key, dropping facts with no matching customer."""
    return facts.join(
        customer_orders.select("order_id", CUSTOMER_KEY), "order_id"
    ).drop("order_id")


def _total_aggregates(*extra_columns: str) -> list[Column]:
    sums = [F.sum(name).alias(name) for name in (*ADDITIVE_COLUMNS, *extra_columns)]
    return [F.max("last_purchase_at").alias("last_purchase_at"), *sums]


def aggregate_totals(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate facts and previous totals; each product must be counted in only one row per key."""
    return df.groupBy(*keys).agg(*_total_aggregates("num_products"), *extra_aggs)


def latest_purchase_time(orders: DataFrame) -> Column:
    """Return the latest order timestamp as a scalar subquery, the reference time for recency."""
    return orders.agg(F.max(PURCHASED_AT)).scalar()


def rfm_columns(as_of: Column, days_between: DayCount = calendar_days) -> list[Column]:
    """Derive recency, frequency, monetary value and average order value from totals."""
    monetary = coalesce(col("cents") / 100, lit(0.0))
    return [
        days_between(col("last_purchase_at"), as_of).alias("recency"),
        col("orders").alias("frequency"),
        monetary.alias("monetary"),
        (monetary / col("orders")).alias("avg_order_value"),
    ]


def feature_columns(
    as_of: Column, days_between: DayCount = calendar_days
) -> list[Column]:
    """Derive the seven feature columns from totals; averages with no observations default to 0."""
    return [
        *rfm_columns(as_of, days_between),
        coalesce("num_products", lit(0)).alias("num_products"),
        coalesce(try_divide("score_sum", "scores"), lit(0.0)).alias("avg_review_score"),
        coalesce(try_divide("delay_sum", "deliveries"), lit(0.0)).alias(
            "delivery_diff"
        ),
    ]


def build_customer_features(
    facts: DataFrame,
    customer_orders: DataFrame,
    as_of: Column,
    days_between: DayCount = calendar_days,
) -> DataFrame:
    """Build one feature row for each customer with at least one order."""
    return (
        with_person(facts, customer_orders)
        .groupBy(CUSTOMER_KEY)
        .agg(*_total_aggregates(), count_distinct("product_id").alias("num_products"))
        .select(CUSTOMER_KEY, *feature_columns(as_of, days_between))
    )


def collect_quarter_ends(orders: DataFrame) -> list[date]:
    """Return the sorted end dates of the calendar quarters that contain an order."""
    quarter_ends = orders.select(quarter_end(col(PURCHASED_AT))).distinct()
    return sorted(row[0] for row in quarter_ends.collect())


def build_feature_snapshots(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    customer_orders: DataFrame,
    dates: Sequence[date],
) -> DataFrame:
    """Build point-in-time features from the orders, deliveries and reviews known as of each date.

    Each fact is assigned to the first snapshot date on which it is known. Only the totals per
    customer and date are carried forward, so the sources are read once for all snapshots.
    """
    snapshot_dates = [lit(day) for day in sorted(set(dates))]
    known_on = greatest("known_at", PURCHASED_AT).cast("date")
    null_date = lit(None).cast("date")
    effective_date = coalesce(
        *[when(col("known_on") <= day, day) for day in snapshot_dates], null_date
    )
    facts = union_by_name(
        [
            orders.select("order_id", *_order_columns()),
            orders.select(
                "order_id", *_delivery_columns(), col(DELIVERED_AT).alias("known_at")
            ).dropna(),
            _item_facts(items),
            _review_facts(reviews, col(ANSWERED_AT).alias("known_at")),
        ]
    )

    # Explode items into two rows: spend counts on its own date, the product on its first purchase.
    product_flags = when(col("product_id").isNull(), lit([False])).otherwise(
        lit([False, True])
    )
    is_product_row = col("for_product")
    increments = (
        facts.join(customer_orders, "order_id")
        .select(
            "*", known_on.alias("known_on"), explode(product_flags).alias("for_product")
        )
        .withColumns(
            {"booked_on": effective_date, "cents": when(~is_product_row, col("cents"))}
        )
        .groupBy(
            CUSTOMER_KEY,
            when(is_product_row, col("product_id")).alias("product"),
            when(~is_product_row, col("booked_on")).alias("own_date"),
        )
        .agg(F.min("booked_on").alias("booked_on"), *_total_aggregates())
        .withColumn("num_products", col("product").isNotNull().cast("int"))
    )
    customer_window = Window.partitionBy(CUSTOMER_KEY).orderBy("booked_on")
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = aggregate_totals(
        increments.filter(col("booked_on").isNotNull()), [CUSTOMER_KEY, "booked_on"]
    ).select(
        CUSTOMER_KEY,
        "booked_on",
        lead("booked_on").over(customer_window).alias("changed_on"),
        F.max("last_purchase_at").over(running_window).alias("last_purchase_at"),
        *[
            F.sum(name).over(running_window).alias(name)
            for name in (*ADDITIVE_COLUMNS, "num_products")
        ],
    )
    as_of = col("as_of")
    valid_to = col("changed_on")
    return (
        totals.withColumn("as_of", explode(array(*snapshot_dates, null_date)))
        .filter((col("booked_on") <= as_of) & (valid_to.isNull() | (as_of < valid_to)))
        .select("as_of", CUSTOMER_KEY, *feature_columns(as_of))
    )


def merge_totals(
    existing_totals: DataFrame | None, facts: DataFrame, new_pairs: DataFrame
) -> DataFrame:
    """Merge new facts into the existing totals and set ``change_type`` for each customer.

    ``new_pairs`` contains the customer-product pairs purchased for the first time.
    """
    input_dfs = [
        facts.withColumn("stored", lit(False)),
        new_pairs.select(CUSTOMER_KEY, lit(1).alias("num_products")),
    ]
    if existing_totals is not None:
        input_dfs.append(existing_totals.withColumn("stored", lit(True)))
    change_type = when(bool_and("stored"), "aged").when(bool_or("stored"), "updated")
    return aggregate_totals(
        union_by_name(input_dfs),
        [CUSTOMER_KEY],
        change_type.otherwise("inserted").alias("change_type"),
    )
