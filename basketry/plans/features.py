"""Customer feature jobs: full builds, quarterly snapshots and the weekly incremental refresh."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketry.frames import union_by_name
from basketry.functions.dates import calendar_days, elapsed_days
from basketry.operators import features
from basketry.operators.joined_orders import joined_order_facts
from basketry.operators.purchases import INTERACTION_KEY, join_orders_to_customers
from basketry.operators.scaling import Scaling
from basketry.plans.run import Run, load_customer_orders, stage
from basketry.session import materialize
from basketry.sources.marketplace import Marketplace
from basketry.sources.raw_csv import read_csv, write_csv
from basketry.sources.schemas import ITEM_KEY, CUSTOMER_KEY, PURCHASED_AT, REVIEW_KEY
from basketry.sources.store import Store, Version

FEATURE_STORE = "customer_features"
REFRESH_STORE = "refreshed_features"

_LEDGER_KEYS = {"orders": ["order_id"], "items": ITEM_KEY, "reviews": REVIEW_KEY}

log = logging.getLogger(__name__)


def load_customer_features(shop: Marketplace) -> DataFrame:
    """Compute the seven features per customer from the source tables, without double counting."""
    orders = shop["shop_orders"]
    facts_df = features.build_order_facts(
        orders, shop["order_items"], shop["order_reviews"]
    )
    as_of = features.latest_purchase_time(orders)
    return features.build_customer_features(facts_df, load_customer_orders(shop), as_of)


@stage(FEATURE_STORE)
def purchase_features(shop: Marketplace, version: Version) -> None:
    """Write the seven customer features, computed without double counting."""
    version.write(load_customer_features(shop))


def _build_features_from_joined_rows(
    shop: Marketplace, payments: DataFrame | None, days: features.DayCount
) -> DataFrame:
    orders = shop["shop_orders"]
    facts_df = joined_order_facts(
        orders, shop["order_items"], shop["order_reviews"], payments, days
    )
    as_of = features.latest_purchase_time(orders)
    return features.build_customer_features(
        facts_df, load_customer_orders(shop), as_of, days
    )


@stage("weekly_features")
def weekly_features(shop: Marketplace, version: Version) -> None:
    """Write the seven features over orders joined to items and reviews, using elapsed days."""
    version.write(_build_features_from_joined_rows(shop, None, elapsed_days))


def customer_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return each customer's RFM, product diversity, review and delivery features."""
    return Run(spark, source, output).build(purchase_features).read()


def weekly_customer_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return the weekly features, which are weighted by the item-review join fan-out."""
    return Run(spark, source, output).build(weekly_features).read()


def notebook_customer_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export to CSV and return the features over fully joined order rows, including payments.

    Spend is intentionally inflated by join fan-out to reproduce figures computed the same way.
    """
    run = Run(spark, source, output)
    features_df = _build_features_from_joined_rows(
        run.shop, run.shop["order_payments"], calendar_days
    )
    return export_csv(run.store("notebook_features"), features_df)


def export_csv(store: Store, df: DataFrame) -> DataFrame:
    """Write a customer table as CSV to a new store version, then read it back and return it."""
    with store.new_version() as version:
        path = version.folder.path_of("customer_features.csv")
        write_csv(df, path)
    # Customer IDs are never null, so any null is an empty string lost in the CSV round trip.
    return read_csv(store.spark, path, df.schema).fillna({CUSTOMER_KEY: ""})


@stage("feature_scaling", needs=(purchase_features,))
def feature_scaling(shop: Marketplace, version: Version, stored: Version) -> None:
    """Write the standardised features and a validation report."""
    features_df = stored.read()
    scaler = Scaling.fit(features_df, features.PURCHASE_FEATURES)
    scaled_df = features_df.select(CUSTOMER_KEY, *scaler.columns())
    version.write_all({"scaled": scaled_df, "report": scaler.report(features_df)})
    log.info("Scaling report: %s", version.folder.path_of("report"))


def scaled_customer_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Standardise the seven features so that they have equal weight in clustering."""
    return Run(spark, source, output).build(feature_scaling).read("scaled")


def feature_scaling_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report each feature's null count before scaling and its mean and standard deviation after."""
    return Run(spark, source, output).finish(feature_scaling).read("report")


def read_snapshots(store: Store) -> DataFrame:
    """Read all stored snapshots, using the latest version of each snapshot date."""
    snapshot_dfs, seen_dates = [], set()
    for version in store.versions():
        dates = sorted(set(version.notes["dates"]) - seen_dates)
        seen_dates.update(dates)
        if dates or not snapshot_dfs:
            is_current = col("as_of").isin(*map(date.fromisoformat, dates))
            snapshot_dfs.append(version.read().filter(is_current))
    return union_by_name(snapshot_dfs)


def customer_feature_snapshots(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Write point-in-time features for ``dates`` (default: quarter ends); return all snapshots."""
    run = Run(spark, source, output)
    shop = run.shop
    store = run.store("feature_snapshots")
    orders = shop["shop_orders"]
    dates = dates or features.collect_quarter_ends(orders)
    snapshots_df = features.build_feature_snapshots(
        orders,
        shop["order_items"],
        shop["order_reviews"],
        load_customer_orders(shop),
        dates,
    )
    with store.new_version(dates=[day.isoformat() for day in dates]) as version:
        version.write(snapshots_df, partition_by="as_of")
    return read_snapshots(store).select(*snapshots_df.columns)


def merge_new_orders(store: Store, orders: DataFrame, shop: Marketplace) -> DataFrame:
    """Incrementally merge unprocessed ``orders``, items and reviews into the stored features.

    Each version also stores the running totals behind the features and appends to ledgers of
    customer-product pairs and processed order, item and review keys, so each record counts exactly
    once even if it arrives late. Rows are deferred until their order has a matching customer.
    """
    previous = store.latest()
    if previous and not _LEDGER_KEYS.keys() <= previous.schemas.keys():
        raise ValueError(
            f"{store.folder.path} lacks a ledger; refresh into a new output folder."
        )
    order_customers_df = materialize(
        join_orders_to_customers(orders, shop["shop_customers"]).select(
            "order_id", CUSTOMER_KEY
        )
    )
    source_dfs = {
        "orders": orders,
        "items": shop["order_items"],
        "reviews": shop["order_reviews"],
    }
    new_dfs = {
        part: materialize(
            store.unseen(df, part, _LEDGER_KEYS[part]).join(
                order_customers_df, "order_id", "semi"
            )
        )
        for part, df in source_dfs.items()
    }
    timestamp_dfs = [
        orders.select(PURCHASED_AT),
        *([previous.read("latest")] if previous else []),
    ]
    latest_df = union_by_name(timestamp_dfs).agg(
        F.max(PURCHASED_AT).alias(PURCHASED_AT)
    )
    is_as_of_unchanged = (
        previous and latest_df.first() == previous.read("latest").first()
    )
    if is_as_of_unchanged and all(df.isEmpty() for df in new_dfs.values()):
        return previous.read()

    facts_df = materialize(
        features.with_person(features.build_order_facts(**new_dfs), order_customers_df)
    )
    new_pairs_df = store.unseen(
        facts_df.select(*INTERACTION_KEY).dropna().distinct(), "pairs", INTERACTION_KEY
    )
    with store.new_version() as version:
        ledgers = {
            part: df.select(*_LEDGER_KEYS[part]).distinct()
            for part, df in new_dfs.items()
        }
        version.write_all(ledgers | {"pairs": new_pairs_df, "latest": latest_df})
        previous_totals_df = previous.read("totals") if previous else None
        merged_df = features.merge_totals(
            previous_totals_df, facts_df, version.read("pairs")
        )
        totals_df = version.write(merged_df, "totals")
        as_of = features.latest_purchase_time(version.read("latest"))
        return version.write(
            totals_df.select(
                CUSTOMER_KEY, *features.feature_columns(as_of), "change_type"
            )
        )


def refresh_customer_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update the stored features with orders, items and reviews added since the last refresh."""
    run = Run(spark, source, output)
    return merge_new_orders(run.store(REFRESH_STORE), run.shop["shop_orders"], run.shop)
