"""Attribute streaming rows to customers, handling late-arriving orders and customers.

Rows with no matching customer yet are buffered in the table's store and retried in every
micro-batch. A new orders or customers file triggers a batch even if the stream has no new rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from basketry.frames import union_by_name
from basketry.operators.skew import hot_keys
from basketry.plans.run import load_customer_orders
from basketry.session import materialize, shuffle_partitions
from basketry.sources.keyed_table import KeyedTable
from basketry.sources.marketplace import Marketplace
from basketry.sources.schemas import CUSTOMER_KEY
from basketry.streaming.micro_batches import StreamRun, skip_if_committed

PENDING_PART = "waiting"

_CUSTOMER_LOOKUP_TABLES = ("shop_orders", "shop_customers")

Transform = Callable[[DataFrame], DataFrame]


class OrderCustomerCache:
    """A cached order-to-customer lookup, refreshed when the orders or customers files change."""

    def __init__(self, shop: Marketplace):
        self.shop = shop
        self._files: str | None = None
        self._cached: DataFrame | None = None

    def with_person(self, rows: DataFrame) -> DataFrame:
        """Add the customer key, which is null for rows with no match yet.

        Rows with an order id that is a hot key in this batch use a broadcast join to avoid a skewed
        shuffle. There are at most a few thousand such orders, so the broadcast stays small.
        """
        lookup = self._current()
        hot_order_ids = hot_keys(rows, "order_id")
        if not hot_order_ids:
            return rows.join(lookup, "order_id", "left")
        is_hot = col("order_id").isin(hot_order_ids).eqNullSafe(True)
        hot_rows = rows.filter(is_hot).join(
            broadcast(lookup.filter(is_hot)), "order_id", "left"
        )
        return rows.filter(~is_hot).join(lookup, "order_id", "left").union(hot_rows)

    def close(self) -> None:
        """Unpersist the cached lookup."""
        if self._cached is not None:
            self._cached.unpersist()
            self._cached = None

    def _current(self) -> DataFrame:
        fingerprint = self.shop.folder.fingerprint(
            f"{table}.parquet" for table in _CUSTOMER_LOOKUP_TABLES
        )
        if self._cached is None or fingerprint != self._files:
            self.close()
            lookup = load_customer_orders(self.shop).select("order_id", CUSTOMER_KEY)
            partitioned = lookup.repartition(
                shuffle_partitions(self.shop.spark), "order_id"
            )
            self._files, self._cached = (
                fingerprint,
                partitioned.sortWithinPartitions("order_id").persist(),
            )
        return self._cached


def upsert_by_customer(
    run: StreamRun, stream: DataFrame, table: KeyedTable, build_updates: Transform
) -> None:
    """Apply ``build_updates`` to each batch's rows that match a customer, and upsert the result.

    The updates, pending rows and batch id are committed atomically in one version, so each input
    row is applied exactly once, even if the job is interrupted.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if skip_if_committed(table.store, batch_df, batch_id):
            return
        latest = table.store.latest()
        unprocessed = (
            union_by_name([latest.read(PENDING_PART), batch_df]) if latest else batch_df
        )
        enriched = materialize(
            customer_cache.with_person(
                materialize(unprocessed.dropna(subset="order_id"))
            )
        )
        pending = enriched.filter(col(CUSTOMER_KEY).isNull()).drop(CUSTOMER_KEY)
        table.upsert(
            build_updates(enriched.dropna(subset=CUSTOMER_KEY)),
            {PENDING_PART: pending},
            batch=batch_id,
        )

    trigger_streams = [
        run.shop.stream(name).select().filter(lit(False))
        for name in _CUSTOMER_LOOKUP_TABLES
    ]
    with closing(OrderCustomerCache(run.shop)) as customer_cache:
        run.drain(union_by_name([stream, *trigger_streams]), table.store, process_batch)


def accumulate_by_customer(
    run: StreamRun,
    name: str,
    stream: DataFrame,
    keys: Sequence[str],
    aggregate: Transform,
) -> DataFrame:
    """Add each batch's per-key aggregates to the running totals in ``name``, and return those."""
    table = KeyedTable(run.store(name), keys)

    def merge_totals(rows: DataFrame) -> DataFrame:
        batch_totals = aggregate(rows)
        stored_totals = table.read(touched_by=rows)
        if stored_totals is None:
            return batch_totals
        join_condition = [
            col(f"stored.{key}").eqNullSafe(col(f"added.{key}")) for key in keys
        ]
        prev_totals = stored_totals.alias("stored").join(
            batch_totals.alias("added"), join_condition, "left_semi"
        )
        sum_exprs = [
            F.sum(column).alias(column)
            for column in batch_totals.columns
            if column not in keys
        ]
        return union_by_name([prev_totals, batch_totals]).groupBy(*keys).agg(*sum_exprs)

    upsert_by_customer(run, stream, table, merge_totals)
    return table.read()
