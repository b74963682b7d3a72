"""Helpers for writing a stream to stored tables in micro-batches.

Rows can arrive weeks late or be duplicated, with no bound on either. A watermark would drop late
rows or evict deduplication state, so these streams set none and keep their state in RocksDB,
where it is limited by disk rather than memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when

from basketry.operators.skew import hot_keys
from basketry.plans.run import Run
from basketry.session import apply_defaults, run_concurrently, shuffle_partitions
from basketry.sources.keyed_table import KeyedTable
from basketry.sources.schemas import TABLE_KEYS
from basketry.sources.store import Store

STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], None]


class StreamRun(Run):
    """A run that reads one source table as the streaming DataFrame ``arriving``."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        table: str,
        output: str | None,
        poll_seconds: int,
    ):
        super().__init__(spark, source, output)
        apply_defaults(spark, STATE_DEFAULTS)
        self.table = table
        self.arriving = self.shop.stream(table)
        self.poll_seconds = poll_seconds
        self._static_tables: list[DataFrame] = []

    def join(
        self, stream_df: DataFrame, static_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join to a cached static table partitioned by key, so only micro-batches are shuffled.

        Stateful streams run without adaptive query execution, so skew is handled by salting the
        streamed table's current hot keys and replicating their static rows for every salt value.
        """
        num_partitions = shuffle_partitions(self.spark)
        is_unique = TABLE_KEYS.get(self.table) == [key]
        is_hot = col(key).isin(
            [] if is_unique else hot_keys(self.shop[self.table], key)
        )
        num_salts = when(is_hot, num_partitions).otherwise(1)
        join_keys = [key, "salt"]
        replicated_df = static_df.withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        cached_df = (
            replicated_df.repartition(num_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
        self._static_tables.append(cached_df)
        salted_df = stream_df.withColumn(
            "salt", pmod(F.hash(*stream_df.columns), num_salts)
        )
        return salted_df.join(cached_df, join_keys, how).drop("salt")

    def drain(
        self,
        stream_df: DataFrame,
        store: Store,
        handler: BatchHandler,
        mode: str = "append",
    ) -> None:
        """Run the streaming query, passing each micro-batch to ``handler``.

        The checkpoint is kept inside the target store. After a restart, the last batch may be
        replayed with the same batch ID, so ``handler`` must be idempotent. If no data has ever
        arrived, it is called with one empty batch so that the output tables are still created.
        """
        polling_trigger = {"processingTime": f"{self.poll_seconds} seconds"}
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(handler)
            .option("checkpointLocation", store.folder.path_of("progress"))
            .trigger(
                **(polling_trigger if self.poll_seconds else {"availableNow": True})
            )
        )
        with ExitStack() as cleanup:
            for static_df in self._static_tables:
                cleanup.callback(static_df.unpersist)
            run_concurrently(
                self.spark, *(static_df.count for static_df in self._static_tables)
            )
            query = writer.start()
            cleanup.callback(query.stop)
            query.awaitTermination()
        if store.latest() is None:
            handler(self.spark.createDataFrame([], stream_df.schema), -1)

    def keep_current(
        self, name: str, totals_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregate's changed rows into a stored table and return the table.

        The rows hold running totals rather than increments, so the write is idempotent.
        """
        table = KeyedTable(self.store(name), keys)
        self.drain(
            totals_df,
            table.store,
            lambda updates_df, _: table.upsert(updates_df),
            mode="update",
        )
        return table.read()


def skip_if_committed(store: Store, rows: DataFrame, batch: int) -> bool:
    """Return whether this micro-batch is already committed; if so, consume and discard its rows."""
    latest_version = store.latest()
    if latest_version is None or latest_version.notes["batch"] != batch:
        return False
    # Spark commits streaming state only when the batch is consumed.
    rows.write.format("noop").mode("append").save()
    return True


def append_idempotently(store: Store, rows: DataFrame, batch: int) -> DataFrame:
    """Append a micro-batch to a store unless already committed, and return its stored rows."""
    if skip_if_committed(store, rows, batch):
        return store.read()
    with store.new_version(batch=batch) as version:
        return version.write(rows)
