"""Streaming ingestion of export files. Each store's ledger ensures a file is loaded only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from basketry.frames import union_by_name
from basketry.operators.order_versions import ORDER_COLUMNS
from basketry.plans.ingestion import (
    QUARANTINE,
    load_files,
    merge_order_files,
    order_table,
)
from basketry.sources.schemas import SOURCE_TABLES
from basketry.sources.store import LEDGER_PART
from basketry.streaming.micro_batches import StreamRun


def stream_export_ingest(
    spark: SparkSession, source: str, output: str | None = None, poll_seconds: int = 0
) -> DataFrame:
    """Append incoming files to the typed tables and return file and record counts per table."""
    run = StreamRun(spark, source, "export_files", output, poll_seconds)
    store = run.store("exports")
    run.drain(run.arriving, store, lambda files_df, _: load_files(store, files_df))

    def read_tagged_rows(part: str, table_name: Column, kind: str) -> DataFrame:
        part_df = store.read_appended(part)
        return part_df.select(table_name.alias("table_name"), lit(kind).alias("kind"))

    tagged_df = union_by_name(
        [
            read_tagged_rows(LEDGER_PART, col("table_name"), "files"),
            *(read_tagged_rows(table, lit(table), "loaded") for table in SOURCE_TABLES),
            read_tagged_rows(QUARANTINE, col("table_name"), "rejected"),
        ]
    )
    kinds = ("files", "loaded", "rejected")
    count_exprs = [count_if(col("kind") == kind).alias(kind) for kind in kinds]
    return tagged_df.groupBy("table_name").agg(*count_exprs)


def stream_order_upserts(
    spark: SparkSession, source: str, output: str | None = None, poll_seconds: int = 0
) -> DataFrame:
    """Upsert into the order table from files that may arrive out of order."""
    run = StreamRun(spark, source, "export_files", output, poll_seconds)
    table = order_table(run)
    run.drain(
        run.arriving,
        table.store,
        lambda files_df, _: merge_order_files(table, files_df),
    )
    return table.read().select(*ORDER_COLUMNS, "source_file_id")
