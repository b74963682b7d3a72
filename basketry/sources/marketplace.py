"""Batch and streaming readers for the marketplace's Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketry.session import SKEW_DEFAULTS, apply_defaults, run_concurrently
from basketry.sources.files import Folder
from basketry.sources.schemas import SCHEMAS, SOURCE_TABLES, SourceError

# Approximate input size of each micro-batch when processing a backlog.
MICRO_BATCH_BYTES = 16 * 1024**3


class Marketplace(Mapping[str, DataFrame]):
    """A source directory with one Parquet file or directory, ``<table>.parquet``, per table.

    Any table can be looked up by name; iteration covers only the eight snapshot tables.
    """

    def __init__(self, spark: SparkSession, path: str):
        apply_defaults(spark, SKEW_DEFAULTS)
        self.spark = spark
        self.folder = Folder(spark, path)

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)

    def stream(self, table: str) -> DataFrame:
        """Read the table's files as a stream, in arrival order."""
        # The file stream source rejects a path to a single file, but accepts a glob matching it.
        pattern = self.folder.path_of(f"{{{table}}}.parquet")
        reader = self.spark.readStream.schema(SCHEMAS[table])
        return reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES).parquet(pattern)

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.folder.has(f"{table}.parquet")

    def missing_columns(self) -> dict[str, list[str]]:
        """Return the declared columns missing from each source table (all, if it is absent)."""

        def find_missing(table: str) -> list[str]:
            actual_columns = (
                self.spark.read.parquet(self._path(table)).columns
                if self.has(table)
                else []
            )
            return [name for name in SCHEMAS[table].names if name not in actual_columns]

        missing = run_concurrently(
            self.spark, *(partial(find_missing, table) for table in SOURCE_TABLES)
        )
        return dict(zip(SOURCE_TABLES, missing))

    def validate(self) -> None:
        """Raise ``SourceError`` listing any missing source tables and columns."""
        errors = [
            (
                f"{table} lacks {', '.join(columns)}"
                if self.has(table)
                else f"{table} is missing"
            )
            for table, columns in self.missing_columns().items()
            if columns
        ]
        if errors:
            raise SourceError(
                f"Incomplete sources in {self.folder.path}: {'; '.join(errors)}"
            )

    def fingerprint(self) -> str:
        """Hash the source files' paths, sizes and modification times without reading contents."""
        return self.folder.fingerprint(f"{table}.parquet" for table in SOURCE_TABLES)

    def _path(self, table: str) -> str:
        return self.folder.path_of(f"{table}.parquet")
