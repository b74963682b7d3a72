"""Helpers for building test datasets and comparing job results."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from basketry.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Market:
    """A test dataset's source directory and the output directory where tests share stage results."""

    source: str
    output: str

    def table(self, query: str) -> pa.Table:
        """Run a DuckDB query over the source tables and return an Arrow table."""
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                path = Path(self.source, f"{name}.parquet")
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
            return pa.table(connection.sql(query))

    def sql(self, query: str) -> list[dict]:
        """Run a query with ``table`` and return the rows as dicts."""
        return self.table(query).to_pylist()


def append_source_file(
    source_dir: Path | str, table: str, records: Iterable[Sequence]
) -> None:
    """Atomically add a Parquet file to a source table, so streams never read a partial file."""
    schema = to_arrow_schema(SCHEMAS[table])
    path = Path(source_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    row_dicts = [dict(zip(schema.names, record)) for record in records]
    part_number = len(list(path.iterdir()))
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), path / "_pending")
    (path / "_pending").rename(path / f"part-{part_number}.parquet")


def make_market(base_dir: Path, tables: dict[str, list]) -> Market:
    """Create a marketplace dataset from the given rows; omitted tables are empty."""
    for name in SCHEMAS:
        append_source_file(base_dir / "source", name, tables.get(name, []))
    return Market(str(base_dir / "source"), str(base_dir / "output"))


def rows(frame: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return frame.toArrow().to_pylist()


def group_records(
    records: Iterable[dict], key: str, order_by: str = "rank"
) -> dict[object, list[dict]]:
    """Group records by ``key``, sorted by ``order_by``; missing keys map to an empty list."""
    groups = defaultdict(list)
    for record in sorted(records, key=lambda record: record[order_by]):
        groups[record[key]].append(record)
    return groups


def standardise_columns(records: list[dict], columns: Sequence[str]) -> np.ndarray:
    """Scale the given columns to zero mean and unit population standard deviation."""
    values = np.array(
        [[record[name] for name in columns] for record in records], dtype=float
    )
    stddevs = values.std(axis=0)
    return (values - values.mean(axis=0)) / np.where(stddevs > 0, stddevs, np.inf)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    return left == right


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""

    def sort_records(records: list[dict]) -> list[dict]:
        def sort_key(record: dict) -> tuple:
            values = [record[name] for name in sorted(record)]
            non_floats = [
                str(value) for value in values if not isinstance(value, float)
            ]
            return non_floats, [
                round(value, 6) for value in values if isinstance(value, float)
            ]

        return sorted(records, key=sort_key)

    actual_rows = rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual_rows) == len(expected)
    for left, right in zip(sort_records(actual_rows), sort_records(expected)):
        assert left.keys() == right.keys()
        assert all(
            _is_close(left[name], right[name]) for name in left
        ), f"{left} != {right}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def physical_plan(frame: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
