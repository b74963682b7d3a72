"""Fixtures for the sample corpus."""

import duckdb
import pyarrow as pa
import pytest


@pytest.fixture(scope="session")
def corpus(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def corpus_sql(corpus):
    """Yield a function that runs a DuckDB query on the sample corpus and returns rows as dicts."""
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "embeddings"):
            connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        yield lambda query: pa.table(connection.sql(query)).to_pylist()
