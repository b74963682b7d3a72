"""Tests for ingesting raw CSV directories and incoming files, checked against Python's CSV reader."""

import pytest
from hypothesis import strategies as st
from basketry.plans import exploration
from basketry.plans.features_sql import CUSTOMER_FEATURES, WEEKLY_FEATURES
from basketry.plans.purchases_sql import PURCHASE_INTERACTIONS
from basketry.sources.schemas import SOURCE_TABLES
from tests.odd_market import format_csv, generate_edge_case_tables
from tests.support import append_source_file, rows

CSV_FIELD_STRATEGY = st.text(alphabet='aé ,"\r\n\\😀', max_size=6)
CSV_FILE_STRATEGY = st.lists(
    st.lists(CSV_FIELD_STRATEGY, min_size=2, max_size=4), min_size=1, max_size=4
)


@pytest.fixture
def raw_folder(odd, tmp_path):
    """Write the edge-case tables as CSV files with reversed column order and one extra column."""
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for table, schema in SOURCE_TABLES.items():
        records = [[*reversed(row.values()), "x"] for row in odd.sql(f"FROM {table}")]
        csv_text = format_csv([*reversed(schema.names), "extra"], records)
        (raw_dir / f"{table}.csv").write_bytes(csv_text.encode())
    return raw_dir


def test_source_readiness_reports_missing_tables_and_columns(spark, tmp_path):
    append_source_file(tmp_path, "sellers", generate_edge_case_tables()["sellers"])
    categories_df = spark.createDataFrame([("casa",)], "product_category_name string")
    categories_df.write.parquet(str(tmp_path / "category_translation.parquet"))
    readiness = {
        row[0]: row[1:]
        for row in exploration.source_readiness(spark, tmp_path).collect()
    }
    assert readiness["sellers"] == (True, [], 3)
    assert readiness["category_translation"] == (
        True,
        ["product_category_name_english"],
        1,
    )
    assert readiness["products"] == (False, SOURCE_TABLES["products"].names, None)
