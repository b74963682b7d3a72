"""Table profiling: shapes, null counts, cardinality and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    posexplode,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
)
from pyspark.sql.types import StringType, StructField

from basketry.frames import create_literal_df, union_by_name
from basketry.sources.schemas import REVIEW_MESSAGE, CUSTOMER_KEY, PURCHASED_AT

Tables = Mapping[str, DataFrame]

# Child table, key column and parent table of each foreign key in the source tables.
FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "shop_customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_payments", "order_id", "shop_orders"),
    ("order_reviews", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("products", "product_category_name", "category_translation"),
)

# Source table and ID column of each entity to count.
ENTITIES = {
    "customers": ("shop_customers", CUSTOMER_KEY),
    "orders": ("shop_orders", "order_id"),
    "products": ("products", "product_id"),
    "sellers": ("sellers", "seller_id"),
}

# A Theta sketch of the 2**16 smallest hashes has 0.4% standard error and is order-independent.
_SKETCH_BITS = 16


def _count_nulls(column: str) -> Column:
    return count("*") - count(column)


def profile_table_shapes(tables: Tables) -> DataFrame:
    """Count the rows, columns and null cells of each table."""
    shapes = union_by_name(
        table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
            sum(map(_count_nulls, table.columns)).alias("null_cells"),
        )
        for name, table in tables.items()
    )
    cell_count = col("row_count") * col("column_count")
    return shapes.withColumn(
        "pct_missing", try_divide(col("null_cells") * 100, cell_count)
    )


def profile_column_volumes(tables: Tables) -> DataFrame:
    """Count rows, nulls and characters per column, for reconciling a copy with its source."""

    def build_metrics(column: StructField) -> Column:
        char_count = lit(None).cast("bigint")
        if isinstance(column.dataType, StringType):
            char_count = coalesce(F.sum(length(column.name)), lit(0))
        return struct(
            lit(column.name).alias("column_name"),
            count("*").alias("row_count"),
            _count_nulls(column.name).alias("null_count"),
            char_count.alias("text_chars"),
        )

    return union_by_name(
        table.agg(array(*map(build_metrics, table.schema)).alias("columns")).select(
            lit(name).alias("table_name"), inline("columns")
        )
        for name, table in tables.items()
    )


def compute_column_profile(tables: Tables) -> DataFrame:
    """Return the data type, null count and exact distinct count of each column.

    All cells share one aggregation by column and value, so frequent values are combined map-side
    before the shuffle and each table is scanned once.
    """
    column_metadata, unpivoted_dfs = [], []
    for name, table in tables.items():
        column_offset = len(column_metadata)
        for position, (column, dtype) in enumerate(table.dtypes, start=1):
            column_metadata.append(
                (
                    len(column_metadata),
                    name,
                    column,
                    position,
                    dtype.removesuffix("_ntz"),
                )
            )
        # Adding zero normalises -0.0 to 0.0, so equal numbers cast to the same string.
        values = [
            col(c) + 0.0 if dtype == "double" else col(c) for c, dtype in table.dtypes
        ]
        exploded = table.select(
            posexplode(array(*[value.cast("string") for value in values]))
        )
        unpivoted_dfs.append(
            exploded.select((col("pos") + column_offset).alias("column_id"), "col")
        )

    counts = (
        union_by_name(unpivoted_dfs)
        .groupBy("column_id", "col")
        .count()
        .groupBy("column_id")
        .agg(
            F.sum(when(col("col").isNull(), col("count"))).alias("null_count"),
            count("col").alias("distinct_count"),
        )
    )
    metadata_df = create_literal_df(
        counts.sparkSession,
        column_metadata,
        "column_id int, table_name string, column_name string, column_position int,"
        " data_type string",
    )
    return metadata_df.join(counts, "column_id", "left").drop("column_id").fillna(0)


def check_referential_integrity(tables: Tables) -> DataFrame:
    """Report null keys, orphan rows, unreferenced parents and maximum fan-out per foreign key.

    Child and parent keys are unioned and aggregated instead of joined, so a skewed key shuffles
    only one row per task.
    """

    def select_keys(link_id: int, table: str, column: str, is_child: bool) -> DataFrame:
        return tables[table].select(
            lit(link_id).alias("link_id"),
            col(column).alias("key"),
            lit(is_child).alias("child"),
        )

    key_dfs = []
    for link_id, (child, column, parent) in enumerate(FOREIGN_KEYS):
        key_dfs += [
            select_keys(link_id, child, column, True),
            select_keys(link_id, parent, column, False),
        ]

    has_key = col("key").isNotNull()
    child_count = col("children")
    parent_count = col("parents")
    counts = (
        union_by_name(key_dfs)
        .groupBy("link_id", "key")
        .agg(
            count_if("child").alias("children"),
            count_if(~col("child")).alias("parents"),
        )
        .groupBy("link_id")
        .agg(
            F.sum(child_count).alias("child_rows"),
            F.sum(when(~has_key, child_count)).alias("null_keys"),
            F.sum(when(has_key & (parent_count == 0), child_count)).alias(
                "orphan_rows"
            ),
            F.sum(when(~has_key | (child_count == 0), parent_count)).alias(
                "unused_parents"
            ),
            F.max(when(has_key, child_count)).alias("max_children"),
        )
    )
    foreign_key_names = enumerate(
        f"{child}.{column}" for child, column, _ in FOREIGN_KEYS
    )
    foreign_keys_df = create_literal_df(
        counts.sparkSession, foreign_key_names, "link_id int, link string"
    )
    return foreign_keys_df.join(counts, "link_id", "left").drop("link_id").fillna(0)


def compute_summary_metrics(tables: Tables) -> DataFrame:
    """Return one row with distinct entity counts, the order date range and review text coverage."""
    order_date = col(PURCHASED_AT).cast("date")
    metrics = union_by_name(
        [
            *(
                tables[table].agg(count_distinct(column).alias(f"unique_{entity}"))
                for entity, (table, column) in ENTITIES.items()
            ),
            tables["shop_orders"].agg(
                F.min(order_date).alias("first_order_date"),
                F.max(order_date).alias("last_order_date"),
            ),
            tables["order_reviews"].agg(
                count("*").alias("reviews"),
                count(REVIEW_MESSAGE).alias("reviews_with_text"),
                try_divide(count(REVIEW_MESSAGE) * 100, count("*")).alias("text_pct"),
            ),
        ]
    )
    return metrics.agg(*[F.max(name).alias(name) for name in metrics.columns])


def estimate_entity_counts(tables: Tables) -> DataFrame:
    """Return row and approximate distinct ID counts per entity; only sketches are shuffled."""
    return union_by_name(
        tables[table].agg(
            lit(entity).alias("entity"),
            count("*").alias("row_count"),
            theta_sketch_estimate(theta_sketch_agg(column, _SKETCH_BITS)).alias(
                "estimate"
            ),
        )
        for entity, (table, column) in ENTITIES.items()
    )
