"""Explicit schemas for the marketplace tables. Schemas are never inferred from the data."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()


def _build_schema(
    required: dict[str, DataType], optional: dict[str, DataType]
) -> StructType:
    columns = required | optional
    return StructType(
        [StructField(name, dtype, name in optional) for name, dtype in columns.items()]
    )


# The eight tables of a marketplace snapshot.
SOURCE_TABLES = {
    "shop_customers": _build_schema(
        required={"customer_id": TEXT},
        optional={
            "customer_unique_id": TEXT,
            "customer_zip_code_prefix": TEXT,
            "customer_city": TEXT,
            "customer_state": TEXT,
        },
    ),
    "shop_orders": _build_schema(
        required={
            "order_id": TEXT,
            "customer_id": TEXT,
            "order_status": TEXT,
            "order_purchase_timestamp": TIMESTAMP,
        },
        optional={
            "order_delivered_customer_date": TIMESTAMP,
            "order_estimated_delivery_date": TIMESTAMP,
        },
    ),
    "order_items": _build_schema(
        required={
            "order_id": TEXT,
            "order_item_id": BIGINT,
            "product_id": TEXT,
            "seller_id": TEXT,
        },
        optional={
            "shipping_limit_date": TIMESTAMP,
            "price": DOUBLE,
            "freight_value": DOUBLE,
        },
    ),
    "order_payments": _build_schema(
        required={"order_id": TEXT, "payment_sequential": BIGINT},
        optional={
            "payment_type": TEXT,
            "payment_installments": INT,
            "payment_value": DOUBLE,
        },
    ),
    "order_reviews": _build_schema(
        required={"review_id": TEXT, "order_id": TEXT},
        optional={
            "review_score": TEXT,
            "review_comment_title": TEXT,
            "review_comment_message": TEXT,
            "review_creation_date": TIMESTAMP,
            "review_answer_timestamp": TIMESTAMP,
        },
    ),
    "products": _build_schema(
        required={"product_id": TEXT},
        optional={
            "product_category_name": TEXT,
            "product_photos_qty": DOUBLE,
            "product_weight_g": DOUBLE,
            "product_length_cm": DOUBLE,
            "product_height_cm": DOUBLE,
            "product_width_cm": DOUBLE,
        },
    ),
    "sellers": _build_schema(
        required={"seller_id": TEXT},
        optional={
            "seller_zip_code_prefix": TEXT,
            "seller_city": TEXT,
            "seller_state": TEXT,
        },
    ),
    "category_translation": _build_schema(
        required={"product_category_name": TEXT},
        optional={"product_category_name_english": TEXT},
    ),
}

# Feeds that arrive after the snapshot: API requests to serve and raw files to ingest.
FEED_TABLES = {
    "api_requests": _build_schema(
        required={"request_id": BIGINT, "requested_at": TIMESTAMP, "endpoint": TEXT},
        optional={"customer_id": TEXT, "top_n": INT},
    ),
    "export_files": _build_schema(
        required={
            "file_id": BIGINT,
            "drop_id": BIGINT,
            "file_name": TEXT,
            "exported_at": TIMESTAMP,
        },
        optional={"file_text": TEXT},
    ),
}

SCHEMAS = SOURCE_TABLES | FEED_TABLES

# Every checkout gets a new customer_id; this column identifies the customer across orders.
CUSTOMER_KEY = "customer_unique_id"
PURCHASED_AT = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
REVIEW_MESSAGE = "review_comment_message"
ANSWERED_AT = "review_answer_timestamp"

# Deduplication keys: rows that match on these columns are duplicates.
ITEM_KEY = ["order_id", "order_item_id"]
REVIEW_KEY = ["review_id", "order_id"]
TABLE_KEYS = {table: schema.names[:1] for table, schema in SOURCE_TABLES.items()} | {
    "order_items": ITEM_KEY,
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": REVIEW_KEY,
}


class SourceError(ValueError):
    """Raised when a required source table or column is missing."""
