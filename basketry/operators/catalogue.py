"""Product catalogue transformations: category translation, encoding and content vectors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, row_number

from basketry.operators.scaling import Scaling
from basketry.session import materialize

UNKNOWN = "unknown"
ENGLISH_NAME = "product_category_name_english"

# Maps each content feature to its source column.
CONTENT_FEATURES = {
    "category": "category_code",
    "weight": "product_weight_g",
    "length": "product_length_cm",
    "height": "product_height_cm",
    "width": "product_width_cm",
    "photos": "product_photos_qty",
}
VECTOR_COLUMNS = [f"{name}_z" for name in CONTENT_FEATURES]


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Join the English category name and copy it to ``category``, defaulting to 'unknown'."""
    translated = products.join(translation, "product_category_name", "left")
    return translated.withColumn("category", coalesce(ENGLISH_NAME, lit(UNKNOWN)))


def encode_categories(catalogue: DataFrame) -> DataFrame:
    """Assign each category in use a zero-based code in code point order, and count its products.

    The unpartitioned window sorts at most one row more than the translation table has.
    """
    code = row_number().over(Window.orderBy("category")) - 1
    category_counts = catalogue.groupBy("category").agg(
        count("*").alias("product_count")
    )
    return category_counts.select(
        "category", code.alias("category_code"), "product_count"
    )


def product_vectors(catalogue: DataFrame) -> DataFrame:
    """Return each product's category and six content features, standardised over the catalogue."""
    # Safe to broadcast: there is one row per translated category, regardless of product count.
    encoded = catalogue.join(broadcast(encode_categories(catalogue)), "category")
    encoded = materialize(
        encoded.select("product_id", "category", *CONTENT_FEATURES.values())
    )
    scaling = Scaling.fit(encoded, list(CONTENT_FEATURES.values()))
    scaled = encoded.select("product_id", "category", *scaling.columns())
    return scaled.toDF("product_id", "category", *VECTOR_COLUMNS)


def with_category(
    df: DataFrame, vectors: DataFrame, product_col: str = "product_id"
) -> DataFrame:
    """Add ``category`` by joining on ``product_col``; uncatalogued products get 'unknown'."""
    categories = vectors.select(col("product_id").alias(product_col), "category")
    return df.join(categories, product_col, "left").fillna({"category": UNKNOWN})
