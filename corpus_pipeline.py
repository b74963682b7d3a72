"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the source table directory. Its
result is stored before the next stage starts, so executor loss recomputes at most one stage.
See the operators' docstrings for how null, blank, very long and duplicate texts are handled. Extra
columns pass through all stages but the last, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from basketry.llm.columns import unique_column_name
from basketry.llm.mixing import cycling_weights, mix_sources
from basketry.llm.near_duplicates import drop_near_duplicates
from basketry.llm.packing import pack_sequences
from basketry.llm.quality_rules import drop_low_quality
from basketry.llm.queries import read_table
from basketry.llm.secret_scan import redact_secrets
from basketry.llm.words import word_count
from basketry.session import (
    SKEW_DEFAULTS,
    apply_defaults,
    new_scratch_path,
    repartition_small_scan,
)
from basketry.sources.store import Store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all null and blank documents."""
    return drop_low_quality(repartition_small_scan(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    apply_defaults(spark, SKEW_DEFAULTS)
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``."""
    redacted_df = redact_secrets(docs)
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times so word counts per source follow weights 1, 2, 3, 1, ..."""
    drawn_for_col = unique_column_name(docs, "drawn_for")
    return (
        mix_sources(docs, word_count("text"), cycling_weights, name=drawn_for_col)
        .documents()
        .drop(drawn_for_col)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every copy of every document into sequences of 512 to 4,096 words."""
    return pack_sequences(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, store each result under ``output``, and return sequences."""
    output_dir = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = Store(spark, f"{output_dir}/{name}").replace(stage(spark, docs, sf_dir))
    return docs
