"""Queries that run each operator on a directory of tables with the project's standard settings.

The directory holds ``documents``, ``labels``, ``embeddings`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    transform,
    zeroifnull,
)

from basketry.llm import secret_scan, sharding
from basketry.llm.chat_template import Template
from basketry.llm.embedding_duplicates import find_duplicate_embeddings
from basketry.llm.language_id import LanguageModel
from basketry.llm.mixing import cycling_weights, mix_sources
from basketry.llm.near_duplicates import find_duplicate_clusters
from basketry.llm.packing import pack_sequences
from basketry.llm.quality_classifier import QualityModel
from basketry.llm.quality_rules import evaluate_quality
from basketry.llm.words import word_count
from basketry.session import (
    SKEW_DEFAULTS,
    apply_defaults,
    materialize,
    new_scratch_path,
    repartition_small_scan,
)
from basketry.sources.store import Store

SHARDS = 24
FOLDS = 5
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Apply the session's skew defaults and read one Parquet table from ``source``."""
    apply_defaults(spark, SKEW_DEFAULTS)
    return spark.read.parquet(f"{str(source).rstrip('/')}/{table}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set that is excluded from training."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def shard_documents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    num_shards: int = SHARDS,
) -> DataFrame:
    """Write size-balanced shards, then read back each document's location and checksum."""
    store = Store(spark, f"{output or new_scratch_path(spark, 'run')}/document_shards")
    version = sharding.write_shards(
        read_table(spark, source, "documents"), store, num_shards
    )
    return version.read().select(
        "doc_id",
        (zeroifnull(octet_length("text")).cast("bigint") + sharding.ID_BYTES).alias(
            "size"
        ),
        crc32("text").alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def pack_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pack the words of all documents into sequences of length 512, 1,024, 2,048 or 4,096."""
    return pack_sequences(read_table(spark, source, "documents"))


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return find_duplicate_clusters(
        repartition_small_scan(read_table(spark, source, "documents"))
    )


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's same-label matches (cosine threshold 0.98) and connected component."""
    return find_duplicate_embeddings(read_table(spark, source, "embeddings"))


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of known-kind spans, and all spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return array_size(matches).cast("bigint").alias(f"n_{kind}")

    known_secrets = F.filter(
        "secrets", lambda secret: secret["kind"] != secret_scan.RANDOM
    )
    docs = read_table(spark, source, "documents")
    return secret_scan.find_secrets(docs, whole_matches=True).select(
        "doc_id",
        *map(count_secrets, secret_scan.PATTERNS),
        sha2(format_spans(known_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(secret_scan.RANDOM),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language with a model fitted on the training split."""
    docs = read_table(spark, source, "documents")
    prediction = LanguageModel.fit(docs.filter(~is_held_out())).identify("text")
    return (
        repartition_small_scan(docs)
        .select("doc_id", is_held_out().alias("held_out"), prediction.alias("answer"))
        .select(
            "doc_id", "held_out", col("answer.lang").alias("lang_pred"), "answer.score"
        )
    )


def mix_documents(spark: SparkSession, source: str) -> DataFrame:
    """Count the words sampled per document, with source weights cycling 1, 2, 3 in source order."""
    docs = read_table(spark, source, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix = mix_sources(doc_sizes, col("size"), cycling_weights)
    sources = broadcast(mix.sources.withColumnRenamed("source", "name"))
    copies = array_size("drawn_for")
    return mix.draws.join(sources, col("source").eqNullSafe(col("name"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * copies).alias("taken"),
        copies.alias("copies"),
    )


def document_quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's quality, using the training split's good labels as positives."""
    docs = read_table(spark, source, "documents")
    positives = read_table(spark, source, "labels").filter(
        (col("quality") == 1) & ~is_held_out()
    )
    score = QualityModel.fit(
        repartition_small_scan(docs).filter(~is_held_out()), positives
    ).score("text")
    return (
        repartition_small_scan(docs)
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= QUALITY_THRESHOLD).cast("int"))
    )


def document_quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    quality_df = evaluate_quality(
        repartition_small_scan(read_table(spark, source, "documents"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def compute_chat_digests(
    chats: DataFrame, template: Template = Template()
) -> DataFrame:
    """Hash the turns and loss-target text parsed from ``formatted`` for each ``conv_id``."""
    formatted = col("formatted")
    lines = transform("turns", lambda x: concat_ws("\n", x["role"], x["text"], lit("")))
    return chats.select(
        "conv_id",
        template.read_turns(formatted).alias("turns"),
        array_join(template.learnt_texts(formatted), "").alias("learnt"),
        length(formatted["text"]).cast("bigint").alias("formatted_chars"),
        "layout",
    ).select(
        "conv_id",
        array_size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learnt").cast("bigint").alias("loss_chars"),
        sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
        "layout",
    )
