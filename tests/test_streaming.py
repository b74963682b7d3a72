"""Streaming jobs converge to the batch result regardless of arrival order or restarts."""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from basketry.plans.purchases_sql import INTERACTION_MATRIX
from basketry.plans.sentiment import merge_sentiment_features
from basketry.streaming import (
    aggregates,
    aggregates_sql,
    attribution,
    exports,
    micro_batches,
    recommendations,
)
from basketry.streaming.recommendations_sql import CURRENT_CONTENT_RECOMMENDATIONS
from tests import brute_force
from tests.odd_market import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    append_source_file,
    group_records,
    make_market,
    rows,
)

STREAM_JOB_CASES = {
    aggregates.stream_customer_rfm: ("shop_orders", aggregates_sql.CUSTOMER_RFM),
    aggregates.stream_interaction_matrix: ("order_items", INTERACTION_MATRIX),
    aggregates.stream_weekly_review_scores: (
        "order_reviews",
        aggregates_sql.WEEKLY_REVIEW_SCORES,
    ),
    recommendations.stream_content_recommendations: (
        "order_items",
        CURRENT_CONTENT_RECOMMENDATIONS,
    ),
}


@pytest.fixture
def streamed(spark, tmp_path, monkeypatch):
    """Return a runner that feeds a job a randomly ordered table in two micro-batches.

    The job fails after writing the second batch but before Spark commits it, forcing a replay.
    By then some keys are marked as hot, so the plan changes while the stored state is reused.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch

    def fail_after_batch(writer, handler):
        return original_foreach_batch(
            writer, lambda batch_df, batch_id: (handler(batch_df, batch_id), 1 / 0)
        )

    def run(job, table):
        tables = generate_edge_case_tables()
        shuffled_rows = random.Random(1).sample(tables[table], len(tables[table]))
        market = make_market(tmp_path, tables | {table: shuffled_rows[::2]})
        job(spark, market.source, market.output)
        append_source_file(market.source, table, shuffled_rows[1::2])
        for module in (micro_batches, attribution):
            monkeypatch.setattr(
                module, "hot_keys", lambda *_: ["o-all", "c003", "o003"]
            )
        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", fail_after_batch)
            with pytest.raises(StreamingQueryException, match="by zero"):
                job(spark, market.source, market.output)
        return job(spark, market.source, market.output)

    return run


@pytest.mark.parametrize("job", STREAM_JOB_CASES, ids=lambda job: job.__name__)
def test_stream_result_matches_reference_sql(streamed, odd, job):
    table, query = STREAM_JOB_CASES[job]
    assert_same_rows(streamed(job, table), odd.sql(query))


@pytest.mark.parametrize(
    "job",
    [*STREAM_JOB_CASES, exports.stream_export_ingest, exports.stream_order_upserts],
    ids=lambda job: job.__name__,
)
def test_empty_stream_returns_empty_table(spark, empty, job):
    assert job(spark, empty.source).count() == 0


def run_polling_job(spark, job, market, late_rows):
    """Run a polling job, append ``late_rows`` one table at a time, and return its result."""
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, spark, market.source, market.output, poll_seconds=1)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                for table, records in late_rows.items():
                    append_source_file(market.source, table, records)
                    # The first call may return based on a directory listing from before the append.
                    query.processAllAvailable()
                    query.processAllAvailable()
            finally:
                query.stop()
    return future.result()


def test_polling_stream_ingests_new_files_until_stopped(spark, odd, tmp_path):
    reviews = generate_edge_case_tables()["order_reviews"]
    market = make_market(tmp_path, {"order_reviews": reviews[:50]})
    job = aggregates.stream_weekly_review_scores
    streamed_df = run_polling_job(spark, job, market, {"order_reviews": reviews[50:]})
    assert_same_rows(streamed_df, odd.sql(aggregates_sql.WEEKLY_REVIEW_SCORES))


@pytest.fixture
def early_items(tmp_path):
    """Return a marketplace missing half its orders and a third of its customers, plus those rows."""
    tables = generate_edge_case_tables()
    late_rows = {"shop_orders": tables["shop_orders"][::2]}
    late_rows["shop_customers"] = tables["shop_customers"][::3]
    initial_rows = {
        name: [row for row in tables[name] if row not in late_rows[name]]
        for name in late_rows
    }
    return make_market(tmp_path, tables | initial_rows), late_rows


def test_polling_stream_counts_items_with_late_arriving_orders(spark, odd, early_items):
    streamed_df = run_polling_job(
        spark, aggregates.stream_interaction_matrix, *early_items
    )
    assert_same_rows(streamed_df, odd.sql(INTERACTION_MATRIX))


def test_restarted_stream_recommends_from_items_with_late_arriving_orders(
    spark, odd, early_items
):
    market, late_rows = early_items
    job = recommendations.stream_content_recommendations
    expected = odd.sql(CURRENT_CONTENT_RECOMMENDATIONS)
    assert 0 < job(spark, market.source, market.output).count() < len(expected)
    for table, records in late_rows.items():
        append_source_file(market.source, table, records)
    assert_same_rows(job(spark, market.source, market.output), expected)


def test_streamed_sentiment_matches_merged_features(spark, streamed, odd, tmp_path):
    merged_df = merge_sentiment_features(spark, odd.source, tmp_path / "output")
    streamed_df = streamed(aggregates.stream_review_sentiment, "order_reviews")
    assert_same_rows(
        streamed_df,
        rows(
            merged_df.filter("num_reviews_with_text > 0").select(*streamed_df.columns)
        ),
    )


def test_each_streamed_file_is_loaded_exactly_once(streamed, odd):
    expected = []
    for table, files in group_records(
        brute_force.delivered_files(odd), "table_name", "file_id"
    ).items():
        validity_counts = Counter(
            bool(record) for file in files for record in file["records"]
        )
        counts = {
            "files": len(files),
            "loaded": validity_counts[True],
            "rejected": validity_counts[False],
        }
        expected.append({"table_name": table, **counts})
    assert_same_rows(streamed(exports.stream_export_ingest, "export_files"), expected)


def test_streamed_order_upserts_match_batch_merge(streamed, odd):
    streamed_df = streamed(exports.stream_order_upserts, "export_files")
    merged = brute_force.merged_orders(odd)
    assert_same_rows(
        streamed_df,
        [{name: order[name] for name in streamed_df.columns} for order in merged],
    )


def test_late_arriving_older_version_is_ignored(spark, tmp_path):
    *newer_files, older_file = generate_edge_case_tables()["export_files"]
    market = make_market(
        tmp_path, generate_edge_case_tables() | {"export_files": newer_files}
    )
    rows_before = rows(
        exports.stream_order_upserts(spark, market.source, market.output)
    )
    append_source_file(market.source, "export_files", [older_file])
    assert_same_rows(
        exports.stream_order_upserts(spark, market.source, market.output), rows_before
    )
