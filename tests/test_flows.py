"""Tests for versioned storage, stages and the weekly run: failures, restarts and new sources."""

from collections import Counter
from pathlib import Path

import pytest
from basketry.plans import exploration
from basketry.plans.exploration_sql import TOP_CATEGORIES
from basketry.plans.features import customer_features
from basketry.plans.run import Run, stage
from basketry.plans.serving import serve_recommendations, serve_segments
from basketry.sources import store as stores
from basketry.sources.keyed_table import KeyedTable
from basketry.sources.schemas import SourceError
from basketry.sources.store import LEDGER_PART, Store
from basketry.streaming.recommendations import stream_serve_requests
from tests.support import assert_same_rows, append_source_file, make_market, rows


def test_read_returns_last_committed_version(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        store.read()
    store.replace(spark.range(1))
    with pytest.raises(InterruptedError), store.new_version() as version:
        version.write(spark.range(2))
        raise InterruptedError
    assert store.read().count() == 1
    store.replace(spark.range(3))
    assert Store(spark, tmp_path).read().count() == 3


def test_upsert_replaces_rows_by_key_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(Store(spark, tmp_path), ["key"], max_changes=2)
    expected = {}
    for step in range(5):
        changes = {None: step, step % 2: step, 10 + step: step}
        table.upsert(spark.createDataFrame(list(changes.items()), "key int, value int"))
        expected |= changes
        assert Counter(map(tuple, table.read().collect())) == Counter(expected.items())
    layer_counts = list(
        zip(*(map(len, version.notes["layers"]) for version in table.store.versions()))
    )
    assert (2, 1, 3, 2, 1) in layer_counts and max(map(max, layer_counts)) == 3


def test_batch_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    def get_input_dirs(df):
        return {Path(file).parent for file in df.inputFiles()}

    table = KeyedTable(Store(spark, tmp_path), ["id"], max_changes=1)
    table.upsert(spark.range(200).selectExpr("id", "0 AS value"))
    initial_dirs = get_input_dirs(table.read())
    for value in (1, 2):
        table.upsert(spark.sql(f"SELECT 7L AS id, {value} AS value"))
        bucket_df = table.read(touched_by=spark.sql("SELECT 7 AS id"))
        assert (
            len({directory.name for directory in get_input_dirs(bucket_df)})
            == 1
            < len(initial_dirs)
        )
        assert dict(bucket_df.collect())[7] == value
    assert (
        len(initial_dirs - get_input_dirs(table.read()))
        == len(get_input_dirs(bucket_df))
        == 1
    )
    assert sorted(table.read().collect()) == [
        (key, 2 * (key == 7)) for key in range(200)
    ]
    assert table.read(touched_by=spark.range(0)).count() == 0


def test_ledger_compaction_preserves_rows_and_limits_directory_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_LEDGER_FOLDERS", 2)
    store = Store(spark, tmp_path)
    for step in range(5):
        with store.new_version() as version:
            store.add(version, {LEDGER_PART: spark.range(step, step + 1)})
        ledger_df = store.read_appended(LEDGER_PART)
        assert sorted(ledger_df.collect()) == [(i,) for i in range(step + 1)]
        assert len({Path(file).parent for file in ledger_df.inputFiles()}) <= 2


def test_stage_reruns_only_when_sources_change(spark, tmp_path):
    market = make_market(tmp_path, {"sellers": [("s",)]})
    calls = []

    @stage("sellers")
    def copy_sellers(tables, version):
        calls.append("copied")
        version.write(tables["sellers"])

    @stage("seller_count", needs=(copy_sellers,))
    def count_sellers(tables, version, sellers):
        calls.append("counted")
        version.write(sellers.read().groupBy().count())

    def make_run():
        return Run(spark, market.source, market.output)

    assert [make_run().finish(count_sellers).read().first()[0] for _ in range(2)] == [
        1,
        1,
    ]
    append_source_file(market.source, "sellers", [("t",)])
    assert make_run().load(count_sellers).read().first()[0] == 1
    assert calls == ["copied", "counted"]
    assert make_run().finish(count_sellers).read().first()[0] == 2


def test_source_error_is_not_retried(spark, empty):
    calls = []

    @stage("refused")
    def raise_source_error(tables, version):
        calls.append(version)
        raise SourceError("unusable")

    with pytest.raises(SourceError):
        Run(spark, empty.source).build(raise_source_error)
    assert len(calls) == 1


def test_exploration_report_is_stored_with_detail_tables(spark, odd, tmp_path):
    exploration.exploration_report(spark, odd.source, tmp_path)
    report_store = Store(spark, tmp_path / "exploration_report")
    detail_tables = report_store.latest().schemas.keys() - {"rows"}
    assert len(detail_tables) == 7
    for name in detail_tables:
        expected = rows(getattr(exploration, name)(spark, odd.source))
        assert expected
        assert_same_rows(report_store.read(name), expected)
    assert_same_rows(report_store.read("top_categories"), odd.sql(TOP_CATEGORIES))


def test_serving_defaults_segment_and_sentiment_when_only_features_exist(
    spark, odd, tmp_path
):
    customer_features(spark, odd.source, tmp_path)
    responses_df = serve_segments(spark, odd.source, tmp_path).filter("status = 200")
    assert set(responses_df.select("segment", "avg_sentiment").collect()) == {
        ("unknown", 0)
    }
