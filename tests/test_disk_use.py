"""Tests for scratch file cleanup, which limits a job's disk usage to that of its largest step."""

import shutil
import time
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from basketry import session
from basketry.operators.factorisation import AlsSettings, train_factors
from basketry.plans import recommendations
from basketry.plans.run import Run, stage
from basketry.plans.segmentation import labelled_customers
from basketry.plans.serving import load_serving_artifacts
from basketry.sources.store import Store
from basketry.streaming.recommendations import stream_serve_requests


class ScratchFileTracker:
    """Track shuffle and checkpoint files written since initialisation that are still on disk."""

    def __init__(self, spark):
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        self.folders = [
            *disk_manager.localDirsString(),
            spark.conf.get("spark.checkpoint.dir"),
        ]
        self.earlier = self._all("shuffle_*.data") | self._all("rdd-*")

    def checkpoints(self):
        return self._all("rdd-*") - self.earlier

    def shuffles(self):
        """Return remaining shuffle files, waiting briefly for Spark's asynchronous cleanup."""
        deadline = time.monotonic() + 3
        while (
            remaining := self._all("shuffle_*.data") - self.earlier
        ) and time.monotonic() < deadline:
            time.sleep(0.05)
        return remaining

    def _all(self, pattern):
        return {path for folder in self.folders for path in Path(folder).rglob(pattern)}


@pytest.fixture
def files(spark):
    return ScratchFileTracker(spark)


@pytest.fixture
def counted(spark):
    return spark.range(30).groupBy((col("id") % 3).alias("key")).count()


def test_materialize_cleans_up_shuffle_files(counted, files):
    materialized_df = session.materialize(counted)
    assert not files.shuffles()
    assert (
        sorted(materialized_df.collect())
        == sorted(counted.collect())
        == [(0, 10), (1, 10), (2, 10)]
    )


def test_store_writes_clean_up_shuffle_files(spark, counted, files, tmp_path):
    original_settings = spark.conf.getAll
    with Store(spark, str(tmp_path)).new_version() as version:
        version.write_all({"whole": counted, "divided": counted}, {"divided": "key"})
    assert not files.shuffles()
    assert sorted(version.read("whole").collect()) == [(0, 10), (1, 10), (2, 10)]
    assert spark.conf.getAll == original_settings


def test_scratch_scope_removes_only_checkpoints_created_by_its_threads(
    spark, counted, files
):
    outer_df = session.materialize(counted)
    outer_checkpoints = files.checkpoints()
    with session.scratch_scope():
        scoped_dfs = session.run_concurrently(
            spark, *[lambda: session.materialize(outer_df)] * 2
        )
        assert len(files.checkpoints() - outer_checkpoints) == len(scoped_dfs)
    assert files.checkpoints() == outer_checkpoints
    assert outer_df.count() == 3


def test_serving_requests_leaves_no_checkpoints(spark, odd, tmp_path):
    load_serving_artifacts(Run(spark, odd.source, odd.output))
    for store in ("recommender", labelled_customers.store):
        shutil.copytree(Path(odd.output, store), tmp_path / store)
    files = ScratchFileTracker(spark)
    assert stream_serve_requests(spark, odd.source, str(tmp_path)).count() > 0
    assert not files.checkpoints()


def test_staged_rows_retain_no_shuffle_files_while_in_use(counted, files):
    with session.staged_by(counted, "key") as staged_df:
        assert not files.shuffles()
        assert sorted(staged_df.select("key", "count").collect()) == [
            (0, 10),
            (1, 10),
            (2, 10),
        ]


def test_tuning_has_at_most_two_models_on_disk(spark, odd, files, monkeypatch):
    concurrency_deltas = []
    checkpoints_at_start = []
    checkpoints_after_trials = []
    write_bundle = recommendations._write_bundle

    def spy_train_factors(matrix, settings):
        concurrency_deltas.append(1)
        checkpoints_at_start.append(files.checkpoints())
        factors = train_factors(matrix, settings)
        concurrency_deltas.append(-1)
        return factors

    def spy_write_bundle(*args):
        checkpoints_after_trials.append(files.checkpoints())
        write_bundle(*args)

    monkeypatch.setattr(recommendations, "train_factors", spy_train_factors)
    monkeypatch.setattr(recommendations, "_write_bundle", spy_write_bundle)
    settings = [AlsSettings(factors=rank, iterations=1) for rank in (2, 3, 4)]
    assert (
        recommendations.tune_recommender(spark, odd.source, settings=settings).count()
        == 3
    )
    assert max(accumulate(concurrency_deltas)) <= 2
    assert (
        len(checkpoints_at_start) == 4
        and checkpoints_after_trials[0] <= checkpoints_at_start[0]
    )
    assert files.checkpoints() <= checkpoints_at_start[0]


def test_stage_cleans_up_checkpoints_after_retry(spark, counted, files, tmp_path):
    attempts = []

    @stage("counts")
    def counts(shop, version):
        attempts.append(session.materialize(counted))
        if len(attempts) == 1:
            raise OSError("The first attempt fails.")
        version.write(attempts[-1])

    stage_output = Run(spark, str(tmp_path)).build(counts)
    assert not files.checkpoints()
    assert sorted(stage_output.read().collect()) == [(0, 10), (1, 10), (2, 10)]
