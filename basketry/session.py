"""Session configuration and helpers for scratch storage, checkpointing and concurrency."""

from __future__ import annotations

import atexit
import sys
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from tempfile import TemporaryDirectory
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from basketry.sources.files import Folder

# By default AQE skips skew join optimization when it would introduce an extra shuffle.
# One product, order or reseller can account for much of a table, so the shuffle is worth it.
SKEW_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Unix sockets save about 40 ms per Python task compared to TCP, which adds up in the iterative
# models. Local mode only: a cluster's temp directories can exceed the socket path length limit.
_LOCAL_LINUX_DEFAULTS = {"spark.python.unix.domain.socket.enabled": "true"}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = threading.Lock()

_scratch_stack: ContextVar[ExitStack | None] = ContextVar("scratch", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession; if ``master`` is omitted, the launcher's setting applies."""
    is_local_linux = _is_local(master or "") and sys.platform == "linux"
    builder = (
        SparkSession.builder.appName("basketry")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=_LOCAL_LINUX_DEFAULTS if is_local_linux else {})
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark.sparkContext.master):
        cores = spark.sparkContext.defaultParallelism
        apply_defaults(spark, {"spark.sql.shuffle.partitions": str(cores)})
    return spark


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply ``defaults`` for config keys that neither the cluster nor the caller has set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and ensure checkpoints are written there.

    Uses ``spark.checkpoint.dir``. Only a local session may leave that unset; it then falls back
    to a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not _is_local(sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = TemporaryDirectory(prefix="basketry-", ignore_cleanup_errors=True)
        atexit.register(temp_dir.cleanup)
        shared_dir = temp_dir.name
    if not checkpoint_dir or not Folder(spark, shared_dir).encloses(checkpoint_dir):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{shared_folder(spark)}/basketry/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, so it survives executor loss.

    Upstream shuffle files are deleted. In a ``scratch_scope``, the checkpoint is deleted on exit.
    """
    spark = frame.sparkSession
    scope = _scratch_stack.get()
    path = shared_folder(spark)
    if scope is None:
        checkpointed = frame.checkpoint()
    else:
        checkpointed = scope.enter_context(
            Folder(spark, path).temporary_checkpoint(frame)
        )
    release_shuffles(frame)
    return checkpointed


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's ``materialize`` checkpoints on exit; it must store its results first."""
    with ExitStack() as scope:
        scope.callback(_scratch_stack.reset, _scratch_stack.set(scope))
        yield


def release_shuffles(frame: DataFrame) -> None:
    """Delete the shuffle files of a DataFrame that was materialized and is no longer needed.

    Otherwise they remain until the driver happens to run garbage collection.
    """
    rdd = frame.rdd
    # Spark only cleans dependencies it has already resolved; toDebugString() resolves them all.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies(blocking=True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for writes in the block, unless it is explicitly configured.

    The setting is not left on, because a DataFrame collected twice would be computed twice.
    """
    with _active_writes_lock:
        owns_setting = (
            spark in _active_writes or spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        )
        if owns_setting:
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _active_writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP)


@contextmanager
def relay(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a rolling ``materialize`` function that keeps disk usage bounded across iterations.

    Each checkpoint is readable until the next one completes, and the last until the block exits.
    """
    folder = Folder(spark, shared_folder(spark))

    def rotate_checkpoint(frame: DataFrame) -> DataFrame:
        with stack.pop_all():
            checkpointed = stack.enter_context(folder.temporary_checkpoint(frame))
        release_shuffles(frame)
        return checkpointed

    with ExitStack() as stack:
        yield rotate_checkpoint


@contextmanager
def staged_by(frame: DataFrame, column: str) -> Iterator[DataFrame]:
    """Stage ``frame`` as Parquet partitioned by ``column``, so filters can prune partitions.

    The files are written to a temporary directory that is deleted when the block exits.
    """
    spark = frame.sparkSession
    with Folder(spark, f"{shared_folder(spark)}/basketry").temporary_child(
        "staged"
    ) as path:
        with releasing_shuffles(spark):
            frame.write.partitionBy(column).parquet(path)
        yield spark.read.schema(frame.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for steps that Spark must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition across all cores a file scan that is too small to split but expensive per row."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < cores else scan


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent steps concurrently, at most ``at_once`` if set, and return results in order.

    An exception is raised only after the other steps have finished, so their work is not lost.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=at_once or len(steps)) as pool:
        targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
