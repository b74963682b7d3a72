"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


class Folder:
    """A directory on the file system resolved from its path: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._entry(name))

    def encloses(self, path: str) -> bool:
        """Return whether ``path`` is this directory or is under it, comparing qualified paths."""
        return Folder(self.spark, path)._full_path().startswith(self._full_path())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.has(""):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._entry(""))
        )

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Yield a unique child path to write to, and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield self.path_of(name)
        finally:
            self._fs.delete(self._entry(name), True)

    @contextmanager
    def temporary_checkpoint(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield a checkpoint of ``df`` on this file system, and delete its files on exit."""
        checkpointed = df.checkpoint()
        checkpoint_path = (
            checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        try:
            yield checkpointed
        finally:
            self._fs.delete(self._hadoop_path(checkpoint_path), True)

    def fingerprint(self, names: Iterable[str]) -> str:
        """Hash the entries' file paths, sizes and modification times without reading contents."""
        paths = [self.path_of(name) for name in names if self.has(name)]
        files = self.spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        digest = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        return files.agg(digest).first()[0]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file via a rename, so readers never see a partial write."""
        temp_path = self._entry(f"{name}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._entry(name)):
            raise OSError(f"Could not create {self.path_of(name)}")

    def _full_path(self) -> str:
        return self._fs.makeQualified(self._entry("")).toString().rstrip("/") + "/"

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))
