"""Versioned Parquet storage with atomic commits.

Each write goes to a new numbered directory and is committed by writing its manifest last. Readers
see the previous version until then, so an interrupted job needs no recovery. This module never
overwrites or deletes a version. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketry.session import run_concurrently, releasing_shuffles
from basketry.sources.files import Folder

MANIFEST_FILE = "_manifest.json"
ROWS_PART = "rows"

# The part that tracks processed files. Every batch reads it, so it is compacted periodically.
LEDGER_PART = "files"
MAX_LEDGER_FOLDERS = 32

# Used unless the session sets a codec. Most bytes are hex ids, which Snappy cannot compress.
_CODEC = "zstd"


@dataclass
class Version:
    """One or more named tables (parts) written together, with their metadata in ``notes``."""

    folder: Folder
    notes: dict = field(default_factory=dict)
    schemas: dict = field(default_factory=dict)

    @property
    def number(self) -> int:
        """The version's sequence number within its store."""
        return int(self.folder.path.rpartition("/")[2])

    def write(
        self, df: DataFrame, part: str = ROWS_PART, partition_by: str | None = None
    ) -> DataFrame:
        """Write a part and return a DataFrame backed by the written files."""
        codec = self.folder.spark.conf.get(
            "spark.sql.parquet.compression.codec", _CODEC
        )
        path = self.folder.path_of(part)
        with releasing_shuffles(df.sparkSession):
            df.write.parquet(path, partitionBy=partition_by, compression=codec)
        self.schemas[part] = df.schema.jsonValue()
        return self.read(part)

    def write_all(
        self,
        parts: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
    ) -> None:
        """Write several parts concurrently, each partitioned by its column in ``partition_by``."""
        partition_cols = partition_by or {}
        writes = [
            partial(self.write, parts[part], part, partition_cols.get(part))
            for part in parts
        ]
        run_concurrently(self.folder.spark, *writes)

    def schema(self, part: str = ROWS_PART) -> StructType:
        """Return the schema a part was written with."""
        return StructType.fromJson(self.schemas[part])

    def read(self, part: str = ROWS_PART) -> DataFrame:
        """Read a part."""
        return self.folder.spark.read.schema(self.schema(part)).parquet(
            self.folder.path_of(part)
        )


class Store:
    """Versioned storage for a single dataset."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._recent: dict[str, Version | None] = {}

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        names = self._names()[::-1]
        # Streams call this on every micro-batch, so keep a bounded cache of the latest manifests.
        self._recent = {
            name: self._recent.get(name) for name in names[:MAX_LEDGER_FOLDERS]
        }
        for name in names:
            version = self._recent.get(name) or self._complete(name)
            if name in self._recent:
                self._recent[name] = version
            if version:
                yield version

    def latest(self, **notes) -> Version | None:
        """Return the latest committed version whose metadata includes ``notes``, if any."""
        return next(
            (
                version
                for version in self.versions()
                if notes.items() <= version.notes.items()
            ),
            None,
        )

    def path_of(self, version_number: int) -> str:
        """Return the directory path of a version."""
        return self.folder.path_of(f"{version_number:010d}")

    @contextmanager
    def new_version(self, **notes) -> Iterator[Version]:
        """Open a new version and commit it if the block exits without an error."""
        version_number = max(map(int, self._names()), default=0) + 1
        version = Version(Folder(self.spark, self.path_of(version_number)), notes)
        yield version
        manifest = {"notes": version.notes, "schemas": version.schemas}
        version.folder.create_text(MANIFEST_FILE, json.dumps(manifest))

    def add(
        self,
        version: Version,
        parts: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
    ) -> None:
        """Write parts to an open version, compacting ``LEDGER_PART`` if it is too fragmented."""
        if (
            LEDGER_PART in parts
            and len(self._holding(LEDGER_PART)) >= MAX_LEDGER_FOLDERS
        ):
            parts = {
                **parts,
                LEDGER_PART: parts[LEDGER_PART].unionByName(
                    self.read_appended(LEDGER_PART)
                ),
            }
            version.notes["gathered"] = LEDGER_PART
        version.write_all(parts, partition_by)

    def replace(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as a new version and return a DataFrame backed by the written files."""
        with self.new_version() as version:
            return version.write(df)

    def read(self, part: str = ROWS_PART) -> DataFrame:
        """Read a part from the latest version."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing is stored in {self.folder.path}")
        return version.read(part)

    def read_appended(self, part: str = ROWS_PART) -> DataFrame | None:
        """Read an append-only part across versions, or return None if no version contains it."""
        versions = self._holding(part)
        if not versions:
            return None
        paths = [version.folder.path_of(part) for version in versions]
        return self.spark.read.schema(versions[0].schema(part)).parquet(*paths)

    def unseen(self, df: DataFrame, part: str, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys have not been appended to ``part`` yet."""
        existing = self.read_appended(part)
        return df if existing is None else df.join(existing, list(keys), "left_anti")

    def _complete(self, name: str) -> Version | None:
        folder = Folder(self.spark, self.folder.path_of(name))
        if not folder.has(MANIFEST_FILE):
            return None
        return Version(folder, **json.loads(folder.read_text(MANIFEST_FILE)))

    def _holding(self, part: str) -> list[Version]:
        """Return the versions containing ``part``, newest first, back to its last compaction."""
        versions = []
        for version in self.versions():
            if part in version.schemas:
                versions.append(version)
            if version.notes.get("gathered") == part:
                break
        return versions

    def _names(self) -> list[str]:
        return [name for name in self.folder.names() if name.isdigit()]
