"""A merge-on-read table with one row per key; a batch reads and writes only affected buckets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from basketry.frames import create_literal_df
from basketry.session import shuffle_partitions
from basketry.sources.files import Folder
from basketry.sources.store import ROWS_PART, Store, Version

_BUCKET_COLUMN = "bucket"
_LAYER_COLUMN = "layer"


class KeyedTable:
    """A hash-bucketed table in which each upsert adds a layer to the buckets it changes.

    Reads merge a bucket's delta layers over its base layer. A bucket with ``max_changes`` delta
    layers is compacted by the next upsert; other buckets are not rewritten. The latest manifest
    lists the layers of every bucket. The bucket count is fixed to the session's shuffle partition
    count at the first upsert.

    Args:
        store: the store that backs the table.
        keys: the primary key columns, compared with null-safe equality.
        bucket_by: the key columns used for bucketing and lookups; defaults to all keys.
        max_changes: the maximum number of delta layers per bucket.
    """

    def __init__(
        self,
        store: Store,
        keys: Sequence[str],
        bucket_by: Sequence[str] | None = None,
        max_changes: int = 32,
    ):
        self.store = store
        self.keys = list(keys)
        self.bucket_by = list(bucket_by or keys)
        self.max_changes = max_changes

    def upsert(
        self,
        updates: DataFrame,
        extra_parts: Mapping[str, DataFrame] | None = None,
        **notes,
    ) -> None:
        """Insert or replace rows by key, committing ``extra_parts`` in the same version."""
        spark = self.store.spark
        latest = self.store.latest()
        prev_layers = (
            latest.notes["layers"] if latest else [[]] * shuffle_partitions(spark)
        )
        to_compact = {
            bucket: layer_ids
            for bucket, layer_ids in enumerate(prev_layers)
            if len(layer_ids) > self.max_changes
        }
        with self.store.new_version(**notes) as version:
            df = updates.withColumn(_LAYER_COLUMN, lit(version.number))
            if to_compact:
                df = df.unionByName(self._scan(latest, to_compact))
            df = df.withColumn(_BUCKET_COLUMN, self._bucket(len(prev_layers)))
            df = df.repartitionById(len(prev_layers), _BUCKET_COLUMN)
            df = (
                _get_latest_records(df, [_BUCKET_COLUMN, *self.keys])
                if to_compact
                else df
            )
            self.store.add(
                version,
                {ROWS_PART: df, **(extra_parts or {})},
                {ROWS_PART: _BUCKET_COLUMN},
            )

            written_partitions = set(
                Folder(spark, version.folder.path_of(ROWS_PART)).names()
            )
            layers = [
                [] if bucket in to_compact else list(layer_ids)
                for bucket, layer_ids in enumerate(prev_layers)
            ]
            for bucket, layer_ids in enumerate(layers):
                if f"{_BUCKET_COLUMN}={bucket}" in written_partitions:
                    layer_ids.append(version.number)
            version.notes["layers"] = layers

    def read(self, touched_by: DataFrame | None = None) -> DataFrame | None:
        """Return the current rows, or None before the first upsert.

        With ``touched_by``, the scan is pruned to the buckets of its ``bucket_by`` values. The
        result contains all rows with those values, plus any other rows in the same buckets.
        """
        latest = self.store.latest()
        if latest is None:
            return None
        layers = latest.notes["layers"]
        bucket_ids: Iterable[int] = range(len(layers))
        if touched_by is not None:
            schema = latest.schema()
            bucket_cols = [
                col(name).cast(schema[name].dataType) for name in self.bucket_by
            ]
            buckets = (
                touched_by.select(*bucket_cols)
                .select(self._bucket(len(layers)))
                .distinct()
            )
            bucket_ids = [bucket for (bucket,) in buckets.collect()]
        base = self._scan(latest, {bucket: layers[bucket][:1] for bucket in bucket_ids})
        delta_layers = {bucket: layers[bucket][1:] for bucket in bucket_ids}
        if not any(delta_layers.values()):
            return base.drop(_LAYER_COLUMN)
        changed = self._scan(latest, delta_layers)
        join_condition = [
            col(f"base.{key}").eqNullSafe(col(f"changed.{key}")) for key in self.keys
        ]
        unchanged = base.alias("base").join(
            changed.alias("changed"), join_condition, "left_anti"
        )
        return unchanged.unionByName(_get_latest_records(changed, self.keys)).drop(
            _LAYER_COLUMN
        )

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.bucket_by), lit(num_buckets)).cast("int")

    def _scan(self, version: Version, layers: Mapping[int, Sequence[int]]) -> DataFrame:
        """Read the given layers of each bucket in a single scan."""
        paths = [
            f"{self.store.path_of(layer_id)}/{ROWS_PART}/{_BUCKET_COLUMN}={bucket}"
            for bucket, layer_ids in layers.items()
            for layer_id in layer_ids
        ]
        empty = create_literal_df(self.store.spark, [], version.schema().toDDL()).drop(
            _BUCKET_COLUMN
        )
        return (
            self.store.spark.read.schema(empty.schema).parquet(*paths)
            if paths
            else empty
        )


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row from the latest layer."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(desc(_LAYER_COLUMN))
    )
    return df.withColumn("age", row_number).filter(col("age") == 1).drop("age")
