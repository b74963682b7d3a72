"""Deterministic samples and splits, independent of row order and partitioning.

Rows with the same key must be exact duplicates; they are counted once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, struct, when

from basketry.functions.lots import SEED, hash_uniform, uniform_bucket
from basketry.operators.ranking import compute_bucket_offsets, top_n_rows

TRAIN = "train"
VALIDATION = "validation"
VALIDATION_SHARE = 0.2


def sample_rows(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, numbered from 1 in ``draw``.

    Only the keys are sampled. The other columns are joined back for the selected rows.
    """
    order_by = [hash_uniform(keys, "draw", seed), *keys]
    sampled_keys = top_n_rows(df.select(*keys).distinct(), order_by, size, "draw")
    if set(df.columns) == set(keys):
        return sampled_keys
    return df.join(sampled_keys, list(keys)).select("draw", *df.columns).distinct()


def _cast_to_strings(keys: Sequence[str]) -> list[Column]:
    return [col(key).cast("string") for key in keys]


def _lookup_by_label(label_col: str, values_by_label: dict[object, Column]) -> Column:
    cases = [
        when(col(label_col) == label, value) for label, value in values_by_label.items()
    ]
    return coalesce(*cases, lit(None))


@dataclass(frozen=True)
class StratifiedSplit:
    """Train/validation split that holds out an exact fraction of each label, rounded to whole rows.

    Each row's sort key is its hash followed by its key. Rows below their label's cutoff are held
    out, so once the cutoffs are known, any task can assign a row without sorting or shuffling.

    Attributes:
        cutoffs: for each label, the label followed by its lowest sort key in the training set.
            Labels are assumed to have low cardinality.
    """

    keys: list[str]
    label: str
    seed: int
    cutoffs: list[list]
    train_rows: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        label_col: str,
        seed: int = SEED,
        validation_share: float = VALIDATION_SHARE,
    ) -> StratifiedSplit:
        """Count rows per hash bucket, then sort only the bucket containing each label's cutoff."""
        hashed_keys = (
            df.select(label_col, *keys)
            .distinct()
            .select(
                label_col,
                hash_uniform(keys, "split", seed).alias("lot"),
                *_cast_to_strings(keys),
            )
            .withColumn("bucket", uniform_bucket(col("lot")))
        )
        validation_rows = floor(col("total") * validation_share + 0.5)
        cutoff_buckets = (
            compute_bucket_offsets(hashed_keys, [label_col], lit(1))
            .withColumns(
                {
                    "skip": validation_rows - col("offset"),
                    "train_rows": col("total") - validation_rows,
                }
            )
            .filter(col("skip").between(0, col("size") - 1))
            .collect()
        )

        def get_bucket_field(field: str) -> Column:
            return _lookup_by_label(
                label_col,
                {bucket[label_col]: lit(bucket[field]) for bucket in cutoff_buckets},
            )

        row_number = F.row_number().over(
            Window.partitionBy(label_col).orderBy("lot", *keys)
        )
        cutoffs = (
            hashed_keys.filter(col("bucket") == get_bucket_field("bucket"))
            .withColumn("before", row_number - 1)
            .filter(col("before") == get_bucket_field("skip"))
            .select(label_col, "lot", *keys)
            .collect()
        )
        train_rows = sum(bucket["train_rows"] for bucket in cutoff_buckets)
        return cls(list(keys), label_col, seed, sorted(map(list, cutoffs)), train_rows)

    def side(self) -> Column:
        """Return a ``split`` column that assigns each row to 'train' or 'validation'."""
        sort_key = struct(
            hash_uniform(self.keys, "split", self.seed), *_cast_to_strings(self.keys)
        )
        train_conditions = {
            label: sort_key >= struct(*map(lit, cutoff))
            for label, *cutoff in self.cutoffs
        }
        is_training = _lookup_by_label(self.label, train_conditions).cast("boolean")
        return when(is_training, TRAIN).otherwise(VALIDATION).alias("split")
