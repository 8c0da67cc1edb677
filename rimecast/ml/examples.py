"""Labeled training examples and helpers for aggregating over them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimecast.files import checkpoint_to_shared_dir
from rimecast.functions.sampling import random_split
from rimecast.keys import SITE_DAY_KEY
from rimecast.operators.features import LABEL, feature_array
from rimecast.settings import DEFAULTS, Settings

# Maximum number of partial sums merged in one task or collected to the driver.
_FAN_IN = 32
# Every task has a fixed cost per pass (loading a model or returning a Hessian), regardless of row count.
_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class Examples:
    """Rows of ``site_id``, ``local_day``, ``label``, ``split`` and ``values``, an array in ``features`` order."""

    rows: DataFrame
    features: tuple[str, ...]

    @classmethod
    def of(
        cls,
        feature_df: DataFrame,
        features: Sequence[str],
        settings: Settings = DEFAULTS,
        label: str = LABEL,
    ) -> Examples:
        """Build examples from a feature table and checkpoint them for reuse across training passes."""
        df = checkpoint_to_shared_dir(
            cls.packed(feature_df, features, settings, label).rows
        )
        return cls(
            df.coalesce(
                _TASKS_PER_CORE
                * feature_df.sparkSession.sparkContext.defaultParallelism
            ),
            tuple(features),
        )

    @classmethod
    def packed(
        cls,
        feature_df: DataFrame,
        features: Sequence[str],
        settings: Settings = DEFAULTS,
        label: str = LABEL,
    ) -> Examples:
        """Assemble the feature columns into an array and assign each row to the train or test split."""
        df = feature_df.select(
            *SITE_DAY_KEY,
            F.col(label).alias("label"),
            random_split(SITE_DAY_KEY, settings.test_share, settings.seed).alias(
                "split"
            ),
            feature_array(features).alias("values"),
        )
        return cls(df, tuple(features))

    def unpacked(self) -> DataFrame:
        """Return the rows with ``values`` expanded into one column per feature."""
        columns = (
            f"values[{index}] AS {name}" for index, name in enumerate(self.features)
        )
        return self.rows.selectExpr("* EXCEPT (values)", *columns)

    def where(self, condition: Column) -> Examples:
        return Examples(self.rows.where(condition), self.features)

    def narrowed_to(self, features: Sequence[str]) -> Examples:
        """Return the same examples with only the given features."""
        selected_values = feature_array(
            [f"values[{self.features.index(name)}]" for name in features]
        )
        return Examples(
            self.rows.withColumn("values", selected_values), tuple(features)
        )


def is_training() -> Column:
    """Return a predicate that matches rows in the training split."""
    return F.col("split") == "train"


def as_matrix(arrays: pa.Array | pa.ChunkedArray, n_cols: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a NumPy matrix, mapping nulls to NaN."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), n_cols)


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], length: int
) -> np.ndarray:
    """Apply ``batch_fn`` to every Arrow batch and sum the resulting vectors using tree aggregation."""

    def sum_vectors(vectors: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(vectors, np.zeros(length))
        yield pa.record_batch({"total": pa.ListArray.from_arrays([0, length], total)})

    def merge_sums(partial_sums: pa.RecordBatch | pa.Table) -> np.ndarray:
        return as_matrix(partial_sums["total"], length).sum(axis=0)

    schema = "total array<double>"
    sums_df = df.mapInArrow(lambda batches: sum_vectors(map(batch_fn, batches)), schema)
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > _FAN_IN:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        sums_df = sums_df.repartition(n_partitions).mapInArrow(
            lambda batches: sum_vectors(map(merge_sums, batches)), schema
        )
    return merge_sums(sums_df.toArrow())
