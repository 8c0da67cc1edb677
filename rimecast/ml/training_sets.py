"""Multiple training sets drawn from the same examples, such as cross-validation folds."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rimecast.ml.examples import Examples, as_matrix, sum_over_batches
from rimecast.ml.scaling import (
    Scaler,
    means_from_totals,
    counts_and_sums,
    squared_deviations,
)

# Maps (set index, batch values, batch labels) to an array that is additive across batches.
Statistic = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


class TrainingSets:
    """One training set per filter condition, each with a row count, positive count and scaler fitted only on its rows.

    All sets share each pass over the data, so training many models takes no more scans than training one.
    """

    def __init__(self, examples: Examples, conditions: Sequence[Column]):
        self.examples = examples
        self.conditions = list(conditions)
        membership = F.array(*conditions).cast("array<boolean>").alias("member")
        self._rows = examples.rows.select("values", "label", membership).where(
            F.array_contains("member", True)
        )

        # Append the label as the last column, so its count and sum give the row count and positive count.
        totals = self.total(
            lambda _, values, labels: counts_and_sums(np.column_stack([values, labels]))
        ).values()
        self.n_rows = [int(total[0, -1]) for total in totals]
        self.n_positive = [int(total[1, -1]) for total in totals]
        means = [means_from_totals(total)[:-1] for total in totals]
        sum_squares = self.total(
            lambda index, values, _: squared_deviations(values, means[index])
        )
        self.scalers = [
            Scaler.from_squares(
                examples.features, means[index], sum_squares[index], self.n_rows[index]
            )
            for index in self.indexes
        ]

    @property
    def indexes(self) -> range:
        return range(len(self.conditions))

    def has_both_labels(self, index: int) -> bool:
        return 0 < self.n_positive[index] < self.n_rows[index]

    def total(
        self, statistic: Statistic, indexes: Iterable[int] | None = None
    ) -> dict[int, np.ndarray]:
        """Sum a statistic over each of the given sets (all by default) in one distributed pass."""
        selected = list(self.indexes if indexes is None else indexes)
        if not selected:
            return {}
        n_features = len(self.examples.features)
        n_sets = len(self.conditions)
        empty_result = statistic(selected[0], np.empty((0, n_features)), np.empty(0))

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            values = as_matrix(batch["values"], n_features)
            masks = as_matrix(batch["member"], n_sets)
            labels = batch["label"].to_numpy().astype(float)
            return np.ravel(
                [
                    statistic(index, values[masks[:, index]], labels[masks[:, index]])
                    for index in selected
                ]
            )

        sums = sum_over_batches(
            self._rows, aggregate_batch, len(selected) * empty_result.size
        )
        return dict(zip(selected, sums.reshape(len(selected), *empty_result.shape)))
