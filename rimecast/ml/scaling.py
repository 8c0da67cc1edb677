"""Mean imputation and standardization of features."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Features with a standard deviation below this threshold are treated as constant.
MIN_SPREAD = 1e-9


@dataclass(frozen=True)
class Scaler:
    """Per-feature means, also used to impute nulls, and population standard deviations after imputation.

    A spread of 0 marks a constant or all-null feature, which scales to 0 in every row.
    """

    features: tuple[str, ...]
    centers: np.ndarray
    spreads: np.ndarray

    @classmethod
    def from_squares(
        cls,
        features: tuple[str, ...],
        means: np.ndarray,
        sum_squares: np.ndarray,
        n_rows: int,
    ) -> Scaler:
        """Build a scaler from the sums of ``squared_deviations``."""
        stddevs = np.sqrt(sum_squares / max(n_rows, 1))
        return cls(features, means, np.where(stddevs < MIN_SPREAD, 0.0, stddevs))

    @property
    def factors(self) -> np.ndarray:
        """Per-feature scale factors: the inverse standard deviation, or 0 for constant features."""
        return np.divide(
            1.0, self.spreads, out=np.zeros_like(self.spreads), where=self.spreads > 0
        )

    def scale(self, values: np.ndarray) -> np.ndarray:
        """Impute and standardize a NumPy matrix within a task."""
        return np.where(np.isnan(values), 0.0, (values - self.centers) * self.factors)

    def scaled(self, input_col: str = "values") -> Column:
        """Impute and standardize an array column."""
        params = [
            {"center": center, "factor": factor}
            for center, factor in zip(self.centers, self.factors)
        ]
        params_col = F.from_json(
            F.lit(json.dumps(params)), "array<struct<center double, factor double>>"
        )
        return F.zip_with(
            input_col,
            params_col,
            lambda x, param: F.coalesce((x - param.center) * param.factor, F.lit(0.0)),
        )


class IdentityScaler(Scaler):
    """A no-op scaler for values that are already scaled."""

    def scale(self, values: np.ndarray) -> np.ndarray:
        return values

    def scaled(self, input_col: str = "values") -> Column:
        return F.col(input_col)


def counts_and_sums(values: np.ndarray) -> np.ndarray:
    """Return the count and sum of non-missing values per feature. Both are additive across batches."""
    return np.stack([(~np.isnan(values)).sum(axis=0), np.nansum(values, axis=0)])


def means_from_totals(totals: np.ndarray) -> np.ndarray:
    """Compute means from the output of ``counts_and_sums``. Features with no values get 0."""
    counts, sums = totals
    return sums / np.maximum(counts, 1)


def squared_deviations(values: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Return each feature's sum of squared deviations from its mean. The sums are additive across batches."""
    return np.nansum((values - means) ** 2, axis=0)
