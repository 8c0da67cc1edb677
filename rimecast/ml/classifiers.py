"""Trained classifiers. Each includes its own preprocessing and accepts raw, nullable features."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimecast.functions.verdict import logistic
from rimecast.ml.examples import as_matrix
from rimecast.ml.scaling import IdentityScaler, Scaler
from rimecast.operators.features import feature_array
from rimecast.operators.scoring import TERMS_TYPE, linear_margin

# Log odds used for a single-class training set: a probability of 1 to about nine digits.
_SATURATED_MARGIN = 21.0


@dataclass(frozen=True)
class Classifier(ABC):
    """A binary classifier over named features."""

    scaler: Scaler

    @abstractmethod
    def score_packed(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, ``p_freezing`` and ``margin``. The ``values`` array must be in the model's feature order.

        ``p_freezing`` or ``margin`` is null if the model does not produce it.
        """

    def score(self, df: DataFrame) -> DataFrame:
        """Score a DataFrame with one column per feature. Features are matched by name; other columns pass through."""
        features = self.scaler.features
        if missing := sorted(set(features) - set(df.columns)):
            raise ValueError(
                f"the rows lack features that the model was trained on: {', '.join(missing)}"
            )
        passthrough_cols = [name for name in df.columns if name not in features]
        return self.score_packed(
            df.select(*passthrough_cols, feature_array(features).alias("values"))
        ).drop("values")

    def for_scaled_values(self) -> Classifier:
        """Return a copy of the model for inputs that its scaler has already imputed and standardized."""
        centers = np.zeros_like(self.scaler.centers)
        return replace(
            self, scaler=IdentityScaler(self.scaler.features, centers, centers + 1)
        )

    def native_importances(self) -> dict[str, float] | None:
        """Return the model's built-in feature importances, or None if it has none."""
        return None


@dataclass(frozen=True)
class LinearModel(Classifier):
    """A logistic regression model on scaled features."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def constant(cls, scaler: Scaler, positive: bool) -> LinearModel:
        """Build a model that always predicts the same class, for single-class training sets."""
        return cls(
            scaler,
            np.zeros(len(scaler.features)),
            _SATURATED_MARGIN if positive else -_SATURATED_MARGIN,
        )

    def terms(self) -> list[dict]:
        """Return each feature's center, spread and weight. Constant features get spread 1 and weight 0."""
        return [
            {
                "feature": name,
                "center": center,
                "spread": spread or 1.0,
                "weight": weight if spread else 0.0,
            }
            for name, center, spread, weight in zip(
                self.scaler.features,
                self.scaler.centers,
                self.scaler.spreads,
                self.weights,
            )
        ]

    def margin(self) -> Column:
        """Return an expression that computes the log odds from the ``values`` column."""
        return linear_margin(
            "values",
            F.from_json(F.lit(json.dumps(self.terms())), TERMS_TYPE),
            F.lit(self.intercept),
        )

    def score_packed(self, df: DataFrame) -> DataFrame:
        return with_logistic_scores(df, self.margin())


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features whose dot products approximate an RBF kernel (Rahimi and Recht, 2007)."""

    directions: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, n_features: int, n_components: int, gamma: float, seed: int
    ) -> FourierMap:
        """Sample a feature map for the kernel ``exp(-gamma * squared distance)``."""
        rng = np.random.default_rng(seed)
        directions = rng.normal(
            scale=np.sqrt(2 * gamma), size=(n_features, n_components)
        )
        return cls(directions, rng.uniform(0, 2 * np.pi, n_components))

    def apply(self, scaled: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            scaled @ self.directions + self.phases
        )


@dataclass(frozen=True)
class KernelModel(Classifier):
    """A support vector classifier with an approximate RBF kernel. Outputs margins but not probabilities."""

    kernel: FourierMap
    weights: np.ndarray
    intercept: float

    def score_packed(self, df: DataFrame) -> DataFrame:
        scaler = self.scaler
        kernel = self.kernel
        weights = self.weights
        intercept = self.intercept

        @F.arrow_udf("double")
        def kernel_margin(values: pa.Array) -> pa.Array:
            return pa.array(
                kernel.apply(scaler.scale(as_matrix(values, len(scaler.features))))
                @ weights
                + intercept
            )

        return df.withColumn("margin", kernel_margin("values")).withColumns(
            {
                "prediction": (F.col("margin") > 0).cast("int"),
                "p_freezing": F.lit(None).cast("double"),
            }
        )


@dataclass(frozen=True)
class TreeModel(Classifier):
    """An MLlib random forest or gradient-boosted tree ensemble."""

    trees: PipelineModel

    def score_packed(self, df: DataFrame) -> DataFrame:
        scored = self.trees.transform(
            df.withColumn("features", array_to_vector(self.scaler.scaled()))
        )
        with_probability = scored.select(
            *df.columns, vector_to_array("probability")[1].alias("p_freezing")
        )
        return with_probability.withColumns(
            {"prediction": _predicted_class(), "margin": F.lit(None).cast("double")}
        )

    def native_importances(self) -> dict[str, float]:
        return dict(
            zip(
                self.scaler.features,
                self.trees.stages[-1].featureImportances.toArray().tolist(),
            )
        )


def with_logistic_scores(df: DataFrame, margin: Column) -> DataFrame:
    """Add the log odds as ``margin``, plus the derived ``p_freezing`` and ``prediction`` columns."""
    with_probability = df.withColumn("margin", margin).withColumn(
        "p_freezing", logistic(F.col("margin"))
    )
    return with_probability.withColumn("prediction", _predicted_class())


def _predicted_class() -> Column:
    return (F.col("p_freezing") > 0.5).cast("int")
