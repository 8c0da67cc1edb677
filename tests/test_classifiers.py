"""Tests for the candidate classifiers, using synthetic data with a known decision boundary."""

import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from rimecast import Settings
from rimecast.ml import candidates, saved
from rimecast.ml.candidates import CANDIDATES, fit_candidates, fit_on_training_rows
from rimecast.ml.examples import Examples, is_training
from rimecast.ml.training_sets import TrainingSets
from rimecast.sources.tables import SCHEMAS, create_small_dataframe
from tests.support import DAY, day, to_sorted_rows

FEATURES = ("x", "y", "noise", "constant", "absent")
FIRST_DAY = day("2025-01-01")
SMALL_ENSEMBLES = Settings(trees=12)


def make_table(spark, label_fn):
    """Build 1500 rows labelled by label_fn(x, y), including an often-null, a constant and an all-null feature."""
    points = np.random.default_rng(3).normal(size=(1500, 3))
    rows = [
        (
            index % 30,
            FIRST_DAY + index // 30 * DAY,
            int(label_fn(x, y)),
            x,
            50 + 9 * y,
            z if z < 1 else None,
            0.1,
            None,
        )
        for index, (x, y, z) in enumerate(points)
    ]
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    return create_small_dataframe(
        spark, rows, f"site_id bigint, local_day date, target bigint, {feature_schema}"
    )


def as_black_box(model):
    """Wrap a model so that it returns the same scores without exposing its trees."""
    attribute_names = (
        "scaler",
        "score_packed",
        "for_scaled_values",
        "native_importances",
    )
    return SimpleNamespace(**{name: getattr(model, name) for name in attribute_names})


@pytest.fixture(scope="module")
def disc_table(spark):
    return make_table(spark, lambda x, y: x**2 + y**2 < 1.4)


@pytest.fixture(scope="module")
def disc(disc_table):
    return Examples.of(disc_table, FEATURES, label="target")


@pytest.fixture(scope="module")
def disc_models(disc):
    fitted_models = fit_candidates(
        CANDIDATES, TrainingSets(disc, [is_training()]), SMALL_ENSEMBLES
    )
    return {name: model for name, (model,) in fitted_models.items()}


@pytest.fixture(scope="module")
def half_plane(spark):
    return Examples.of(
        make_table(spark, lambda x, y: 2 * x + y > 0.5), FEATURES, label="target"
    )


def test_logistic_regression_matches_mllib(half_plane):
    model = fit_on_training_rows("logreg", half_plane)
    feature_vector = array_to_vector(model.scaler.scaled()).alias("features")
    train_df = half_plane.rows.where(is_training()).select(feature_vector, "label")
    mllib_model = LogisticRegression(
        regParam=1 / train_df.count(), standardization=False, tol=1e-10
    ).fit(train_df.coalesce(1))
    np.testing.assert_allclose(
        [*model.weights, model.intercept],
        [*mllib_model.coefficients, mllib_model.intercept],
        atol=1e-3,
    )
    assert [(term["spread"], term["weight"]) for term in model.terms()[3:]] == [
        (1, 0),
        (1, 0),
    ]


@pytest.mark.parametrize("label", [0, 1])
def test_models_trained_on_single_class_predict_that_class(disc, label):
    for (model,) in fit_candidates(
        CANDIDATES, TrainingSets(disc, [F.col("label") == label])
    ).values():
        assert to_sorted_rows(
            model.score_packed(disc.rows).select("prediction").distinct()
        ) == [(label,)]


def test_evaluates_all_saved_models_across_multiple_passes(
    spark, half_plane, monkeypatch
):
    monkeypatch.setattr(saved, "MODELS_PER_PASS", 2)
    model_rows = [(2**40 + index, "fixed", True, index - 2.0) for index in range(5)]
    models_df = create_small_dataframe(spark, model_rows, SCHEMAS["saved_models"])
    metrics_df = saved.compare_saved_models(
        half_plane,
        models_df,
        create_small_dataframe(spark, [], SCHEMAS["model_weights"]),
    )
    assert [
        tp + fp for _, tp, fp in to_sorted_rows(metrics_df, "model_id", "tp", "fp")
    ] == [0, 0, 0, 1500, 1500]
