"""Tests for histogram-based tree ensembles, using synthetic data with noisy labels."""

import uuid

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector

from rimecast import TreeSettings
from rimecast.ml import candidates
from rimecast.ml.classifiers import TreeModel
from rimecast.ml.examples import Examples, is_training
from rimecast.ml.training_sets import TrainingSets
from rimecast.sources.tables import create_small_dataframe
from tests.support import DAY, day

FEATURES = ("x", "y", "coarse", "mostly_zero", "often_null")


@pytest.fixture(scope="module")
def sets(spark):
    rows = []
    for index, (x, y, z, w, noise) in enumerate(
        np.random.default_rng(5).normal(size=(3000, 5))
    ):
        values = x, y, float(round(z)), max(w - 0.5, 0.0), z + w if y < 0.5 else None
        rows.append(
            (
                index % 30,
                day("2025-01-01") + index // 30 * DAY,
                int(x * y + x + z + w + noise > 0),
                *values,
            )
        )
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    df = create_small_dataframe(
        spark, rows, f"site_id bigint, local_day date, target bigint, {feature_schema}"
    ).coalesce(2)
    return TrainingSets(Examples.of(df, FEATURES, label="target"), [is_training()])


def predict_probabilities(model, training_sets):
    scored_df = model.score_packed(
        training_sets.examples.rows.where(is_training())
    ).select("site_id", "local_day", "p_freezing")
    return np.array([row.p_freezing for row in sorted(scored_df.collect())])


def fit_with_mllib(candidate, training_sets, **parameters):
    scaler = training_sets.scalers[0]
    train_df = training_sets.examples.rows.where(is_training())
    vectors_df = train_df.select(
        array_to_vector(scaler.scaled()).alias("features"), "label"
    ).coalesce(1)
    estimator = candidates.build_tree_estimator(candidate).setParams(**parameters)
    return TreeModel(scaler, Pipeline(stages=[estimator]).fit(vectors_df))


def fit_and_count_jobs(trials, training_sets):
    sc = training_sets.examples.rows.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return candidates.fit_candidates(trials, training_sets), len(
            sc.statusTracker().getJobIdsForGroup(job_group)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_single_task_training_uses_fewer_jobs_than_trees(sets):
    gb_settings = TreeSettings("gb", trees=40)
    fitted_models, n_jobs = fit_and_count_jobs([gb_settings], sets)
    assert fitted_models[gb_settings][0].trees.stages[-1].getNumTrees == 40
    assert 0 < n_jobs < 40


@pytest.mark.parametrize(
    "wrong", [{"trees": 0}, {"depth": -1}, {"row_share": 0}, {"learning_rate": 1.5}]
)
def test_rejects_invalid_tree_settings(sets, wrong):
    with pytest.raises(ValueError, match="tree"):
        candidates.fit_trees([TreeSettings("gb", **wrong)], sets)


def test_trials_and_folds_share_one_job_per_additional_tree_level(sets, monkeypatch):
    def count_jobs(n_trees):
        trials = [
            TreeSettings("gb", trees=n_trees, depth=2),
            TreeSettings("xgb", trees=n_trees, depth=2),
        ]
        return fit_and_count_jobs(trials, folds)[1]

    monkeypatch.setattr(candidates, "tree_tasks", lambda n_rows, cores: 2)
    folds = TrainingSets(
        sets.examples, [sets.examples.rows.site_id % 2 == fold for fold in range(2)]
    )
    assert count_jobs(6) - count_jobs(1) == 5 * 2


def test_batched_trial_matches_standalone_fit(sets, monkeypatch):
    small_trial = TreeSettings("xgb", trees=2)
    large_trial = TreeSettings("xgb", trees=3)
    (standalone_model,) = candidates.fit_candidates([small_trial], sets)[small_trial]
    monkeypatch.setattr(candidates, "tree_tasks", lambda n_rows, cores: 2)
    batched_models = candidates.fit_candidates(
        [large_trial, small_trial],
        TrainingSets(sets.examples, [~is_training(), is_training()]),
    )
    assert [
        batched_models[trial][1].trees.stages[-1].getNumTrees
        for trial in (small_trial, large_trial)
    ] == [2, 3]
    np.testing.assert_allclose(
        predict_probabilities(batched_models[small_trial][1], sets),
        predict_probabilities(standalone_model, sets),
        atol=1e-12,
    )


def test_boosting_matches_mllib_with_fewer_jobs_than_tree_levels(sets):
    gb_settings = TreeSettings("gb", trees=15)
    fitted_models, n_jobs = fit_and_count_jobs([gb_settings], sets)
    assert n_jobs < 15 * 3
    expected = predict_probabilities(fit_with_mllib(gb_settings, sets), sets)
    np.testing.assert_allclose(
        predict_probabilities(fitted_models[gb_settings][0], sets), expected, atol=1e-7
    )


def test_random_forest_approximates_mllib_and_ignores_row_order(sets):
    rf_settings = TreeSettings("rf", trees=100)
    df = sets.examples.rows
    reordered_sets = TrainingSets(
        Examples(df.orderBy(df.site_id.desc()), FEATURES), [is_training()]
    )
    original_probs, reordered_probs = (
        predict_probabilities(
            candidates.fit_candidates([rf_settings], training_sets)[rf_settings][0],
            sets,
        )
        for training_sets in (sets, reordered_sets)
    )
    np.testing.assert_allclose(original_probs, reordered_probs, atol=1e-12)
    assert (
        np.abs(
            original_probs
            - predict_probabilities(fit_with_mllib(rf_settings, sets), sets)
        ).mean()
        < 0.02
    )
