"""Training for the five candidate classifiers.

=========== ==========================================================================================
``logreg``  logistic regression
``svm_rbf`` support vector classifier with an RBF kernel
``rf``      random forest
``gb``      gradient-boosted trees
``xgb``     slower, deeper boosting with row subsampling per tree and feature subsampling per split
=========== ==========================================================================================

A single-class training set produces a constant model that predicts that class.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from rimecast.ml import newton
from rimecast.ml.binning import Block, bin_edges, binned_blocks
from rimecast.ml.classifiers import (
    Classifier,
    FourierMap,
    KernelModel,
    LinearModel,
    TreeModel,
)
from rimecast.ml.ensembles import Tree, grow_ensembles
from rimecast.ml.examples import Examples, is_training
from rimecast.ml.training_sets import TrainingSets
from rimecast.ml.tree_export import as_mllib_model
from rimecast.session import run_concurrently
from rimecast.settings import DEFAULTS, TREE_DEFAULTS, Settings, TreeSettings

# A candidate is specified by name or, for tree models, by custom settings.
Candidate = str | TreeSettings

TREE_CANDIDATES = tuple(TREE_DEFAULTS)
CANDIDATES = ("logreg", "svm_rbf", *TREE_CANDIDATES)

_KERNEL_COMPONENTS = 256
# Tree training runs one job per level, and overhead dominates in tasks with fewer rows than this.
_MIN_ROWS_PER_TREE_TASK = 4000
# A task's rows are cached together; each takes one byte per feature plus eight per boosted model.
_MAX_ROWS_PER_TREE_TASK = 250_000
# Maximum tree depth supported by MLlib.
_MAX_TREE_DEPTH = 30


def fit_logistic(sets: TrainingSets) -> list[LinearModel]:
    """Fit one logistic regression model per training set."""
    weights = _fit_weights(
        sets, newton.log_loss, lambda scaled: scaled, len(sets.examples.features)
    )
    return [
        (
            LinearModel(scaler, weights[index][:-1], float(weights[index][-1]))
            if index in weights
            else _build_constant_model(sets, index)
        )
        for index, scaler in enumerate(sets.scalers)
    ]


def fit_kernel_svm(
    sets: TrainingSets, settings: Settings = DEFAULTS
) -> list[Classifier]:
    """Fit one support vector classifier per training set, with kernel ``gamma = 1 / n_features``."""
    n_features = len(sets.examples.features)
    kernel = FourierMap.draw(
        n_features, _KERNEL_COMPONENTS, 1 / n_features, settings.seed
    )
    weights = _fit_weights(sets, newton.squared_hinge, kernel.apply, _KERNEL_COMPONENTS)
    return [
        (
            KernelModel(scaler, kernel, weights[index][:-1], float(weights[index][-1]))
            if index in weights
            else _build_constant_model(sets, index)
        )
        for index, scaler in enumerate(sets.scalers)
    ]


def fit_trees(
    candidates: Sequence[Candidate], sets: TrainingSets, settings: Settings = DEFAULTS
) -> list[list[Classifier]]:
    """Fit the tree candidates on each training set. Boosting needs many short passes, so all fits share them."""
    spark = sets.examples.rows.sparkSession
    n_features = len(sets.examples.features)
    models = [
        [_build_constant_model(sets, index) for _ in candidates]
        for index in sets.indexes
    ]
    trainable_indexes = list(filter(sets.has_both_labels, sets.indexes))
    if not candidates or not trainable_indexes:
        return models
    configs = [_tree_settings(candidate, settings) for candidate in candidates]
    cores_per_set = math.ceil(spark.sparkContext.defaultParallelism / len(sets.indexes))

    def bin_features(index: int) -> tuple[list[np.ndarray], RDD[Block]]:
        df = sets.examples.rows.where(sets.conditions[index])
        scaler = sets.scalers[index]
        n_rows = sets.n_rows[index]
        edges = bin_edges(df, scaler, n_rows, settings.seed)
        return edges, binned_blocks(
            df, scaler, edges, tree_tasks(n_rows, cores_per_set), settings.seed
        )

    def export_models(
        index: int, edges: list[np.ndarray], ensembles: list[list[Tree]]
    ) -> None:
        stages = (
            as_mllib_model(spark, build_tree_estimator(config, settings), trees, edges)
            for config, trees in zip(configs, ensembles)
        )
        models[index] = [
            TreeModel(sets.scalers[index], PipelineModel([stage])) for stage in stages
        ]

    all_edges, blocks = zip(
        *run_concurrently(
            spark, *(partial(bin_features, index) for index in trainable_indexes)
        )
    )
    all_trees = grow_ensembles(blocks, configs, n_features, settings.seed)
    run_concurrently(
        spark,
        *(
            partial(export_models, *args)
            for args in zip(trainable_indexes, all_edges, all_trees)
        ),
    )
    return models


def tree_tasks(n_rows: int, n_cores: int) -> int:
    """Return the number of tasks for a training set, given its size and allocated cores.

    At every level of every tree, each task builds and sends histograms whose size is independent of its row count.
    Running more tasks than cores only adds overhead, so use as few full waves of tasks as memory allows.
    """
    tasks_per_wave = max(n_cores, 2)
    n_waves = math.ceil(n_rows / (tasks_per_wave * _MAX_ROWS_PER_TREE_TASK))
    return min(math.ceil(n_rows / _MIN_ROWS_PER_TREE_TASK), tasks_per_wave * n_waves)


def fit_candidates(
    candidates: Sequence[Candidate], sets: TrainingSets, settings: Settings = DEFAULTS
) -> dict[Candidate, list[Classifier]]:
    """Fit each candidate on each training set and return the models keyed by candidate."""
    if unknown := sorted(
        name for name in candidates if isinstance(name, str) and name not in CANDIDATES
    ):
        raise ValueError(f"unknown candidates: {', '.join(unknown)}")
    tree_candidates = [
        candidate
        for candidate in candidates
        if isinstance(candidate, TreeSettings) or candidate in TREE_CANDIDATES
    ]
    models_by_set = fit_trees(tree_candidates, sets, settings)
    models = {
        candidate: [set_models[i] for set_models in models_by_set]
        for i, candidate in enumerate(tree_candidates)
    }
    if "logreg" in candidates:
        models["logreg"] = fit_logistic(sets)
    if "svm_rbf" in candidates:
        models["svm_rbf"] = fit_kernel_svm(sets, settings)
    return {candidate: models[candidate] for candidate in candidates}


def fit_on_training_rows(
    name: str, examples: Examples, settings: Settings = DEFAULTS
) -> Classifier:
    """Fit one candidate on the training split only."""
    return fit_candidates([name], TrainingSets(examples, [is_training()]), settings)[
        name
    ][0]


def _fit_weights(
    sets: TrainingSets,
    loss: newton.Loss,
    feature_map: Callable[[np.ndarray], np.ndarray],
    n_inputs: int,
) -> dict[int, np.ndarray]:
    """Fit weights for every training set with both classes. Each Newton step is one pass, shared by all sets."""
    scalers = sets.scalers

    def evaluate(trial_weights: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        def compute_derivatives(
            index: int, values: np.ndarray, labels: np.ndarray
        ) -> np.ndarray:
            return newton.derivatives(
                loss,
                feature_map(scalers[index].scale(values)),
                labels,
                trial_weights[index],
            )

        return sets.total(compute_derivatives, trial_weights)

    return newton.minimise(
        evaluate, filter(sets.has_both_labels, sets.indexes), n_inputs
    )


def _build_constant_model(sets: TrainingSets, index: int) -> LinearModel:
    return LinearModel.constant(
        sets.scalers[index], positive=sets.n_positive[index] > 0
    )


def build_tree_estimator(
    candidate: Candidate, settings: Settings = DEFAULTS
) -> Estimator:
    """Build the MLlib estimator that supplies a tree model's params, which depend only on the settings."""
    config = _tree_settings(candidate, settings)
    common_params = {
        "maxDepth": config.depth,
        "subsamplingRate": config.row_share,
        "featureSubsetStrategy": (
            "sqrt" if config.feature_share is None else str(float(config.feature_share))
        ),
        "seed": settings.seed,
        "predictionCol": "",
    }
    if config.model == "rf":
        return RandomForestClassifier(numTrees=config.trees, **common_params)
    return GBTClassifier(
        maxIter=config.trees, stepSize=config.learning_rate, **common_params
    )


def _tree_settings(candidate: Candidate, settings: Settings) -> TreeSettings:
    config = settings.completed(
        TreeSettings(candidate) if isinstance(candidate, str) else candidate
    )
    rates = (
        config.row_share,
        config.feature_share,
        None if config.model == "rf" else config.learning_rate,
    )
    if any(rate is not None and not 0 < rate <= 1 for rate in rates):
        raise ValueError(
            "the shares and the learning rate of trees must be above 0 and at most 1"
        )
    if config.trees < 1 or not 0 <= config.depth <= _MAX_TREE_DEPTH:
        raise ValueError(
            f"a model needs at least one tree, of a depth from 0 to {_MAX_TREE_DEPTH}"
        )
    return config
