"""Evaluation of all saved linear models on the same examples."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rimecast.functions.metrics import accuracy, confusion_counts, f1
from rimecast.ml.classifiers import LinearModel
from rimecast.ml.examples import Examples
from rimecast.ml.importance import linear_importances
from rimecast.ml.scaling import Scaler
from rimecast.operators.scoring import attach_model_terms
from rimecast.settings import DEFAULTS, Settings

# Models are serialized with the tasks, up to this many per pass over the examples. More models require more passes.
MODELS_PER_PASS = 32

_CONFUSION_COLUMNS = ["n_rows", "tp", "fp", "fn", "tn"]
_UNUSED_TERM = Row(center=0.0, spread=1.0, weight=0.0)


def compare_saved_models(
    examples: Examples, saved_models: DataFrame, model_weights: DataFrame
) -> DataFrame:
    """Compute confusion matrix counts, accuracy and F1 for each saved model over all examples."""

    def compute_confusion_counts(models: Mapping[int, LinearModel]) -> DataFrame:
        predictions = [
            F.struct(F.lit(model_id), (model.margin() > 0).cast("int"))
            for model_id, model in models.items()
        ]
        prediction_array = F.array(*predictions).cast(
            "array<struct<model_id bigint, prediction int>>"
        )
        scored = examples.rows.select("label", F.inline(prediction_array))
        return scored.groupBy("model_id").agg(
            F.count("*").alias("n_rows"), *confusion_counts()
        )

    counts = _evaluate_in_passes(
        compute_confusion_counts, saved_models, model_weights, examples.features
    )
    metrics = (
        saved_models.select("model_id", "model_name")
        .join(counts, "model_id", "left")
        .fillna(0, _CONFUSION_COLUMNS)
    )
    return metrics.withColumns({"accuracy": accuracy(), "f1": f1()})


def saved_model_importances(
    examples: Examples,
    saved_models: DataFrame,
    model_weights: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute permutation importance for each saved model's terms. Features missing from the examples get 0."""
    importances = _evaluate_in_passes(
        lambda models: linear_importances(models, examples, settings),
        saved_models,
        model_weights,
        examples.features,
    )
    by_model = importances.groupBy("model_id").agg(
        F.max("base_f1").alias("base_f1"),
        F.expr(
            "map_from_entries(collect_list((feature, (importance, importance_std)))) AS by_feature"
        ),
    )
    return model_weights.join(by_model, "model_id").selectExpr(
        "model_id",
        "feature",
        "base_f1",
        "coalesce(try_element_at(by_feature, feature).importance, 0D) AS importance",
        "coalesce(try_element_at(by_feature, feature).importance_std, 0D) AS importance_std",
    )


def _evaluate_in_passes(
    evaluate: Callable[[Mapping[int, LinearModel]], DataFrame],
    saved_models: DataFrame,
    model_weights: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    models = _iter_linear_models(saved_models, model_weights, features)
    results = [evaluate(dict(islice(models, MODELS_PER_PASS)))]
    while model_batch := dict(islice(models, MODELS_PER_PASS)):
        results.append(evaluate(model_batch))
    return reduce(DataFrame.union, results)


def _iter_linear_models(
    saved_models: DataFrame, model_weights: DataFrame, features: Sequence[str]
) -> Iterator[tuple[int, LinearModel]]:
    for row in attach_model_terms(
        saved_models, model_weights, features
    ).toLocalIterator():
        centers, spreads, weights = np.array(
            [term or _UNUSED_TERM for term in row.terms]
        ).T
        yield row.model_id, LinearModel(
            Scaler(tuple(features), centers, spreads), weights, row.intercept
        )
