"""Scoring with linear models stored as tables, with one row per model and one per term."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimecast.functions.verdict import class_confidence, logistic, format_prediction
from rimecast.operators.features import feature_array
from rimecast.operators.lookup import skew_aware_join

TERMS_TYPE = "array<struct<center double, spread double, weight double>>"


def linear_margin(
    values: Column | str, terms: Column | str, intercept: Column
) -> Column:
    """Return the intercept plus the weighted sum of standardised values. Null values and null terms contribute 0."""
    contributions = F.zip_with(
        values,
        terms,
        lambda value, term: term.weight * (value - term.center) / term.spread,
    )
    return F.aggregate(
        contributions, intercept, lambda acc, x: acc + F.coalesce(x, F.lit(0.0))
    )


def attach_model_terms(
    saved_models: DataFrame, model_weights: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add a ``terms`` array to each model, in the order of ``features`` and null where the model has no weight."""
    names = F.split(F.lit(",".join(features)), ",")
    entry = F.struct("feature", F.struct("center", "spread", "weight"))
    term_maps = (
        model_weights.where(F.array_contains(names, F.col("feature")))
        .groupBy("model_id")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("by_name"))
    )
    terms = F.transform(names, lambda name: F.try_element_at("by_name", name))
    return (
        saved_models.join(term_maps, "model_id", "left")
        .withColumn("terms", terms)
        .drop("by_name")
    )


def score_with_saved_models(
    df: DataFrame,
    sites: DataFrame,
    saved_models: DataFrame,
    model_weights: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    """Replace the feature columns with ``model_id``, ``margin``, ``prediction``, ``p_freezing`` and ``confidence``.

    Rows from sites without a saved model are dropped. The last two columns are null for models without probabilities.
    """
    passthrough_cols = [name for name in df.columns if name not in features]
    with_model_id = df.select(
        *passthrough_cols, feature_array(features).alias("values")
    ).join(sites.select("site_id", "model_id"), "site_id")
    models = attach_model_terms(saved_models, model_weights, features)
    margin = F.col("margin")
    return (
        skew_aware_join(with_model_id, models, ["model_id"], spread_by="site_id")
        .withColumn("margin", linear_margin("values", "terms", F.col("intercept")))
        .select(
            *passthrough_cols,
            "model_id",
            "margin",
            (margin > 0).cast("int").alias("prediction"),
            F.when(F.col("has_proba"), logistic(margin)).alias("p_freezing"),
        )
        .withColumn(
            "confidence", class_confidence(F.col("prediction"), F.col("p_freezing"))
        )
    )


def format_run_predictions(scored_runs: DataFrame) -> DataFrame:
    """Convert scored runs to the published schema, including ``confidence`` and ``verdict``."""
    confidence = class_confidence(F.col("prediction"), F.col("p_freezing"))
    return scored_runs.select(
        "site_id",
        F.col("run_date").alias("target_date"),
        "feature_day",
        "prediction",
        "p_freezing",
        confidence.alias("confidence"),
        format_prediction(F.col("run_date"), F.col("prediction"), confidence).alias(
            "verdict"
        ),
    )
