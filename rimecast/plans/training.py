"""Jobs that train classifiers on the stored history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimecast.files import output_folder
from rimecast.functions.sampling import random_split
from rimecast.keys import SITE_DAY_KEY, SITE_TARGET_KEY
from rimecast.ml.candidates import fit_logistic, fit_on_training_rows
from rimecast.ml.examples import Examples, is_training
from rimecast.ml.per_site import fit_site_models, score_with_site_models
from rimecast.ml.selection import train_best_model
from rimecast.ml.store import load_model, save_model, training_record
from rimecast.ml.training_sets import TrainingSets
from rimecast.operators.features import LABEL, training_features
from rimecast.operators.scoring import format_run_predictions
from rimecast.plans.features import run_feature_rows, load_features
from rimecast.plans.ingest import landed_sensor_pulls, landed_weather_pulls
from rimecast.plans.labels import switch_labels
from rimecast.plans.prediction import (
    daily_prediction_run,
    predict_runs,
    read_pending_messages,
)
from rimecast.settings import DEFAULTS, Settings
from rimecast.sources.outputs import PREDICTION_SCHEMA
from rimecast.sources.partitioned import is_write_complete, with_static_overwrite
from rimecast.sources.tables import create_small_dataframe, write_table

_EXAMPLE_COLUMNS = (*SITE_DAY_KEY, "label", "split")
_WEIGHTS_SCHEMA = "feature string, center double, spread double, weight double"
_COMPARISON_SCHEMA = (
    "model string, fold_f1 array<double>, mean_f1 double, std_f1 double, is_winner boolean, test_accuracy double, "
    "test_f1 double, n_rows bigint, n_train bigint, n_test bigint, n_features int"
)


def load_examples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> Examples:
    """Load the historical feature table as training examples."""
    return Examples.of(
        load_features(spark, data_dir, settings), training_features(settings), settings
    )


def load_window_examples(
    spark: SparkSession, data_dir: str, end: date | None, settings: Settings
) -> Examples:
    """Load the examples from ``training_days`` before ``end`` through ``end``, or the latest day if it is None.

    Only these rows are retained for the training passes. A materialized ``feature_table`` is also pruned to this range.
    """
    features = load_features(spark, data_dir, settings)
    last_day = F.lit(end or features.agg(F.max("local_day")).first()[0]).cast("date")
    window_df = features.where(
        F.col("local_day").between(
            F.date_sub(last_day, settings.training_days), last_day
        )
    )
    return Examples.of(window_df, training_features(settings), settings)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a seeded random train/test split of the feature rows to ``examples``, partitioned by ``split``."""
    path = f"{output_folder(spark, output_dir)}/examples"
    split = random_split(SITE_DAY_KEY, settings.test_share, settings.seed)
    split_df = (
        load_features(spark, data_dir, settings)
        .withColumnRenamed(LABEL, "label")
        .withColumn("split", split)
    )
    with_static_overwrite(split_df.write.partitionBy("split")).parquet(path)
    return spark.read.schema(split_df.schema).parquet(path).select(*_EXAMPLE_COLUMNS)


def feature_scaling(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute and standardize each row's features (in code point order) using training set statistics only."""
    examples = load_examples(spark, data_dir, settings)
    scaler = TrainingSets(examples, [is_training()]).scalers[0]
    return examples.rows.select(*_EXAMPLE_COLUMNS, scaler.scaled().alias("scaled"))


def _fit_and_score(
    model_name: str, examples: Examples, settings: Settings, output: str = "p_freezing"
) -> DataFrame:
    model = fit_on_training_rows(model_name, examples, settings)
    return model.score_packed(examples.rows).select(
        *_EXAMPLE_COLUMNS, "prediction", output
    )


def fit_logistic_regression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train the logistic regression candidate on the training rows, and score all rows."""
    return _fit_and_score("logreg", load_examples(spark, data_dir, settings), settings)


def fit_rbf_svm(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train the RBF-kernel SVM candidate, which outputs a margin instead of a probability, and score all rows."""
    return _fit_and_score(
        "svm_rbf", load_examples(spark, data_dir, settings), settings, output="margin"
    )


def fit_random_forest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train the random forest candidate on the training rows, and score all rows."""
    return _fit_and_score("rf", load_examples(spark, data_dir, settings), settings)


def fit_gradient_boosting(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train the gradient-boosted trees candidate on the training rows, and score all rows."""
    return _fit_and_score("gb", load_examples(spark, data_dir, settings), settings)


def fit_subsampled_boosting(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train the gradient boosting candidate with row and feature subsampling, and score all rows."""
    return _fit_and_score("xgb", load_examples(spark, data_dir, settings), settings)


def fit_switch_label(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train the logistic model on the next day's freezing switch state instead of the calendar label."""
    labeled_df = load_features(spark, data_dir, settings).join(
        switch_labels(spark, data_dir), list(SITE_DAY_KEY)
    )
    examples = Examples.of(
        labeled_df, training_features(settings), settings, label="switch_tomorrow"
    )
    return _fit_and_score("logreg", examples, settings)


def logistic_coefficients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the logistic model on the full history, and write its terms and ``intercept`` to ``coefficients``.

    The result is empty unless the history contains both classes.
    """
    training_sets = TrainingSets(
        load_examples(spark, data_dir, settings), [F.lit(True)]
    )
    rows = []
    if training_sets.has_both_labels(0):
        model = fit_logistic(training_sets)[0]
        rows = [
            *(tuple(term.values()) for term in model.terms()),
            ("intercept", 0.0, 1.0, model.intercept),
        ]
    return write_table(
        create_small_dataframe(spark, rows, _WEIGHTS_SCHEMA),
        f"{output_folder(spark, output_dir)}/coefficients",
    )


def _write_site_models(
    spark: SparkSession, data_dir: str, folder: str, settings: Settings
) -> DataFrame:
    models = fit_site_models(
        load_features(spark, data_dir, settings), training_features(settings)
    )
    return write_table(models, f"{folder}/site_models")


def per_site_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a logistic model for each site with both classes, write them to ``site_models``, and return a summary."""
    return _write_site_models(
        spark, data_dir, output_folder(spark, output_dir), settings
    ).drop("intercept", "terms")


def per_site_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score every landed run with a model trained only on that site's history.

    Writes ``site_models`` and ``site_predictions``. Sites whose history lacks either class get no predictions.
    """
    folder = output_folder(spark, output_dir)
    models = _write_site_models(spark, data_dir, folder, settings)
    scored = score_with_site_models(
        run_feature_rows(spark, data_dir, settings), models, training_features(settings)
    )
    return write_table(format_run_predictions(scored), f"{folder}/site_predictions")


def own_model_daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_date: date | None = None,
    site_models_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the daily job with the stored per-site models, and return every prediction with its pending messages.

    ``site_models_dir`` defaults to ``site_models`` in the output folder, which ``per_site_models`` populates first if
    it has not been fully written. Sites without a per-site model fall back to their saved model.
    """
    folder = output_folder(spark, output_dir)
    models_dir = site_models_dir or f"{folder}/site_models"
    if site_models_dir is None and not is_write_complete(spark, models_dir):
        per_site_models(spark, data_dir, folder, settings)
    predictions = daily_prediction_run(
        spark,
        data_dir,
        folder,
        target_date,
        site_models_dir=models_dir,
        settings=settings,
    )
    messages = (
        read_pending_messages(spark, data_dir, folder, target_date)
        .groupBy(*SITE_TARGET_KEY)
        .agg(
            F.expr("max(if(message_id = 1, service, NULL)) AS service"),
            F.max("confidence_percent").alias("confidence_percent"),
        )
    )
    return predictions.join(messages, list(SITE_TARGET_KEY), "left").select(
        *(
            *SITE_TARGET_KEY,
            "feature_day",
            "model_source",
            "prediction",
            "p_freezing",
            "confidence",
            "verdict",
        ),
        *("service", "confidence_percent"),
    )


def model_save_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the logistic candidate to ``model``, reload it, and return its scores before and after the round trip."""
    folder = f"{output_folder(spark, output_dir)}/model"
    examples = load_examples(spark, data_dir, settings)
    training_sets = TrainingSets(examples, [is_training()])
    trained_model = fit_logistic(training_sets)[0]
    n_train = training_sets.n_rows[0]
    n_test = examples.rows.count() - n_train
    save_model(
        spark,
        trained_model,
        training_record("logreg", trained_model, n_train, n_test, settings),
        folder,
    )

    loaded_model, record = load_model(spark, folder)
    trained_scores = trained_model.score_packed(examples.rows).selectExpr(
        *_EXAMPLE_COLUMNS, "p_freezing AS p_trained", "values"
    )
    return loaded_model.score(
        Examples(trained_scores, examples.features).unpacked()
    ).select(
        *_EXAMPLE_COLUMNS,
        F.lit(record["model_name"]).alias("model_name"),
        F.lit(record["training_data"]["X_train_shape"][1]).alias("n_features"),
        "p_trained",
        F.col("p_freezing").alias("p_loaded"),
        "prediction",
    )


def model_training_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cross-validate the candidates on the training window (a year by default), and save the best with its record.

    Writes the ``model`` folder and returns one row per candidate. Only the best model has test metrics.
    """
    result = train_best_model(
        load_window_examples(spark, data_dir, settings.training_end, settings), settings
    )
    save_model(
        spark, result.model, result.record, f"{output_folder(spark, output_dir)}/model"
    )

    shapes = result.record["training_data"]
    best_metrics = result.record["test_metrics"]
    (n_train, n_features), (n_test, _) = shapes["X_train_shape"], shapes["X_test_shape"]
    rows = []
    for model_name, cv_result in result.record["cv_results"].items():
        is_best = model_name == result.record["model_name"]
        test_metrics = (
            (best_metrics["accuracy"], best_metrics["f1_score"])
            if is_best
            else (None, None)
        )
        sizes = (n_train + n_test, n_train, n_test, n_features)
        rows.append(
            (
                model_name,
                cv_result["scores"],
                cv_result["mean"],
                cv_result["std"],
                is_best,
                *test_metrics,
                *sizes,
            )
        )
    return create_small_dataframe(spark, rows, _COMPARISON_SCHEMA)


def retrain_and_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit one logistic model on the full history, save it, and score every landed run with the saved model.

    Writes ``model`` and ``model_predictions``. The result is empty unless the history contains both classes.
    """
    folder = output_folder(spark, output_dir)
    training_sets = TrainingSets(
        load_examples(spark, data_dir, settings), [F.lit(True)]
    )
    if not training_sets.has_both_labels(0):
        return write_table(
            create_small_dataframe(spark, [], PREDICTION_SCHEMA),
            f"{folder}/model_predictions",
        )
    model = fit_logistic(training_sets)[0]
    save_model(
        spark,
        model,
        training_record("logreg", model, training_sets.n_rows[0], 0, settings),
        f"{folder}/model",
    )
    pulls = landed_sensor_pulls(spark, data_dir), landed_weather_pulls(spark, data_dir)
    predictions = predict_runs(
        spark, data_dir, *pulls, settings, model_dir=f"{folder}/model"
    )
    return write_table(predictions, f"{folder}/model_predictions")
