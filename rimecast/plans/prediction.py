"""Jobs that score feature rows and publish the predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimecast.files import (
    checkpoint_to_shared_dir,
    materialize_as_parquet,
    output_folder,
)
from rimecast.keys import RUN_KEY, SITE_DAY_KEY, SITE_TARGET_KEY
from rimecast.ml.per_site import SITE_MODEL_SCHEMA, score_with_site_models
from rimecast.ml.store import load_model
from rimecast.operators.features import LABEL, feature_names
from rimecast.operators.messages import build_service_messages
from rimecast.operators.runs import build_run_features
from rimecast.operators.scoring import format_run_predictions, score_with_saved_models
from rimecast.plans.features import load_features
from rimecast.plans.history import append_pulled_days
from rimecast.plans.ingest import (
    get_landed_runs,
    landed_sensor_pulls,
    landed_weather_pulls,
)
from rimecast.session import run_concurrently
from rimecast.settings import DEFAULTS, Settings
from rimecast.sources.outputs import (
    open_history,
    get_outbox_table,
    get_prediction_table,
)
from rimecast.sources.sensor_pulls import quarantine_sensor_pulls
from rimecast.sources.tables import read_table, read_tables, write_table
from rimecast.sources.weather_pulls import quarantine_weather_pulls


def _score(
    spark: SparkSession, data_dir: str, rows: DataFrame, settings: Settings
) -> DataFrame:
    catalogs = read_tables(spark, data_dir, "sites", "saved_models", "model_weights")
    return score_with_saved_models(rows, *catalogs, feature_names(settings))


def predict_runs(
    spark: SparkSession,
    data_dir: str,
    sensor_pulls: DataFrame,
    weather_pulls: DataFrame,
    settings: Settings,
    model_dir: str | None = None,
    site_models_dir: str | None = None,
) -> DataFrame:
    """Generate a prediction for every run in the decoded pulls that has features. No model is trained.

    If ``site_models_dir`` is set, sites with a model there use it, and a ``model_source`` column ('own' or 'saved') is
    added. All other sites use the model in ``model_dir``, which raises an error if any of its features is missing.
    Without ``model_dir`` they fall back to their saved models, and sites with no saved model get no prediction.
    """

    def predict_with_shared_models(rows: DataFrame) -> DataFrame:
        if model_dir is None:
            return format_run_predictions(_score(spark, data_dir, rows, settings))
        return format_run_predictions(load_model(spark, model_dir)[0].score(rows))

    features = build_run_features(
        sensor_pulls, weather_pulls, read_table(spark, data_dir, "sites"), settings
    )
    if site_models_dir is None:
        return predict_with_shared_models(features)
    features = checkpoint_to_shared_dir(features)
    site_models = spark.read.schema(SITE_MODEL_SCHEMA).parquet(site_models_dir)
    site_predictions = format_run_predictions(
        score_with_site_models(features, site_models, feature_names(settings))
    )
    fallback_predictions = predict_with_shared_models(
        features.join(site_models, "site_id", "left_anti")
    )
    return site_predictions.withColumn("model_source", F.lit("own")).union(
        fallback_predictions.withColumn("model_source", F.lit("saved"))
    )


def _get_processed_runs(
    spark: SparkSession, data_dir: str, target_date: date | None
) -> DataFrame:
    return (
        get_landed_runs(spark, data_dir, target_date)
        .select(*RUN_KEY)
        .toDF(*SITE_TARGET_KEY)
    )


def store_predictions(
    predictions: DataFrame,
    data_dir: str,
    folder: str,
    target_date: date | None,
    settings: Settings,
) -> None:
    """Upsert predictions for the landed runs, deleting any that are no longer produced. Other runs are unaffected."""
    spark = predictions.sparkSession
    runs = _get_processed_runs(spark, data_dir, target_date)
    get_prediction_table(spark, folder, settings).upsert(
        lambda: predictions, SITE_TARGET_KEY, scope=runs
    )


def store_messages(
    predictions: DataFrame,
    data_dir: str,
    folder: str,
    target_date: date | None,
    settings: Settings,
) -> None:
    """Upsert pending messages for the landed runs, deleting any that are no longer produced. Other runs are unaffected."""
    spark = predictions.sparkSession
    runs = _get_processed_runs(spark, data_dir, target_date)
    messages = build_service_messages(
        predictions, read_table(spark, data_dir, "sensors")
    )
    get_outbox_table(spark, folder, settings).upsert(
        lambda: messages, SITE_TARGET_KEY, scope=runs
    )


def read_pending_messages(
    spark: SparkSession, data_dir: str, folder: str, target_date: date | None
) -> DataFrame:
    """Read the messages for the landed runs from the outbox."""
    return get_outbox_table(spark, folder).read_matching(
        _get_processed_runs(spark, data_dir, target_date), SITE_TARGET_KEY
    )


def daily_prediction_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_date: date | None = None,
    model_dir: str | None = None,
    site_models_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the daily job: ingest landed responses into the history, score each site and write the outgoing messages.

    Processes the runs for ``target_date``, or all landed runs if omitted. Each site uses its own model in
    ``site_models_dir``, falling back to the trained model in ``model_dir`` and then to its saved model. Invalid responses
    go to ``quarantine`` without blocking other sites. Every step is idempotent, so a rerun, even after a partial failure,
    leaves ``history``, ``predictions`` and ``outbox`` in the same state as a single run. Stored data for runs whose
    responses have been purged is never modified.
    """
    folder = output_folder(spark, output_dir)
    sites, sensors = read_tables(spark, data_dir, "sites", "sensors")
    sensor_pulls, weather_pulls, history = run_concurrently(
        spark,
        lambda: materialize_as_parquet(
            landed_sensor_pulls(spark, data_dir, target_date)
        ),
        lambda: materialize_as_parquet(
            landed_weather_pulls(spark, data_dir, target_date)
        ),
        lambda: open_history(spark, data_dir, folder, settings),
    )

    def predict() -> DataFrame:
        pulls = sensor_pulls, weather_pulls
        return checkpoint_to_shared_dir(
            predict_runs(spark, data_dir, *pulls, settings, model_dir, site_models_dir)
        )

    predictions, *_ = run_concurrently(
        spark,
        predict,
        lambda: append_pulled_days(history, sensor_pulls, sites, sensors),
        lambda: quarantine_sensor_pulls(sensor_pulls, folder),
        lambda: quarantine_weather_pulls(weather_pulls, folder),
    )
    run_concurrently(
        spark,
        lambda: store_predictions(predictions, data_dir, folder, target_date, settings),
        lambda: store_messages(predictions, data_dir, folder, target_date, settings),
    )
    return predictions


def prediction_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_date: date | None = None,
    model_dir: str | None = None,
    site_models_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the two service messages for each run's prediction to ``outbox``, then read them back and return them.

    Messages are deleted for runs that no longer produce a prediction. This job does not send anything: delivery is
    left to a downstream consumer of the outbox.
    """
    folder = output_folder(spark, output_dir)
    pulls = landed_sensor_pulls(spark, data_dir, target_date), landed_weather_pulls(
        spark, data_dir, target_date
    )
    predictions = checkpoint_to_shared_dir(
        predict_runs(spark, data_dir, *pulls, settings, model_dir, site_models_dir)
    )
    store_messages(predictions, data_dir, folder, target_date, settings)
    return read_pending_messages(spark, data_dir, folder, target_date)


def score_stored_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every row of the feature table with its site's saved model."""
    scored = _score(spark, data_dir, load_features(spark, data_dir, settings), settings)
    return scored.select(
        *SITE_DAY_KEY,
        "model_id",
        F.col(LABEL).alias("label"),
        "margin",
        "prediction",
        "p_freezing",
        "confidence",
    )


def saved_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score every stored day with its site's saved model, and write class, probability and confidence to ``scores``."""
    return write_table(
        score_stored_days(spark, data_dir, settings),
        f"{output_folder(spark, output_dir)}/scores",
    )
