"""Registry of jobs by name. Each takes a SparkSession and a directory of input tables, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rimecast.plans import (
    climate,
    evaluation,
    features,
    history,
    ingest,
    labels,
    prediction,
    quality,
    records,
    rollout,
    training,
)
from rimecast.streaming import prediction as prediction_stream
from rimecast.streaming import pulls as pull_streams
from rimecast.streaming import readings as reading_streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        ingest.sensor_state_scan,
        ingest.sensor_state_decode,
        ingest.sensor_pull_audit,
        ingest.sensor_request_plan,
        ingest.weather_request_plan,
        ingest.due_requests,
        ingest.sensor_ingest,
        ingest.weather_ingest,
        ingest.weather_pull_audit,
        ingest.weather_upsert,
        history.first_run_check,
        history.history_day_coverage,
        history.history_reconcile,
        history.history_snapshot_write,
        history.history_update,
        history.history_csv_import,
        history.history_csv_backfill,
        history.history_csv_export,
        history.onboard_history_folders,
        features.hourly_resample,
        features.interval_resample,
        features.next_day_forecast,
        features.hourly_outer_align,
        features.aligned_hours,
        features.daily_statistics,
        features.feature_table_build,
        features.feature_table_refresh,
        features.run_lookback_readings,
        features.run_feature_rows,
        labels.season_labels,
        labels.switch_labels,
        labels.label_agreement,
        prediction.daily_prediction_run,
        prediction.prediction_publish,
        prediction.saved_model_scores,
        climate.indoor_outdoor_trend,
        climate.boiler_runtime_daily,
        climate.boiler_weather_response,
        climate.fleet_monthly_climate,
        climate.indoor_quantiles,
        quality.sensor_gap_report,
        quality.hour_coverage_report,
        quality.forecast_error,
        quality.reporting_sites_estimate,
        quality.run_health_report,
        quality.feature_label_profile,
        quality.feature_quantiles,
        quality.serving_feature_skew,
        records.training_record_load,
        records.fold_score_summary,
        records.select_best_model,
        records.rank_importances,
        records.fleet_importance_summary,
        pull_streams.stream_history_merge,
        pull_streams.stream_weather_latest,
        reading_streams.stream_hourly_resample,
        reading_streams.stream_indoor_outdoor,
        reading_streams.stream_sensor_status,
        prediction_stream.stream_prediction,
        training.train_test_split,
        training.feature_scaling,
        training.fit_logistic_regression,
        training.fit_rbf_svm,
        training.fit_switch_label,
        training.logistic_coefficients,
        training.per_site_models,
        training.per_site_predictions,
        training.own_model_daily_run,
        rollout.model_rollout,
        training.model_save_reload,
        training.retrain_and_predict,
        training.fit_random_forest,
        training.fit_gradient_boosting,
        training.fit_subsampled_boosting,
        training.model_training_run,
        evaluation.saved_model_metrics,
        evaluation.permutation_importance,
        evaluation.prediction_backtest,
        evaluation.confidence_calibration,
        evaluation.site_holdout_validation,
        evaluation.walk_forward_backtest,
        evaluation.feature_elimination,
        evaluation.native_importance,
        evaluation.cross_validate_candidates,
        evaluation.model_settings_search,
    )
}
