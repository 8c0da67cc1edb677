"""Reports on the records of past training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimecast.files import checkpoint_to_shared_dir
from rimecast.operators.ranking import keep_top_per_key
from rimecast.sources.tables import read_table
from rimecast.sources.training_records import (
    record_summaries,
    recorded_fold_scores,
    recorded_importances,
)

# Round means before comparing them, so that floating-point summation order cannot break a tie.
_COMPARED_DECIMALS = 9


def _get_latest_record_ids(summaries: DataFrame) -> DataFrame:
    timestamped = summaries.where("trained_at IS NOT NULL")
    return keep_top_per_key(
        timestamped, ["site_id"], ["trained_at", "record_id"]
    ).select("record_id")


def training_record_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each training record's model name, test metrics, shapes and timestamp, and flag the latest per site."""
    summaries = checkpoint_to_shared_dir(
        record_summaries(read_table(spark, data_dir, "training_records"))
    )
    latest_ids = _get_latest_record_ids(summaries).withColumn("is_latest", F.lit(True))
    return summaries.join(latest_ids, "record_id", "left").fillna({"is_latest": False})


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, population standard deviation and minimum of the fold scores, per training run and model."""
    return recorded_fold_scores(read_table(spark, data_dir, "training_records")).drop(
        "kept_model"
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best model by mean F1 among those with no failed folds; compare it to the owner's choice."""
    fold_scores = recorded_fold_scores(read_table(spark, data_dir, "training_records"))
    sort_key = F.struct(-F.round("mean_f1", _COMPARED_DECIMALS), "model", "mean_f1")
    rankings = (
        fold_scores.where("n_folds > 0 AND n_failed = 0")
        .groupBy("record_id", "site_id", "kept_model")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("ranked"))
    )
    return rankings.selectExpr(
        "record_id",
        "site_id",
        "bigint(size(ranked)) AS n_candidates",
        "ranked[0].model AS best_model",
        "ranked[0].mean_f1 AS best_f1",
        "get(ranked, 1).model AS runner_up",
        "kept_model",
        "kept_model <=> ranked[0].model AS kept_is_best",
    )


def rank_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of each training run by descending permutation importance."""
    return recorded_importances(read_table(spark, data_dir, "training_records"))


def fleet_importance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feature importance across each site's latest model, to help decide which features to exclude."""
    records = read_table(spark, data_dir, "training_records")
    latest_records = records.join(
        _get_latest_record_ids(record_summaries(records)), "record_id", "left_semi"
    )
    feature_stats = (
        recorded_importances(latest_records)
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_sites"),
            F.expr("count_if(permutation > 0) AS n_helpful"),
            F.expr("count_if(permutation < 0) AS n_harmful"),
            F.avg("permutation").alias("mean_permutation"),
            F.avg("native").alias("mean_native"),
        )
    )
    # An unpartitioned window is safe here: there is one row per feature, regardless of the number of sites.
    rank_window = Window.orderBy(
        F.round("mean_permutation", _COMPARED_DECIMALS).desc(), "feature"
    )
    return feature_stats.withColumn("fleet_rank", F.row_number().over(rank_window))
