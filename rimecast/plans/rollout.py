"""Champion/challenger rollout: retrain the shared model and promote it where it outperforms the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimecast.files import checkpoint_to_shared_dir, output_folder
from rimecast.functions.metrics import confusion_counts, f1
from rimecast.keys import SITE_DAY_KEY
from rimecast.ml.candidates import fit_logistic
from rimecast.ml.classifiers import LinearModel
from rimecast.ml.examples import Examples, is_training
from rimecast.ml.training_sets import TrainingSets
from rimecast.operators.features import feature_names, training_features
from rimecast.operators.scoring import score_with_saved_models
from rimecast.plans.features import load_features
from rimecast.settings import DEFAULTS, Settings
from rimecast.sources.tables import (
    SCHEMAS,
    read_tables,
    create_small_dataframe,
    table_path,
    write_table,
)

_CATALOGS = ("sites", "saved_models", "model_weights")
_RESULT_SCHEMA = (
    "site_id bigint, local_day date, label bigint, old_model_id bigint, old_prediction int, p_challenger double, "
    "promoted boolean, new_prediction int"
)


def model_rollout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a logistic regression challenger, and promote it where it outperforms the saved model on a holdout set.

    The latest ``test_share`` of each site's days, rounded up, is held out. A saved model is replaced at all its sites
    if the challenger has a higher F1 on their holdout days. Sites without a model are always assigned the challenger.
    Writes updated copies of sites, saved_models and model_weights to ``rollout``; the input is never modified, so the
    job is idempotent. Returns each holdout day with its predictions before and after the rollout. If the training set
    does not contain both classes, the tables are copied unchanged and the result is empty.
    """
    folder = f"{output_folder(spark, output_dir)}/rollout"
    catalogs = read_tables(spark, data_dir, *_CATALOGS)
    examples = _hold_out_latest_days(load_features(spark, data_dir, settings), settings)
    challenger_examples = examples.narrowed_to(training_features(settings))
    training_sets = TrainingSets(challenger_examples, [is_training()])
    if not training_sets.has_both_labels(0):
        _write_catalogs(catalogs, folder)
        return create_small_dataframe(spark, [], _RESULT_SCHEMA)

    challenger = fit_logistic(training_sets)[0]
    holdout = examples.where(~is_training()).unpacked().drop("label", "split")
    old_scores = score_with_saved_models(holdout, *catalogs, examples.features)
    old_predictions = old_scores.selectExpr(
        *SITE_DAY_KEY, "model_id AS old_model_id", "prediction AS old_prediction"
    )
    challenger_scores = challenger.score_packed(
        challenger_examples.where(~is_training()).rows
    ).drop("values")
    comparison = checkpoint_to_shared_dir(
        challenger_scores.join(old_predictions, list(SITE_DAY_KEY), "left")
    )

    model_id = _next_model_id(catalogs)
    new_catalogs = _write_catalogs(
        _with_challenger(
            catalogs, challenger, model_id, _find_outperformed_models(comparison)
        ),
        folder,
    )
    new_scores = score_with_saved_models(holdout, *new_catalogs, examples.features)
    new_predictions = new_scores.selectExpr(
        *SITE_DAY_KEY,
        f"model_id = {model_id} AS promoted",
        "prediction AS new_prediction",
    )
    return comparison.join(new_predictions, list(SITE_DAY_KEY)).selectExpr(
        *SITE_DAY_KEY,
        "label",
        "old_model_id",
        "old_prediction",
        "p_freezing AS p_challenger",
        "promoted",
        "new_prediction",
    )


def _hold_out_latest_days(features: DataFrame, settings: Settings) -> Examples:
    packed = Examples.packed(features, feature_names(settings), settings)
    site_window = Window.partitionBy("site_id")
    # Cast to decimal: floating-point error can push a whole-number product slightly higher, which ceil would round up.
    n_holdout = F.ceil(
        F.count("*").over(site_window)
        * F.lit(settings.test_share).cast("decimal(9, 8)")
    )
    is_holdout = (
        F.row_number().over(site_window.orderBy(F.desc("local_day"))) <= n_holdout
    )
    split_df = packed.rows.withColumn(
        "split", F.when(is_holdout, "test").otherwise("train")
    )
    return Examples(checkpoint_to_shared_dir(split_df), packed.features)


def _find_outperformed_models(comparison: DataFrame) -> DataFrame:
    def compute_f1(prediction_col: str, output_col: str) -> DataFrame:
        counts = comparison.groupBy(F.col("old_model_id").alias("model_id")).agg(
            *confusion_counts(prediction_col)
        )
        return counts.select("model_id", f1().alias(output_col))

    return (
        compute_f1("prediction", "new_f1")
        .join(compute_f1("old_prediction", "old_f1"), "model_id")
        .where("new_f1 > old_f1")
    )


def _next_model_id(catalogs: list[DataFrame]) -> int:
    """Return the highest model ID in any catalog (including orphaned weights) plus one, or a lower ID on overflow."""
    site_model_ids, saved_model_ids, weight_model_ids = (
        catalog.select("model_id") for catalog in catalogs
    )
    used_ids = site_model_ids.union(saved_model_ids).union(weight_model_ids)
    return (
        used_ids.select(F.try_add("model_id", F.lit(1)).alias("next"))
        .subtract(used_ids)
        .agg(F.max("next"))
        .first()[0]
        or 0
    )


def _with_challenger(
    catalogs: list[DataFrame],
    challenger: LinearModel,
    model_id: int,
    outperformed_models: DataFrame,
) -> list[DataFrame]:
    sites, models, weights = catalogs
    spark = sites.sparkSession
    retained_models = models.join(outperformed_models, "model_id", "left_anti").select(
        "model_id", F.col("model_id").alias("kept")
    )
    updated_sites = sites.join(retained_models, "model_id", "left").withColumn(
        "model_id", F.coalesce("kept", F.lit(model_id))
    )
    new_model = create_small_dataframe(
        spark,
        [(model_id, "logreg", True, challenger.intercept)],
        SCHEMAS["saved_models"],
    )
    new_weights = create_small_dataframe(
        spark,
        [(model_id, *term.values()) for term in challenger.terms()],
        SCHEMAS["model_weights"],
    )
    return [
        updated_sites.select(sites.columns),
        models.union(new_model),
        weights.union(new_weights),
    ]


def _write_catalogs(catalogs: list[DataFrame], folder: str) -> list[DataFrame]:
    return [
        write_table(df, table_path(folder, name))
        for name, df in zip(_CATALOGS, catalogs)
    ]
