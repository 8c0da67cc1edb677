"""Test training and evaluation jobs against brute-force implementations on the reference SQL feature table."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from rimecast import Settings
from rimecast.ml.candidates import fit_candidates
from rimecast.operators.features import LABEL, training_features
from rimecast.plans import prediction, records, rollout, training
from tests.fleet import CATALOGS
from tests.support import (
    assert_same_rows,
    query,
    to_sorted_rows,
    run_reference_sql,
    write_tables,
)

FEATURES = list(training_features())
KEY = ["site_id", "local_day"]


class ReferenceLogisticModel:
    """L2-regularized logistic regression, fitted with full-batch damped Newton iterations."""

    def __init__(self, pdf: pd.DataFrame, label: str = LABEL):
        self.centers = pdf[FEATURES].mean().fillna(0)
        stddevs = pdf[FEATURES].fillna(self.centers).std(ddof=0)
        self.spreads = stddevs.where(stddevs >= 1e-9, np.inf)
        design = self.design(pdf)
        labels = pdf[label].to_numpy()
        penalty = np.diag([1.0] * len(FEATURES) + [0.0])
        self.weights = np.zeros(len(penalty))
        for _ in range(60):
            probs = (1 + np.tanh(design @ self.weights / 2)) / 2
            hessian = design.T * (probs * (1 - probs)) @ design + penalty
            self.weights -= (
                np.linalg.solve(
                    hessian, design.T @ (probs - labels) + penalty @ self.weights
                )
                / 2
            )
        losses = np.logaddexp(0, (1 - 2 * labels) * (design @ self.weights))
        self.objective = losses.sum() + self.weights @ penalty @ self.weights / 2

    def design(self, pdf: pd.DataFrame) -> np.ndarray:
        return (
            ((pdf[FEATURES] - self.centers) / self.spreads)
            .fillna(0)
            .copy()
            .assign(one=1.0)
            .to_numpy()
        )

    def predict(self, pdf: pd.DataFrame) -> np.ndarray:
        return (1 + np.tanh(self.design(pdf) @ self.weights / 2)) / 2


@pytest.fixture(scope="module")
def table(awkward_dir) -> pd.DataFrame:
    return run_reference_sql("feature_table_build", awkward_dir).to_pandas()


@pytest.fixture(scope="module")
def runs(awkward_dir) -> pd.DataFrame:
    return (
        run_reference_sql("run_feature_rows", awkward_dir)
        .to_pandas()
        .rename(columns={"run_date": "target_date"})
    )


def with_features(result_df, features_pdf: pd.DataFrame) -> pd.DataFrame:
    return (
        result_df.toArrow()
        .to_pandas()
        .merge(features_pdf, on=KEY, validate="one_to_one")
    )


def assert_scored_by(model: ReferenceLogisticModel, scored_pdf: pd.DataFrame):
    np.testing.assert_allclose(
        scored_pdf.p_freezing, model.predict(scored_pdf), atol=1e-3
    )
    assert (scored_pdf.prediction == (scored_pdf.p_freezing > 0.5)).all()


def test_train_test_split_is_written_and_independent_of_partitioning(
    spark, awkward_dir, table, tmp_path, set_option
):
    split_rows = to_sorted_rows(
        training.train_test_split(spark, awkward_dir, str(tmp_path))
    )
    test_df = spark.read.parquet(f"{tmp_path}/examples/split=test")
    assert len(split_rows) == len(table)
    assert set(FEATURES) < set(test_df.columns)
    assert abs(test_df.count() - 0.2 * len(table)) <= 2 * len(table) ** 0.5
    set_option("spark.sql.shuffle.partitions", "3")
    assert (
        to_sorted_rows(training.load_examples(spark, awkward_dir).rows.drop("values"))
        == split_rows
    )


def test_scaler_is_fitted_on_training_split(spark, awkward_dir, table):
    scaled_pdf = with_features(training.feature_scaling(spark, awkward_dir), table)
    expected = ReferenceLogisticModel(scaled_pdf[scaled_pdf.split == "train"]).design(
        scaled_pdf
    )[:, :-1]
    np.testing.assert_allclose(np.stack(scaled_pdf.scaled), expected, atol=1e-9)


@pytest.mark.parametrize(
    ("job", "label"),
    [
        (training.fit_logistic_regression, LABEL),
        (training.fit_switch_label, "switch_tomorrow"),
    ],
)
def test_logistic_regression_converges_to_reference_solution(
    spark, awkward_dir, table, job, label
):
    labelled_pdf = (
        table
        if label == LABEL
        else table.merge(
            run_reference_sql("switch_labels", awkward_dir).to_pandas(), on=KEY
        )
    )
    scored_pdf = with_features(job(spark, awkward_dir), labelled_pdf)
    assert len(scored_pdf) == len(labelled_pdf)
    assert (scored_pdf.label == scored_pdf[label]).all()
    assert_scored_by(
        ReferenceLogisticModel(scored_pdf[scored_pdf.split == "train"], label),
        scored_pdf,
    )


def test_exported_coefficients_match_reference_model(spark, awkward_dir, table):
    actual_pdf = (
        training.logistic_coefficients(spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .set_index("feature")
    )
    reference = ReferenceLogisticModel(table)
    np.testing.assert_allclose(
        actual_pdf.weight[[*FEATURES, "intercept"]], reference.weights, atol=1e-3
    )
    np.testing.assert_allclose(
        actual_pdf.loc[FEATURES, ["center", "spread"]].T,
        [reference.centers, reference.spreads],
    )


def test_fits_one_model_per_site_with_both_classes(spark, awkward_dir, table, tmp_path):
    actual = {
        row.site_id: row
        for row in training.per_site_models(spark, awkward_dir, str(tmp_path)).collect()
    }
    sites = {
        site_id: site_pdf.sort_values(KEY)
        for site_id, site_pdf in table.groupby("site_id")
        if site_pdf[LABEL].nunique() == 2
    }
    assert actual.keys() == sites.keys() != set()
    for site_id, site_pdf in sites.items():
        reference = ReferenceLogisticModel(site_pdf)
        assert (actual[site_id].n_rows, actual[site_id].feature_day) == (
            len(site_pdf),
            site_pdf.local_day.max(),
        )
        assert actual[site_id].objective == pytest.approx(reference.objective, rel=1e-6)
        assert actual[site_id].p_freezing == pytest.approx(
            reference.predict(site_pdf)[-1], abs=1e-3
        )
    assert [
        term.feature
        for term in spark.read.parquet(f"{tmp_path}/site_models").first().terms
    ] == FEATURES


def test_reloaded_model_produces_identical_scores(spark, awkward_dir, table):
    scored_pdf = training.model_save_reload(spark, awkward_dir).toArrow().to_pandas()
    assert len(scored_pdf) == len(table)
    assert (scored_pdf.p_trained == scored_pdf.p_loaded).all()
    assert set(zip(scored_pdf.model_name, scored_pdf.n_features)) == {("logreg", 109)}


def test_runs_are_scored_by_retrained_model(spark, awkward_dir, table, runs):
    scored_pdf = (
        training.retrain_and_predict(spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .merge(runs, how="outer")
    )
    assert len(scored_pdf) == len(runs)
    assert_scored_by(ReferenceLogisticModel(table), scored_pdf)


def test_runs_are_scored_by_per_site_models(spark, awkward_dir, table, runs):
    scored_pdf = (
        training.per_site_predictions(spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .merge(runs)
    )
    trainable_pdf = table.groupby("site_id").filter(
        lambda site_pdf: site_pdf[LABEL].nunique() == 2
    )
    assert len(scored_pdf) == runs.site_id.isin(trainable_pdf.site_id).sum() > 0
    for site_id, predictions_pdf in scored_pdf.groupby("site_id"):
        assert_scored_by(
            ReferenceLogisticModel(table[table.site_id == site_id]), predictions_pdf
        )


def test_daily_job_publishes_from_stored_site_models_without_refitting(
    spark, awkward_dir, table, runs, tmp_path
):
    training.per_site_models(spark, awkward_dir, str(tmp_path))
    model_files = set(tmp_path.glob("site_models/*"))
    actual_pdf = (
        training.own_model_daily_run(spark, awkward_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert set(tmp_path.glob("site_models/*")) == model_files
    owners = set(
        table.groupby("site_id")
        .filter(lambda site_pdf: site_pdf[LABEL].nunique() == 2)
        .site_id
    )
    site_model_pdf = actual_pdf[actual_pdf.model_source == "own"].merge(runs)
    saved_model_pdf = actual_pdf[actual_pdf.model_source == "saved"]
    assert len(site_model_pdf) == runs.site_id.isin(owners).sum() > 0
    for site_id, predictions_pdf in site_model_pdf.groupby("site_id"):
        assert_scored_by(
            ReferenceLogisticModel(table[table.site_id == site_id]), predictions_pdf
        )
    expected_pdf = (
        run_reference_sql("daily_prediction_run", awkward_dir)
        .to_pandas()
        .query("site_id not in @owners")
    )
    assert (
        sorted(zip(saved_model_pdf.site_id, saved_model_pdf.verdict))
        == sorted(zip(expected_pdf.site_id, expected_pdf.verdict))
        != []
    )
    published_pdf = site_model_pdf.dropna(subset=["service", "confidence_percent"])
    assert (
        list(published_pdf.service)
        == list(published_pdf.prediction.map({0: "turn_off", 1: "turn_on"}))
        != []
    )
    np.testing.assert_allclose(
        published_pdf.confidence_percent, 100 * published_pdf.confidence, atol=0.005
    )


def test_rollout_promotes_challenger_where_f1_improves_and_registers_it_once(
    spark, awkward_dir, table, tmp_path
):
    def f1(predicted, label):
        return 2 * (predicted * label).sum() / max(predicted.sum() + label.sum(), 1)

    rollout.model_rollout(spark, awkward_dir, str(tmp_path))
    rollout_pdf = with_features(
        rollout.model_rollout(spark, awkward_dir, str(tmp_path)), table
    )
    days_by_site = table.groupby("site_id").local_day
    is_holdout = (
        days_by_site.rank(ascending=False) <= (days_by_site.transform("size") + 4) // 5
    )
    assert (
        len(rollout_pdf)
        == len(rollout_pdf.merge(table[is_holdout][KEY]))
        == is_holdout.sum()
    )
    np.testing.assert_allclose(
        rollout_pdf.p_challenger,
        ReferenceLogisticModel(table[~is_holdout]).predict(rollout_pdf),
        atol=1e-3,
    )

    champion_pdf = rollout_pdf.merge(
        run_reference_sql("saved_model_scores", awkward_dir).to_pandas(),
        on=KEY,
        how="left",
    )
    np.testing.assert_array_equal(
        champion_pdf[["old_model_id", "old_prediction"]],
        champion_pdf[["model_id", "prediction"]],
    )
    for model_id, group in rollout_pdf.groupby("old_model_id", dropna=False):
        should_promote = pd.isna(model_id) or f1(
            group.p_challenger > 0.5, group.label
        ) > f1(group.old_prediction, group.label)
        assert set(group.promoted) == {should_promote}
        assert (
            group.new_prediction
            == (group.p_challenger > 0.5 if should_promote else group.old_prediction)
        ).all()
    for name, n_added in (("saved_models", 1), ("model_weights", 109)):
        before_df, after_df = (
            spark.read.parquet(f"{root}/{name}.parquet")
            for root in (awkward_dir, tmp_path / "rollout")
        )
        assert after_df.count() == before_df.count() + n_added
        assert_same_rows(after_df.join(before_df, "model_id", "left_semi"), before_df)


def test_rollout_is_noop_without_both_classes(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **CATALOGS)
    assert to_sorted_rows(rollout.model_rollout(spark, data_dir, str(tmp_path))) == []
    assert (
        to_sorted_rows(spark.read.parquet(f"{tmp_path}/rollout/sites.parquet"))
        == CATALOGS["sites"]
    )


def test_training_run_saves_best_model_and_record_readable_by_reports(
    spark, awkward_dir, table, tmp_path
):
    settings = Settings(
        trees=2,
        folds=3,
        shuffles=2,
        training_days=300,
        excluded_features=("internal_temp_min",),
    )
    results = training.model_training_run(
        spark, awkward_dir, str(tmp_path), settings
    ).collect()
    (winner,) = [row for row in results if row.is_winner]
    assert [row.model for row in results] == list(settings.candidates)
    assert winner == min(results, key=lambda row: (-row.mean_f1, row.model))
    assert [row.test_accuracy is not None for row in results] == [
        row.is_winner for row in results
    ]
    assert (
        winner.n_rows
        == sum((table.local_day.max() - day).days <= 300 for day in table.local_day)
        < len(table)
    )

    record_json = Path(tmp_path, "model", "record.json").read_text()
    data_dir = write_tables(tmp_path / "in", training_records=[(1, 1, record_json)])
    summary_df = records.training_record_load(spark, data_dir)
    loaded_rows = to_sorted_rows(
        summary_df, "model_name", "accuracy", "n_test", "n_features", "is_latest"
    )
    assert loaded_rows == [
        (winner.model, winner.test_accuracy, winner.n_test, 108, True)
    ]
    assert records.select_best_model(spark, data_dir).first().kept_is_best
    assert records.rank_importances(spark, data_dir).count() == 108
    assert json.loads(record_json)["config"].keys() == vars(settings).keys()

    messages_df = prediction.prediction_publish(
        spark, awkward_dir, model_dir=f"{tmp_path}/model"
    )
    assert (
        messages_df.where("site_id = 907").count() > 0
    ), "a site without a saved model of its own is served too"
