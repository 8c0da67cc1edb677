"""Tests for the candidate model training, comparison and tuning jobs, using a persisted feature table."""

import pytest
from pyspark.sql import functions as F

from rimecast import Settings
from rimecast.functions.sampling import random_split
from rimecast.keys import SITE_DAY_KEY
from rimecast.ml import candidates
from rimecast.ml.classifiers import KernelModel
from rimecast.operators.features import LABEL
from rimecast.plans import features, training
from rimecast.session import run_concurrently
from tests.support import assert_same_rows

EXAMPLE_COLUMNS = ["site_id", "local_day", "label", "split", "prediction"]
FOLD_SCORE_COLUMNS = ["n_rows", "tp", "fp", "fn", "tn", "f1", "mean_f1", "std_f1"]
COLD_RULE_ACCURACY_SQL = f"avg(int(int(external_temp_mean < 8) = {LABEL}))"
TREE_PARAMETERS = {
    "rf": {
        "numTrees": 400,
        "maxDepth": 6,
        "subsamplingRate": 1,
        "featureSubsetStrategy": "sqrt",
    },
    "gb": {
        "maxIter": 400,
        "stepSize": 0.1,
        "maxDepth": 3,
        "subsamplingRate": 1,
        "featureSubsetStrategy": "1.0",
    },
    "xgb": {
        "maxIter": 400,
        "stepSize": 0.05,
        "maxDepth": 5,
        "subsamplingRate": 0.9,
        "featureSubsetStrategy": "0.9",
    },
}


def is_test_row():
    return random_split(SITE_DAY_KEY, 0.2, 42) == "test"


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """Write a feature table and a copy with corrupted labels and temperatures in the test split."""
    path = tmp_path_factory.mktemp("features")
    features.feature_table_build(spark, str(data_root / "sf0.01")).repartition(
        1
    ).write.parquet(f"{path}/true")
    overrides = {LABEL: 1 - F.col(LABEL), "external_temp_mean": F.lit(1000.0)}
    corrupted_columns = {
        name: F.when(is_test_row(), value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    spark.read.parquet(f"{path}/true").withColumns(corrupted_columns).write.parquet(
        f"{path}/spoiled"
    )
    return path


@pytest.fixture(scope="module")
def table(spark, folder):
    return spark.read.parquet(f"{folder}/true")


@pytest.fixture
def run_blind(spark, folder):
    """Run a job on both tables, assert there is no test set leakage, and return the result for the original table."""

    def run(job, comparison_filter="true", **settings):
        def run_on_table(name):
            return job(
                spark,
                "unused",
                settings=Settings(feature_table=f"{folder}/{name}", **settings),
            ).toArrow()

        original_df, corrupted_df = map(
            spark.createDataFrame,
            run_concurrently(
                spark, lambda: run_on_table("true"), lambda: run_on_table("spoiled")
            ),
        )
        assert_same_rows(
            original_df.where(comparison_filter), corrupted_df.where(comparison_filter)
        )
        return original_df

    return run


@pytest.mark.parametrize("name", TREE_PARAMETERS)
def test_tree_estimator_default_parameters(spark, name):
    estimator = candidates.build_tree_estimator(name)
    expected = TREE_PARAMETERS[name] | {
        "seed": 42,
        "minInfoGain": 0,
        "minInstancesPerNode": 1,
    }
    assert {
        parameter: estimator.getOrDefault(parameter) for parameter in expected
    } == expected


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (training.fit_rbf_svm, "svm_rbf"),
        (training.fit_random_forest, "rf"),
        (training.fit_gradient_boosting, "gb"),
        (training.fit_subsampled_boosting, "xgb"),
    ],
)
def test_job_fits_expected_estimator_on_training_rows_only(
    table, run_blind, monkeypatch, job, name
):
    def fit_spy(*args):
        fitted_models.append(model := candidates.fit_on_training_rows(*args))
        return model

    fitted_models = []
    monkeypatch.setattr(training, "fit_on_training_rows", fit_spy)
    scored_df = run_blind(job, "split = 'train'", trees=5)
    if name == "svm_rbf":
        assert isinstance(fitted_models[0], KernelModel)
        score_column, threshold = "margin", 0
    else:
        ensemble = fitted_models[0].trees.stages[-1]
        expected = {
            key: 5 if value == 400 else value
            for key, value in TREE_PARAMETERS[name].items()
        }
        assert {
            parameter: ensemble.getOrDefault(parameter) for parameter in expected
        } == expected
        assert [tree.depth > 0 for tree in ensemble.trees] == [True] * 5
        score_column, threshold = "p_freezing", 0.5
    assert scored_df.columns == [*EXAMPLE_COLUMNS, score_column]
    assert (
        scored_df.where(f"prediction = int({score_column} > {threshold})").count()
        == table.count()
    )
    accuracy = (
        scored_df.where("split = 'test'")
        .selectExpr("avg(int(prediction = label))")
        .first()[0]
    )
    assert (
        accuracy
        >= table.where(is_test_row()).selectExpr(COLD_RULE_ACCURACY_SQL).first()[0]
        - 0.02
    )
