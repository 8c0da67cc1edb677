"""Per-site logistic regression models.

A site has at most one example (under a kilobyte) per calendar day, regardless of how many readings it sent. Even a
century of examples fits easily in memory, so each site is fitted within a single task and sites run in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rimecast.keys import SITE_DAY_KEY
from rimecast.ml import newton
from rimecast.ml.classifiers import LinearModel, with_logistic_scores
from rimecast.ml.examples import as_matrix
from rimecast.ml.scaling import (
    Scaler,
    means_from_totals,
    counts_and_sums,
    squared_deviations,
)
from rimecast.operators.features import LABEL, feature_array
from rimecast.operators.scoring import linear_margin

SITE_MODEL_SCHEMA = (
    "site_id bigint, n_rows bigint, n_positive bigint, objective double, feature_day date, p_freezing double, "
    "intercept double, terms array<struct<feature string, center double, spread double, weight double>>"
)


def fit_site_models(feature_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a model for every site that has both classes, and score that site's latest day."""
    features = tuple(features)
    arrow_schema = to_arrow_schema(StructType.fromDDL(SITE_MODEL_SCHEMA))

    def fit_site(site_rows: pa.Table) -> pa.Table:
        site_rows = site_rows.sort_by("local_day")
        values = as_matrix(site_rows["values"], len(features))
        labels = site_rows[LABEL].to_numpy().astype(float)
        means = means_from_totals(counts_and_sums(values))
        scaler = Scaler.from_squares(
            features, means, squared_deviations(values, means), len(site_rows)
        )
        scaled = scaler.scale(values)
        weights = newton.minimise(
            lambda trial_weights: {
                0: newton.derivatives(newton.log_loss, scaled, labels, trial_weights[0])
            },
            [0],
            len(features),
        )[0]
        model = LinearModel(scaler, weights[:-1], weights[-1])
        row = {
            "site_id": site_rows["site_id"][0].as_py(),
            "n_rows": len(site_rows),
            "n_positive": int(labels.sum()),
            "objective": newton.objective(
                newton.derivatives(newton.log_loss, scaled, labels, weights), weights
            ),
            "feature_day": site_rows["local_day"][-1].as_py(),
            "p_freezing": newton.probability(
                scaled[-1] @ model.weights + model.intercept
            ),
            "intercept": model.intercept,
            "terms": model.terms(),
        }
        return pa.Table.from_pylist([row], arrow_schema)

    site_window = Window.partitionBy("site_id")
    packed = feature_df.select(
        *SITE_DAY_KEY, LABEL, feature_array(features).alias("values")
    )
    trainable = packed.withColumn(
        "both", F.min(LABEL).over(site_window) != F.max(LABEL).over(site_window)
    ).where(F.col("both"))
    return trainable.groupBy("site_id").applyInArrow(fit_site, SITE_MODEL_SCHEMA)


def score_with_site_models(
    feature_df: DataFrame, site_models: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Score each row with its site's model. The model count grows with the sites, so they are joined on ``site_id``.

    Terms are matched to features by name, so a model may have been fitted on a subset of the features.
    """
    feature_names = F.split(F.lit(",".join(features)), ",")
    term_values = F.transform(
        "terms",
        lambda term: F.get(
            "values", F.array_position(feature_names, term.feature).cast("int") - 1
        ),
    )
    packed = feature_df.withColumn("values", feature_array(features)).drop(*features)
    with_model = packed.join(
        site_models.select("site_id", "intercept", "terms"), "site_id"
    )
    scored = with_logistic_scores(
        with_model, linear_margin(term_values, "terms", F.col("intercept"))
    )
    return scored.drop("values", "intercept", "terms")
