"""Convert classifier output to probabilities and human-readable messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def logistic(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def class_confidence(prediction: Column, p_freezing: Column) -> Column:
    """Return the probability of the predicted class, which is always at least 0.5."""
    return F.when(prediction == 1, p_freezing).otherwise(1 - p_freezing)


def confidence_percent(confidence: Column) -> Column:
    """Convert a probability to a percentage with two decimal places, rounding half to even."""
    return F.rint(confidence * 100 * 100) / 100


def format_prediction(
    target_date: Column, prediction: Column, confidence: Column
) -> Column:
    """``Date: 2025-01-31 - FREEZING EXPECTED (Probability: 0.87)``, without the bracket if there is no confidence."""
    status = F.when(prediction == 1, "FREEZING EXPECTED").otherwise(
        "No freezing expected"
    )
    confidence_text = F.bround(confidence, 2).cast("decimal(3, 2)").cast("string")
    suffix = F.concat(F.lit("(Probability: "), confidence_text, F.lit(")"))
    return F.concat_ws(
        " ", F.lit("Date:"), target_date.cast("string"), F.lit("-"), status, suffix
    )
