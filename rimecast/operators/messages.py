"""Service call messages that publish predictions to each site's hub."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimecast.functions.verdict import confidence_percent

MESSAGE_SCHEMA = (
    "site_id bigint, target_date date, message_id int, domain string, service string, entity_id string, "
    "confidence_percent double, message string"
)


def build_service_messages(predictions: DataFrame, sensors: DataFrame) -> DataFrame:
    """Build up to two messages per prediction: message 1 sets the site's switch, message 2 its confidence percentage.

    A message is omitted if the site has no entity for it. Message 2 is also omitted if the confidence is null.
    """
    output_entities = sensors.where(
        "sensor IN ('prediction', 'prediction_prob')"
    ).select("site_id", "sensor", "entity_id")
    is_switch = F.col("sensor") == "prediction"
    switch_service = F.when(F.col("prediction") == 1, "turn_on").otherwise("turn_off")
    service_calls = (
        predictions.join(output_entities, "site_id")
        .where(is_switch | F.col("confidence").isNotNull())
        .select(
            "site_id",
            "target_date",
            F.when(is_switch, 1).otherwise(2).alias("message_id"),
            F.when(is_switch, "input_boolean")
            .otherwise("input_number")
            .alias("domain"),
            F.when(is_switch, switch_service).otherwise("set_value").alias("service"),
            "entity_id",
            F.when(~is_switch, confidence_percent(F.col("confidence"))).alias(
                "confidence_percent"
            ),
        )
    )
    payload = F.struct(
        F.col("message_id").alias("id"),
        F.lit("call_service").alias("type"),
        "domain",
        "service",
        F.struct("entity_id").alias("target"),
        F.when(
            F.col("message_id") == 2,
            F.struct(F.col("confidence_percent").alias("value")),
        ).alias("service_data"),
    )
    return service_calls.withColumn(
        "message", F.to_json(payload, {"ignoreNullFields": "true"})
    )
