"""Parsing, deduplication and quarantine helpers shared by sensor and weather pulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimecast.functions.decode import parse_strict_json
from rimecast.keys import RUN_KEY
from rimecast.sources.partitioned import PartitionedTable


def is_successful_pull() -> Column:
    """Return a null-safe check for HTTP status 200."""
    return F.col("http_status").eqNullSafe(200)


def parse_unique_pulls(payloads: DataFrame, schema: str) -> DataFrame:
    """Parse payloads and deduplicate by ``pull_id``, counting each pull's occurrences in ``n_landed``.

    ``body`` holds the parsed payload, or null if the pull failed or the payload is incomplete. Parsing happens before
    deduplication, so only the declared fields are shuffled.
    """
    parsed = payloads.withColumn(
        "body",
        parse_strict_json(F.when(is_successful_pull(), F.col("payload")), schema),
    ).drop("payload")
    first_value_exprs = [
        F.expr(f"first({name}) AS {name}")
        for name in parsed.columns
        if name != "pull_id"
    ]
    return parsed.groupBy("pull_id").agg(
        F.count("*").alias("n_landed"), *first_value_exprs
    )


def quarantine(decoded: DataFrame, detail_columns: list[str], path: str) -> None:
    """Upsert rows whose ``outcome`` is not ``ok`` into a quarantine table partitioned by run month.

    The outcome is stored as ``reason``. Existing rows for the same pulls are replaced; other pulls are unaffected.
    """
    annotated = decoded.withColumns(
        {"run_month": F.trunc("run_date", "month"), "reason": F.col("outcome")}
    )
    rejected = annotated.where("outcome != 'ok'").select(
        "pull_id", *RUN_KEY, "reason", *detail_columns, "run_month"
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in rejected.dtypes)
    table = PartitionedTable(
        decoded.sparkSession, path, schema, "run_month", ["pull_id"]
    )
    table.upsert(
        lambda: rejected,
        ["pull_id"],
        scope=annotated.select("pull_id", "run_month").distinct(),
    )
