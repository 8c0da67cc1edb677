"""Input table schemas and helpers for reading, writing and creating unpartitioned tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "sites": "site_id bigint, latitude double, longitude double, tz string, model_id bigint",
    "sensors": (
        "site_id bigint, sensor string, entity_id string, data_col string, value_type string, sensor_role string"
    ),
    "sensor_payloads": (
        "pull_id bigint, site_id bigint, requested_entity string, run_date date, fetched_at timestamp, "
        "http_status int, payload string"
    ),
    "weather_payloads": (
        "pull_id bigint, site_id bigint, kind string, run_date date, fetched_at timestamp, "
        "http_status int, payload string"
    ),
    "readings": "site_id bigint, sensor string, ts timestamp, reading double",
    "weather_hours": (
        "site_id bigint, kind string, ts timestamp, temp_ext double, humid_ext double, sunshine_duration double"
    ),
    "history_files": "site_id bigint, sensor string, csv_text string",
    "training_records": "record_id bigint, site_id bigint, record_json string",
    "saved_models": "model_id bigint, model_name string, has_proba boolean, intercept double",
    "model_weights": "model_id bigint, feature string, center double, spread double, weight double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, a Parquet file or directory named ``<name>.parquet``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame backed by the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model weights. Uses Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)
