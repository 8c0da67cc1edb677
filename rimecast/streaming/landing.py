"""Helpers for reading input tables as streams and processing all available data."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rimecast.files import SharedPath
from rimecast.settings import Settings
from rimecast.sources.partitioned import with_isolated_append
from rimecast.sources.tables import SCHEMAS, read_table, table_path


def read_stream(
    spark: SparkSession, data_dir: str, name: str, output_dir: str, settings: Settings
) -> DataFrame:
    """Read an input table as a file stream, limited to ``batch_bytes`` per micro-batch.

    A single-file table has no directory to monitor, so its rows are copied unchanged into several files under
    ``landed`` in the output directory. Whenever the source file changes, its new rows are appended there.
    """
    path = table_path(data_dir, name)
    batch_bytes = settings.batch_bytes
    if SharedPath(spark, path).is_file():
        path = f"{output_dir}/landed/{name}"
        _land_new_rows(spark, data_dir, name, path, settings.batches_per_file)
        batch_bytes = min(
            batch_bytes,
            math.ceil(SharedPath(spark, path).size() / settings.batches_per_file),
        )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def _land_new_rows(
    spark: SparkSession, data_dir: str, name: str, landing_dir: str, n_files: int
) -> None:
    source_version = SharedPath(spark, table_path(data_dir, name)).version()
    version_file = SharedPath(spark, f"{landing_dir}/_version")
    if version_file.exists() and version_file.read_text() == source_version:
        return
    df = read_table(spark, data_dir, name)
    if SharedPath(spark, landing_dir).exists():
        df = df.exceptAll(spark.read.schema(SCHEMAS[name]).parquet(landing_dir))
    with_isolated_append(df.write).option(
        "maxRecordsPerFile", math.ceil(df.count() / n_files)
    ).parquet(landing_dir)
    version_file.write_text(source_version)


def process_available_batches(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    checkpoint_name: str,
    output_mode: str = "append",
) -> None:
    """Run ``on_batch`` on each micro-batch of data that has arrived since the last call, then stop.

    The checkpoint is stored under ``progress`` in the output directory, so it stays with the tables it belongs to.
    After a failure, the last batch is replayed with the same ID.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output_dir}/progress/{checkpoint_name}"
    )
    query = writer.foreachBatch(on_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
