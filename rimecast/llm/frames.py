"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimecast.files import output_folder

DOCUMENT_KEY = "doc struct<id: bigint, digest: bigint>"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A row may hold megabytes of packed arrays, so the writer must check the page size after every row.
_STAGING_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage, where it survives executor loss, and read it back.

    Spark knows the staged table's size, so it only broadcasts the table if it is small. Otherwise it uses a shuffle
    join in which AQE can split skewed keys, which it cannot do next to an aggregation in the same plan. The upstream
    shuffle files are never read again, so they are cleaned up immediately instead of at the next garbage collection.
    """
    spark = df.sparkSession
    path = output_folder(spark, None)
    with _shuffle_cleanup_enabled(spark):
        df.write.options(**_STAGING_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Only the call that enables the option disables it, so concurrent calls leave the session config unchanged.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, "false")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def document_key() -> Column:
    """Build the composite key ``doc`` from the document id and a hash of the text.

    The key distinguishes documents even when ids are null or duplicated. Identical rows share a key.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("digest")
    ).alias("doc")


def key_by_document(docs: DataFrame) -> DataFrame:
    """Key each document by ``doc``, nesting its columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))
